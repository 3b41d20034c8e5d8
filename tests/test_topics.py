"""Tests for producing to and consuming from topics."""

from __future__ import annotations

import json
import re
from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, now, raise_error, struct

from staywatch.catalog import QUERIES
from staywatch.operators.messages import alert_messages
from staywatch.plans.delivery.reconciliation import resend_failures
from staywatch.plans.topics.consumer import (
    GroupPositions,
    Reading,
    advance_positions,
    run_consumer,
)
from staywatch.plans.topics.producer import publish_activity, run_producer
from staywatch.plans.topics.round_trip import run_round_trip, topic_round_trip
from staywatch.plans.topics.traffic import generate_traffic, sample_roster
from staywatch.session import settings
from staywatch.sources import topics as topic_source
from staywatch.sources.topics import (
    TopicFolder,
    from_kafka_rows,
    kerberos_options,
    open_topics,
    to_kafka_rows,
)
from tests.comparing import select
from tests.tables import (
    START_EPOCH,
    add_parquet_file,
    make_df,
    key,
    make_record,
    collect_sorted_rows,
    read_text_output,
)


class FailingTopics(TopicFolder):
    def publish(self, messages, label=None, **options):
        raise OSError("the brokers are down")


def test_producer_enriches_reports_with_gender_from_user_directory(spark, data_dir):
    messages = publish_activity(spark, data_dir).collect()
    expected = select(
        data_dir,
        """SELECT report_id, encode(name || ',' || directory.gender || ',' || stay_time)
           FROM reports JOIN directory USING (name)
           WHERE stay_time IS NOT NULL AND NOT contains(name, ',') AND NOT contains(directory.gender, ',')""",
    )
    assert sorted((row.report_id, row.msg_value) for row in messages) == sorted(
        expected
    )
    assert all(
        row.topic == "topic" and row.msg_key == key(row.partition_no)
        for row in messages
    )

    [(partitions,)] = select(
        data_dir,
        "SELECT list(partition_no) FROM topic_partitions WHERE topic = 'topic'",
    )
    partition_sizes = Counter(row.partition_no for row in messages)
    avg_size = len(messages) / len(partitions)
    assert sorted(partition_sizes) == sorted(partitions)
    assert avg_size >= 100 and all(
        avg_size / 2 <= size <= 2 * avg_size for size in partition_sizes.values()
    )


def produce(spark, destination, folder, topic="topic"):
    names_and_stay_times = [
        ("ann", 5),
        (None, 5),
        ("ann", None),
        ("stranger", 5),
        ("cleared", 5),
        ("a,b", 5),
    ]
    reports = [
        (report_id, name, "male", stay_time, 0, 0)
        for report_id, (name, stay_time) in enumerate(names_and_stay_times)
    ]
    directory_rows = [
        (1, "ann", "female"),
        (2, "cleared", "male"),
        (3, "cleared", None),
        (4, "a,b", "male"),
    ]
    tables = (
        ("activity_reports", reports),
        ("user_directory", directory_rows),
        ("topic_partitions", [("topic", 7, None)]),
    )
    run_producer(
        *(make_df(spark, *table) for table in tables),
        destination,
        f"{folder}/refused",
        topic,
    )


def test_producer_quarantines_rejected_reports(spark, folder):
    destination = TopicFolder(f"{folder}/topics")
    produce(spark, destination, folder)
    assert collect_sorted_rows(
        destination.read(spark), "partition_no", "msg_offset", "msg_value"
    ) == [(7, 0, b"ann,female,5")]
    assert collect_sorted_rows(
        spark.read.parquet(f"{folder}/refused"), "report_id", "refusal"
    ) == [
        (1, "no_name"),
        (2, "no_stay_time"),
        (3, "no_gender"),
        (4, "no_gender"),
        (5, "comma_in_field"),
    ]


@pytest.mark.parametrize(
    "name", ["topic_round_trip", "publish_activity", "publish_keyed", "restore_topics"]
)
def test_deduplication_and_offset_assignment_shuffle_payload_once(
    spark, odd_dir, monkeypatch, name
):
    plans = []

    def capture_plan(*args, original_as_records=topic_source._as_records):
        records_df = original_as_records(*args)
        records_df.collect()
        plans.append(
            spark._jvm.PythonSQLUtils.explainString(
                records_df._jdf.queryExecution(), "formatted"
            )
        )
        return records_df

    monkeypatch.setattr(topic_source, "_as_records", capture_plan)
    QUERIES[name](spark, odd_dir)
    [plan] = plans
    exchange_ids = re.findall(
        r"- Exchange \((\d+)\)", plan.partition("Initial Plan")[0]
    )
    exchange_inputs = [
        re.search(rf"\({exchange_id}\) Exchange\nInput \[\d+\]: (.*)", plan)[1]
        for exchange_id in exchange_ids
    ]
    non_count_inputs = [
        columns
        for columns in exchange_inputs
        if not re.search(r"\b(_size|_first|count)#", columns)
    ]
    assert ["msg_value#" in columns for columns in non_count_inputs] == [
        True
    ], exchange_inputs


def test_producer_fails_without_partitions_or_brokers(spark, folder):
    with pytest.raises(ValueError, match="no partitions"):
        produce(spark, TopicFolder(f"{folder}/topics"), folder, topic="unknown")
    with pytest.raises(OSError):
        produce(spark, FailingTopics(f"{folder}/topics"), folder)


def make_outgoing_messages(spark, count, partition):
    return spark.range(count).select(
        col("id").alias("message_id"),
        lit("topic").alias("topic"),
        lit(partition).alias("partition_no"),
        lit(None).cast("binary").alias("msg_key"),
        lit(b"same").alias("msg_value"),
    )


def test_topic_folder_appends_contiguous_offsets_per_partition(spark, folder):
    add_parquet_file(
        folder, "topic_records", [make_record(9, "archived", 0, partition=1)]
    )
    topics = TopicFolder(folder)
    for count, partition, label in [
        (40, 0, "a"),
        (2, 1, "b"),
        (40, 0, "a"),
        (3, 0, None),
    ]:
        topics.publish(make_outgoing_messages(spark, count, partition), label)
    expected = [(0, offset) for offset in range(43)] + [
        (1, offset) for offset in (9, 10, 11)
    ]
    assert (
        collect_sorted_rows(topics.read(spark), "partition_no", "msg_offset")
        == expected
    )


def test_default_traffic_is_one_third_male(spark):
    traffic = generate_traffic(sample_roster(spark), partitions=1).collect()
    counts_by_name = Counter(row.name for row in traffic)
    assert counts_by_name == {f"kafka{i}": 370 if i < 18 else 371 for i in range(1, 28)}
    assert Counter(row.gender for row in traffic) == {"male": 3330, "female": 6670}
    assert {row.stay_time for row in traffic} == {0, 1, 2}
    assert min(traffic).name == "kafka18"


def test_round_trip_preserves_reports(spark, data_dir):
    rows = topic_round_trip(spark, data_dir).collect()
    expected = select(
        data_dir,
        "SELECT name, gender, stay_time FROM reports WHERE stay_time IS NOT NULL AND NOT contains(name || gender, ',')",
    )
    assert Counter((row.name, row.gender, row.stay_time) for row in rows) == Counter(
        expected
    )
    assert len({(row.partition_no, row.msg_offset) for row in rows}) == len(rows)
    assert {(row.partition_no, row.key_number) for row in rows} == {
        (partition, partition) for partition in range(4)
    }


def test_round_trip_leaves_no_consumer_lag(spark, folder):
    reports = [(i, "ann", "female", i, 0, 0) for i in range(40)] + [
        (99, "a,b", "male", 1, 0, 0)
    ]
    result = run_round_trip(
        make_df(spark, "activity_reports", reports), folder, topic="trip"
    )
    partition_sizes = Counter(row.partition_no for row in result.activity.collect())
    assert collect_sorted_rows(
        result.positions.rows(), "partition_no", "next_offset"
    ) == sorted(partition_sizes.items())
    assert collect_sorted_rows(
        spark.read.parquet(f"{folder}/refused"), "report_id"
    ) == [(99,)]
    assert (
        run_consumer(
            spark, result.topics, result.positions, f"{folder}/dump", topic="trip"
        ).collect()
        == []
    )


def test_consumer_dumps_in_offset_order_and_resumes_from_committed_offsets(
    spark, folder
):
    topics = TopicFolder(f"{folder}/topics")
    positions = GroupPositions(spark, f"{folder}/positions")
    partition_offsets = [
        (partition, offset) for partition in (0, 2) for offset in range(8, 120)
    ]
    records = [
        make_record(offset, "v", 0, partition=partition)
        for partition, offset in reversed(partition_offsets)
    ]
    add_parquet_file(topics.path, "topic_records", records * 2)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        run_consumer(spark, topics, positions, f"{folder}/first")
    assert read_text_output(f"{folder}/first").splitlines() == [
        f"topic=topic, partition={partition}, offset={offset}, key={partition}, value=v"
        for partition, offset in partition_offsets
    ]

    add_parquet_file(
        topics.path,
        "topic_records",
        [
            make_record(125, None, 0, key=None),
            make_record(0, "elsewhere", 0, topic="other"),
        ],
    )
    run_consumer(spark, topics, positions, f"{folder}/second")
    assert (
        read_text_output(f"{folder}/second")
        == "topic=topic, partition=0, offset=125, key=null, value=null\n"
    )
    assert collect_sorted_rows(positions.rows()) == [
        ("consumergroup", "topic", 0, 126),
        ("consumergroup", "topic", 2, 120),
    ]


def test_offsets_are_committed_only_after_dump_is_written(spark, folder):
    topics = TopicFolder(f"{folder}/topics")
    positions = GroupPositions(spark, f"{folder}/positions")
    add_parquet_file(
        topics.path,
        "topic_records",
        [make_record(0, "a", 0), make_record(1, "b", 0, key=b"\x01")],
    )
    with pytest.raises(SparkRuntimeException, match="offset 1 is not four bytes"):
        run_consumer(spark, topics, positions, f"{folder}/strict")
    with pytest.raises(Exception, match="already exists"):
        run_consumer(spark, topics, positions, topics.path, skip_bad_keys=True)
    assert positions.rows().collect() == []

    messages_df = run_consumer(
        spark, topics, positions, f"{folder}/lenient", skip_bad_keys=True
    )
    assert collect_sorted_rows(messages_df, "value_text") == [("a",)]
    assert collect_sorted_rows(positions.rows(), "next_offset") == [(2,)]


def test_commit_preserves_offsets_of_idle_partitions_and_other_groups(spark, folder):
    topics = TopicFolder(f"{folder}/topics")
    positions = GroupPositions(spark, f"{folder}/positions")
    records = [
        make_record(offset, "v", 0, partition=partition)
        for partition in (0, 1)
        for offset in (3, 5)
    ]
    add_parquet_file(topics.path, "topic_records", records)
    committed_offsets = [
        ("consumergroup", "topic", *position) for position in [(0, 4), (1, 99), (2, 7)]
    ]
    committed_offsets += [("other", "topic", 0, 1)]
    positions.import_commits(
        make_df(
            spark,
            "offset_commits",
            [(commit_id, *row, 0) for commit_id, row in enumerate(committed_offsets)],
        )
    )

    first_run_df = advance_positions(spark, topics, positions)
    assert collect_sorted_rows(first_run_df) == [
        ("topic", 0, 4, 6, 1),
        ("topic", 1, 99, 6, 2),
        ("topic", 2, 7, 7, 0),
    ]
    second_run_df = advance_positions(spark, topics, positions)
    assert collect_sorted_rows(second_run_df) == [
        ("topic", 0, 6, 6, 0),
        ("topic", 1, 6, 6, 0),
        ("topic", 2, 7, 7, 0),
    ]
    assert collect_sorted_rows(positions.of("other", "topic")) == [("topic", 0, 1)]


def test_offsets_are_not_committed_when_record_count_fails(spark, folder, monkeypatch):
    topics = TopicFolder(f"{folder}/topics")
    positions = GroupPositions(spark, f"{folder}/positions")
    add_parquet_file(topics.path, "topic_records", [make_record(0, "a", 0)])
    monkeypatch.setattr(
        Reading,
        "records",
        lambda *_: topics.read(spark).filter(raise_error("unreadable").isNull()),
    )
    with pytest.raises(SparkRuntimeException, match="unreadable"):
        advance_positions(spark, topics, positions)
    assert positions.rows().collect() == []


def test_resend_is_idempotent_and_retries_after_write_failure(spark, folder):
    def make_receipt(send_id, text, error="timeout"):
        return send_id, "client", "topic", 3, 3, text, 0, 1, None, error

    receipt_rows = [
        make_receipt(1, "lost"),
        make_receipt(2, "lost"),
        make_receipt(3, "landed"),
        make_receipt(4, "open", None),
    ]
    receipts_df = make_df(spark, "send_receipts", receipt_rows)
    records_df = make_df(
        spark, "topic_records", [make_record(0, "landed", 0, partition=3)]
    )
    destination = TopicFolder(f"{folder}/topics")
    with pytest.raises(OSError):
        resend_failures(
            receipts_df, records_df, FailingTopics(destination.path), f"{folder}/ledger"
        )
    for _ in range(2):
        resend_failures(receipts_df, records_df, destination, f"{folder}/ledger")
    published = collect_sorted_rows(
        destination.published(spark),
        "message_id",
        "topic",
        "partition_no",
        "msg_key",
        "msg_value",
    )
    assert published == [
        (1, "topic", 3, key(3), b"lost"),
        (2, "topic", 3, key(3), b"lost"),
    ]


def test_kafka_options(spark):
    # The broker addresses and credentials are dummy values.
    topics = open_topics(
        "kafka://a:9092,b:9092", kerberos_options("jobs@EXAMPLE.ORG", "jobs.keytab")
    )
    options = topics.read_options("x,y,x")
    assert (
        options["kafka.bootstrap.servers"] == "a:9092,b:9092"
        and options["subscribe"] == "x,y"
    )
    assert options["kafka.security.protocol"] == "SASL_PLAINTEXT"
    assert "jobs@EXAMPLE.ORG" in options["kafka.sasl.jaas.config"]
    assert options["startingOffsets"] == "earliest"
    assert (
        topics.from_live_end(spark, "unused").read_options("x")["startingOffsets"]
        == "latest"
    )
    assert open_topics("kafka://a:9092").write_options() == {
        "kafka.bootstrap.servers": "a:9092",
        "kafka.acks": "1",
    }

    read_plan = Reading(
        topics,
        "topic",
        positions={1: 40, 2: 51, 3: 50},
        ends=dict.fromkeys(range(4), 50),
    )
    resume_options = topics.starting_at("topic", read_plan.starts).read_options("topic")
    assert json.loads(resume_options["startingOffsets"]) == {
        "topic": {"0": -2, "1": 40, "2": -2, "3": 50}
    }
    assert resume_options["failOnDataLoss"] == "false"


def test_kafka_rows_convert_to_and_from_message_schema(spark):
    kafka_df = spark.sql(
        f"""SELECT X'01' AS key, X'02' AS value, 't' AS topic, 3 AS partition, id AS offset,
                   timestamp_seconds({START_EPOCH}) AS timestamp, int(id) AS timestampType FROM range(2)"""
    )
    create_time_row, log_append_time_row = collect_sorted_rows(
        from_kafka_rows(kafka_df)
    )
    assert log_append_time_row == ("t", 3, 1, b"\x01", b"\x02", 0, 0)
    assert (
        create_time_row[:6] == ("t", 3, 0, b"\x01", b"\x02", 0)
        and create_time_row[6] > 0
    )

    alerts_df = spark.sql(
        "SELECT now() AS window_end, 'é' AS name, 28L AS total_stay_time"
    )
    (message,) = to_kafka_rows(alert_messages(alerts_df)).collect()
    assert message.asDict() == {
        "topic": "default",
        "partition": None,
        "key": None,
        "value": "é,28".encode(),
    }


def test_publishing_to_kafka_preserves_order_timestamps_and_headers(spark, monkeypatch):
    sent_dfs = []
    monkeypatch.setattr(
        topic_source.KafkaTopics, "_send", lambda _, df: sent_dfs.append(df)
    )
    records_df = make_df(
        spark,
        "topic_records",
        [make_record(9, "b", 5, sent=None), make_record(2, "a", 5, sent=0.000001)] * 2,
    )
    messages_df = records_df.withColumns(
        {"message_id": col("msg_offset"), "headers": struct("msg_offset")}
    )
    open_topics("kafka://a:9092").publish_in_order(messages_df, drop_copies=True)
    [sent_df] = sent_dfs
    assert [(row.value, *row.headers[0]) for row in sent_df.collect()] == [
        (b"a", "msg_offset", b"2"),
        (b"b", "msg_offset", b"9"),
    ]
    consumed_df = sent_df.withColumns(
        {"offset": lit(0), "timestamp": now(), "timestampType": lit(0)}
    )
    assert collect_sorted_rows(
        from_kafka_rows(consumed_df), "msg_value", "sent_at"
    ) == [(b"a", 0.000001), (b"b", None)]
