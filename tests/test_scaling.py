"""What keeps the jobs fast on large, skewed tables: their plans, and the operators that split hot groups."""

from __future__ import annotations

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    signum,
    spark_partition_id,
    when,
    xxhash64,
)

from staywatch.catalog import QUERIES
from staywatch.definitions import sql_definitions
from staywatch.operators.lookups import join_lookup, drop_hot_duplicates
from staywatch.operators.ordered import (
    with_row_index_single_shuffle,
    quantile_bucket,
    with_row_index,
    with_preceding_aggregates,
)
from staywatch.plans.topics.consumer import Reading
from staywatch.session import settings
from staywatch.sources.storage import materialize
from staywatch.sources.topics import TopicFolder
from tests.comparing import assert_matches_sql
from tests.tables import collect_sorted_rows

REPORT_QUERIES = """
    alert_clock_diff alert_episodes alert_retry_diff alert_setting_backtest alert_topic_digest approx_ack_latency
    approx_frequent_names approx_total_quantiles commit_delay commit_rewinds concurrent_users consumer_backlog_age
    consumer_lag continuous_online_spans cut_log_files delivery_report duplicate_log_files duplicate_messages
    gender_conflicts heavy_day_streaks heavy_users_job_diff late_report_effects log_file_gate offset_gaps
    offsets_for_time out_of_order_records partition_balance producer_health rejected_lines rolling_week_totals
    segment_summary send_reconciliation send_to_read_lag split_name_totals threshold_crossings threshold_sweep
    top_users_per_segment topic_partition_count returning_user_cohorts
""".split()
LOOKUP_QUERIES = """
    consume_topic consumer_backlog_age cut_log_files duplicate_messages merge_user_totals offset_gaps
    send_reconciliation threshold_crossings
""".split()
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_executed_plan(result) -> str:
    return result._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORT_QUERIES)
def test_a_report_stays_in_the_jvm_and_joins_on_keys(spark, odd_dir, name):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_executed_plan(QUERIES[name](spark, odd_dir))
    assert not re.search("EvalPython|InPandas|Cartesian|NestedLoop|Broadcast", plan)
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


def test_the_main_sum_shuffles_once_and_parses_each_line_once(spark, odd_dir):
    plan = get_executed_plan(QUERIES["over_threshold"](spark, odd_dir))
    assert plan.count("Exchange") == 1 and "partial_sum" in plan
    assert (
        plan.count("Generate") == 1 and "ReadSchema: struct<line_text:string>" in plan
    )


def test_filters_and_columns_reach_the_scan(spark, odd_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        windows = get_executed_plan(QUERIES["sliding_window_sum"](spark, odd_dir))
        streaks = get_executed_plan(QUERIES["heavy_day_streaks"](spark, odd_dir))
    assert (
        "In(topic, [topic,topic_mobile])" in windows
        and "msg_key" not in windows
        and "sent_at" not in windows
    )
    assert "EqualTo(gender,female)" in streaks and "received_at" not in streaks


@pytest.mark.parametrize("name", ["consume_topic", "commit_offsets", "topic_scan"])
def test_a_consumer_pushes_its_positions_into_the_scan(
    spark, sample_dir, monkeypatch, name
):
    scans = []
    for owner, method in ((Reading, Reading.records), (TopicFolder, TopicFolder.read)):

        def watched(*arguments, method=method):
            scans.append(method(*arguments))
            return scans[-1]

        monkeypatch.setattr(owner, method.__name__, watched)
    QUERIES[name](spark, sample_dir)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "100000"}):
        for scan in (scans[0], scans[-1]):
            assert re.search(
                r"PushedFilters: \[.*GreaterThanOrEqual\(msg_offset,",
                get_executed_plan(scan),
            )


def test_chunks_by_quantile_stay_few_and_small_on_scattered_positions(spark):
    rows = spark.range(20_000).select(
        when(col("id") % 2 == 0, xxhash64("id")).otherwise(col("id")).alias("at")
    )
    chunked = rows.groupBy(quantile_bucket(rows, "at").alias("chunk"))
    chunks = collect_sorted_rows(
        chunked.agg(
            F.min("at").alias("low"),
            F.max("at").alias("high"),
            count("*").alias("size"),
        )
    )
    assert len(chunks) == 32 and max(size for *_, size in chunks) < 20_000 / 16
    assert all(before[2] < after[1] for before, after in itertools.pairwise(chunks))


def test_a_salted_join_still_reads_only_the_columns_it_needs(spark, odd_dir):
    with settings(
        spark, {**NO_BROADCAST_CONF, "spark.sql.maxMetadataStringLength": "1000"}
    ):
        plan = get_executed_plan(QUERIES["offset_gaps"](spark, odd_dir))
    assert "_salt" in plan and "msg_value" not in plan


def test_a_leaderboard_is_cut_before_its_shuffle(spark, odd_dir):
    assert re.search(
        "WindowGroupLimit .*Partial",
        get_executed_plan(QUERIES["top_users_per_segment"](spark, odd_dir)),
    )


def test_a_stored_table_is_broadcast_while_small_and_its_join_is_split_beyond(spark):
    rows = spark.range(0, 60_000, 1, 8).withColumn(
        "key", when(col("id") % 2 == 0, 0).otherwise(col("id"))
    )
    lookup = materialize(rows.groupBy("key").count(), "lookup")
    assert "BroadcastHashJoin" in get_executed_plan(rows.join(lookup, "key", "left"))

    beyond = {
        "spark.sql.autoBroadcastJoinThreshold": "1000",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1000",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1000",
    }
    with settings(spark, beyond):
        joined = rows.join(lookup, "key", "left")
        assert len(joined.collect()) == 60_000
        assert "skew=true" in get_executed_plan(
            joined
        ) and "Broadcast" not in get_executed_plan(joined)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_a_lookup_too_large_to_broadcast_spreads_hot_keys_by_itself(spark, how):
    number = col("id")
    key = (
        when(number % 3 == 0, "hot")
        .when(number % 6 == 1, "unlisted")
        .when(number % 6 != 2, number.cast("string"))
    )
    rows = spark.range(0, 24_000, 1, 24).select(key.alias("key"), "id")
    listed = (
        rows.where((col("key") == "hot") | (number % 6 == 4)).groupBy("key").count()
    )
    lookup = materialize(listed, "lookup")
    assert "BroadcastHashJoin" in get_executed_plan(
        join_lookup(rows, lookup, ["key"], how)
    )

    unaided = {
        **NO_BROADCAST_CONF,
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "24",
    }
    with settings(spark, unaided):
        joined = join_lookup(rows, lookup, ["key"], how)
        per_task = [
            size for _, size in joined.groupBy(spark_partition_id()).count().collect()
        ]
        assert "Broadcast" not in get_executed_plan(joined) and max(per_task) < 2_400
        assert collect_sorted_rows(joined) == collect_sorted_rows(
            rows.join(lookup, "key", how)
        )


@pytest.mark.parametrize("name", LOOKUP_QUERIES)
def test_a_job_gives_the_same_result_without_broadcasts(spark, odd_dir, name):
    with settings(spark, NO_BROADCAST_CONF):
        assert_matches_sql(
            QUERIES[name](spark, odd_dir), odd_dir, sql_definitions()[name]
        )


@pytest.mark.parametrize("chunk_size", [1, 7, 10**6])
def test_chunked_running_aggregates_equal_the_plain_ones(spark, chunk_size):
    rng = random.Random(chunk_size)
    keys = ["hot", "hot", "cold", None]
    values = [None, *range(-9, 9)]
    rows = [(rng.choice(keys), place, rng.choice(values)) for place in range(-150, 150)]
    table = spark.createDataFrame(
        rng.sample(rows, len(rows)), "key string, place int, value bigint"
    )
    chunk = floor(col("place") / chunk_size)
    value = col("value")
    running = with_preceding_aggregates(
        table, ["key"], chunk, ["place"], total=(F.sum, value), peak=(F.max, value)
    )
    actual = (
        with_row_index(running, ["key"], chunk, ["place"], "position")
        .orderBy("place")
        .collect()
    )

    expected = []
    for index, (key, place, own) in enumerate(rows):
        earlier = [row[2] for row in itertools.islice(rows, index) if row[0] == key]
        known = [number for number in earlier if number is not None]
        expected.append(
            (
                key,
                place,
                own,
                sum(known) if known else None,
                max(known, default=None),
                len(earlier),
            )
        )
    assert actual == expected


@pytest.mark.parametrize("drop_copies", [False, True])
def test_numbering_in_one_shuffle_continues_each_group_without_gaps(spark, drop_copies):
    rows = [
        (key, place)
        for key in (None, "cold", "hot")
        for place in range(-20, 20)
        for _ in range(1 + place % 2)
    ]
    table = spark.createDataFrame(
        random.Random(1).sample(rows, len(rows)), "key string, place int"
    )
    options = {
        "firsts": spark.createDataFrame([("hot", 700)], "key string, no bigint"),
        "drop_copies": drop_copies,
    }
    numbered = with_row_index_single_shuffle(
        table, ["key"], floor(col("place") / 7), ["place"], "no", **options
    )
    groups = itertools.groupby(
        dict.fromkeys(rows) if drop_copies else rows, lambda row: row[0]
    )
    assert collect_sorted_rows(numbered) == [
        (*row, no)
        for key, own in groups
        for no, row in enumerate(own, 700 * (key == "hot"))
    ]


def test_only_the_copies_of_a_very_frequent_row_are_dropped_ahead_of_a_shuffle(spark):
    rows = spark.range(600_000).select(
        when(col("id") % 3 == 0, -1).otherwise(col("id") % 300_000).alias("id")
    )
    thinned = drop_hot_duplicates(rows, ["id"])
    assert collect_sorted_rows(thinned.groupBy(signum("id").alias("sign")).count()) == [
        (-1, 1),
        (1, 400_000),
    ]
    assert "Exchange" not in get_executed_plan(
        drop_hot_duplicates(rows.where("id > 0"), ["id"])
    )
