"""Topic sources and sinks, backed by Kafka brokers or a folder of Parquet files.

Both backends return rows with ``tables.MESSAGE_SCHEMA``. Both accept outgoing messages with the
columns ``message_id``, ``topic``, ``partition_no``, ``msg_key``, ``msg_value`` and, optionally,
``sent_at`` and a ``headers`` struct. If ``partition_no`` is null, the sink chooses the partition.
"""

from __future__ import annotations

import json
from abc import abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    get,
    lit,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from staywatch.operators.messages import PARTITION_KEYS, RECORD_KEYS, parse_topic_names
from staywatch.operators.offsets import (
    TopicOffsets,
    end_offsets,
    from_offsets,
    matches_topic_condition,
    min_start_offsets,
)
from staywatch.operators.ordered import with_row_index_single_shuffle, quantile_bucket
from staywatch.operators.sizing import (
    override_shuffle_partitions,
    estimate_shuffle_partitions,
)
from staywatch.session import shuffle_partitions
from staywatch.sources.feeds import (
    MAX_DELAY_SECONDS,
    Feed,
    FolderFeed,
    default_batch_records,
)
from staywatch.sources.saved import SavedTables
from staywatch.sources.storage import NO_LIMIT, Location, new_work_folder_path
from staywatch.sources.tables import MESSAGE_SCHEMA, table_path

_KAFKA_SCHEME = "kafka://"

# Kafka connector codes for a broker-assigned timestamp and for the earliest offset of a partition.
_LOG_APPEND_TIME = 1
_EARLIEST_OFFSET = -2
# The connector cannot set timestamps, so a copied message stores its send time in this header, in epoch microseconds.
_TIME_HEADER = "sent_at"

_PUBLISHED_SCHEMA = f"{MESSAGE_SCHEMA}, message_id bigint"
_PREVIOUS_END_OFFSETS_PATH = "_before/ends"
_END_OFFSETS_SCHEMA = "topic string, partition_no int, next_offset bigint"


class Topics(Feed):
    """A message feed that also supports writes."""

    @abstractmethod
    def log_ends(self, spark: SparkSession, positions: TopicOffsets) -> TopicOffsets:
        """Return each partition's exclusive end offset for the topics in ``positions``, which may narrow the scan."""

    @abstractmethod
    def starting_at(self, topic: str, starts: Mapping[int, int | None]) -> Topics:
        """Return a source that reads ``topic`` from per-partition start offsets; None means the earliest offset."""

    @abstractmethod
    def in_offset_order(self, max_records: int) -> Topics:
        """Return a source that preserves per-partition offset order across batches, limiting batch size if possible."""

    @abstractmethod
    def are_unused(self, spark: SparkSession, topics: Sequence[str]) -> bool:
        """Return whether the next offset is 0 in every partition of these topics."""

    def holds(self, spark: SparkSession, label: str) -> bool:
        """Return whether the write with this label is known to have been fully published."""
        return False

    def read_from(self, spark: SparkSession, starts: TopicOffsets) -> DataFrame:
        """Read multiple topics, each from its own start offsets."""
        return self._rows_from(
            starts, lambda source, topics: source.read(spark, topics)
        )

    def stream_from(self, spark: SparkSession, starts: TopicOffsets) -> DataFrame:
        """Read multiple topics as a single stream, each from its own start offsets."""
        return self._rows_from(
            starts, lambda source, topics: source.stream(spark, topics)
        )

    def _rows_from(
        self, starts: TopicOffsets, read_fn: Callable[[Topics, str], DataFrame]
    ) -> DataFrame:
        return reduce(
            DataFrame.union,
            (
                read_fn(self.starting_at(topic, offsets), topic)
                for topic, offsets in starts.items()
            ),
        )

    @abstractmethod
    def publish(
        self,
        messages: DataFrame,
        label: str | None = None,
        *,
        drop_copies: bool = False,
    ) -> None:
        """Write outgoing messages, raising an exception on failure.

        ``label`` is an idempotency key: a sink that tracks labels can skip a repeated write. With
        ``drop_copies``, identical rows are deduplicated without any shuffle beyond the first.
        """

    @abstractmethod
    def publish_in_order(
        self,
        messages: DataFrame,
        label: str | None = None,
        *,
        drop_copies: bool = False,
    ) -> None:
        """Like ``publish``, but order each partition by ``message_id`` and preserve the original send times."""


@dataclass(frozen=True)
class TopicFolder(FolderFeed, Topics):
    """Topics stored as Parquet files: either an archived broker log or messages published by jobs."""

    schema = MESSAGE_SCHEMA
    time_column = "arrived_at"
    id_columns = RECORD_KEYS

    def log_ends(self, spark: SparkSession, positions: TopicOffsets) -> TopicOffsets:
        """Scan from the last consumed offsets, falling back to a full scan of partitions that return no records."""
        ends = {topic: {} for topic in positions}

        def update_end_offsets(records: DataFrame) -> None:
            for topic, partition_no, end_offset in end_offsets(records).collect():
                ends[topic][partition_no] = end_offset

        last_consumed = {
            topic: {
                partition_no: offset - 1 for partition_no, offset in offsets.items()
            }
            for topic, offsets in positions.items()
        }
        update_end_offsets(self.read_from(spark, last_consumed))
        missing_partitions = {
            topic: sorted(offsets.keys() - ends[topic].keys())
            for topic, offsets in positions.items()
        }
        if rescan_partitions := {
            topic: partitions
            for topic, partitions in missing_partitions.items()
            if partitions
        }:
            update_end_offsets(
                self.read(spark, ",".join(rescan_partitions)).filter(
                    matches_topic_condition(col("partition_no").isin, rescan_partitions)
                )
            )
        return ends

    def _rows_from(
        self, starts: TopicOffsets, read_fn: Callable[[Topics, str], DataFrame]
    ) -> DataFrame:
        """Read all topics in one scan, since they share files. Per-topic start offsets are still pushed down."""
        topics = ",".join(starts)
        records = read_fn(self.starting_at(topics, min_start_offsets(starts)), topics)
        return (
            records.filter(matches_topic_condition(from_offsets, starts))
            if len(starts) > 1
            else records
        )

    def starting_at(self, topic: str, starts: Mapping[int, int | None]) -> TopicFolder:
        return replace(self, start_offsets=dict(starts))

    def in_offset_order(self, max_records: int) -> TopicFolder:
        """Remove batch limits: files that arrive together are not ordered by offset, so a batch must read them all."""
        return replace(self, max_files_per_batch=None, max_bytes_per_batch=NO_LIMIT)

    def are_unused(self, spark: SparkSession, topics: Sequence[str]) -> bool:
        ends = self._ends(SavedTables(spark, self.path))
        return ends is None or ends.filter(col("topic").isin(list(topics))).isEmpty()

    def holds(self, spark: SparkSession, label: str) -> bool:
        return SavedTables(spark, self.path).has(label)

    def publish(
        self,
        messages: DataFrame,
        label: str | None = None,
        *,
        drop_copies: bool = False,
    ) -> None:
        self._append(
            messages, lambda: _hash_bucket(messages.sparkSession), label, drop_copies
        )

    def publish_in_order(
        self,
        messages: DataFrame,
        label: str | None = None,
        *,
        drop_copies: bool = False,
    ) -> None:
        self._append(
            messages,
            lambda: quantile_bucket(messages, "message_id"),
            label,
            drop_copies,
        )

    def _append(
        self,
        messages: DataFrame,
        lane: Callable[[], Column],
        label: str | None,
        drop_copies: bool,
    ) -> None:
        """Append the messages in one commit, assigning offsets in bucket order from each partition's end offset.

        ``lane`` builds the bucket column. It is called after the shuffle partition count is set, so that the
        number of buckets can scale with the number of tasks.
        """
        spark = messages.sparkSession
        saved = SavedTables(spark, self.path)
        if label is not None and saved.has(label):
            return
        ends = self._ends(saved)
        with saved.commit(label or "run") as commit_dir:
            if ends is not None:
                ends.write.parquet(f"{commit_dir}/{_PREVIOUS_END_OFFSETS_PATH}")
                ends = spark.read.schema(_END_OFFSETS_SCHEMA).parquet(
                    f"{commit_dir}/{_PREVIOUS_END_OFFSETS_PATH}"
                )
            with override_shuffle_partitions(
                spark, estimate_shuffle_partitions(messages)
            ):
                _as_records(messages, lane(), ends, drop_copies).write.parquet(
                    f"{commit_dir}/messages"
                )

    def published(self, spark: SparkSession, headers: str | None = None) -> DataFrame:
        """Read the published messages with their ``message_id``. ``headers`` is the schema of the headers to include."""
        schema = (
            f"{_PUBLISHED_SCHEMA}, headers struct<{headers}>"
            if headers
            else _PUBLISHED_SCHEMA
        )
        return SavedTables(spark, self.path).read("messages", schema)

    def _ends(self, saved: SavedTables) -> DataFrame | None:
        """Return each partition's end offset, or None if the folder is empty. Only the latest commit is read."""
        spark, latest_commit = saved.spark, saved.newest()
        if latest_commit is None:
            return (
                end_offsets(self.read(spark))
                if Location(spark, self.path).child_names()
                else None
            )
        ends = end_offsets(saved.read("messages", MESSAGE_SCHEMA, [latest_commit]))
        if Location(
            spark, f"{latest_commit.path}/{_PREVIOUS_END_OFFSETS_PATH}"
        ).exists():
            ends = ends.unionByName(
                saved.read(
                    _PREVIOUS_END_OFFSETS_PATH, _END_OFFSETS_SCHEMA, [latest_commit]
                )
            )
        return ends.groupBy(*PARTITION_KEYS).agg(
            F.max("next_offset").alias("next_offset")
        )


def _hash_bucket(spark: SparkSession) -> Column:
    """Return a hash bucket for messages that need no ordering, with a few buckets per shuffle partition."""
    return pmod(xxhash64("message_id", lit("lane")), lit(4 * shuffle_partitions(spark)))


def _as_records(
    messages: DataFrame, lane: Column, ends: DataFrame | None, drop_copies: bool
) -> DataFrame:
    """Assign offsets and timestamps to outgoing messages. Each topic partition is numbered by multiple tasks."""
    now = current_timestamp()
    with_partition = messages.withColumn(
        "partition_no", coalesce("partition_no", lit(0))
    )
    start_offsets = (
        None if ends is None else ends.withColumnRenamed("next_offset", "msg_offset")
    )
    with_offsets = with_row_index_single_shuffle(
        with_partition,
        PARTITION_KEYS,
        lane,
        ["message_id"],
        "msg_offset",
        firsts=start_offsets,
        drop_copies=drop_copies,
    )
    return with_offsets.select(
        *RECORD_KEYS,
        "msg_key",
        "msg_value",
        (col("sent_at") if "sent_at" in messages.columns else now).alias("sent_at"),
        now.alias("arrived_at"),
        "message_id",
        *{"headers"}.intersection(messages.columns),
    )


@dataclass(frozen=True)
class KafkaTopics(Topics):
    """Topics on Kafka brokers, accessed through Spark's Kafka connector, which must be on the classpath.

    ``options`` are passed to the connector unchanged. Delivery to Kafka is at least once. Each micro-batch reads
    at most ``max_records_per_batch`` records, which defaults to ``default_batch_records``.
    """

    servers: str
    options: Mapping[str, str] = field(default_factory=dict)
    starting_offsets: str = "earliest"
    max_delay_seconds: int = MAX_DELAY_SECONDS
    may_repeat: bool = False
    max_records_per_batch: int | None = None

    def read_options(self, topics: str | None) -> dict[str, str]:
        subscription = (
            {"subscribePattern": "(?!__).*"}
            if topics is None
            else {"subscribe": ",".join(parse_topic_names(topics))}
        )
        return {
            "kafka.bootstrap.servers": self.servers,
            "startingOffsets": self.starting_offsets,
            "includeHeaders": "true",
            **subscription,
            **self.options,
        }

    def stream_options(self, spark: SparkSession, topics: str | None) -> dict[str, str]:
        if self.max_records_per_batch == NO_LIMIT:
            return self.read_options(topics)
        max_offsets = self.max_records_per_batch or default_batch_records(spark)
        return {"maxOffsetsPerTrigger": str(max_offsets), **self.read_options(topics)}

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "1",
            **self.options,
        }

    def read(self, spark: SparkSession, topics: str | None = None) -> DataFrame:
        return from_kafka_rows(
            spark.read.format("kafka").options(**self.read_options(topics)).load()
        )

    def stream(self, spark: SparkSession, topics: str | None = None) -> DataFrame:
        return from_kafka_rows(
            spark.readStream.format("kafka")
            .options(**self.stream_options(spark, topics))
            .load()
        )

    def log_ends(self, spark: SparkSession, positions: TopicOffsets) -> TopicOffsets:
        return {topic: self._ends_of(spark, topic) for topic in positions}

    def _ends_of(self, spark: SparkSession, topic: str) -> dict[int, int]:
        """Fetch end offsets by running an empty stream, since the connector only exposes them in query progress."""
        noop_writer = (
            self.from_live_end(spark, "")
            .stream(spark, topic)
            .writeStream.format("noop")
        )
        query = noop_writer.trigger(availableNow=True).start(
            checkpointLocation=new_work_folder_path(spark, "log-ends")
        )
        query.awaitTermination()
        ends = json.loads(query.lastProgress.json)["sources"][0]["endOffset"][topic]
        return {
            int(partition_no): end_offset for partition_no, end_offset in ends.items()
        }

    def starting_at(self, topic: str, starts: Mapping[int, int | None]) -> KafkaTopics:
        """Set the start offsets. An offset the brokers have since deleted falls back to the earliest available."""
        offsets = {
            topic: {
                partition_no: _EARLIEST_OFFSET if start is None else start
                for partition_no, start in starts.items()
            }
        }
        return replace(
            self,
            starting_offsets=json.dumps(offsets),
            options={"failOnDataLoss": "false", **self.options},
        )

    def from_live_end(self, spark: SparkSession, checkpoint: str) -> KafkaTopics:
        return replace(self, starting_offsets="latest")

    def in_offset_order(self, max_records: int) -> KafkaTopics:
        return replace(self, max_records_per_batch=max_records)

    def are_unused(self, spark: SparkSession, topics: Sequence[str]) -> bool:
        return not any(
            end_offset
            for topic in topics
            for end_offset in self._ends_of(spark, topic).values()
        )

    def publish(
        self,
        messages: DataFrame,
        label: str | None = None,
        *,
        drop_copies: bool = False,
    ) -> None:
        self._send(to_kafka_rows(messages.distinct() if drop_copies else messages))

    def publish_in_order(
        self,
        messages: DataFrame,
        label: str | None = None,
        *,
        drop_copies: bool = False,
    ) -> None:
        """Write each topic partition from a single task, since Kafka only preserves order per producer."""
        repartitioned = messages.repartition(*PARTITION_KEYS)
        ordered = (
            repartitioned.distinct() if drop_copies else repartitioned
        ).sortWithinPartitions(*PARTITION_KEYS, "message_id")
        self._send(to_kafka_rows(ordered, with_time="sent_at" in messages.columns))

    def _send(self, rows: DataFrame) -> None:
        rows.write.format("kafka").options(**self.write_options()).save()


def from_kafka_rows(rows: DataFrame) -> DataFrame:
    """Convert Kafka connector rows to the message schema.

    A Kafka record has a single timestamp. If the broker assigned it, it is the arrival time; otherwise it is the
    producer's, and the read time is used as the arrival time. A copied message has its send time in a header.
    """
    is_log_append_time = col("timestampType") == _LOG_APPEND_TIME
    sent_at = col("timestamp")
    if "headers" in rows.columns:
        time_header = get(
            F.filter("headers", lambda header: header["key"] == _TIME_HEADER), 0
        )
        micros = time_header["value"].cast("string").try_cast("bigint")
        sent_at = when(time_header.isNull(), sent_at).otherwise(
            timestamp_micros(micros)
        )
    return rows.select(
        "topic",
        col("partition").alias("partition_no"),
        col("offset").alias("msg_offset"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        sent_at.alias("sent_at"),
        when(is_log_append_time, col("timestamp"))
        .otherwise(current_timestamp())
        .alias("arrived_at"),
    )


def _header(name: str, value: Column) -> Column:
    return struct(
        lit(name).alias("key"), value.cast("string").cast("binary").alias("value")
    )


def to_kafka_rows(messages: DataFrame, with_time: bool = False) -> DataFrame:
    """Convert outgoing messages to the Kafka sink schema. Header values are serialized as text."""
    header_names = (
        messages.schema["headers"].dataType.names
        if "headers" in messages.columns
        else []
    )
    headers = [_header(name, col("headers")[name]) for name in header_names]
    if with_time:
        headers.append(_header(_TIME_HEADER, unix_micros("sent_at")))
    return messages.select(
        "topic",
        col("partition_no").alias("partition"),
        col("msg_key").alias("key"),
        col("msg_value").alias("value"),
        *([array(*headers).alias("headers")] if headers else []),
    )


def kerberos_options(
    principal: str, keytab: str, service: str = "kafka"
) -> dict[str, str]:
    """Build connector options for Kerberos authentication. The keytab must be available on every executor."""
    jaas_options = f'useKeyTab=true keyTab="{keytab}" principal="{principal}" useTicketCache=false storeKey=true'
    return {
        "kafka.security.protocol": "SASL_PLAINTEXT",
        "kafka.sasl.kerberos.service.name": service,
        "kafka.sasl.jaas.config": f"com.sun.security.auth.module.Krb5LoginModule required {jaas_options};",
    }


def open_topics(address: str, kafka_options: Mapping[str, str] | None = None) -> Topics:
    """Return Kafka topics for a ``kafka://host:port,host:port`` address, or file-backed topics for any other path."""
    if address.startswith(_KAFKA_SCHEME):
        return KafkaTopics(
            address.removeprefix(_KAFKA_SCHEME), dict(kafka_options or {})
        )
    return TopicFolder(address)


def topic_archive(data_dir: str) -> TopicFolder:
    """Return the archive of all topics in ``data_dir``."""
    return TopicFolder(table_path(data_dir, "topic_records"))
