"""Spark session defaults and temporary configuration overrides."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_STATE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"

IN_MEMORY_STATE_CONF = {
    STATE_STORE_PROVIDER_KEY: f"{_STATE_PACKAGE}.HDFSBackedStateStoreProvider"
}
ROCKSDB_STATE_CONF = {
    STATE_STORE_PROVIDER_KEY: f"{_STATE_PACKAGE}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A stream with a batch handler runs more distinct plans per micro-batch than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_DEFAULT_SQL_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Spark's default timestamp encoding has no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The JVM does not JIT-compile larger methods, such as whole-stage code with one condition per topic partition.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    **ROCKSDB_STATE_CONF,
}


def build_session(
    app_name: str = "staywatch", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying defaults for SQL settings not set by ``options`` or the cluster."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**_STARTUP_CONF, **(options or {})})
        .getOrCreate()
    )
    # In local mode, the default 200 shuffle partitions would make each micro-batch overrun its trigger interval.
    local_conf = (
        {_SHUFFLE_PARTITIONS_KEY: str(spark.sparkContext.defaultParallelism)}
        if is_local(spark)
        else {}
    )
    for key, value in (_DEFAULT_SQL_CONF | local_conf).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings for the jobs and streams started inside the block."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")
