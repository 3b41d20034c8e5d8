"""Helpers to read input tables, materialize intermediate results, collect in batches and select documents by id."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from staywatch.operators.ordered import with_preceding_aggregates
from staywatch.session import settings, shuffle_partitions
from staywatch.sources.storage import new_work_folder_path
from staywatch.sources.tables import table_path

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_ID_BYTES = 16


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages``, ``benchmark`` or ``conversations`` table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, table))


def materialize_at(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new directory on shared storage, clean up its shuffle files, and read it back."""
    with settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in a new work directory. The result survives executor loss."""
    return materialize_at(df, new_work_folder_path(df.sparkSession, label))


def collect_text_batches(df: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    """Collect all rows to the driver in one or more batches, each limited to ``max_bytes`` of ``text`` plus one row."""
    bucket = pmod(xxhash64(*df.columns), lit(shuffle_partitions(df.sparkSession)))
    row_bytes = octet_length("text").cast("bigint") + _ID_BYTES
    with_offsets = with_preceding_aggregates(
        df, [], bucket, ["text"], before=(F.sum, row_bytes)
    )
    batch_col = floor(coalesce("before", lit(0)) / max_bytes).alias("block")
    batched = materialize(with_offsets.select(*df.columns, batch_col), "text-blocks")
    for (batch_id,) in sorted(batched.select("block").distinct().collect()) or [(0,)]:
        yield batched.filter(col("block") == batch_id).drop("block").toArrow()


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows with a null id and replacing null text with an empty string."""
    return docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("bigint").alias("doc_id"),
        coalesce("text", lit("")).alias("text"),
    )


def select_documents_by_id(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each ``doc_id`` in ``ids``. The other columns may have any names.

    The ids grow with the corpus, so they are never broadcast. The texts are shuffled once, for a sort-merge join
    that can spill to disk.
    """
    packed = docs.select("doc_id", struct("*").alias("row"))
    matched = packed.join(ids.select("doc_id").hint("merge"), "doc_id", "left_semi")
    return matched.dropDuplicates(["doc_id"]).select("row.*")
