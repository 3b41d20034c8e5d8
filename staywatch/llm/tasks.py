"""Run Python functions on Arrow batches of text inside Spark tasks, with bounded memory."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staywatch.sources.storage import Location, shared_folder

# Intermediate arrays are many times larger than the input text, so batches are sliced to about this many bytes.
SLICE_BYTES = 2 << 20
_ROW_BYTES = 64
_PACKAGE = Path(__file__).resolve().parents[1]
_ARCHIVE = f"{_PACKAGE.name}-modules.zip"


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors so they can import it even if it is not installed there."""
    sc = spark.sparkContext
    if not _PACKAGE.is_dir() or any(name.endswith(_ARCHIVE) for name in sc.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(_PACKAGE.rglob("*.py")):
            archive.write(module, module.relative_to(_PACKAGE.parent))
    target = Location(
        spark,
        f"{shared_folder(spark).rstrip('/')}/modules-{uuid.uuid4().hex}/{_ARCHIVE}",
    )
    target.write_bytes(buffer.getvalue())
    sc.addPyFile(target.path)


def _slice_columns(columns: Sequence[pa.Array]) -> Iterator[list[pa.Array]]:
    """Split the columns at row boundaries into slices of about ``SLICE_BYTES`` of text each."""
    row_sizes = np.full(len(columns[0]), _ROW_BYTES)
    for column in columns:
        if column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff(np.cumsum(row_sizes) // SLICE_BYTES, prepend=-1)
    ).tolist()
    for start, end in zip(starts, [*starts[1:], len(row_sizes)]):
        yield [column.slice(start, end - start) for column in columns]


def _to_arrow_array(values: Any, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def with_arrow_columns(
    rows: DataFrame,
    compute: Callable[..., Mapping[str, Any]],
    schema: str,
    *inputs: Column,
) -> DataFrame:
    """Add the columns in ``schema`` by calling ``compute`` with one Arrow array for each of ``inputs``.

    Only the input columns are serialized to Python, and there is no shuffle.
    """
    ship_package(rows.sparkSession)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(output_schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for columns in _slice_columns(batch.flatten()):
                outputs = compute(*columns)
                yield pa.StructArray.from_arrays(
                    [_to_arrow_array(outputs[f.name], f.type) for f in fields],
                    fields=fields,
                )

    # Mark the UDF as nondeterministic so that a filter on its result does not make Spark evaluate it twice.
    udf = arrow_udf(process_batches, output_schema).asNondeterministic()
    result_col = f"_{uuid.uuid4().hex}"
    input_struct = struct(
        *(column.alias(f"input_{index}") for index, column in enumerate(inputs))
    )
    with_result = rows.withColumn(result_col, udf(input_struct)).drop(
        *output_schema.names
    )
    return with_result.select("*", f"{result_col}.*").drop(result_col)


def _batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for columns in _slice_columns(batch.columns):
            yield from zip(*(column.to_pylist() for column in columns))


def _rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    def build_batch(buffer: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            [pa.array(values, f.type) for values, f in zip(zip(*buffer), schema)],
            schema=schema,
        )

    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += _ROW_BYTES + sum(
            len(value) for value in row if isinstance(value, (str, bytes, list))
        )
        if buffer_size >= SLICE_BYTES:
            yield build_batch(buffer)
            buffer, buffer_size = [], 0
    if buffer:
        yield build_batch(buffer)


def map_rows(
    rows: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream the rows of each partition through ``func``, as tuples."""
    ship_package(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return rows.mapInArrow(
        lambda batches: _rows_to_batches(func(_batches_to_rows(batches)), arrow_schema),
        schema,
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Stream each group's rows, sorted by ``order_by``, through ``func`` without buffering the whole group."""
    key_indices = [rows.columns.index(key) for key in keys]

    def process_partition(partition: Iterator[tuple]) -> Iterator[tuple]:
        for _, group in groupby(
            partition, lambda row: [row[index] for index in key_indices]
        ):
            yield from func(group)

    return map_rows(
        rows.repartition(*keys).sortWithinPartitions(*keys, *order_by),
        process_partition,
        schema,
    )


def _split_batches_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    for batch in batches:
        key_values = np.column_stack([batch[key].to_numpy() for key in keys])
        boundaries = [
            0,
            *(np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1),
            len(batch),
        ]
        yield from (
            (key_values[start].tolist(), batch[start:end])
            for start, end in zip(boundaries, boundaries[1:])
        )


def map_tables(
    rows: DataFrame,
    keys: Sequence[str],
    compute: Callable[[pa.Table], pa.Table],
    schema: str,
    groups: int = 0,
) -> DataFrame:
    """Pass each group to ``compute`` as one Arrow table. Groups must be of bounded size and keys must be integers.

    For a single key of consecutive group ids, set ``groups`` to the group count to run each group in its own task.
    """
    ship_package(rows.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(
            _split_batches_by_key(batches, keys), lambda keyed_batch: keyed_batch[0]
        ):
            yield from compute(
                pa.Table.from_batches(batch for _, batch in group)
            ).to_batches(SLICE_BYTES // _ROW_BYTES)

    partitioned = (
        rows.repartitionById(groups, col(*keys).cast("int"))
        if groups
        else rows.repartition(*keys)
    )
    return partitioned.sortWithinPartitions(*keys).mapInArrow(process_partition, schema)
