"""Repair chat transcripts with minimum-cost edits so that user and assistant turns alternate.

Rows are indexed in order and split into blocks, so no task has to hold an entire conversation. When a conversation
spans several blocks, each block derives its items independently. These compact summaries are the axioms for deriving
the states at block boundaries, after which each block derives its own edits. Python workers receive only a role
initial and a fault code per row, never the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    call_function,
    coalesce,
    collect_list,
    concat_ws,
    get,
    inline,
    lag,
    lit,
    monotonically_increasing_id,
    regexp_count,
    rtrim,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from staywatch.llm import derivations
from staywatch.llm.derivations import (
    BLANK,
    DUPLICATE,
    INSERT,
    KEEP,
    REROLE,
    SOUND,
    TRUNCATED,
    EditCosts,
)
from staywatch.llm.storage import materialize
from staywatch.llm.tasks import with_arrow_columns, map_groups
from staywatch.operators.lookups import join_lookup

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_SENTENCE_ENDS = [".", "!", "?"]
_FAULT_CODES = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
_BLOCK_KEYS = ["conv_id", "block"]


class RepairResult(NamedTuple):
    """A data quality report for each conversation, and the edits that repair it.

    ``report`` has conv_id; gaps, the count of missing turn numbers between the minimum and maximum; blank, duplicate
    and truncated, the row count for each fault; illegal, the count of invalid role transitions; and cost.

    ``edits`` has conv_id, position (increasing within a conversation), edit (K, R, D or I), cost, the row's turn and
    fault (b, d, t or -), and its role and text after the edit. Deleted rows have null text.
    """

    report: DataFrame
    edits: DataFrame

    def turns(self) -> DataFrame:
        """Return the repaired conversations as (conv_id, position, role, text)."""
        return self.edits.filter(F.col("text").isNotNull()).select(
            "conv_id", "position", "role", "text"
        )


def _digest() -> Column:
    return substring(unhex(sha2("text", 256)), 1, 16).alias("digest")


def _index_and_flag_turns(rows: DataFrame) -> DataFrame:
    """Add an increasing index ``place`` and a ``fault`` code to each row, and replace its text with a digest."""
    trimmed = rtrim("text", lit(_WHITE_SPACE))
    is_truncated = ~substring(trimmed, -1, 1).isin(_SENTENCE_ENDS)
    text_fault = (
        when(trimmed == "", BLANK)
        .when(is_truncated, TRUNCATED)
        .otherwise(SOUND)
        .alias("fault")
    )
    # Salt the sort key with the input partition id so that duplicate rows do not skew a single range partition.
    ordered = rows.withColumn("task", spark_partition_id()).orderBy(
        "conv_id", "turn", "role", "text", "task"
    )
    row_index = monotonically_increasing_id().alias("place")
    indexed = materialize(
        ordered.select("conv_id", row_index, "turn", "role", _digest(), text_fault),
        "ordered-turns",
    )

    dedup_keys = ["conv_id", "role", "digest"]
    bounds = F.min("place").alias("first"), F.max("place").alias("last")
    duplicates = (
        indexed.filter(F.col("fault") != BLANK)
        .groupBy(*dedup_keys)
        .agg(*bounds)
        .filter("first < last")
        .drop("last")
    )
    fault = when(F.col("place") > F.col("first"), DUPLICATE).otherwise(F.col("fault"))
    return join_lookup(
        indexed, materialize(duplicates, "repeated-turns"), dedup_keys, "left"
    ).withColumn("fault", fault)


def _group_into_blocks(indexed: DataFrame, block_turns: int) -> DataFrame:
    """Collect sorted ``rows`` per (conv_id, block), with one character per row in ``initials`` and ``faults``."""
    initial = substring("role", 1, 1)
    initial = when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial")
    block = call_function("div", F.col("place"), lit(block_turns)).alias("block")
    rows = sort_array(
        collect_list(struct("place", "turn", "role", "digest", "fault", initial))
    )
    code_columns = {
        "initials": array_join("rows.initial", ""),
        "faults": array_join("rows.fault", ""),
    }
    return (
        indexed.groupBy("conv_id", block)
        .agg(rows.alias("rows"))
        .withColumns(code_columns)
    )


def _derive_items(costs: EditCosts, *columns: pa.Array) -> dict:
    return {
        "items": [
            derivations.block_items(costs, *row)
            for row in zip(*(col.to_pylist() for col in columns))
        ]
    }


def _derive_boundary_states(rows: Iterator[tuple]) -> Iterator[tuple]:
    conv_ids, blocks, items = zip(*rows)
    return zip(conv_ids, blocks, *zip(*derivations.block_boundary_states(items)))


def _derive_steps(costs: EditCosts, *columns: pa.Array) -> dict:
    return {
        "steps": [
            derivations.min_cost_repair(costs, *row)
            for row in zip(*(col.to_pylist() for col in columns))
        ]
    }


def _with_repair_steps(blocks: DataFrame, costs: EditCosts) -> DataFrame:
    """Add each block's ``steps`` in the minimum-cost repair of its conversation."""
    code_columns = F.col("initials"), F.col("faults")
    block_ranges = blocks.groupBy("conv_id").agg(
        F.min("block").alias("first"), F.max("block").alias("last")
    )
    split_convs = join_lookup(
        blocks,
        materialize(block_ranges.filter("first < last"), "split-conversations"),
        ["conv_id"],
    )
    is_last = F.col("block") == F.col("last")
    split_convs = with_arrow_columns(
        split_convs,
        partial(_derive_items, costs),
        "items array<array<bigint>>",
        *code_columns,
        is_last,
    )
    schema = f"conv_id {blocks.schema['conv_id'].dataType.simpleString()}, block bigint, entry int, exit int"
    boundaries = map_groups(
        split_convs.select(*_BLOCK_KEYS, "items"),
        ["conv_id"],
        ["block"],
        _derive_boundary_states,
        schema,
    )

    blocks_with_states = join_lookup(
        blocks, materialize(boundaries, "block-borders"), _BLOCK_KEYS, "left"
    )
    states = coalesce("entry", lit(derivations.START)), coalesce(
        "exit", lit(derivations.DONE)
    )
    schema = "steps array<struct<edit: string, row: int, role: string, cost: bigint>>"
    return with_arrow_columns(
        blocks_with_states,
        partial(_derive_steps, costs),
        schema,
        *code_columns,
        *states,
    )


def _build_report(blocks: DataFrame) -> DataFrame:
    def count_illegal_transitions(initials: Column) -> Column:
        return regexp_count(initials, lit("(?!su|ua|au).(?=.)"))

    turns = array_distinct(array_compact("rows.turn"))
    metrics = {
        name: regexp_count("faults", lit(code)) for name, code in _FAULT_CODES.items()
    }
    metrics["illegal"] = count_illegal_transitions(F.col("initials"))
    metrics["cost"] = aggregate(
        "steps.cost", lit(0).cast("bigint"), lambda total, cost: total + cost
    )
    summaries = blocks.select(
        *_BLOCK_KEYS,
        array_min(turns).alias("low"),
        array_max(turns).alias("high"),
        size(turns).alias("turns"),
        substring("initials", 1, 1).alias("opener"),
        substring("initials", -1, 1).alias("closer"),
        *(value.alias(name) for name, value in metrics.items()),
    )
    window = Window.partitionBy("conv_id").orderBy("block")
    boundary_adjustments = {
        "turns": F.col("turns")
        - when(lag("high").over(window) == F.col("low"), 1).otherwise(0),
        "illegal": F.col("illegal")
        + count_illegal_transitions(
            concat_ws("", lag("closer").over(window), "opener")
        ),
    }
    gaps = coalesce(F.max("high") - F.min("low") + 1 - F.sum("turns"), lit(0)).alias(
        "gaps"
    )
    totals = (F.sum(name).alias(name) for name in metrics)
    return (
        summaries.withColumns(boundary_adjustments)
        .groupBy("conv_id")
        .agg(gaps, *totals)
    )


def _build_edits(blocks: DataFrame, rows: DataFrame, block_turns: int) -> DataFrame:
    def build_edit_struct(step: Column, index: Column) -> Column:
        row = get("rows", step["row"])
        # A block has at most one insert before each row, and two at its end.
        position = F.col("block") * (2 * block_turns + 2) + index
        return struct(
            position.alias("position"),
            *(step[name].alias(name) for name in ("edit", "cost")),
            *(row[name].alias(name) for name in ("turn", "fault", "digest")),
            coalesce(step["role"], row["role"]).alias("role"),
        )

    edits = blocks.select("conv_id", inline(transform("steps", build_edit_struct)))
    texts = rows.select("conv_id", _digest(), "text").dropDuplicates(
        ["conv_id", "digest"]
    )
    is_retained = F.col("edit").isin(KEEP, REROLE)
    inserts_and_deletes = edits.filter(~is_retained).withColumn(
        "text", when(F.col("edit") == INSERT, "")
    )
    return inserts_and_deletes.unionByName(
        edits.filter(is_retained).join(texts.hint("merge"), ["conv_id", "digest"])
    ).drop("digest")


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), block_turns: int = 1024
) -> RepairResult:
    """Repair (conv_id, turn, role, text) rows by keeping, deleting or inserting turns and reassigning roles.

    A repaired conversation is either empty or an optional system turn followed by user/assistant pairs. Roles are
    identified by their first letter. A row's fault is the first that applies: blank (whitespace only), duplicate (same
    role and text as an earlier row) or truncated (does not end in . ! or ?). Blank and duplicate rows are always
    deleted. Inserted turns have empty text. Cost ties go to the lexicographically smallest sequence of edit codes.
    ``block_turns`` bounds per-task memory and never changes the result.

    Rows are ordered by turn (nulls first), then role and text, so a repeated row is flagged as a duplicate. A null role
    or text is treated as empty, and texts are compared without truncation. Rows with a null conv_id are dropped.
    Empty input yields empty results, and other columns are ignored regardless of their names.
    """
    filled_columns = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    rows = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id", F.col("turn").cast("bigint"), *filled_columns
    )
    blocks = materialize(
        _group_into_blocks(_index_and_flag_turns(rows), block_turns), "turn-blocks"
    )
    blocks = materialize(_with_repair_steps(blocks, costs), "repaired-blocks")
    return RepairResult(_build_report(blocks), _build_edits(blocks, rows, block_turns))
