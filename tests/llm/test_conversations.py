"""Tests for conversation repair. All chat turns are synthetic."""

from __future__ import annotations

import random
from itertools import product

import pytest
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    left,
    lit,
    sort_array,
    struct,
    when,
)

from staywatch.llm.conversations import repair_conversations
from staywatch.llm.derivations import (
    EditCosts,
    block_boundary_states,
    block_items,
    min_cost_repair,
)
from staywatch.llm.queries import repaired_conversations, summarise_repairs
from tests.llm.corpora import EDGE_CASE_TEXTS
from tests.llm.transcripts import (
    VALID_ROLE_PATTERN,
    find_min_cost_repair,
    detect_faults,
    summarize_conversations,
)
from tests.tables import collect_sorted_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
COSTS = EditCosts()


def cost_and_audit(steps):
    return sum(step.cost for step in steps), "".join(step.edit for step in steps)


def random_turns(rng, conv_ids, max_turns):
    roles = ["user", "assistant"] * 4 + ["system", "tool", "agent", "User", "", None]
    texts = ["Hi.", "Why? \n", "No!", "cut", "é. x", *EDGE_CASE_TEXTS[:8]]
    return [
        (
            conv_id,
            rng.choice([None, *range(-2, max_turns)]),
            rng.choice(roles),
            rng.choice([*texts, f"{n}.", f"{n}!"]),
        )
        for conv_id in conv_ids
        for n in range(rng.randint(1, max_turns))
    ]


def test_finds_min_cost_repair_for_all_short_conversations():
    turn_templates = list(
        product(["system", "user", "assistant", "x"], ["{}.", "{}", ""])
    )
    for length in range(4):
        for sequence in product(turn_templates, repeat=length):
            rows = [(role, text.format(i)) for i, (role, text) in enumerate(sequence)]
            steps = min_cost_repair(
                COSTS, "".join(role[0] for role, _ in rows), detect_faults(rows)
            )
            assert cost_and_audit(steps) == find_min_cost_repair(rows)[:2]


@pytest.mark.parametrize("costs", [COSTS, EditCosts(1, 1, 1, 0), EditCosts(0, 0, 5, 0)])
def test_blockwise_repair_matches_full_conversation_repair(costs):
    rng = random.Random(1)
    for _ in range(150):
        length, block_size = rng.randint(1, 40), rng.randint(1, 7)
        role_codes, faults = "".join(rng.choices("uuaasx", k=length)), "".join(
            rng.choices("----tbd", k=length)
        )
        blocks = [
            (role_codes[start : start + block_size], faults[start : start + block_size])
            for start in range(0, length, block_size)
        ]
        items = [
            block_items(costs, *block, block_number == len(blocks))
            for block_number, block in enumerate(blocks, start=1)
        ]
        block_repairs = [
            min_cost_repair(costs, *block, *boundary_states)
            for block, boundary_states in zip(blocks, block_boundary_states(items))
        ]
        assert cost_and_audit(sum(block_repairs, [])) == cost_and_audit(
            min_cost_repair(costs, role_codes, faults)
        )


def test_edit_costs_determine_selected_repair():
    assert cost_and_audit(min_cost_repair(COSTS, "uu", "--")) == (2, "KR")
    assert cost_and_audit(min_cost_repair(EditCosts(rerole=9), "uu", "--")) == (
        4,
        "KIKI",
    )
    assert cost_and_audit(
        min_cost_repair(EditCosts(rerole=9, delete=1), "uu", "--")
    ) == (2, "DD")
    with pytest.raises(ValueError, match="must cost something"):
        EditCosts(insert=0)


def test_repair_returns_expected_report_edits_and_turns(spark):
    rows = [("c", 0, "assistant", "Hello."), ("c", 1, "user", " ")]
    rows += [
        ("c", 4, "user", "Is it"),
        ("c", 4, "user", "Is it"),
        ("c", 5, "user", "Yes."),
    ]
    repairs = repair_conversations(
        spark.createDataFrame(rows, ["conv_id", "turn", "role", "text"])
    )
    assert collect_sorted_rows(repairs.report) == [("c", 2, 1, 1, 1, 3, 11)]
    assert [edit[2:] for edit in collect_sorted_rows(repairs.edits)] == [
        ("I", 2, None, None, "user", ""),
        ("K", 0, 0, "-", "assistant", "Hello."),
        ("D", 3, 1, "b", "user", None),
        ("K", 1, 4, "t", "user", "Is it"),
        ("D", 3, 4, "d", "user", None),
        ("R", 2, 5, "-", "assistant", "Yes."),
    ]
    assert [turn[3] for turn in collect_sorted_rows(repairs.turns())] == [
        "",
        "Hello.",
        "Is it",
        "Yes.",
    ]


def test_summaries_match_brute_force_on_edge_cases(spark):
    rows = random_turns(random.Random(2), [None, *range(150)], 12)
    rows += [
        (-1, 0, "user", "long " * 600_000 + suffix) for suffix in ("a.", "b.", "b.")
    ]
    conflicting_columns = {
        name: lit("own")
        for name in ("place", "task", "digest", "fault", "block", "cost", "a.b")
    }
    assert collect_sorted_rows(
        summarise_repairs(
            spark.createDataFrame(rows, TURNS_SCHEMA).withColumns(conflicting_columns)
        )
    ) == summarize_conversations(rows)


@pytest.mark.parametrize("block_turns", [1, 7])
def test_repair_is_independent_of_block_size(spark, block_turns):
    rows = (
        random_turns(random.Random(block_turns), range(12), 80)
        + [(3, 5, "user", "Again.")] * 60
    )
    report_df, edits_df = repair_conversations(
        spark.createDataFrame(rows, TURNS_SCHEMA), block_turns=block_turns
    )
    expected = summarize_conversations(rows)
    assert collect_sorted_rows(report_df) == [row[:7] for row in expected]
    assert "".join(edit[2] for edit in collect_sorted_rows(edits_df)) == "".join(
        row[7] for row in expected
    )


def test_repairs_conversation_spanning_multiple_blocks(spark):
    role = when(col("id") % 2 == 0, "user").otherwise("assistant")
    turns_df = (
        spark.range(30_000)
        .filter("id % 1000 != 7")
        .select(lit(1), "id", role, concat("id", lit(".")))
    )
    [row] = summarise_repairs(
        turns_df.toDF("conv_id", "turn", "role", "text")
    ).collect()
    assert (row.gaps, row.illegal, row.cost, row.audit) == (
        30,
        30,
        60,
        ("K" * 7 + "I" + "K" * 992) * 30,
    )


def test_repaired_sample_has_valid_role_order_and_empty_input_returns_no_rows(
    spark, sample_dir
):
    role_codes = sort_array(
        collect_list(struct("position", left("role", lit(1)).alias("initial")))
    )["initial"]
    role_sequences = (
        repaired_conversations(spark, sample_dir)
        .groupBy("conv_id")
        .agg(array_join(role_codes, ""))
        .collect()
    )
    assert len(role_sequences) > 90 and all(
        VALID_ROLE_PATTERN.fullmatch(roles) for _, roles in role_sequences
    )
    assert summarise_repairs(spark.createDataFrame([], TURNS_SCHEMA)).collect() == []
