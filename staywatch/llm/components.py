"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when

from staywatch.llm.storage import materialize
from staywatch.llm.tasks import map_rows
from staywatch.operators.lookups import join_salted


def _contract_edges(
    task_links: int, links: Iterator[tuple[int, int]]
) -> Iterator[tuple[int, int]]:
    """Contract each batch of ``task_links`` edges into stars with union-find, preserving connectivity."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parent
        return node

    while batch := list(islice(links, task_links)):
        for edge in batch:
            low, high = sorted(map(find_root, edge))
            parents[high] = low
        yield from (
            (node, find_root(node)) for node in parents if find_root(node) != node
        )
        parents.clear()


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = join_salted(edges, grandparents, ["parent"], "left")
    return joined.select("node", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node, and all its other parents, to its minimum parent."""
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return edges.join(_min_parents(edges), "node").select(
        child.alias("node"), col("lowest").alias("parent")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node has at most one parent and every parent is a root."""
    endpoints = array(
        *(
            struct(col(name).alias("id"), lit(int(name == "node")).alias("up"))
            for name in edges.columns
        )
    )
    degrees = (
        edges.select(inline(endpoints))
        .groupBy("id")
        .agg(F.sum("up").alias("up"), count("*").alias("ends"))
    )
    return degrees.filter("up > 0 AND ends > 1").count() == 0


def connected_components(links: DataFrame, task_links: int = 250_000) -> DataFrame:
    """Return (node, parent) for each non-root node, where parent is the minimum id in its component.

    ``links`` is an edge list with two id columns. Each task first contracts ``task_links`` edges at a time to reduce
    the number of iterations, which is logarithmic in the component size. Each iteration aggregates before shuffling
    and salts high-degree parents, so no task holds a node's entire neighbourhood.
    """
    links = materialize(links, "links")
    coalesced = links.coalesce(math.ceil(links.count() / task_links) or 1)
    edges = materialize(
        map_rows(
            coalesced,
            partial(_contract_edges, task_links),
            "node bigint, parent bigint",
        ),
        "links",
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct(), "links")
    return edges
