"""Extract the main text of web pages by diffing each page against those with the nearest URLs on the same host.

Pages of one site share a template. All lines of a page are aligned with each neighbour's by a longest common
subsequence (LCS), and lines that match in both of the two nearest neighbours are removed. Neighbours that are
near-duplicates of the page are ignored. Articles also quote each other, so a line of body text is removed only if
every remaining neighbour contains it.

Markup heuristics then handle what diffing cannot detect: adverts, comments, and pages without a neighbour.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from itertools import groupby
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    collect_set,
    explode,
    lag,
    lead,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    spark_partition_id,
    struct,
    trim,
    xxhash64,
)

from staywatch.llm.furniture import remove_boilerplate
from staywatch.llm.html_lines import Line, Page
from staywatch.llm.storage import materialize
from staywatch.llm.tasks import with_arrow_columns
from staywatch.operators.lookups import join_lookup

# On a small site, two articles share a paragraph too often for that alone to identify template text.
MIN_MATCHING_NEIGHBOURS = 3

_URL_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*)([^#]*)"
_TRACKING_PARAM_PATTERN = r"(?<=[?&])(?:utm_[a-z]+|ref|fbclid|gclid)=[^&]*&?"
_VERSION_KEYS = ["host", "path", "version"]
_FIELD_SEPARATOR = re.compile(" [·•|›»] ")
# A shared line matching this pattern is a site notice, regardless of how few pages share it.
_NOTICE_PATTERN = re.compile(
    r"subscri|newsletter|sign up|cookies|all rights reserved", re.IGNORECASE
)


class ExtractionResult(NamedTuple):
    """A page's main text, with the number of lines removed by diffing and then by markup heuristics."""

    text: str
    n_template_lines: int
    n_marked_lines: int


def _host_and_path() -> list[Column]:
    """Parse ``url`` into host and path (with its query, minus tracking parameters). Both are empty if unknown."""
    url = coalesce(trim("url"), lit(""))
    path = regexp_replace(
        regexp_replace(
            regexp_extract(url, _URL_PATTERN, 2), _TRACKING_PARAM_PATTERN, ""
        ),
        "[/?&]+$",
        "",
    )
    return [
        lower(regexp_extract(url, _URL_PATTERN, 1)).alias("host"),
        path.alias("path"),
    ]


def lcs_indices(left: Sequence[int], right: Sequence[int]) -> set[int]:
    """Return the indices in ``left`` of a longest common subsequence with ``right``.

    Each row of the dynamic programming table is encoded as one integer, with a zero bit wherever the row increases
    (Hyyrö, 2004). To limit memory on long pages, only checkpoint rows are stored and the rest are recomputed
    during backtracking.
    """
    common = set(left).intersection(right)
    indices = [i for i, item in enumerate(left) if item in common]
    columns = [item for item in right if item in common]
    if [left[i] for i in indices] == columns:
        return set(indices)
    positions: dict[int, list[int]] = {}
    for column, item in enumerate(columns):
        positions.setdefault(item, []).append(column)
    full_mask = (1 << len(columns)) - 1
    cached_masks = {
        item: sum(1 << column for column in occurrences)
        for item, occurrences in positions.items()
        if len(occurrences) > 16
    }

    def compute_rows(row: int, block_indices: Iterable[int]) -> list[int]:
        rows = [row]
        for i in block_indices:
            matches = row & (
                cached_masks.get(left[i])
                or sum(1 << column for column in positions[left[i]])
            )
            rows.append(row := ((row + matches) | (row - matches)) & full_mask)
        return rows

    stride = int(len(indices) ** 0.5) + 1
    blocks = [
        indices[start : start + stride] for start in range(0, len(indices), stride)
    ]
    checkpoints = [full_mask]
    for block in blocks[:-1]:
        checkpoints.append(compute_rows(checkpoints[-1], block)[-1])
    aligned, remaining_mask = set(), full_mask
    for block, first_row in zip(reversed(blocks), reversed(checkpoints)):
        rows = compute_rows(first_row, block)
        for i, previous_row, current_row in zip(
            reversed(block), reversed(rows[:-1]), reversed(rows[1:])
        ):
            increments = ~current_row & remaining_mask
            if increments.bit_count() > (~previous_row & remaining_mask).bit_count():
                aligned.add(i)
                remaining_mask = (1 << (increments.bit_length() - 1)) - 1
    return aligned


def _build_outline(page: Page) -> tuple[list[int], list[range]]:
    """Return the hashes used for alignment, and the range of lines that each covers.

    Templates have slots whose content changes on every page. Outside articles, a list of links is therefore hashed as
    one item regardless of its content, and a delimited line, such as "© Site · motto of the day", is
    hashed by its first field.
    """

    def group_key(indexed_line: tuple[int, Line]) -> tuple[str, int]:
        i, line = indexed_line
        if line.only_links and line.tag == "li" and not line.in_article:
            return f"\n{line.path}", -1 - line.parent
        first, *rest = _FIELD_SEPARATOR.split(line.text, maxsplit=1)
        return (
            f"{first}\n{line.path}"
            if rest and not line.in_article and line.tag != "h1"
            else line.text
        ), i

    hashes, spans = [], []
    for (text, _), group in groupby(enumerate(page.lines), group_key):
        indices = [i for i, _ in group]
        hashes.append(xxhash.xxh3_64_intdigest(text.encode()) >> 1)
        spans.append(range(indices[0], indices[-1] + 1))
    return hashes, spans


def _body_text_indices(
    lines: Sequence[Line], indices: Iterable[int], shared: set[int]
) -> list[int]:
    """Filter ``indices`` to article lines, and ``p`` or ``h1`` lines in inner containers with an unshared paragraph."""
    containers = {
        line.parent
        for i, line in enumerate(lines)
        if line.tag == "p" and i not in shared
    }
    containers -= {line.parent for line in lines[:1] if line.parent == lines[-1].parent}
    return [
        i
        for i in indices
        if lines[i].in_article
        or lines[i].tag in ("p", "h1")
        and lines[i].parent in containers
    ]


def _is_duplicate_page(
    page: Page, content_indices: Sequence[int], shared: set[int]
) -> bool:
    """Check whether the lines shared with a neighbour cover all content, or the headline and most of the body text."""
    lines = page.lines
    if shared.issuperset(content_indices):
        return not remove_boilerplate(
            page, [i for i in range(len(lines)) if i not in shared]
        )
    if any(lines[i].tag == "h1" and i not in shared for i in content_indices):
        return False
    body_indices = (
        i
        for i in _body_text_indices(lines, content_indices, shared)
        if not _NOTICE_PATTERN.search(lines[i].text)
    )
    return (
        sum(len(lines[i].text) * (1 if i in shared else -1) for i in body_indices) > 0
    )


def _find_template_lines(
    page: Page, alignments: Sequence[set[int]], min_neighbours: int
) -> set[int]:
    lines = page.lines
    content_indices = remove_boilerplate(page, range(len(lines)))
    if not (
        valid_alignments := [
            shared
            for shared in alignments
            if not _is_duplicate_page(page, content_indices, shared)
        ]
    ):
        return set()
    candidates = set.intersection(*valid_alignments[:2])
    shared_by_all = (
        set.intersection(*valid_alignments)
        if len(valid_alignments) >= min_neighbours
        else set()
    )
    ambiguous = _body_text_indices(lines, candidates - shared_by_all, candidates)
    return candidates - {
        i for i in ambiguous if not _NOTICE_PATTERN.search(lines[i].text)
    }


def extract_page_text(
    markup: str,
    alignments: Iterable[Iterable[int]] = (),
    min_neighbours: int = MIN_MATCHING_NEIGHBOURS,
) -> ExtractionResult:
    """Extract a page's main text, given the outline indices that align with each neighbour, nearest first."""
    page = Page(markup)
    _, spans = _build_outline(page)
    template_indices = _find_template_lines(
        page,
        [{i for item in items for i in spans[item]} for items in alignments],
        min_neighbours,
    )
    remaining_indices = [i for i in range(len(page.lines)) if i not in template_indices]
    content_indices = remove_boilerplate(page, remaining_indices)
    return ExtractionResult(
        "\n\n".join(page.lines[i].text for i in content_indices),
        len(template_indices),
        len(remaining_indices) - len(content_indices),
    )


def _build_outlines(markups: pa.Array) -> dict:
    return {
        "outline": [
            _build_outline(Page(markup))[0]
            for markup in markups.fill_null("").to_pylist()
        ]
    }


def _align(pages: pa.Array, neighbours: pa.Array) -> dict:
    def align_page(page: dict, page_neighbours: list[dict]) -> list[list[int]]:
        page_neighbours.sort(
            key=lambda neighbour: -len(commonprefix([page["path"], neighbour["path"]]))
        )
        return [
            sorted(lcs_indices(page["outline"], neighbour["outline"]))
            for neighbour in page_neighbours
        ]

    return {
        "alignments": [
            align_page(page.as_py(), page_neighbours.as_py())
            for page, page_neighbours in zip(pages, neighbours)
        ]
    }


def _with_neighbours(versions_df: DataFrame, radius: int) -> DataFrame:
    """Pair each version (``page``) with its same-host neighbours within ``radius`` rows (``beside``), closest first.

    Versions are range-partitioned, so a large host spans many tasks. Boundary rows are replicated to nearby
    partitions, which makes the result independent of the partition boundaries.
    """
    columns = [spark_partition_id().alias("range"), struct("*").alias("page")]
    partitioned_df = materialize(
        versions_df.repartitionByRange(*_VERSION_KEYS).select(*columns),
        "address-ranges",
    )
    sort_keys = [f"page.{name}" for name in _VERSION_KEYS]
    partition_window = Window.partitionBy("range").orderBy(*sort_keys)
    is_boundary = (
        lag("range", radius).over(partition_window).isNull()
        | lead("range", radius).over(partition_window).isNull()
    )
    target_partitions = collect_set("range").over(
        Window.orderBy(*sort_keys).rowsBetween(-radius, radius)
    )
    boundary_df = (
        partitioned_df.withColumn("is_edge", is_boundary)
        .filter("is_edge")
        .withColumn("borrowers", target_partitions)
    )
    replicated_df = boundary_df.select(
        explode(array_remove("borrowers", col("range"))).alias("range"), "page"
    )
    combined_df = partitioned_df.withColumn("own", lit(True)).unionByName(
        replicated_df.withColumn("own", lit(False))
    )
    neighbour_columns = (
        shift("page", offset).over(partition_window)
        for offset in range(1, radius + 1)
        for shift in (lag, lead)
    )
    paired_df = combined_df.withColumn("beside", array(*neighbour_columns)).filter(
        "own"
    )
    return paired_df.select(
        "page",
        F.filter(
            "beside", lambda neighbour: neighbour["host"] == col("page.host")
        ).alias("beside"),
    )


def extract_main_text(
    pages: DataFrame, radius: int = 4, min_neighbours: int = MIN_MATCHING_NEIGHBOURS
) -> DataFrame:
    """Extract the main text for each row of ``page_id``, ``url`` and ``html``.

    The result has ``page_id``, ``url``, ``text``, ``n_template_lines`` and ``n_marked_lines``. The text is the page's
    remaining blocks in order, joined by two newlines; it is empty for null HTML.

    A page's neighbours are the ``radius`` pages before and after it in path order. They are ranked by longest common
    path prefix, with ties broken by row distance and then in favour of the earlier row. Removing a line of body text
    requires at least ``min_neighbours`` matches, unless it looks like a site notice. Rows with the same normalised
    URL and HTML count as one neighbour.

    Pages without a host or a neighbour use markup heuristics only. Pages are never truncated. Every input row produces
    an output row, including duplicates and rows with a null id. Empty input gives empty output, and other columns are
    ignored.
    """
    keyed_df = pages.select(
        "page_id", "url", "html", *_host_and_path(), xxhash64("html").alias("version")
    )
    outlines_df = with_arrow_columns(
        keyed_df.filter("host != '' AND html != ''"),
        _build_outlines,
        "outline array<bigint>",
        col("html"),
    )
    versions_df = materialize(
        outlines_df.groupBy(*_VERSION_KEYS).agg(F.first("outline").alias("outline")),
        "page-outlines",
    )
    paired_df = _with_neighbours(versions_df, radius)
    aligned_df = with_arrow_columns(
        paired_df, _align, "alignments array<array<int>>", col("page"), col("beside")
    )
    aligned_df = materialize(
        aligned_df.select("page.*", "alignments").drop("outline"), "page-alignments"
    )

    def extract_batch(markups: pa.Array, alignments: pa.Array) -> dict:
        rows = zip(markups.to_pylist(), alignments.to_pylist())
        results = (
            extract_page_text(markup or "", page_alignments or [], min_neighbours)
            for markup, page_alignments in rows
        )
        return dict(zip(ExtractionResult._fields, zip(*results)))

    schema = "text string, n_template_lines int, n_marked_lines int"
    joined_df = join_lookup(keyed_df, aligned_df, _VERSION_KEYS, "left")
    extracted_df = with_arrow_columns(
        joined_df, extract_batch, schema, col("html"), col("alignments")
    )
    return extracted_df.select("page_id", "url", *ExtractionResult._fields)
