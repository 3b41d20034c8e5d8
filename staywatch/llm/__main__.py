"""Run a text operator on the tables in a data directory and write the result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from staywatch.llm import queries
from staywatch.session import build_session
from staywatch.sources.storage import scratch_space

JOBS = {
    "extract": queries.page_texts,
    "languages": queries.document_languages,
    "repetition": queries.repetition_report,
    "quality": queries.quality_scores,
    "exact-copies": queries.exact_duplicate_groups,
    "near-copies": queries.near_duplicate_groups,
    "repeated-passages": queries.repeated_passages,
    "mix": queries.source_mix,
    "token-digests": queries.token_digests,
    "token-counts": queries.document_token_counts,
    "repair-conversations": queries.repaired_conversations,
    "benchmark-overlap": queries.benchmark_overlap,
    "search": queries.benchmark_search,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m staywatch.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, query_fn in JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=query_fn.__doc__, description=query_fn.__doc__
        )
        job_parser.add_argument("data_dir", help="the folder of the Parquet tables")
        job_parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args(argv)
    spark = build_session(f"staywatch-{args.job}")
    with scratch_space(spark):
        JOBS[args.job](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
