"""Write a corpus report from the command line: `python -m voxmart.llm REPORT DATA_DIR OUT`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from voxmart.llm import queries
from voxmart.runtime.scratch import release_checkpoints
from voxmart.runtime.session import RECOMMENDED_SETTINGS

REPORTS = (
    queries.personal_data,
    queries.secret_scan,
    queries.license_scan,
    queries.toxicity_scores,
    queries.line_dedup,
    queries.near_duplicate_texts,
    queries.embedding_near_duplicates,
    queries.benchmark_contamination,
    queries.token_counts,
    queries.source_mix,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m voxmart.llm", description="Write a report on a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__, help=report.__doc__, description=report.__doc__
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables as Parquet"
        )
        subparser.add_argument("out", help="a new folder for the report, as Parquet")
        subparser.set_defaults(report=report)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Write one report, then clean up its intermediate tables. Fails if `out` already exists."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or (
        SparkSession.builder.appName("voxmart-corpus")
        .config("spark.ui.enabled", "false")
        .config(map=RECOMMENDED_SETTINGS)
        .getOrCreate()
    )
    try:
        args.report(spark, args.data_dir).write.parquet(args.out)
    finally:
        release_checkpoints()
