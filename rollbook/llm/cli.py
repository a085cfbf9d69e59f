"""Command-line interface: `python -m rollbook.llm JOB FOLDER [--out-dir DIR]`."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rollbook.llm import queries
from rollbook.session import build_session
from rollbook.sources.versions import publish_table

REPORTS = (
    queries.page_verdicts,
    queries.document_languages,
    queries.document_secrets,
    queries.document_fingerprints,
    queries.duplicate_groups,
    queries.benchmark_leaks,
    queries.source_mix,
    queries.document_token_counts,
)
WRITERS = (queries.document_shards, queries.token_record_digests)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rollbook.llm", description="Run one job on a corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in (*REPORTS, *WRITERS):
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "folder", help="the folder with documents, benchmark and pages"
        )
        subparser.add_argument(
            "--out-dir", required=job in WRITERS, help="where to store the output"
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = spark or build_session()
    if args.job in WRITERS:
        args.job(spark, args.folder, args.out_dir)
    elif args.out_dir is None:
        args.job(spark, args.folder).show(truncate=40)
    else:
        publish_table(args.job(spark, args.folder), args.out_dir)
