"""Run one job over a corpus folder and store its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from wardledger.catalog import get_query_description
from wardledger.llm import queries
from wardledger.session import session_builder

FILE_WRITERS = (queries.archived_pages, queries.stored_token_ids)
JOBS = (
    *FILE_WRITERS,
    queries.url_verdicts,
    queries.quality_scores,
    queries.deduplicated_lines,
    queries.near_duplicate_documents,
    queries.benchmark_contamination,
    queries.nearest_embeddings,
    queries.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Under ``spark-submit``, the session inherits the submitted configuration."""
    parser = argparse.ArgumentParser("wardledger.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=get_query_description(job)
        )
        job_parser.add_argument(
            "source", help="folder with the corpus tables as NAME.parquet"
        )
        job_parser.add_argument("result", help="new folder for the result")
        if job in FILE_WRITERS:
            job_parser.add_argument(
                "--files", required=True, help="new folder for the job's files"
            )
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    options = {"output": args.files} if args.job in FILE_WRITERS else {}
    args.job(spark, args.source, **options).write.parquet(args.result)


if __name__ == "__main__":
    main()
