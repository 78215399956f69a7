"""Command-line entry point: ``python -m jamcast.llm <query> --data FOLDER``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from jamcast.llm import queries
from jamcast.session import build_session
from jamcast.sources.files import replace_output

_QUERIES = (
    queries.page_texts,
    queries.url_verdicts,
    queries.quality_scores,
    queries.document_fingerprints,
    queries.near_duplicate_groups,
    queries.deduplicated_passages,
    queries.benchmark_leaks,
    queries.secret_findings,
    queries.token_counts,
    queries.source_mix,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query, and write its result or show its first rows."""
    parser = argparse.ArgumentParser(
        prog="python -m jamcast.llm", description="Text corpus preparation on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "--data", required=True, help="the folder of input tables"
        )
        subparser.add_argument(
            "--output", help="write the result here instead of showing its first rows"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)

    result = args.query(SparkSession.getActiveSession() or build_session(), args.data)
    if args.output:
        replace_output(result, args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
