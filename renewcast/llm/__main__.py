"""Run a predefined corpus query and write the full result to a new Parquet directory."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from renewcast.llm import queries
from renewcast.runtime import build_session

QUERIES = (
    queries.html_extraction,
    queries.quality_rules,
    queries.quality_scores,
    queries.line_dedup,
    queries.simhash_dedup,
    queries.embedding_dedup,
    queries.source_mix,
    queries.token_counts,
    queries.byte_bpe_round_trip,
    queries.token_files,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="renewcast.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--tables", required=True, dest="folder", help="the Parquet tables"
        )
        subparser.add_argument(
            "--out", required=True, help="the folder to store the result in"
        )
        if query is queries.token_files:
            subparser.add_argument(
                "--target", required=True, help="the folder for the token files"
            )
    options = vars(parser.parse_args(argv))
    query = options.pop("query")
    output_path = options.pop("out")
    query(SparkSession.getActiveSession() or build_session(), **options).write.parquet(
        output_path
    )


if __name__ == "__main__":
    main()
