"""Apply one corpus operator, with its default settings, to a folder of Parquet tables."""

import argparse
from collections.abc import Sequence

from barlytics.llm import queries
from barlytics.session import get_session

QUERIES = (
    queries.personal_data,
    queries.boilerplate_removal,
    queries.nearest_vectors,
    queries.url_verdicts,
    queries.benchmark_overlap,
    queries.language_model_scores,
    queries.token_round_trip,
    queries.document_languages,
    queries.near_duplicates,
    queries.shuffled_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m barlytics.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--tables", required=True, help="folder of Parquet tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new Parquet folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(get_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
