"""CLI for the corpus queries: ``python -m tillgate.llm QUERY DATA_DIR OUTPUT``."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from tillgate.llm import queries
from tillgate.session import build_session

_QUERIES = [
    queries.document_quality,
    queries.document_toxicity,
    queries.document_languages,
    queries.language_model_scores,
    queries.near_duplicate_groups,
    queries.repeated_passages,
    queries.benchmark_contamination,
    queries.document_token_counts,
    queries.source_mix,
    queries.nearest_vectors,
]


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="tillgate.llm", description="Run a query on a corpus.")
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=inspect.getdoc(query).splitlines()[0]
        )
        subparser.add_argument(
            "data_dir", help="the folder with the corpus's Parquet tables"
        )
        subparser.add_argument("output", help="a new folder for the result, as Parquet")
        subparser.set_defaults(query=query)
    options = parser.parse_args(argv)
    options.query(build_session(), options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
