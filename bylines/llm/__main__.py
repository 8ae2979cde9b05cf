"""Run one corpus operator with its production settings: ``python -m bylines.llm NAME DATA_DIR TARGET``."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from bylines.llm import queries
from bylines.session import build_session
from bylines.workspace import cleaning_up

_QUERIES = (
    queries.secret_spans,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.exact_copies,
    queries.near_copies,
    queries.source_mixture,
    queries.document_tokens,
    queries.rendered_conversations,
    queries.nearest_embeddings,
    queries.archived_pages,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Write a query's result to a new Parquet table and clean up its intermediate tables."""
    parser = ArgumentParser(
        prog="bylines.llm", description="Prepare crawled text as training data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="name")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "data_dir", help="folder with documents.parquet and the other tables"
        )
        subparser.add_argument("target", help="a new Parquet table for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    with cleaning_up():
        args.query(
            SparkSession.getActiveSession() or build_session(), args.data_dir
        ).write.parquet(args.target)


if __name__ == "__main__":
    main()
