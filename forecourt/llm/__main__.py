"""Run a corpus query over a data folder: ``python -m forecourt.llm QUERY --folder FOLDER --output TABLE``."""

import argparse
from collections.abc import Sequence

from forecourt.llm import queries
from forecourt.session import build_session

_QUERIES = (
    queries.page_main_texts,
    queries.url_verdicts,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.secret_findings,
    queries.near_duplicate_groups,
    queries.nearest_vectors,
    queries.source_mix,
    queries.packed_documents,
    queries.training_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Write the result of one query to a new Parquet table."""
    parser = argparse.ArgumentParser(
        prog="forecourt.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument("--folder", required=True)
        subparser.add_argument("--output", required=True)
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(
        build_session(f"forecourt {args.query.__name__}"), args.folder
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
