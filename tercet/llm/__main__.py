"""Write the result of a corpus query as a Parquet table."""

import argparse
from collections.abc import Sequence

from tercet.llm import queries
from tercet.session import build_session

QUERIES = (
    queries.quality_scores,
    queries.toxicity_scores,
    queries.exact_duplicate_documents,
    queries.near_duplicate_documents,
    queries.near_duplicate_embeddings,
    queries.secret_findings,
    queries.byte_pair_round_trip,
    queries.token_file_round_trip,
    queries.packed_pieces,
    queries.chat_training_windows,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tercet.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument("data_dir", help="folder of NAME.parquet tables")
        subparser.add_argument("output", help="new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session("tercet corpus"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
