"""Apply one corpus operator to a directory of Parquet tables and write its result."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from rollbook.llm.queries import QUERIES
from rollbook.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query selected by the command-line arguments."""
    parser = argparse.ArgumentParser(prog="python -m rollbook.llm", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default, that of spark-submit"
    )
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=inspect.getdoc(query).replace("%", "%%")
        )
        subparser.add_argument(
            "folder", help="where documents.parquet and the other tables are"
        )
        subparser.add_argument("output", help="a new folder for the result, as Parquet")
        subparser.set_defaults(query=query)
    options = parser.parse_args(argv)
    options.query(build_session(options.master), options.folder).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
