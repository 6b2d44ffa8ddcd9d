"""Run one corpus operator on a directory of tables: ``python -m reelmart.llm NAME SOURCE OUTPUT``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from reelmart.llm import queries
from reelmart.runtime.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m reelmart.llm", description="Run one corpus operator."
    )
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if list(inspect.signature(query).parameters) == ["spark", "sf_dir"]:
            subparser = subparsers.add_parser(name, help=query.__doc__)
            subparser.add_argument(
                "source", help="folder of tables, such as documents.parquet"
            )
            subparser.add_argument("output", help="a new Parquet folder for the result")
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
