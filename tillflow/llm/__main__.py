"""Command-line entry point for running corpus queries by name."""

import argparse
import inspect
from collections.abc import Sequence

from tillflow.llm import queries
from tillflow.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
    parser = argparse.ArgumentParser(
        prog="tillflow.llm",
        description="Run a corpus operator on a whole table and store its result as Parquet.",
        epilog="\n".join(
            f"  {name}: {inspect.getdoc(function)}"
            for name, function in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("name", choices=queries_by_name, metavar="NAME")
    parser.add_argument(
        "--input", required=True, metavar="DIR", help="folder of the input tables"
    )
    parser.add_argument(
        "--output", required=True, metavar="DIR", help="new folder for the result"
    )
    parser.add_argument("--master", help="Spark master, when not run by spark-submit")
    args = parser.parse_args(argv)
    queries_by_name[args.name](
        build_session(master=args.master), args.input
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
