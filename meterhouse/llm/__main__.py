"""Run a corpus query: ``python -m meterhouse.llm NAME --data DIR --output DIR``."""

import argparse
import inspect

from meterhouse.llm import queries
from meterhouse.session import get_session


def main() -> None:
    """Write one query's result to a new Parquet folder."""
    members = inspect.getmembers(queries, inspect.isfunction)
    choices = {
        name: query for name, query in members if query.__module__ == queries.__name__
    }
    parser = argparse.ArgumentParser(prog="meterhouse.llm", description=main.__doc__)
    parser.add_argument("name", choices=choices)
    parser.add_argument(
        "--data", required=True, help="folder of <table>.parquet inputs"
    )
    parser.add_argument(
        "--output", required=True, help="folder to create for the result"
    )
    parser.add_argument(
        "--master", help="where Spark runs, unless spark-submit has said so"
    )
    args = parser.parse_args()
    choices[args.name](get_session(args.master), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
