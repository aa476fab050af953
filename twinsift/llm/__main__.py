"""Run a predefined training-data query: ``python -m twinsift.llm QUERY FOLDER OUTPUT``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from twinsift.llm.queries import QUERIES
from twinsift.storage.filesystem import require_absent
from twinsift.storage.scratch import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query, write its result as Parquet and clean up its intermediate tables."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="python -m twinsift.llm",
        epilog="\n".join(
            f"{name}\n    {query.__doc__}" for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawTextHelpFormatter,
    )
    parser.add_argument(
        "name", choices=queries_by_name, metavar="name", help="one of the queries below"
    )
    parser.add_argument("input", help="the folder with the query's tables")
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName("twinsift")
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )
    require_absent(spark, args.output)
    with scratch_scope(spark):
        queries_by_name[args.name](spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
