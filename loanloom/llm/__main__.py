"""Run one corpus query: `python -m loanloom.llm <query> <table folder> <new output folder>`."""

import argparse
from collections.abc import Sequence

from loanloom.llm import queries
from loanloom.registry import discover_queries
from loanloom.session import build_session
from loanloom.sources.scratch import tidy_scratch


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named in `argv` (default: the command line) and write the result as Parquet."""
    available_queries = discover_queries(queries)
    parser = argparse.ArgumentParser("loanloom.llm", description=queries.__doc__)
    parser.add_argument("query", choices=available_queries)
    parser.add_argument("table_folder")
    parser.add_argument("output", help="a Parquet folder that doesn't exist yet")
    args = parser.parse_args(argv)
    spark = build_session(f"loanloom {args.query}")
    with tidy_scratch(spark):
        available_queries[args.query](spark, args.table_folder).write.parquet(
            args.output
        )


if __name__ == "__main__":
    main()
