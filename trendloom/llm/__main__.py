"""CLI for the corpus operators: `python -m trendloom.llm QUERY --data FOLDER`."""

import argparse
from collections.abc import Sequence

from trendloom.llm.queries import QUERIES
from trendloom.session import build_session
from trendloom.sources.scratch import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query on a corpus, and write or show its result."""
    queries = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="trendloom.llm", description="Prepare a text corpus for model training."
    )
    parser.add_argument("query", choices=queries)
    parser.add_argument("--data", required=True, help="the folder of the corpus tables")
    parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing some rows",
    )
    args = parser.parse_args(argv)
    with scratch_scope():
        result = queries[args.query](build_session(), args.data)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(truncate=40)


if __name__ == "__main__":
    main()
