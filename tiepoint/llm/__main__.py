"""Apply one corpus operator, with its production parameters, to a folder of Parquet tables."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tiepoint.catalog import get_module_queries
from tiepoint.llm import queries
from tiepoint.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the named query and write its result."""
    queries_by_name = get_module_queries(queries)
    parser = ArgumentParser(prog="python -m tiepoint.llm", description=__doc__)
    parser.add_argument(
        "name",
        choices=sorted(queries_by_name),
        metavar="NAME",
        help="one of %(choices)s",
    )
    parser.add_argument(
        "folder", help="holds documents.parquet, pages.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    queries_by_name[args.name](spark or build_session(), args.folder).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
