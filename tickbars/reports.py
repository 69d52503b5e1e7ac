"""Run a query on a dataset and write the result as Parquet. If no query is given, list all queries.

python -m tickbars.reports analytics.top_movers --dataset /data/market --output /reports/top_movers
"""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tickbars.analytics import queries as analytics
from tickbars.learning import queries as learning
from tickbars.models import queries as models
from tickbars.models import steps
from tickbars.plans import queries as plans
from tickbars.quality import queries as quality
from tickbars.session import build_session
from tickbars.sources import queries as sources
from tickbars.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all public `(spark, data_dir)` query functions, keyed by `package.name`."""
    return {
        f"{module.__name__.split('.')[1]}.{name}": query
        for module in (
            sources,
            models,
            steps,
            quality,
            plans,
            streaming,
            analytics,
            learning,
        )
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested query, or list the available queries if none is given."""
    queries = all_queries()
    parser = argparse.ArgumentParser(
        description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument("query", nargs="?", choices=queries, metavar="query")
    parser.add_argument("--dataset", help="folder with the input tables")
    parser.add_argument("--output", help="new folder for the result")
    args = parser.parse_args(argv)
    if not args.query:
        for name, query in queries.items():
            print(f"{name:36} {inspect.getdoc(query).splitlines()[0]}")
    elif args.dataset and args.output:
        queries[args.query](build_session(), args.dataset).write.parquet(args.output)
    else:
        parser.error("a query needs --dataset and --output")


if __name__ == "__main__":
    main()
