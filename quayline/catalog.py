"""Look up queries, and the SQL that states their results, by name."""

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from quayline.models import queries as models
from quayline.network import queries as network
from quayline.plans import queries as plans
from quayline.quality import queries as quality
from quayline.reports import queries as reports
from quayline.sources import queries as sources
from quayline.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Every query by name. Each takes a session and the folder that holds the input tables."""
    return {
        name: function
        for module in (sources, plans, quality, reports, network, models, streaming)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_expected_sql(query: Query) -> str | None:
    """A DuckDB statement that gives a query's rows, or None where SQL cannot state them.

    It reads the input tables by name. A query's own part lies in the `sql` folder of its package
    and may use the common table expressions of `typed_tables.sql`.
    """
    statement = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    if not statement.is_file():
        return None
    common = Path(__file__).with_name("typed_tables.sql")
    return (
        f"{common.read_text('utf-8')}SELECT * FROM (\n{statement.read_text('utf-8')})"
    )
