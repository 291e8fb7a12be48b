"""Registry of named queries. Each takes a session and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardlake.analytics import queries as analytics
from wardlake.bronze import queries as bronze
from wardlake.gold import queries as gold
from wardlake.history import queries as history
from wardlake.identity import queries as identity
from wardlake.models import queries as models
from wardlake.plans import queries as plans
from wardlake.silver import queries as silver
from wardlake.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        bronze,
        silver,
        history,
        gold,
        plans,
        streaming,
        analytics,
        identity,
        models,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
