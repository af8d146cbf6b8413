"""Registry of built-in queries by name. Each takes a session and a directory of Parquet tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from renewcast.analytics import queries as analytics
from renewcast.features import queries as features
from renewcast.model import queries as model
from renewcast.plans import queries as plans
from renewcast.sources import queries as sources

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (sources, features, model, plans, analytics)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
