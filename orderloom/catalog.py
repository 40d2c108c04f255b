"""Registry of queries by name. Each query takes ``(spark, data_dir)`` and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from orderloom.analytics import queries as analytics
from orderloom.models import queries as models
from orderloom.monitoring import queries as monitoring
from orderloom.plans import bronze, gold, latest, medallion, quality, silver
from orderloom.streaming import queries as streams

# Every public function defined in these modules is registered as a query.
MODULES = (
    bronze,
    silver,
    latest,
    gold,
    quality,
    medallion,
    streams,
    monitoring,
    analytics,
    models,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
