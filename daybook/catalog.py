"""Registry of snapshot queries by name, used by the CLI and the tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from daybook.analytics import queries as analytics
from daybook.learning import queries as learning
from daybook.plans import queries as plans
from daybook.quality import queries as quality
from daybook.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, quality, analytics, learning, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
