"""Registry of built-in queries: all public (spark, data_dir) functions in the `queries` modules."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quejario.cases import queries as cases
from quejario.learning import queries as learning
from quejario.plans import queries as plans
from quejario.quality import queries as quality
from quejario.reports import queries as reports
from quejario.streaming import queries as streaming
from quejario.suppliers import queries as suppliers

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, quality, reports, cases, suppliers, learning, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
