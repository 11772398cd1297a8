"""Named reports over a directory of the shop's Parquet tables.

Every report is a function of ``(spark, data_dir)``. Reports that can be expressed in plain SQL have
a matching ``<REPORT_NAME>_SQL`` constant holding a DuckDB reference query, written for clarity
rather than scale. The tests compare each report against its reference query.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Return all reports in this package, keyed by name."""
    reports = {}
    for module_info in pkgutil.iter_modules(__path__):
        module = importlib.import_module(f"{__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public = function.__module__ == module.__name__ and not name.startswith(
                "_"
            )
            if is_public and list(inspect.signature(function).parameters) == [
                "spark",
                "data_dir",
            ]:
                reports[name] = function
    return dict(sorted(reports.items()))
