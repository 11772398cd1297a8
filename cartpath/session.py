"""SparkSession setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Jobs have more stages than the default codegen cache holds, and streams rerun them each batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column costs more than planning most reports.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and partition counts come from the cluster config."""
    settings = {**SPARK_CONFIG, **(overrides or {})}
    return SparkSession.builder.appName("cartpath").config(map=settings).getOrCreate()
