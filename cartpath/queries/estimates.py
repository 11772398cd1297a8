"""Approximate reports. Results are only accurate within bounds, so there is no reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from cartpath.jobs.refresh import store_session_sketches
from cartpath.operators import estimates
from cartpath.schemas import EVENT_FACT
from cartpath.sources.tables import read_events
from cartpath.sources.warehouse import Warehouse


def approx_kpis_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and overall session counts and conversion from stored daily sketches."""
    sketches = store_session_sketches(
        Warehouse.temporary(spark), read_events(spark, data_dir)
    )
    return estimates.kpis_from_sketches(sketches)


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users, and monthly buyers."""
    return estimates.estimate_active_users(read_events(spark, data_dir))


def approx_monetary_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign spend quintiles using approximate quantile boundaries."""
    return estimates.estimate_monetary_scores(read_events(spark, data_dir))


def approx_lost_cart_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of abandoned cart value per month."""
    return estimates.estimate_lost_cart_quantiles(read_events(spark, data_dir))


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with a disproportionate share of events, such as shared accounts and crawlers."""
    return estimates.find_heavy_hitters(read_events(spark, data_dir))


def session_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events for a deterministic 10% sample of sessions."""
    return estimates.sample_sessions(
        read_events(spark, data_dir).select(*EVENT_FACT.names)
    )
