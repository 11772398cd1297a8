"""Reports from trained models. These are tested on held-out data, so have no reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from cartpath.models import (
    backfill_fit,
    buyer_outlook,
    cart_conversion,
    clusters,
    sales_forecast,
)
from cartpath.sources.tables import read_events, read_table
from cartpath.sources.warehouse import Warehouse


def cart_conversion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict conversion probability at add-to-cart time for carts from the last 90 days."""
    events = read_events(spark, data_dir)
    return cart_conversion.cart_conversion_model(Warehouse.temporary(spark), events)


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each store customer's probability of a repeat purchase within 90 days."""
    orders = read_table(spark, data_dir, "store_orders")
    return buyer_outlook.repeat_purchase_model(Warehouse.temporary(spark), orders)


def customer_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each store customer's spend over 180 days."""
    orders = read_table(spark, data_dir, "store_orders")
    return buyer_outlook.customer_value_forecast(Warehouse.temporary(spark), orders)


def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare six RFM customer clusters with the six rule-based segments."""
    return clusters.rfm_clusters(
        Warehouse.temporary(spark), read_events(spark, data_dir)
    )


def daily_gmv_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual completed GMV for each of the event log's last 28 days."""
    events = read_events(spark, data_dir)
    return sales_forecast.daily_gmv_forecast(Warehouse.temporary(spark), events)


def backfill_assumption_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the backfill's assumptions about users with values observed in tracked sessions."""
    return backfill_fit.fit_assumptions(read_events(spark, data_dir))
