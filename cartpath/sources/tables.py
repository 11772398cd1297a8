"""Readers for the shop's Parquet tables, each stored as a ``<name>.parquet`` file or folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartpath.schemas import SHOP_TABLES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if none is declared."""
    reader = spark.read.schema(SHOP_TABLES[name]) if name in SHOP_TABLES else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the tracked event log, which has one row per event delivery."""
    return read_table(spark, data_dir, "user_events")


def read_raw_exports(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the main shop's order, payment and customer exports."""
    return (
        read_table(spark, data_dir, "raw_orders"),
        read_table(spark, data_dir, "raw_payments"),
        read_table(spark, data_dir, "raw_customers"),
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognises as empty and prunes from plans."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*columns).limit(0)
