"""Deterministic row deduplication by key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartpath.llm.support.tasks import unique_column_name


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key, choosing the row whose JSON representation has the lowest hash.

    Unlike ``dropDuplicates``, the result does not depend on partitioning or task retries.
    """
    row_struct = F.struct("*")
    row_col = unique_column_name(df, "chosen")
    min_row = F.min_by(row_col, F.xxhash64(F.to_json(row_col))).alias(row_col)
    return (
        df.select(key, row_struct.alias(row_col))
        .groupBy(key)
        .agg(min_row)
        .select(f"{row_col}.*")
    )
