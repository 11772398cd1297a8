"""Helpers for inlining small computed values as literals in downstream plans.

Unlike a joined one-row table, a literal is computed once and supports predicate pushdown. Values
are serialized as JSON, so arrays, structs and NTZ timestamps need no conversion to Python types.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

_LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def to_lossless_json(value: Column) -> Column:
    """Serialize a struct or array to JSON that round-trips through :func:`json_literal`."""
    return F.to_json(value, _LOSSLESS_JSON_OPTIONS)


def json_literal(json_str: str, data_type: ArrayType | StructType) -> Column:
    """Return a typed literal from a JSON string, parsed once by the optimizer at planning time."""
    return F.from_json(F.lit(json_str), data_type, _LOSSLESS_JSON_OPTIONS)


def constant(df: DataFrame, agg_expr: Column) -> Column:
    """Eagerly evaluate a bounded-size aggregate and return it as a literal of the same type."""
    result = df.agg(agg_expr.alias("value"))
    [[json_str]] = result.select(to_lossless_json(F.struct("value"))).collect()
    return json_literal(json_str, result.schema)["value"]
