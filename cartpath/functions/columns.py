"""General-purpose column expressions."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Accept a column or its name, as Spark's own functions do."""
    return F.col(value) if isinstance(value, str) else value


def first_match(
    rules: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN that returns the first matching rule's value, or ``default``."""
    (condition, value), *remaining_rules = rules
    case_expr = F.when(condition, value)
    for condition, value in remaining_rules:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def all_matches(rules: Iterable[tuple[Column, object]]) -> Column:
    """Return an array of the values of all matching rules."""
    return F.array_compact(
        F.array(*(F.when(condition, value) for condition, value in rules))
    )


def record(**fields: object) -> Column:
    """Build a struct from the given fields; plain Python values become literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def explode_structs(structs: Sequence[Column]) -> Column:
    """Explode each input row into one row per struct, with the struct's fields as columns."""
    return F.inline(F.array(*structs))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is zero."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def divide_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double, or zero if the denominator is zero."""
    return F.coalesce(safe_divide(numerator, denominator), F.lit(0.0))


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with zero."""
    return F.coalesce(value, F.lit(0))
