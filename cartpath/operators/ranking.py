"""Exact ranks, percentiles and tie-safe quantile scores.

All of them use a column's frequency distribution (one row per distinct value), so ties add no
cost. The distribution is range-partitioned for sorting, so no group is sorted in a single task.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cartpath.functions.columns import explode_structs, record
from cartpath.plans.literals import constant
from cartpath.plans.ordered import with_running_totals
from cartpath.plans.scratch import materialize
from cartpath.plans.skew import null_safe_join, lookup_join


class ScoreSpec(NamedTuple):
    """A score column ``name`` for ``measure``. If ``ascending`` is false, low values score high."""

    name: str
    measure: str
    ascending: bool = True


def compute_distribution(
    df: DataFrame, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and distinct non-null value, with ascending cumulative counts.

    ``rows`` counts the rows with this value, ``rows_before`` those with a smaller value and
    ``rows_overall`` those with any non-null value. ``values_before`` counts the distinct smaller
    values.
    """
    histogram = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*by, value_col)
        .agg(F.count("*").alias("rows"), F.lit(1).alias("values"))
    )
    return with_running_totals(histogram, [value_col], ["rows", "values"], by)


def percentile(value_col: str, quantile: Fraction) -> Column:
    """Aggregate :func:`compute_distribution` output to the value at rank ``ceil(quantile * n)``."""
    running_count = F.col("rows_before") + F.col("rows")
    reached = (
        running_count * quantile.denominator
        >= F.col("rows_overall") * quantile.numerator
    )
    return F.min(F.when(reached, F.col(value_col)))


def _dense_rank() -> Column:
    return (F.col("values_before") + 1).alias("value_rank")


def _join_value_stats(df: DataFrame, value_stats: DataFrame) -> DataFrame:
    value_col, *stat_cols = value_stats.columns
    return lookup_join(df, value_stats, [value_col], "left").select(
        *df.columns, *stat_cols
    )


def with_dense_rank(df: DataFrame, value_col: str) -> DataFrame:
    """Add ``value_rank``, the ascending dense rank starting at 1. Null values get a null rank."""
    return _join_value_stats(
        df, compute_distribution(df, value_col).select(value_col, _dense_rank())
    )


def rank_and_score(df: DataFrame, value_col: str, levels: int) -> DataFrame:
    """Add the dense rank and ascending and descending quantile scores, using a single sort."""
    distribution = materialize(compute_distribution(df, value_col))
    boundaries = constant(
        _compute_quantile_boundaries(distribution, value_col, levels),
        F.first("_floors"),
    )
    return _join_value_stats(
        df,
        distribution.select(
            value_col,
            _dense_rank(),
            _build_score_column(
                ScoreSpec("score_ascending", value_col), boundaries, levels
            ),
            _build_score_column(
                ScoreSpec("score_descending", value_col, ascending=False),
                boundaries,
                levels,
            ),
        ),
    )


def with_quantile_scores(
    df: DataFrame,
    specs: Sequence[ScoreSpec],
    levels: int = 5,
    by: Sequence[str] = (),
    *,
    few_groups: bool = False,
) -> DataFrame:
    """Add scores from 1 to ``levels`` by binning each measure at its exact quantiles per group.

    Equal values always get the same score. When ties produce duplicate boundaries, the remaining
    bins are rescaled to the full score range, and a measure with a single bin gets the middle
    score. Nulls are excluded from the quantiles and score null. ``df`` is scanned more than once.

    Set ``few_groups`` when the number of groups is bounded by parameters or by the calendar, so
    that their boundaries can be broadcast without a size check.
    """
    measures = sorted({spec.measure for spec in specs})
    unpivoted_df = df.select(
        *by,
        explode_structs(
            [record(_measure=name, _value=F.col(name)) for name in measures]
        ),
    )
    keys = [*by, "_measure"]
    boundaries_df = _compute_quantile_boundaries(
        compute_distribution(unpivoted_df, "_value", keys), "_value", levels, keys
    )

    def get_boundaries(measure: str) -> Column:
        values = F.first(
            F.when(F.col("_measure") == measure, F.col("_floors")), ignorenulls=True
        )
        return values.cast(ArrayType(df.schema[measure].dataType)).alias(measure)

    measure_boundaries = F.struct(*map(get_boundaries, measures))
    if not by:
        joined_df, boundaries = df, constant(boundaries_df, measure_boundaries)
    else:
        lookup_df, boundaries = boundaries_df.groupBy(*by).agg(
            measure_boundaries.alias("_edges")
        ), F.col("_edges")
        if few_groups:
            joined_df = null_safe_join(df, F.broadcast(lookup_df), by, "left")
        else:
            joined_df = lookup_join(
                df, materialize(lookup_df), by, "left", match_nulls=True
            )
    return joined_df.select(
        *df.columns,
        *(
            _build_score_column(spec, boundaries[spec.measure], levels)
            for spec in specs
        ),
    )


def _compute_quantile_boundaries(
    distribution: DataFrame, value_col: str, levels: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``_floors`` per group: the largest value at or below each distinct quantile boundary.

    Boundary ``k`` is interpolated at position ``k * (n - 1) / levels``. A value exceeds a boundary
    if and only if it exceeds that boundary's floor. Two boundaries with the same floor differ if
    and only if they lie at different offsets past that value's last position. Positions are scaled
    by ``levels`` to use integer arithmetic, so floating-point error cannot split equal boundaries.
    """
    if levels < 1:
        raise ValueError("a score needs at least one level")
    first_pos = F.col("rows_before") * levels
    last_pos = first_pos + (F.col("rows") - 1) * levels
    positions = F.array(*((F.col("rows_overall") - 1) * k for k in range(levels + 1)))
    in_range = F.filter(positions, lambda p: (p >= first_pos) & (p < last_pos + levels))
    offsets = F.array_distinct(
        F.transform(in_range, lambda p: F.greatest(p - last_pos, F.lit(0)))
    )
    return (
        distribution.select(*by, value_col, F.explode(offsets))
        .groupBy(*by)
        .agg(F.sort_array(F.collect_list(value_col)).alias("_floors"))
    )


def _build_score_column(spec: ScoreSpec, boundaries: Column, levels: int) -> Column:
    value = F.col(spec.measure)
    num_bins = F.size(boundaries) - 1
    bin_index = sum(
        F.when(F.get(boundaries, k) < value, 1).otherwise(0)
        for k in range(1, levels + 1)
    )
    asc_score = F.rint(1 + F.try_divide(bin_index * (levels - 1), num_bins - 1)).cast(
        "int"
    )
    score = F.when(
        num_bins > 1, asc_score if spec.ascending else levels + 1 - asc_score
    )
    return F.when(value.isNotNull(), score.otherwise(math.ceil(levels / 2))).alias(
        spec.name
    )
