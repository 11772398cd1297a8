"""Map recency, frequency and monetary (RFM) scores to customer segments."""

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartpath.functions.columns import ColumnOrName, as_column, first_match

# The names of the six customer segments.
SEGMENTS = (
    "Champions",
    "Loyal Customers",
    "New Buyers",
    "Need Attention",
    "At Risk",
    "Hibernating",
)
CHAMPIONS, LOYAL, NEW_BUYERS, NEED_ATTENTION, AT_RISK, HIBERNATING = SEGMENTS
UNSCORED = "Unscored"

# Right-inclusive bin edges for purchase counts. Most customers buy once, so quantiles would
# put nearly all of them in one bin.
FREQUENCY_EDGES = (0, 1, 2, 4, 7, math.inf)

# The segment for each recency score (rows) and frequency score (columns), both from 1 to 5.
SEGMENT_GRID = (
    (HIBERNATING, HIBERNATING, AT_RISK, AT_RISK, AT_RISK),
    (HIBERNATING, HIBERNATING, AT_RISK, AT_RISK, AT_RISK),
    (NEED_ATTENTION, NEED_ATTENTION, LOYAL, LOYAL, LOYAL),
    (NEW_BUYERS, NEED_ATTENTION, LOYAL, CHAMPIONS, CHAMPIONS),
    (NEW_BUYERS, NEED_ATTENTION, LOYAL, CHAMPIONS, CHAMPIONS),
)


def threshold_score(
    value: ColumnOrName, edges: Sequence[float] = FREQUENCY_EDGES
) -> Column:
    """Return the one-based index of the value's ``(lower, upper]`` bin, or null if out of range."""
    value = as_column(value)
    return first_match(
        ((value > lower) & (value <= upper), score)
        for score, (lower, upper) in enumerate(pairwise(edges), start=1)
    )


def rfm_code(
    recency: ColumnOrName, frequency: ColumnOrName, monetary: ColumnOrName
) -> Column:
    """Concatenate the three scores into a code such as ``513``; null if any score is null."""
    return F.concat(
        *(as_column(score).cast("string") for score in (recency, frequency, monetary))
    )


def assign_segment(recency: ColumnOrName, frequency: ColumnOrName) -> Column:
    """Look up the segment by recency and frequency only; null scores map to ``Need Attention``."""
    grid = F.lit([list(row) for row in SEGMENT_GRID])
    segment = F.get(F.get(grid, as_column(recency) - 1), as_column(frequency) - 1)
    return F.coalesce(segment, F.lit(NEED_ATTENTION))


def segment_or_unscored(segment: ColumnOrName) -> Column:
    """Replace a null segment with ``Unscored``."""
    return F.coalesce(segment, F.lit(UNSCORED))
