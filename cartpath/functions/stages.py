"""The four funnel stages and their predicates. Label matching is case- and whitespace-sensitive."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartpath.functions.columns import ColumnOrName, as_column, first_match


class Stages(NamedTuple):
    """The ``event_type`` that a log uses for each stage, in funnel order."""

    view: str = "Product View"
    cart: str = "Add to Cart"
    checkout: str = "Checkout Initiated"
    payment: str = "Payment Completed"


STAGES = Stages()
VIEW, CART, CHECKOUT, PAYMENT = STAGES
VIEW_NO, CART_NO, CHECKOUT_NO, PAYMENT_NO = range(len(STAGES))

# Stage labels used by the external log in the ``events`` table.
EXTERNAL_STAGES = Stages("view", "click", "signup", "purchase")


def is_stage(label: str) -> Column:
    """Check whether the row has this event type, using null-safe equality."""
    return F.col("event_type").eqNullSafe(label)


def is_any_stage() -> Column:
    """Check whether the event type is a funnel stage; null if the event type is null."""
    return F.col("event_type").isin(*STAGES)


def has_stage(label: str) -> Column:
    """Return an aggregate that checks whether any row in the group has this event type."""
    return F.bool_or(is_stage(label))


def first_event_time(label: str) -> Column:
    """Return an aggregate for the earliest timestamp of this event type in the group."""
    return F.min(F.when(is_stage(label), F.col("event_timestamp")))


def stage_number() -> Column:
    """Return the row's zero-based funnel stage index, or null for other event types."""
    return first_match((is_stage(label), index) for index, label in enumerate(STAGES))


def stage_label(index: ColumnOrName) -> Column:
    """Return the label for a stage index, or null if out of range."""
    return F.get(F.lit(list(STAGES)), as_column(index))


def normalize_event_type() -> Column:
    """Normalize case, padding and non-breaking spaces in event types that match a stage label."""
    trimmed = F.trim(F.replace("event_type", F.lit("\u00a0"), F.lit(" ")))
    # (?i) case-folds ASCII only, whereas lower() would also turn a Kelvin sign into a k.
    variant_rules = [(trimmed.rlike(rf"(?i)\A{label}\z"), label) for label in STAGES]
    raw_event_type = F.col("event_type")
    return first_match(
        [(is_any_stage(), raw_event_type), *variant_rules], raw_event_type
    )
