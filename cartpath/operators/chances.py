"""Conversion probability by funnel stage, modelling each month's transitions as a Markov chain."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartpath.functions.clock import month_of
from cartpath.functions.columns import (
    explode_structs,
    zero_if_null,
    divide_or_zero,
    record,
)
from cartpath.functions.stages import PAYMENT_NO, STAGES
from cartpath.operators.journeys import get_stage_steps
from cartpath.plans.sizing import task_count_for_table

_EXIT, _START = PAYMENT_NO + 1, PAYMENT_NO + 2
_TRANSIENT_STAGES = range(PAYMENT_NO)
_SOURCE_STATES = (*_TRANSIENT_STAGES, _START)
_TARGET_STATES = (*_TRANSIENT_STAGES, PAYMENT_NO, _EXIT)


def _transition_col_name(source: int, target: int) -> str:
    return f"flow_{source}_{target}"


def compute_conversion_probabilities(events: DataFrame) -> DataFrame:
    """Compute the probability of eventually reaching payment, by session start month and stage."""
    chains = _count_monthly_transitions(events).withColumns(
        {
            f"moves_{source}": sum(
                F.col(_transition_col_name(source, target)) for target in _TARGET_STATES
            )
            for source in _SOURCE_STATES
        }
    )
    state_structs = [
        record(
            from_stage="Start" if source == _START else STAGES[source],
            moves=F.col(f"moves_{source}"),
            pay_chance=F.col(f"chance_{source}"),
        )
        for source in _SOURCE_STATES
    ]
    return (
        _solve_absorption_probabilities(chains)
        .select("start_month", explode_structs(state_structs))
        .where(F.col("moves") > 0)
    )


def _count_monthly_transitions(events: DataFrame) -> DataFrame:
    """Count transitions per state pair up to each session's first payment, one row per month."""
    stage = F.col("stage_no")
    event_time = F.col("event_timestamp")
    chunk = F.col("piece")
    is_payment = stage == PAYMENT_NO
    chunk_window = Window.partitionBy("session_id", "piece")
    # This window runs after aggregation, when each chunk has at most 20 distinct transitions.
    session_window = Window.partitionBy("session_id")
    first_event = F.struct("first_at", "stage_no")
    num_partitions = task_count_for_table(events)
    transitions = (
        get_stage_steps(events, num_partitions)
        .withColumn("paid_at", F.min(F.when(is_payment, event_time)).over(chunk_window))
        .where(F.col("paid_at").isNull() | (event_time <= F.col("paid_at")))
        .groupBy(
            "session_id",
            chunk,
            stage,
            F.coalesce("next_stage_no", F.lit(_EXIT)).alias("to"),
        )
        .agg(F.count("*").alias("times"), F.min(event_time).alias("first_at"))
        .repartition(num_partitions, "session_id")
        .withColumns(
            {
                "paid_piece": F.min(F.when(is_payment, chunk)).over(session_window),
                "opening": F.min(first_event).over(session_window),
            }
        )
        .where(F.col("paid_piece").isNull() | (chunk <= F.col("paid_piece")))
    )

    def count_transitions(source: int, target: int) -> Column:
        if source == _START:
            return F.count_if((F.col("opening") == first_event) & (stage == target))
        return zero_if_null(
            F.sum(F.when((stage == source) & (F.col("to") == target), F.col("times")))
        )

    return transitions.groupBy(month_of("opening.first_at").alias("start_month")).agg(
        *(
            count_transitions(source, target).alias(
                _transition_col_name(source, target)
            )
            for source in _SOURCE_STATES
            for target in _TARGET_STATES
        )
    )


def _solve_absorption_probabilities(chains: DataFrame) -> DataFrame:
    """Add ``chance_<state>`` columns using state elimination and back substitution.

    Eliminating a stage redistributes its incoming transitions across its outgoing ones. No
    subtraction is involved, so long cycles lose no precision and the probability is exactly zero
    when payment is unreachable.
    """

    def get_targets(state: int) -> list[int]:
        return [
            target for target in _TARGET_STATES if state == _START or target > state
        ]

    def transition_probability(state: int, target: int) -> Column:
        total_outflow = sum(
            F.col(_transition_col_name(state, other)) for other in get_targets(state)
        )
        return divide_or_zero(_transition_col_name(state, target), total_outflow)

    for stage in _TRANSIENT_STAGES:
        chains = chains.withColumns(
            {
                _transition_col_name(source, target): F.col(
                    _transition_col_name(source, target)
                )
                + F.col(_transition_col_name(source, stage))
                * transition_probability(stage, target)
                for source in _TRANSIENT_STAGES[stage + 1 :]
                for target in get_targets(stage)
            }
        )

    chains = chains.withColumns(
        {f"chance_{PAYMENT_NO}": F.lit(1.0), f"chance_{_EXIT}": F.lit(0.0)}
    )
    for state in (*reversed(_TRANSIENT_STAGES), _START):
        probability = sum(
            transition_probability(state, target) * F.col(f"chance_{target}")
            for target in get_targets(state)
        )
        chains = chains.withColumn(f"chance_{state}", F.least(probability, F.lit(1.0)))
    return chains
