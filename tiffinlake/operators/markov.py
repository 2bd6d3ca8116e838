"""Absorption probabilities for many small Markov chains, one chain per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffinlake.functions.numbers import zero_if_null

_END_STATE = "end"


def reach_probabilities(
    transitions: DataFrame, key: str, state_col: str, states: Sequence[str], goal: str
) -> DataFrame:
    """Compute the probability of eventually reaching `goal` from each observed state.

    `transitions` has `key`, `state_col`, `next_step` (null for the end state) and `event_count`,
    and may contain cycles. State names must be plain identifiers. Returns `key`, `state_col`,
    `event_count` and `probability`.

    Each chain is pivoted to one row with a column per transition, and its states are eliminated
    one by one (Grassmann, Taksar and Heyman, 1985). The method is non-iterative and never
    subtracts, so an unreachable goal gets exactly zero.
    """
    non_goal_states = [state for state in states if state != goal]
    targets = [*non_goal_states, goal, _END_STATE]
    chains = (
        transitions.withColumn(
            "move",
            F.concat_ws("_to_", state_col, F.coalesce("next_step", F.lit(_END_STATE))),
        )
        .groupBy(key)
        .pivot(
            "move",
            [
                _transition_column(source, target)
                for source in states
                for target in targets
            ],
        )
        .sum("event_count")
        .fillna(0)
        .withColumns(
            {
                f"{source}_count": F.expr(_outflow_sql(source, targets))
                for source in states
            }
        )
    )
    for num_eliminated, eliminated in enumerate(non_goal_states, start=1):
        chains = _eliminate_state(
            chains, eliminated, non_goal_states, targets[num_eliminated:]
        )

    max_probability = F.lit(1.0)
    state_results = (
        F.struct(
            F.lit(state).alias(state_col),
            F.col(f"{state}_count").alias("event_count"),
            (
                max_probability
                if state == goal
                else F.least(max_probability, _transition_column(state, goal))
            ).alias("probability"),
        )
        for state in states
    )
    return chains.select(key, F.inline(F.array(*state_results))).where(
        F.col("event_count") > 0
    )


def _eliminate_state(
    chains: DataFrame, state: str, sources: Sequence[str], targets: Sequence[str]
) -> DataFrame:
    """Redistribute transitions into `state` among its successors, ignoring self-loops."""
    outflow = F.expr(_outflow_sql(state, targets))
    exit_cols = [_transition_column(state, target) for target in targets]
    exit_probabilities = {
        name: zero_if_null(F.try_divide(name, outflow)) for name in exit_cols
    }
    redirected = {
        _transition_column(source, target): F.expr(
            f"{_transition_column(source, target)} + {_transition_column(source, state)} * {_transition_column(state, target)}"
        )
        for source in sources
        for target in targets
        if source != state
    }
    return chains.withColumns(exit_probabilities).withColumns(redirected)


def _transition_column(source: str, target: str) -> str:
    return f"{source}_to_{target}"


def _outflow_sql(source: str, targets: Sequence[str]) -> str:
    return " + ".join(_transition_column(source, target) for target in targets)
