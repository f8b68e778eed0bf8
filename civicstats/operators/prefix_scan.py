"""Running state machines over a sequence that is too long for one task, by a parallel prefix scan.

Each step of the sequence says, without knowing what came before it, what it would do to every state: its ``moves`` is
an array with a *mark* for each, the ``state`` that follows and a ``count`` of events on the way. Moves compose, so runs
of steps are summed up side by side, level upon level, and the true states are then handed back down (Ladner and
Fischer, 1980). Several machines run at once by sharing out the state numbers. It is all built-in functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicstats.functions.json_text import typed_literal

STATES_SCHEMA = "array<struct<state int, count bigint>>"
RUN_STEPS = 128


def with_scan_states(
    steps: DataFrame, sequence: str, position: str, start: Sequence[int], longest: int
) -> DataFrame:
    """Add the marks ``before`` and ``after`` each step, one for each machine, which begins in its ``start`` state.

    The steps of a ``sequence`` are numbered from 0 by ``position``, and none has more than ``longest``.
    """
    in_order = F.sort_array(
        F.collect_list(F.struct(position, *steps.drop(sequence, position).columns))
    )
    runs = steps.groupBy(
        sequence, F.expr(f"{position} div {RUN_STEPS}").alias("run")
    ).agg(in_order.alias("steps"))
    moves = F.col("steps.moves")
    if longest <= RUN_STEPS:
        runs = runs.withColumn(
            "before",
            typed_literal(
                [{"state": state, "count": 0} for state in start], STATES_SCHEMA
            ),
        )
    else:
        composed = F.aggregate(
            F.slice(moves, 2, RUN_STEPS), moves[0], _apply_transitions
        )
        summaries = runs.select(
            sequence, F.col("run").alias(position), composed.alias("moves")
        )
        above = with_scan_states(
            summaries, sequence, position, start, -(-longest // RUN_STEPS)
        )
        runs = runs.join(
            above.select(sequence, F.col(position).alias("run"), "before"),
            [sequence, "run"],
        )

    def extended(trail: Column, own: Column) -> Column:
        return F.array_append(trail, _apply_transitions(F.element_at(trail, -1), own))

    runs = runs.withColumn("trail", F.aggregate(moves, F.array("before"), extended))
    ends = (
        F.slice("trail", first, F.size("steps")).alias(name)
        for first, name in ((1, "before"), (2, "after"))
    )
    return runs.select(sequence, F.inline(F.arrays_zip("steps", *ends))).select(
        sequence, "steps.*", "before", "after"
    )


def _apply_transitions(marks: Column, moves: Column) -> Column:
    def advance(mark: Column) -> Column:
        move = moves[mark["state"]]
        return F.struct(
            move["state"].alias("state"), (mark["count"] + move["count"]).alias("count")
        )

    return F.transform(marks, advance)
