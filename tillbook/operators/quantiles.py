"""Exact percentiles that, unlike `percentile`, never collect a column's values in one task."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillbook.functions.expressions import literal
from tillbook.operators.ordered import with_running_sums
from tillbook.sources.scratch import materialize

# The sketch's rank error is at most a fifth of the margin. With at least this many rows, the
# remaining margin spans hundreds of ranks, so each bracket is guaranteed to contain both values
# adjacent to its quantile.
_MIN_ROWS_FOR_SKETCH = 100_000
_SKETCH_ACCURACY = 1000
_BRACKET_MARGIN = 0.005


def exact_quantiles(
    rows: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Compute linearly interpolated quantiles of each column's non-null values.

    Quantiles are None for a column with no non-null values. For n sorted values, quantile q is at
    zero-based position q * (n - 1). Only the two values adjacent to each position are collected to
    the driver.
    """
    value_exprs = [f"double({name})" for name in columns]
    if rows.count() >= _MIN_ROWS_FOR_SKETCH:
        value_exprs = _reduce_cardinality(rows, value_exprs, probabilities)
    value_counts = (
        _unpivot_values(rows, value_exprs)
        .groupBy("source", "value")
        .agg(F.expr("count(*) AS copies"))
    )
    positions = [f"{literal(float(q))} * (total_reached - 1)" for q in probabilities]
    neighbour_conditions = [
        f"(reached > floor({pos}) AND reached - copies <= ceil({pos}))"
        for pos in positions
    ]
    neighbours = (
        with_running_sums(
            materialize(value_counts, "tallies"),
            ["source"],
            ["value"],
            reached="copies",
        )
        .filter(" OR ".join(neighbour_conditions))
        .collect()
    )
    return {
        name: [
            _interpolate(
                [row for row in neighbours if row.source == column_index], probability
            )
            for probability in probabilities
        ]
        for column_index, name in enumerate(columns)
    }


def _reduce_cardinality(
    rows: DataFrame, value_exprs: list[str], probabilities: Sequence[float]
) -> list[str]:
    """Rewrite `value_exprs` to give the same quantiles with fewer distinct values to shuffle.

    An approximate percentile sketch brackets each quantile. Values outside all brackets are rounded
    down to the upper bound of the next lower bracket, which preserves ranks.
    """
    bound_probabilities = ", ".join(
        literal(min(max(probability + sign * _BRACKET_MARGIN, 0.0), 1.0))
        for probability in sorted(probabilities, reverse=True)
        for sign in (-1, 1)
    )
    sketch = F.expr(
        f"percentile_approx(value, array({bound_probabilities}), {_SKETCH_ACCURACY})"
    )
    sketches = (
        _unpivot_values(rows, value_exprs)
        .groupBy("source")
        .agg(F.count("value"), sketch)
    )
    reduced_exprs = list(value_exprs)
    for column_index, count, bounds in sketches.collect():
        if count >= _MIN_ROWS_FOR_SKETCH:
            expr = value_exprs[column_index]
            brackets = [*zip(bounds[::2], bounds[1::2]), (-math.inf, -math.inf)]
            when_clauses = (
                f"WHEN {expr} >= {literal(lower)} THEN least({expr}, {literal(upper)})"
                for lower, upper in brackets
            )
            reduced_exprs[column_index] = f"CASE {' '.join(when_clauses)} END"
    return reduced_exprs


def _unpivot_values(rows: DataFrame, value_exprs: list[str]) -> DataFrame:
    """Unpivot to one row per non-null `value`, with the index of its expression as `source`."""
    return rows.selectExpr(
        f"posexplode(array({', '.join(value_exprs)})) AS (source, value)"
    ).dropna()


def _interpolate(neighbours: list[Row], probability: float) -> float | None:
    if not neighbours:
        return None
    position = probability * (neighbours[0].total_reached - 1)
    lower, upper = (
        min(row.value for row in neighbours if row.reached > index)
        for index in (math.floor(position), math.ceil(position))
    )
    return lower + (upper - lower) * (position - math.floor(position))
