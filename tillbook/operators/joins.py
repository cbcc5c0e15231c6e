"""Joins structured so that adaptive query execution (AQE) can split skewed partitions.

None of them uses a broadcast hint. Spark broadcasts a side whose size is below
`spark.sql.autoBroadcastJoinThreshold` and shuffles it otherwise.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tillbook.functions.expressions import alias_expressions


def lookup(
    rows: DataFrame, table: DataFrame, key: str, *columns: str, **aliases: str
) -> DataFrame:
    """Left join columns from a lookup table that is unique on `key`; unmatched keys get nulls."""
    return rows.join(
        table.select(key, *columns, *alias_expressions(**aliases)), key, "left"
    )


def join_aggregate(
    rows: DataFrame, aggregated: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join detail rows to an aggregate that is grouped by the same `keys`.

    AQE splits a skewed partition only if both sides of the join come directly from a shuffle. The
    aggregate is already partitioned by the join keys, so Spark would not shuffle it again. Wrapping
    the keys in a no-op expression hides that partitioning from the planner. This costs one extra
    shuffle of the small side, and only when it is too large to broadcast.
    """
    wrapped_keys = {
        key: expr(f"CASE WHEN {key} IS NOT NULL THEN {key} END") for key in keys
    }
    return rows.join(aggregated.withColumns(wrapped_keys), list(keys), how)


def skew_safe_left_join(rows: DataFrame, details: DataFrame, key: str) -> DataFrame:
    """Left join `rows` to `details`, tolerating key skew on either side.

    AQE can split the right side of an inner join but not a left join, so unmatched rows are added
    separately. The inner and anti joins both read the rows with non-null keys and so reuse one
    shuffle.
    """
    non_null_key_rows = rows.filter(f"{key} IS NOT NULL")
    null_key_rows = rows.filter(f"{key} IS NULL")
    unmatched = join_aggregate(
        non_null_key_rows, details.select(key).distinct(), [key], "left_anti"
    )
    return union_all([non_null_key_rows.join(details, key), unmatched, null_key_rows])


def join_null_safe(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` using null-safe equality."""
    aliases = {key: f"_other_{key}" for key in keys}
    join_condition: Column = expr(
        " AND ".join(f"{key} <=> {aliases[key]}" for key in keys)
    )
    return rows.join(other.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def cross_join_aggregates(*aggregates: DataFrame) -> DataFrame:
    """Combine the columns of several single-row aggregates into one row."""
    unioned = union_all(aggregates)
    return unioned.agg(
        *alias_expressions(**{name: f"max({name})" for name in unioned.columns})
    )
