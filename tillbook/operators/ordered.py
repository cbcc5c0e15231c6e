"""Ordered computations within groups of any size.

A window function processes each group in a single task. These operators check for skew first and,
if they find it, range-partition the rows into sorted slices that are summed in parallel.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, spark_partition_id

from tillbook.functions.expressions import alias_expressions
from tillbook.operators.joins import join_null_safe
from tillbook.sources.scratch import materialize

# Groups with at most this many rows are too small to benefit from range partitioning.
SMALL_GROUP_SETTING = "spark.tillbook.smallGroupRows"
SMALL_GROUP_ROWS = 100_000

Ordering = Sequence[Column | str]

_SLICE = "_slice"


def with_running_sums(
    rows: DataFrame, group_by: Sequence[str], order_by: Ordering, **measures: str
) -> DataFrame:
    """Add each measure's running sum as `<name>` and its group total as `total_<name>`.

    The running sum includes the current row, and nulls count as 0. `order_by` should be unique
    within a group. `rows` is evaluated more than once, so materialize it if it is expensive to
    compute.
    """
    measures = {name: f"coalesce({expr}, 0)" for name, expr in measures.items()}
    if _has_skewed_group(rows, group_by):
        return _running_sums_by_slice(rows, group_by, order_by, measures)
    return _running_sums_by_window(rows, group_by, order_by, measures)


def with_row_numbers(
    rows: DataFrame, group_by: Sequence[str], order_by: Ordering, output_column: str
) -> DataFrame:
    """Add consecutive row numbers within each group, starting at 1."""
    return with_running_sums(rows, group_by, order_by, **{output_column: "1"}).drop(
        f"total_{output_column}"
    )


def latest(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return the row with the highest `order_by` values per key, plus any extra `aggregates`.

    Partial aggregation drops older versions before the shuffle, however many versions a key has.
    """
    value_columns = [name for name in rows.columns if name not in (*keys, *order_by)]
    latest_expr = f"max(struct({', '.join((*order_by, *value_columns))}))"
    latest_rows = rows.groupBy(*keys).agg(
        *alias_expressions(winner=latest_expr, **aggregates)
    )
    return latest_rows.select(*keys, "winner.*", *aggregates)


def _has_skewed_group(rows: DataFrame, group_by: Sequence[str]) -> bool:
    """Check whether a window would give one task more than twice the average number of rows.

    Tasks within the small-group limit are never considered skewed. Only counts are shuffled.
    """
    conf = rows.sparkSession.conf
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    partition_expr = f"pmod(hash({', '.join(group_by) or 0}), {num_partitions})"
    row_counts = [
        row["count"] for row in rows.groupBy(F.expr(partition_expr)).count().collect()
    ]
    small_group_limit = int(conf.get(SMALL_GROUP_SETTING, str(SMALL_GROUP_ROWS)))
    return max(row_counts, default=0) > max(
        2 * sum(row_counts) / num_partitions, small_group_limit
    )


def _running_sums_by_window(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Ordering,
    measures: Mapping[str, str],
) -> DataFrame:
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    columns = {}
    for name, expr in measures.items():
        columns[name] = F.expr(f"sum({expr})").over(running_window)
        columns[f"total_{name}"] = F.expr(f"sum({expr})").over(total_window)
    return rows.withColumns(columns)


def _running_sums_by_slice(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Ordering,
    measures: Mapping[str, str],
) -> DataFrame:
    # Range boundaries are sampled, so materialize the slices to keep both branches consistent.
    repartitioned = rows.repartitionByRange(*group_by, *order_by)
    sliced = materialize(
        repartitioned.withColumn(_SLICE, spark_partition_id()), "slices"
    )
    slice_keys = [_SLICE, *group_by]

    subtotals = sliced.groupBy(*slice_keys).agg(
        *alias_expressions(
            **{f"_own_{name}": f"sum({expr})" for name, expr in measures.items()}
        )
    )
    subtotal_measures = {"_pieces": "1", **{name: f"_own_{name}" for name in measures}}
    outputs = {output: name for name in measures for output in (name, f"total_{name}")}
    offset_exprs = {
        f"_carried_{out}": f"{out} - _own_{name}" for out, name in outputs.items()
    }
    offsets = (
        _running_sums_by_window(subtotals, group_by, [_SLICE], subtotal_measures)
        .filter("total__pieces > 1")
        .select(*slice_keys, *alias_expressions(**offset_exprs))
    )

    # Only a slice's first and last groups can span other slices, so the broadcast has at most two
    # rows per slice.
    local_sums = _running_sums_by_window(sliced, slice_keys, order_by, measures)
    joined = join_null_safe(local_sums, broadcast(offsets), slice_keys, "left")
    global_sum_exprs = {out: f"{out} + coalesce(_carried_{out}, 0)" for out in outputs}
    return joined.select(*rows.columns, *alias_expressions(**global_sum_exprs))
