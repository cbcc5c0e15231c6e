"""Helpers for repartitioning data before a write."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tillbook.functions.expressions import alias_expressions

_MIN_ROWS_PER_FILE = 10_000
_MAX_ROWS_PER_TASK = 10_000_000


def cluster_for_write(rows: DataFrame, partition_by: str, *sort_by: str) -> DataFrame:
    """Rebalance and sort rows for well-sized output files, splitting large partitions."""
    return rows.hint("rebalance", partition_by).sortWithinPartitions(
        partition_by, *sort_by
    )


def needs_rebalancing(rows: DataFrame, partition_by: str) -> bool:
    """Check whether a partitioned write of `rows` would create small files or overload a task.

    Reads only the partition column and shuffles only counts.
    """
    file_row_counts = rows.groupBy(
        spark_partition_id().alias("task"), partition_by
    ).count()
    task_stats = file_row_counts.groupBy("task").agg(
        *alias_expressions(files="count(*)", held="sum(count)")
    )
    avg_file_rows, max_task_rows = task_stats.selectExpr(
        "sum(held) / sum(files)", "max(held)"
    ).first()
    return (
        avg_file_rows is None
        or avg_file_rows < _MIN_ROWS_PER_FILE
        or max_task_rows > _MAX_ROWS_PER_TASK
    )
