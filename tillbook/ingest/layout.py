"""Partitioning and sort order for raw tables, used for data skipping in place of indexes.

Fact tables are partitioned by event month, so date filters and late-arriving corrections touch few
partitions. Within each file, rows are sorted by the IDs that queries filter on.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, when

from tillbook.functions.dates import month_key
from tillbook.operators.distribution import needs_rebalancing
from tillbook.sources.schemas import SCHEMAS

PARTITION_COLUMN = "event_month"

_SUPPLY_DATE_COLUMNS = {
    "fact_purchase_order": "order_date",
    "fact_shipment": "shipped_date",
}

# Source dates are not validated, so bound the range to avoid a partition per invalid value.
_VALID_MONTH_RANGE = (198001, 209912)


def with_partition_column(df: DataFrame, table: str) -> DataFrame:
    """Add the YYYYMM partition column, using 0 for dimensions and missing or invalid months."""
    if not SCHEMAS[table].is_fact:
        return df.withColumn(PARTITION_COLUMN, lit(0))
    month = (
        month_key(_SUPPLY_DATE_COLUMNS[table])
        if table in _SUPPLY_DATE_COLUMNS
        else expr("date_id div 100")
    )
    is_valid_month = month.between(*_VALID_MONTH_RANGE) & (month % 100).between(1, 12)
    return df.withColumn(PARTITION_COLUMN, when(is_valid_month, month).otherwise(0))


def can_skip_shuffle(df: DataFrame, table: str) -> bool:
    """Return whether each read task can write its rows directly, as one file per month."""
    return not needs_rebalancing(with_partition_column(df, table), PARTITION_COLUMN)


def partition_by_month(
    df: DataFrame, table: str, skip_shuffle: bool = False
) -> DataFrame:
    """Add the partition column and rebalance on it, unless `skip_shuffle` is set."""
    df_with_month = with_partition_column(df, table)
    return (
        df_with_month
        if skip_shuffle
        else df_with_month.hint("rebalance", PARTITION_COLUMN)
    )


def sort_for_write(df: DataFrame, table: str) -> DataFrame:
    """Sort the output of `partition_by_month` within partitions before writing."""
    if table in _SUPPLY_DATE_COLUMNS:
        sort_columns = ["supplier_id", "store_id"]
    elif SCHEMAS[table].is_fact:
        sort_columns = ["store_id", "product_id", "date_id"]
    else:
        sort_columns = [SCHEMAS[table].key]
    return df.sortWithinPartitions(PARTITION_COLUMN, *sort_columns)
