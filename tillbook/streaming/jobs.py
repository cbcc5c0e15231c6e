"""Jobs that read raw tables as file streams.

Each processes the files that have arrived since its last run on the same `output_dir`, at most
`files_per_batch` per micro-batch, and returns its output table.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.rules.expected_loss import find_investigation_alerts
from tillbook.sources.raw import RawLayer
from tillbook.sources.stored import Store
from tillbook.streaming import aggregates, landed_sales, live_table, return_matching


def stream_landing_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update daily sales per store from landing CSV lines, handling duplicates and corrections."""
    landing_records = RawLayer(spark, data_dir).stream("landing_csv", files_per_batch)
    return landed_sales.build_live_daily_sales(
        Store(spark, output_dir), landing_records
    ).catch_up()


def stream_margin_at_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update weekly margin at risk per store from the sales, return and shrink streams."""
    raw = RawLayer(spark, data_dir)
    store = Store(spark, output_dir)
    fact_tables = ("fact_sales", "fact_return", "fact_shrink_event")
    streams = (raw.stream(table, files_per_batch) for table in fact_tables)
    return aggregates.build_live_margin_at_risk(
        store, *streams, raw["dim_calendar"]
    ).catch_up()


def stream_return_matching(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Match returns to sale lines as both arrive, identifying refunds with no recent sale."""
    raw = RawLayer(spark, data_dir)
    streams = (
        raw.stream(table, files_per_batch) for table in ("fact_return", "fact_sales")
    )
    return return_matching.matched_returns(
        Store(spark, output_dir), *streams
    ).catch_up()


def stream_shrink_investigations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Emit alerts for shrink events that need investigation, marking those staff did not flag."""
    raw = RawLayer(spark, data_dir)
    events = raw.stream("fact_shrink_event", files_per_batch)
    alerts = find_investigation_alerts(events, raw["dim_store"])
    return live_table.create_append_table(
        Store(spark, output_dir), "shrink_alerts", alerts
    ).catch_up()


def stream_inventory_position(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the stock position and inventory health status for each store and product."""
    raw = RawLayer(spark, data_dir)
    store = Store(spark, output_dir)
    snapshots = raw.stream("fact_inventory_snapshot", files_per_batch)
    return aggregates.build_live_stock_positions(
        store, snapshots, raw["dim_calendar"]
    ).catch_up()
