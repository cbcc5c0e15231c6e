"""Jobs that load CSV files and upsert records from the landing area.

Each load job reads `<table>.csv` from `csv_dir`, overwrites `raw/<table>` in `output_dir`, writes
its reports there and returns a summary of the loaded table. Rows that violate business rules are
still loaded, and the violations are counted. Reference tables for validation are read from
`related_dir`, which defaults to the raw layer in `output_dir`.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.expressions import (
    cast_money,
    sum_money_columns,
    alias_expressions,
    safe_divide,
)
from tillbook.ingest import landing
from tillbook.ingest.loading import resolve_related_tables, load_table, load_tables
from tillbook.ingest.upserts import MergedTable, merge_landing
from tillbook.operators.joins import cross_join_aggregates, union_all
from tillbook.quality import integrity, profiles, reconciliation
from tillbook.session import run_concurrently
from tillbook.sources.raw import RawLayer
from tillbook.sources.schemas import DIMENSIONS
from tillbook.sources.scratch import materialize
from tillbook.sources.stored import Store

_PROFILED_SALES_COLUMNS = "sales_id date_id store_id product_id quantity_sold net_sales_revenue gross_margin".split()
_SUMMED_STOCK_COLUMNS = (
    "received_units sold_units returned_units shrink_units ending_inventory_units inventory_value"
).split()

# Primary keys are validated as unique and non-null on load, so skip the distinct-count shuffle.
_DISTINCT_KEYS = "count(*)"


def load_dimensions(
    spark: SparkSession, csv_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the five dimension tables and return their row counts."""
    loaded_tables = load_tables(Store(spark, output_dir), csv_dir, *DIMENSIONS)
    return reconciliation.count_table_rows(loaded_tables, "table_name")


def reload_store_dimension(
    spark: SparkSession, csv_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reload only the store dimension and return store counts by risk profile."""
    stores = load_table(Store(spark, output_dir), csv_dir, "dim_store")
    return profiles.compute_value_frequencies(
        stores, "risk_profile", "store_count", "store_share"
    )


def load_sales(
    spark: SparkSession, csv_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load sales lines, write a breakdown by channel and return summary metrics."""
    store = Store(spark, output_dir)
    tables = load_tables(store, csv_dir, "fact_sales")
    store.report(sales_breakdown=profiles.summarize_by_attribute(tables, "fact_sales"))
    return tables["fact_sales"].select(
        *alias_expressions(
            row_count="count(*)",
            distinct_sales_ids=_DISTINCT_KEYS,
            distinct_transactions="count(DISTINCT transaction_id)",
            min_date_id="min(date_id)",
            max_date_id="max(date_id)",
            total_units_sold="sum(quantity_sold)",
        ),
        *sum_money_columns("gross_revenue", "net_sales_revenue", "gross_margin"),
        *alias_expressions(
            gross_margin_rate=safe_divide("sum(gross_margin)", "sum(net_sales_revenue)")
        ),
        *alias_expressions(
            **{
                f"null_{name}": f"count(*) - count({name})"
                for name in _PROFILED_SALES_COLUMNS
            }
        ),
    )


def load_returns(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    related_dir: str | None = None,
) -> DataFrame:
    """Load returns and validate them against their sales lines."""
    store = Store(spark, output_dir)
    tables = resolve_related_tables(
        load_tables(store, csv_dir, "fact_return"), store, related_dir
    )
    store.report(
        return_gaps=profiles.count_nulls_and_negatives(tables["fact_return"]),
        return_breakdown=profiles.summarize_by_attribute(tables, "fact_return"),
    )
    rules = integrity.return_rules(tables)
    return rules.rows.select(
        *alias_expressions(
            row_count="count(*)",
            distinct_return_ids=_DISTINCT_KEYS,
            distinct_sales_ids_returned="count(DISTINCT sales_id)",
            min_return_date_id="min(date_id)",
            max_return_date_id="max(date_id)",
            total_returned_units="sum(returned_units)",
            total_refund_amount="sum(refund_amount)",
            avg_refund_amount=safe_divide("sum(refund_amount)", "count(refund_amount)"),
            returns_without_matching_sale=rules.count("no_sale"),
            returns_exceeding_sold_units=rules.count("exceeds_sold_units"),
            non_positive_refunds=rules.count("non_positive_refund"),
        )
    )


def load_shrink_events(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    related_dir: str | None = None,
) -> DataFrame:
    """Load shrink events and validate them against the dimensions and same-day sales."""
    store = Store(spark, output_dir)
    tables = resolve_related_tables(
        load_tables(store, csv_dir, "fact_shrink_event"), store, related_dir
    )
    store.report(
        shrink_gaps=profiles.count_nulls_and_negatives(tables["fact_shrink_event"]),
        shrink_breakdown=profiles.summarize_by_attribute(tables, "fact_shrink_event"),
    )
    rules = integrity.shrink_rules(tables)
    total_value = "sum(estimated_shrink_value)"
    return rules.rows.select(
        *alias_expressions(
            row_count="count(*)",
            distinct_shrink_event_ids=_DISTINCT_KEYS,
            min_date_id="min(date_id)",
            max_date_id="max(date_id)",
            total_shrink_units="sum(shrink_units)",
            total_estimated_shrink_value=total_value,
            avg_shrink_event_value=safe_divide(
                total_value, "count(estimated_shrink_value)"
            ),
            investigation_flags="count_if(investigation_flag)",
            shrink_without_matching_product=rules.count("no_product"),
            shrink_without_matching_store=rules.count("no_store"),
            shrink_without_matching_date=rules.count("no_date"),
            shrink_without_sales_activity=rules.count("no_sales_activity"),
            non_positive_shrink_units=rules.count("non_positive_units"),
            non_positive_shrink_value=rules.count("non_positive_value"),
        )
    )


def load_orders_and_shipments(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    related_dir: str | None = None,
) -> DataFrame:
    """Load and validate purchase order lines and their shipments."""
    store = Store(spark, output_dir)
    loaded_tables = load_tables(store, csv_dir, "fact_purchase_order", "fact_shipment")
    order_lines, shipments = loaded_tables.values()
    tables = resolve_related_tables(loaded_tables, store, related_dir)
    rule_sets = (integrity.order_rules(tables), integrity.shipment_rules(tables))
    store.report(
        order_gaps=profiles.count_nulls_and_negatives(order_lines),
        shipment_gaps=profiles.count_nulls_and_negatives(shipments),
        supply_rule_counts=union_all(rules.counts() for rules in rule_sets),
        order_breakdown=profiles.summarize_by_attribute(tables, "fact_purchase_order"),
        shipment_delays=profiles.delays_by_supplier_risk(
            shipments, tables["dim_supplier"]
        ),
    )
    order_metrics = alias_expressions(
        order_lines="count(*)",
        distinct_orders="count(DISTINCT purchase_order_id)",
        min_order_date="min(order_date)",
        max_order_date="max(order_date)",
        total_ordered_units="sum(ordered_units)",
        total_ordered_cost=cast_money("sum(ordered_units * unit_cost)"),
    )
    shipment_metrics = alias_expressions(
        shipments="count(*)",
        distinct_shipped_orders="count(DISTINCT purchase_order_id)",
        min_delivered_date="min(delivered_date)",
        max_delivered_date="max(delivered_date)",
        total_shipped_units="sum(shipped_units)",
        total_delivered_units="sum(delivered_units)",
        delayed_shipments="count_if(delayed_flag)",
        delay_rate=safe_divide("count_if(delayed_flag)", "count(*)"),
        avg_delay_days="avg(delay_days)",
        max_delay_days="max(delay_days)",
    )
    return cross_join_aggregates(
        order_lines.select(*order_metrics), shipments.select(*shipment_metrics)
    )


def load_inventory_snapshots(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    related_dir: str | None = None,
) -> DataFrame:
    """Load and validate inventory snapshots, and reconcile them with the other fact tables."""
    store = Store(spark, output_dir)
    loaded_tables = load_tables(store, csv_dir, "fact_inventory_snapshot")
    (snapshots,) = loaded_tables.values()
    tables = resolve_related_tables(loaded_tables, store, related_dir)
    store.report(
        snapshot_gaps=profiles.count_nulls_and_negatives(
            snapshots, integrity.SNAPSHOT_MEASURES
        ),
        snapshot_reconciliation=reconciliation.reconcile_facts_with_snapshots(tables),
    )
    rules = integrity.snapshot_rules(tables)
    return rules.rows.select(
        *alias_expressions(
            row_count="count(*)",
            distinct_snapshot_ids=_DISTINCT_KEYS,
            min_date_id="min(date_id)",
            max_date_id="max(date_id)",
            **{f"total_{name}": f"sum({name})" for name in _SUMMED_STOCK_COLUMNS},
            stockout_snapshots="count_if(stockout_flag)",
            overstock_snapshots="count_if(overstock_flag)",
            stockout_rate=safe_divide("count_if(stockout_flag)", "count(*)"),
            overstock_rate=safe_divide("count_if(overstock_flag)", "count(*)"),
            inventory_without_matching_date=rules.count("no_date"),
            inventory_without_matching_store=rules.count("no_store"),
            inventory_without_matching_product=rules.count("no_product"),
            negative_rows=f"count_if(least({', '.join(integrity.SNAPSHOT_MEASURES)}) < 0)",
        )
    )


def landing_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify landing records, write accepted ones as typed rows and quarantine the rest."""
    store = Store(spark, output_dir)
    records = RawLayer(spark, data_dir)["landing_csv"].distinct()
    classified = materialize(landing.classify_records(records), "landed")
    write_tasks = (
        partial(
            store.table(f"accepted/{table}").replace,
            landing.accepted(classified, table),
        )
        for table in landing.LANDED_TABLES
    )
    run_concurrently(
        spark, partial(landing.quarantine, store, "landing", classified), *write_tasks
    )
    key_columns = alias_expressions(
        record_key=f"if({landing.ACCEPTED_FILTER}, field_0, NULL)"
    )
    return classified.select("record_id", "table_name", "status", *key_columns)


def sales_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert late-arriving and corrected sales lines without a full reload."""
    return _merge_landing(spark, data_dir, output_dir, "fact_sales").read()


def purchase_order_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new purchase order lines and changes to status or delivery date."""
    merged = _merge_landing(spark, data_dir, output_dir, "fact_purchase_order")
    return merged.read(previous_status="order_status")


def store_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new stores and updated risk profiles into the store dimension."""
    merged = _merge_landing(spark, data_dir, output_dir, "dim_store")
    return merged.read(previous_risk_profile="risk_profile")


def shipment_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert carrier dispatch notices and delivery confirmations into the shipment table."""
    merged = _merge_landing(spark, data_dir, output_dir, "fact_shipment")
    return merged.read(previous_delivered_date="delivered_date")


def _merge_landing(
    spark: SparkSession, data_dir: str, output_dir: str | None, table: str
) -> MergedTable:
    return merge_landing(Store(spark, output_dir), RawLayer(spark, data_dir), table)
