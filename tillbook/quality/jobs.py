"""Data quality, reconciliation and audit jobs. Failures are returned as rows rather than raised.

When `refresh_dir` is set, a job tests the models stored there instead of recomputing them.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.joins import union_all
from tillbook.quality import (
    audits,
    declared,
    integrity,
    mart_keys,
    profiles,
    reconciliation,
)
from tillbook.quality.expectations import run_tests
from tillbook.session import run_concurrently
from tillbook.sources.raw import RawLayer
from tillbook.sources.schemas import FACTS
from tillbook.sources.stored import Store
from tillbook.warehouse.models import ENRICHED_TABLES, MARTS, Warehouse
from tillbook.warehouse.storage import StoredWarehouse, get_model_table, open_warehouse


def source_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the primary keys and required foreign keys of the raw tables."""
    return _format_test_results(
        run_tests(RawLayer(spark, data_dir), declared.SOURCE_EXPECTATIONS), "table_name"
    )


def staging_required_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each required staging column."""
    results_df = _run_staging_tests(spark, data_dir, "not_null")
    return results_df.select(
        "table_name", "column_name", "row_count", "failures", "passed"
    )


def staging_key_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test that each staging table's primary key is unique."""
    results_df = _run_staging_tests(spark, data_dir, "unique")
    return results_df.select(
        "table_name", "column_name", "row_count", "failures", "passed"
    )


def accepted_value_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values outside the accepted set for each staging enum column."""
    return _run_staging_tests(spark, data_dir, "accepted_values").selectExpr(
        "table_name",
        "column_name",
        "failing_rows",
        "failures AS failing_values",
        "passed",
    )


def relationship_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned foreign keys to dates, stores, products, suppliers, sales and orders."""
    return declared.run_relationship_tests(RawLayer(spark, data_dir))


def enriched_tests(
    spark: SparkSession, data_dir: str, refresh_dir: str | None = None
) -> DataFrame:
    """Test the enriched tables for unmatched lookups and duplicates caused by join fan-out."""
    models = open_warehouse(spark, data_dir, refresh_dir).models(ENRICHED_TABLES)
    return _format_test_results(
        run_tests(models, declared.ENRICHED_EXPECTATIONS), "model"
    )


def mart_tests(
    spark: SparkSession, data_dir: str, refresh_dir: str | None = None
) -> DataFrame:
    """Run the `not_null` and `accepted_values` tests on the marts."""
    marts = open_warehouse(spark, data_dir, refresh_dir).models(MARTS)
    return _format_test_results(run_tests(marts, declared.MART_EXPECTATIONS), "mart")


def mart_rate_checks(
    spark: SparkSession, data_dir: str, refresh_dir: str | None = None
) -> DataFrame:
    """Count the mart rows with out-of-range rates."""
    marts = open_warehouse(spark, data_dir, refresh_dir).models(
        reconciliation.MART_RATES
    )
    return reconciliation.check_rate_ranges(marts)


def mart_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile the marts stored in `output_dir` with the facts; missing marts are built first.

    Also writes the marts' row counts and rate checks as reports.
    """
    warehouse = Warehouse(spark, data_dir)
    store = Store(spark, output_dir)
    _build_missing_marts(warehouse, store)
    marts = StoredWarehouse(store).models(MARTS)
    store.report(
        mart_row_counts=reconciliation.count_table_rows(marts, "mart"),
        mart_rate_checks=reconciliation.check_rate_ranges(marts),
    )
    return reconciliation.reconcile_marts_with_facts(marts, warehouse.raw)


def mart_row_count_checks(
    spark: SparkSession, data_dir: str, refresh_dir: str | None = None
) -> DataFrame:
    """Check that each stored mart has exactly one row per key in its source facts."""
    warehouse = Warehouse(spark, data_dir)
    store = Store(spark, refresh_dir)
    if not refresh_dir:
        _build_missing_marts(warehouse, store)
    return mart_keys.check_mart_keys(StoredWarehouse(store).models(MARTS), warehouse)


def store_integrity_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the integrity violations in returns, shrink events and inventory snapshots."""
    raw = RawLayer(spark, data_dir)
    rule_builders = (
        integrity.return_rules,
        integrity.shrink_rules,
        integrity.snapshot_rules,
    )
    return union_all(build_rules(raw).violations() for build_rules in rule_builders)


def supply_integrity_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the integrity violations in purchase order lines and shipments."""
    raw = RawLayer(spark, data_dir)
    rule_builders = (integrity.order_rules, integrity.shipment_rules)
    return union_all(build_rules(raw).violations() for build_rules in rule_builders)


def cross_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile total sold, returned, shrink and delivered units with the inventory snapshots."""
    return reconciliation.reconcile_facts_with_snapshots(RawLayer(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact null counts and approximate distinct counts for every fact column."""
    raw = RawLayer(spark, data_dir)
    return union_all(profiles.profile_columns(raw[fact], fact) for fact in FACTS)


def fact_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales, returns, shrink and orders by channel, reason, category, risk and status."""
    raw = RawLayer(spark, data_dir)
    return union_all(
        profiles.summarize_by_attribute(raw, fact) for fact in profiles.BREAKDOWNS
    )


def overall_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return rates over all sales and returns, including rows excluded from the marts."""
    raw = RawLayer(spark, data_dir)
    return profiles.compute_return_totals(raw["fact_sales"], raw["fact_return"])


def shipment_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for shipment delays, transit times and short-shipped units."""
    measures = ["delay_days", "actual_transit_days", "short_shipped_units"]
    return profiles.describe_numeric_columns(
        Warehouse(spark, data_dir).shipments, measures
    )


def sales_pricing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sales line prices, revenues and margins that differ from their recomputed values."""
    return audits.find_amount_mismatches(RawLayer(spark, data_dir)["fact_sales"])


def refund_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each return with its sale: expected refund, days since sale and over-returns."""
    raw = RawLayer(spark, data_dir)
    return audits.reconcile_refunds(
        raw["fact_return"], raw["fact_sales"], raw["dim_calendar"]
    )


def supplier_delay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each supplier's delays against delivery dates and its risk level against its score."""
    raw = RawLayer(spark, data_dir)
    return audits.reconcile_supplier_delays(raw["dim_supplier"], raw["fact_shipment"])


def _run_staging_tests(spark: SparkSession, data_dir: str, test_type: str) -> DataFrame:
    expectations = declared.only(test_type, declared.STAGING_EXPECTATIONS)
    warehouse = Warehouse(spark, data_dir)
    return run_tests(
        {table: warehouse.staged(table) for table in expectations}, expectations
    )


def _format_test_results(results_df: DataFrame, name_column: str) -> DataFrame:
    return results_df.selectExpr(
        f"table_name AS {name_column}", "column_name", "test", "failures", "passed"
    )


def _build_missing_marts(warehouse: Warehouse, store: Store) -> None:
    missing_marts = warehouse.models(
        [name for name in MARTS if not get_model_table(store, name).exists()]
    )
    write_tasks = [
        partial(get_model_table(store, name).replace, df)
        for name, df in missing_marts.items()
    ]
    run_concurrently(store.spark, *write_tasks)
