"""Warehouse models as lazy DataFrames over a raw layer, for jobs that start from the raw tables."""

from collections import ChainMap
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.joins import lookup
from tillbook.sources.raw import RawLayer
from tillbook.warehouse import deliveries, enriched, marts, staging

ENRICHED_TABLES = (
    "sales_enriched",
    "returns_enriched",
    "shrink_enriched",
    "inventory_enriched",
    "fulfillment_enriched",
)
MARTS = tuple(marts.KEYS_BY_MART)


def _make_staged_property(table: str) -> property:
    return property(lambda self: self.staged(table), doc=f"The staged rows of {table}.")


class Warehouse:
    """Lazy staging, enriched and mart models, computed only when a job runs an action.

    Spark cannot know that a dimension's key is unique, so it keeps a join even if none of its
    columns is used. The marts therefore skip the enriched tables and look up only what they need.
    """

    calendar = _make_staged_property("dim_calendar")
    stores = _make_staged_property("dim_store")
    products = _make_staged_property("dim_product")
    suppliers = _make_staged_property("dim_supplier")
    promotions = _make_staged_property("dim_promotion")
    sales = _make_staged_property("fact_sales")
    returns = _make_staged_property("fact_return")
    shrink_events = _make_staged_property("fact_shrink_event")
    order_lines = _make_staged_property("fact_purchase_order")
    shipments = _make_staged_property("fact_shipment")
    snapshots = _make_staged_property("fact_inventory_snapshot")

    def __init__(self, spark: SparkSession, data_dir: str, **overrides: DataFrame):
        """Tables in `overrides` are staged in place of the raw tables of the same name."""
        self.raw = RawLayer(spark, data_dir)
        self._sources = ChainMap(overrides, self.raw)
        self._staged_tables: dict[str, DataFrame] = {}

    def staged(self, table: str) -> DataFrame:
        if table not in self._staged_tables:
            _, transform = staging.MODELS[table]
            self._staged_tables[table] = transform(self._sources[table])
        return self._staged_tables[table]

    def model(self, name: str) -> DataFrame:
        """Return an enriched table or mart by name."""
        return getattr(self, name)

    def models(self, names: Iterable[str]) -> dict[str, DataFrame]:
        return {name: self.model(name) for name in names}

    def with_period(self, facts: DataFrame) -> DataFrame:
        """Add the calendar date and fiscal period of each row's `date_id`."""
        return lookup(
            facts,
            self.calendar,
            "date_id",
            "calendar_date",
            *marts.QUARTER_KEYS,
            "fiscal_week",
        )

    def with_category(self, facts: DataFrame) -> DataFrame:
        return lookup(facts, self.products, "product_id", "category")

    def classified(self, facts: DataFrame) -> DataFrame:
        """Add both the product's category and the fiscal period."""
        return self.with_period(self.with_category(facts))

    @cached_property
    def sales_enriched(self) -> DataFrame:
        return enriched.sales(
            self.sales, self.calendar, self.stores, self.products, self.promotions
        )

    @cached_property
    def returns_enriched(self) -> DataFrame:
        return enriched.returns(
            self.returns, self.sales, self.calendar, self.stores, self.products
        )

    @cached_property
    def shrink_enriched(self) -> DataFrame:
        return enriched.shrink(
            self.shrink_events, self.calendar, self.stores, self.products
        )

    @cached_property
    def inventory_enriched(self) -> DataFrame:
        return enriched.inventory(
            self.snapshots, self.calendar, self.stores, self.products
        )

    @cached_property
    def fulfillment_enriched(self) -> DataFrame:
        return enriched.fulfillment(
            self.shipments, self.order_lines, self.suppliers, self.stores, self.products
        )

    @cached_property
    def mart_executive_kpis(self) -> DataFrame:
        facts = (self.sales, self.returns, self.shrink_events, self.snapshots)
        return marts.executive_kpis(*map(self.with_period, facts), self._deliveries)

    @cached_property
    def mart_inventory_health(self) -> DataFrame:
        snapshots_with_store = lookup(
            self.snapshots, self.stores, "store_id", "region", "store_format"
        )
        snapshots = self.classified(snapshots_with_store).withColumnRenamed(
            "calendar_date", "snapshot_date"
        )
        return marts.inventory_health(snapshots)

    @cached_property
    def mart_return_shrink_leakage(self) -> DataFrame:
        return marts.return_shrink_leakage(*self._margin_facts)

    @cached_property
    def mart_fulfillment_reliability(self) -> DataFrame:
        return marts.fulfillment_reliability(self._supplier_deliveries)

    @cached_property
    def mart_store_category_profitability(self) -> DataFrame:
        return marts.store_category_profitability(*self._margin_facts, self.stores)

    @cached_property
    def mart_supplier_performance(self) -> DataFrame:
        return marts.supplier_performance(self._supplier_deliveries)

    @cached_property
    def _margin_facts(self) -> list[DataFrame]:
        return [
            self.classified(facts)
            for facts in (self.sales, self.returns, self.shrink_events)
        ]

    @cached_property
    def _deliveries(self) -> DataFrame:
        return deliveries.build_from_staged(
            self.shipments, self.order_lines, self.calendar
        )

    @cached_property
    def _supplier_deliveries(self) -> DataFrame:
        deliveries_with_category = self.with_category(self._deliveries)
        return lookup(
            deliveries_with_category,
            self.suppliers,
            "supplier_id",
            *marts.SUPPLIER_ATTRIBUTES,
        )
