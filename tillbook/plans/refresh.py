"""Pipeline stages from CSV files to published predictions. Stages share only the output folder."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from tillbook.ingest.loading import RAW_FOLDER, load_tables
from tillbook.operators.joins import union_all
from tillbook.plans.build import build_warehouse
from tillbook.quality import declared, reconciliation
from tillbook.quality.expectations import run_tests
from tillbook.risk import publishing
from tillbook.risk.features import SOURCE_MARTS, build_cases
from tillbook.risk.workspace import RiskWorkspace
from tillbook.sources.schemas import RAW_TABLES
from tillbook.sources.scratch import materialize
from tillbook.sources.stored import Store
from tillbook.warehouse.models import MARTS, Warehouse
from tillbook.warehouse.storage import StoredWarehouse


def build_refresh_stages(store: Store, csv_dir: str) -> dict[str, Callable[[], int]]:
    """Return the six stages in execution order. Each stage returns its output row count."""
    workspace = RiskWorkspace(store)

    def load() -> int:
        return _count_total_rows(load_tables(store, csv_dir, *RAW_TABLES))

    def warehouse() -> int:
        source = Warehouse(store.spark, store.join(RAW_FOLDER))
        models = build_warehouse(source, store)
        _report_quality(store, source, models)
        return _count_total_rows({mart: models[mart] for mart in MARTS})

    def features() -> int:
        cases = build_cases(StoredWarehouse(store).models(SOURCE_MARTS))
        return workspace.write_features(cases).count()

    def train() -> int:
        return workspace.train().count()

    def explain() -> int:
        return workspace.explain().count()

    def publish() -> int:
        publishing.publish(workspace)
        return workspace.read("published/predictions").count()

    return {
        stage.__name__: stage
        for stage in (load, warehouse, features, train, explain, publish)
    }


def _report_quality(
    store: Store, source: Warehouse, models: Mapping[str, DataFrame]
) -> None:
    """Run the data quality tests and write their reports. Failed tests do not stop the run."""
    staged = {table: source.staged(table) for table in RAW_TABLES}
    source_results = run_tests(source.raw, declared.SOURCE_EXPECTATIONS).selectExpr(
        "*", "false AS staged"
    )
    staging_results = run_tests(staged, declared.STAGING_EXPECTATIONS).selectExpr(
        "*", "true AS staged"
    )
    # Both layers test the same keys for uniqueness, so a single query can reuse those shuffles.
    test_results = materialize(source_results.union(staging_results), "tested")
    store.report(
        source_tests=test_results.filter("NOT staged").drop("staged"),
        staging_tests=test_results.filter("staged").drop("staged"),
        relationship_tests=declared.run_relationship_tests(staged),
        enriched_tests=run_tests(models, declared.ENRICHED_EXPECTATIONS),
        mart_tests=run_tests(models, declared.MART_EXPECTATIONS),
        mart_validation=reconciliation.reconcile_marts_with_facts(models, source.raw),
        mart_rate_checks=reconciliation.check_rate_ranges(models),
    )


def _count_total_rows(tables: Mapping[str, DataFrame]) -> int:
    return union_all(df.select() for df in tables.values()).count()
