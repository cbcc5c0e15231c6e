"""Build all warehouse models, layer by layer."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from tillbook.errors import BuildError
from tillbook.session import run_concurrently
from tillbook.sources.stored import Store
from tillbook.warehouse import deliveries, marts, staging
from tillbook.warehouse.models import ENRICHED_TABLES, Warehouse
from tillbook.warehouse.storage import get_model_table

_MARGIN_FACTS = ["sales_enriched", "returns_enriched", "shrink_enriched"]

# Mart -> (builder function, upstream models).
_MART_DEFINITIONS = {
    "mart_executive_kpis": (
        marts.executive_kpis,
        [*_MARGIN_FACTS, "inventory_enriched", "fulfillment_enriched"],
    ),
    "mart_inventory_health": (marts.inventory_health, ["inventory_enriched"]),
    "mart_return_shrink_leakage": (marts.return_shrink_leakage, _MARGIN_FACTS),
    "mart_fulfillment_reliability": (
        marts.fulfillment_reliability,
        ["fulfillment_enriched"],
    ),
    "mart_store_category_profitability": (
        partial(marts.store_category_profitability, stored=True),
        [*_MARGIN_FACTS, "stg_stores"],
    ),
    "mart_supplier_performance": (marts.supplier_performance, ["fulfillment_enriched"]),
}


def get_mart_dependencies(mart: str) -> list[str]:
    return _MART_DEFINITIONS[mart][1]


def build_warehouse(
    warehouse: Warehouse, store: Store, versions: Mapping[str, dict] | None = None
) -> dict[str, DataFrame]:
    """Register staging models as views, materialize the rest, and return all models by name.

    A failed model keeps its existing table. Models that do not depend on it are still built before
    the error is raised. If `versions` gives a model's upstream revisions, they are saved as table
    metadata, and a table that is already at that version is not rebuilt.
    """
    warehouse.raw.check()
    built_models = {
        view: warehouse.staged(table) for table, (view, _) in staging.MODELS.items()
    }
    for view, df in built_models.items():
        df.createOrReplaceTempView(view)

    enriched_builders = {
        name: partial(warehouse.model, name) for name in ENRICHED_TABLES
    }
    failures = _materialize_models(
        store, enriched_builders, built_models, versions or {}
    )

    def get_mart_input(model: str) -> DataFrame:
        if model == "fulfillment_enriched":
            return deliveries.build_from_enriched(
                built_models[model], warehouse.calendar
            )
        return built_models[model]

    mart_builders = {
        mart: partial(builder, *map(get_mart_input, dependencies))
        for mart, (builder, dependencies) in _MART_DEFINITIONS.items()
        if all(model in built_models for model in dependencies)
    }
    failures |= _materialize_models(store, mart_builders, built_models, versions or {})
    if failures:
        skipped = [mart for mart in _MART_DEFINITIONS if mart not in mart_builders]
        summary = (
            f"failed: {', '.join(failures)}; skipped: {', '.join(skipped) or 'none'}"
        )
        raise BuildError(summary) from ExceptionGroup(
            "model errors", list(failures.values())
        )
    return built_models


def _materialize_models(
    store: Store,
    builders: Mapping[str, Callable[[], DataFrame]],
    built_models: dict[str, DataFrame],
    versions: Mapping[str, dict],
) -> dict[str, Exception]:
    """Materialize independent models concurrently, update `built_models`, and return failures."""
    failures = {}

    def try_materialize(model: str) -> None:
        table = get_model_table(store, model)
        version = versions.get(model)
        try:
            if table.notes() != version:
                table.replace(builders[model](), notes=version)
            built_models[model] = table.read()
        except Exception as error:
            failures[model] = error

    run_concurrently(
        store.spark, *(partial(try_materialize, model) for model in builders)
    )
    return failures
