"""Expose all job outputs as temporary views for ad-hoc Spark SQL."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.ingest.loading import RAW_FOLDER
from tillbook.sources.stored import Store
from tillbook.warehouse import staging
from tillbook.warehouse.models import Warehouse

# Output subfolder -> view name prefix.
VIEW_PREFIXES = {
    RAW_FOLDER: "",
    "intermediate": "",
    "marts": "",
    "planning": "planned_",
    "reports": "report_",
    "risk/published": "risk_",
}


def register_views(store: Store) -> list[str]:
    """Register the stored tables and the raw tables' staging models as temporary views."""
    views = {
        prefix + name: table.read()
        for folder, prefix in VIEW_PREFIXES.items()
        for name, table in store.tables(folder).items()
    }
    warehouse = Warehouse(store.spark, store.join(RAW_FOLDER))
    for table, (view, _) in staging.MODELS.items():
        if table in views:
            views[view] = warehouse.staged(table)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def query_outputs(spark: SparkSession, output_dir: str, statement: str) -> DataFrame:
    """Run a Spark SQL statement on the tables in an output folder; SHOW VIEWS lists them."""
    register_views(Store(spark, output_dir))
    return spark.sql(statement)
