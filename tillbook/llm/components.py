"""Connected components stored as a parent-pointer table, with path compression by self-joins.

The table has a (node, component) row for every node except each component's root, its smallest
node, so it scales with the number of edges rather than the corpus size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from tillbook.llm.tables import staged


class Components:
    def __init__(self, pointers: DataFrame):
        self._pointers = pointers

    @classmethod
    def unlinked(cls, spark: SparkSession) -> "Components":
        return cls(spark.range(1).selectExpr("id AS node", "id AS component").limit(0))

    def label(self, df: DataFrame, node_col: str, output_col: str) -> DataFrame:
        """Add `output_col` with the component id of the node in `node_col`."""
        labelled_df = df.join(
            self._pointers.toDF(node_col, output_col), node_col, "left"
        )
        return labelled_df.withColumn(output_col, coalesce(output_col, node_col))

    def across(self, pairs: DataFrame) -> DataFrame:
        """Return cross-component (low, high) pairs, with component ids `smaller` and `larger`."""
        labelled_df = self.label(self.label(pairs, "low", "of_low"), "high", "of_high")
        return labelled_df.filter("of_low <> of_high").selectExpr(
            *pairs.columns,
            "least(of_low, of_high) AS smaller",
            "greatest(of_low, of_high) AS larger",
        )

    def hooked(self, merges: DataFrame) -> "Components":
        """Merge each `larger` component into its `smaller` one. `larger` values must be unique.

        Pointer jumping follows two more pointers per pass, so a chain of n merges takes log3(n) passes.
        """
        pointers = self._pointers.union(merges.select("larger", "smaller"))
        while True:
            ancestors = pointers.join(
                pointers.toDF("component", "second"), "component", "left"
            )
            ancestors = ancestors.withColumn("second", coalesce("second", "component"))
            ancestors = ancestors.join(
                pointers.toDF("second", "third"), "second", "left"
            )
            ancestors = staged(ancestors.select("node", "second", "third"), "pointers")
            pointers = ancestors.selectExpr(
                "node", "coalesce(third, second) AS component"
            )
            if ancestors.filter("third IS NOT NULL").isEmpty():
                return Components(pointers)

    def linked(self, edges: DataFrame) -> "Components":
        """Merge all components connected by the materialized (low, high) `edges`."""
        components = self
        while not edges.isEmpty():
            edges_by_larger = components.across(edges).groupBy("larger")
            merges = edges_by_larger.agg(F.min("smaller").alias("smaller"))
            components = components.hooked(staged(merges, "hooks"))
            edges = staged(components.across(edges).select("low", "high"), "open-links")
        return components
