"""Row-level integrity rules for fact tables. A comparison with null is not a violation.

Each rule builder takes the raw tables by name and returns one fact's rules with the DataFrame they
apply to, so the same rules produce both the violation records and the counts in a load report.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillbook.functions.expressions import literal, alias_expressions, struct_sql
from tillbook.operators.joins import join_aggregate, lookup
from tillbook.quality.declared import PARENT_TABLES
from tillbook.quality.expectations import aggregate_to_rows
from tillbook.sources.schemas import SCHEMAS, SNAPSHOT_UNITS

Tables = Mapping[str, DataFrame]

SNAPSHOT_MEASURES = (*SNAPSHOT_UNITS, "inventory_value")

_STORE_PRODUCT_DAY = ["date_id", "store_id", "product_id"]


@dataclass(frozen=True)
class RuleSet:
    """Rows to validate, one per record of `table`, and each rule's SQL violation predicate."""

    table: str
    rows: DataFrame
    broken: dict[str, str]

    def violations(self) -> DataFrame:
        """Return one row per record and violated rule."""
        rule_exprs = [
            f"if({predicate}, {literal(rule)}, NULL)"
            for rule, predicate in self.broken.items()
        ]
        invalid_df = self.rows.filter(
            " OR ".join(f"({predicate})" for predicate in self.broken.values())
        )
        output_columns = alias_expressions(
            table_name=literal(self.table),
            record_id=SCHEMAS[self.table].key,
            rule=f"explode(array({', '.join(rule_exprs)}))",
        )
        return invalid_df.select(*output_columns).filter("rule IS NOT NULL")

    def counts(self) -> DataFrame:
        """Return one row per rule with its violation count."""
        struct_exprs = [
            struct_sql(
                table_name=literal(self.table),
                rule=literal(rule),
                violations=self.count(rule),
            )
            for rule in self.broken
        ]
        return aggregate_to_rows(self.rows, struct_exprs)

    def count(self, rule: str) -> str:
        return f"count_if({self.broken[rule]})"


def return_rules(tables: Tables) -> RuleSet:
    df = lookup(
        tables["fact_return"],
        tables["fact_sales"],
        "sales_id",
        "quantity_sold",
        has_sale="true",
    )
    rules = {
        "no_sale": "has_sale IS NULL",
        "exceeds_sold_units": "returned_units > quantity_sold",
        "non_positive_refund": "refund_amount <= 0",
    }
    return RuleSet("fact_return", df, rules)


def shrink_rules(tables: Tables) -> RuleSet:
    events_df = tables["fact_shrink_event"]
    sales_df = tables["fact_sales"].filter("quantity_sold IS NOT NULL")
    shrink_keys_df = events_df.select(*_STORE_PRODUCT_DAY).distinct()
    matched_keys_df = (
        join_aggregate(sales_df, shrink_keys_df, _STORE_PRODUCT_DAY, "left_semi")
        .select(*_STORE_PRODUCT_DAY, *alias_expressions(has_sales="true"))
        .distinct()
    )
    flagged_events_df = join_aggregate(events_df, matched_keys_df, _STORE_PRODUCT_DAY)
    df, foreign_key_rules = _join_dimensions(
        flagged_events_df, tables, "product", "store", "date"
    )
    rules = {
        **foreign_key_rules,
        "no_sales_activity": "has_sales IS NULL",
        "non_positive_units": "shrink_units <= 0",
        "non_positive_value": "estimated_shrink_value <= 0",
    }
    return RuleSet("fact_shrink_event", df, rules)


def snapshot_rules(tables: Tables) -> RuleSet:
    df, foreign_key_rules = _join_dimensions(
        tables["fact_inventory_snapshot"], tables, "product", "store", "date"
    )
    negative_value_rules = {
        f"negative_{column}": f"{column} < 0" for column in SNAPSHOT_MEASURES
    }
    return RuleSet(
        "fact_inventory_snapshot", df, {**foreign_key_rules, **negative_value_rules}
    )


def order_rules(tables: Tables) -> RuleSet:
    df, foreign_key_rules = _join_dimensions(
        tables["fact_purchase_order"], tables, "product", "store", "supplier"
    )
    rules = {
        **foreign_key_rules,
        "non_positive_ordered_units": "ordered_units <= 0",
        "non_positive_unit_cost": "unit_cost <= 0",
        "expected_before_order_date": "expected_delivery_date < order_date",
    }
    return RuleSet("fact_purchase_order", df, rules)


def shipment_rules(tables: Tables) -> RuleSet:
    """Check each shipment against all lines of its order, pre-aggregated to avoid join fan-out."""
    orders_df = (
        tables["fact_purchase_order"]
        .groupBy("purchase_order_id")
        .agg(
            *alias_expressions(
                has_order="true",
                has_undelivered_line="bool_or(order_status <> 'Delivered')",
                last_order_date="max(order_date)",
            )
        )
    )
    df = join_aggregate(tables["fact_shipment"], orders_df, ["purchase_order_id"])
    rules = {
        "no_order": "has_order IS NULL",
        "order_not_delivered": "has_undelivered_line",
        "shipped_before_order_date": "shipped_date < last_order_date",
        "non_positive_shipped_units": "shipped_units <= 0",
        "non_positive_delivered_units": "delivered_units <= 0",
        "delivered_units_exceed_shipped_units": "delivered_units > shipped_units",
        "delivered_before_shipped_date": "delivered_date < shipped_date",
        "negative_delay_days": "delay_days < 0",
        "delayed_flag_without_delay_days": "delayed_flag AND delay_days <= 0",
        "delay_days_without_delayed_flag": "NOT delayed_flag AND delay_days > 0",
    }
    return RuleSet("fact_shipment", df, rules)


def _join_dimensions(
    df: DataFrame, tables: Tables, *dimensions: str
) -> tuple[DataFrame, dict[str, str]]:
    """Add a match flag per dimension and build `no_<dim>` rules for null or unmatched keys."""
    for dim in dimensions:
        join_key = f"{dim}_id"
        df = lookup(
            df, tables[PARENT_TABLES[join_key]], join_key, **{f"has_{dim}": "true"}
        )
    return df, {f"no_{dim}": f"has_{dim} IS NULL" for dim in dimensions}
