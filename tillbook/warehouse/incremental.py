"""Incremental refresh of the store-category profitability mart.

State is stored in two tables. `totals` holds each fact's additive measures per key, including keys
with no sales yet. `receipts` holds the transactions already counted per key, because distinct
counts are not additive. A load reads and rewrites only the affected fiscal year partitions.

Progress is tracked by file rather than by load time, because nightly files may arrive at any hour
and a reload assigns new timestamps to old rows.
"""

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillbook.functions.dates import utc_date
from tillbook.functions.expressions import (
    literal,
    cast_money,
    sum_money_columns,
    alias_expressions,
    sum_columns,
)
from tillbook.operators.joins import join_null_safe, union_all
from tillbook.operators.merge import get_affected_partitions
from tillbook.sources.stored import Partitions, Store
from tillbook.warehouse import marts, staging
from tillbook.warehouse.models import Warehouse

OUTPUT_COLUMNS = """
    fiscal_year store_id category transactions units_sold net_sales_revenue gross_margin
    gross_margin_rate markdown_loss refund_amount shrink_value margin_at_risk last_loaded_at
""".split()

_GRAIN = marts.STORE_CATEGORY_YEAR_KEYS
_RECEIPT_KEYS = [*_GRAIN, "transaction_id"]
_SALES_TABLE = "fact_sales"
_SALES_AMOUNT_COLUMNS = ["net_sales_revenue", "gross_margin", "markdown_loss"]
_LOAD_YEAR_EXPRESSION = f"year({utc_date('created_at')})"

# Fact table -> the measures each of its rows adds to a key's totals.
_MEASURES_BY_FACT = {
    _SALES_TABLE: [
        "1 AS sales_lines",
        "quantity_sold AS units_sold",
        *_SALES_AMOUNT_COLUMNS,
    ],
    "fact_return": ["returned_units", "refund_amount"],
    "fact_shrink_event": ["estimated_shrink_value AS shrink_value"],
}

Facts = Mapping[str, DataFrame]


@dataclass(frozen=True)
class LoadProgress:
    """Checkpoint committed with the totals. `files` holds all tracked file signatures per fact.

    `pending` is the subset applied only up to and including the load year `through`.
    """

    files: dict[str, list[str]] = field(default_factory=dict)
    pending: dict[str, list[str]] = field(default_factory=dict)
    through: int = 0
    loads: int = 0


class IncrementalProfitability:
    def __init__(self, store: Store, warehouse: Warehouse):
        self._warehouse = warehouse
        self._totals = store.table("incremental/profitability_totals", "fiscal_year")
        self._receipts = store.table(
            "incremental/profitability_receipts", "fiscal_year"
        )

    def progress(self) -> LoadProgress:
        return LoadProgress(**self._totals.notes())

    def catch_up(self) -> None:
        """Apply new files in batches, one per UTC calendar year of load time, oldest first.

        If a previously applied file was deleted or rewritten, only that fact is fully reprocessed.
        """
        current_files = {
            fact: self._warehouse.raw.files(fact) for fact in _MEASURES_BY_FACT
        }
        if not self._totals.exists():
            empty_facts = self._facts_in({})
            self._totals.create_if_missing(
                _aggregate_by_fact(
                    _compute_deltas(empty_facts, empty_facts[_SALES_TABLE])
                ).schema
            )
        for fact, tracked_signatures in self.progress().files.items():
            if not set(tracked_signatures) <= current_files[fact].keys():
                self._withdraw(fact)
        self._apply_pending(current_files)

        progress = self.progress()
        new_files = {
            fact: sorted(current_files[fact].keys() - progress.files.get(fact, []))
            for fact in _MEASURES_BY_FACT
        }
        if any(new_files.values()):
            tracked_files = {
                fact: sorted(signatures) for fact, signatures in current_files.items()
            }
            self._totals.note(
                asdict(LoadProgress(tracked_files, new_files, loads=progress.loads))
            )
            self._apply_pending(current_files)

    def read(self) -> DataFrame:
        """Return the mart aggregated over all loads applied so far."""
        totals_with_sales = _aggregate_deltas(self._totals.read(), _GRAIN).filter(
            "sales_lines > 0"
        )
        zero_filled_columns = {
            name: cast_money(f"coalesce({name}, 0)")
            for name in ("refund_amount", "shrink_value")
        }
        return (
            totals_with_sales.withColumns(zero_filled_columns)
            .select("*", *marts.build_margin_kpis())
            .select(*OUTPUT_COLUMNS)
        )

    def _facts_in(self, paths: Mapping[str, list[str]]) -> Facts:
        facts = {}
        for fact in _MEASURES_BY_FACT:
            _, stage = staging.MODELS[fact]
            raw_df = self._warehouse.raw.read_files(fact, paths.get(fact, []))
            facts[fact] = self._warehouse.classified(stage(raw_df))
        return facts

    def _withdraw(self, fact: str) -> None:
        if fact == _SALES_TABLE and self._receipts.exists():
            self._receipts.replace(self._receipts.read().limit(0))
        progress = self.progress()
        tracked_files, pending_files = (
            {**signatures_by_fact, fact: []}
            for signatures_by_fact in (progress.files, progress.pending)
        )
        remaining_totals = self._totals.read().filter(col("fact") != fact)
        self._totals.replace(
            remaining_totals,
            notes=asdict(replace(progress, files=tracked_files, pending=pending_files)),
        )

    def _apply_pending(self, current_files: Mapping[str, Mapping[str, str]]) -> None:
        progress, raw = self.progress(), self._warehouse.raw
        if not progress.pending:
            return
        paths = {
            fact: [current_files[fact][signature] for signature in signatures]
            for fact, signatures in progress.pending.items()
        }
        load_timestamps = union_all(
            raw.read_files(fact, paths[fact]).select("created_at") for fact in paths
        )
        pending_years = load_timestamps.selectExpr(
            f"{_LOAD_YEAR_EXPRESSION} AS year"
        ).filter(f"year > {progress.through}")
        facts = self._facts_in(paths)
        for year in sorted(row.year for row in pending_years.distinct().collect()):
            progress = replace(progress, through=year, loads=progress.loads + 1)
            batch = {
                fact: df.filter(f"{_LOAD_YEAR_EXPRESSION} = {year}")
                for fact, df in facts.items()
            }
            self._apply(batch, progress)
        self._totals.note(asdict(replace(progress, pending={})))

    def _apply(self, batch: Facts, progress: LoadProgress) -> None:
        """Apply one load. Totals are committed last, so an interrupted load is retried unchanged."""
        batch_years = union_all(df.select("fiscal_year") for df in batch.values())
        affected_years = get_affected_partitions(self._totals, batch_years)
        new_receipts = self._record_receipts(
            batch[_SALES_TABLE], affected_years, progress.loads
        )
        totals = _aggregate_by_fact(
            union_all(
                [
                    _compute_deltas(batch, new_receipts),
                    self._totals.read(affected_years),
                ]
            )
        )
        self._totals.replace_partitions(totals, affected_years, asdict(progress))

    def _record_receipts(
        self, sales: DataFrame, affected_years: Partitions, load_id: int
    ) -> DataFrame:
        """Store and return the receipts first seen in this load."""
        receipts = (
            sales.filter("transaction_id IS NOT NULL").select(*_RECEIPT_KEYS).distinct()
        )
        if self._receipts.exists():
            receipts = join_null_safe(
                receipts,
                self._receipts.read(affected_years),
                _RECEIPT_KEYS,
                "left_anti",
            )
        self._receipts.append(receipts.withColumn("load", lit(load_id)))
        return self._receipts.read(affected_years).filter(col("load") == load_id)


def _compute_deltas(facts: Facts, new_receipts: DataFrame) -> DataFrame:
    """Compute each row's delta to its key's totals; measures from other facts are null."""
    delta_dfs = [
        new_receipts.selectExpr(
            *_GRAIN, f"{literal(_SALES_TABLE)} AS fact", "1 AS transactions"
        )
    ]
    for fact, df in facts.items():
        # As in the full mart, null keys are kept for sales but never match returns or shrink events.
        eligible_df = df if fact == _SALES_TABLE else df.dropna(subset=_GRAIN)
        metadata_columns = [f"{literal(fact)} AS fact", "created_at AS last_loaded_at"]
        delta_dfs.append(
            eligible_df.selectExpr(*_GRAIN, *metadata_columns, *_MEASURES_BY_FACT[fact])
        )
    return union_all(delta_dfs)


def _aggregate_by_fact(deltas: DataFrame) -> DataFrame:
    return _aggregate_deltas(deltas, [*_GRAIN, "fact"])


def _aggregate_deltas(deltas: DataFrame, group_keys: list[str]) -> DataFrame:
    return deltas.groupBy(*group_keys).agg(
        *sum_columns("sales_lines", "units_sold", "returned_units"),
        *sum_money_columns(*_SALES_AMOUNT_COLUMNS, "refund_amount", "shrink_value"),
        *alias_expressions(
            transactions="coalesce(sum(transactions), 0)",
            last_loaded_at="max(last_loaded_at)",
        ),
    )
