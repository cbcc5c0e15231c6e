"""Daily sales per store from landing CSV lines, which may include duplicates and corrections.

The latest version of each sale line is kept in streaming state. A newer version retracts the
previous one, possibly from another day or store, and adds its own values. Each micro-batch
therefore writes one delta per affected day and store without reading the stored table.

Each state key requires a Python call, which costs far more than processing a single line. Lines
are therefore bucketed by a hash of `sales_id`, with one compressed state entry per bucket.
"""

import json
import zlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, struct, to_json
from pyspark.sql.streaming.state import GroupState

from tillbook.functions.expressions import (
    sum_money_columns,
    alias_expressions,
    sum_columns,
)
from tillbook.ingest import landing
from tillbook.operators.joins import union_all
from tillbook.operators.merge import BATCH, ChangeLog
from tillbook.session import run_concurrently
from tillbook.sources.scratch import materialized
from tillbook.sources.stored import Store
from tillbook.streaming.live_table import LiveTable

TABLE_NAME = "landed_daily_sales"

# Aim for at most a few thousand lines per bucket. The count is fixed on the stream's first run.
NUM_BUCKETS_CONFIG_KEY = "spark.tillbook.landedSales.stateBuckets"
DEFAULT_NUM_BUCKETS = 16_384

_STORE_DAY_KEYS = ["date_id", "store_id"]
_COUNT_EXPRESSIONS = {"sales_lines": "1", "units_sold": "quantity_sold"}
_AMOUNT_COLUMNS = ["net_sales_revenue", "gross_margin"]


def build_live_daily_sales(store: Store, landing_records: DataFrame) -> LiveTable:
    sales_records = landing.filter_records_for_table(landing_records, "fact_sales")
    deltas = _compute_deltas(
        landing.accepted(sales_records, "fact_sales"), _resolve_num_buckets(store)
    )
    change_log = ChangeLog(
        store,
        f"live/{TABLE_NAME}",
        _aggregate_deltas(deltas),
        _STORE_DAY_KEYS,
        lambda df: _aggregate_deltas(df, BATCH),
    )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        with materialized(store.spark, batch, TABLE_NAME) as df:
            run_concurrently(
                store.spark,
                lambda: landing.quarantine(store, TABLE_NAME, df),
                lambda: change_log.add(
                    _aggregate_deltas(df.where("status IS NULL")), batch_id
                ),
            )

    deltas_and_rejects = union_all(
        [deltas, sales_records.where(f"NOT {landing.ACCEPTED_FILTER}")]
    )
    return LiveTable(
        store,
        TABLE_NAME,
        deltas_and_rejects.writeStream.foreachBatch(merge_batch),
        change_log.read,
    )


def _resolve_num_buckets(store: Store) -> int:
    """Return the bucket count, persisting it on the first run.

    The count must not change, since a correction has to hash to the same bucket as the original.
    """
    layout = store.document(f"checkpoints/{TABLE_NAME}_layout")
    if not layout.exists():
        layout.write(
            {
                "buckets": int(
                    store.spark.conf.get(
                        NUM_BUCKETS_CONFIG_KEY, str(DEFAULT_NUM_BUCKETS)
                    )
                )
            }
        )
    return layout.read()["buckets"]


def _compute_deltas(sales_lines: DataFrame, num_buckets: int) -> DataFrame:
    """Return signed deltas that add each line's latest version and retract the one it replaces."""

    def update_bucket_state(
        _bucket: tuple, pdfs: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        latest_by_id = json.loads(zlib.decompress(state.get[0])) if state.exists else {}
        retractions = {}
        for pdf in pdfs:
            for _, sales_id, *version in pdf.to_numpy().tolist():
                previous = latest_by_id.get(sales_id)
                if previous is None or version > previous:
                    retractions.setdefault(sales_id, previous[-1] if previous else None)
                    latest_by_id[sales_id] = version
        if retractions:
            state.update(
                (zlib.compress(json.dumps(latest_by_id).encode(), zlib.Z_BEST_SPEED),)
            )
            additions = [latest_by_id[sales_id][-1] for sales_id in retractions]
            yield pd.DataFrame(
                {"withdrawn": list(retractions.values()), "added": additions}
            )

    # Serialize the payload as JSON to preserve exact amounts and nulls through pandas.
    payload_schema = sales_lines.select(
        *_STORE_DAY_KEYS, "quantity_sold", *_AMOUNT_COLUMNS
    ).schema
    versions = sales_lines.select(
        *alias_expressions(bucket=f"pmod(xxhash64(sales_id), {num_buckets})"),
        "sales_id",
        *alias_expressions(received="unix_micros(received_at)"),
        "record_id",
        *alias_expressions(line=to_json(struct(*payload_schema.names))),
    )
    changes = versions.groupBy("bucket").applyInPandasWithState(
        update_bucket_state,
        "withdrawn string, added string",
        "standing binary",
        "append",
        "NoTimeout",
    )
    signed_lines = changes.selectExpr(
        "stack(2, -1L, withdrawn, 1L, added) AS (sign, line)"
    ).dropna()
    measures = _COUNT_EXPRESSIONS | {column: column for column in _AMOUNT_COLUMNS}
    return (
        signed_lines.select("sign", from_json("line", payload_schema).alias("line"))
        .select("sign", "line.*")
        .select(
            *_STORE_DAY_KEYS,
            *alias_expressions(
                **{name: f"sign * nvl({expr}, 0)" for name, expr in measures.items()}
            ),
        )
    )


def _aggregate_deltas(deltas: DataFrame, *max_columns: str) -> DataFrame:
    """Sum deltas by day and store, taking the maximum of each of `max_columns`.

    Groups whose measures all net to zero are dropped.
    """
    totals = deltas.groupBy(*_STORE_DAY_KEYS).agg(
        *sum_columns(*_COUNT_EXPRESSIONS),
        *sum_money_columns(*_AMOUNT_COLUMNS),
        *(F.max(name).alias(name) for name in max_columns),
    )
    return totals.where(
        " OR ".join(f"{name} <> 0" for name in (*_COUNT_EXPRESSIONS, *_AMOUNT_COLUMNS))
    )
