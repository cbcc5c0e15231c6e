"""Match streaming returns to streaming sale lines, regardless of arrival order.

A stream-stream outer join would require a watermark, which drops out-of-order rows and delays the
latest unmatched returns until newer rows advance it. Instead, both sides are buffered in state
tables partitioned by load time. A return is written immediately, matched or not, and is updated if
its sale arrives later. Only new returns are joined to stored sales, new sales are joined only to
unmatched returns, and each micro-batch writes only its own rows and matches.
"""

from datetime import timedelta

from pyspark.sql import DataFrame

from tillbook.functions.expressions import alias_expressions, safe_divide
from tillbook.operators.joins import union_all
from tillbook.operators.merge import ChangeLog
from tillbook.sources.scratch import materialized
from tillbook.sources.stored import Store, StoredTable
from tillbook.streaming.live_table import LiveTable

TABLE_NAME = "matched_returns"

# Match window: how long before or after a return its sale line may be loaded.
SALE_LOOKBACK = timedelta(days=60)
SALE_LOOKAHEAD = timedelta(days=7)

# Load times are stored as epoch microseconds so Parquet statistics can be used for data skipping.
_BEFORE, _AFTER = (
    span // timedelta(microseconds=1) for span in (SALE_LOOKBACK, SALE_LOOKAHEAD)
)
_PERIOD_LENGTH = _BEFORE

_TIME_COLUMNS = ["loaded", "period"]
_RETURN_COLUMNS = ["return_id", "sales_id", "refund_amount", *_TIME_COLUMNS]
_SALE_COLUMNS = ["sales_id", "transaction_id", "net_sales_revenue", *_TIME_COLUMNS]


def matched_returns(store: Store, returns: DataFrame, sales: DataFrame) -> LiveTable:
    returns_stream = _add_time_columns(returns).select(*_RETURN_COLUMNS)
    sales_stream = _add_time_columns(sales).select(*_SALE_COLUMNS)
    sales_table = store.table("live/seen_sale_lines", "period")
    unmatched_table = store.table("live/waiting_returns", "period")
    sales_table.create_if_missing(sales_stream.schema)
    unmatched_table.create_if_missing(returns_stream.schema)
    output_template = _join_returns_to_sales(
        returns_stream, sales_table.read(), "left"
    ).drop(*_TIME_COLUMNS)
    match_log = ChangeLog(store, f"live/{TABLE_NAME}", output_template, ["return_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        commit_metadata = {"batch": batch_id}
        with materialized(store.spark, batch_df, TABLE_NAME) as materialized_batch:
            new_returns = materialized_batch.filter("is_return").select(
                *_RETURN_COLUMNS
            )
            new_sales = materialized_batch.filter("NOT is_return").select(
                *_SALE_COLUMNS
            )
            if sales_table.notes() != commit_metadata:
                sales_table.append(new_sales, commit_metadata)
            initial_results = _join_returns_to_sales(
                new_returns,
                _read_match_window(sales_table, new_returns, _BEFORE, _AFTER),
                "left",
            )
            late_matches = _join_returns_to_sales(
                _read_match_window(unmatched_table, new_sales, _AFTER, _BEFORE),
                new_sales,
                "inner",
            )
            with materialized(
                store.spark, initial_results.union(late_matches), TABLE_NAME
            ) as results:
                match_log.add(results.drop(*_TIME_COLUMNS), batch_id)
                if unmatched_table.notes() != commit_metadata:
                    unmatched_table.append(
                        results.filter("NOT matched").select(*_RETURN_COLUMNS),
                        commit_metadata,
                    )

    combined_stream = union_all(
        [
            returns_stream.selectExpr("*", "true AS is_return"),
            sales_stream.selectExpr("*", "false AS is_return"),
        ]
    )
    return LiveTable(
        store,
        TABLE_NAME,
        combined_stream.writeStream.foreachBatch(process_batch),
        match_log.read,
    )


def _read_match_window(
    table: StoredTable, batch_df: DataFrame, lookback_micros: int, lookahead_micros: int
) -> DataFrame:
    """Read any stored rows in the batch's load-time range, extended by lookback and lookahead."""
    window_start, window_end = batch_df.selectExpr(
        f"min(loaded) - {lookback_micros}", f"max(loaded) + {lookahead_micros}"
    ).first()
    if window_start is None:
        return table.read([])
    periods = range(window_start // _PERIOD_LENGTH, window_end // _PERIOD_LENGTH + 1)
    return table.read(periods).filter(f"loaded BETWEEN {window_start} AND {window_end}")


def _join_returns_to_sales(
    returns: DataFrame, sale_lines: DataFrame, how: str
) -> DataFrame:
    sales = sale_lines.drop("period").withColumnsRenamed(
        {"sales_id": "line_id", "loaded": "line_loaded"}
    )
    in_match_window = (sales.line_loaded - returns.loaded).between(-_BEFORE, _AFTER)
    return returns.join(
        sales, (returns.sales_id == sales.line_id) & in_match_window, how
    ).select(
        *_RETURN_COLUMNS,
        *alias_expressions(matched="line_id IS NOT NULL"),
        "transaction_id",
        *alias_expressions(
            original_net_sales_revenue="net_sales_revenue",
            refund_to_sale_ratio=safe_divide("refund_amount", "net_sales_revenue"),
        ),
    )


def _add_time_columns(df: DataFrame) -> DataFrame:
    load_time_expr = "unix_micros(created_at)"
    period_expr = f"({load_time_expr} - pmod({load_time_expr}, {_PERIOD_LENGTH})) div {_PERIOD_LENGTH}"
    return df.select("*", *alias_expressions(loaded=load_time_expr, period=period_expr))
