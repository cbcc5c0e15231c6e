"""Streaming results match their SQL definitions regardless of batching, row order or restarts."""

import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.messy import to_csv_line
from tests.support import (
    LOADED_AT,
    append_parquet_file,
    assert_matches_definition,
    index_by_key,
    read_raw,
    stop_after_commit,
    write_raw,
)
from tillbook.sources.raw import RawLayer
from tillbook.sources.schemas import SCHEMAS
from tillbook.sources.stored import Store
from tillbook.streaming import jobs, landed_sales
from tillbook.streaming.aggregates import build_live_stock_positions

# Job name -> (source tables, stored table whose commit triggers a simulated failure)
STREAMS = {
    "stream_landing_sales": (["landing_csv"], "landed_daily_sales"),
    "stream_margin_at_risk": (
        ["fact_sales", "fact_return", "fact_shrink_event"],
        "weekly_margin_at_risk",
    ),
    "stream_return_matching": (["fact_sales", "fact_return"], "seen_sale_lines"),
    "stream_shrink_investigations": (["fact_shrink_event"], None),
    "stream_inventory_position": (["fact_inventory_snapshot"], "stock_positions"),
}


@pytest.mark.parametrize("name", STREAMS)
def test_out_of_order_batches_match_definition_after_restart(
    spark, messy_data, tmp_path, name
):
    job, (source_tables, fail_after_table) = getattr(jobs, name), STREAMS[name]
    batches_by_table = {}
    for table in source_tables:
        rows = read_raw(messy_data, table)
        shuffled_indices = random.Random(5).sample(range(rows.num_rows), rows.num_rows)
        batches_by_table[table] = [rows.take(shuffled_indices[n::3]) for n in range(3)]
    first_batches = {table: batches[0] for table, batches in batches_by_table.items()}
    raw_path = write_raw(
        tmp_path / "raw", dim_store=read_raw(messy_data, "dim_store"), **first_batches
    )
    output_path = str(tmp_path / "out")

    job(spark, raw_path, output_path)
    for table, batches in batches_by_table.items():
        for batch in batches[1:]:
            append_parquet_file(raw_path, table, batch)
    if fail_after_table:
        with stop_after_commit(fail_after_table), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            job(spark, raw_path, output_path, files_per_batch=1)

    assert_matches_definition(
        job(spark, raw_path, output_path, files_per_batch=1), name, messy_data
    )
    assert_matches_definition(job(spark, raw_path, output_path), name, messy_data)


def make_versioned_rows(table: str, store_numbers: range, version: int) -> list[dict]:
    """Build one row per store within a single month, advancing the date one week per version."""
    date_id = 20240107 + 7 * version
    rows = [
        {"store_id": f"S{n}", "product_id": "P1", "date_id": date_id}
        for n in store_numbers
    ]
    if table != "fact_inventory_snapshot":
        rows = [row | {"sales_id": row["store_id"]} for row in rows]
    if table == "landing_csv":
        lines = (to_csv_line("fact_sales", row) for row in rows)
        return [
            {"table_name": "fact_sales", "record_id": version, "line": line}
            for line in lines
        ]
    return [{SCHEMAS[table].key: f"{row['store_id']}-{version}"} | row for row in rows]


@pytest.mark.parametrize(
    "name",
    ["stream_landing_sales", "stream_return_matching", "stream_inventory_position"],
)
def test_small_batch_on_large_table_has_low_write_amplification(spark, tmp_path, name):
    def run_and_count_written_rows() -> int:
        getattr(jobs, name)(spark, raw_path, str(output_path))
        return sum(
            pq.read_metadata(file).num_rows
            for file in output_path.rglob("part-*.parquet")
        )

    source_tables = STREAMS[name][0]
    output_path = tmp_path / "out"
    raw_path = write_raw(
        tmp_path / "raw",
        **{t: make_versioned_rows(t, range(1000), 0) for t in source_tables},
    )
    initial_count = run_and_count_written_rows()
    append_parquet_file(
        raw_path, source_tables[-1], make_versioned_rows(source_tables[-1], range(5), 1)
    )
    assert (
        initial_count >= 1000
        and 5 <= run_and_count_written_rows() - initial_count <= 10
    )


def test_landed_sales_state_bucket_count_is_preserved_across_restarts(
    spark, tmp_path, configure
):
    def run_stream(num_buckets: int) -> tuple[int, dict]:
        configure({landed_sales.NUM_BUCKETS_CONFIG_KEY: str(num_buckets)})
        daily_sales = landed_sales.build_live_daily_sales(
            store, RawLayer(spark, raw_path).stream("landing_csv")
        )
        query = daily_sales.start(availableNow=True)
        query.awaitTermination()
        line_counts_df = daily_sales.read().groupBy("date_id").sum("sales_lines")
        return query.lastProgress.stateOperators[0].numRowsTotal, dict(
            line_counts_df.collect()
        )

    raw_path = write_raw(
        tmp_path, landing_csv=make_versioned_rows("landing_csv", range(500), 1)
    )
    store = Store(spark)
    assert run_stream(4) == (4, {20240114: 500})

    stores_by_version = {2: range(20), 3: range(10), 0: range(30), 1: range(40)}
    updates = [
        row
        for n, stores in stores_by_version.items()
        for row in make_versioned_rows("landing_csv", stores, n)
    ]
    append_parquet_file(raw_path, "landing_csv", updates)
    assert run_stream(7) == (4, {20240114: 480, 20240121: 10, 20240128: 10})


def test_return_is_emitted_immediately_and_matched_to_sale_within_window(
    spark, tmp_path
):
    epsilon = timedelta(microseconds=1)
    offsets = {
        "too early": -timedelta(days=60) - epsilon,
        "earliest": -timedelta(days=60),
        "latest": timedelta(days=7),
        "too late": timedelta(days=7) + epsilon,
    }
    returns = [{"return_id": name, "sales_id": name} for name in offsets]
    raw_path = write_raw(tmp_path / "raw", fact_return=returns)
    output_path = str(tmp_path / "out")

    def run_matching() -> dict:
        returns_by_id = index_by_key(
            jobs.stream_return_matching(spark, raw_path, output_path), "return_id"
        )
        return {name: row["matched"] for name, row in returns_by_id.items()}

    assert run_matching() == dict.fromkeys(offsets, False)
    sales = [
        {"sales_id": name, "created_at": LOADED_AT + offset}
        for name, offset in offsets.items()
    ]
    append_parquet_file(raw_path, "fact_sales", sales)
    with stop_after_commit("matched_returns"), pytest.raises(StreamingQueryException):
        run_matching()
    assert run_matching() == {
        "too early": False,
        "earliest": True,
        "latest": True,
        "too late": False,
    }


def test_late_snapshot_does_not_overwrite_newer_position_on_rocksdb(
    spark, tmp_path, configure
):
    rocksdb_provider = (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
    configure({"spark.sql.streaming.stateStore.providerClass": rocksdb_provider})
    key = {"store_id": "S1", "product_id": "P1"}
    newer = {
        **key,
        "inventory_snapshot_id": "I1",
        "date_id": 20240114,
        "overstock_flag": True,
    }
    older = {
        **key,
        "inventory_snapshot_id": "I2",
        "date_id": 20240107,
        "stockout_flag": True,
    }
    raw_path = write_raw(tmp_path, fact_inventory_snapshot=[newer])
    raw = RawLayer(spark, raw_path)
    snapshots_df = raw.stream("fact_inventory_snapshot")
    positions = build_live_stock_positions(
        Store(spark), snapshots_df, raw["dim_calendar"]
    )

    query = positions.start(processingTime="200 milliseconds")
    try:
        query.processAllAvailable()
        assert positions.read().first().snapshots_seen == 1
        append_parquet_file(
            raw_path, "fact_inventory_snapshot", [{**older, "created_at": "2025-01-01"}]
        )
        # The first call can return early if a trigger listed the directory before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()

    (position,) = positions.read().collect()
    assert (position.inventory_snapshot_id, position.snapshots_seen) == ("I1", 2)
    assert position.inventory_health_status == "Overstock Risk"
    assert str(position.last_stockout_date) == "2024-01-07"
