"""Tests for the jobs' shuffle volume and storage footprint, using synthetic sales lines."""

import random
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.messy import to_csv_line
from tests.support import (
    assert_matches_definition,
    get_compression_codecs,
    read_raw,
    measure_shuffle_bytes,
    write_raw,
)
from tillbook.ingest import jobs
from tillbook.ingest.loading import load_table
from tillbook.operators import distribution, key_filter
from tillbook.operators.joins import skew_safe_left_join
from tillbook.risk.study import RiskArtifactLoader
from tillbook.sources.csv_files import write_csv
from tillbook.sources.raw import RawLayer
from tillbook.sources.stored import Store
from tillbook.warehouse.models import Warehouse

SALES_LINE_COUNT = 80_000
AMOUNT_COLUMNS = (
    "unit_price",
    "final_sale_price",
    "gross_revenue",
    "net_sales_revenue",
    "gross_margin",
)


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    """Write seven months of unsorted sales, with a few corrections and returns."""
    randrange = random.Random(3).randrange
    sales = [
        {
            "sales_id": f"L{n}",
            "transaction_id": f"T{n}",
            "date_id": 20240105 + 100 * randrange(7),
            "store_id": f"S{randrange(5)}",
            "product_id": "P1",
            **{column: randrange(10**6) / 100 for column in AMOUNT_COLUMNS},
        }
        for n in range(SALES_LINE_COUNT)
    ]
    correction_lines = [
        to_csv_line("fact_sales", row | {"date_id": 20240905}) for row in sales[::1000]
    ]
    return write_raw(
        tmp_path_factory.mktemp("volume"),
        dim_product=[{"product_id": "P1", "category": "Beauty"}],
        fact_sales=sales,
        fact_return=[{"sales_id": row["sales_id"]} for row in sales[::999]],
        landing_csv=[
            {"table_name": "fact_sales", "line": line} for line in correction_lines
        ],
    )


@pytest.fixture(scope="module")
def all_sales(spark, data) -> int:
    """Return the bytes written by one full shuffle of the sales table, as a baseline."""
    return measure_shuffle_bytes(
        spark, RawLayer(spark, data)["fact_sales"].repartition("date_id").toArrow
    )


def assert_sorted_by_store(df) -> None:
    for uri in df.inputFiles():
        store_ids = pq.ParquetFile(urlparse(uri).path).read()["store_id"].to_pylist()
        assert store_ids == sorted(store_ids)


def test_upsert_shuffles_only_rows_that_may_change(spark, data, all_sales):
    store = Store(spark)
    assert (
        measure_shuffle_bytes(spark, lambda: jobs.sales_upsert(spark, data, store.path))
        < all_sales / 5
    )
    assert_matches_definition(
        jobs.sales_upsert(spark, data, store.path), "sales_upsert", data
    )
    merged_df = store.table("merged/fact_sales").read()
    assert_sorted_by_store(merged_df)
    assert get_compression_codecs(merged_df) == {"ZSTD"}


def test_sales_without_returns_are_filtered_before_join(
    spark, data, all_sales, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    returns_df = Warehouse(spark, data).returns_enriched
    assert measure_shuffle_bytes(spark, returns_df.toArrow) < all_sales / 10
    assert_matches_definition(returns_df, "returns_enriched", data)


def test_transaction_count_does_not_shuffle_amount_columns(spark, data, all_sales):
    mart_df = Warehouse(spark, data).mart_store_category_profitability
    assert measure_shuffle_bytes(spark, mart_df.toArrow) < all_sales / 3
    assert_matches_definition(mart_df, "mart_store_category_profitability", data)


@pytest.mark.parametrize(
    ("keys", "words", "most"), [(0, 99, 0), (500, 99, 800), (500, 2, 5000)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, keys, words, most
):
    monkeypatch.setattr(key_filter, "_MAX_WORDS", words)
    df = spark.range(5000).selectExpr("id", "string(nullif(id, 7)) AS key")
    might_contain = key_filter.build_bloom_filter_condition(
        df.filter(f"id < {keys}"), "key"
    )
    matched_ids = {row.id for row in df.filter(might_contain).collect()}
    assert matched_ids >= set(range(keys)) and len(matched_ids) <= most
    assert df.filter(~might_contain).count() == 5000 - len(matched_ids)


def test_small_files_and_oversized_tasks_need_rebalancing(spark, monkeypatch):
    def needs_rebalancing(num_partitions: int) -> bool:
        df = spark.range(0, 200_000, 1, num_partitions).selectExpr("id % 4 AS month")
        return distribution.needs_rebalancing(df, "month")

    monkeypatch.setattr(distribution, "_MAX_ROWS_PER_TASK", 150_000)
    assert [needs_rebalancing(num_partitions) for num_partitions in (1, 2, 20)] == [
        True,
        False,
        True,
    ]


def test_compressed_csv_load_shuffles_only_keys(spark, data, all_sales, tmp_path):
    store = Store(spark)
    sales_df = RawLayer(spark, data)["fact_sales"].drop("created_at")
    write_csv(sales_df, f"{tmp_path}/fact_sales.csv", "gzip")

    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: load_table(store, str(tmp_path), "fact_sales")
    )

    assert shuffle_bytes < all_sales / 3
    loaded_df = store.table("raw/fact_sales").read().select(sales_df.columns)
    assert_sorted_by_store(loaded_df)
    expected = read_raw(data, "fact_sales").select(sales_df.columns)
    assert loaded_df.toArrow().sort_by("sales_id") == expected.sort_by("sales_id")


def test_matched_and_unmatched_rows_share_one_shuffle(
    spark, data, all_sales, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    raw = RawLayer(spark, data)
    returns_df = raw["fact_return"].select("sales_id", "return_id")
    joined_df = skew_safe_left_join(raw["fact_sales"], returns_df, "sales_id")
    assert measure_shuffle_bytes(spark, joined_df.toArrow) < 1.5 * all_sales
    assert joined_df.count() == SALES_LINE_COUNT


def test_risk_cases_are_built_without_shuffling_amounts_and_stored_compressed(
    spark, data, all_sales
):
    loader = RiskArtifactLoader(spark, data)
    assert measure_shuffle_bytes(spark, lambda: loader.cases) < all_sales / 3
    assert get_compression_codecs(loader.cases) == {"ZSTD"}
    assert_matches_definition(loader.cases, "risk_features", data)
