"""Test that applying landed corrections to the warehouse and risk model matches a full rebuild."""

from collections import Counter
from pathlib import Path

import pytest

from tests.support import (
    Stopped,
    assert_matches_definition,
    run_sql_definition,
    index_by_key,
    read_raw,
    collect_records,
    stop_after_commit,
    write_raw,
)
from tillbook.errors import MissingInputError
from tillbook.ingest.upserts import UPSERT_TABLES
from tillbook.plans.jobs import warehouse_corrections
from tillbook.risk.features import CASE
from tillbook.risk.jobs import saved_model_scoring
from tillbook.risk.workspace import RiskWorkspace
from tillbook.sources.schemas import RAW_TABLES, SCHEMAS
from tillbook.sources.stored import Store
from tillbook.warehouse.marts import KEYS_BY_MART
from tillbook.warehouse.models import ENRICHED_TABLES, MARTS
from tillbook.warehouse.storage import get_model_table


@pytest.fixture(scope="module")
def store(spark, small_data) -> Store:
    """Return a store whose corrections job was interrupted partway through."""
    output_store = Store(spark)
    with stop_after_commit("merged/fact_shipment"), pytest.raises(Stopped):
        warehouse_corrections(spark, small_data, output_store.path)
    return output_store


@pytest.fixture(scope="module")
def restated(spark, small_data, store) -> dict:
    return index_by_key(
        warehouse_corrections(spark, small_data, store.path), "mart", "fiscal_year"
    )


@pytest.fixture(scope="module")
def corrected_data(small_data, store, restated, tmp_path_factory) -> str:
    tables = {table: read_raw(small_data, table) for table in RAW_TABLES}
    for table in UPSERT_TABLES:
        merged_df = store.table(f"merged/{table}").read()
        tables[table] = collect_records(merged_df.select(*SCHEMAS[table].columns))
    return write_raw(tmp_path_factory.mktemp("corrected"), **tables)


@pytest.mark.parametrize("model", ENRICHED_TABLES + MARTS)
def test_stored_models_match_full_rebuild(store, corrected_data, model):
    assert_matches_definition(
        get_model_table(store, model).read(), model, corrected_data
    )


@pytest.mark.parametrize("mart", MARTS)
def test_restatements_are_counted_by_key(restated, small_data, corrected_data, mart):
    def mask_floats(row: dict) -> list:
        return [None if isinstance(value, float) else value for value in row.values()]

    before = index_by_key(run_sql_definition(mart, small_data), *KEYS_BY_MART[mart])
    after = index_by_key(run_sql_definition(mart, corrected_data), *KEYS_BY_MART[mart])
    total_columns = ("net_sales_revenue", "delivered_units", "ending_inventory_units")
    expected = Counter()
    for key, row in (before | after).items():
        if key in before and key in after:
            change_type = (
                "unchanged"
                if mask_floats(before[key]) == mask_floats(after[key])
                else "updated"
            )
        else:
            change_type = "inserted" if key in after else "deleted"
        expected[row["fiscal_year"], f"{change_type}_rows"] += 1
        total_column = next(name for name in total_columns if name in row)
        for name, rows in (("total_before", before), ("total_after", after)):
            expected[row["fiscal_year"], name] += (
                rows.get(key, {}).get(total_column) or 0
            )

    actual = Counter()
    for (name, year), row in restated.items():
        actual.update(
            {(year, column): row[column] for column in list(row)[2:] if name == mart}
        )
    assert actual == expected


def test_rerun_writes_no_files_and_returns_same_report(
    spark, small_data, store, restated
):
    files_before = set(Path(store.path.removeprefix("file://")).rglob("*"))
    rerun_df = warehouse_corrections(spark, small_data, store.path)
    assert index_by_key(rerun_df, "mart", "fiscal_year") == restated
    assert (
        files_before
        and set(Path(store.path.removeprefix("file://")).rglob("*")) == files_before
    )


def test_saved_model_scores_restated_cases(
    spark, small_data, corrected_data, store, refresh_dir
):
    workspace = RiskWorkspace(Store(spark, refresh_dir))
    model_file_before = workspace.store.document("model/current").current_file()

    actual = index_by_key(
        saved_model_scoring(spark, small_data, store.path, refresh_dir), *CASE
    )

    original_cases_df = workspace.read("features/scoring_set")
    restated_cases_df = spark.createDataFrame(
        run_sql_definition("risk_features", corrected_data), original_cases_df.schema
    )
    expected = index_by_key(workspace.load_model().predict(restated_cases_df), *CASE)
    previous_predictions = index_by_key(workspace.read("outputs/predictions"), *CASE)
    assert actual.keys() == expected.keys()
    for case, row in actual.items():
        assert row["risk_probability"] == pytest.approx(
            expected[case]["risk_probability"]
        )
        assert row["is_new"] == (case not in previous_predictions)
        previous_probability = previous_predictions.get(case, {}).get(
            "risk_probability"
        )
        assert row["previous_probability"] == pytest.approx(previous_probability)
    assert {row["decision_threshold"] for row in actual.values()} == {
        workspace.saved_threshold()
    }
    assert workspace.store.document("model/current").current_file() == model_file_before
    assert store.table("risk/published/top_drivers").read().count() == len(actual)


def test_rejects_model_without_decision_threshold(spark, refresh_dir):
    untuned_workspace = RiskWorkspace(Store(spark))
    untuned_workspace.save_model(RiskWorkspace(Store(spark, refresh_dir)).load_model())
    with pytest.raises(MissingInputError, match="no decision threshold"):
        saved_model_scoring(spark, "unused", model_dir=untuned_workspace.output.path)
