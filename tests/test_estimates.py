"""Tests that approximate results are within their stated error bounds of the exact values."""

import statistics
from collections import defaultdict

import pytest

from tests.support import run_sql_definition, index_by_key, read_raw, write_raw
from tillbook.quality.jobs import raw_column_profile
from tillbook.reports.jobs import approx_margin_quantiles, approx_transaction_counts
from tillbook.sources.schemas import FACTS
from tillbook.supply.jobs import approx_lead_time_quantiles


@pytest.fixture(params=["small_data", "messy_data"])
def data(request):
    return request.getfixturevalue(request.param)


def assert_close_count(estimate: int, values: list) -> None:
    exact_count = len(set(values) - {None})
    assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def assert_percentiles(row: dict, values: list, percentiles: tuple[int, ...]) -> None:
    estimates = [row[f"p{percent:02d}"] for percent in percentiles]
    assert estimates == sorted(estimates)
    for percent, estimate in zip(percentiles, estimates):
        assert estimate in values
        assert (
            sum(value < estimate for value in values)
            <= (percent + 1) / 100 * len(values) + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= (percent - 1) / 100 * len(values) - 1
        )


def test_transaction_counts_at_every_rollup_level(spark, data):
    expected = defaultdict(list)
    for line in run_sql_definition("sales_enriched", data):
        keys = (line["fiscal_year"], line["region"], line["category"])
        for depth, level in enumerate(("total", "year", "region", "category")):
            expected[level, *keys[:depth], *[None] * (3 - depth)].append(
                line["transaction_id"]
            )
    actual = index_by_key(
        approx_transaction_counts(spark, data),
        "level",
        "fiscal_year",
        "region",
        "category",
    )
    assert actual.keys() == expected.keys()
    for group, transaction_ids in expected.items():
        assert actual[group]["sales_lines"] == len(transaction_ids)
        assert_close_count(actual[group]["transactions"], transaction_ids)


def test_margin_quantiles(spark, data):
    expected = defaultdict(list)
    for line in run_sql_definition("sales_enriched", data):
        if line["gross_margin_rate"] is not None:
            expected[line["fiscal_year"], line["category"], line["channel"]].append(
                line
            )
    actual = index_by_key(
        approx_margin_quantiles(spark, data), "fiscal_year", "category", "channel"
    )
    assert actual.keys() == expected.keys()
    for group, lines in expected.items():
        assert actual[group]["sales_lines"] == len(lines)
        assert actual[group]["loss_lines"] == sum(
            line["gross_margin"] < 0 for line in lines
        )
        rates = [line["gross_margin_rate"] for line in lines]
        assert_percentiles(actual[group], rates, (5, 50, 75, 90, 95))


def test_lead_time_quantiles(spark, data):
    days_by_shipment = defaultdict(list)
    for row in run_sql_definition("fulfillment_enriched", data):
        if row["actual_lead_time_days"] is not None:
            days_by_shipment[row["supplier_id"], row["shipment_id"]].append(
                row["actual_lead_time_days"]
            )
    expected = defaultdict(list)
    for (supplier, _), days in days_by_shipment.items():
        expected[supplier].append(max(days))
    actual = index_by_key(approx_lead_time_quantiles(spark, data), "supplier_id")
    assert actual.keys() == expected.keys()
    for supplier, days in expected.items():
        row = actual[supplier]
        assert row["shipments"] == len(days)
        assert (row["min_days"], row["max_days"]) == (min(days), max(days))
        assert row["mean_days"] == pytest.approx(statistics.mean(days))
        assert row["stddev_days"] == pytest.approx(
            statistics.stdev(days) if days[1:] else None
        )
        assert_percentiles(row, days, (25, 50, 75, 95))


def test_column_profile(spark, data):
    actual = index_by_key(raw_column_profile(spark, data), "table_name", "column_name")
    expected = {
        (table, name): values
        for table in FACTS
        for name, values in read_raw(data, table).to_pydict().items()
    }
    assert actual.keys() == expected.keys()
    for column, values in expected.items():
        row = actual[column]
        assert (row["row_count"], row["null_count"]) == (
            len(values),
            values.count(None),
        )
        assert row["null_rate"] == values.count(None) / len(values)
        assert_close_count(row["distinct_values"], values)


def test_column_profile_of_empty_tables(spark, tmp_path):
    profile = raw_column_profile(spark, write_raw(tmp_path)).collect()
    assert len(profile) == 74
    assert {tuple(row[2:]) for row in profile} == {(0, 0, None, 0)}
