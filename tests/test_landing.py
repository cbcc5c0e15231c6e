"""Tests for landing validation and upserts, using synthetic, deliberately malformed CSV lines."""

from datetime import date
from unittest.mock import patch

import pytest

from tests.messy import to_csv_line
from tests.support import (
    append_parquet_file,
    assert_matches_definition,
    index_by_key,
    collect_records,
    write_raw,
)
from tillbook.ingest import jobs
from tillbook.ingest.upserts import MergedTable
from tillbook.sources.raw import RawLayer
from tillbook.sources.schemas import SCHEMAS
from tillbook.sources.stored import Store, StoredTable


def make_sale_line(**fields: str) -> tuple[str, str]:
    """Return the table name and CSV line for a sale, joining fields verbatim without quoting."""
    values = {"sales_id": "L1", **fields}
    return "fact_sales", ",".join(
        values.get(name, "") for name in SCHEMAS["fact_sales"].columns
    )


def store(**fields: str) -> tuple[str, str]:
    values = {"store_id": "S1", **fields}
    return "dim_store", ",".join(
        values.get(name, "") for name in SCHEMAS["dim_store"].columns
    )


LINES_BY_STATUS = {
    "accepted": [
        make_sale_line(),
        make_sale_line(sales_id='"L,""1"""', channel='"two\nlines"', promotion_id='""'),
        make_sale_line(
            sales_id=" ", quantity_sold="-2147483648", date_id="9223372036854775807"
        ),
        make_sale_line(
            quantity_sold="0" * 30 + "7",
            unit_price="0099999999.990000",
            discount_pct='"-0.5"',
        ),
        make_sale_line(unit_price="1." + "0" * 60),
        store(opened_date="2024-02-29", fulfillment_enabled="tRUE", region="😀" * 50),
        store(store_name='"' + '""' * 100 + '"'),
    ],
    "unknown_table": [("FACT_SALES", make_sale_line()[1]), ("fact_return", None)],
    "blank": [("dim_store", None), ("dim_store", ""), ("dim_store", "   ")],
    "bad_shape": [
        ("dim_store", "\t"),
        ("dim_store", make_sale_line()[1]),
        ("fact_sales", make_sale_line()[1] + ","),
        ("fact_sales", '"a""",' * 5000),
        make_sale_line(channel='a"b'),
        make_sale_line(channel='"open'),
        make_sale_line(channel='"a"b'),
        make_sale_line(channel=' "a"'),
        make_sale_line(channel="bare\nbreak"),
    ],
    "header": [
        make_sale_line(sales_id="sales_id", date_id="date_id"),
        store(store_id='"store_id"'),
    ],
    "missing_key": [
        make_sale_line(sales_id="", date_id="x"),
        make_sale_line(sales_id='""'),
    ],
    "bad_value": [
        *(
            make_sale_line(quantity_sold=n)
            for n in ("2147483648", "+1", " 1", "1.0", "١", "-", '"1\n"')
        ),
        *(
            make_sale_line(unit_price=p)
            for p in ("1.005", "100000000", ".5", "5.", "1e2", '"1,000"', "NaN")
        ),
        *(
            store(opened_date=d)
            for d in ("2023-02-29", "2024-2-3", "0000-01-01", "2024-02-03T00")
        ),
        *(store(fulfillment_enabled=flag) for flag in ("1", "yes", "true ")),
        store(region="😀" * 51),
    ],
}


def test_validation_assigns_first_matching_status(spark, tmp_path):
    cases = [
        (status, *line) for status, lines in LINES_BY_STATUS.items() for line in lines
    ]
    landing_rows = [
        {"record_id": record_id, "table_name": table, "line": line}
        for record_id, (_, table, line) in enumerate(cases)
    ]
    data_dir = write_raw(tmp_path / "raw", landing_csv=landing_rows + landing_rows[::3])
    output = Store(spark, tmp_path / "out")

    for _ in range(2):
        actual = index_by_key(
            jobs.landing_validation(spark, data_dir, output.path), "record_id"
        )

    assert [(actual[n]["status"], *case[1:]) for n, case in enumerate(cases)] == cases
    assert actual[1]["record_key"] == 'L,"1"'
    assert all(
        (row["record_key"] is None) == (row["status"] != "accepted")
        for row in actual.values()
    )
    accepted = index_by_key(output.table("accepted/fact_sales").read(), "record_id")
    assert (accepted[1]["channel"], accepted[1]["promotion_id"]) == ("two\nlines", None)
    assert (accepted[3]["quantity_sold"], str(accepted[3]["unit_price"])) == (
        7,
        "99999999.99",
    )
    assert accepted[4]["unit_price"] == 1
    quarantined = index_by_key(output.table("quarantine/landing").read(), "record_id")
    assert {n: (row["reason"], row["line"]) for n, row in quarantined.items()} == {
        n: (status, line)
        for n, (status, _, line) in enumerate(cases)
        if status != "accepted"
    }


@pytest.mark.parametrize(
    ("table", "definition", "previous"),
    [
        ("fact_sales", "sales_upsert", {}),
        ("dim_store", "store_upsert", {"previous_risk_profile": "risk_profile"}),
    ],
)
def test_merge_is_idempotent_and_order_independent(
    spark, messy_data, table, definition, previous
):
    raw = RawLayer(spark, messy_data)
    output = Store(spark)
    merged_table = MergedTable(output, table, raw[table])
    for remainder in (1, 0, 1):
        merged_table.merge(raw["landing_csv"].filter(f"record_id % 2 = {remainder}"))
    assert_matches_definition(merged_table.read(**previous), definition, messy_data)
    assert index_by_key(output.table(f"quarantine/{table}").read(), "record_id")


def test_date_correction_moves_row_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    correction = {"sales_id": "L1", "date_id": 20240305}
    data_dir = write_raw(
        tmp_path,
        fact_sales=[
            {"sales_id": "L1", "date_id": 20240105},
            {"sales_id": "L2", "date_id": 20240205},
        ],
        landing_csv=[
            {"table_name": "fact_sales", "line": to_csv_line("fact_sales", correction)}
        ],
    )
    raw = RawLayer(spark, data_dir)
    output = Store(spark)
    merged_table = MergedTable(output, "fact_sales", raw["fact_sales"])
    stored_table = output.table("merged/fact_sales")
    merged_table.merge(raw["landing_csv"].limit(0))
    february_files = stored_table.read([202402]).inputFiles()

    merged_table.merge(raw["landing_csv"])

    changes = {
        (row["date_id"], row["change"]) for row in collect_records(merged_table.read())
    }
    assert changes == {(20240305, "updated"), (20240205, "unchanged")}
    assert stored_table.read([202401]).count() == 0
    assert stored_table.read([202402]).inputFiles() == february_files

    files_before_replay = sorted(stored_table.read().inputFiles())
    merged_table.merge(raw["landing_csv"])
    assert sorted(stored_table.read().inputFiles()) == files_before_replay


def test_incremental_load_reads_only_new_files_regardless_of_record_age(
    spark, tmp_path
):
    def make_landing_rows(record_id: int, received_at: str) -> list[dict]:
        line = to_csv_line("fact_sales", {"sales_id": f"L{record_id}"})
        record = {"record_id": record_id, "received_at": received_at, "line": line}
        return [{"table_name": "fact_sales", **record}]

    data_dir = write_raw(
        tmp_path / "raw", landing_csv=make_landing_rows(1, "2025-01-01")
    )
    output = Store(spark, tmp_path / "out")
    assert jobs.sales_upsert(spark, data_dir, output.path).count() == 1

    raw = RawLayer(spark, data_dir)
    with patch.object(RawLayer, "read_files") as mock_read_files, patch.object(
        StoredTable, "read"
    ) as mock_read:
        MergedTable(output, "fact_sales", raw["fact_sales"]).catch_up(raw)
    assert not mock_read_files.called and not mock_read.called

    append_parquet_file(data_dir, "landing_csv", make_landing_rows(2, "2020-01-01"))
    with patch.object(
        MergedTable, "merge", autospec=True, side_effect=MergedTable.merge
    ) as merge_spy:
        assert set(
            index_by_key(jobs.sales_upsert(spark, data_dir, output.path), "sales_id")
        ) == {"L1", "L2"}
    assert list(index_by_key(merge_spy.call_args.args[1], "record_id")) == [2]


@pytest.mark.parametrize("batches", [[range(8)], [(0, 2, 7), (4, 1, 7), (3, 5, 6, 0)]])
def test_shipment_upsert_merges_partial_updates_in_any_order(spark, tmp_path, batches):
    updates = [
        (3, {"shipment_id": "H1", "delivered_units": 8}),
        (
            2,
            {"shipment_id": "H1", "delivered_date": "2024-03-09", "delivered_units": 9},
        ),
        (4, {"shipment_id": "H1", "shipped_date": "2024-03-01"}),
        (1, {"shipment_id": "H2", "shipped_units": 5}),
        (1, {"shipment_id": "H4", "delivered_units": 1, "delayed_flag": False}),
        (1, {"shipment_id": "H4", "delivered_units": 2}),
        (1, {"shipment_id": "H1", "shipped_date": "2024-01-01", "store_id": "S1"}),
        (5, {"shipment_id": "H1", "delivered_units": "many"}),
    ]
    landing_rows = [
        {
            "record_id": n,
            "received_at": f"2024-04-0{day}",
            "line": to_csv_line("fact_shipment", row),
        }
        for n, (day, row) in enumerate(updates)
    ]
    shipments = [
        {"shipment_id": "H1", "shipped_date": "2024-02-28", "shipped_units": 10},
        {"shipment_id": "H2", "shipped_units": 5, "delivered_date": "2024-01-05"},
        {"shipment_id": "H3"},
    ]
    data_dir = write_raw(tmp_path / "raw", fact_shipment=shipments)
    output = Store(spark)
    for batch in batches:
        append_parquet_file(
            data_dir, "landing_shipment_csv", [landing_rows[n] for n in batch]
        )
        merged_df = jobs.shipment_upsert(spark, data_dir, output.path)

    rows = index_by_key(merged_df, "shipment_id")
    assert {
        key: [v for v in rows[key].values() if v not in (None, key)] for key in rows
    } == {
        "H1": ["S1", date(2024, 3, 1), date(2024, 3, 9), 10, 8, 2, "updated"],
        "H2": [date(2024, 1, 5), 5, date(2024, 1, 5), 3, "unchanged"],
        "H3": ["unchanged"],
        "H4": [2, False, 5, "inserted"],
    }
    (rejected_row,) = collect_records(output.table("quarantine/fact_shipment").read())
    assert (rejected_row["file_name"], rejected_row["reason"]) == (
        "landed.csv",
        "bad_value",
    )
