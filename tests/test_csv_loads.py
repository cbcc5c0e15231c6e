"""Full loads from CSV. The file contents, including the broken ones, are made up for the tests."""

import gzip
from decimal import Decimal

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    assert_same_rows,
    run_sql_definition,
    index_by_key,
    read_raw,
    collect_records,
    write_raw,
)
from tillbook.errors import InvalidDataError, MissingInputError
from tillbook.ingest import jobs
from tillbook.ingest.loading import load_table
from tillbook.sources.csv_files import MULTI_LINE_SETTING, read_csv, write_csv
from tillbook.sources.raw import RawLayer
from tillbook.sources.schemas import DIMENSIONS, SCHEMAS
from tillbook.sources.stored import Store

HEADER = ",".join(SCHEMAS["dim_supplier"].columns)
VALID_LINE = "V1,Acme,Domestic,5,91.50,Low"


def deliver(folder, *lines: str, table: str = "dim_supplier") -> str:
    folder.mkdir(exist_ok=True)
    (folder / f"{table}.csv").write_text("\n".join(lines) + "\n")
    return str(folder)


def test_awkward_text_survives_a_round_trip(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " a ",
        '"',
        '""',
        'a"b',
        "a,b",
        "a\nb",
        "a\r\nb",
        "\r",
        "\\",
        "a\\",
    ]
    texts += ["null", "#1", "\0", "日本語 😀", "x" * 100]
    stores = [
        {"store_name": text, "risk_profile": text and text[:30]} for text in texts
    ]
    data = write_raw(tmp_path / "raw", dim_store=stores)
    write_csv(RawLayer(spark, data)["dim_store"], f"{tmp_path}/csv/dim_store.csv")

    loaded = load_table(Store(spark, tmp_path / "out"), f"{tmp_path}/csv", "dim_store")

    assert_same_rows(
        collect_records(loaded.drop("created_at")),
        read_raw(data, "dim_store").to_pylist(),
    )
    assert (
        loaded.filter("created_at IS NOT NULL").select("created_at").distinct().count()
        == 1
    )


def test_line_breaks_in_values_survive_whatever_ends_a_files_lines(spark, tmp_path):
    folder = tmp_path / "dim_supplier.csv"
    expected = {}
    folder.mkdir()
    for file, line_end in {
        "lf.csv": "\n",
        "crlf [1].csv": "\r\n",
        "crlf.csv.gz": "\r\n",
    }.items():
        names = {
            f"{file}{n}": text
            for n, text in enumerate(["a\r\nb", "a\nb", "a\rb", "\r\n"])
        }
        lines = [HEADER, *(f'{key},"{name}",,,,Low' for key, name in names.items())]
        content = "".join(line + line_end for line in lines).encode()
        (folder / file).write_bytes(
            gzip.compress(content) if file.endswith(".gz") else content
        )
        expected |= names

    loaded = collect_records(load_table(Store(spark), str(tmp_path), "dim_supplier"))

    assert {row["supplier_id"]: row["supplier_name"] for row in loaded} == expected
    assert {row["delay_risk_level"] for row in loaded} == {"Low"}


def test_columns_are_found_by_name(spark, tmp_path):
    backwards = [",".join(reversed(line.split(","))) for line in (HEADER, VALID_LINE)]
    loaded = load_table(
        Store(spark), deliver(tmp_path, *backwards), "dim_supplier"
    ).first()
    assert (loaded.supplier_id, loaded.reliability_score) == ("V1", Decimal("91.50"))


def test_one_large_file_is_split_if_values_hold_no_line_breaks(
    spark, tmp_path, configure
):
    configure({MULTI_LINE_SETTING: "false", "spark.sql.files.maxPartitionBytes": "4k"})
    csv_dir = deliver(tmp_path, HEADER, *(f'V{n},"",,{n},,' for n in range(2000)))
    rows = read_csv(spark, csv_dir, SCHEMAS["dim_supplier"])
    assert rows.rdd.getNumPartitions() > 1
    assert rows.filter("supplier_name = '' AND supplier_region IS NULL").count() == 2000


@pytest.mark.parametrize("suppliers", [150_000, 450_000])
def test_what_a_task_reads_does_not_grow_with_the_export(
    spark, tmp_path, configure, suppliers
):
    configure({"spark.sql.files.maxPartitionBytes": "1m"})
    key, *others = SCHEMAS["dim_supplier"].columns
    fields = [f"string(id) AS {key}", *(f"string(NULL) AS {name}" for name in others)]
    write_csv(
        spark.range(0, suppliers, 1, 1).selectExpr(*fields),
        f"{tmp_path}/dim_supplier.csv",
    )

    rows = read_csv(spark, str(tmp_path), SCHEMAS["dim_supplier"])

    per_task = [
        row["count"] for row in rows.groupBy(spark_partition_id()).count().collect()
    ]
    assert (sum(per_task), max(per_task)) == (suppliers, 100_000)


def test_implausible_dates_share_one_partition(spark, tmp_path):
    header = ",".join(SCHEMAS["fact_shrink_event"].columns)
    days = ["20240131", "", "-5", "20241301", "9223372036854775807"]
    lines = [f"E{n},{day},,,,,," for n, day in enumerate(days)]
    store = Store(spark)
    csv_dir = deliver(tmp_path, header, *lines, table="fact_shrink_event")
    load_table(store, csv_dir, "fact_shrink_event")
    stored = store.table("raw/fact_shrink_event")
    assert (stored.read([202401]).count(), stored.read([0]).count()) == (1, 4)


@pytest.fixture(scope="module")
def loaded_store(spark, tmp_path_factory):
    store = Store(spark, tmp_path_factory.mktemp("out"))
    load_table(
        store,
        deliver(tmp_path_factory.mktemp("csv"), HEADER, VALID_LINE),
        "dim_supplier",
    )
    return store


@pytest.mark.parametrize(
    ("lines", "error", "message"),
    [
        ([HEADER, "V2,a,,,,", "V2,b,,,,"], InvalidDataError, "'V2' in 2 rows"),
        ([HEADER, ",a,,,,"], InvalidDataError, "supplier_id is null"),
        ([HEADER, "V2,a,,five,,"], InvalidDataError, "average_lead_time_days: five"),
        ([HEADER, "V2,a,,,91.505,"], InvalidDataError, "reliability_score: 91.505"),
        ([HEADER, "V" * 21 + ",a,,,,"], InvalidDataError, "supplier_id: VVV"),
        ([HEADER, "V2,a"], InvalidDataError, "dim_supplier"),
        (["supplier_id,supplier_name", "V2,a"], MissingInputError, "supplier_region"),
        ([], MissingInputError, "no CSV file"),
    ],
)
def test_a_faulty_delivery_is_refused_and_changes_nothing(
    loaded_store, tmp_path, lines, error, message
):
    csv_dir = deliver(tmp_path, *lines) if lines else str(tmp_path)
    with pytest.raises(error, match=message):
        load_table(loaded_store, csv_dir, "dim_supplier")
    assert list(
        index_by_key(loaded_store.table("raw/dim_supplier").read(), "supplier_id")
    ) == ["V1"]


def test_reloading_stores_replaces_them_and_nothing_else(
    spark, messy_csv, messy_data, tmp_path
):
    output = str(tmp_path / "out")
    counts = index_by_key(jobs.load_dimensions(spark, messy_csv, output), "table_name")
    assert {t: counts[t]["row_count"] for t in counts} == {
        table: read_raw(messy_data, table).num_rows for table in DIMENSIONS
    }
    products = Store(spark, output).table("raw/dim_product")
    files_before = products.read().inputFiles()

    header = ",".join(SCHEMAS["dim_store"].columns)
    lines = ["A,,,,,,,,High,", "B,,,,,,,,,", "C,,,,,,,,High,", "D,,,,,,,,high,"]
    csv_dir = deliver(tmp_path / "new", header, *lines, table="dim_store")
    shares = index_by_key(
        jobs.reload_store_dimension(spark, csv_dir, output), "risk_profile"
    )

    assert {name: row["store_share"] for name, row in shares.items()} == {
        "High": 0.5,
        "high": 0.25,
        None: 0.25,
    }
    assert products.read().inputFiles() == files_before


def test_fact_loads_build_on_each_other_and_store_reports(
    spark, messy_csv, messy_data, tmp_path
):
    store = Store(spark, tmp_path)
    loads = [jobs.load_dimensions, jobs.load_sales, jobs.load_sales, jobs.load_returns]
    loads += [
        jobs.load_shrink_events,
        jobs.load_orders_and_shipments,
        jobs.load_inventory_snapshots,
    ]
    summaries = {
        load.__name__: load(spark, messy_csv, store.path).first() for load in loads
    }

    def report(name: str) -> list[dict]:
        return collect_records(store.table(f"reports/{name}").read())

    def broken(listing: str, table: str, rule: str) -> int:
        return sum(
            (v["table_name"], v["rule"]) == (table, rule) for v in listings[listing]
        )

    listings = {
        kind: run_sql_definition(f"{kind}_integrity_violations", messy_data)
        for kind in ("store", "supply")
    }
    assert (
        summaries["load_sales"].row_count == read_raw(messy_data, "fact_sales").num_rows
    )
    assert summaries["load_returns"].returns_without_matching_sale == broken(
        "store", "fact_return", "no_sale"
    )
    assert summaries["load_shrink_events"].shrink_without_sales_activity == broken(
        "store", "fact_shrink_event", "no_sales_activity"
    )
    assert len(report("supply_rule_counts")) == 16
    for row in report("supply_rule_counts"):
        assert row["violations"] == broken("supply", row["table_name"], row["rule"])
    assert_same_rows(
        report("snapshot_reconciliation"),
        run_sql_definition("cross_fact_reconciliation", messy_data),
    )
    breakdowns = [
        report(f"{fact}_breakdown") for fact in ("sales", "return", "shrink", "order")
    ]
    assert_same_rows(
        sum(breakdowns, []), run_sql_definition("fact_breakdowns", messy_data)
    )
    sold = read_raw(messy_data, "fact_inventory_snapshot")["sold_units"]
    assert index_by_key(report("snapshot_gaps"), "column_name")["sold_units"] == {
        "column_name": "sold_units",
        "null_count": sold.null_count,
        "negative_count": sum(units < 0 for units in sold.drop_null().to_pylist()),
    }
