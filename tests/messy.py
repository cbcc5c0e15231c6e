"""Generate a small synthetic raw layer with every data quality issue the source permits.

Only primary key constraints are enforced. Other columns contain nulls, boundary values for each
rule, and orphaned foreign keys. Each foreign key is skewed, with one value in a third of the rows.
"""

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    StringType,
)

from tests.support import write_raw
from tillbook.ingest.landing import LANDED_TABLES
from tillbook.sources.schemas import CATEGORIES, CHANNELS, RISK_LEVELS, SCHEMAS

# Table -> (key prefix, row count)
_TABLE_KEY_RANGES = {
    "dim_store": ("S", 12),
    "dim_product": ("P", 24),
    "dim_supplier": ("V", 12),
    "dim_promotion": ("M", 40),
    "fact_sales": ("L", 2500),
    "fact_return": ("R", 500),
    "fact_shrink_event": ("E", 400),
    "fact_purchase_order": ("N", 300),
    "fact_shipment": ("H", 300),
    "fact_inventory_snapshot": ("I", 1500),
}
_FOREIGN_KEY_RANGES = {
    **{SCHEMAS[table].key: key_range for table, key_range in _TABLE_KEY_RANGES.items()},
    "transaction_id": ("T", 900),
    "purchase_order_id": ("O", 120),
}
_RISK_LEVEL_VALUES = (*RISK_LEVELS, *RISK_LEVELS, "high")
_CATEGORICAL_VALUES = {
    "category": (*CATEGORIES, "Hardlines ", "All Categories", "Kid's ${toys} \\"),
    "channel": (*CHANNELS, "online", "All Channels"),
    "region": ("West", "South", "Île", ""),
    "store_format": ("Large Format", "Standard", "Small Format"),
    "supplier_region": ("Domestic", "Asia-Pacific"),
    "order_status": ("Delivered", "Delivered", "Cancelled", "Open", "delivered"),
    "return_condition": ("Resellable", "Damaged", "Unsellable", "damaged"),
    "shrink_reason": ("Theft", "THEFT", "Organized Retail Crime", "Damage"),
    "risk_profile": _RISK_LEVEL_VALUES,
    "return_risk_level": _RISK_LEVEL_VALUES,
    "shrink_risk_level": _RISK_LEVEL_VALUES,
    "delay_risk_level": _RISK_LEVEL_VALUES,
}
_FREE_TEXT = (
    "plain",
    "",
    " padded ",
    'a "quoted", word',
    "two\nlines",
    "日本語 😀",
    "back\\slash",
)
_NUMERIC_VALUES = {
    "store_size_sqft": (25000, 89999, 90000, 169999, 170000),
    "reliability_score": ("70", "77.99", "78", "79.99", "80", "89.99", "90", "92"),
    "discount_pct": (
        "0",
        "0.0001",
        "0.1499",
        "0.15",
        "0.2999",
        "0.3",
        "0.375",
        "1",
        "-0.1",
    ),
    "margin_rate": ("0.25",),
}
_AMOUNTS = (
    "0",
    "-5.25",
    "0.01",
    "9.99",
    "24.99",
    "25",
    "99.99",
    "100",
    "249.99",
    "250",
    "1234.5",
)
_UNITS = (-2, 0, 0, 1, 1, 2, 3, 4, 5, 8, 10, 40)

# Dates cluster around the start and end of the calendar, year boundaries and a quarter end.
_ANCHOR_DATES = [
    date.fromisoformat(day)
    for day in (
        "2023-02-01",
        "2023-08-15",
        "2024-02-03",
        "2024-12-30",
        "2025-05-03",
        "2026-01-25",
    )
]


def write_messy_data(data_dir, seed: int = 7) -> str:
    rng = random.Random(seed)
    tables = {
        table: [_generate_row(rng, table, f"{prefix}{n}") for n in range(count)]
        for table, (prefix, count) in _TABLE_KEY_RANGES.items()
    }
    return write_raw(
        data_dir, **tables, landing_csv=_generate_landing_records(rng, tables)
    )


def _generate_row(rng: random.Random, table: str, key: str) -> dict:
    schema = SCHEMAS[table]
    anchor_date = rng.choice(_ANCHOR_DATES)
    row = {
        column: (
            None
            if rng.random() < 0.08
            else _generate_value(rng, column, data_type, anchor_date)
        )
        for column, data_type in schema.columns.items()
    }
    if schema.is_fact:
        midnight = datetime(
            anchor_date.year, anchor_date.month, anchor_date.day, tzinfo=UTC
        )
        row["created_at"] = midnight + timedelta(
            days=rng.choice((0, 2, 7, 8, 60, 61, 400))
        )
    return row | {schema.key: key}


def _generate_value(
    rng: random.Random, column: str, data_type: DataType, anchor_date: date
):
    day = anchor_date + timedelta(rng.randint(-14, 14))
    if column == "date_id":
        return int(day.strftime("%Y%m%d"))
    if column in _FOREIGN_KEY_RANGES:
        prefix, count = _FOREIGN_KEY_RANGES[column]
        return f"{prefix}{1 if rng.random() < 1 / 3 else rng.randrange(count + 2)}"
    match data_type:
        case DateType():
            return day
        case BooleanType():
            return rng.random() < 0.5
        case IntegerType():
            return rng.choice(_NUMERIC_VALUES.get(column, _UNITS))
        case DecimalType():
            return Decimal(rng.choice(_NUMERIC_VALUES.get(column, _AMOUNTS)))
    return rng.choice(_CATEGORICAL_VALUES.get(column, _FREE_TEXT))


def to_csv_line(table: str, row: dict) -> str:
    fields = (
        "" if row.get(column) is None else str(row[column])
        for column in SCHEMAS[table].columns
    )
    return ",".join(
        '"' + field.replace('"', '""') + '"' if set(field) & set('",\r\n') else field
        for field in fields
    )


def _generate_landing_records(rng: random.Random, tables: dict) -> list[dict]:
    corruptions = (
        lambda line: line[: len(line) // 2],
        lambda line: line + line,
        lambda line: line.replace(",", ',"', 1),
        lambda line: line[line.index(",") :],
        lambda line: line.replace("0", "O"),
        lambda line: "  ",
        lambda line: None,
    )
    records = []
    for record_id in rng.sample(range(10_000), 600):
        table = rng.choice(LANDED_TABLES)
        key = _generate_value(rng, SCHEMAS[table].key, StringType(), _ANCHOR_DATES[0])
        row = (
            rng.choice(tables[table])
            if rng.random() < 0.2
            else _generate_row(rng, table, key)
        )
        if rng.random() < 0.2:
            row = row | {SCHEMAS[table].key: f"new{rng.randrange(15)}"}
        line = to_csv_line(table, row)
        records.append(
            {
                "record_id": record_id,
                "table_name": table if rng.random() < 0.97 else table.upper(),
                "received_at": datetime(2025, rng.randint(1, 4), 1, tzinfo=UTC),
                "line": rng.choice(corruptions)(line) if rng.random() < 0.2 else line,
            }
        )
    return records + rng.sample(records, 60)
