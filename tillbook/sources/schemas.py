"""Raw layer schemas and the allowed values of categorical columns."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
    VarcharType,
)

from tillbook.errors import MissingInputError

CATEGORIES = (
    "Apparel & Accessories",
    "Beauty",
    "Household Essentials",
    "Food & Beverage",
    "Home Furnishings & Decor",
    "Hardlines",
)
CHANNELS = ("Store", "Online", "Drive Up", "Same-Day Delivery")
ORDER_STATUSES = ("Delivered", "Cancelled", "Open")
RISK_LEVELS = ("Low", "Medium", "High")

LOAD_TIME = "created_at"


@dataclass(frozen=True)
class TableSchema:
    """The source schema of a table. The first column is the primary key."""

    name: str
    columns: dict[str, DataType]

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def is_fact(self) -> bool:
        return self.name.startswith("fact_")

    @property
    def struct(self) -> StructType:
        """The storage schema: varchars become strings, and fact tables get a load timestamp."""
        schema = StructType()
        for name, dtype in self.columns.items():
            schema.add(name, StringType() if isinstance(dtype, VarcharType) else dtype)
        return schema.add(LOAD_TIME, TimestampType()) if self.is_fact else schema


def _table(name: str, /, **columns: DataType) -> TableSchema:
    return TableSchema(name, columns)


_text = VarcharType
_INT = IntegerType()
_BIGINT = LongType()
_FLAG = BooleanType()
_DATE = DateType()
_PRICE = DecimalType(10, 2)
_AMOUNT = DecimalType(12, 2)
_FRACTION = DecimalType(6, 4)

_RAW_TABLES = (
    _table(
        "dim_calendar",
        date_id=_BIGINT,
        calendar_date=_DATE,
        year=_INT,
        quarter=_INT,
        month=_INT,
        month_name=_text(20),
        week_of_year=_INT,
        day_of_week=_INT,
        day_name=_text(20),
        is_weekend=_FLAG,
        is_holiday_season=_FLAG,
    ),
    _table(
        "dim_store",
        store_id=_text(20),
        store_name=_text(100),
        region=_text(50),
        state=_text(50),
        city=_text(100),
        store_format=_text(50),
        store_size_sqft=_INT,
        opened_date=_DATE,
        risk_profile=_text(30),
        fulfillment_enabled=_FLAG,
    ),
    _table(
        "dim_product",
        product_id=_text(20),
        sku=_text(50),
        product_name=_text(150),
        category=_text(75),
        subcategory=_text(75),
        brand_type=_text(50),
        unit_price=_PRICE,
        unit_cost=_PRICE,
        margin_rate=_FRACTION,
        return_risk_level=_text(30),
        shrink_risk_level=_text(30),
    ),
    _table(
        "dim_supplier",
        supplier_id=_text(20),
        supplier_name=_text(150),
        supplier_region=_text(75),
        average_lead_time_days=_INT,
        reliability_score=DecimalType(5, 2),
        delay_risk_level=_text(30),
    ),
    _table(
        "dim_promotion",
        promotion_id=_text(20),
        promotion_name=_text(150),
        promotion_type=_text(50),
        discount_pct=_FRACTION,
        start_date=_DATE,
        end_date=_DATE,
        category=_text(75),
        channel=_text(50),
    ),
    _table(
        "fact_sales",
        sales_id=_text(30),
        transaction_id=_text(30),
        date_id=_BIGINT,
        store_id=_text(20),
        product_id=_text(20),
        promotion_id=_text(20),
        channel=_text(50),
        quantity_sold=_INT,
        unit_price=_PRICE,
        discount_pct=_FRACTION,
        final_sale_price=_PRICE,
        gross_revenue=_AMOUNT,
        net_sales_revenue=_AMOUNT,
        unit_cost=_PRICE,
        gross_margin=_AMOUNT,
    ),
    _table(
        "fact_return",
        return_id=_text(30),
        sales_id=_text(30),
        date_id=_BIGINT,
        store_id=_text(20),
        product_id=_text(20),
        channel=_text(50),
        return_reason=_text(100),
        returned_units=_INT,
        refund_amount=_AMOUNT,
        return_condition=_text(50),
    ),
    _table(
        "fact_shrink_event",
        shrink_event_id=_text(30),
        date_id=_BIGINT,
        store_id=_text(20),
        product_id=_text(20),
        shrink_reason=_text(100),
        shrink_units=_INT,
        estimated_shrink_value=_AMOUNT,
        investigation_flag=_FLAG,
    ),
    _table(
        "fact_purchase_order",
        po_line_id=_text(30),
        purchase_order_id=_text(30),
        supplier_id=_text(20),
        product_id=_text(20),
        store_id=_text(20),
        order_date=_DATE,
        expected_delivery_date=_DATE,
        ordered_units=_INT,
        unit_cost=_PRICE,
        order_status=_text(50),
    ),
    _table(
        "fact_shipment",
        shipment_id=_text(30),
        purchase_order_id=_text(30),
        supplier_id=_text(20),
        product_id=_text(20),
        store_id=_text(20),
        shipped_date=_DATE,
        expected_delivery_date=_DATE,
        delivered_date=_DATE,
        shipped_units=_INT,
        delivered_units=_INT,
        delayed_flag=_FLAG,
        delay_days=_INT,
    ),
    _table(
        "fact_inventory_snapshot",
        inventory_snapshot_id=_text(30),
        date_id=_BIGINT,
        store_id=_text(20),
        product_id=_text(20),
        beginning_inventory_units=_INT,
        ending_inventory_units=_INT,
        received_units=_INT,
        sold_units=_INT,
        returned_units=_INT,
        shrink_units=_INT,
        stockout_flag=_FLAG,
        overstock_flag=_FLAG,
        inventory_value=_AMOUNT,
    ),
)

LANDING = _table(
    "landing_csv",
    record_id=_BIGINT,
    table_name=StringType(),
    file_name=StringType(),
    received_at=TimestampType(),
    line=StringType(),
)

SHIPMENT_LANDING = _table(
    "landing_shipment_csv",
    **{name: dtype for name, dtype in LANDING.columns.items() if name != "table_name"},
)

_LEVER_TYPE = DecimalType(12, 4)
_REQUESTS = _table(
    "scenario_request",
    request_id=_BIGINT,
    scenario_name=_text(100),
    fiscal_year=_INT,
    store_id=_text(20),
    category=_text(75),
    preset=_text(50),
    stress_ranges=_FLAG,
    gross_margin_rate=_LEVER_TYPE,
    markdown_loss_rate=_LEVER_TYPE,
    refund_rate_value=_LEVER_TYPE,
    shrink_rate_value=_LEVER_TYPE,
    inventory_stockout_rate=_LEVER_TYPE,
    inventory_overstock_rate=_LEVER_TYPE,
    avg_weeks_of_supply=_LEVER_TYPE,
    supplier_avg_lead_time_days=_LEVER_TYPE,
    fulfillment_avg_lead_time_days=_LEVER_TYPE,
)

# Data for the year after the calendar ends. Used only as actuals for backtesting.
_NEXT_YEAR_TABLES = (
    _table(
        "fact_sales_2026",
        **next(t.columns for t in _RAW_TABLES if t.name == "fact_sales"),
    ),
    _table(
        "fact_leakage_2026",
        leakage_id=_text(30),
        leakage_type=_text(20),
        date_id=_BIGINT,
        store_id=_text(20),
        product_id=_text(20),
        units=_INT,
        amount=_AMOUNT,
    ),
)

SCHEMAS = {
    table.name: table
    for table in (
        *_RAW_TABLES,
        LANDING,
        SHIPMENT_LANDING,
        _REQUESTS,
        *_NEXT_YEAR_TABLES,
    )
}
DIMENSIONS = tuple(table.name for table in _RAW_TABLES if not table.is_fact)
FACTS = tuple(table.name for table in _RAW_TABLES if table.is_fact)
RAW_TABLES = DIMENSIONS + FACTS

SNAPSHOT_UNITS = tuple(
    name
    for name in SCHEMAS["fact_inventory_snapshot"].columns
    if name.endswith("_units")
)


def require_columns(df: DataFrame, columns: Iterable[str], source_name: str) -> None:
    """Raise `MissingInputError` if `df` lacks any of `columns`, listing them with `source_name`."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise MissingInputError(
            f"{source_name} lacks required columns: {', '.join(missing)}"
        )
