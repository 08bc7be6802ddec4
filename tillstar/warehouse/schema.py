"""Warehouse table definitions and column constraints."""

from tillstar.sources.tables import TEXT_RAW_COLUMNS
from tillstar.storage.store import Table

DIM_DATE = Table(
    "dim_date",
    {
        "date_key": "int",
        "full_date": "date",
        "year": "int",
        "quarter": "int",
        "month": "int",
        "month_name": "string",
        "week": "int",
        "day_of_month": "int",
        "day_of_week": "int",
        "day_name": "string",
        "is_weekend": "int",
        "is_holiday": "int",
    },
    key=("full_date",),
    extras={"holiday_name": "string", "countries_on_holiday": "bigint"},
)

# `ship_region` is the region as originally loaded. It is part of the natural key, so later loads
# still match the member after an empty `region` has been backfilled from the country list.
DIM_GEOGRAPHY = Table(
    "dim_geography",
    {
        "geography_key": "int",
        "country": "string",
        "region": "string",
        "iso_code": "string",
    },
    key=("country", "ship_region"),
    extras={"ship_region": "string", "matched": "boolean", "first_batch": "int"},
)

DIM_PRODUCT = Table(
    "dim_product",
    {
        "product_key": "int",
        "stock_code": "string",
        "description": "string",
        "category": "string",
        "unit_price_ref": "decimal(10,2)",
        "source": "string",
        "is_internal": "int",
    },
    key=("stock_code", "source"),
    extras={
        "category_source": "string",
        "list_price": "decimal(10,2)",
        "first_batch": "int",
    },
)

DIM_CUSTOMER = Table(
    "dim_customer",
    {
        "customer_key": "int",
        "customer_id": "string",
        "segment": "string",
        "country": "string",
        "first_order_date": "date",
    },
    key=("customer_id",),
    extras={"first_batch": "int"},
)

# Row lineage: the original table and id for a source consolidated from several tables, or the
# invoice line and revision for a change feed. Columns that do not apply are null.
ORIGIN_COLUMNS = {
    "origin": "string",
    "origin_id": "bigint",
    "feed_line_no": "int",
    "feed_revision": "int",
}

FACT_SALES = Table(
    "fact_sales",
    {
        "sale_id": "bigint",
        "row_id": "bigint",
        "date_key": "int",
        "product_key": "int",
        "customer_key": "int",
        "geography_key": "int",
        "invoice_no": "string",
        "quantity": "int",
        "unit_price": "decimal(10,2)",
        "total_revenue": "decimal(12,2)",
        "is_return": "int",
        "source": "string",
        "loaded_at": "timestamp",
    },
    key=("source", "row_id"),
    extras={"digest": "int", **ORIGIN_COLUMNS},
    period="int(date_key div 10000)",
    sorted_by="date_key",
)

REJECTED_ROWS = Table(
    "rejected_rows",
    {
        "source": "string",
        **TEXT_RAW_COLUMNS,
        "disposition": "string",
        "reason": "string",
    },
    key=("source", "row_id"),
    extras={"digest": "int", **ORIGIN_COLUMNS},
)

# Fact rows excluded from adjusted metrics. Both lines of a reversal share a `sale_row_id`.
EXCLUDED_LINES = Table(
    "excluded_lines",
    {
        "source": "string",
        "row_id": "bigint",
        "sale_row_id": "bigint",
        "invoice_no": "string",
        "invoice_date": "timestamp_ntz",
        "customer_id": "string",
        "stock_code": "string",
        "quantity": "int",
        "total_revenue": "decimal(12,2)",
    },
    key=("source", "row_id"),
)

DIMENSIONS = (DIM_DATE, DIM_GEOGRAPHY, DIM_PRODUCT, DIM_CUSTOMER)

# Load order: dimensions come before the fact table that references them.
STAR_TABLES = (*DIMENSIONS, FACT_SALES)

PRIMARY_KEY = {
    DIM_DATE: "date_key",
    DIM_GEOGRAPHY: "geography_key",
    DIM_PRODUCT: "product_key",
    DIM_CUSTOMER: "customer_key",
    FACT_SALES: "sale_id",
}

_OPTIONAL_COLUMNS = {
    DIM_GEOGRAPHY: ("region", "iso_code"),
    DIM_PRODUCT: ("description", "category", "unit_price_ref"),
    DIM_CUSTOMER: ("country", "first_order_date"),
}

# Typical string length limits in a relational copy of the warehouse. Longer values are stored
# without truncation, with a warning.
TEXT_LIMITS = {
    "invoice_no": 20,
    "stock_code": 20,
    "description": 255,
    "category": 100,
    "customer_id": 20,
    "country": 100,
    "region": 100,
}


def required_columns(table: Table) -> list[str]:
    """Return the non-nullable columns of a star schema table."""
    return [
        name for name in table.columns if name not in _OPTIONAL_COLUMNS.get(table, ())
    ]
