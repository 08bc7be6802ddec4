"""Input table schemas and a reader for a directory of ``<name>.parquet`` tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillstar.errors import SchemaError
from tillstar.operators.latest import keep_last

# The common raw schema that every source of invoice lines is mapped to. `row_id` is unique within
# a source and defines its row order.
RAW_COLUMNS = {
    "row_id": "bigint",
    "invoiceno": "string",
    "stockcode": "string",
    "description": "string",
    "quantity": "int",
    "invoicedate": "timestamp_ntz",
    "unitprice": "double",
    "customerid": "double",
    "country": "string",
}

# The raw schema for sources that store customer ids as strings.
TEXT_RAW_COLUMNS = {**RAW_COLUMNS, "customerid": "string"}

SCHEMAS = {
    "invoice_lines": RAW_COLUMNS,
    "invoice_workbooks": {
        "workbook_id": "bigint",
        "file_name": "string",
        "file_bytes": "binary",
    },
    "oltp_transactions": {
        "id": "bigint",
        "invoice_no": "string",
        "stock_code": "string",
        "description": "string",
        "quantity": "int",
        "invoice_date": "timestamp_ntz",
        "unit_price": "decimal(10,2)",
        "customer_id": "string",
        "country": "string",
        "ingested_at": "timestamp_ntz",
    },
    "marketplace_lines": {
        "event_id": "bigint",
        "invoice_no": "string",
        "line_no": "int",
        "revision": "int",
        "stock_code": "string",
        "description": "string",
        "category": "string",
        "quantity": "int",
        "invoice_date": "timestamp_ntz",
        "unit_price": "decimal(10,2)",
        "customer_id": "string",
        "country": "string",
        "ship_region": "string",
        "received_at": "timestamp_ntz",
    },
    "product_catalog": {
        "entry_id": "bigint",
        "stock_code": "string",
        "description": "string",
        "category": "string",
        "list_price": "decimal(10,2)",
        "valid_from": "timestamp_ntz",
        "published_at": "timestamp_ntz",
    },
    "country_lookup": {
        "lookup_id": "bigint",
        "country": "string",
        "iso_code": "string",
        "sales_region": "string",
    },
    "holiday_calendar": {
        "holiday_date": "date",
        "country": "string",
        "holiday_name": "string",
    },
}

# Maps each declared type to the source types that are accepted and cast to it.
_ALLOWED_CASTS = {
    "int": ("tinyint", "smallint"),
    "bigint": ("tinyint", "smallint", "int"),
    "double": ("tinyint", "smallint", "int", "bigint", "float", "decimal"),
    "timestamp_ntz": ("timestamp", "date"),
}


def validate_schema(df: DataFrame, schema: Mapping[str, str], label: str) -> DataFrame:
    """Lowercase column names, validate the columns against ``schema`` and cast compatible types."""
    if any(name != name.lower() for name in df.columns):
        df = df.toDF(*(name.lower() for name in df.columns))
    actual_types = dict(df.dtypes)
    mismatched = {
        name: dtype for name, dtype in schema.items() if actual_types.get(name) != dtype
    }
    errors = [
        f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in mismatched.items()
        if actual_types.get(name, "").partition("(")[0]
        not in _ALLOWED_CASTS.get(dtype, ())
    ]
    if errors:
        raise SchemaError(f"{label}: {'; '.join(errors)}")
    casts = {name: df[name].cast(dtype) for name, dtype in mismatched.items()}
    return df.withColumns(casts) if casts else df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, validate its schema and select only the declared columns."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return validate_schema(df, SCHEMAS[name], name).select(*SCHEMAS[name])


def current_catalog(catalog: DataFrame) -> DataFrame:
    """Return the latest catalog entry per stock code, by ``valid_from`` and then ``entry_id``."""
    return keep_last(catalog, ["stock_code"], ["valid_from", "entry_id"])
