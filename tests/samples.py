"""Input data builders for tests. All data, including the corrupted text, is synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillstar.sources.tables import SCHEMAS
from tillstar.warehouse.lines import to_lines

NAN, INF = float("nan"), float("inf")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "decimal(10,2)": pa.decimal128(10, 2),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

_MONDAY = datetime(2011, 1, 3, 10)

_DEFAULTS = {
    "invoiceno": "1001",
    "stockcode": "100",
    "invoicedate": _MONDAY,
    "unitprice": 2.0,
    "customerid": 10100.0,
    "invoice_no": "1001",
    "stock_code": "100",
    "invoice_date": _MONDAY,
    "unit_price": Decimal("2.00"),
    "customer_id": "10100",
    "description": "MUG",
    "quantity": 1,
    "country": "France",
    "line_no": 1,
    "revision": 1,
    "ingested_at": _MONDAY,
    "received_at": _MONDAY,
    "valid_from": datetime(2009, 1, 1),
    "published_at": _MONDAY,
    "file_name": "upload.xlsx",
}


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an input table with defaults for omitted columns. The ID defaults to the row number."""
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in SCHEMAS[table_name].items()]
    )
    filled_rows = [
        {schema.names[0]: n, **_DEFAULTS, **row} for n, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(filled_rows, schema)


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Build an input table with :func:`make_arrow_table` and convert it to a DataFrame."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), _get_schema_ddl(table_name)
    )


def make_raw_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return make_df(spark, "invoice_lines", rows)


def make_lines_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return to_lines(make_raw_df(spark, rows))


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    output_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _get_schema_ddl(table_name: str) -> str:
    return ", ".join(
        f"{column} {dtype}" for column, dtype in SCHEMAS[table_name].items()
    )


def make_sample_week_rows() -> list[dict]:
    """Return 13 raw rows covering boundary cases of the cleaning rules; 10 are valid lines."""
    rows = [
        ("1001", "100A", "MUG", 100, datetime(2010, 12, 31), 2.0, 20500.0, "France"),
        ("1002", "100A", "MUG RED", 101, datetime(2011, 1, 1), 3.0, 10100.0, "Spain"),
        ("1003", "100A", "MUG BLUE", 100, datetime(2011, 1, 3), 3.0, 20500.0, "Spain"),
        ("C1004", "100A", "MUG RED", -101, datetime(2011, 1, 3), 3.0, 10100.0, "Spain"),
        ("1005", "200", None, -5, datetime(2011, 1, 3), 0.0, None, "France"),
        ("1006", "200", "BAG", 5, datetime(2011, 1, 3), 0.0, 20500.0, "France"),
        ("A1007", "B", "DEBT", 1, datetime(2011, 1, 3), -9.0, None, "France"),
        ("C1008", "200", "BAG", -1, datetime(2011, 1, 4), 0.0, 30000.0, "France"),
        ("1009", "POST", None, 1, datetime(2011, 1, 4), 18.0, None, "France"),
        ("1010", "DCGS1", "TOY", 1, datetime(2011, 1, 4), 0.125, 0.0, "France"),
        ("1011", "gift_1", "VOUCHER", -1, datetime(2011, 1, 5), 10.0, None, "France"),
        ("1012", "100a", "MUG", 2, datetime(2011, 1, 5), 4.0, None, "France"),
        ("1012", "100a", "MUG", 2, datetime(2011, 1, 5), 4.0, None, "France"),
    ]
    return [
        dict(zip(SCHEMAS["invoice_lines"], (n, *row)))
        for n, row in enumerate(rows, start=1)
    ]


# Unusual but schema-valid values, keyed by raw column name.
_EDGE_CASE_VALUES = {
    "invoiceno": [None, "", "c77", " C77", "C", "A9", "😀1", "9" * 21],
    "stockcode": [
        None,
        "",
        " 100 ",
        "10a",
        "10A",
        "10A ",
        "POST",
        "DCGS1",
        "gift_1",
        "Gift",
        "É1",
    ]
    + ["e\u03011", "1～", "1😀", "7" * 21, "10²", "100\u200b"],
    "description": [
        None,
        "",
        "  ",
        "ITEM 101",
        " item 102 ",
        "two\nlines",
        "x" * 300,
        "ÉCRU",
    ],
    "quantity": [None, 0, -3, 101, 5000, 2**31 - 1, -(2**31)],
    "invoicedate": [None, datetime(2011, 3, 13, 2, 30), datetime(2011, 11, 6, 1, 30)]
    + [
        datetime(2011, 12, 9, 23, 59, 59, 999999),
        datetime(2012, 2, 29),
        datetime(2010, 5, 31),
    ],
    "unitprice": [
        None,
        NAN,
        INF,
        -INF,
        0.0,
        -0.0,
        -1.5,
        0.00004,
        0.00005,
        0.125,
        1.015,
        2.00025,
    ]
    + [1e8, 99999999.99, 2011874645036.0],
    "customerid": [
        None,
        NAN,
        INF,
        0.0,
        -0.0,
        0.7,
        -5.0,
        12.5,
        2.0**63,
        -(2.0**63),
        1e15,
    ],
    "country": [
        None,
        "",
        "ALDERMARK",
        "Aldermark ",
        " Aldermark",
        "Côte",
        "Co\u0302te",
        "Cote",
    ]
    + ["O'Land", "y" * 101],
}

_TEXT_ACCOUNTS = [None, "", "0", "00", "UNKNOWN", "M5"]
_CATEGORIES = [None, "Bags", "Toys", "Uncategorised", ""]


def make_edge_case_rows(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows per table with ties, duplicates, hot keys, late data and edge-case values."""
    rng = random.Random(seed)
    invoice_rows = _make_invoice_rows(rng, count=260)
    row_ids = rng.sample(range(-2000, 4000), len(invoice_rows) - 2) + [
        -(2**63),
        2**63 - 1,
    ]
    for row, row_id in zip(invoice_rows, row_ids):
        row["row_id"] = row_id

    oltp_rows = [_to_feed_row(rng, row) for row in invoice_rows if rng.random() < 0.8]
    required_columns = (
        "invoice_no",
        "stock_code",
        "quantity",
        "invoice_date",
        "unit_price",
    )
    oltp_rows = [
        row
        for row in oltp_rows
        if all(row[column] is not None for column in required_columns)
    ]

    marketplace_rows = [
        _to_feed_row(rng, row)
        | {
            "event_id": event_id,
            "invoice_no": row["invoiceno"] or "",
            "line_no": rng.randint(1, 4),
            "revision": rng.randint(1, 3),
            "category": rng.choice(_CATEGORIES),
            "ship_region": rng.choice([None, "", "North", "Îles"]),
        }
        for event_id, row in enumerate(
            _make_invoice_rows(rng, count=90, first_code=120)
        )
    ]
    stock_codes = [str(code) for code in range(100, 150)] + ["POST", ""]
    catalog_rows = [
        {
            "stock_code": rng.choice(["100", *rng.sample(stock_codes, 2)]),
            "description": rng.choice(_EDGE_CASE_VALUES["description"]),
            "category": rng.choice(_CATEGORIES),
            "list_price": rng.choice(
                [None, Decimal("2.00"), Decimal("2.01"), Decimal("12.50")]
            ),
            "valid_from": datetime(2011, rng.randint(1, 12), 1),
            "published_at": datetime(2010 + i % 3, 1, 1),
        }
        for i in range(150)
    ]
    country_rows = [
        {
            "country": name,
            "iso_code": rng.choice([None, "XA"]),
            "sales_region": f"Region {n}",
        }
        for n, name in enumerate(
            ["Aldermark", "aldermark  ", None, "COTE", "Nowhere", " "]
        )
    ]
    holiday_rows = [
        {
            "holiday_date": date(rng.choice([2008, 2011]), 5, rng.randint(1, 4)),
            "country": rng.choice(["Aldermark", "aldermark", "Spain"]),
            "holiday_name": rng.choice([None, "May Day", "Bridge Day"]),
        }
        for _ in range(25)
    ]
    return {
        "invoice_lines": invoice_rows,
        "oltp_transactions": oltp_rows,
        "marketplace_lines": marketplace_rows + rng.sample(marketplace_rows, 40),
        "product_catalog": catalog_rows,
        "country_lookup": country_rows,
        "holiday_calendar": holiday_rows,
    }


def _make_invoice_rows(
    rng: random.Random, count: int, first_code: int = 100
) -> list[dict]:
    rows = []
    for i in range(count):
        header = {
            "invoiceno": str(5000 + i),
            "invoicedate": datetime(2011, 12, 1)
            - timedelta(days=rng.randrange(0, 420, 3)),
            "customerid": rng.choice(
                [7.0, float(rng.randint(8, 60)), float(rng.randint(8, 60))]
            ),
            "country": rng.choice(["Aldermark", "Aldermark", "Spain", "France"]),
        }
        bundle_codes = [100, 101, 102, 103, 104] if i % 5 == 0 else [100]
        for code in bundle_codes + rng.sample(
            range(first_code, first_code + 70), rng.randint(0, 3)
        ):
            sale = header | {
                "stockcode": f"{code}{rng.choice(['', 'B']) if code > 104 else ''}",
                "description": f"ITEM {code}",
                "quantity": rng.choice([1, 1, 1, 2, 100, 500]),
                "unitprice": rng.choice([2.0, 2.0, 10.0]),
            }
            rows += [dict(sale) for _ in range(rng.choice([1, 1, 1, 1, 2]))]
            if rng.random() < 0.2:
                delay = timedelta(
                    seconds=rng.choice([-60, 0, 90.5, 86400, 86400.001, 4e6])
                )
                reversal = {"invoiceno": f"C{i}", "quantity": -sale["quantity"]}
                rows.append(
                    sale | reversal | {"invoicedate": sale["invoicedate"] + delay}
                )
    for row in rows:
        for column, edge_values in _EDGE_CASE_VALUES.items():
            if rng.random() < 0.06:
                row[column] = rng.choice(edge_values)
    return rows


def _to_feed_row(rng: random.Random, row: dict) -> dict:
    price = row["unitprice"]
    customer_id = row["customerid"]
    is_valid_customer = customer_id is not None and 1 <= customer_id < 100
    arrival_time = (row["invoicedate"] or _MONDAY) + timedelta(
        days=rng.choice([0, 0, -2, 45, 200])
    )
    return {
        "invoice_no": row["invoiceno"],
        "stock_code": row["stockcode"],
        "description": row["description"],
        "quantity": row["quantity"],
        "invoice_date": row["invoicedate"],
        "unit_price": (
            Decimal(f"{price:.2f}") if price is not None and abs(price) < 1e8 else None
        ),
        "customer_id": (
            str(int(customer_id)) if is_valid_customer else rng.choice(_TEXT_ACCOUNTS)
        ),
        "country": row["country"],
        "ingested_at": arrival_time,
        "received_at": arrival_time,
    }
