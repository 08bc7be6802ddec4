"""Tests for cleaning, star schema modelling and validation against hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr, lit

from tests import samples
from tests.comparing import collect_sorted_rows
from tillstar.errors import IntegrityError, SchemaError
from tillstar.plans.resumable_load import monthly_completeness
from tillstar.quality import integrity
from tillstar.storage.workspace import materialize
from tillstar.warehouse import cleaning
from tillstar.warehouse.lines import rejected_rows
from tillstar.warehouse.schema import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_GEOGRAPHY,
    DIM_PRODUCT,
    FACT_SALES,
)
from tillstar.warehouse.star import build_star
from tillstar.warehouse.validation import find_violations, validate


@pytest.fixture(scope="module")
def star(spark):
    tables = build_star(samples.make_lines_df(spark, samples.make_sample_week_rows()))
    return {table: materialize(df) for table, df in tables.items()}


def test_clean_lowercases_column_names_and_validates_schema(spark):
    raw_df = samples.make_raw_df(spark, [{}])
    assert (
        cleaning.clean(raw_df.toDF(*map(str.upper, raw_df.columns)))
        .first()
        .total_revenue
        == 2
    )
    with pytest.raises(
        SchemaError, match="quantity should be int but is string; country"
    ):
        cleaning.clean(raw_df.drop("country").withColumn("quantity", lit("1")))


def test_each_rejected_row_has_a_reason(spark):
    cases = [
        (
            {"quantity": -5, "unitprice": 0.0, "country": None},
            "removed",
            "stock_adjustment",
        ),
        ({"invoiceno": None, "unitprice": -1.0}, "removed", "invalid_price"),
        ({"unitprice": samples.NAN}, "quarantine", "missing_unitprice"),
        ({"quantity": None}, "quarantine", "missing_quantity"),
        ({"invoiceno": "C1", "unitprice": -1e8}, "quarantine", "price_out_of_range"),
        (
            {"quantity": 2 * 10**9, "unitprice": 5.0},
            "quarantine",
            "revenue_out_of_range",
        ),
    ]
    rejected_df = rejected_rows(
        samples.make_raw_df(spark, [row for row, *_ in cases] + [{}])
    )
    expected = [
        (row_id, *outcome) for row_id, (_, *outcome) in enumerate(cases, start=1)
    ]
    assert (
        collect_sorted_rows(rejected_df, "row_id", "disposition", "reason") == expected
    )


def test_dim_product_uses_highest_priced_then_earliest_line(star):
    columns = (
        "product_key",
        "stock_code",
        "description",
        "unit_price_ref",
        "is_internal",
    )
    assert collect_sorted_rows(star[DIM_PRODUCT], *columns) == [
        (1, "POST", "No description", 18, 1),
        (2, "gift_1", "VOUCHER", 10, 0),
        (3, "100a", "MUG", 4, 0),
        (4, "100A", "MUG RED", 3, 0),
        (5, "DCGS1", "TOY", Decimal("0.13"), 0),
        (6, "200", "BAG", 0, 0),
    ]


def test_dim_customer_uses_first_country_and_date_per_customer(star):
    assert collect_sorted_rows(star[DIM_CUSTOMER]) == [
        (1, "20500", "B2C", "France", date(2010, 12, 31)),
        (2, "10100", "B2B", "Spain", date(2011, 1, 1)),
        (3, "30000", "B2C", "France", date(2011, 1, 4)),
        (4, "UNKNOWN", "unknown", None, None),
    ]


def test_dim_date_includes_days_without_sales_and_uses_iso_weeks(star):
    days = collect_sorted_rows(
        star[DIM_DATE], "date_key", "year", "week", "day_name", "is_weekend"
    )
    assert len(days) == 6
    assert days[1:3] == [
        (20110101, 2011, 52, "Saturday", 1),
        (20110102, 2011, 52, "Sunday", 1),
    ]


def test_fact_keeps_duplicates_and_has_single_load_timestamp(star):
    fact_df = star[FACT_SALES]
    assert collect_sorted_rows(fact_df, "sale_id", "row_id") == list(
        enumerate([1, 2, 3, 4, *range(8, 14)], 1)
    )
    assert fact_df.filter("is_return = 0").agg(F.sum("total_revenue")).first()[
        0
    ] == Decimal("827.12")
    assert fact_df.agg(count_distinct("loaded_at")).first()[0] == 1


def test_validation_detects_every_violation_type(star):
    assert find_violations(star) == {}
    fact_df = star[FACT_SALES].withColumns(
        {
            "customer_key": expr("if(sale_id = 1, NULL, customer_key)"),
            "product_key": expr("if(sale_id IN (2, 3), 99, product_key)"),
            "invoice_no": expr("if(sale_id = 4, repeat('9', 21), invoice_no)"),
            "sale_id": expr("if(sale_id = 5, 6, sale_id)"),
            "row_id": expr("if(row_id = 13, 12, row_id)"),
        }
    )
    duplicate_natural_key_df = (
        star[DIM_GEOGRAPHY].limit(1).withColumn("geography_key", lit(9))
    )
    duplicate_surrogate_key_df = (
        star[DIM_CUSTOMER].limit(1).withColumn("customer_id", lit("other"))
    )
    corrupted_star = {
        **star,
        FACT_SALES: fact_df,
        DIM_GEOGRAPHY: star[DIM_GEOGRAPHY].union(duplicate_natural_key_df),
        DIM_CUSTOMER: star[DIM_CUSTOMER].union(duplicate_surrogate_key_df),
    }
    assert find_violations(corrupted_star) == {
        ("fact_sales", "required", "customer_key"): 1,
        ("fact_sales", "orphan", "product_key"): 2,
        ("fact_sales", "too_long", "invoice_no"): 1,
        ("fact_sales", "repeated", "sale_id"): 1,
        ("fact_sales", "repeated", "source+row_id"): 1,
        ("dim_geography", "repeated", "country+ship_region"): 1,
        ("dim_customer", "repeated", "customer_key"): 1,
    }
    with pytest.raises(IntegrityError, match="product_key breaks 'orphan' in 2 rows"):
        validate(corrupted_star)


def test_monthly_completeness_counts_duplicate_and_orphan_rows(star):
    corrupted_star = {
        **star,
        FACT_SALES: star[FACT_SALES].union(star[FACT_SALES].filter("row_id = 1")),
        DIM_GEOGRAPHY: star[DIM_GEOGRAPHY].filter("country != 'Spain'"),
        DIM_CUSTOMER: star[DIM_CUSTOMER].filter("customer_id IN ('20500', 'UNKNOWN')"),
    }
    completeness_df = monthly_completeness(corrupted_star).drop("net_revenue")
    assert collect_sorted_rows(completeness_df) == [
        (2010, 12, 2, 1, 0),
        (2011, 1, 9, 9, 4),
    ]


def test_length_violation_only_logs_warning(star, caplog):
    validate(
        {
            **star,
            DIM_PRODUCT: star[DIM_PRODUCT].withColumn("description", lit("x" * 256)),
        }
    )
    assert "dim_product.description: 6 values exceed 255 characters" in caplog.text


def test_detects_batch_keys_missing_from_dimensions(spark, star):
    batch_df = samples.make_raw_df(
        spark, [{"stockcode": "100A"}, {"stockcode": "9", "country": "Peru"}]
    )
    missing_df = integrity.missing_members(
        integrity.key_usage(batch_df), integrity.members_of_star(star)
    )
    assert collect_sorted_rows(missing_df, "dimension", "value") == [
        ("geography", "Peru"),
        ("product", "9"),
    ]
