"""Tests for validating star schema surrogate keys without shuffling one row per key."""

import pytest
from pyspark.sql.functions import expr

from tests import samples
from tests.shuffles import measure_max_shuffle_rows
from tillstar.warehouse import validation
from tillstar.warehouse.schema import DIM_PRODUCT, FACT_SALES
from tillstar.warehouse.star import build_star

PRODUCT_COUNT = 3200


@pytest.fixture(scope="module")
def star(spark):
    """Build a star schema with two sales per product."""
    rows = [{"stockcode": str(n // 2)} for n in range(2 * PRODUCT_COUNT)]
    return build_star(samples.make_lines_df(spark, rows))


def test_keys_are_shuffled_in_blocks(star):
    assert (
        measure_max_shuffle_rows(validation._check_surrogate_keys_and_fact(star))
        < PRODUCT_COUNT / 4
    )


def test_violation_counts_are_exact_within_key_block(star):
    products_df = star[DIM_PRODUCT]
    corrupt_key = expr(
        "CASE product_key WHEN 9 THEN -1 WHEN 10 THEN NULL ELSE product_key END"
    )
    invalid_star = {
        **star,
        DIM_PRODUCT: products_df.filter("product_key NOT IN (63, 64)").union(
            products_df.filter("product_key IN (5, 6, 127)")
        ),
        FACT_SALES: star[FACT_SALES].withColumn("product_key", corrupt_key),
    }
    assert validation.find_violations(invalid_star) == {
        ("dim_product", "repeated", "product_key"): 3,
        ("dim_product", "repeated", "stock_code+source"): 3,
        ("fact_sales", "orphan", "product_key"): 6,
        ("fact_sales", "required", "product_key"): 2,
    }
