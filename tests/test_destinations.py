"""Tests for aggregating the star schema by source and destination."""

from decimal import Decimal

from tests.comparing import collect_sorted_rows
from tests.shuffles import measure_max_shuffle_rows
from tillstar.plans.incremental_load import destinations_by_source
from tillstar.warehouse.schema import DIM_GEOGRAPHY, DIM_PRODUCT, FACT_SALES


def make_star_schema(spark):
    """Build a star schema of 6,400 products, each sold twice. One key block spans both sources."""
    revenue_expr = "CAST(1.5 AS decimal(12,2)) AS total_revenue"
    return {
        DIM_GEOGRAPHY: spark.sql(
            "VALUES (1, 'France', 'North') t(geography_key, country, region)"
        ),
        DIM_PRODUCT: spark.range(6400).selectExpr(
            "int(id) AS product_key", "if(id < 100, 'uci', 'marketplace') AS source"
        ),
        FACT_SALES: spark.range(12800).selectExpr(
            "id AS row_id",
            "int(id div 2) AS product_key",
            "1 AS geography_key",
            revenue_expr,
        ),
    }


def test_lines_are_attributed_to_product_source(either):
    assert collect_sorted_rows(destinations_by_source(make_star_schema(either))) == [
        ("marketplace", "France", "North", 12600, 6300, Decimal("18900.00")),
        ("uci", "France", "North", 200, 100, Decimal("300.00")),
    ]


def test_distinct_count_avoids_shuffling_one_row_per_product(spark):
    assert (
        measure_max_shuffle_rows(destinations_by_source(make_star_schema(spark))) < 640
    )
