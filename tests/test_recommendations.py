"""Tests for selecting each customer's top unpurchased products as recommendation candidates."""

from tests.comparing import collect_sorted_rows
from tillstar.models.recommendations import GLOBAL_COMMUNITY, generate_candidates


def test_candidates_are_top_unpurchased_products_for_any_purchase_history(spark):
    purchased = {"all": range(100), "most": range(70), "few": [0, 1], "sparse": [0, 3]}
    purchased |= {"four": range(4), "three": range(3)}
    rows = [
        (customer, f"{n:03d}")
        for customer, product_ids in purchased.items()
        for n in product_ids
    ]
    purchases_df = spark.createDataFrame(rows, "customer_id string, stock_code string")
    communities_df = purchases_df.selectExpr("customer_id", "1L AS taste").distinct()
    actual = collect_sorted_rows(
        generate_candidates(purchases_df, communities_df, 2),
        "customer_id",
        "shelf",
        "stock_code",
    )
    assert sorted(actual) == sorted(
        (customer, community, f"{n:03d}")
        for customer, product_ids in purchased.items()
        for community in (1, GLOBAL_COMMUNITY)
        for n in [n for n in range(100) if n not in product_ids][:2]
    )
