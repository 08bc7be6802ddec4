"""Tests for resuming chunked loads and checking their completeness."""

from unittest.mock import Mock

from pyspark.sql.functions import expr

from tests import samples
from tests.comparing import collect_sorted_rows
from tillstar.plans.resumable_load import monthly_completeness
from tillstar.storage.store import Store
from tillstar.warehouse import loader
from tillstar.warehouse.schema import DIM_PRODUCT, FACT_SALES
from tillstar.warehouse.star import build_star, read_star


def test_dimensions_are_built_once_for_all_chunks(either, target, monkeypatch):
    build_dimensions_spy = Mock(wraps=loader.build_dimensions)
    monkeypatch.setattr(loader, "build_dimensions", build_dimensions_spy)
    raw_df = samples.make_raw_df(either, [{"stockcode": str(n % 4)} for n in range(6)])
    assert not loader.load_in_chunks(
        Store(either, target), raw_df, chunks=2, stop_after=1
    )
    assert loader.load_in_chunks(Store(either, target), raw_df, chunks=2)
    assert build_dimensions_spy.call_count == 1
    fact_df = read_star(either, target)[FACT_SALES]
    assert collect_sorted_rows(fact_df, "sale_id", "product_key") == [
        (n + 1, n % 4 + 1) for n in range(6)
    ]


def test_missing_null_and_out_of_range_keys_count_as_orphans(spark):
    star = build_star(
        samples.make_lines_df(spark, [{"stockcode": str(n // 2)} for n in range(200)])
    )
    corrupted_key = expr(
        "decode(product_key, 1, NULL, 2, -70, 3, 2147483647, product_key)"
    )
    corrupted_star = {
        **star,
        DIM_PRODUCT: star[DIM_PRODUCT].filter("product_key NOT IN (63, 64)"),
        FACT_SALES: star[FACT_SALES].withColumn("product_key", corrupted_key),
    }
    assert collect_sorted_rows(
        monthly_completeness(corrupted_star), "fact_rows", "orphan_rows"
    ) == [(200, 10)]
