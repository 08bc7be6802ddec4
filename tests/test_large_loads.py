"""Tests for building the product dimension when the task count exceeds available parallelism."""

from unittest.mock import Mock

import pytest

from tests.comparing import collect_sorted_rows
from tillstar.operators import parcels
from tillstar.operators.skew import ROWS_PER_TASK
from tillstar.warehouse import dimensions
from tillstar.warehouse.lines import read_shop_lines
from tillstar.warehouse.schema import DIM_PRODUCT
from tillstar.warehouse.star import build_star


@pytest.mark.parametrize("fold_bytes", [1, 2**20])
def test_shortlist_contains_first_row_per_key(spark, monkeypatch, fold_bytes):
    monkeypatch.setattr(parcels, "_FOLD_BYTES", fold_bytes)
    df = spark.range(600, numPartitions=4).selectExpr(
        "id", "string(nullif(id % 3, 0)) AS code", "nullif(id div 200, 2) AS price"
    )
    sort_keys = [("price", "descending"), ("id", "ascending")]
    result = set(collect_sorted_rows(parcels.shortlist(df, ["code"], sort_keys, 600)))
    assert (
        {(200, "2", 1), (201, None, 1), (202, "1", 1)}
        <= result
        <= set(collect_sorted_rows(df))
    )
    assert len(result) == (12 if fold_bytes == 1 else 3)


def test_product_dimension_matches_with_and_without_shortlist(
    spark, awkward_tables, monkeypatch
):
    def build_product_rows(session):
        lines_df = read_shop_lines(session, awkward_tables).drop("category")
        lines_df = lines_df.selectExpr(
            "*", "if(row_id % 3 = 0, string(row_id), NULL) AS category"
        )
        return collect_sorted_rows(build_star(lines_df)[DIM_PRODUCT])

    shortlist_spy = Mock(wraps=dimensions.shortlist)
    monkeypatch.setattr(dimensions, "shortlist", shortlist_spy)
    many_tasks_session = spark.newSession()
    many_tasks_session.conf.set(ROWS_PER_TASK, "2")
    assert build_product_rows(many_tasks_session) == build_product_rows(spark)
    assert shortlist_spy.call_count == 1
