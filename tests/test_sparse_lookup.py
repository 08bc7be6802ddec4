"""Tests for lookups in which few rows match a table that is too large to broadcast."""

import pytest

from tests.comparing import collect_sorted_rows
from tillstar.operators import joins


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_sparse_avoids_shuffling_most_unmatched_rows(spark, monkeypatch, how):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    df = session.range(5000).selectExpr("id", "nullif(id, 0) AS key")
    lookup_df = session.range(0, 5000, 50).selectExpr(
        "nullif(id, 0) AS key", "-id AS label"
    )
    shuffled_row_counts = []
    original_lookup = joins.lookup

    def lookup_spy(input_df, *args):
        shuffled_row_counts.append(input_df.count())
        return original_lookup(input_df, *args)

    monkeypatch.setattr(joins, "lookup", lookup_spy)
    result_df = joins.lookup_sparse(df, lookup_df, ["key"], ["id"], how)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        joins.null_safe_join(df, lookup_df, ["key"], how)
    )
    assert 100 <= sum(shuffled_row_counts) < 500
