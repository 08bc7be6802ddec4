"""Tests for joining to several large lookup tables with a single shuffle of the input rows."""

import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests import samples
from tests.comparing import collect_sorted_rows
from tillstar.operators import parcels
from tillstar.operators.joins import null_safe_join
from tillstar.operators.parcels import lookup_unique
from tillstar.warehouse.lines import to_lines
from tillstar.warehouse.schema import FACT_SALES
from tillstar.warehouse.star import build_star


@pytest.mark.parametrize("count", [0, 900])
def test_lookup_unique_matches_chained_left_joins(either, count):
    df = either.range(count).selectExpr(
        "nullif(id * 100 - 4000, 0) AS id",
        "if(id % 3 = 0, 'hot', string(nullif(id % 7, 1))) AS code",
        "nullif(id % 4, 2) AS part",
        "CAST(id / 8 AS decimal(10,2)) AS price",
        "date_add(DATE'9999-12-01', int(id)) AS day",
    )
    labels_sql = (
        "VALUES ('hot', 0L, 'é'), ('hot', NULL, ''), (NULL, NULL, 'b'), ('5 ', 1L, 'c')"
    )
    lookups = [
        (either.sql(f"{labels_sql} t(code, part, label)"), ["code", "part"]),
        (either.range(2).selectExpr("id AS part", "-id AS rank"), ["part"]),
        (either.range(0).selectExpr("id AS part", "true AS absent"), ["part"]),
    ]
    expected_df = df
    for lookup_df, join_keys in lookups:
        expected_df = null_safe_join(expected_df, lookup_df, join_keys, "left")
    result_df = lookup_unique(df, lookups, "id")
    day_col = col("day").cast("string")
    assert result_df.dtypes == expected_df.dtypes
    assert collect_sorted_rows(
        result_df.withColumn("day", day_col)
    ) == collect_sorted_rows(expected_df.withColumn("day", day_col))


def test_large_dimension_lookups_do_not_shuffle_individual_fact_rows(strained, capsys):
    raw_df = samples.make_df(
        strained, "invoice_lines", [{"row_id": 1}, {"row_id": 9000}]
    )
    fact_df = build_star(to_lines(raw_df))[FACT_SALES]
    fact_df.explain("formatted")
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert shuffle_inputs and not [
        columns for columns in shuffle_inputs if "invoice_no" in columns
    ]
    assert collect_sorted_rows(fact_df, "sale_id", "row_id") == [(1, 1), (2, 9000)]


def test_packing_compresses_consecutive_ids_losslessly():
    ids = range(10**9, 10**9 + 20_000)
    table = pa.table({"id": ids, "_task": pa.array([0] * len(ids), pa.int32())})
    packed = pa.Table.from_batches(parcels._pack_batches(iter(table.to_batches())))
    assert packed["parcel"].nbytes < len(ids) / 4
    assert parcels._unpack(packed).equals(table)


def test_fact_is_not_shuffled_when_compressed_dimensions_fit_broadcast(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "30k")
    rows = [
        {"stockcode": str(n % 2000), "customerid": 1.0 + n % 1500} for n in range(3000)
    ]
    fact_df = build_star(samples.make_lines_df(session, rows))[FACT_SALES]
    fact_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and ") Exchange" not in plan
    assert sorted(
        collect_sorted_rows(fact_df, "sale_id", "product_key", "customer_key")
    ) == [(n + 1, n % 2000 + 1, n % 1500 + 1) for n in range(3000)]


def test_lookup_unique_preserves_timestamps_in_non_utc_session(strained):
    df = strained.range(2).selectExpr("id", "timestamp_seconds(id) AS at")
    result_df = lookup_unique(
        df, [(strained.range(2).selectExpr("id", "-id AS rank"), ["id"])], "id"
    )
    assert sorted(
        collect_sorted_rows(result_df.selectExpr("unix_seconds(at)", "rank"))
    ) == [(0, 0), (1, -1)]
