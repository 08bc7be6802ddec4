"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tillstar.analysis.kpis import kpi_monthly_trend
from tillstar.operators.joins import lookup
from tillstar.operators.ordering import running_sum, with_running_aggregates
from tillstar.warehouse.cleaning import clean_invoice_lines
from tillstar.warehouse.star import build_fact_sales


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def get_max_partition_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_cleaning_runs_in_single_stage(spark, small_tables, plan_of):
    plan = plan_of(clean_invoice_lines(spark, small_tables))
    assert set(parse_plan_operators(plan)) == {
        "Scan",
        "ColumnarToRow",
        "Filter",
        "Project",
    }


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_tables, plan_of):
    plan = plan_of(kpi_monthly_trend(spark, small_tables))
    [pushed_filters], [read_schema] = re.findall("PushedFilters: .*", plan), re.findall(
        "ReadSchema: .*", plan
    )
    assert (
        "IsNotNull(country)" in pushed_filters
        and "LessThan(unitprice" in pushed_filters
    )
    assert not re.search("description|customerid|row_id", read_schema)


def test_fact_is_not_shuffled_or_sorted_when_dimensions_are_small(
    spark, small_tables, plan_of
):
    operators = parse_plan_operators(plan_of(build_fact_sales(spark, small_tables)))
    assert operators.count("BroadcastHashJoin") == 4 and not {"Exchange", "Sort"} & set(
        operators
    )


def test_key_tables_above_threshold_are_not_broadcast(strained, small_tables, plan_of):
    assert "BroadcastExchange" not in parse_plan_operators(
        plan_of(build_fact_sales(strained, small_tables))
    )


@pytest.fixture
def one_hot_key(spark):
    """Build a DataFrame with half its rows on one key (16 shuffle partitions, no broadcasts)."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session.range(1_000_000).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 9973) AS key"
    )


def test_lookup_distributes_hot_key_across_partitions(one_hot_key):
    lookup_df = one_hot_key.sparkSession.range(9973).selectExpr(
        "id AS key", "-id AS label"
    )
    assert (
        get_max_partition_share(
            lookup(one_hot_key, lookup_df, ["key"], ["id"], "inner")
        )
        < 0.25
    )


def test_running_sum_distributes_hot_key_across_partitions(one_hot_key):
    result_df = with_running_aggregates(
        one_hot_key, ["key"], ["id"], n=running_sum(lit(1))
    )
    assert get_max_partition_share(result_df.filter("n > 0")) < 0.25
