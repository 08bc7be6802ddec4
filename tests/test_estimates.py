"""Tests comparing approximate aggregates and samples with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tests.comparing import query_duckdb, collect_sorted_rows
from tillstar.analysis import estimates, rfm
from tillstar.quality.profiling import sample_rows
from tillstar.quality.raw_issues import sample_lines_for_review


@pytest.fixture(params=["medium_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def assert_is_percentile(value, values, pct):
    values = sorted(values)
    assert value in values
    assert 100 * bisect_left(values, value) / len(values) <= pct + 0.5
    assert 100 * bisect_right(values, value) / len(values) >= pct - 0.5


def test_market_reach_is_within_tolerance_and_revenue_is_exact(spark, tables):
    exact = query_duckdb(
        tables,
        """SELECT country, period, sum(revenue), count(DISTINCT customer_id),
                  count(DISTINCT invoice_no)
           FROM (SELECT *, unnest([strftime(full_date, '%Y-%m'), year::TEXT, 'all']) AS period
                 FROM sales)
           GROUP BY ALL""",
    )
    estimated = collect_sorted_rows(estimates.approx_market_reach(spark, tables))
    for estimate, expected in zip(estimated, sorted(exact), strict=True):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05)


def test_high_cardinality_estimates_ignore_duplicates_and_row_order(spark):
    lines_df = spark.range(40_000, numPartitions=1).selectExpr(
        "string(id) AS invoice_no",
        "string(id % 5000) AS customer_id",
        "'Spain' AS country",
        "DATE'2011-01-03' AS full_date",
        "0 AS is_return",
        "0L AS revenue_cents",
    )
    baseline, shuffled = (
        collect_sorted_rows(
            estimates.reach_by_period(estimates.monthly_reach_sketches(df))
        )
        for df in (lines_df, lines_df.union(lines_df).repartition(7))
    )
    assert baseline == shuffled
    assert baseline[0][3:] == pytest.approx((5000, 40_000), rel=0.03)


def test_order_value_quantiles_are_within_rank_tolerance(spark, tables):
    exact = query_duckdb(
        tables,
        """SELECT country, year, list(value)
           FROM (SELECT country, year, invoice_no, sum(revenue) AS value FROM sales GROUP BY ALL)
           GROUP BY ALL""",
    )
    estimated = collect_sorted_rows(
        estimates.approx_order_value_quantiles(spark, tables)
    )
    for estimate, (country, year, values) in zip(estimated, sorted(exact), strict=True):
        assert estimate[:3] == (country, year, len(values))
        for pct, value in zip((50, 90, 99), estimate[3:]):
            assert_is_percentile(value, values, pct)


def test_rfm_cutpoints_are_within_rank_tolerance(spark, tables):
    rows = query_duckdb(
        tables, f"SELECT {', '.join(rfm.METRICS)} FROM rfm_metrics", ["rfm_metrics"]
    )
    values_by_metric = dict(zip(rfm.METRICS, zip(*rows)))
    cutpoints = estimates.approx_rfm_cutpoints(spark, tables).collect()
    assert len(cutpoints) == 12
    for metric, pct, customer_count, cutpoint in cutpoints:
        assert customer_count == len(rows)
        assert_is_percentile(cutpoint, map(float, values_by_metric[metric]), pct)


def assert_frequent_items_match(estimated, exact, total_rows):
    assert {
        key for key, count in exact.items() if count > 0.005 * total_rows
    } <= estimated.keys()
    for key, estimate in estimated.items():
        assert exact[key] >= 0.0025 * total_rows >= abs(estimate - exact[key])


def test_finds_all_frequent_keys(spark, tables):
    rows = query_duckdb(
        tables, "SELECT stockcode, customer_id, country FROM raw_rows", ["raw_rows"]
    )
    columns = ("stockcode", "customerid", "country")
    exact = Counter(
        pair for row in rows for pair in zip(columns, row) if pair[1] is not None
    )
    estimated = {
        row[:2]: row[2]
        for row in collect_sorted_rows(estimates.approx_frequent_keys(spark, tables))
    }
    assert_frequent_items_match(estimated, exact, len(rows))


def test_finds_value_just_above_threshold_among_many_rare_values(spark):
    key_expr = "CASE WHEN id < 1001 THEN 'early' WHEN id % 401 = 0 THEN 'rare' ELSE string(id) END"
    frequent_df = estimates.frequent_values(
        spark.range(200_000), {"key": expr(key_expr)}, share=0.005
    )
    counts = dict(collect_sorted_rows(frequent_df, "key_value", "approx_rows"))
    assert_frequent_items_match(counts, Counter(early=1001, rare=496), 200_000)


def test_review_sample_contains_ten_distinct_candidate_rows(spark, tables):
    query = "SELECT * EXCLUDE (is_adjustment) FROM unexplained_negatives"
    candidates = query_duckdb(tables, query, ["unexplained_negatives"])
    sample = set(collect_sorted_rows(sample_lines_for_review(spark, tables)))
    assert len(sample) == 10 and sample <= set(candidates)


def test_sampling_is_deterministic_per_seed_and_uniform(spark):
    df = spark.range(8, numPartitions=1).toDF("row_id")
    assert collect_sorted_rows(sample_rows(df, 4, 1)) == collect_sorted_rows(
        sample_rows(df.repartition(5), 4, 1)
    )
    samples_df = reduce(
        DataFrame.union, (sample_rows(df, 4, seed) for seed in range(60))
    )
    counts = Counter(collect_sorted_rows(samples_df))
    assert len(counts) == 8 and all(17 <= count <= 43 for count in counts.values())
