"""Tests for business rule edge cases, with hand-calculated expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from tests import samples
from tests.comparing import assert_same_rows, connect_duckdb, collect_sorted_rows
from tillstar.analysis import (
    kpis,
    measures,
    pareto,
    retention,
    returns,
    rfm,
    seasonality,
)
from tillstar.crosscheck import build_reference_sql
from tillstar.quality import integrity, raw_issues
from tillstar.storage.store import Store
from tillstar.warehouse.lines import read_shop_lines

TODAY = datetime(2011, 12, 9)


def test_pareto_ties_share_cumulative_percentage(spark):
    rows = [
        {"stockcode": str(n), "unitprice": price}
        for n, price in enumerate([50, 20, 20, 10])
    ]
    lines_df = samples.make_lines_df(
        spark, [*rows, {"stockcode": "POST", "unitprice": 900}]
    )
    products_df = pareto.product_revenue(measures.product_totals(lines_df))
    assert [row.cumulative_pct for row in pareto.curve(products_df).collect()] == [
        50,
        90,
        90,
        100,
    ]
    assert [
        row.cumulative_pct for row in pareto.top_products(products_df, 2).collect()
    ] == [50, 90]
    assert pareto.summary(products_df).first().core_products == 1
    assert collect_sorted_rows(
        pareto.summary(products_df, core_percent=90, top_count=2)
    ) == [(4, 3, 75, 100, 70)]


def test_churn_risk_requires_60_inactive_days_and_spend_over_1000(spark):
    customers = [(1, 60, 1000.01), (2, 59, 5000.0), (3, 90, 1000.0), (None, 90, 5000.0)]
    rows = [
        {
            "customerid": customer_id,
            "invoicedate": TODAY - timedelta(days_inactive),
            "unitprice": spend,
        }
        for customer_id, days_inactive, spend in customers
    ]
    at_risk_df = retention.most_at_risk(
        samples.make_lines_df(spark, rows), TODAY.date()
    )
    assert collect_sorted_rows(at_risk_df, "customer_id") == [("1",)]


def test_churn_history_matches_reference_for_threshold_under_a_month(
    spark, awkward_tables
):
    history_df = retention.risk_history(
        read_shop_lines(spark, awkward_tables), retention.ChurnRule(7)
    )
    with connect_duckdb(awkward_tables) as connection:
        expected = connection.sql(
            build_reference_sql("churn_history").replace(">= 60", ">= 7")
        ).fetchall()
    assert_same_rows(collect_sorted_rows(history_df), expected)


def test_only_standard_segment_labels_best_customer_as_champion(spark):
    rows = [
        {
            "customerid": rank,
            "invoiceno": f"{rank}{n}",
            "invoicedate": TODAY - timedelta(rank),
        }
        for rank in range(1, 6)
        for n in range(6 - rank)
    ]
    scores_df = rfm.scores(
        rfm.metrics(samples.make_lines_df(spark, rows), TODAY.date())
    )
    labels = collect_sorted_rows(
        scores_df, "customer_id", "customer_segment", "standard_segment"
    )
    assert (labels[0], labels[-1]) == (
        ("1", "Lost", "Champions"),
        ("5", "Champions", "Lost"),
    )


def test_segment_mean_of_means_differs_from_weighted_mean(spark):
    scores_df = spark.sql(
        "SELECT *, 1 AS f_score, 1 AS m_score, 0 AS recency_days, 1 AS frequency"
        " FROM VALUES (1, 100.00), (2, 20.00), (2, 20.00), (2, 20.00) t(r_score, monetary)"
    )
    assert collect_sorted_rows(rfm.summary(scores_df)) == [("Lost", 4, 60, 40)]
    assert collect_sorted_rows(rfm.summary(scores_df, standard=True)) == [
        ("Champions", 4, 60, 40)
    ]


def test_return_rates_by_lines_and_by_units_differ(spark):
    lines_df = samples.make_lines_df(spark, samples.make_sample_week_rows())
    line_rates_df = kpis.return_rate(lines_df).filter("stock_code = '100A'")
    unit_rates_df = returns.most_returned(measures.product_totals(lines_df))
    assert collect_sorted_rows(line_rates_df, "return_rate_pct") == [(25,)]
    assert collect_sorted_rows(unit_rates_df, "stock_code", "return_rate_pct") == [
        ("100A", Decimal("33.55"))
    ]


def test_weekends_are_excluded_unless_requested(spark):
    saturday_df = samples.make_lines_df(spark, [{"invoicedate": datetime(2011, 1, 1)}])
    assert seasonality.by_weekday(saturday_df).isEmpty()
    assert collect_sorted_rows(
        seasonality.by_weekday(saturday_df, True), "day_name"
    ) == [("Saturday",)]


def test_large_reversal_pair_is_persisted_and_can_be_excluded(spark, tmp_path, target):
    reversal = {"invoiceno": "C1", "quantity": -500}
    rows = [
        {"quantity": 500},
        {"quantity": 500},
        reversal,
        {},
        reversal | {"quantity": -1},
    ]
    tables_dir = samples.write_tables(tmp_path, invoice_lines=rows)
    adjusted_df = returns.revenue_without_reversals(spark, tables_dir, target)
    assert collect_sorted_rows(adjusted_df, "gross_revenue", "adjusted_revenue") == [
        (2002, 1002)
    ]
    excluded_df = Store(spark, target).read_named("excluded_lines")
    assert collect_sorted_rows(excluded_df, "sale_row_id", "row_id") == [(1, 1), (1, 3)]

    lines_df = read_shop_lines(spark, tables_dir)
    remaining_df = returns.without_pairs(lines_df, returns.large_reversals(lines_df))
    assert collect_sorted_rows(remaining_df, "row_id") == [(2,), (4,), (5,)]


def test_winback_list_is_written_to_target(spark, tmp_path, target):
    rows = [{"stockcode": "POST", "unitprice": 2000}, {"stockcode": "7"}]
    retention.winback_list(
        spark, samples.write_tables(tmp_path, invoice_lines=rows), target
    )
    days_inactive = (TODAY.date() - date(2011, 1, 3)).days
    winback_df = Store(spark, target).read_named("winback_list")
    assert collect_sorted_rows(winback_df) == [
        ("10100", 1, "B2C", 2002, days_inactive, "7")
    ]


def test_quality_checks_persist_detail_tables(spark, tmp_path, target):
    rows = [
        {"quantity": -1, "unitprice": 0.0},
        {"country": None, "stockcode": "9" * 21},
        {},
    ]
    tables_dir = samples.write_tables(tmp_path, invoice_lines=rows)
    raw_issues.assess_raw_quality(spark, tables_dir, target)
    integrity.check_column_constraints(spark, tables_dir, target)
    read_table = Store(spark, target).read_named
    assert collect_sorted_rows(
        read_table("columns").filter("null_count > 0"), "column_name"
    ) == [("country",)]
    assert collect_sorted_rows(read_table("nonpositive_prices")) == [(0.0, 1)]
    assert collect_sorted_rows(
        read_table("unexplained_negatives"), "row_id", "is_adjustment"
    ) == [(1, True)]
    violations = ["required:country", "too_long:stockcode"]
    assert collect_sorted_rows(read_table("breaches"), "row_id", "broken_rules") == [
        (2, violations)
    ]
