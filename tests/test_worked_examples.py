"""Query tests on small inputs with hand-calculated results, covering ties, boundaries and nulls."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests import samples
from tests.comparing import assert_same_rows, collect_sorted_rows
from tillstar.registry import named_queries
from tillstar.storage.store import Store
from tillstar.warehouse.schema import REJECTED_ROWS


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, **tables):
        return collect_sorted_rows(
            named_queries()[name](spark, samples.write_tables(tmp_path, **tables))
        )

    return run_query


def sale(amount, day="2011-01-03", **overrides):
    return {
        "unitprice": amount,
        "invoicedate": day and datetime.fromisoformat(day),
        **overrides,
    }


def test_long_tail_excludes_product_at_exactly_80_percent(run):
    lines = [
        sale(80, stockcode="1"),
        sale(10, "2011-12-09", stockcode="2", customerid=None),
        sale(4, "2011-12-01", stockcode="3", customerid=1),
        sale(6, "2011-12-07", stockcode="3", customerid=2),
        sale(500, stockcode="POST"),
    ]
    assert run("long_tail_products", invoice_lines=lines) == [
        ("2", 10, 2, 0, 0),
        ("3", 10, 2, 2, 2),
    ]


def test_international_traction_compares_consecutive_52_week_periods(run):
    lines = [
        sale(999, "2009-12-11"),
        sale(10, "2009-12-12"),
        sale(10, "2010-12-10"),
        sale(10.01, "2010-12-11", customerid=1),
        sale(10, "2011-12-09", customerid=2),
        sale(9.99, "2011-06-01", customerid=None),
        sale(999, "2011-12-10"),
        sale(30, country="Peru", customerid=None),
        sale(999, country="Aldermark"),
    ]
    assert run("international_traction", invoice_lines=lines) == [
        ("France", 30, 50.0, 2, Decimal("10.01")),
        ("Peru", 30, None, 0, None),
    ]


def test_unique_key_check_ignores_only_case_accents_and_trailing_spaces(run):
    codes = [
        "10A",
        "10a ",
        " 10A",
        "10Ａ",
        "20か",
        "20カ",
        "30a",
        "30ª",
        "40ﬁ",
        "40fi",
        "5²",
        "52",
        None,
    ]
    lines = [{"stockcode": code} for code in [*codes, "6Ｂ", "6ｂ"]]
    lines += [
        {"stockcode": "7", "country": name} for name in ("Côte", "Co\u0302te", "COTE")
    ]
    assert run("check_unique_keys", invoice_lines=lines) == [
        ("dim_geography", "COTE", "COTE", 3),
        ("dim_geography", "Co\u0302te", "COTE", 3),
        ("dim_geography", "Côte", "COTE", 3),
        ("dim_product", "10A", "10A", 2),
        ("dim_product", "10a ", "10A", 2),
        ("dim_product", "6Ｂ", "6Ｂ", 2),
        ("dim_product", "6ｂ", "6Ｂ", 2),
    ]


def test_country_lookup_does_not_match_fullwidth_characters(run):
    lookup = [
        {"country": "france ", "iso_code": "XX"},
        {"country": "FRÁNCE", "iso_code": "FR"},
    ]
    lines = [{"country": "France"}, {"country": "Ｆrance"}]
    assert run("enrich_dim_geography", invoice_lines=lines, country_lookup=lookup) == [
        (1, "France", None, "FR", True),
        (2, "Ｆrance", None, None, False),
    ]


def test_rfm_segment_migration_breaks_ties_by_customer_id(run):
    lines = [
        sale(10, "2011-06-09", customerid=customer_id) for customer_id in range(1, 6)
    ]
    lines += [
        sale(7, "2011-06-10", customerid=5, invoiceno="2"),
        sale(1, "2011-12-09", customerid=6),
        sale(999, "2011-12-10", customerid=4),
        sale(999, customerid=None),
    ]
    # In June, customers 1 to 5 score 5 down to 1 on all three metrics. In December the top quintile
    # has two customers. Customer 5 scores (5, 5, 5), customer 6 scores (5, 1, 1), and customers
    # 1 to 4 score (4, 5, 5) down to (1, 2, 2).
    assert run("rfm_segment_migration", invoice_lines=lines) == [
        ("Champions", "Champions", 1, 0),
        ("Champions", "Loyal", 1, 0),
        ("Lost", "Champions", 1, 7),
        ("Lost", "Lost", 1, 0),
        ("Loyal", "At Risk", 1, 0),
        ("None", "New Customer", 1, 1),
    ]


def test_revenue_growth_spans_year_boundary_and_is_null_after_gap_or_zero(run):
    lines = [
        sale(10, "2010-12-31"),
        sale(10, "2011-01-01"),
        sale(5, "2011-03-01", quantity=0),
        sale(5, "2011-04-01"),
        sale(25, "2011-12-01"),
        sale(999, None),
    ]
    assert run("revenue_growth", invoice_lines=lines) == [
        (2010, 12, 10, None, None),
        (2011, 1, 10, 0.0, None),
        (2011, 3, 0, None, None),
        (2011, 4, 5, None, None),
        (2011, 12, 25, None, 150.0),
    ]


def test_reconciliation_classifies_each_mismatch_type(run):
    def make_rows(*rows):
        return [
            {
                "invoiceno": n,
                "invoice_no": n,
                "quantity": q,
                "invoicedate": ts,
                "invoice_date": ts,
            }
            for n, q, ts in rows
        ]

    cutoff = datetime(2011, 8, 1)
    before_cutoff = datetime(2011, 7, 31, 23, 59)
    sheet_rows = make_rows(
        ("1", 2, cutoff), ("2", 2, cutoff), ("3", None, cutoff), ("4", 1, cutoff)
    )
    sheet_rows += make_rows(("5", 1, before_cutoff), (None, 1, cutoff))
    oltp_rows = make_rows(
        ("1", 2, cutoff),
        ("2", 1, cutoff),
        ("2", 1, cutoff),
        ("3", 4, cutoff),
        ("5", 1, cutoff),
    )
    assert run(
        "reconcile_invoices", invoice_lines=sheet_rows, oltp_transactions=oltp_rows
    ) == [
        ("2", "100", 1, 2, 2, 2, "rows_differ"),
        ("3", "100", 1, 1, 0, 4, "units_differ"),
        ("4", "100", 1, 0, 1, 0, "only_sheet"),
        ("5", "100", 0, 1, 0, 1, "only_oltp"),
    ]


def test_product_category_prefers_catalog_over_marketplace(run):
    lines = [{"stockcode": "1", "description": name} for name in ("FIRST", "SECOND")]
    lines += [{"stockcode": "2", "description": None}, {"stockcode": "3"}]
    catalog = [
        {"stock_code": "1", "category": "Corrected", "list_price": 1},
        {"stock_code": "1", "category": "Mugs", "list_price": 2},
        {"stock_code": "1", "category": "Older", "valid_from": datetime(2008, 12, 31)},
        {"stock_code": "2", "category": None, "list_price": 3},
    ]
    feed = [
        {"stock_code": "2", "category": "Bags", "revision": 9},
        {"stock_code": "2", "category": "Toys"},
        {"stock_code": "2", "category": None},
        {"stock_code": "1", "category": "Toys"},
    ]
    tables = {
        "invoice_lines": lines,
        "product_catalog": catalog,
        "marketplace_lines": feed,
    }
    assert run("enrich_dim_product", **tables) == [
        ("1", "FIRST", "Mugs", "catalog", 2),
        ("2", "No description", "Toys", "marketplace", 3),
        ("3", "MUG", None, None, None),
    ]


def test_holidays_are_counted_only_within_invoice_date_range(run):
    holiday_entries = [
        (2, "Aldermark", "Eve"),
        (3, "Aldermark", "Z"),
        (3, "Aldermark", "B"),
        (3, "Peru", "A"),
    ]
    holiday_entries += [
        (3, "Aldermark", None),
        (4, "Peru", "P"),
        (4, "Peru", "P"),
        (5, "Aldermark", None),
    ]
    holidays = [
        {"holiday_date": date(2011, 1, day), "country": country, "holiday_name": name}
        for day, country, name in holiday_entries
    ]
    lines = [sale(1, "2011-01-03"), sale(1, "2011-01-05")]
    assert run("enrich_dim_date", invoice_lines=lines, holiday_calendar=holidays) == [
        (20110103, date(2011, 1, 3), 1, "B", 2),
        (20110104, date(2011, 1, 4), 0, None, 1),
        (20110105, date(2011, 1, 5), 1, None, 1),
    ]


def test_category_revenue_share_is_computed_per_source_and_month(run):
    catalog = [
        {"category": "Bags"},
        {"category": "Mugs"},
        {"stock_code": "2", "category": None},
    ]
    lines = [
        sale(6),
        sale(1, stockcode="2"),
        sale(1, "2011-01-31T23:59", stockcode="3"),
    ]
    lines.append(sale(5, "2011-02-01", quantity=0))
    feed = [{"revision": 2, "quantity": 3}, {"revision": 1, "quantity": 9}]
    tables = {
        "invoice_lines": lines,
        "product_catalog": catalog,
        "marketplace_lines": feed,
    }
    expected = [
        ("marketplace", 2011, 1, "Mugs", 3, 6, 100.0),
        ("uci", 2011, 1, "Mugs", 1, 6, 75.0),
        ("uci", 2011, 1, "Uncategorised", 2, 2, 25.0),
        ("uci", 2011, 2, "Mugs", 0, 0, None),
    ]
    assert_same_rows(run("category_revenue_by_source", **tables), expected)


def test_consolidation_prefers_oltp_for_invoices_with_a_valid_oltp_line(
    spark, tmp_path, target
):
    sheet_rows = [
        {"invoiceno": "1"},
        {"invoiceno": "2", "quantity": 300},
        {"invoiceno": "1", "unitprice": 0},
    ]
    oltp_rows = [
        {"invoice_no": "1", "quantity": 5},
        {"invoice_no": "2", "country": None},
    ]
    data_dir = samples.write_tables(
        tmp_path, invoice_lines=sheet_rows, oltp_transactions=oltp_rows
    )
    for _ in range(2):
        result = named_queries()["consolidate_shop_sources"](spark, data_dir, target)
        assert collect_sorted_rows(
            result, "origin", "origin_id", "segment", "quantity"
        ) == [
            ("oltp", 1, "B2B", 5),
            ("sheet", 2, "B2B", 300),
        ]
    rejected = Store(spark, target).read(REJECTED_ROWS, extras=True)
    assert collect_sorted_rows(
        rejected, "origin", "origin_id", "disposition", "reason"
    ) == [
        ("oltp", 2, "quarantine", "missing_country"),
        ("sheet", 1, "superseded", "invoice_in_oltp"),
        ("sheet", 3, "removed", "invalid_price"),
    ]
