"""Tests for column expressions, using Python's exact arithmetic as the reference."""

import math
import random
from datetime import date
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal, localcontext

from pyspark.sql.functions import col, lit, month, when

from tests.samples import INF, NAN
from tillstar.functions import codes, dates, money, ratios

CENT = Decimal("0.01")


def evaluate(spark, schema, rows, *expressions):
    results = spark.createDataFrame(rows, schema).select(*expressions).collect()
    return [tuple(row) if len(row) > 1 else row[0] for row in results]


def test_revenue_and_price_match_decimal_arithmetic(spark):
    rng = random.Random(1)
    midpoints = [float(f"{rng.randint(-(10**7), 10**7)}5e-5") for _ in range(2000)]
    prices = [
        *midpoints,
        *(math.nextafter(price, 0) for price in midpoints),
        *(rng.randint(-9999, 9999) / 1000 for _ in range(2000)),
        *(rng.uniform(-9e7, 9e7) for _ in range(2000)),
    ]
    rows = [
        (rng.choice([1, -1, 3, 50, 1234, 2**31 - 1, -(2**31)]), price)
        for price in prices
    ]
    rows += [(200, 50000000.0), (200, 49999999.9999), (-200, 50000000.0), (0, 5.0)]
    quantity = col("quantity")
    price = col("price")
    revenue = when(
        money.is_storable(quantity, price), money.line_revenue_cents(quantity, price)
    )

    def compute_expected(units, unit_price):
        rounded_price = Decimal(repr(unit_price)).quantize(
            Decimal("0.0001"), ROUND_HALF_UP
        )
        total = (units * rounded_price).quantize(CENT, ROUND_HALF_EVEN)
        return total if abs(total) < 10**10 else None, rounded_price.quantize(
            CENT, ROUND_HALF_UP
        )

    expressions = money.from_cents(revenue, 12), money.to_stored_price(price)
    results = evaluate(spark, "quantity int, price double", rows, *expressions)
    assert results == [compute_expected(*row) for row in rows]


def test_non_finite_and_out_of_range_prices_are_not_storable(spark):
    rows = [(price,) for price in (NAN, INF, -INF, 1e8, -1e8)]
    assert not any(
        evaluate(spark, "p double", rows, money.is_storable(lit(0), col("p")))
    )


def test_price_just_below_limit_does_not_overflow(spark):
    stored = evaluate(
        spark, "p double", [(99999999.999,)], money.to_stored_price(col("p"))
    )
    assert stored == [Decimal("99999999.99")]


def test_ratios_are_rounded_only_once(spark):
    rng = random.Random(2)
    rows = [
        (rng.randint(-(10**6), 10**6), rng.choice([-8, 3, 8, 200, 999983]))
        for _ in range(999)
    ]
    rows += [(5 * 10**15 - 1, 10**18), (5 * 10**15, 10**18), (-1, 200)]
    with localcontext(prec=60):
        expected = [(Decimal(a) / b).quantize(CENT, ROUND_HALF_UP) for a, b in rows]
    ratio = ratios.rounded_ratio(col("a"), col("b"))
    assert evaluate(spark, "a long, b long", [*rows, (1, 0)], ratio) == [
        *expected,
        None,
    ]


def test_percent_threshold_comparison_is_exact(spark):
    rows = [
        (8 * 10**17, 10**18),
        (8 * 10**17 + 1, 10**18),
        (0, 0),
        (-7, -10),
        (-9, -10),
    ]
    is_within = ratios.is_at_most_percent(col("a"), col("b"), 80)
    assert evaluate(spark, "a long, b long", rows, is_within) == [
        True,
        False,
        False,
        True,
        False,
    ]


def test_numeric_customer_ids_are_converted_to_strings(spark):
    cases = {17850.0: "17850", 12.9: "12", -5.5: "-5", -(2.0**63): str(-(2**63))}
    cases |= dict.fromkeys([None, NAN, INF, 0.0, 0.9, 2.0**63], "UNKNOWN")
    customer_id = codes.customer_id_from_number(col("a"))
    assert evaluate(spark, "a double", [(a,) for a in cases], customer_id) == list(
        cases.values()
    )


def test_codes_with_non_digit_prefix_are_internal_except_product_prefixes(spark):
    cases = dict.fromkeys(["POST", "dcgs1", "Gift", " 1", "\n1", "٣"], True)
    cases |= dict.fromkeys(["100A", "DCGS1", "gift_1", "", None], False)
    is_internal = codes.is_internal_code(col("c"))
    assert evaluate(spark, "c string", [(c,) for c in cases], is_internal) == list(
        cases.values()
    )


def test_calendar_expressions(strained):
    day = col("day")
    expressions = (
        dates.date_key(day),
        dates.day_name(dates.day_of_week(day)),
        dates.month_name(month(day)),
        dates.month_start(dates.month_index(day) + 1),
    )
    assert evaluate(strained, "day date", [(date(2010, 12, 26),)], *expressions) == [
        (20101226, "Sunday", "December", date(2011, 1, 1))
    ]
