"""Exact monetary arithmetic.

Amounts are represented as ``bigint`` cents and converted to decimals only for storage or display.
This keeps sums exact up to 9e16 currency units at a third of the cost of decimal arithmetic.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    least,
    lit,
    rint,
    signum,
    when,
)

# Exclusive magnitude limits of the warehouse's decimal(10,2) price and decimal(12,2) revenue
# columns.
PRICE_LIMIT = 1e8
REVENUE_LIMIT = 1e10

MAX_STORED_PRICE = "99999999.99"


def to_ten_thousandths(price: Column) -> Column:
    """Convert a floating-point price to ten-thousandths, rounding half-up.

    The unscaled price is compared with the rounding midpoint, because scaling first could make a
    price such as 2.00025 round the wrong way. Returns an integer-valued double.
    """
    abs_price = F.abs(price)
    floored = floor(abs_price * 1e4)
    return signum(price) * (floored + (abs_price >= (floored + 0.5) / 1e4).cast("int"))


def line_revenue_cents(quantity: Column, price: Column) -> Column:
    """Multiply quantity by the four-decimal price and round half-even to cents.

    When :func:`is_storable` is true, every intermediate value is far below 2**53, so double
    arithmetic gives the exact result.
    """
    return rint(quantity * to_ten_thousandths(price) / 100).try_cast("bigint")


def is_storable(quantity: Column, price: Column) -> Column:
    """Return whether a line item's price and revenue are within limits. False for a NaN price."""
    # Rounding the price changes revenue by far less than 0.1% of the limit, so only line items
    # within that margin need the exact check.
    fast_check = F.abs(quantity * price) < REVENUE_LIMIT * 0.999
    exact_check = (
        F.abs(line_revenue_cents(quantity, price).cast("double")) < REVENUE_LIMIT * 100
    )
    return (price > -PRICE_LIMIT) & (price < PRICE_LIMIT) & (fast_check | exact_check)


def to_stored_price(price: Column) -> Column:
    """The four-decimal price, half-up to cents, as the warehouse's decimal(10,2).

    A price within half a cent of the limit is rounded down, so that it still fits. Loads warn of
    the lines that are stored at that price.
    """
    cents = floor((to_ten_thousandths(F.abs(price)) + 50) / 100)
    clamped_cents = least(cents, lit(int(PRICE_LIMIT * 100) - 1))
    return from_cents(signum(price).cast("bigint") * clamped_cents, precision=10)


def from_cents(cents: Column, precision: int = 22) -> Column:
    """Convert integer cents to a decimal amount with scale 2."""
    return (cents.cast(f"decimal({precision},0)") * expr("0.01")).cast(
        f"decimal({precision},2)"
    )


def to_cents(amount: Column) -> Column:
    """Convert a decimal amount with scale 2 to integer cents."""
    return (amount * 100).cast("bigint")


def total_revenue(where: Column | None = None) -> Column:
    """Sum ``revenue_cents`` over rows matching ``where`` as a decimal amount (0 if none match)."""
    cents = col("revenue_cents") if where is None else when(where, col("revenue_cents"))
    return from_cents(coalesce(F.sum(cents), lit(0)))
