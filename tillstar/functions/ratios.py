"""Percentage and ratio expressions. Division by zero returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, try_mod

_EXACT_DECIMAL_TYPE = "decimal(26,2)"


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``."""
    return try_divide(part.cast("double"), total.cast("double")) * 100


def is_at_most_percent(part: Column, total: Column, limit: int) -> Column:
    """Check in exact arithmetic if ``part`` is at most ``limit``% of a non-zero ``total``."""
    margin = (
        total.cast(_EXACT_DECIMAL_TYPE) * limit - part.cast(_EXACT_DECIMAL_TYPE) * 100
    )
    return ((total > 0) & (margin >= 0)) | ((total < 0) & (margin <= 0))


def rounded_ratio(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """Divide two integers or monetary amounts, rounding half-up to ``scale`` decimal places.

    Decimal division already rounds its result, so rounding again could cross a midpoint.
    Truncating the quotient to ``scale + 1`` places first avoids this double-rounding error.
    """
    factor = 10 ** (scale + 1)
    scaled = numerator.cast(_EXACT_DECIMAL_TYPE) * factor
    divisor = denominator.cast(_EXACT_DECIMAL_TYPE)
    truncated = try_divide(scaled - try_mod(scaled, divisor), divisor)
    return F.round(truncated / factor, scale).cast(f"decimal(22,{scale})")
