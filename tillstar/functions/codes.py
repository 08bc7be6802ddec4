"""Classification and normalization of invoice numbers, stock codes and account numbers."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    collate,
    lit,
    regexp_replace,
    rtrim,
    struct,
    when,
)

from tillstar import conventions

_BIGINT_BOUND = 2.0**63

# Character classes, keyed by a representative letter, within which collation variants differ only
# in case or accents. Excludes ligatures, superscripts, letter-like symbols and small/half-width kana.
_LETTER_STYLES = {
    "a": r"[\p{Lu}\p{Ll}&&[^µſĲĳǄ-ǌǱ-ǳ\u2100-\u214F\uFB00-\uFFEF\x{1D400}-\x{1D7FF}]]",
    "ａ": "[Ａ-Ｚａ-ｚ]",
    "あ": "[あ-ゔ&&[^ぃぅぇぉっゃゅょゎ]]",
    "ア": "[ア-ヺ&&[^ィゥェォッャュョヮヵヶ]]",
}


def is_cancellation(
    invoice_no: Column, prefix: str = conventions.RETURN_PREFIX
) -> Column:
    """Return whether an invoice number has the case-sensitive return prefix; false for null."""
    return coalesce(invoice_no.startswith(prefix), lit(False))


def is_internal_code(
    stock_code: Column,
    product_prefixes: Sequence[str] = conventions.PRODUCT_CODE_FAMILIES,
) -> Column:
    """Return whether a code is a fee or adjustment: a leading non-digit and no product prefix."""
    # ':' follows '9' in ASCII. A byte comparison is much cheaper than a regex on every row.
    is_product = (stock_code == "") | ((stock_code >= "0") & (stock_code < ":"))
    for prefix in product_prefixes:
        is_product |= stock_code.startswith(prefix)
    return coalesce(~is_product, lit(False))


def customer_id_from_number(account_no: Column) -> Column:
    """Convert a spreadsheet's floating-point account number to a string customer ID.

    Fractions are truncated. Null, NaN, 0 and values outside ``bigint`` get the guest placeholder.
    """
    integer_id = when(
        (account_no >= -_BIGINT_BOUND) & (account_no < _BIGINT_BOUND),
        account_no.cast("bigint"),
    )
    return when(integer_id != 0, integer_id.cast("string")).otherwise(
        conventions.UNKNOWN_CUSTOMER
    )


def customer_id_from_text(account_no: Column) -> Column:
    """Replace null, empty and '0' account numbers with the guest placeholder."""
    return when(~account_no.isin("", "0"), account_no).otherwise(
        conventions.UNKNOWN_CUSTOMER
    )


def customer_segment(
    customer_id: Column,
    units_sold: Column,
    sale_line_count: Column,
    threshold: int = conventions.WHOLESALE_QUANTITY,
) -> Column:
    """Classify customers as guest, wholesale (mean units per line > ``threshold``) or retail."""
    return (
        when(customer_id == conventions.UNKNOWN_CUSTOMER, conventions.GUEST_SEGMENT)
        .when(units_sold > sale_line_count * threshold, conventions.WHOLESALE)
        .otherwise(conventions.RETAIL)
    )


def fill_null_description(description: Column) -> Column:
    """Replace null descriptions with the placeholder. Empty strings are preserved."""
    return coalesce(description, lit(conventions.NO_DESCRIPTION))


def normalize_spelling(text: Column) -> Column:
    """Build a comparison key that ignores only case, accents and trailing spaces."""
    trimmed = rtrim(text)
    # The collation alone would also equate '2' with '²', 'A' with 'Ａ' and 'か' with 'カ', and
    # ignore invisible characters. So letters must match by class, and other characters exactly.
    char_classes = regexp_replace(trimmed, r"\p{M}", "")
    for representative, pattern in _LETTER_STYLES.items():
        char_classes = regexp_replace(char_classes, pattern, representative)
    return struct(collate(trimmed, "UNICODE_CI_AI"), char_classes)
