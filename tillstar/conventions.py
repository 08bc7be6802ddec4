"""Labels and business defaults shared by all jobs."""

from datetime import date

# Sales channel identifiers, as stored in the `source` column.
SHOP = "uci"
MARKETPLACE = "marketplace"

# Placeholders for missing values.
UNKNOWN_CUSTOMER = "UNKNOWN"
NO_DESCRIPTION = "No description"
UNCATEGORISED = "Uncategorised"

# Invoice number prefix that marks a cancellation (a return).
RETURN_PREFIX = "C"

# Stock codes that start with a letter are fees or adjustments, except for these prefixes.
PRODUCT_CODE_FAMILIES = ("DCGS", "gift")

# Customer segments, and the mean quantity per sale line above which a customer is wholesale.
WHOLESALE = "B2B"
RETAIL = "B2C"
GUEST_SEGMENT = "unknown"
WHOLESALE_QUANTITY = 100

# The business's home country and the default as-of date for reports.
HOME_COUNTRY = "Aldermark"
REPORT_DATE = date(2011, 12, 9)
