"""Build a validated five-table star schema from raw invoice lines and expose it through SQL."""
