"""KPIs and business analyses.

The analyses read invoice lines (see ``warehouse.lines``) built from raw rows or from a stored star
schema. Unless stated otherwise, revenue covers sales only, including fee codes, and an order is a
distinct invoice number.
"""
