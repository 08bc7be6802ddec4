"""Data quality: raw data profiling, invoice line audits and warehouse constraint checks."""
