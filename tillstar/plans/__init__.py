"""End-to-end batch jobs built from the source, warehouse and analysis modules."""
