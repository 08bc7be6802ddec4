"""Machine learning models trained on invoice lines.

Each registered query trains on data up to a cutoff date, evaluates on the period that follows,
and saves the model with its metrics.
"""
