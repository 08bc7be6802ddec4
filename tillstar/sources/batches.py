"""Split a table's history into batches by arrival time, for backfills."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx

from tillstar.functions.dates import timestamp_ntz_literal

# Batch boundaries for each feed: every date starts a new batch.
OPERATIONAL_CUTS = (date(2011, 10, 1), date(2011, 11, 1))
MARKETPLACE_CUTS = (date(2011, 1, 1), date(2011, 11, 1))
CATALOG_CUTS = (date(2010, 7, 1), date(2011, 7, 1))


def split_by_arrival(
    df: DataFrame, arrival_col: str, cutoffs: Sequence[date]
) -> list[DataFrame]:
    """Split rows into batches at ascending ``cutoffs``; the first and last are open-ended."""
    batches = []
    for cutoff in cutoffs:
        batches.append(df.filter(col(arrival_col) < timestamp_ntz_literal(cutoff)))
        df = df.filter(col(arrival_col) >= timestamp_ntz_literal(cutoff))
    return [*batches, df]


def split_evenly(df: DataFrame, arrival_col: str, num_batches: int) -> list[DataFrame]:
    """Split rows into at most ``num_batches`` batches of roughly equal size, in arrival order."""
    quantiles = [i / num_batches for i in range(1, num_batches)]
    cutoffs = (
        df.agg(percentile_approx(arrival_col, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    return split_by_arrival(df, arrival_col, sorted(set(cutoffs or ())))
