"""Compute exact medians per group without collecting a group's values in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull

from tillstar.operators.joins import lookup
from tillstar.operators.ordering import running_sum, with_running_aggregates
from tillstar.storage.workspace import materialize


def exact_medians(
    rows: DataFrame, by: Sequence[str], value_column: str, output_column: str
) -> DataFrame:
    """Return the median of each group's non-null values, averaging the middle two for even counts.

    Rows are aggregated into a histogram, whose cumulative counts identify the median bins.
    """
    histogram = (
        rows.filter(isnotnull(value_column))
        .groupBy(*by, value_column)
        .agg(count("*").alias("_height"))
    )
    histogram = materialize(histogram)
    group_sizes = histogram.groupBy(*by).agg(F.sum("_height").alias("_size"))
    with_sizes = lookup(histogram, group_sizes, by, spread=[value_column])
    cumulative = with_running_aggregates(
        with_sizes, by, [value_column], _through=running_sum(col("_height"))
    )
    median_bins = cumulative.filter(
        "2 * _through >= _size AND 2 * (_through - _height) <= _size"
    )
    return median_bins.groupBy(*by).agg(avg(value_column).alias(output_column))
