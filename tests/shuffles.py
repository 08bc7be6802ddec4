"""Helper for measuring shuffle sizes in a query plan."""

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def measure_max_shuffle_rows(df: DataFrame) -> float:
    """Execute the query and return the largest row count of any shuffle stage."""
    df.collect()
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return max(
        map(
            float,
            re.findall(r"ShuffleQueryStage.*rowCount=([\d.E+]+)", plan.getvalue()),
        )
    )
