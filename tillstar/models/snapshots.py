"""Point-in-time feature snapshots and outcome labels for customers and products."""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode,
    expr,
    greatest,
    lit,
    log1p,
)

from tillstar.functions.dates import DAYS_IN_52_WEEKS
from tillstar.operators.skew import aggregate_in_bounded_tasks
from tillstar.storage.workspace import materialize

# Aggregates computed over an entity's daily totals for each period.
_TOTALS = {"days": "count(*)", "lines": "sum(lines)", "amount": "sum(amount)"}


@dataclass(frozen=True)
class Snapshots:
    """Each entity's sales features as of the cutoff, and as of two earlier dates for training.

    ``rows`` contains one row per entity and ``lag`` (days before the cutoff), with:

    * ``recency`` and ``tenure``: days since the last and the first sale;
    * ``log_size`` and ``log_size_squared``: sum and sum of squares of the log line amounts;
    * ``days``, ``lines`` and ``amount``: number of days with sales, line count and total amount,
      over the full history and, with a suffix, over each of the :attr:`windows`;
    * the same aggregates with the suffix ``_next`` for the following ``horizon``. These are the
      only forward-looking columns, and in training snapshots they never extend past the cutoff.
    """

    rows: DataFrame
    entity: str
    horizon: int

    @property
    def windows(self) -> dict[str, int]:
        """Trailing window lengths in days, keyed by column suffix."""
        return _windows(self.horizon)

    def current(self) -> DataFrame:
        """Return the snapshot as of the cutoff, used for inference."""
        return self.rows.filter("lag = 0")

    def past(self) -> DataFrame:
        """Return the training snapshots, whose outcomes were known by the cutoff."""
        return self.rows.filter("lag > 0")


def build_snapshots(
    sales: DataFrame, entity: str, amount: str, cutoff: date, horizon: int
) -> Snapshots:
    """Aggregate sale lines per ``entity`` in one shuffle. ``amount`` is the column to sum."""
    if not 0 < horizon <= DAYS_IN_52_WEEKS:
        raise ValueError(f"horizon must be from 1 to {DAYS_IN_52_WEEKS} days")
    sales_with_offset = sales.withColumn(
        "before_cutoff", datediff(lit(cutoff), "full_date")
    )
    snapshots_df = aggregate_in_bounded_tasks(
        sales_with_offset.filter(col("before_cutoff") >= -horizon),
        [entity],
        partial(_aggregate_history, entity=entity, amount=amount, horizon=horizon),
    )
    return Snapshots(materialize(snapshots_df), entity, horizon)


def _aggregate_history(
    sales: DataFrame, entity: str, amount: str, horizon: int
) -> DataFrame:
    log_size = log1p(greatest(amount, lit(0)))
    daily = sales.groupBy(entity, "before_cutoff").agg(
        count("*").alias("lines"),
        F.sum(amount).alias("amount"),
        F.sum(log_size).alias("log_size"),
        F.sum(log_size * log_size).alias("log_size_squared"),
    )
    lagged = daily.withColumn(
        "lag", explode(lit(sorted({0, horizon, DAYS_IN_52_WEEKS})))
    )
    period_filters = {
        "": "age >= 0",
        "_next": f"age BETWEEN {-horizon} AND -1",
        **{
            f"_{name}": f"age BETWEEN 0 AND {days - 1}"
            for name, days in _windows(horizon).items()
        },
    }
    agg_exprs = [
        expr(f"nvl({aggregate} FILTER (WHERE {predicate}), 0) AS {name}{suffix}")
        for suffix, predicate in period_filters.items()
        for name, aggregate in _TOTALS.items()
    ]
    agg_exprs += [
        expr(f"sum({name}) FILTER (WHERE age >= 0) AS {name}")
        for name in ("log_size", "log_size_squared")
    ]
    recency = expr("min(age) FILTER (WHERE age >= 0)")
    snapshots_df = (
        lagged.withColumn("age", expr("before_cutoff - lag"))
        .groupBy(entity, "lag")
        .agg(recency.alias("recency"), F.max("age").alias("tenure"), *agg_exprs)
    )
    return snapshots_df.filter("days > 0")


def _windows(horizon: int) -> dict[str, int]:
    return {"short": horizon, "medium": 3 * horizon, "year": DAYS_IN_52_WEEKS}
