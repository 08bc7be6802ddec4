"""Customer segmentation by recency, frequency and monetary value (RFM).

Scores are quintiles where 1 is best. The legacy labels in ``customer_segment`` treat 5 as
best, so they label the best customers 'Lost'. They are retained so that existing reports
stay comparable. Use ``standard_segment`` for business decisions.
"""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    expr,
    lit,
)

from tillstar.conventions import REPORT_DATE
from tillstar.functions.codes import customer_segment
from tillstar.functions.money import to_cents, total_revenue
from tillstar.functions.ratios import rounded_ratio
from tillstar.operators.ordering import with_ntiles
from tillstar.registry import query
from tillstar.session import run_concurrently
from tillstar.warehouse.lines import (
    is_known_customer,
    is_sale,
    count_sale_lines,
    read_shop_lines,
    units_sold,
)

METRICS = ("recency_days", "frequency", "monetary")
SCORES = ("r_score", "f_score", "m_score")

# Segment labels mapped to conditions on the three scores. The first matching rule applies.
SEGMENT_RULES = {
    "Champions": "least({r}, {f}, {m}) >= 4",
    "Loyal": "least({r}, {f}, {m}) >= 3",
    "New Customer": "{r} >= 4 AND {f} <= 2",
    "At Risk": "{r} <= 2 AND least({f}, {m}) >= 3",
    "Lost": "greatest({r}, {f}, {m}) <= 2",
    "Potential": "true",
}


def segment_label(standard: bool = False) -> Column:
    """Map RFM scores to a segment label. With ``standard``, the best customers are 'Champions'."""
    r, f, m = (f"(6 - {score})" if standard else score for score in SCORES)
    when_clauses = " ".join(
        f"WHEN {rule} THEN '{label}'" for label, rule in SEGMENT_RULES.items()
    )
    return expr(f"CASE {when_clauses.format(r=r, f=f, m=m)} END")


def metrics(lines: DataFrame, as_of: date) -> DataFrame:
    """Compute days since last sale, order count and revenue for each known customer with sales."""
    segment = customer_segment(col("customer_id"), units_sold(), count_sale_lines())
    return (
        lines.filter(is_sale() & is_known_customer())
        .groupBy("customer_id")
        .agg(
            segment.alias("segment"),
            datediff(lit(as_of), F.max("full_date")).alias("recency_days"),
            count_distinct("invoice_no").alias("frequency"),
            total_revenue().alias("monetary"),
        )
    )


def scores(customers: DataFrame) -> DataFrame:
    """Add exact quintiles and both labels to :func:`metrics`, breaking ties by ``customer_id``."""
    sort_keys = (col("recency_days"), -col("frequency"), -to_cents(col("monetary")))
    scored = with_ntiles(
        customers, dict(zip(SCORES, sort_keys)), "customer_id", tiles=5
    )
    return scored.withColumns(
        {
            "customer_segment": segment_label(),
            "standard_segment": segment_label(standard=True),
        }
    )


def grid(scored: DataFrame, standard: bool = False) -> DataFrame:
    """Return customer count, mean metrics and label per observed combination of :func:`scores`."""
    return (
        _aggregate_by_scores(scored, standard)
        .drop("monetary")
        .orderBy(*map(desc, SCORES))
    )


def summary(scored: DataFrame, standard: bool = False) -> DataFrame:
    """Compute the customer count and mean monetary value of each segment.

    ``avg_monetary`` is the legacy metric, an unweighted mean of the RFM grid's cell means.
    ``weighted_avg_monetary`` is the true mean per customer.
    """
    customer_count = F.sum("customer_count")
    return (
        _aggregate_by_scores(scored, standard)
        .groupBy("customer_segment")
        .agg(
            customer_count.alias("customers"),
            bround(avg("avg_monetary"), 2).cast("decimal(22,2)").alias("avg_monetary"),
            rounded_ratio(F.sum("monetary"), customer_count).alias(
                "weighted_avg_monetary"
            ),
        )
        .orderBy(desc("customers"), "customer_segment")
    )


def migration(lines: DataFrame, start: date, end: date) -> DataFrame:
    """Compute customer count and period revenue for each transition between standard segments."""

    def compute_snapshot(snapshot_date: date) -> DataFrame:
        metrics_to_date = metrics(
            lines.filter(col("full_date") <= snapshot_date), snapshot_date
        ).drop("segment")
        return scores(metrics_to_date).select(
            "customer_id", "standard_segment", "monetary"
        )

    start_snapshot, end_snapshot = run_concurrently(
        lines.sparkSession,
        partial(compute_snapshot, start),
        partial(compute_snapshot, end),
    )
    return (
        end_snapshot.toDF("customer_id", "to_segment", "spent")
        .join(
            start_snapshot.toDF("customer_id", "from_segment", "spent_before"),
            "customer_id",
            "left",
        )
        .fillna("None", ["from_segment"])
        .groupBy("from_segment", "to_segment")
        .agg(
            count("*").alias("customers"),
            expr(
                "CAST(sum(spent - nvl(spent_before, 0)) AS decimal(22,2)) AS period_revenue"
            ),
        )
    )


def _aggregate_by_scores(scored: DataFrame, standard: bool) -> DataFrame:
    customer_count = count("*")
    score_groups = scored.groupBy(*SCORES).agg(
        rounded_ratio(F.sum("recency_days"), customer_count, 0)
        .cast("int")
        .alias("avg_recency"),
        rounded_ratio(F.sum("frequency"), customer_count, 1)
        .cast("decimal(20,1)")
        .alias("avg_frequency"),
        rounded_ratio(F.sum("monetary"), customer_count, 2).alias("avg_monetary"),
        customer_count.alias("customer_count"),
        F.sum("monetary").alias("monetary"),
    )
    return score_groups.withColumn("customer_segment", segment_label(standard))


def _compute_shop_scores(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    return scores(rfm_metrics(spark, data_dir, as_of).drop("segment"))


@query
def rfm_metrics(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute recency, frequency and monetary value for each known customer."""
    return metrics(read_shop_lines(spark, data_dir), as_of)


@query
def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's RFM quintiles with the legacy (inverted) and corrected labels."""
    return _compute_shop_scores(spark, data_dir).drop(*METRICS)


@query
def rfm_grid(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute mean recency, frequency and monetary value for each RFM score combination."""
    return grid(_compute_shop_scores(spark, data_dir, as_of))


@query
def rfm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer count and mean monetary value of each RFM segment."""
    return summary(_compute_shop_scores(spark, data_dir))


@query
def rfm_segment_migration(
    spark: SparkSession,
    data_dir: str,
    since: date = date(2011, 6, 9),
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Summarize customer transitions between RFM segments over the last six months."""
    return migration(read_shop_lines(spark, data_dir), start=since, end=as_of)
