"""Reports on data quality issues in the raw rows and how cleaning handles them.

These reports reuse the cleaning predicates, so they stay consistent with the load.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    when,
)

from tillstar.functions.ratios import percent
from tillstar.operators.summaries import summary_rows
from tillstar.quality.profiling import null_profile, sample_rows, value_counts
from tillstar.registry import query
from tillstar.sources.tables import read_table
from tillstar.storage.store import Store
from tillstar.storage.workspace import new_folder
from tillstar.warehouse import cleaning


def issue_report(raw: DataFrame) -> DataFrame:
    """Report each known issue's row count and percentage, and the action the load takes."""
    issues = (
        ("null_customer", isnull("customerid"), "fill"),
        ("null_description", isnull("description"), "fill"),
        ("nonpositive_price", col("unitprice") <= 0, "exclude"),
        ("cancellation", cleaning.is_return(), "flag"),
        ("negative_quantity", col("quantity") < 0, "review"),
        ("stock_adjustment", cleaning.is_stock_adjustment(), "exclude"),
    )
    report = (
        {
            "issue": issue,
            "row_count": count_if(condition),
            "row_pct": percent(count_if(condition), count("*")),
            "action": action,
        }
        for issue, condition, action in issues
    )
    return summary_rows(cleaning.nan_to_null(raw), report)


def nonpositive_prices(raw: DataFrame) -> DataFrame:
    """Count the occurrences of each zero or negative price."""
    return value_counts(raw.filter("unitprice <= 0"), "unitprice")


def cancellation_summary(raw: DataFrame) -> DataFrame:
    """Summarize the overlap between cancellations and negative quantities in a single row."""
    is_cancelled = cleaning.is_return()
    is_negative = expr("coalesce(quantity < 0, false)")
    return raw.agg(
        count("*").alias("total_rows"),
        count_if(is_cancelled).alias("cancellation_rows"),
        percent(count_if(is_cancelled), count("*")).alias("cancellation_pct"),
        F.min(when(is_cancelled, col("quantity"))).alias("min_quantity"),
        (count_if(is_cancelled & ~is_negative) == 0).alias("all_negative"),
        count_if(is_negative).alias("negative_rows"),
        count_if(cleaning.is_unexplained_negative()).alias("unexplained_rows"),
    )


def negatives_without_return(raw: DataFrame) -> DataFrame:
    """Return negative-quantity rows except cancellations; ``is_adjustment`` flags write-offs."""
    return (
        cleaning.nan_to_null(raw)
        .filter((col("quantity") < 0) & ~cleaning.is_return())
        .withColumn("is_adjustment", cleaning.is_stock_adjustment())
        .drop("invoicedate", "country")
    )


def invoice_prefixes(raw: DataFrame) -> DataFrame:
    """Count rows and unexplained negative quantities by the invoice number's first character."""
    is_unexplained = cleaning.is_unexplained_negative()
    return (
        cleaning.nan_to_null(raw)
        .groupBy(expr("nvl(left(invoiceno, 1), '') AS prefix"))
        .agg(
            count("*").alias("row_count"),
            count_if(is_unexplained).alias("unexplained_rows"),
            count_distinct(when(is_unexplained, col("unitprice"))).alias(
                "unexplained_prices"
            ),
        )
    )


def funnel(raw: DataFrame) -> DataFrame:
    """Count the rows removed by each cleaning rule, and the sales and returns that remain."""
    return funnel_from_counts(raw.agg(*funnel_counts()))


def funnel_counts() -> list[Column]:
    """Return the funnel's aggregate expressions over raw rows, additive across any grouping."""
    counts, is_retained = [], lit(True)
    for name, drop_condition in _cleaning_steps().items():
        is_retained &= ~drop_condition
        counts.append(count_if(is_retained).alias(f"rows_after_{name}"))
        counts.append(
            count_if(is_retained & cleaning.is_return()).alias(f"returns_after_{name}")
        )
    return counts


def funnel_from_counts(counts: DataFrame) -> DataFrame:
    """Build the :func:`funnel` report from rows aggregated with :func:`funnel_counts`."""

    def total(column: str) -> Column:
        return expr(f"nvl(sum({column}), 0)")

    names = list(_cleaning_steps())
    report = (
        {
            "step_no": step_no,
            "step_name": name,
            "removed_rows": total(f"rows_after_{prev_name}")
            - total(f"rows_after_{name}"),
            "remaining_rows": total(f"rows_after_{name}"),
            "sale_rows": total(f"rows_after_{name}") - total(f"returns_after_{name}"),
            "return_rows": total(f"returns_after_{name}"),
        }
        for step_no, (prev_name, name) in enumerate(
            zip([names[0], *names], names), start=1
        )
    )
    return summary_rows(counts, report)


def _cleaning_steps() -> dict[str, Column]:
    """Map each funnel step to the predicate matching the rows it drops."""
    return {
        "raw": lit(False),
        "stock_adjustments": cleaning.is_stock_adjustment(),
        "invalid_prices": cleaning.has_invalid_price(),
    }


def assess(raw: DataFrame, target: str) -> DataFrame:
    """Store the issue report and its supporting tables, and return the report."""
    raw = cleaning.normalize_columns(raw)
    store = Store(raw.sparkSession, target)
    store.save_results(
        columns=null_profile(raw),
        nonpositive_prices=nonpositive_prices(raw),
        unexplained_negatives=negatives_without_return(raw),
        issues=issue_report(raw),
    )
    store.commit()
    return store.read_named("issues")


@query
def assess_raw_quality(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Profile the raw rows and publish each quality issue with its count, percentage and action."""
    raw = read_table(spark, data_dir, "invoice_lines")
    return assess(raw, target or new_folder(spark, "quality"))


@query
def nonpositive_price_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each zero or negative price in the raw rows."""
    return nonpositive_prices(read_table(spark, data_dir, "invoice_lines"))


@query
def cancellation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the overlap between cancellations and negative-quantity rows."""
    return cancellation_summary(read_table(spark, data_dir, "invoice_lines"))


@query
def unexplained_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """List negative-quantity rows that are not cancellations, with write-offs flagged."""
    return negatives_without_return(read_table(spark, data_dir, "invoice_lines"))


@query
def sample_lines_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of ten unexplained negative rows for manual review."""
    candidates = unexplained_negatives(spark, data_dir).drop("is_adjustment")
    return sample_rows(candidates, size=10, seed=42)


@query
def invoice_prefix_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and unexplained negative quantities per invoice prefix."""
    return invoice_prefixes(read_table(spark, data_dir, "invoice_lines"))


@query
def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the removed and remaining row counts for each cleaning rule."""
    return funnel(read_table(spark, data_dir, "invoice_lines"))
