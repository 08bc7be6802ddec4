"""Returns analysis: unit return rates and matching of returns to their original sales."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, lit, regexp_extract

from tillstar.analysis.measures import product_totals
from tillstar.functions.dates import seconds_between
from tillstar.functions.money import from_cents, to_cents
from tillstar.functions.ratios import percent, rounded_ratio
from tillstar.operators.joins import lookup, lookup_all
from tillstar.operators.latest import as_of_join
from tillstar.operators.ordering import (
    running_sum,
    rank_distinct_values,
    with_running_aggregates,
)
from tillstar.registry import query
from tillstar.session import run_concurrently
from tillstar.storage.store import Store
from tillstar.storage.workspace import materialize, new_folder
from tillstar.warehouse.lines import (
    is_known_customer,
    is_product,
    is_sale,
    read_shop_lines,
)

# Minimum units sold for a return rate to be meaningful.
MIN_UNITS_SOLD = 100

# Sale revenue threshold at which a full reversal distorts the product ranking.
LARGE_REVERSAL = 1000

_UNITS = "abs(bigint(quantity))"


def most_returned(
    totals: DataFrame, min_units: int = MIN_UNITS_SOLD, limit: int = 15
) -> DataFrame:
    """Select the products in ``measures.product_totals`` with the highest unit return rates."""
    return_rate = rounded_ratio(col("units_returned") * 100, col("units_sold"))
    return (
        totals.filter(is_product() & (col("units_sold") >= min_units))
        .select(
            "stock_code",
            "source",
            "description",
            "units_sold",
            "units_returned",
            return_rate.alias("return_rate_pct"),
            from_cents(col("revenue_cents")).alias("gross_revenue"),
        )
        .filter("return_rate_pct > 0")
        .orderBy(desc("return_rate_pct"), "stock_code", "source")
        .limit(limit)
    )


def returned_ranges(totals: DataFrame, min_units: int = MIN_UNITS_SOLD) -> DataFrame:
    """Compute return rates per product line (stock codes with the same numeric prefix).

    A high ``min_rate_pct`` means that every variant is often returned, suggesting a design defect.
    """
    code_prefix = regexp_extract("stock_code", "^[0-9]+", 0)
    returned = col("units_returned")
    sold = col("units_sold")
    return (
        totals.filter((code_prefix != "") & (sold >= min_units))
        .groupBy(code_prefix.alias("code_stem"))
        .agg(
            count("*").alias("variants"),
            F.sum(sold).alias("units_sold"),
            F.sum(returned).alias("units_returned"),
            percent(F.sum(returned), F.sum(sold)).alias("return_rate_pct"),
            F.min(percent(returned, sold)).alias("min_rate_pct"),
        )
        .filter("variants >= 2 AND units_returned > 0")
    )


def reversal_pairs(lines: DataFrame) -> DataFrame:
    """Match sales one-to-one with the returns that fully reverse them.

    Within each source, customer, product, price and unit count, the k-th sale matches the k-th
    return unless that return is earlier. Adding the row number to the join key avoids a
    many-to-many join: 1,000 identical sales and returns produce 1,000 candidates, not a million.
    """
    join_keys = ["source", "customer_id", "stock_code", "price", "units"]
    lines_with_units = lines.withColumn("units", expr(_UNITS))
    candidates = _filter_by_return_keys(
        lines_with_units,
        join_keys,
        "is_return",
        "invoice_date",
        "row_id",
        "revenue_cents",
    )
    numbered = materialize(
        with_running_aggregates(
            candidates,
            [*join_keys, "is_return"],
            ["invoice_date", "row_id"],
            k=running_sum(lit(1)),
        )
    )
    returns = numbered.filter(~is_sale()).selectExpr(
        *join_keys, "k", "row_id AS return_row_id", "invoice_date AS returned_at"
    )
    pairs = numbered.filter(is_sale()).join(returns, [*join_keys, "k"])
    return pairs.filter("returned_at >= invoice_date").select(
        "source",
        col("row_id").alias("sale_row_id"),
        "return_row_id",
        "customer_id",
        "stock_code",
        "units",
        from_cents(col("revenue_cents"), precision=12).alias("amount"),
        seconds_between(col("invoice_date"), col("returned_at")).alias(
            "seconds_between"
        ),
    )


def large_lines(lines: DataFrame, min_amount: int = LARGE_REVERSAL) -> DataFrame:
    """Pre-filter lines by absolute revenue for :func:`large_reversals`.

    All candidates for a match have the same absolute revenue, so smaller lines are safe to drop.
    """
    return lines.filter(F.abs("revenue_cents") >= min_amount * 100)


def large_reversals(lines: DataFrame, min_amount: int = LARGE_REVERSAL) -> DataFrame:
    """Materialize the :func:`reversal_pairs` with a sale amount of at least ``min_amount``."""
    pairs = reversal_pairs(large_lines(lines, min_amount))
    return materialize(pairs.filter(col("amount") >= min_amount))


def paired_lines(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """Select the sale and return lines of each pair, linked by ``sale_row_id``."""
    return lookup(
        lines, _explode_pair_row_ids(pairs), ["source", "row_id"], ["row_id"], "inner"
    )


def without_pairs(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """Exclude the lines in ``pairs``. The result is valid input for any analysis."""
    return lookup(
        lines,
        _explode_pair_row_ids(pairs),
        ["source", "row_id"],
        ["row_id"],
        "left_anti",
    )


def restated_revenue(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute revenue and rank per stock code, with and without the sales in ``pairs``."""
    sales = lines.filter(is_sale()).selectExpr(
        "stock_code", "revenue_cents", "false AS reversed"
    )
    reversals = pairs.select("stock_code", -to_cents(col("amount")), lit(True))
    revenue_by_code = materialize(
        sales.union(reversals)
        .groupBy("stock_code")
        .agg(
            expr("sum(if(reversed, 0, revenue_cents)) AS gross"),
            count_if("reversed").alias("excluded_sales"),
            F.sum("revenue_cents").alias("adjusted"),
        )
    )

    def build_rank_lookup(amount_col: str) -> tuple[DataFrame, list[str]]:
        ranks = rank_distinct_values(revenue_by_code, amount_col).selectExpr(
            amount_col, f"rank AS {amount_col}_rank"
        )
        return materialize(ranks), [amount_col]

    rank_lookups = run_concurrently(
        lines.sparkSession,
        partial(build_rank_lookup, "gross"),
        partial(build_rank_lookup, "adjusted"),
    )
    return lookup_all(revenue_by_code, rank_lookups, spread=["stock_code"]).select(
        "stock_code",
        from_cents(col("gross")).alias("gross_revenue"),
        "excluded_sales",
        from_cents(col("adjusted")).alias("adjusted_revenue"),
        "gross_rank",
        "adjusted_rank",
    )


def traced_returns(lines: DataFrame) -> DataFrame:
    """As-of join each return to the customer's latest purchase of that product, at any price.

    Guest returns and returns with no prior sale have null sale columns. Lines are identified by
    ``row_id``, so the input should come from a single source.
    """
    join_keys = ["customer_id", "stock_code"]
    candidates = _filter_by_return_keys(
        lines, join_keys, "is_return", "invoice_date", "row_id", "quantity"
    )
    return_exprs = [
        "row_id AS return_row_id",
        *join_keys,
        f"{_UNITS} AS units_returned",
    ]
    returns = candidates.filter(~is_sale()).selectExpr(*return_exprs, "invoice_date")
    returns_with_sales = as_of_join(
        returns,
        candidates.filter(is_sale()).drop("is_return"),
        by=join_keys,
        event_order=("invoice_date", "return_row_id"),
        version_order=("invoice_date", "row_id"),
        into="sale",
    ).selectExpr(
        "* EXCEPT (invoice_date, sale)",
        "sale.row_id AS sale_row_id",
        "sale.quantity AS units_sold",
        "datediff(date(invoice_date), date(sale.invoice_date)) AS days_to_return",
    )
    guest_returns = lines.filter(~is_sale() & ~is_known_customer()).selectExpr(
        *return_exprs
    )
    return returns_with_sales.unionByName(guest_returns, allowMissingColumns=True)


def _filter_by_return_keys(
    lines: DataFrame, join_keys: Sequence[str], *columns: str
) -> DataFrame:
    """Keep known customers' lines whose join keys match a return, usually a small subset."""
    customer_lines = lines.filter(is_known_customer()).select(*join_keys, *columns)
    return_keys = materialize(
        customer_lines.filter(~is_sale()).select(*join_keys).distinct()
    )
    return materialize(
        lookup(
            customer_lines, return_keys, join_keys, spread=["row_id"], how="left_semi"
        )
    )


def _explode_pair_row_ids(pairs: DataFrame) -> DataFrame:
    explode_expr = "explode(array(sale_row_id, return_row_id)) AS row_id"
    return pairs.selectExpr("source", "sale_row_id", explode_expr)


@query
def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 15 products with the highest unit return rates, as candidates for inspection."""
    return most_returned(product_totals(read_shop_lines(spark, data_dir))).drop(
        "source"
    )


@query
def product_line_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return rates per product line to detect defects that affect all variants."""
    return returned_ranges(
        product_totals(read_shop_lines(spark, data_dir), described=False)
    )


@query
def match_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match sales to the cancellations that fully reverse them."""
    return reversal_pairs(read_shop_lines(spark, data_dir)).drop("source")


@query
def revenue_without_reversals(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Restate product revenue and ranks without large reversals; save excluded lines for audit."""
    lines = read_shop_lines(spark, data_dir)
    high_value_lines = materialize(large_lines(lines))
    pairs = large_reversals(high_value_lines)
    store = Store(spark, target or new_folder(spark, "reversals"))
    restated, _ = run_concurrently(
        spark,
        lambda: restated_revenue(lines, pairs),
        lambda: store.save_results(
            excluded_lines=paired_lines(high_value_lines, pairs)
        ),
    )
    store.commit()
    return restated


@query
def trace_returns_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each full or partial return to the latest prior purchase, with the days elapsed."""
    return traced_returns(read_shop_lines(spark, data_dir))
