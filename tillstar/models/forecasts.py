"""Customer revenue and product demand forecasts.

A forecast is the expected line count times the expected line size (amount per line). For the
count, a Poisson regression models the ratio of actual lines to the run rate, weighted towards the
same season a year earlier. The ratio therefore captures seasonality, and decreases for inactive
entities. Line sizes are averaged on a log scale, which dampens one-off outliers such as mistyped
quantities but preserves consistently large orders. Lines, labels and predictions are not clipped.
"""

from dataclasses import asdict
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expm1,
    expr,
    lit,
    median,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from tillstar.functions.dates import DAYS_IN_52_WEEKS
from tillstar.functions.money import from_cents
from tillstar.models.evaluation import publish_model, rank_correlation
from tillstar.models.regression import LinearModel, fit_linear_model
from tillstar.models.snapshots import Snapshots, build_snapshots
from tillstar.registry import query
from tillstar.storage.store import Store
from tillstar.storage.workspace import new_folder
from tillstar.warehouse.lines import (
    is_known_customer,
    is_product,
    is_sale,
    read_shop_lines,
)

FEATURES = (
    "log1p(recency)",
    # Recency relative to the average interval between sales.
    "log1p(recency * days / (tenure - recency + 60))",
    "1 / sqrt(days)",
    "days_short / greatest(days_year, 1)",
)

# Pseudo-count, in lines, for shrinking an entity's mean line size towards the global mean.
PRIOR_LINES = 1.0

# Weight of off-season observations relative to in-season observations.
OFF_SEASON_WEIGHT = 0.05

# L2 regularisation, strong enough that a few outliers cannot drive a feature's coefficient.
_PENALTY = 0.02

# Number of entity buckets for the median-of-means estimate of the line size uplift.
_UPLIFT_GROUPS = 15


def forecast_amounts(
    snapshots: Snapshots,
    prior_lines: float = PRIOR_LINES,
    off_season_weight: float = OFF_SEASON_WEIGHT,
) -> tuple[DataFrame, LinearModel]:
    """Return the current snapshot with a ``forecast`` of ``amount_next``, and the fitted model."""
    run_rate = _run_rate(snapshots)
    size = _estimate_line_size(snapshots, prior_lines)
    # Weight by the expected amount so that the forecasts are calibrated in aggregate.
    weight = run_rate * (1 + size) * _season_weight(snapshots, off_season_weight)
    rate_ratio = col("lines_next") / run_rate
    model = fit_linear_model(
        snapshots.past(), "poisson", FEATURES, rate_ratio, weight, _PENALTY
    )
    return (
        snapshots.current().withColumn(
            "forecast", run_rate * model.prediction() * size
        ),
        model,
    )


def customer_value(
    lines: DataFrame, cutoff: date, horizon: int = 90
) -> tuple[DataFrame, LinearModel]:
    """Predict each known customer's revenue after ``cutoff``, with actuals for comparison."""
    sales = lines.filter(is_sale() & is_known_customer())
    snapshots = build_snapshots(sales, "customer_id", "revenue_cents", cutoff, horizon)
    forecasts, model = forecast_amounts(snapshots)
    predictions = forecasts.select(
        "customer_id",
        (col("forecast") / 100).alias("predicted_revenue"),
        from_cents(col("amount_next")).alias("actual_revenue"),
    )
    return predictions, model


def product_demand(
    lines: DataFrame, cutoff: date, horizon: int = 28
) -> tuple[DataFrame, LinearModel]:
    """Forecast each product's units after ``cutoff``, with prior-period and actual units."""
    sales = lines.filter(is_sale() & is_product())
    forecasts, model = forecast_amounts(
        build_snapshots(sales, "stock_code", "quantity", cutoff, horizon)
    )
    predictions = forecasts.selectExpr(
        "stock_code",
        "forecast AS forecast_units",
        "amount_short AS previous_units",
        "amount_next AS actual_units",
    )
    return predictions, model


def _run_rate(snapshots: Snapshots) -> Column:
    """Estimate lines per horizon by averaging the trailing-window and lifetime rates."""
    # Pad the tenure of entities with few orders so that a first order does not inflate the rate.
    exposure = f"tenure + {snapshots.horizon} / days"
    rates = [
        f"lines_{name} / least({days}, {exposure})"
        for name, days in snapshots.windows.items()
    ]
    rates.append(f"lines / ({exposure})")
    return expr(f"({' + '.join(rates)}) / {len(rates)} * {snapshots.horizon}")


def _estimate_line_size(snapshots: Snapshots, prior_lines: float) -> Column:
    """Estimate an entity's line size as its geometric mean plus a variance-based uplift.

    The uplift is calibrated so that the estimates sum to actual sales. A median of means makes it
    robust to a single extreme outlier.
    """
    sum_sq_dev = "greatest(log_size_squared - log_size * log_size / lines, 0)"
    global_mean, pooled_variance = (
        snapshots.current()
        .selectExpr(
            "nvl(avg(log_size / lines), 0)",
            f"nvl(try_divide(sum({sum_sq_dev}), sum(lines - 1)), 0)",
        )
        .first()
    )
    line_count = col("lines")
    geo_mean = expm1(
        (col("log_size") + prior_lines * global_mean) / (line_count + prior_lines)
    )
    variance = (expr(sum_sq_dev) + pooled_variance) / line_count
    correction = geo_mean * coalesce(
        try_divide(variance, variance + pooled_variance), lit(0)
    )
    bucket_uplift = try_divide(
        F.sum(col("amount") - line_count * geo_mean), F.sum(line_count * correction)
    )
    buckets = snapshots.current().groupBy(
        pmod(xxhash64(snapshots.entity), lit(_UPLIFT_GROUPS))
    )
    uplift = buckets.agg(bucket_uplift.alias("uplift")).agg(median("uplift")).first()[0]
    return geo_mean + max(uplift or 0, 0) * correction


def _season_weight(snapshots: Snapshots, off_season_weight: float) -> Column:
    """Weight each training row by its snapshot's share of season-weighted days with sales."""
    weight = when(col("lag") == DAYS_IN_52_WEEKS, 1.0).otherwise(off_season_weight)
    days_by_lag = dict(
        snapshots.past().groupBy("lag").agg(F.sum(weight * col("days"))).collect()
    )
    in_season_share = days_by_lag.get(DAYS_IN_52_WEEKS, 0) / (
        sum(days_by_lag.values()) or 1
    )
    return when(col("lag") == DAYS_IN_52_WEEKS, in_season_share).otherwise(
        1 - in_season_share
    )


@query
def predict_customer_value(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: date = date(2011, 9, 10),
) -> DataFrame:
    """Predict each customer's 90-day revenue, to estimate the value of retention campaigns."""
    predictions, model = customer_value(read_shop_lines(spark, data_dir), cutoff)
    totals = predictions.selectExpr(
        "sum(predicted_revenue) AS predicted_total",
        "double(sum(actual_revenue)) AS actual_total",
    )
    rank_corr = rank_correlation(
        predictions, "predicted_revenue", "actual_revenue", "customer_id"
    )
    store = Store(spark, target or new_folder(spark, "value-model"))
    publish_model(
        store, asdict(model), {**totals.first().asDict(), "rank_correlation": rank_corr}
    )
    return predictions


@query
def forecast_product_demand(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: date = date(2011, 11, 11),
) -> DataFrame:
    """Forecast each product's units for the next four weeks, to plan stock for the peak season."""
    predictions, model = product_demand(read_shop_lines(spark, data_dir), cutoff)
    store = Store(spark, target or new_folder(spark, "demand-forecast"))
    store.save_results(forecasts=predictions)
    forecasts = store.read_named("forecasts")
    metrics = forecasts.selectExpr(
        "sum(abs(forecast_units - actual_units)) AS absolute_error",
        "sum(abs(previous_units - actual_units)) AS absolute_error_of_previous_period",
        "sum(forecast_units) AS forecast_total",
        "sum(actual_units) AS actual_total",
    )
    publish_model(store, asdict(model), metrics.first().asDict())
    return forecasts
