"""Customer churn prediction."""

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillstar.models.evaluation import area_under_roc, publish_model
from tillstar.models.regression import LinearModel, fit_linear_model
from tillstar.models.snapshots import build_snapshots
from tillstar.registry import query
from tillstar.storage.store import Store
from tillstar.storage.workspace import new_folder
from tillstar.warehouse.lines import is_known_customer, is_sale, read_shop_lines

FEATURES = (
    "log1p(recency)",
    "log1p(tenure)",
    "ln(days)",
    "log1p(days_short)",
    "log1p(days_year)",
    # Recency relative to the customer's average interval between orders.
    "log1p(recency * days / (tenure - recency + 60))",
    "log1p(greatest(amount, 0) / days)",
)


def churn_probabilities(
    lines: DataFrame, cutoff: date, horizon: int = 60
) -> tuple[DataFrame, LinearModel]:
    """Predict each known customer's probability of no purchase in the next ``horizon`` days.

    Trains a logistic regression on earlier snapshots. ``churned`` is the observed outcome after
    ``cutoff``; data after the cutoff does not leak into the prediction.
    """
    sales = lines.filter(is_sale() & is_known_customer())
    snapshots = build_snapshots(sales, "customer_id", "revenue_cents", cutoff, horizon)
    churned = expr("int(days_next = 0)")
    model = fit_linear_model(snapshots.past(), "binomial", FEATURES, churned)
    predictions = snapshots.current().select(
        "customer_id",
        model.prediction().alias("churn_probability"),
        churned.alias("churned"),
    )
    return predictions, model


@query
def predict_churn(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: date = date(2011, 10, 10),
) -> DataFrame:
    """Train a 60-day churn model and evaluate it on the 60 days after the cutoff."""
    predictions, model = churn_probabilities(read_shop_lines(spark, data_dir), cutoff)
    auc = area_under_roc(predictions, "churn_probability", "churned", key="customer_id")
    store = Store(spark, target or new_folder(spark, "churn-model"))
    publish_model(store, asdict(model), {"area_under_roc": auc})
    return predictions
