"""Tests for holdout accuracy, temporal data leakage and model persistence."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, expr

from tests import samples
from tests.comparing import assert_same_rows, query_duckdb, collect_sorted_rows
from tillstar.analysis.rfm import METRICS
from tillstar.models import categories, churn, clusters, forecasts, recommendations
from tillstar.models.regression import LinearModel, fit_linear_model
from tillstar.storage.store import Store
from tillstar.warehouse.lines import read_shop_lines


def query_actuals(data_dir, entity, amount, cutoff, predicate):
    """Aggregate post-cutoff sales through 2011-12-09 for each entity with a sale by the cutoff."""
    query = f"""
        SELECT {entity},
               coalesce({amount} FILTER (full_date > '{cutoff}' AND full_date <= '2011-12-09'), 0)
        FROM sales WHERE {predicate} GROUP BY ALL HAVING min(full_date) <= '{cutoff}'"""
    return dict(query_duckdb(data_dir, query))


def test_churn_model_meets_auc_threshold_and_is_saved(spark, medium_tables, target):
    result = churn.predict_churn(spark, medium_tables, target).toPandas()
    is_known = "customer_id <> 'UNKNOWN'"
    sales = query_actuals(
        medium_tables, "customer_id", "count(*)", "2011-10-10", is_known
    )
    assert dict(zip(result.customer_id, result.churned)) == {
        c: n == 0 for c, n in sales.items()
    }

    retained, churned = (
        group.to_numpy() for _, group in result.groupby("churned").churn_probability
    )
    auc = (np.sign(churned[:, None] - retained).mean() + 1) / 2
    state = Store(spark, target).state
    assert auc >= 0.75 and state["scores"]["area_under_roc"] == pytest.approx(auc)
    assert list(LinearModel(**state["model"]).weights) == list(churn.FEATURES)


def test_customer_value_approximates_actual_ranking_and_total(
    spark, large_tables, target
):
    result = forecasts.predict_customer_value(spark, large_tables, target).toPandas()
    is_known = "customer_id <> 'UNKNOWN'"
    revenue = query_actuals(
        large_tables, "customer_id", "sum(revenue)", "2011-09-10", is_known
    )
    assert dict(zip(result.customer_id, result.actual_revenue)) == revenue

    predicted = result.predicted_revenue
    actual = result.actual_revenue.astype(float)
    correlation = predicted.rank().corr(actual.rank())
    assert correlation >= 0.35 and predicted.sum() == pytest.approx(
        actual.sum(), rel=0.35
    )
    assert Store(spark, target).state["scores"]["rank_correlation"] == pytest.approx(
        correlation
    )


def test_demand_forecast_beats_naive_four_week_baseline(spark, large_tables, target):
    result = forecasts.forecast_product_demand(spark, large_tables, target).toPandas()
    units = query_actuals(
        large_tables, "stock_code", "sum(quantity)", "2011-11-11", "NOT internal"
    )
    assert dict(zip(result.stock_code, result.actual_units)) == units
    baseline = query_duckdb(
        large_tables,
        """SELECT stock_code, sum(quantity) FROM sales
           WHERE NOT internal AND full_date BETWEEN '2011-10-15' AND '2011-11-11' GROUP BY ALL""",
    )
    assert Counter(dict(zip(result.stock_code, result.previous_units))) == Counter(
        dict(baseline)
    )

    error = (result.forecast_units - result.actual_units).abs().sum()
    assert error < (result.previous_units - result.actual_units).abs().sum()
    assert result.forecast_units.sum() == pytest.approx(
        result.actual_units.sum(), rel=0.3
    )
    assert Store(spark, target).state["scores"]["absolute_error"] == pytest.approx(
        error
    )


PREDICTORS = [
    churn.churn_probabilities,
    forecasts.customer_value,
    forecasts.product_demand,
]


@pytest.mark.parametrize("predict", PREDICTORS)
def test_rows_after_cutoff_do_not_leak_into_predictions(spark, awkward_tables, predict):
    lines_df = read_shop_lines(spark, awkward_tables)
    cutoff = date(2011, 9, 10)
    with_future, without_future = (
        {row[0]: row[1] for row in predict(input_df, cutoff)[0].collect()}
        for input_df in (lines_df, lines_df.where(col("full_date") <= cutoff))
    )
    assert with_future and with_future == pytest.approx(without_future, rel=1e-9)
    assert all(0 <= value < float("inf") for value in without_future.values())


@pytest.mark.parametrize("predict", PREDICTORS)
@pytest.mark.parametrize(
    "months", [[9], [1], range(1, 10)], ids=["new", "gone", "steady"]
)
def test_single_customer_input_produces_prediction(spark, predict, months):
    lines_df = samples.make_lines_df(
        spark, [{"invoicedate": datetime(2011, m, 9)} for m in months]
    )
    [prediction] = predict(lines_df, date(2011, 9, 10))[0].collect()
    assert 0 <= prediction[1] < 100


def make_fortnightly_sales(weeks, **fields):
    """Build identical fortnightly sales from about `weeks` weeks before 2011-09-10 to December."""
    end = datetime(2011, 12, 2)
    return [
        {"invoicedate": end - timedelta(weeks=n), **fields}
        for n in range(0, weeks + 12, 2)
    ]


def make_steady_sales():
    customers = (
        {"customerid": n, "stockcode": str(n), "quantity": 1 + n % 9}
        for n in range(1, 201)
    )
    return [
        line
        for customer in customers
        for line in make_fortnightly_sales(42, **customer)
    ]


def get_forecast_and_actual(spark, predict, rows, entity=None):
    result = predict(samples.make_lines_df(spark, rows), date(2011, 9, 10))[0].collect()
    matching_rows = [row for row in result if entity in (None, row[0])]
    return sum(row[1] for row in matching_rows), float(
        sum(row[-1] for row in matching_rows)
    )


@pytest.mark.parametrize("predict", PREDICTORS[1:])
def test_forecast_total_is_robust_to_single_old_sale(spark, predict):
    forecast, actual = get_forecast_and_actual(spark, predict, make_steady_sales())
    outlier = {"customerid": 1, "stockcode": "1", "invoicedate": datetime(2010, 3, 1)}
    assert forecast == pytest.approx(actual, rel=0.25)
    with_outlier, _ = get_forecast_and_actual(
        spark, predict, [*make_steady_sales(), outlier]
    )
    assert with_outlier == pytest.approx(forecast, rel=0.05)


@pytest.mark.parametrize("predict", PREDICTORS[1:])
def test_steady_wholesaler_forecast_is_within_factor_of_two(spark, predict):
    rows = make_steady_sales() + make_fortnightly_sales(
        104, customerid=999, stockcode="999", quantity=5000
    )
    forecast, actual = get_forecast_and_actual(spark, predict, rows, "999")
    assert actual / 2 < forecast < 2 * actual


def test_fit_logs_non_convergence(spark, caplog):
    fit_linear_model(
        spark.range(1, 50), "poisson", ["id"], expr("id * id % 17"), max_passes=1
    )
    assert "has not converged" in caplog.text


def test_customers_are_assigned_to_nearest_saved_centroid(spark, medium_tables, target):
    result = clusters.rfm_clusters(spark, medium_tables, target).toPandas()
    log_features = np.log1p(
        result[list(METRICS)].astype(float).clip(lower=0).to_numpy()
    )
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    centroids = np.array(
        clusters.ClusterModel(**Store(spark, target).state["model"]).centres
    )
    distances = np.linalg.norm(scaled_features[:, None] - centroids, axis=2)
    assert list(result.cluster) == list(distances.argmin(axis=1))
    assert list(result.distance) == pytest.approx(distances.min(axis=1))
    assert result.cluster.nunique() == 6 and (result.distance**2).mean() <= 1


@pytest.mark.parametrize("kinds, centres", [(1, 1), (3, 3), (7, 6)])
def test_cluster_count_is_capped_by_distinct_feature_vectors(
    spark, tmp_path, kinds, centres
):
    rows = [{"customerid": n + 1, "quantity": min(n + 1, kinds)} for n in range(40)]
    result = clusters.rfm_clusters(
        spark, samples.write_tables(tmp_path, invoice_lines=rows)
    )
    assert set(collect_sorted_rows(result, "cluster")) == {
        (cluster,) for cluster in range(centres)
    }


def test_category_model_is_accurate_and_case_insensitive_after_reload(
    spark, medium_tables, target
):
    result = categories.predict_product_category(
        spark, medium_tables, target
    ).toPandas()
    test = result[result.split == "test"]
    train = result[result.split == "train"]
    assert (result.known_category.isna() == (result.split == "unlabelled")).all()
    assert 0.12 <= len(test) / (len(test) + len(train)) <= 0.28
    assert set(result.predicted_category) <= set(train.known_category)

    state = Store(spark, target).state
    accuracy = (test.predicted_category == test.known_category).mean()
    assert accuracy >= 0.8 and state["scores"]["accuracy"] == pytest.approx(accuracy)
    input_df = spark.createDataFrame(
        pd.DataFrame({"description": ["Desk Lamp", "DESK LAMP", ""]})
    )
    predictions = (
        PipelineModel.load(state["model"]["path"]).transform(input_df).toPandas()
    )
    assert predictions.predicted_category[0] == predictions.predicted_category[1]


@pytest.mark.parametrize(
    "session, tables", [("spark", "medium_tables"), ("strained", "awkward_tables")]
)
def test_recommendations_match_brute_force_scoring(request, target, session, tables):
    session = request.getfixturevalue(session)
    tables = request.getfixturevalue(tables)
    result = collect_sorted_rows(
        recommendations.recommend_products(session, tables, target)
    )
    store = Store(session, target)
    customer_groups = dict(collect_sorted_rows(store.read_named("taste_groups")))

    history = defaultdict(set)
    holdout = set()
    popularity = defaultdict(Counter)
    for customer, code, is_train in query_duckdb(
        tables,
        """SELECT customer_id, stock_code, min(full_date) <= '2011-09-10' FROM sales
           WHERE customer_id <> 'UNKNOWN' AND NOT internal GROUP BY ALL""",
    ):
        if is_train:
            history[customer].add(code)
            popularity["all"][code] += 1
            popularity[customer_groups[customer]][code] += 1
        else:
            holdout.add((customer, code))
    volume = {
        g: counts.total() + recommendations.VOLUME_PRIOR
        for g, counts in popularity.items()
    }

    def recommend(customer, *groups):
        candidates = popularity["all"].keys() - history[customer]
        ranked = sorted(
            (-max(popularity[g][c] / volume[g] for g in groups), c) for c in candidates
        )
        return [
            (customer, rank, code, -score)
            for rank, (score, code) in enumerate(ranked[:10], 1)
        ]

    expected = [
        row
        for customer in history
        for row in recommend(customer, "all", customer_groups[customer])
    ]
    best_sellers = [row for customer in history for row in recommend(customer, "all")]
    assert_same_rows(result, expected)
    assert store.state["scores"] == {
        "hits": sum((customer, code) in holdout for customer, _, code, _ in expected),
        "best_seller_hits": sum(
            (customer, code) in holdout for customer, _, code, _ in best_sellers
        ),
    }


def test_recommendations_beat_best_seller_baseline(spark, large_tables, target):
    recommendations.recommend_products(spark, large_tables, target)
    scores = Store(spark, target).state["scores"]
    assert scores["hits"] > scores["best_seller_hits"]
