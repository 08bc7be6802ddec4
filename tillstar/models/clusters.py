"""Customer segmentation by k-means on RFM metrics, as an alternative to rule-based segments."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillstar.analysis import rfm
from tillstar.conventions import REPORT_DATE
from tillstar.models.evaluation import publish_model
from tillstar.registry import query
from tillstar.storage.store import Store
from tillstar.storage.workspace import materialize, new_folder

# All three metrics are heavy-tailed, so they are compared on a log scale.
_LOG_METRICS = [f"log1p(greatest(double({metric}), 0))" for metric in rfm.METRICS]


@dataclass(frozen=True)
class ClusterModel:
    """Mean and standard deviation of each log metric, plus the standardised cluster centres."""

    means: Sequence[float]
    deviations: Sequence[float]
    centres: Sequence[Sequence[float]] = ()

    def position(self) -> Column:
        """Return a customer's standardised feature array. Zero-variance metrics map to 0."""
        feature_stats = zip(_LOG_METRICS, self.means, self.deviations)
        scaled = [
            f"({x} - {mean!r}D) / {sd!r}D" if sd else "0D"
            for x, mean, sd in feature_stats
        ]
        return expr(f"array({', '.join(scaled)})")

    def assign(self, customers: DataFrame) -> DataFrame:
        """Add the index of the nearest centre as ``cluster``, and the ``distance`` to it."""
        distance_exprs = (
            " + ".join(
                f"pow(point[{axis}] - {value!r}D, 2)"
                for axis, value in enumerate(centre)
            )
            for centre in self.centres
        )
        squared = expr(f"CAST(array({', '.join(distance_exprs)}) AS array<double>)")
        distances_df = customers.withColumn("point", self.position()).withColumn(
            "squared", squared
        )
        return distances_df.selectExpr(
            *customers.columns,
            "int(array_position(squared, array_min(squared)) - 1) AS cluster",
            "sqrt(array_min(squared)) AS distance",
        )


def fit_clusters(customers: DataFrame, k: int = 6, seed: int = 42) -> ClusterModel:
    """Fit k-means on materialized RFM metrics, capping ``k`` at the number of distinct points."""
    means = ", ".join(f"nvl(avg({x}), 0)" for x in _LOG_METRICS)
    stddevs = ", ".join(
        f"if(min({x}) < max({x}), stddev_pop({x}), 0)" for x in _LOG_METRICS
    )
    model = ClusterModel(
        *customers.selectExpr(f"array({means})", f"array({stddevs})").first()
    )

    # Deduplicate identical feature vectors into weighted points so initial centres are distinct.
    distinct = customers.groupBy(model.position().alias("point")).count()
    points = materialize(
        distinct.select(array_to_vector("point").alias("features"), "count")
    )
    sample = points.take(k + 1)
    if len(sample) <= k:
        return replace(
            model, centres=sorted(row.features.toArray().tolist() for row in sample)
        )
    kmeans = KMeans(k=k, seed=seed, weightCol="count", tol=0.01)
    centres = kmeans.fit(points).clusterCenters()
    if len(centres) < k:
        # The default k-means|| init can yield fewer than k centres; random init cannot.
        centres = kmeans.setInitMode("random").fit(points).clusterCenters()
    return replace(model, centres=sorted(centre.tolist() for centre in centres))


@query
def rfm_clusters(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Cluster customers into six segments by recency, frequency and monetary value."""
    customers = materialize(rfm.rfm_metrics(spark, data_dir, as_of).drop("segment"))
    model = fit_clusters(customers)
    assignments = model.assign(customers)
    metrics = assignments.selectExpr(
        "avg(distance * distance) AS mean_squared_distance"
    ).first()
    store = Store(spark, target or new_folder(spark, "clusters"))
    publish_model(store, asdict(model), metrics.asDict())
    return assignments
