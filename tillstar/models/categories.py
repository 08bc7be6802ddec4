"""Predict missing product categories from product descriptions."""

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, pmod, when, xxhash64

from tillstar.models.evaluation import publish_model
from tillstar.registry import query
from tillstar.session import run_concurrently
from tillstar.sources.tables import current_catalog, read_table
from tillstar.storage.store import Store
from tillstar.storage.workspace import materialize, new_folder

# Number of feature hashing buckets, which bounds the model size regardless of vocabulary size.
WORD_BUCKETS = 2**15


def split_products(catalog: DataFrame, seed: int = 42) -> DataFrame:
    """Assign each current product a ``split``: 'unlabelled', 'test' (20% by hash) or 'train'."""
    is_test = pmod(xxhash64(lit(seed), "stock_code"), lit(5)) == 0
    split = (
        when(isnull("category"), "unlabelled").when(is_test, "test").otherwise("train")
    )
    return current_catalog(catalog.drop("list_price")).select(
        "stock_code",
        coalesce("description", lit("")).alias("description"),
        col("category").alias("known_category"),
        split.alias("split"),
    )


def fit_classifier(
    train_df: DataFrame, num_features: int = WORD_BUCKETS
) -> PipelineModel:
    """Fit a pipeline that adds ``predicted_category`` from lowercased ``description`` tokens.

    Naive Bayes trains in a single pass. Smoothing is kept low because most hash buckets are empty
    for a small catalog, and heavier smoothing would bias predictions towards large categories.
    """
    indexer = StringIndexer(inputCol="known_category", outputCol="label").fit(train_df)
    stages = [
        RegexTokenizer(
            inputCol="description", outputCol="words", pattern=r"[^\p{L}\p{M}\p{N}]+"
        ),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=num_features,
            binary=True,
        ),
        NaiveBayes(smoothing=0.01),
        IndexToString(
            inputCol="prediction", outputCol="predicted_category", labels=indexer.labels
        ),
    ]
    return Pipeline(stages=stages).fit(indexer.transform(train_df))


@query
def predict_product_category(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train a category classifier on catalog descriptions and evaluate it on a 20% holdout."""
    products = materialize(
        split_products(read_table(spark, data_dir, "product_catalog"))
    )
    train_df = products.filter("split = 'train'")
    store = Store(spark, target or new_folder(spark, "category-model"))
    columns = ("stock_code", "known_category", "split", "predicted_category")
    if train_df.isEmpty():
        publish_model(store, {"path": None}, {"accuracy": None})
        return products.withColumn("predicted_category", expr("string(NULL)")).select(
            *columns
        )

    model = fit_classifier(train_df)
    predictions = model.transform(products).select(*columns)
    accuracy = predictions.filter("split = 'test'").selectExpr(
        "avg(int(predicted_category = known_category)) AS accuracy"
    )
    path = f"{store.root}/classifier-{uuid.uuid4().hex}"
    metrics, _ = run_concurrently(spark, accuracy.first, lambda: model.save(path))
    publish_model(store, {"path": path}, metrics.asDict())
    return predictions
