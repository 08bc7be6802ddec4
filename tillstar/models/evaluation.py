"""Rank-based evaluation metrics and model persistence."""

import logging
from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from tillstar.operators.joins import lookup_all
from tillstar.operators.ordering import rank_distinct_values
from tillstar.session import run_concurrently
from tillstar.storage.store import Store
from tillstar.storage.workspace import materialize

logger = logging.getLogger(__name__)


def area_under_roc(
    df: DataFrame, score_col: str, label_col: str, key: str
) -> float | None:
    """Compute ROC AUC for 0/1 labels, or return None if either class is missing."""
    positives, negatives, rank_sum = (
        _with_mean_ranks(df, key, score_col)
        .selectExpr(
            f"sum({label_col})",
            f"sum(1 - {label_col})",
            f"sum({label_col} * {score_col}_rank)",
        )
        .first()
    )
    if not positives or not negatives:
        return None
    return 1 - (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def rank_correlation(df: DataFrame, x_col: str, y_col: str, key: str) -> float | None:
    """Compute Spearman's rank correlation, or return None if either column is constant."""
    stddev_product = f"stddev_pop({x_col}_rank) * stddev_pop({y_col}_rank)"
    correlation = f"try_divide(covar_pop({x_col}_rank, {y_col}_rank), {stddev_product})"
    return _with_mean_ranks(df, key, x_col, y_col).selectExpr(correlation).first()[0]


def publish_model(
    store: Store, model: Mapping[str, Any], metrics: Mapping[str, Any]
) -> None:
    """Commit a model's parameters and test metrics, with any tables staged in the same store."""
    logger.info("Model in %s scored %s", store.root, metrics)
    store.state.update(model=model, scores=metrics)
    store.commit()


def _with_mean_ranks(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Add a descending ``<column>_rank`` for each column, assigning ties their average rank."""

    def build_rank_lookup(column: str) -> tuple[DataFrame, list[str]]:
        mean_rank = f"rank + (ties - 1) / 2 AS {column}_rank"
        return materialize(
            rank_distinct_values(df, column).selectExpr(column, mean_rank)
        ), [column]

    rank_lookups = run_concurrently(
        df.sparkSession, *(partial(build_rank_lookup, column) for column in columns)
    )
    return lookup_all(df, rank_lookups, spread=[key])
