"""Generalised linear models that are fitted by MLlib and scored as plain column expressions."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, exp, expr, lit

from tillstar.storage.workspace import materialize

logger = logging.getLogger(__name__)

Family = Literal["binomial", "poisson"]


@dataclass(frozen=True)
class LinearModel:
    """A fitted model that can be saved as JSON and restored with ``LinearModel(**params)``.

    Attributes:
        weights: Coefficients keyed by each feature's SQL expression.
    """

    family: Family
    intercept: float
    weights: Mapping[str, float]

    def prediction(self) -> Column:
        """Return the predicted probability (binomial) or positive rate (Poisson) as a column."""
        terms = (expr(feature) * weight for feature, weight in self.weights.items())
        linear_predictor = sum(terms, lit(self.intercept))
        return (
            1 / (1 + exp(-linear_predictor))
            if self.family == "binomial"
            else exp(linear_predictor)
        )


def fit_linear_model(
    df: DataFrame,
    family: Family,
    features: Sequence[str],
    label: Column,
    weight: Column | None = None,
    reg_param: float = 1e-3,
    max_passes: int = 25,
) -> LinearModel:
    """Fit a GLM by iteratively reweighted least squares, which needs few passes over the data.

    Empty input yields a neutral model that predicts a probability of 0.5 or a rate of 1. If the
    fit has not converged after ``max_passes``, a warning is logged and the model is still returned.
    """
    train_df = materialize(
        df.select(
            array_to_vector(array(*(expr(f"double({f})") for f in features))).alias(
                "features"
            ),
            label.cast("double").alias("label"),
            lit(1.0 if weight is None else weight).alias("weight"),
        )
    )
    if train_df.isEmpty():
        return LinearModel(family, 0.0, dict.fromkeys(features, 0.0))
    model = GeneralizedLinearRegression(
        family=family,
        weightCol="weight",
        regParam=reg_param,
        maxIter=max_passes,
        tol=1e-4,
    ).fit(train_df)
    if model.summary.numIterations >= max_passes:
        logger.warning(
            "The %s regression has not converged in %d passes", family, max_passes
        )
    weights = dict(zip(features, map(float, model.coefficients.toArray())))
    return LinearModel(family, model.intercept, weights)
