"""Linear models: fitted by MLlib, stored as a table of weights, applied as a column expression."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, exp, expr

from forgelens.operators.frames import create_literal_df
from forgelens.sinks.store import Snapshot, Transaction

INTERCEPT = "(intercept)"
RIDGE = 0.01


@dataclass(frozen=True)
class LinearModel:
    """A linear model with one weight per feature column, plus an intercept."""

    weights: Mapping[str, float]

    def value(self) -> Column:
        terms = (
            f"{w!r}D * {1 if name == INTERCEPT else name}"
            for name, w in self.weights.items()
        )
        return expr(" + ".join(terms))

    def probability(self) -> Column:
        return 1 / (1 + exp(-self.value()))


def fit_classifier(
    examples: DataFrame, features: Sequence[str], label: str
) -> LinearModel:
    """Fit logistic regression on a 0/1 label, or use smoothed log-odds if a class is missing."""
    n_total, n_positive = examples.agg(count("*"), count_if(col(label) == 1)).first()
    if n_positive in (0, n_total):
        return LinearModel(
            {INTERCEPT: math.log((n_positive + 1) / (n_total - n_positive + 1))}
        )
    estimator = LogisticRegression(labelCol=label, regParam=RIDGE, tol=1e-4)
    return _fit(estimator, examples, features, label)


def fit_regression(
    examples: DataFrame, features: Sequence[str], label: str
) -> LinearModel:
    """Fit ridge regression in one pass. A constant label yields an intercept-only model."""
    min_label, max_label = examples.agg(F.min(label), F.max(label)).first()
    if min_label == max_label:
        return LinearModel({INTERCEPT: float(min_label or 0)})
    estimator = LinearRegression(labelCol=label, regParam=RIDGE, solver="normal")
    return _fit(estimator, examples, features, label)


def save_models(transaction: Transaction, models: Mapping[str, LinearModel]) -> None:
    """Save named models to the ``weights`` table, replacing its contents."""
    rows = [
        (name, *weight)
        for name, model in models.items()
        for weight in model.weights.items()
    ]
    table = create_literal_df(
        transaction.spark, rows, "model string, feature string, weight double"
    )
    transaction.replace("weights", table)


def load_models(snapshot: Snapshot) -> dict[str, LinearModel]:
    """Load saved models. Collects one row per model and feature, regardless of training set size."""
    weights: dict[str, dict[str, float]] = {}
    for model, feature, weight in sorted(snapshot.read("weights").collect()):
        weights.setdefault(model, {})[feature] = weight
    return {
        model: LinearModel(model_weights) for model, model_weights in weights.items()
    }


def _fit(
    estimator: LogisticRegression | LinearRegression,
    examples: DataFrame,
    features: Sequence[str],
    label: str,
) -> LinearModel:
    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(examples)
    model = estimator.fit(assembled.select("features", label))
    weights = zip(features, map(float, model.coefficients.toArray()), strict=True)
    return LinearModel({INTERCEPT: model.intercept, **dict(weights)})
