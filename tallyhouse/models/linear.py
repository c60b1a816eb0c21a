"""Linear models, fitted with Spark ML and applied as plain column expressions.

Features are SQL expressions over the input columns; null features are imputed as 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A small ridge penalty keeps the fit well-defined when features are constant or collinear.
_RIDGE_PENALTY = 1e-3
# Distributed floating-point sums vary between runs, so round the coefficients for reproducibility.
_WEIGHT_DECIMALS = 6


def fit_linear_regression(
    train_df: DataFrame, features: Sequence[str], label: str, weight: str = "1"
) -> Column:
    """Fit weighted least squares, ignoring null labels, and return the prediction column."""
    examples, constant_prediction = _prepare_training_data(
        train_df, features, label, weight
    )
    if constant_prediction is not None:
        return F.lit(constant_prediction)
    model = LinearRegression(regParam=_RIDGE_PENALTY, weightCol="weight").fit(examples)
    return _linear_predictor(model, features)


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[str], label: str
) -> Column:
    """Fit a logistic regression on a boolean label and return the positive-class probability."""
    examples, constant_prediction = _prepare_training_data(train_df, features, label)
    if constant_prediction is not None:
        return F.lit(constant_prediction)
    model = LogisticRegression(regParam=_RIDGE_PENALTY, maxIter=50, tol=1e-5).fit(
        examples
    )
    return 1 / (1 + F.exp(-_linear_predictor(model, features)))


def _prepare_training_data(
    train_df: DataFrame, features: Sequence[str], label: str, weight: str = "1"
) -> tuple[DataFrame, float | None]:
    """Return labelled feature vectors, and a constant prediction if labels are equal or absent."""
    feature_array = F.expr(f"array({', '.join(map(_numeric_feature_sql, features))})")
    examples = train_df.select(
        array_to_vector(feature_array).alias("features"),
        F.expr(f"double({label}) AS label"),
        F.expr(f"double({weight}) AS weight"),
    ).where("label IS NOT NULL")
    min_label, max_label = examples.selectExpr("min(label)", "max(label)").collect()[0]
    return examples, (min_label or 0.0) if min_label == max_label else None


def _linear_predictor(model, features: Sequence[str]) -> Column:
    weights = [model.intercept, *model.coefficients]
    terms = (
        f"{weight:.{_WEIGHT_DECIMALS}f}D * {_numeric_feature_sql(feature)}"
        for weight, feature in zip(weights, ["1", *features], strict=True)
    )
    return F.expr(" + ".join(terms))


def _numeric_feature_sql(feature: str) -> str:
    return f"coalesce(double({feature}), 0D)"
