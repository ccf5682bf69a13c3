"""Generalised linear models, fitted by MLlib and applied as plain column expressions."""

from collections.abc import Mapping

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, least, lit, zeroifnull

from meterhouse.functions.aggregates import alias_columns
from meterhouse.sources.scratch import materialize

# A small L2 penalty keeps the fit solvable with constant or collinear features.
_RIDGE = 1e-4
# Round coefficients so scores do not depend on task completion order.
_COEFFICIENT_DECIMALS = 5


def fit_linear_regression(
    df: DataFrame, features: Mapping[str, Column], label: Column, fallback: float
) -> Column:
    """Fit ``label`` on ``features`` by least squares and return the prediction expression."""
    training_df = _build_training_table(df, features, label, lit(1.0))
    min_label, max_label = training_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return lit(fallback if min_label is None else min_label)
    predictor = _fit_linear_predictor(training_df, features, "gaussian")
    return greatest(lit(min_label), least(lit(max_label), predictor))


def fit_logistic_regression(
    df: DataFrame, features: Mapping[str, Column], hits: Column, trials: Column
) -> Column:
    """Fit a logistic regression where each row has ``hits`` successes out of ``trials``.

    If the training data is empty or has only one class, return the Laplace-smoothed base rate.
    """
    training_df = materialize(
        _build_training_table(df, features, hits / trials, trials)
    )
    totals_df = training_df.agg(F.sum(col("label") * col("weight")), F.sum("weight"))
    n_hits, n_trials = totals_df.toDF("hits", "trials").fillna(0).first()
    if n_hits in (0, n_trials):
        return lit((n_hits + 1) / (n_trials + 2))
    return 1 / (1 + exp(-_fit_linear_predictor(training_df, features, "binomial")))


def smoothed_mean(
    total: Column, count: Column, prior: Column | float, prior_weight: float
) -> Column:
    """Shrink a mean toward ``prior`` with ``prior_weight`` pseudo-counts. Nulls count as zero."""
    return (zeroifnull(total) + prior_weight * prior) / (
        zeroifnull(count) + prior_weight
    )


def _build_training_table(
    df: DataFrame, features: Mapping[str, Column], label: Column, weight: Column
) -> DataFrame:
    columns = {**features, "label": label, "weight": weight}
    return df.select(
        alias_columns({name: value.cast("double") for name, value in columns.items()})
    )


def _fit_linear_predictor(
    training_df: DataFrame, features: Mapping[str, Column], family: str
) -> Column:
    assembled_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(training_df)
    model = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=_RIDGE, tol=1e-3
    ).fit(assembled_df)
    terms = (
        round(float(coefficient), _COEFFICIENT_DECIMALS) * feature.cast("double")
        for coefficient, feature in zip(model.coefficients, features.values())
    )
    return sum(terms, lit(round(model.intercept, _COEFFICIENT_DECIMALS)))
