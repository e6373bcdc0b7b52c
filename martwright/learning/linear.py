"""Generalized linear models, trained with Spark ML and persisted as a table of weights.

Scoring is a plain column expression, so it needs neither Spark ML nor Python on the executors.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import compress

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr

from martwright.session import create_small_df
from martwright.sources.tables import Table

# Feature name -> SQL expression, which must never evaluate to null.
Features = Mapping[str, str]

MODEL_SCHEMA = (
    "model string, family string, term string, expression string, weight double"
)

MIN_RIDGE = 0.001
# Prevents exp() from overflowing on inputs far outside the training range.
MAX_SCORE = 50


@dataclass(frozen=True)
class LinearModel:
    """A fitted model. `terms` maps names to (SQL expression, weight); the intercept's SQL is 1."""

    family: str
    terms: Mapping[str, tuple[str, float]]

    def prediction(self) -> Column:
        """Return a probability for the 'binomial' family, or a positive mean for 'lognormal'."""
        score = " + ".join(
            f"{weight:.17e} * ({sql})" for sql, weight in self.terms.values()
        )
        clipped = f"greatest(least({score}, {MAX_SCORE}), -{MAX_SCORE})"
        is_binomial = self.family == "binomial"
        return expr(f"1 / (1 + exp(-{clipped}))" if is_binomial else f"exp({clipped})")


def fit_logistic_regression(
    df: DataFrame, features: Features, label_sql: str
) -> LinearModel:
    """Fit a logistic regression for the probability that the predicate `label_sql` is true."""
    return _fit(df, features, f"double({label_sql})", "binomial")


def fit_log_linear_regression(
    df: DataFrame, features: Features, label_sql: str
) -> LinearModel:
    """Fit a model for the mean of positive labels. The log transform limits outlier influence."""
    return _fit(
        df.filter(f"{label_sql} > 0"), features, f"ln({label_sql})", "lognormal"
    )


def _fit(df: DataFrame, features: Features, label_sql: str, family: str) -> LinearModel:
    """Fit by least squares (IRLS for 'binomial'). Each iteration only aggregates a small matrix.

    Regularization is stronger for smaller training sets. With too few examples or no variance,
    fall back to an intercept-only model.
    """
    row_count, label_mean, label_varies, *feature_varies = df.selectExpr(
        "count(*)",
        f"avg({label_sql})",
        *[f"min({x}) < max({x})" for x in (label_sql, *features.values())],
    ).first()
    varying_features = dict(compress(features.items(), feature_varies))
    if not (label_varies and 0 < len(varying_features) < row_count):
        return LinearModel(
            family, {"intercept": ("1", _baseline_score(family, row_count, label_mean))}
        )

    vector = array_to_vector(
        array(*[expr(f"double({sql})") for sql in varying_features.values()])
    )
    training_df = df.select(expr(f"{label_sql} AS label"), vector.alias("features"))
    model = GeneralizedLinearRegression(
        family="binomial" if family == "binomial" else "gaussian",
        regParam=max(MIN_RIDGE, 1 / row_count),
        tol=1e-3,
    ).fit(training_df)
    intercept = model.intercept
    if family == "lognormal":
        # exp(prediction) is the median; add half the residual variance to estimate the mean.
        correction_df = model.transform(training_df).selectExpr(
            "var_pop(label - prediction) / 2"
        )
        intercept += correction_df.first()[0]
    weights = model.coefficients.toArray().tolist()
    terms = {
        name: (sql, weight)
        for (name, sql), weight in zip(varying_features.items(), weights)
    }
    return LinearModel(family, {"intercept": ("1", intercept), **terms})


def _baseline_score(family: str, row_count: int, label_mean: float | None) -> float:
    if family == "lognormal":
        return -float(MAX_SCORE) if label_mean is None else label_mean
    positive_count = (label_mean or 0) * row_count
    return math.log((positive_count + 1) / (row_count - positive_count + 1))


def store_models(table: Table, models: Mapping[str, LinearModel]) -> None:
    rows = [
        (name, model.family, term, sql, weight)
        for name, model in models.items()
        for term, (sql, weight) in model.terms.items()
    ]
    table.replace(create_small_df(table.spark, rows, MODEL_SCHEMA).coalesce(1))


def load_models(table: Table) -> dict[str, LinearModel]:
    models: dict[str, LinearModel] = {}
    for name, family, term, sql, weight in table.read().collect():
        models.setdefault(name, LinearModel(family, {})).terms[term] = (sql, weight)
    return models
