"""Customer churn and spend prediction.

Models are trained on a customer snapshot taken one horizon before the cutoff, so all training
labels are fully observed by the cutoff. Outcomes after the cutoff are used only for evaluation.
"""

import logging
from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from martwright.learning import linear
from martwright.learning.features import build_labelled_examples
from martwright.operators.skew import find_hot_keys, lookup_join
from martwright.session import run_concurrently, create_small_df
from martwright.sources.schemas import CHANNELS, SEGMENTS, TIERS
from martwright.sources.scratch import checkpoint_df, staged
from martwright.sources.tables import Namespace, Table

log = logging.getLogger(__name__)

HORIZON_DAYS = 90

# Counts and amounts are log-transformed so that a very large account does not dominate the fit.
# Categories are one-hot encoded, with the first code of each list as the reference level.
FEATURES = {
    "recency": "ln(1 + recency_days)",
    "tenure": "ln(30 + tenure_days)",
    "orders": "ln(order_count)",
    "recent_orders": "ln(1 + order_count_90d)",
    "order_value": "ln(1 + greatest(spend_amount, 0) / order_count)",
    "orders_overdue": "ln(1 + recency_days * order_count / (30 + tenure_days - recency_days))",
    **{f"segment_{code}": f"int(segment <=> '{code}')" for code in SEGMENTS[1:]},
    **{f"tier_{code}": f"int(tier <=> '{code}')" for code in TIERS[1:]},
    **{f"channel_{code}": f"int(main_channel <=> '{code}')" for code in CHANNELS[1:]},
}


def _build_training_and_scoring_sets(
    sales: DataFrame, customer_extracts: DataFrame, cutoff: date, horizon_days: int
) -> list[DataFrame]:
    """Build the training set one horizon before the cutoff and the scoring set at the cutoff."""
    train_cutoff = cutoff - timedelta(horizon_days)
    with staged(
        sales.select("customer_id", "order_date", "channel", "total_amount")
    ) as staged_df:
        return run_concurrently(
            sales.sparkSession,
            lambda: checkpoint_df(
                build_labelled_examples(
                    staged_df, customer_extracts, train_cutoff, horizon_days
                )
            ),
            lambda: checkpoint_df(
                build_labelled_examples(
                    staged_df, customer_extracts, cutoff, horizon_days
                )
            ),
        )


def predict_churn(
    target: Namespace,
    sales: DataFrame,
    customer_extracts: DataFrame,
    cutoff: date,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Predict each customer's `churn_probability` (no sale within `horizon_days` from the cutoff).

    Writes the `churn_model`, `churn_scores` and `churn_quality` tables and returns the scores.
    """
    train_df, scoring_df = _build_training_and_scoring_sets(
        sales, customer_extracts, cutoff, horizon_days
    )
    model = linear.fit_logistic_regression(train_df, FEATURES, "has_churned")
    scores = scoring_df.select(
        "customer_id", "has_churned", model.prediction().alias("churn_probability")
    )
    run_concurrently(
        target.spark,
        lambda: linear.store_models(target["churn_model"], {"churns": model}),
        lambda: target["churn_scores"].replace(scores),
        lambda: _store_metrics(target["churn_quality"], churn_quality(scores)),
    )
    return target["churn_scores"].read()


def predict_spend(
    target: Namespace,
    sales: DataFrame,
    customer_extracts: DataFrame,
    cutoff: date,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Predict each customer's spend (`predicted_amount`) within `horizon_days` from the cutoff.

    Most customers spend nothing, so this uses a hurdle model: the probability of any spend times
    the expected amount given a spend. Writes the `spend_model`, `spend_scores` and `spend_quality`
    tables and returns the scores.
    """
    train_df, scoring_df = _build_training_and_scoring_sets(
        sales, customer_extracts, cutoff, horizon_days
    )
    propensity_model, amount_model = run_concurrently(
        target.spark,
        lambda: linear.fit_logistic_regression(train_df, FEATURES, "actual_amount > 0"),
        lambda: linear.fit_log_linear_regression(train_df, FEATURES, "actual_amount"),
    )
    scores = scoring_df.select(
        "customer_id",
        col("spend_amount").alias("past_amount"),
        "actual_amount",
        (propensity_model.prediction() * amount_model.prediction()).alias(
            "predicted_amount"
        ),
    )
    run_concurrently(
        target.spark,
        lambda: linear.store_models(
            target["spend_model"], {"spends": propensity_model, "amount": amount_model}
        ),
        lambda: target["spend_scores"].replace(scores),
        lambda: _store_metrics(target["spend_quality"], spend_quality(scores)),
    )
    return target["spend_scores"].read()


def churn_quality(scores: DataFrame) -> dict[str, float | None]:
    """Compute calibration metrics for churn scores, plus ROC AUC if both classes are present."""
    labelled_df = scores.selectExpr(
        "double(has_churned) AS label", "churn_probability AS score"
    )
    summary_df = labelled_df.selectExpr(
        "avg(label) AS churned_share", "avg(score) AS mean_probability"
    )
    metrics = summary_df.first().asDict()
    if 0 < (metrics["churned_share"] or 0) < 1:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
        metrics["area_under_roc"] = evaluator.evaluate(labelled_df)
    return metrics


def spend_quality(scores: DataFrame) -> dict[str, float | None]:
    """Compute the spend model's MAE and Spearman correlation, and the MAE of a mean baseline."""
    amounts_df = scores.selectExpr(
        "double(actual_amount) AS actual", "predicted_amount AS predicted"
    )
    errors_df = amounts_df.withColumn(
        "mean", amounts_df.selectExpr("avg(actual)").scalar()
    ).selectExpr(
        "avg(abs(actual - predicted)) AS mean_absolute_error",
        "avg(abs(actual - mean)) AS baseline_absolute_error",
    )
    return {
        **errors_df.first().asDict(),
        "spearman_correlation": _spearman_correlation(amounts_df),
    }


def _spearman_correlation(df: DataFrame) -> float | None:
    """Return the exact Spearman correlation of two columns, or None if either is constant."""
    ranked_df = df
    for column in df.columns:
        ranked_df = lookup_join(
            ranked_df, column, _mean_ranks(df, column), hot=find_hot_keys(df, column)
        )
    x_rank, y_rank = (f"{column}_rank" for column in df.columns)
    stddev_product = f"stddev_pop({x_rank}) * stddev_pop({y_rank})"
    return ranked_df.selectExpr(
        f"try_divide(covar_pop({x_rank}, {y_rank}), {stddev_product})"
    ).first()[0]


def _mean_ranks(df: DataFrame, column: str) -> DataFrame:
    """Return the rank of each distinct value, minus 0.5. Ties get their average rank.

    Spark ML ranks by sorting rows, which skews all zero-spend customers into one task. Instead,
    values are counted first and sorted within 1% log-scale buckets, so only the bucket totals
    pass through a single task.
    """
    bucket = expr(f"ceil(100 * signum({column}) * ln(1 + abs({column})))")
    value_counts = (
        df.groupBy(column).agg(count("*").alias("ties")).withColumn("step", bucket)
    )
    bucket_offsets = (
        value_counts.groupBy("step")
        .agg(F.sum("ties").alias("size"))
        .selectExpr("step", "sum(size) OVER (ORDER BY step) - size AS below")
    )
    rank_expr = (
        f"below + sum(ties) OVER (PARTITION BY step ORDER BY {column}) - ties / 2"
    )
    return value_counts.join(bucket_offsets, "step").selectExpr(
        column, f"{rank_expr} AS {column}_rank"
    )


def _store_metrics(table: Table, metrics: Mapping[str, float | None]) -> None:
    log.info("Quality after the cutoff: %s", metrics)
    metrics_df = create_small_df(
        table.spark, metrics.items(), "metric string, value double"
    )
    table.replace(metrics_df.coalesce(1))
