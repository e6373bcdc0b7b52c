"""Evaluate the ML models against outcomes that were not available during training."""

from datetime import date
from decimal import Decimal

import numpy as np
import pytest

from martwright.learning import linear
from martwright.learning.features import build_labelled_examples
from martwright.learning.predictions import (
    HORIZON_DAYS,
    predict_churn,
    predict_spend,
    spend_quality,
)
from martwright.learning.queries import CUTOFF
from martwright.learning.segments import MEASURES, cluster_customers
from martwright.models.sales import current_sales
from martwright.plain_sql import render_sql
from martwright.sources.declared import Sources
from tests.support import (
    assert_same_rows,
    data_dir,
    expected_rows,
    order,
    collect_sorted,
    make_source_df,
)


@pytest.fixture(scope="module")
def inputs(spark):
    sources = Sources(spark, data_dir("sf0.1"))
    return current_sales(sources.read("raw_orders")), sources.read("customer_extracts")


@pytest.fixture(scope="module")
def outcomes():
    return expected_rows(render_sql("learning/buyer_outcomes"), data_dir("sf0.1"))


def test_churn_scores_meet_auc_and_calibration_thresholds(warehouse, inputs, outcomes):
    predictions_df = predict_churn(warehouse, *inputs, CUTOFF)
    assert_same_rows(
        collect_sorted(predictions_df, "customer_id", "has_churned"),
        [row[:2] for row in outcomes],
    )
    scores = predictions_df.toPandas()
    n_churned = scores.has_churned.sum()
    n_retained = (~scores.has_churned).sum()
    rank_sum = scores.churn_probability.rank()[scores.has_churned].sum()
    auc = (rank_sum - n_churned * (n_churned + 1) / 2) / (n_churned * n_retained)
    assert auc >= 0.80
    assert scores.churn_probability.mean() == pytest.approx(
        scores.has_churned.mean(), abs=0.10
    )
    metrics = dict(warehouse["churn_quality"].read().collect())
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.005)

    reloaded_model = linear.load_models(warehouse["churn_model"])["churns"]
    rescored_df = build_labelled_examples(*inputs, CUTOFF, HORIZON_DAYS).select(
        "customer_id", reloaded_model.prediction()
    )
    assert_same_rows(
        rescored_df.collect(),
        collect_sorted(predictions_df, "customer_id", "churn_probability"),
    )


def test_spend_predictions_beat_mean_baseline_without_data_leakage(
    warehouse, inputs, outcomes
):
    predictions_df = predict_spend(warehouse, *inputs, CUTOFF)
    expected = [(key, past, actual) for key, _, past, actual in outcomes]
    assert_same_rows(predictions_df.drop("predicted_amount").collect(), expected)
    scores = predictions_df.toPandas()
    actual = scores.actual_amount.astype(float)
    predicted = scores.predicted_amount
    correlation = actual.rank().corr(predicted.rank())
    metrics = dict(warehouse["spend_quality"].read().collect())
    assert correlation >= 0.5
    assert metrics["spearman_correlation"] == pytest.approx(correlation, abs=0.005)
    assert (actual - predicted).abs().mean() < (actual - actual.mean()).abs().mean()

    sales, extracts = inputs
    pre_cutoff_inputs = sales.where(f"order_date < '{CUTOFF}'"), extracts.where(
        f"extracted_at < '{CUTOFF}'"
    )
    pre_cutoff_scores = predict_spend(warehouse, *pre_cutoff_inputs, CUTOFF)
    assert dict(
        collect_sorted(pre_cutoff_scores, "customer_id", "predicted_amount")
    ) == pytest.approx(dict(zip(scores.customer_id, predicted)))


def test_spend_model_is_robust_to_outlier_and_missing_customer_data(
    spark, warehouse, inputs
):
    sales, extracts = inputs
    customer_id = (
        sales.where("order_date < '2025-01-01'")
        .selectExpr("max(customer_id)")
        .first()[0]
    )
    outlier = order(
        "typo",
        customer_id,
        order_date=date(2025, 8, 1),
        total_amount=Decimal("9999999999.99"),
    )
    sales_with_outlier = sales.union(make_source_df(spark, "raw_orders", [outlier]))
    scores = predict_spend(warehouse, sales_with_outlier, extracts.limit(0), CUTOFF)
    metrics = spend_quality(scores.where(scores.customer_id != customer_id))
    assert metrics["spearman_correlation"] >= 0.5
    assert metrics["mean_absolute_error"] < metrics["baseline_absolute_error"]


def test_value_clusters_have_low_within_cluster_variance(warehouse, inputs):
    clusters_df = cluster_customers(warehouse, inputs[0], date(2026, 1, 1))
    expected_measures = expected_rows(
        render_sql("learning/buyer_measures"), data_dir("sf0.1")
    )
    assert_same_rows(clusters_df.drop("cluster_id").collect(), expected_measures)
    buyers = clusters_df.toPandas()
    log_features = np.log1p(
        buyers[list(MEASURES)].astype(float).clip(lower=0)
    ).to_numpy()
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    labels = buyers.cluster_id.to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert ((points - centroids[labels]) ** 2).sum() <= 0.40 * (points**2).sum()
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.9
    assert warehouse["value_cluster_centres"].read().count() == 4 * len(MEASURES)


@pytest.mark.parametrize(
    "orders",
    [
        [],
        [
            order("a", total_amount=None),
            order("b", "c2", total_amount=Decimal(-5), channel=None),
        ],
    ],
    ids=["no buyers", "two odd buyers"],
)
def test_models_return_valid_scores_with_insufficient_data(spark, warehouse, orders):
    sales = make_source_df(spark, "raw_orders", orders)
    extracts = make_source_df(spark, "customer_extracts", [])
    churn_df = predict_churn(warehouse, sales, extracts, CUTOFF)
    spend_df = predict_spend(warehouse, sales, extracts, CUTOFF)
    clusters_df = cluster_customers(warehouse, sales, CUTOFF)
    assert churn_df.where("churn_probability BETWEEN 0 AND 1").count() == len(orders)
    assert spend_df.where("predicted_amount BETWEEN 0 AND 1").count() == len(orders)
    assert clusters_df.where("cluster_id BETWEEN 0 AND 3").count() == len(orders)
