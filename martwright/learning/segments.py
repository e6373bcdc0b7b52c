"""Customer segmentation using k-means on recency, frequency and monetary (RFM) features."""

import math
from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, array_position, expr

from martwright.functions import total
from martwright.session import run_concurrently, create_small_df
from martwright.sources.scratch import checkpoint_df
from martwright.sources.tables import Namespace

MEASURES = ("recency_days", "order_count", "spend_amount")
CENTROID_SCHEMA = """cluster_id int, measure string, centre double,
                   log_mean double, log_deviation double, typical_value double"""


def cluster_customers(
    target: Namespace,
    sales: DataFrame,
    as_of: date,
    n_clusters: int = 4,
    n_init: int = 3,
) -> DataFrame:
    """Assign a `cluster_id` to every customer with a sale before `as_of`.

    Features are log-transformed and standardised, and the lowest-cost model of `n_init` runs is
    used. Clusters are numbered by ascending centroid spend. Writes the `value_cluster_centres`
    and `value_clusters` tables and returns the latter.
    """
    rfm_df = checkpoint_df(
        sales.filter(f"customer_id IS NOT NULL AND order_date < DATE '{as_of}'")
        .groupBy("customer_id")
        .agg(
            expr(f"datediff(DATE '{as_of}', max(order_date)) AS recency_days"),
            expr("count(*) AS order_count"),
            total("total_amount").alias("spend_amount"),
        )
    )
    log_exprs = [f"ln(1 + greatest({name}, 0))" for name in MEASURES]
    moments = rfm_df.selectExpr(
        *[f"struct(avg({x}), stddev_pop({x}))" for x in log_exprs]
    ).first()
    scaling_params = [(mean or 0.0, stddev or 1.0) for mean, stddev in moments]
    features = [
        (expr(x) - mean) / stddev
        for x, (mean, stddev) in zip(log_exprs, scaling_params)
    ]

    if any(stddev for _, stddev in moments):
        centroids = _fit_best_centroids(rfm_df, features, n_clusters, n_init)
    else:
        centroids = [[0.0] * len(MEASURES)]
    centroid_rows = [
        (cluster_id, measure, value, mean, stddev, math.expm1(mean + value * stddev))
        for cluster_id, centroid in enumerate(centroids)
        for measure, value, (mean, stddev) in zip(MEASURES, centroid, scaling_params)
    ]
    spark = target.spark
    run_concurrently(
        spark,
        lambda: target["value_cluster_centres"].replace(
            create_small_df(spark, centroid_rows, CENTROID_SCHEMA).coalesce(1)
        ),
        lambda: target["value_clusters"].replace(
            rfm_df.withColumn(
                "cluster_id", _nearest_centroid_index(features, centroids)
            )
        ),
    )
    return target["value_clusters"].read()


def _fit_best_centroids(
    rfm_df: DataFrame, features: list[Column], n_clusters: int, n_init: int
) -> list[list[float]]:
    features_df = rfm_df.select(array_to_vector(array(*features)).alias("features"))
    estimators = [KMeans(k=n_clusters, seed=seed, tol=0.02) for seed in range(n_init)]
    models = run_concurrently(
        rfm_df.sparkSession,
        *[partial(kmeans.fit, features_df) for kmeans in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(
        (centroid.tolist() for centroid in best_model.clusterCenters()),
        key=lambda c: c[::-1],
    )


def _nearest_centroid_index(
    features: list[Column], centroids: list[list[float]]
) -> Column:
    distances = array(
        *[
            sum((x - c) ** 2 for x, c in zip(features, centroid))
            for centroid in centroids
        ]
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")
