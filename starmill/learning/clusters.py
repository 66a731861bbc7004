"""Customer segmentation by purchase behavior using k-means."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.operators.staging import materialize
from starmill.plans.reports import customer_totals
from starmill.plans.star import Star

FEATURES = ["recency", "total_orders", "total_sales", "lifespan"]


def cluster_customers(
    star: Star, as_of: date, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Return each purchasing customer's k-means cluster and distance to the cluster mean.

    Recency, order count, sales and lifespan are log-transformed and standardized so that no
    feature dominates because of its scale. Too few distinct points result in fewer clusters.
    """
    totals_df = customer_totals(star, as_of).filter(F.col("customer_key").isNotNull())
    log_features = (
        F.log1p(F.greatest(name, F.lit(0))).alias(name) for name in FEATURES
    )
    features_df = _standardize_features(
        materialize(totals_df.select("customer_key", *log_features))
    )

    centroids = _fit_centroids(features_df, num_clusters, seed)
    distances = (
        F.struct(
            _distance(centroid).alias("distance"), F.lit(cluster_id).alias("cluster_id")
        )
        for cluster_id, centroid in enumerate(centroids)
    )
    assigned_df = features_df.withColumn(
        "cluster_id", F.array_min(F.array(*distances))["cluster_id"]
    )
    means_df = assigned_df.groupBy("cluster_id").agg(
        F.array(*map(F.avg, FEATURES)).alias("mean")
    )
    return assigned_df.join(F.broadcast(means_df), "cluster_id").select(
        "customer_key", "cluster_id", _distance(F.col("mean")).alias("distance")
    )


def _standardize_features(features_df: DataFrame) -> DataFrame:
    """Scale each feature to zero mean and unit variance. Constant features become 0."""
    agg_exprs = (
        F.struct(F.avg(name), F.stddev_pop(name), F.min(name) < F.max(name))
        for name in FEATURES
    )
    feature_stats = zip(FEATURES, features_df.agg(*agg_exprs).first(), strict=True)
    return features_df.withColumns(
        {
            name: (F.col(name) - mean) / stddev if has_variance else F.lit(0.0)
            for name, (mean, stddev, has_variance) in feature_stats
        }
    )


def _fit_centroids(
    features_df: DataFrame, num_clusters: int, seed: int
) -> list[list[float]]:
    """Fit k-means and return the centroids, most recently active first."""
    if features_df.isEmpty():
        return [[0.0] * len(FEATURES)]
    vectors_df = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        features_df
    )
    # The block solver fails when there are fewer distinct points than clusters.
    model = KMeans(k=num_clusters, seed=seed, maxIter=50, tol=0.01, solver="row").fit(
        vectors_df
    )
    return sorted(centroid.tolist() for centroid in model.clusterCenters())


def _distance(centroid: Column | list[float]) -> Column:
    diffs = (F.col(name) - centroid[i] for i, name in enumerate(FEATURES))
    return F.sqrt(sum((diff * diff for diff in diffs), F.lit(0.0)))
