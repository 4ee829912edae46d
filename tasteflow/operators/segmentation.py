"""Rule-based user segmentation by activity and taste.

The threshold (mean activity) is a scalar subquery: Spark computes it once and
feeds it to the labelling projection as a value, so the plan stays lazy and
no driver round trip or join is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Segment labels by cluster number.
SEGMENTS = {0: "Loyal Enthusiasts", 1: "Critical Power-Users", 2: "Casual Viewers"}


def user_features(ratings: DataFrame) -> DataFrame:
    """Per user: mean star and number of rating rows."""
    return ratings.groupBy("user_id").agg(
        F.avg("rating").alias("avg_rating"),
        F.count(F.lit(1)).alias("rating_count"),
    )


def mean_activity(features: DataFrame) -> DataFrame:
    """Mean ``rating_count`` over the users present."""
    return features.agg(F.avg("rating_count").alias("mean_activity"))


def segment_users(features: DataFrame, high_rating: float = 4.0) -> DataFrame:
    """Adds ``cluster_name`` and ``cluster`` by fixed rules.

    Active (count above mean activity) users split by ``avg_rating`` at
    ``high_rating``; everyone else, including a count equal to the mean, is
    casual.
    """
    threshold = mean_activity(features).scalar()
    # The threshold is referenced once, so the subquery is planned once.
    flagged = features.select("user_id", "avg_rating", "rating_count", (F.col("rating_count") > threshold).alias("_active"))
    active = F.col("_active")
    cluster = F.when(active & (F.col("avg_rating") >= high_rating), 0).when(active, 1).otherwise(2)
    names = F.when(cluster == 0, SEGMENTS[0]).when(cluster == 1, SEGMENTS[1]).otherwise(SEGMENTS[2])
    return flagged.select(
        "user_id", "avg_rating", "rating_count", names.alias("cluster_name"), cluster.cast("int").alias("cluster")
    )


def segment_summary(segments: DataFrame) -> DataFrame:
    """Per non-empty segment: users, unweighted mean of means, mean count."""
    return (
        segments.groupBy("cluster", "cluster_name")
        .agg(
            F.count(F.lit(1)).alias("users_count"),
            F.avg("avg_rating").alias("cluster_avg_rating"),
            F.avg("rating_count").alias("cluster_avg_rating_count"),
        )
        .orderBy("cluster")
    )


def segment_demographics(segments: DataFrame, users: DataFrame) -> DataFrame:
    """Joined profile rows per (cluster, gender, age); users without a profile drop out."""
    return (
        segments.select("user_id", "cluster")
        .join(users.select("user_id", "gender", "age"), "user_id", "inner")
        .groupBy("cluster", "gender", "age")
        .agg(F.count(F.lit(1)).alias("users"))
    )


def segment_drift(ratings: DataFrame, high_rating: float = 4.0) -> DataFrame:
    """Segment sizes per calendar month, with each month's own threshold.

    For every month, users are labelled by the same rules over that month's
    ratings only, against that month's mean activity, so users moving between
    segments over time show up as changing sizes.  Columns: ``month, cluster,
    cluster_name, users``.
    """
    monthly = ratings.select(F.date_format("rating_date", "yyyy-MM").alias("month"), "user_id", "rating")
    features = monthly.groupBy("month", "user_id").agg(
        F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("rating_count")
    )
    thresholds = features.groupBy("month").agg(F.avg("rating_count").alias("_mean_activity"))
    active = F.col("rating_count") > F.col("_mean_activity")
    cluster = F.when(active & (F.col("avg_rating") >= high_rating), 0).when(active, 1).otherwise(2)
    names = F.when(cluster == 0, SEGMENTS[0]).when(cluster == 1, SEGMENTS[1]).otherwise(SEGMENTS[2])
    labelled = features.join(thresholds, "month").select("month", cluster.cast("int").alias("cluster"), names.alias("cluster_name"))
    return labelled.groupBy("month", "cluster", "cluster_name").agg(F.count(F.lit(1)).alias("users"))
