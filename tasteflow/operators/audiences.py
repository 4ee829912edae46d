"""How many users any two genres share, estimated from stored daily summaries.

A summary is a theta sketch of the users who rated a genre on one day.  Sketches
merge and intersect, and merging one twice changes nothing.  So a new
day is added by appending the summaries of its own ratings, also after a stop
part way, and no earlier rating is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasteflow.operators.cleaning import explode_genres

#: Base-2 logarithm of a sketch's entries: a relative error of about 1 %.
SKETCH_SIZE = 14


def add_daily_audiences(ratings: DataFrame, items: DataFrame, path: str) -> None:
    """Append one summary per ``rating_date`` and genre of ``ratings`` to the store at ``path``."""
    genres = explode_genres(items).select("item_id", "genre").distinct()
    rated = ratings.select("rating_date", "item_id", "user_id").join(genres, "item_id")
    rated.groupBy("rating_date", "genre").agg(F.theta_sketch_agg("user_id", SKETCH_SIZE).alias("audience")).write.mode("append").parquet(path)


def genre_overlap(spark: SparkSession, path: str) -> DataFrame:
    """Users in both and in at least one of two genres' audiences: ``genre_a, genre_b, approx_common, approx_either``."""
    whole = spark.read.parquet(path).groupBy("genre").agg(F.theta_union_agg("audience", SKETCH_SIZE).alias("audience"))
    a, b = (whole.select(F.col("genre").alias(f"genre_{side}"), F.col("audience").alias(side)) for side in "ab")
    common, either = F.theta_intersection("a", "b"), F.theta_union("a", "b", SKETCH_SIZE)
    return a.join(b, F.col("genre_a") < F.col("genre_b")).select(
        "genre_a", "genre_b", F.theta_sketch_estimate(common).alias("approx_common"), F.theta_sketch_estimate(either).alias("approx_either")
    )
