"""Named queries over a folder of exports.

Every function takes ``(spark, folder)``, where ``folder`` holds
``ratings.parquet``, ``movie_lines.parquet`` and ``user_lines.parquet``, and
returns a DataFrame.  Queries that write tables use a catalog database of
their own per folder (see :func:`store_for`), so two folders never share a
table.
"""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasteflow import schemas
from tasteflow.config import fresh_state_dir
from tasteflow.operators import audiences, cleaning, histories, indexing, profiling, ranking, segmentation, serving
from tasteflow.plans import layers
from tasteflow.sources import lines
from tasteflow.sources.exports import Exports, read_movie_lines, read_ratings, read_user_lines
from tasteflow.sources.tables import Store

LOOKUP_USER = 1

#: 2018-01-01 UTC in epoch seconds.
TRAINED_UNTIL = 1514764800


def store_for(spark: SparkSession, folder: str, purpose: str = "") -> Store:
    """The catalog database holding the layer tables built from ``folder``.

    ``purpose`` gives a job its own database next to the shared one, for a
    flow that must start from an empty store.
    """
    norm = folder.rstrip("/") if "://" in folder else os.path.abspath(folder.rstrip("/"))
    slug = re.sub(r"[^A-Za-z0-9]+", "_", os.path.basename(norm)).strip("_").lower() or "exports"
    digest = hashlib.sha1(f"{norm}|{purpose}".encode()).hexdigest()[:8]
    suffix = f"_{purpose}" if purpose else ""
    return Store(spark, f"tasteflow_{slug}{suffix}_{digest}")


# ---------------------------------------------------------------- clean layer


def clean_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_ratings(read_ratings(spark, folder))


def clean_movies(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_movies(read_movie_lines(spark, folder))


def clean_users(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_users(read_user_lines(spark, folder))


def drop_duplicate_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.drop_duplicate_rows(read_ratings(spark, folder))


def drop_incomplete_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.drop_incomplete_rows(read_ratings(spark, folder))


def cast_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.cast_ratings(read_ratings(spark, folder))


def cast_cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.cast_audit(read_ratings(spark, folder))


def explode_genres(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.explode_genres(clean_movies(spark, folder))


def quarantine_invalid_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return layers.quarantine_ratings(store_for(spark, folder, "quarantine"), read_ratings(spark, folder), read_movie_lines(spark, folder))


# ---------------------------------------------------------------- parsing and raw layer


def parse_movie_lines(spark: SparkSession, folder: str) -> DataFrame:
    return lines.parse_movie_lines(read_movie_lines(spark, folder))


def parse_movie_lines_as_text(spark: SparkSession, folder: str) -> DataFrame:
    return lines.parse_movie_lines_as_text(read_movie_lines(spark, folder))


def parse_user_lines(spark: SparkSession, folder: str) -> DataFrame:
    return lines.parse_user_lines(read_user_lines(spark, folder))


def quarantine_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return layers.malformed_export_lines(Exports.load(spark, folder))


def ingest_raw(spark: SparkSession, folder: str) -> DataFrame:
    return layers.ingest_raw(store_for(spark, folder, "ingest"), Exports.load(spark, folder))


def build_clean(spark: SparkSession, folder: str) -> DataFrame:
    store = store_for(spark, folder)
    layers.ingest_raw(store, Exports.load(spark, folder))
    return layers.build_clean(store)


def table_shapes(spark: SparkSession, folder: str) -> DataFrame:
    return (
        profiling.table_shape(read_ratings(spark, folder), "ratings", 4)
        .unionByName(profiling.table_shape(parse_movie_lines(spark, folder), "movies", 3))
        .unionByName(profiling.table_shape(parse_user_lines(spark, folder), "users", 5))
    )


def column_null_report(spark: SparkSession, folder: str) -> DataFrame:
    return (
        profiling.column_report(read_ratings(spark, folder), "ratings")
        .unionByName(profiling.column_report(parse_movie_lines(spark, folder).drop("line_no"), "movies"))
        .unionByName(profiling.column_report(parse_user_lines(spark, folder).drop("line_no"), "users"))
    )


def describe_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.describe_table(read_ratings(spark, folder))


def describe_users(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.describe_table(parse_user_lines(spark, folder).drop("line_no"))


def describe_movies(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.describe_table(parse_movie_lines(spark, folder).drop("line_no"))


def duplicate_ratings_report(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.duplicate_report(read_ratings(spark, folder))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.late_arrivals(read_ratings(spark, folder))


def orphan_ratings_report(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.orphan_report(clean_ratings(spark, folder), clean_users(spark, folder), clean_movies(spark, folder))


# ---------------------------------------------------------------- exploration


def rating_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.rating_cardinality(clean_ratings(spark, folder))


def approx_rating_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.approx_rating_cardinality(clean_ratings(spark, folder))


def genre_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Store the daily audiences, the last day's on its own, and compare all genres."""
    ratings, movies, path = clean_ratings(spark, folder), clean_movies(spark, folder), fresh_state_dir(spark, "genre-audiences")
    last_day = ratings.agg(F.max("rating_date")).first()[0]
    audiences.add_daily_audiences(ratings.where(F.col("rating_date") < F.lit(last_day)), movies, path)
    audiences.add_daily_audiences(ratings.where(F.col("rating_date") == F.lit(last_day)), movies, path)
    return audiences.genre_overlap(spark, path)


def rating_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return histories.rating_sessions(clean_ratings(spark, folder))


def next_movie_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return histories.next_item_transitions(clean_ratings(spark, folder))


# ---------------------------------------------------------------- segmentation and evaluation


def user_features(spark: SparkSession, folder: str) -> DataFrame:
    return segmentation.user_features(clean_ratings(spark, folder))


def mean_activity(spark: SparkSession, folder: str) -> DataFrame:
    return segmentation.mean_activity(user_features(spark, folder))


def segment_users(spark: SparkSession, folder: str) -> DataFrame:
    return segmentation.segment_users(user_features(spark, folder))


def segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    return segmentation.segment_summary(segment_users(spark, folder))


def segment_demographics(spark: SparkSession, folder: str) -> DataFrame:
    return segmentation.segment_demographics(segment_users(spark, folder), clean_users(spark, folder))


def segment_drift(spark: SparkSession, folder: str) -> DataFrame:
    return segmentation.segment_drift(clean_ratings(spark, folder))


def tune_explicit_als(spark: SparkSession, folder: str) -> DataFrame:
    return layers.tune_explicit_als(store_for(spark, folder), clean_ratings(spark, folder))


# ---------------------------------------------------------------- models and recommendations


def encode_ids(spark: SparkSession, folder: str) -> DataFrame:
    return indexing.encode_ids(indexing.rated_pairs(clean_ratings(spark, folder)))


def interaction_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return indexing.interaction_matrix(clean_ratings(spark, folder))


def recommend_unseen(spark: SparkSession, folder: str) -> DataFrame:
    return layers.recommend_all(clean_ratings(spark, folder))


def build_gold(spark: SparkSession, folder: str) -> DataFrame:
    store = store_for(spark, folder)
    store.write(clean_ratings(spark, folder), "clean_ratings")
    return layers.build_gold(store)


def fold_in_new_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Train and publish on the ratings before 2018, then give everyone who rated since then fresh picks."""
    store, ratings = store_for(spark, folder, "fold_in"), clean_ratings(spark, folder)
    store.write(ratings.where(F.col("ts") < TRAINED_UNTIL), "clean_ratings")
    layers.build_gold(store)
    return layers.fold_in_new_ratings(store, ratings, TRAINED_UNTIL)


def refresh_all(spark: SparkSession, folder: str) -> DataFrame:
    """The whole batch flow in a database of its own, so its metrics table holds only its own row."""
    return layers.refresh_all(store_for(spark, folder, "refresh"), Exports.load(spark, folder))


def evaluate_served_model(spark: SparkSession, folder: str) -> DataFrame:
    return layers.evaluate_served_model(store_for(spark, folder, "evaluation"), clean_ratings(spark, folder))


# ---------------------------------------------------------------- serving over the popularity lists


def popular_unseen_top5(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.popular_unseen(clean_ratings(spark, folder), schemas.TOP_N)


def popular_unseen_wide(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.widen_recommendations(popular_unseen_top5(spark, folder), schemas.TOP_N)


def publish_lookup_table(spark: SparkSession, folder: str) -> DataFrame:
    return layers.publish_lookup(store_for(spark, folder, "lookup"), popular_unseen_top5(spark, folder), parse_movie_lines(spark, folder))


def erase_closed_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the stored ratings and popularity picks, then erase the accounts without a profile."""
    store = store_for(spark, folder, "erasure")
    store.write(read_ratings(spark, folder), "raw_ratings")
    ratings = store.write(cleaning.clean_ratings(store.read("raw_ratings")), "clean_ratings")
    store.write(ranking.widen_recommendations(ranking.popular_unseen(ratings, schemas.TOP_N), schemas.TOP_N), layers.GOLD_TABLE)
    return layers.erase_closed_accounts(store, parse_user_lines(spark, folder))


def user_recommendation(spark: SparkSession, folder: str) -> DataFrame:
    return serving.user_recommendation(popular_unseen_wide(spark, folder), clean_movies(spark, folder), LOOKUP_USER)


def user_top_n(spark: SparkSession, folder: str) -> DataFrame:
    return serving.user_top_n(popular_unseen_top5(spark, folder), clean_movies(spark, folder), LOOKUP_USER)


def user_history_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return serving.user_history(clean_ratings(spark, folder), clean_movies(spark, folder), LOOKUP_USER)


def available_users(spark: SparkSession, folder: str) -> DataFrame:
    return serving.available_users(popular_unseen_wide(spark, folder))


def most_recommended(spark: SparkSession, folder: str) -> DataFrame:
    return serving.most_recommended(popular_unseen_wide(spark, folder), clean_movies(spark, folder))


def recommendation_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return serving.recommendation_coverage(popular_unseen_top5(spark, folder), clean_movies(spark, folder))
