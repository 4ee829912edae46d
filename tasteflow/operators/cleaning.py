"""Cleaning of the three exports into the clean layer.

Cleaning removes exact repeats and incomplete rows and derives two columns.
It checks nothing else: out-of-range stars, unknown items, users without a
profile and re-ratings of one pair stay, because later jobs report on them.
Filters run before the de-duplicating shuffle so that dropped rows are never
shuffled, and map-side partial aggregation collapses repeated rows (such as a
shared account's replays) before they leave their partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasteflow.functions import epoch_seconds_to_date, is_whole_star, split_pipe_list
from tasteflow.sources.lines import parse_movie_lines, parse_user_lines


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Rows equal in all columns count once; null equals null, NaN equals NaN."""
    return df.dropDuplicates()


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Remove rows with a null, or a NaN in a floating column, in any column."""
    return df.na.drop(how="any")


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """Distinct, complete rating rows plus ``rating_date`` (UTC day of ``ts``)."""
    return drop_duplicate_rows(drop_incomplete_rows(ratings.select("user_id", "item_id", "rating", "ts"))).withColumn(
        "rating_date", epoch_seconds_to_date("ts")
    )


def add_rating_date(ratings: DataFrame, tz: str = "UTC", ts: str = "ts") -> DataFrame:
    """Adds ``rating_date``, the calendar day of epoch seconds in zone ``tz``, keeping ``ts``.

    The result never depends on the session time zone.
    """
    if tz.upper() == "UTC":
        return ratings.withColumn("rating_date", epoch_seconds_to_date(ts))
    local = F.convert_timezone(F.lit("UTC"), F.lit(tz), F.timestamp_seconds(F.col(ts)).cast("timestamp_ntz"))
    return ratings.withColumn("rating_date", F.to_date(local))


def split_genres(items: DataFrame) -> DataFrame:
    """Adds ``genres_list``, the genres split at every ``|``, keeping ``genres``."""
    return items.withColumn("genres_list", split_pipe_list("genres"))


def clean_movies(movie_lines: DataFrame) -> DataFrame:
    """Distinct, complete catalogue rows with ``genres_list``.

    An ``item_id`` stays on two rows when their title or genres differ; titles
    are not trimmed or recased.
    """
    parsed = parse_movie_lines(movie_lines).drop("line_no")
    return split_genres(drop_duplicate_rows(drop_incomplete_rows(parsed)))


def clean_users(user_lines: DataFrame) -> DataFrame:
    """Distinct, complete profile rows; values are kept exactly as written."""
    parsed = parse_user_lines(user_lines).drop("line_no")
    return drop_duplicate_rows(drop_incomplete_rows(parsed))


def cast_ratings(ratings: DataFrame) -> DataFrame:
    """User, item and star with strict types; incomplete rows dropped, repeats kept.

    A value that cannot take its type becomes null (``try_cast``) and drops
    its row instead of failing the job.  ``ts`` is not looked at.
    """
    return ratings.select(
        F.col("user_id").try_cast("bigint").alias("user_id"),
        F.col("item_id").try_cast("bigint").alias("item_id"),
        F.col("rating").try_cast("double").alias("rating"),
    ).na.drop(how="any")


def explode_genres(items: DataFrame) -> DataFrame:
    """One row per element of ``genres_list``: ``item_id, title, genre``."""
    return items.select("item_id", "title", F.explode("genres_list").alias("genre"))


def filter_user(df: DataFrame, user_id: int, column: str = "user_id") -> DataFrame:
    """Rows of one user; an equality predicate Parquet can push down."""
    return df.where(F.col(column) == F.lit(user_id))


def rating_failure_reason(catalogued: str = "_catalogued") -> F.Column:
    """First validation rule a rating row breaks, or null when it passes.

    Order: ``null_field``, ``nan_rating``, ``rating_out_of_range`` (not one of
    1..5) and ``unknown_item`` (no such catalogue id).
    """
    return (
        F.when(
            F.col("user_id").isNull() | F.col("item_id").isNull() | F.col("rating").isNull() | F.col("ts").isNull(),
            F.lit("null_field"),
        )
        .when(F.isnan("rating"), F.lit("nan_rating"))
        .when(~is_whole_star("rating"), F.lit("rating_out_of_range"))
        .when(F.col(catalogued).isNull(), F.lit("unknown_item"))
    )


def classify_ratings(ratings: DataFrame, catalogue_ids: DataFrame) -> DataFrame:
    """Every rating row with ``reason`` (null for a passing row).

    ``catalogue_ids`` holds the known ``item_id`` values.  The ids are
    de-duplicated before the join, so the join never multiplies rows; their
    number is bounded by the catalogue, which lets Spark broadcast them when
    they fit under the broadcast threshold.
    """
    known = catalogue_ids.select("item_id").where(F.col("item_id").isNotNull()).distinct().withColumn("_catalogued", F.lit(True))
    return (
        ratings.select("user_id", "item_id", "rating", "ts")
        .join(known, "item_id", "left")
        .select("user_id", "item_id", "rating", "ts", rating_failure_reason().alias("reason"))
    )


def valid_ratings(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).drop("reason")


def quarantined_ratings(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull())
