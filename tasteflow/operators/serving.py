"""Lookups and reports over the stored recommendation table.

These read the wide serving table and the catalogue only; no model is
involved.  A lookup for one user is an equality filter that Parquet can push
down to row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tasteflow.operators.cleaning import filter_user


def attach_titles(df: DataFrame, items: DataFrame, key: str = "item_1", items_key: str = "item_id") -> DataFrame:
    """Inner join of ``df[key]`` to the catalogue; both compared as text if their types differ."""
    as_text = dict(df.dtypes)[key] != dict(items.dtypes)[items_key]
    renamed = items.withColumnRenamed(items_key, "_catalogue_id")
    lk, rk = F.col(key), F.col("_catalogue_id")
    if as_text:
        lk, rk = lk.cast("string"), rk.cast("string")
    return df.join(renamed, lk == rk, "inner").drop("_catalogue_id")


def user_recommendation(gold: DataFrame, items: DataFrame, user_id: int) -> DataFrame:
    """The user's first pick: ``user_id, top_recommendation, genres, match_score``."""
    row = filter_user(gold, user_id)
    return attach_titles(row, items.select("item_id", "title", "genres"), "item_1").select(
        "user_id",
        F.col("title").alias("top_recommendation"),
        "genres",
        F.col("score_1").cast("double").alias("match_score"),
    )


def user_top_n(recs: DataFrame, items: DataFrame, user_id: int) -> DataFrame:
    """All of a user's picks in rank order with titles: ``user_id, rank, item_id, title, score``."""
    return (
        filter_user(recs, user_id)
        .join(items.select("item_id", "title"), "item_id", "inner")
        .select("user_id", "rank", "item_id", "title", "score")
        .orderBy("rank", "title")
    )


def user_history(ratings: DataFrame, items: DataFrame, user_id: int) -> DataFrame:
    """A user's ratings with titles, newest first: ``user_id, item_id, title, rating, ts, rating_date``.

    The user filter reaches the scan; an item on two catalogue rows shows
    both titles, and uncatalogued items drop out.
    """
    return (
        filter_user(ratings, user_id)
        .join(items.select("item_id", "title"), "item_id", "inner")
        .select("user_id", "item_id", "title", "rating", "ts", "rating_date")
        .orderBy(F.desc("ts"), F.asc("item_id"), F.asc("title"), F.asc("rating"))
    )


def available_users(gold: DataFrame, n: int = 5) -> DataFrame:
    """The n smallest distinct user ids served, ascending (a top-k, not a sort)."""
    return gold.select("user_id").distinct().orderBy("user_id").limit(n)


def system_summary(gold: DataFrame, metrics: DataFrame | None = None, model: str = "global_mean") -> DataFrame:
    """Users served plus the stored error of ``model``; null when none was stored."""
    served = gold.agg(F.count_distinct("user_id").alias("users_served"))
    if metrics is None:
        return served.select("users_served", F.lit(None).cast("string").alias("model"), F.lit(None).cast("double").alias("rmse"))
    row = metrics.where(F.col("model") == F.lit(model))
    return served.select(
        "users_served",
        row.select(F.max("model")).scalar().cast("string").alias("model"),
        row.select(F.max("rmse")).scalar().cast("double").alias("rmse"),
    )


def _most_first() -> list[F.Column]:
    return [F.desc("times_recommended"), F.asc("item_1"), F.asc("title")]


def _first_picks(gold: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The k titles most often ranked first: ``item_1, title, times_recommended``.

    Counts per first pick before the join, so only one row per distinct pick
    meets the catalogue.
    """
    counts = gold.where(F.col("item_1").isNotNull()).groupBy("item_1").agg(F.count(F.lit(1)).alias("times_recommended"))
    return attach_titles(counts, items.select("item_id", "title"), "item_1").orderBy(*_most_first()).limit(k)


def most_recommended(gold: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """Items most often ranked first: ``title, times_recommended``.

    A title can appear twice when its id has two catalogue rows.
    """
    return _first_picks(gold, items, k).select("title", "times_recommended")


def lookup_rows(recs: DataFrame, movies: DataFrame) -> DataFrame:
    """Every pick with ``title`` and ``genres`` of its item's current catalogue entry.

    ``movies`` are parsed catalogue rows; the current entry is the last one in
    the file that has both fields.  Picks without an entry stay, with nulls.
    """
    entry = F.max_by(F.struct("title", "genres"), "line_no").alias("entry")
    current = movies.where("title IS NOT NULL AND genres IS NOT NULL").groupBy("item_id").agg(entry)
    return recs.join(current, "item_id", "left").select("user_id", "rank", "item_id", "score", "entry.title", "entry.genres")


def recommendation_coverage(recs: DataFrame, items: DataFrame) -> DataFrame:
    """How much of the catalogue the lists reach, in one aggregate over the lists."""
    catalogue = items.agg(F.count_distinct("item_id")).scalar()
    return recs.agg(
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("item_id").alias("recommended_items"),
        F.count_distinct(F.when(F.col("rank") == 1, F.col("item_id"))).alias("first_pick_items"),
    ).select(
        "users",
        "recommended_items",
        "first_pick_items",
        catalogue.cast("bigint").alias("catalogue_items"),
        (F.col("recommended_items") / catalogue).cast("double").alias("coverage"),
    )


def dashboard(
    gold: DataFrame,
    items: DataFrame,
    metrics: DataFrame | None,
    user_id: int,
    fallback_users: int = 5,
    k: int = 10,
    model: str = "global_mean",
) -> DataFrame:
    """The dashboard as one long report: ``section, position, label, value``.

    Sections: ``lookup`` (the user's first pick, title and score) or, when the
    lookup is empty, ``available_user`` (valid ids to try); ``summary`` (users
    served and the stored error); ``most_recommended`` (titles and counts).
    """
    lookup = user_recommendation(gold, items, user_id).select(
        F.lit("lookup").alias("section"),
        F.lit(1).alias("position"),
        F.col("top_recommendation").alias("label"),
        F.col("match_score").alias("value"),
    )
    fallback = available_users(gold, fallback_users).select(
        F.lit("available_user").alias("section"),
        F.row_number().over(Window.orderBy("user_id")).alias("position"),
        F.col("user_id").cast("string").alias("label"),
        F.lit(None).cast("double").alias("value"),
    )
    lookup_empty = lookup.agg(F.count(F.lit(1))).scalar() == 0
    summary = system_summary(gold, metrics, model)
    summary_rows = summary.select(
        F.lit("summary").alias("section"),
        F.inline(
            F.array(
                F.struct(F.lit(1).alias("position"), F.lit("users_served").alias("label"), F.col("users_served").cast("double").alias("value")),
                F.struct(F.lit(2).alias("position"), F.coalesce(F.col("model"), F.lit("rmse")).alias("label"), F.col("rmse").alias("value")),
            )
        ),
    )
    popular = _first_picks(gold, items, k)
    popular_rows = popular.select(
        F.lit("most_recommended").alias("section"),
        F.row_number().over(Window.orderBy(*_most_first())).alias("position"),
        F.col("title").alias("label"),
        F.col("times_recommended").cast("double").alias("value"),
    )
    return lookup.unionByName(fallback.where(lookup_empty)).unionByName(summary_rows).unionByName(popular_rows)
