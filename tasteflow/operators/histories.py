"""Users' rating histories in order of time: visits, and what is rated next.

Both need the row before each row of a user.  One account may hold a large share of
all ratings, so a history is cut into weeks.  The row before is found inside the
week; a week's first row takes the last one of the user's earlier weeks, found
over one row per user and week.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEEK = 7 * 86400
SESSION_GAP = 1800


def _carried(rows: DataFrame, value: Column, name: str) -> DataFrame:
    """Adds ``name``: the greatest ``value`` of the user's earlier weeks."""
    earlier = Window.partitionBy("user_id").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    weeks = rows.groupBy("user_id", "week").agg(F.max(value).alias("_last"))
    return rows.join(weeks.select("user_id", "week", F.max("_last").over(earlier).alias(name)), ["user_id", "week"])


def with_previous(rows: DataFrame) -> DataFrame:
    """Adds ``week`` and ``previous``, the ``ts, item_id`` of the user's row before, by these two."""
    weekly = rows.withColumn("week", F.floor(F.col("ts") / WEEK))
    place = F.struct("ts", "item_id")
    inside = F.lag(place).over(Window.partitionBy("user_id", "week").orderBy("ts", "item_id"))
    return _carried(weekly, place, "_before").withColumn("previous", F.coalesce(inside, "_before")).drop("_before")


def rating_sessions(ratings: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Each user's visits: ratings with at most ``gap`` seconds between one and the next.

    Returns ``user_id, started_ts, ended_ts, rating_count, item_count``.

    Visits are first found inside each week, where one shuffle serves every step.  Only
    those that go on in another week are counted again from their ratings, since
    an item may occur in several of their weeks.
    """
    in_week, by_item = (Window.partitionBy("user_id", "week", *more).orderBy("ts") for more in ([], ["item_id"]))
    rows = ratings.select("user_id", "item_id", "ts", F.floor(F.col("ts") / WEEK).alias("week"))
    rows = rows.where("user_id is not null and week is not null")
    before = F.lag("ts").over(in_week)
    rows = rows.withColumn("_opened", F.when(before.isNull() | (F.col("ts") - before > gap), F.col("ts")))
    rows = rows.withColumn("part", F.max("_opened").over(in_week)).drop("_opened")

    same_item = F.lag("ts").over(by_item)
    parts = (
        rows.withColumn("_new", same_item.isNull() | (same_item < F.col("part")))
        .groupBy("user_id", "week", "part")
        .agg(F.max("ts").alias("ended_ts"), F.count(F.lit(1)).alias("rating_count"), F.count_if("_new").alias("item_count"))
    )
    in_order = Window.partitionBy("user_id").orderBy("part")
    goes_on = F.coalesce(F.col("part") - F.lag("ended_ts").over(in_order) <= gap, F.lit(False))
    parts = parts.withColumn("_goes_on", goes_on)
    parts = parts.withColumn("started_ts", F.max(F.when(~F.col("_goes_on"), F.col("part"))).over(in_order))
    parts = parts.withColumn("_in_weeks", F.col("_goes_on") | F.lead("_goes_on", 1, False).over(in_order))
    # True for all: with the same columns in use on both sides below, Spark shuffles them once.
    parts = parts.where((F.col("rating_count") >= F.col("item_count")) & (F.col("week") * WEEK <= F.col("part")))

    columns = ["user_id", "started_ts", "ended_ts", "rating_count", "item_count"]
    starts = F.map_from_entries(F.collect_list(F.struct("part", "started_ts")))
    long_visits = parts.where("_in_weeks").groupBy("user_id", "week").agg(starts.alias("_starts"))
    per_item = (
        rows.join(long_visits, ["user_id", "week"])
        .withColumn("started_ts", F.col("_starts")[F.col("part")])
        .where("started_ts is not null")
        .groupBy("user_id", "started_ts", "item_id")
        .agg(F.max("ts").alias("ended_ts"), F.count(F.lit(1)).alias("n"))
    )
    counted = per_item.groupBy("user_id", "started_ts").agg(
        F.max("ended_ts").alias("ended_ts"), F.sum("n").alias("rating_count"), F.count(F.lit(1)).alias("item_count")
    )
    return parts.where("not _in_weeks").select(columns).unionByName(counted)


def next_item_transitions(ratings: DataFrame) -> DataFrame:
    """How many users first rate ``next_item_id`` directly after ``item_id``, and their share.

    A history holds every item once, at its first rating; equal times go by item id.
    Returns ``item_id, next_item_id, users, share``.
    """
    firsts = ratings.groupBy("user_id", "item_id").agg(F.min("ts").alias("ts"))
    steps = with_previous(firsts).where("previous is not null").groupBy(F.col("previous.item_id").alias("item_id"), F.col("item_id").alias("next_item_id"))
    users = steps.agg(F.count(F.lit(1)).alias("users"))
    totals = users.groupBy("item_id").agg(F.sum("users").alias("_all"))
    return users.join(totals, "item_id").select("item_id", "next_item_id", "users", (F.col("users") / F.col("_all")).alias("share"))
