"""Genre overlaps against exact counts, and the bias baseline against plain loops."""

import os
from itertools import combinations
from random import Random

import pytest
from tasteflow.operators import audiences
from tasteflow.plans import queries


def test_genre_overlaps_are_close_to_exact_ones(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    movies = queries.explode_genres(spark, folder).select("item_id", "genre")
    users = {}
    for row in queries.clean_ratings(spark, folder).join(movies, "item_id").select("genre", "user_id").distinct().collect():
        users.setdefault(row.genre, set()).add(row.user_id)
    found = {(r.genre_a, r.genre_b): (r.approx_common, r.approx_either) for r in queries.genre_audience_overlap(spark, folder).collect()}
    assert found.keys() == set(combinations(sorted(users), 2))
    for (a, b), (common, either) in found.items():
        exact = len(users[a] | users[b])
        assert abs(either - exact) <= 0.05 * exact and abs(common - len(users[a] & users[b])) <= 0.05 * exact


def test_adding_a_day_again_changes_nothing(spark, scratch_dir):
    items = spark.createDataFrame([(1, "A", ["War", "Drama"]), (2, "B", ["Drama"])], "item_id long, title string, genres_list array<string>")
    days = spark.sql("SELECT id AS user_id, 1 + id % 2 AS item_id, date_from_unix_date(cast(id % 3 AS int)) AS rating_date FROM range(30)")
    for day in (days, days.where("rating_date = date'1970-01-02'")):
        audiences.add_daily_audiences(day, items, f"{scratch_dir}/audiences")
        assert [tuple(r) for r in audiences.genre_overlap(spark, f"{scratch_dir}/audiences").collect()] == [("Drama", "War", 15, 30)]
