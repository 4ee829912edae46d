"""Factor models on planted taste structure, and the laws of unseen top-N."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tasteflow import schemas
from tasteflow.operators import ranking


@pytest.fixture(scope="module")
def planted(spark):
    """200 users and 100 items in four taste groups; 5 stars inside a group, 1 outside."""
    rnd = np.random.default_rng(7)
    rows = []
    for u in range(200):
        for i in range(100):
            if rnd.random() < 0.6:
                rows.append((u * 1_000_003 + 2**33, i, 5.0 if u % 4 == i % 4 else 1.0, 0))
    return spark.createDataFrame(rows, schemas.RATINGS)


def test_served_lists_cover_fixed_users_and_lengths(spark, data_dir):
    import os

    from tasteflow.plans import layers, queries

    folder = os.path.join(data_dir, "sf0.001")
    ratings = queries.clean_ratings(spark, folder)
    recs = layers.recommend_all(ratings, 5, rank=8, max_iter=5)
    items = ratings.select("item_id").distinct().count()
    seen = {r.user_id: r.n for r in ratings.groupBy("user_id").agg(F.count_distinct("item_id").alias("n")).collect()}
    got = {r.user_id: r.n for r in recs.groupBy("user_id").agg(F.count("*").alias("n")).collect()}
    expect = {u: min(5, items - s) for u, s in seen.items() if items - s > 0}
    assert got == expect


def test_scoring_copies_few_factors_however_many_there_are():
    users, items = 1_000_000, 400_000
    user_blocks, item_blocks = ranking.block_counts(users, items, 24)
    assert user_blocks * item_blocks >= 24
    assert users * item_blocks + items * user_blocks <= 16 * (users + items)
    assert ranking.block_counts(100, 50, 24) == (24, 1)


def test_search_in_tiles_finds_the_best_unseen_items_and_skips_short_ones():
    rng = np.random.default_rng(5)
    users, items = rng.standard_normal((40, 6)).astype(np.float32), rng.standard_normal((5000, 6)).astype(np.float32)
    items[1000:] /= 1000
    items[7] = items[3]
    users[0], users[1] = 0, items[3]
    seen_user, seen_item = np.repeat(np.arange(40), 50), rng.integers(0, 5000, 2000)
    tiles = ranking.ItemTiles(items)
    scores = users @ items.T
    scores[seen_user, seen_item] = -np.inf
    expected = [(user, item) for user in range(40) for item in sorted(range(5000), key=lambda i: (-scores[user, i], i))[:5]]
    user, item, _ = tiles.best(users, seen_user, seen_item, 5)
    assert list(zip(user.tolist(), item.tolist())) == expected
    tiles.factors[1:] = [None] * len(tiles.factors[1:])
    tiles.best(users[1:], seen_user[seen_user > 0] - 1, seen_item[seen_user > 0], 5)


def test_seen_pairs_reach_python_without_null_lists(spark, monkeypatch):
    sent = []
    scored = spark.createDataFrame([], "user_idx int, item_idx int, score double")
    monkeypatch.setattr(type(scored), "mapInArrow", lambda rows, *_: sent.append(rows) or scored)
    factors = spark.createDataFrame([(0, [1.0])], "idx int, features array<float>")
    codes = spark.createDataFrame([("user", 5, 0), ("item", 6, 0)], "kind string, id long, idx long")
    matrix = spark.createDataFrame([(0, 0)], "user_idx int, item_idx int")
    ranking.best_unseen(factors.withColumnRenamed("idx", "user_idx"), factors.withColumnRenamed("idx", "item_idx"), matrix, codes)
    assert not sent[0].where("features is null").count()
