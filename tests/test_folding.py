"""Users folded in between trainings: the factors of a training, and picks replaced for nobody else."""

from random import Random

import numpy as np

from tasteflow import schemas
from tasteflow.plans import layers
from tasteflow.sources.tables import Store

PICK = Random(8)
OLD = [(u, i, float(PICK.choice([-1, 0, 1, 3, 5, 5])), 10) for u in range(30) for i in range(20) if u == 0 and i < 17 or PICK.random() < 0.4]
NEW = [(3, 19, 5.0, 100), (2**40, 1, 4.0, 100), (2**40, 777, 4.0, 120), (50, 777, 5.0, 100), *((60, i, 5.0, 100) for i in range(20))]


def test_only_users_with_new_ratings_get_new_picks(spark):
    store, ratings = Store(spark, "folding"), spark.createDataFrame(OLD + NEW, schemas.RATINGS)
    store.write(ratings.where("ts < 50"), "clean_ratings")
    before = {r.user_id: r for r in layers.build_gold(store, rank=4, max_iter=3).collect()}
    factors = sorted(map(tuple, store.read(layers.FACTOR_TABLE).collect()))
    picks = layers.fold_in_new_ratings(store, ratings, 50).collect()
    after = {r.user_id: r for r in store.read(layers.GOLD_TABLE).collect()}

    rated, items = {(u, i) for u, i, _, _ in OLD + NEW}, {i for _, i, _, _ in OLD}
    assert {r.user_id for r in picks} == {3, 2**40}
    for user in (3, 2**40):
        own = sorted((r for r in picks if r.user_id == user), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 1 + min(5, sum((user, i) not in rated for i in items))))
        assert all((user, r.item_id) not in rated and r.item_id in items for r in own)
        assert [r.score for r in own] == sorted((r.score for r in own), reverse=True)
        assert [after[user][f"item_{r.rank}"] for r in own] == [r.item_id for r in own]
    assert {u: r for u, r in after.items() if u not in (3, 2**40)} == {u: r for u, r in before.items() if u != 3}
    assert sorted(map(tuple, store.read(layers.FACTOR_TABLE).collect())) == factors
