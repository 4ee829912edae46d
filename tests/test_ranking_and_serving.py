"""Top-N lists, the wide layout and the dashboard lookups."""

import pytest

from tasteflow import schemas
from tasteflow.operators import ranking, serving
from tasteflow.sources.tables import Store, read_table_or_parquet


def _ratings(spark, rows):
    return spark.createDataFrame([(u, i, float(r), t) for u, i, r, t in rows], schemas.RATINGS)


def test_popular_unseen_example(spark):
    # items 10..13 rated 9, 8, 8 and 1 times by other users; user 1 has seen 10
    rows = [(100 + k, 10, 4, k) for k in range(9)] + [(200 + k, 11, 4, k) for k in range(8)]
    rows += [(300 + k, 12, 4, k) for k in range(8)] + [(1, 10, 2, 0)]
    rows = [r for r in rows if not (r[0] == 100 and r[1] == 10)] + [(400, 13, 4, 0)]
    recs = ranking.popular_unseen(_ratings(spark, rows), 2)
    user1 = [(r.rank, r.item_id) for r in recs.where("user_id = 1").orderBy("rank").collect()]
    assert user1 == [(1, 11), (2, 12)]


def test_popular_unseen_matches_brute_force(spark):
    import random

    rnd = random.Random(7)
    rows = [(rnd.randrange(40), rnd.randrange(60), rnd.randint(1, 5), k) for k in range(900)]
    rows += [(0, i, 3, 0) for i in range(58)]  # a heavy user who has seen nearly everything
    recs = ranking.popular_unseen(_ratings(spark, rows), 5)
    counts = {}
    for _, i, _, _ in rows:
        counts[i] = counts.get(i, 0) + 1
    seen = {}
    for u, i, _, _ in rows:
        seen.setdefault(u, set()).add(i)
    order = sorted(counts, key=lambda i: (-counts[i], i))
    expect = {}
    for u, s in seen.items():
        picks = [i for i in order if i not in s][:5]
        for k, i in enumerate(picks, 1):
            expect[(u, k)] = (i, float(counts[i]))
    got = {(r.user_id, r.rank): (r.item_id, r.score) for r in recs.collect()}
    assert got == expect


def test_wide_layout_nulls_past_short_lists(spark):
    recs = spark.createDataFrame([(1, 1, 11, 0.8), (1, 2, 12, 0.8), (1, 3, 13, 0.1)], "user_id bigint, rank int, item_id bigint, score double")
    row = ranking.widen_recommendations(recs, 5).collect()[0]
    assert (row.item_1, row.item_2, row.item_3) == (11, 12, 13)
    assert row.item_4 is None and row.score_4 is None and row.item_5 is None and row.score_5 is None
    back = sorted(tuple(r) for r in ranking.long_recommendations(ranking.widen_recommendations(recs, 5)).collect())
    assert back == sorted(tuple(r) for r in recs.collect())


def test_top_n_ties_by_item(spark):
    scores = spark.createDataFrame([(1, 10, 0.9), (1, 11, 0.8), (1, 12, 0.8), (1, 13, 0.1)], "user_id bigint, item_id bigint, score double")
    seen = spark.createDataFrame([(1, 10)], "user_id bigint, item_id bigint")
    top = ranking.top_n_per_user(ranking.exclude_seen(scores, seen), 2)
    assert [(r.rank, r.item_id) for r in top.orderBy("rank").collect()] == [(1, 11), (2, 12)]


def _gold(spark):
    recs = spark.createDataFrame(
        [(1, 1, 11, 0.9), (1, 2, 12, 0.5), (2, 1, 11, 0.7), (3, 1, 99, 0.6), (4, 1, 12, 0.4)],
        "user_id bigint, rank int, item_id bigint, score double",
    )
    return recs, ranking.widen_recommendations(recs, 5)


def test_lookup_and_fallback(spark):
    recs, gold = _gold(spark)
    items = spark.createDataFrame([(11, "Eleven", "A"), (12, "Twelve", "B"), (12, "Twelve again", "B")], schemas.MOVIES)
    assert [tuple(r) for r in serving.user_recommendation(gold, items, 1).collect()] == [(1, "Eleven", "A", 0.9)]
    assert serving.user_recommendation(gold, items, -1).count() == 0
    assert serving.user_recommendation(gold, items, 3).count() == 0
    assert [r.user_id for r in serving.available_users(gold).collect()] == [1, 2, 3, 4]
    assert serving.user_top_n(recs, items, 1).count() == 3
    top = [tuple(r) for r in serving.most_recommended(gold, items).collect()]
    assert top == [("Eleven", 2), ("Twelve", 1), ("Twelve again", 1)]


def test_lookup_compares_as_text_when_types_differ(spark):
    _, gold = _gold(spark)
    items = spark.createDataFrame([("11", "Eleven", "A"), ("011", "Padded", "A")], schemas.MOVIES_TEXT)
    assert [r.top_recommendation for r in serving.user_recommendation(gold, items, 1).collect()] == ["Eleven"]


def test_summary_without_metrics_is_null(spark):
    _, gold = _gold(spark)
    row = serving.system_summary(gold, None).collect()[0]
    assert (row.users_served, row.model, row.rmse) == (4, None, None)


def test_metric_store_replaces_one_label(spark):
    store = Store(spark, "tests_metrics")
    store.store_metric("a", spark.createDataFrame([(1.0,)], "rmse double"))
    store.store_metric("b", spark.createDataFrame([(2.0,)], "rmse double"))
    store.store_metric("a", spark.createDataFrame([(3.0,)], "rmse double"))
    got = sorted((r.model, r.rmse) for r in store.metrics().collect())
    assert got == [("a", 3.0), ("b", 2.0)]
    row = serving.system_summary(spark.createDataFrame([(1,)], "user_id bigint"), store.metrics(), "b").collect()[0]
    assert (row.model, row.rmse) == ("b", 2.0)


def test_fallback_read(spark, scratch_dir):
    _, gold = _gold(spark)
    gold.write.parquet(f"{scratch_dir}/gold")
    assert read_table_or_parquet(spark, "default.no_such_gold", f"{scratch_dir}/gold").count() == 4
    with pytest.raises(FileNotFoundError):
        read_table_or_parquet(spark, "default.no_such_gold", f"{scratch_dir}/missing")
    store = Store(spark, "tests_fallback")
    store.write(gold, "gold")
    assert read_table_or_parquet(spark, store.name("gold"), f"{scratch_dir}/missing").count() == 4


def test_store_survives_a_lost_catalog_entry(spark):
    store = Store(spark, "tests_lost_catalog")
    store.write(spark.createDataFrame([(1,)], "x int"), "t")
    store.store_metric("a", spark.createDataFrame([(1.0,)], "rmse double"))
    # the catalog forgets both tables while their folders stay, as with a new metastore
    spark.sql(f"DROP TABLE {store.name('t')}")
    spark.sql(f"DROP TABLE {store.name('model_metrics')}")
    assert store.write(spark.createDataFrame([(2,)], "x int"), "t").collect()[0].x == 2
    store.store_metric("b", spark.createDataFrame([(2.0,)], "rmse double"))
    assert sorted((r.model, r.rmse) for r in store.metrics().collect()) == [("a", 1.0), ("b", 2.0)]
