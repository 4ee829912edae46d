"""Stored tables that change between trainings: erased accounts, withdrawn picks, tuned models."""

import pytest
from pyspark.sql import functions as F

from tasteflow import schemas
from tasteflow.functions import pair_hash_bucket
from tasteflow.operators import tuning
from tasteflow.plans import layers
from tasteflow.sources.tables import Store
from tasteflow.streaming import picks as pick_streams
from tasteflow.streaming import ratings as streams


def _rows(table, columns):
    return sorted(tuple(r) for r in table.select(*columns).collect())


def _stored(spark, name):
    store = Store(spark, name)
    ratings = spark.createDataFrame([(u, i, 4.0, 100 * u + i) for u in range(6) for i in range(4)], schemas.RATINGS)
    store.write(ratings, "raw_ratings")
    store.write(ratings.withColumn("rating_date", F.date_from_unix_date(F.lit(0))), "clean_ratings")
    store.write(ratings.select("user_id", F.lit(9).cast("bigint").alias("item_1")).distinct(), layers.GOLD_TABLE)
    return store


def test_closed_accounts_leave_no_row_in_any_file_and_a_second_run_removes_nothing(spark):
    store = _stored(spark, "upkeep_erase")
    profiles = spark.createDataFrame([(0,), (1,), (None,), (4,), (7,)], "user_id long")
    assert _rows(layers.erase_closed_accounts(store, profiles), ["table_name", "rows_before", "rows_removed", "rows_left"]) == [
        ("clean_ratings", 24, 12, 12),
        ("gold_recommendations", 6, 3, 3),
        ("raw_ratings", 24, 12, 12),
    ]
    for name in layers.PERSONAL_TABLES:
        for path in (store.table_path(name), store.table_path(f"{name}_rewrite")):
            assert spark.read.parquet(path).where("user_id in (2, 3, 5)").isEmpty()
    assert {r.rows_removed for r in layers.erase_closed_accounts(store, profiles).collect()} == {0}


@pytest.mark.parametrize("stop_at", ["beside", "in place", "emptying"])
def test_a_stop_part_way_through_a_rewrite_loses_nothing(spark, monkeypatch, stop_at):
    store = _stored(spark, f"upkeep_stop_{stop_at.replace(' ', '_')}")
    profiles = spark.createDataFrame([(0,), (1,)], "user_id long")
    write = Store.write

    def stopped(self, df, table):
        if stop_at == "emptying":
            write(self, df, table)
        elif stop_at == "in place":
            spark.createDataFrame([], df.schema).write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(self.table_path(table))
        raise KeyboardInterrupt

    monkeypatch.setattr(Store, "write", stopped)
    with pytest.raises(KeyboardInterrupt):
        layers.erase_closed_accounts(store, profiles)
    monkeypatch.setattr(Store, "write", write)
    layers.erase_closed_accounts(store, profiles)
    assert [store.read(name).count() for name in layers.PERSONAL_TABLES] == [8, 8, 2]


def test_rated_picks_are_withdrawn_and_the_rest_closes_up_across_restarts(spark, scratch_dir):
    picks = [(1, 1, 10, 9.0), (1, 2, 11, 8.0), (1, 3, 12, 7.0), (2, 1, 10, 9.0), (3, 1, 10, 9.0)]
    spark.createDataFrame(picks, "user_id long, rank int, item_id long, score double").write.parquet(f"{scratch_dir}/picks")
    stored = spark.read.parquet(f"{scratch_dir}/picks")
    waves = [[(1, 10, 1.0, 5), (3, 10, None, 5), (2, 99, 5.0, 5)], [(1, 10, 1.0, 5), (2, 10, 6.0, 1)], [(3, 10, float("nan"), 7), (1, 12, 0.0, None)]]
    left = []
    for wave in waves:
        spark.createDataFrame(wave, schemas.RATINGS).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/inbox")
        source = streams.ratings_stream(spark, f"{scratch_dir}/inbox", 1)
        pick_streams.run_withdrawal_stream(source, stored, f"{scratch_dir}/withdrawn", f"{scratch_dir}/progress").awaitTermination()
        left.append(_rows(pick_streams.current_picks(spark, stored, f"{scratch_dir}/withdrawn"), ["user_id", "rank", "item_id"]))
    assert left == [[(1, 1, 11), (1, 2, 12), (2, 1, 10), (3, 1, 10)], *[[(1, 1, 11), (1, 2, 12), (3, 1, 10)]] * 2]


def test_stored_picks_are_not_broadcast_to_the_stream(spark, scratch_dir):
    spark.createDataFrame([(1, 1, 10, 9.0)], "user_id long, rank int, item_id long, score double").write.parquet(f"{scratch_dir}/picks")
    spark.createDataFrame([(1, 10, 1.0, 5)], schemas.RATINGS).write.parquet(f"{scratch_dir}/inbox")
    stored = spark.read.parquet(f"{scratch_dir}/picks")
    query = pick_streams.run_withdrawal_stream(streams.ratings_stream(spark, f"{scratch_dir}/inbox"), stored, f"{scratch_dir}/withdrawn", f"{scratch_dir}/progress")
    query.awaitTermination()
    plans = query._jsq.explainInternal(False), pick_streams.current_picks(spark, stored, f"{scratch_dir}/withdrawn")._jdf.queryExecution().toString()
    assert all("SortMergeJoin" in plan and "BroadcastHashJoin" not in plan for plan in plans)


def test_test_rows_do_not_touch_the_choice_of_a_model(spark, monkeypatch):
    monkeypatch.setattr(tuning, "RANKS", (2, 3))
    ratings = spark.createDataFrame([(u, i, 1.0 + (u + i) % 2 * 4, 0) for u in range(30) for i in range(20)], schemas.RATINGS)
    is_test = pair_hash_bucket("user_id", "item_id") >= 80
    spoiled = ratings.withColumn("rating", F.when(is_test, F.lit(3.0)).otherwise(F.col("rating")))
    plain, changed = (tuning.tune_explicit_als(rows).toPandas() for rows in (ratings, spoiled))
    same = ["rank", "regularisation", "rows_scored", "chosen"]
    assert plain[same].equals(changed[same]) and plain.validation_rmse.tolist() == pytest.approx(changed.validation_rmse.tolist(), rel=1e-5)
    assert plain.chosen.sum() == 1 and plain.test_rmse.notna().tolist() == plain.chosen.tolist()
    best = plain[plain.chosen].iloc[0]
    assert best.validation_rmse == plain.validation_rmse.min() and best.test_rmse < 1 < changed[changed.chosen].iloc[0].test_rmse
    assert tuning.tune_explicit_als(ratings.limit(0)).where("chosen").first()[:4] == (2, 0.1, 0, None)
