"""Layer jobs rerun to the same tables; plans keep work pushed down and JVM-side."""

import os

from pyspark.sql import functions as F

from tasteflow.plans import layers, queries
from tasteflow.sources.exports import Exports
from tasteflow.sources.tables import Store


def _counts(df):
    return sorted(tuple(r) for r in df.collect())


def test_refresh_all_is_idempotent_and_recovers_from_a_stop(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    store = Store(spark, "tests_refresh")
    first = _counts(layers.refresh_all(store, Exports.load(spark, folder), rank=4, max_iter=3))
    names = {r[0] for r in first}
    assert names == {
        "raw_ratings", "raw_movies", "raw_users", "clean_ratings", "clean_movies", "clean_users",
        "gold_recommendations", "model_metrics",
    }
    assert dict(first)["model_metrics"] == 1
    # a stop part way: the clean layer lost a table
    spark.sql(f"DROP TABLE {store.name('clean_users')}")
    second = _counts(layers.refresh_all(store, Exports.load(spark, folder), rank=4, max_iter=3))
    assert second == first
    gold_users = store.read("gold_recommendations").count()
    assert gold_users == store.read("clean_ratings").select("user_id").distinct().count()


def test_build_clean_reports_before_and_after(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    store = Store(spark, "tests_clean")
    layers.ingest_raw(store, Exports.load(spark, folder))
    report = {r.table_name: (r.rows_before, r.rows_after) for r in layers.build_clean(store).collect()}
    assert report["clean_ratings"][0] == store.read("raw_ratings").count()
    assert report["clean_ratings"][1] == queries.clean_ratings(spark, folder).count()
    assert report["clean_movies"][1] == queries.clean_movies(spark, folder).count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_user_lookup_filter_reaches_parquet(spark, scratch_dir):
    gold = spark.createDataFrame([(1, 11, 0.5), (2, 12, 0.4)], "user_id bigint, item_1 bigint, score_1 double")
    gold.write.parquet(f"{scratch_dir}/gold")
    df = spark.read.parquet(f"{scratch_dir}/gold").where(F.col("user_id") == 1)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(user_id), EqualTo(user_id,1)]" in plan


def test_quarantine_tables_add_up_to_the_input(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    store = Store(spark, "tests_quarantine")
    exports = Exports.load(spark, folder)
    quarantined = layers.quarantine_ratings(store, exports.ratings, exports.movie_lines)
    valid = store.read(layers.VALID_TABLE)
    assert valid.count() + quarantined.count() == exports.ratings.count()
    assert valid.where("rating NOT IN (1, 2, 3, 4, 5) OR item_id IS NULL OR ts IS NULL").count() == 0
    assert {r.reason for r in quarantined.select("reason").distinct().collect()} <= {
        "null_field", "nan_rating", "rating_out_of_range", "unknown_item",
    }
