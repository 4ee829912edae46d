"""Text files through to the served table, its lookups, and how good its lists are."""

import itertools
import math
import random

from pyspark.sql import functions as F

from tasteflow import schemas
from tasteflow.operators import ranking, serving
from tasteflow.plans import layers
from tasteflow.sources.exports import Exports
from tasteflow.sources.tables import Store


def test_delivery_runs_from_text_files_to_the_served_table(spark, scratch_dir):
    ratings = "".join(f"{u}::{i}::{1 + (u + i) % 5}::{978307200 + u}\n" for u in range(1, 13) for i in range(1, 13) if (u + i) % 3)
    files = {
        "ratings.dat": ratings.encode(),
        "movies.dat": "".join(f"{i}::Café {i} (1999)::Drama|War\n" for i in range(1, 13)).encode("latin-1") + b"\nx::y\n",
        "users.dat": b"1::F::25::4::02460\n\n",
    }
    for name, content in files.items():
        with open(f"{scratch_dir}/{name}", "wb") as fh:
            fh.write(content)
    store = Store(spark, "tests_delivery")
    for _ in range(2):
        exports = Exports.from_text_files(spark, *(f"{scratch_dir}/{name}" for name in files))
        report = {r.table_name: r.row_count for r in layers.refresh_delivery(store, exports, rank=2, max_iter=2).collect()}
        assert report == {
            "raw_ratings": 96, "raw_movies": 13, "raw_users": 1, "clean_ratings": 96, "clean_movies": 12, "clean_users": 1,
            "gold_recommendations": 12, "model_metrics": 1, "malformed_lines": 3,
        }
    bad = {(r.source, r.line_no, r.reason) for r in store.read("malformed_lines").collect()}
    assert bad == {("movie_lines", 13, "blank"), ("movie_lines", 14, "too_few_fields"), ("user_lines", 2, "blank")}
    assert store.read("clean_movies").where("title = 'Café 3 (1999)'").count() == 1


def test_lookup_table_takes_the_current_entry_and_keeps_user_ranges_apart(spark):
    recs = spark.createDataFrame([(u, k, 10 + k, 1.0 / k) for u in range(400) for k in (1, 2, 3)], "user_id long, rank int, item_id long, score double")
    movies = spark.createDataFrame(
        [(1, 11, "Old", "A"), (5, 11, "New", "B"), (9, 11, None, "C"), (2, 12, "Two", "A"), (3, None, "None", "A")],
        "line_no long, item_id long, title string, genres string",
    )
    for _ in range(2):
        table = layers.publish_lookup(Store(spark, "tests_lookup"), recs, movies)
    assert [tuple(r) for r in table.where("user_id = 7").orderBy("rank").collect()] == [
        (7, 1, 11, 1.0, "New", "B"), (7, 2, 12, 0.5, "Two", "A"), (7, 3, 13, 1.0 / 3, None, None),
    ]
    assert table.count() == 1200 and table.where("user_id = 999").count() == 0
    spans = table.groupBy(F.input_file_name()).agg(F.min("user_id").alias("a"), F.max("user_id").alias("b")).orderBy("a").collect()
    assert all(left.b < right.a for left, right in itertools.pairwise(spans))
    assert "EqualTo(user_id,7)" in table.where("user_id = 7")._jdf.queryExecution().executedPlan().toString()


def test_served_model_beats_popularity_on_planted_tastes(spark):
    pick = random.Random(4)
    rows = [(u, 100 * (u % 4) + i, 5.0, u) for u in range(160) for i in pick.sample(range(15), 9)]
    store = Store(spark, "tests_hits")
    ratings = spark.createDataFrame(rows, schemas.RATINGS)
    report = layers.evaluate_served_model(store, ratings, rank=8, max_iter=8).first()
    assert report.model_hits > report.popular_hits and report.model_hits <= min(report.held_out_pairs, 5 * report.users)
    assert {r.model: r.hit_rate for r in store.read("hit_rates").collect()} == {
        "popularity": report.popular_hit_rate, "implicit_als": report.model_hit_rate,
    }


def test_popular_lists_of_a_user_who_rated_nearly_everything(spark, monkeypatch):
    monkeypatch.setattr(ranking, "CANDIDATE_BLOCK", 7)
    rows = [(0, i, 3.0, 1) for i in range(100) if i not in (40, 99)] + [(u, i, 3.0, 1) for u in range(1, 9) for i in range(100) if i % (u + 1) == 0] + [(9, 99, 1.0, 1)]
    found = ranking.popular_unseen(spark.createDataFrame(rows, schemas.RATINGS)).collect()
    times = {i: sum(r[1] == i for r in rows) for i in range(100)}
    expected = [
        (u, rank, item, float(times[item]))
        for u in range(10)
        for rank, item in enumerate(sorted({i for i in times if times[i]} - {r[1] for r in rows if r[0] == u}, key=lambda i: (-times[i], i))[:5], 1)
    ]
    assert sorted(map(tuple, found)) == expected


def test_dashboard_orders_tied_titles_like_the_report(spark):
    gold = spark.createDataFrame([(1, 7, 1.0), (2, 8, 1.0)], "user_id long, item_1 long, score_1 double")
    items = spark.createDataFrame([(7, "Z", "A"), (8, "B", "A")], "item_id long, title string, genres string")
    listed = serving.dashboard(gold, items, None, 1).where("section = 'most_recommended'").orderBy("position").collect()
    assert [r.label for r in listed] == [r.title for r in serving.most_recommended(gold, items).collect()] == ["Z", "B"]
