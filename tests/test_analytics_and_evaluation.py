"""Hand-computed cases of aggregates, segments, splits and the baseline."""

import math

from tasteflow import schemas
from tasteflow.operators import  indexing, segmentation


def _ratings(spark, rows):
    return spark.createDataFrame([(u, i, float(r), t) for u, i, r, t in rows], schemas.RATINGS)


def test_segments_example(spark):
    rows = [(1, i, 4, i) for i in range(4)] + [(2, i, s, i) for i, s in enumerate([5, 4, 4, 2])]
    rows += [(3, i, 5, i) for i in range(3)] + [(4, 0, 1, 0)]
    segments = segmentation.segment_users(segmentation.user_features(_ratings(spark, rows)))
    assert {r.user_id: r.cluster for r in segments.collect()} == {1: 0, 2: 1, 3: 2, 4: 2}
    summary = {r.cluster: r for r in segmentation.segment_summary(segments).collect()}
    assert summary[2].users_count == 2
    assert summary[2].cluster_avg_rating == 3.0 and summary[2].cluster_avg_rating_count == 2.0
    assert [r.cluster for r in segmentation.segment_summary(segments).collect()] == [0, 1, 2]


def test_encode_ids_dense_in_sorted_order(spark):
    rows = [(30, 2**40, 1, 0), (10, 7, 1, 0), (2**40, 7, 1, 0), (30, 7, 2, 0)]
    codes = {(r.kind, r.id): r.idx for r in indexing.encode_ids(_ratings(spark, rows)).collect()}
    assert codes[("user", 10)] == 0 and codes[("user", 30)] == 1 and codes[("user", 2**40)] == 2
    assert codes[("item", 7)] == 0 and codes[("item", 2**40)] == 1


def test_dense_index_over_many_partitions_matches_ranks(spark):
    ids = spark.range(0, 5000, 3).withColumnRenamed("id", "id")
    got = sorted((r.id, r.idx) for r in indexing.dense_index(ids, ["id"], partitions=7).collect())
    assert got == [(v, k) for k, v in enumerate(range(0, 5000, 3))]


def test_interaction_matrix_sums_repeated_pairs(spark):
    m = indexing.interaction_matrix(_ratings(spark, [(1, 10, 4, 0), (1, 10, 5, 1), (2, 11, 3, 0)]))
    assert sorted((r.user_id, r.item_id, r.value) for r in m.collect()) == [(1, 10, 9.0), (2, 11, 3.0)]
