"""Streaming clean and running aggregates end equal to their batch versions."""

from tasteflow import schemas
from tasteflow.operators import cleaning, segmentation
from tasteflow.streaming import ratings as streams


def _rows(spark, rows):
    return spark.createDataFrame(rows, schemas.RATINGS)


WAVES = [
    [(1, 10, 4.0, 1_600_000_000), (1, 10, 4.0, 1_600_000_000), (2, 10, 5.0, 1_600_000_100), (3, 11, None, 1_600_000_200)],
    [(2, 11, 3.0, 1_600_100_000), (4, 12, float("nan"), 1_600_100_000), (1, 10, 5.0, 1_600_200_000)],
    # replays of earlier rows, a row late by about a month, and a guest row
    [(1, 10, 4.0, 1_600_000_000), (2, 10, 5.0, 1_600_000_100), (5, 11, 2.0, 1_597_500_000), (0, 12, 1.0, 1_600_300_000)],
]


def _land(spark, inbox, wave):
    _rows(spark, wave).coalesce(1).write.mode("append").parquet(inbox)


def test_clean_stream_restarts_and_ends_equal_to_batch_clean(spark, scratch_dir):
    inbox, target = f"{scratch_dir}/inbox", f"{scratch_dir}/clean"
    changes_items, changes_users = f"{scratch_dir}/items", f"{scratch_dir}/users"
    for wave in WAVES:
        _land(spark, inbox, wave)
        q = streams.run_clean_stream(streams.ratings_stream(spark, inbox, 1), target, f"{scratch_dir}/ck")
        q.awaitTermination()
        for run, log, ck in (
            (streams.run_item_counts_stream, changes_items, "ck_items"),
            (streams.run_user_features_stream, changes_users, "ck_users"),
        ):
            run(streams.clean_table_stream(spark, target), log, f"{scratch_dir}/{ck}").awaitTermination()
    everything = _rows(spark, [r for w in WAVES for r in w])
    expected = sorted(tuple(r) for r in cleaning.clean_ratings(everything).collect())
    got = sorted(tuple(r)[:5] for r in streams.read_clean_stream_table(spark, target).collect())
    assert got == expected
    items = sorted(tuple(r) for r in streams.item_counts_snapshot(spark, changes_items).collect())
    assert items == [(10, 3, 14 / 3, 1_600_200_000), (11, 2, 2.5, 1_600_100_000), (12, 1, 1.0, 1_600_300_000)]
    users = sorted(tuple(r) for r in streams.user_features_snapshot(spark, changes_users).collect())
    assert users == sorted(tuple(r) for r in segmentation.user_features(cleaning.clean_ratings(everything)).collect())
    snapshots = f"{scratch_dir}/item_snapshots"
    upto = streams.compact_changes(spark, changes_items, snapshots, "item_id", streams.ITEM_VALUES)
    assert upto is not None
    assert streams.compact_changes(spark, changes_items, snapshots, "item_id", streams.ITEM_VALUES) == upto
    compacted = sorted(tuple(r) for r in streams.item_counts_snapshot(spark, changes_items, snapshots).collect())
    assert compacted == items


def test_replayed_batch_writes_nothing_twice(spark, scratch_dir):
    target = f"{scratch_dir}/clean"
    writer = streams.CleanRatingsWriter(target)
    batch = cleaning.clean_ratings(_rows(spark, WAVES[0] + WAVES[1]))
    writer(batch, 0)
    writer(batch, 0)
    writer(batch.limit(1), 0)
    assert streams.read_clean_stream_table(spark, target).count() == batch.count()


def test_unfinished_batch_folder_is_rewritten(spark, scratch_dir):
    target = f"{scratch_dir}/clean"
    writer = streams.CleanRatingsWriter(target)
    batch = cleaning.clean_ratings(_rows(spark, WAVES[0] + WAVES[1]))
    # an attempt that stopped before committing: files but no success marker
    batch.limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(writer.folder(3))
    writer(batch, 3)
    assert streams.read_clean_stream_table(spark, target).count() == batch.count()


def test_seen_rows_are_kept_on_disk_not_in_memory(spark, scratch_dir):
    spark.createDataFrame([(1, 2, 3.0, 4)] * 2, schemas.RATINGS).write.parquet(f"{scratch_dir}/inbox")
    query = streams.run_clean_stream(streams.ratings_stream(spark, f"{scratch_dir}/inbox"), f"{scratch_dir}/clean", f"{scratch_dir}/progress")
    query.awaitTermination()
    state = query.recentProgress[0]["stateOperators"][0]
    assert any("rocksdb" in metric.lower() for metric in state["customMetrics"]) and state["numRowsTotal"] == 1
    assert spark.conf.get(streams.STATE_PROVIDER, None) is None
