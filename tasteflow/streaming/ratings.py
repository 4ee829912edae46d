"""Streaming clean ratings and running per-item and per-user aggregates.

The clean stream reads rating export files as they land, drops incomplete
rows and removes exact repeats with Structured Streaming's de-duplication:
the state store keeps every distinct row seen so far, keyed by the row, so a
repeat is dropped however late it arrives (no watermark: a replay may come at
any time), and each micro-batch costs lookups for its own rows only.  State is kept
in RocksDB, on disk, unless the session names another state store provider.

Each micro-batch's new rows go to their own folder, ``batch=<id>``, under the
clean table.  A replayed micro-batch (after a restart) finds its folder
complete and writes nothing; an attempt that failed before its write job
committed left no visible files, and the replay writes the folder afresh.
Together with the checkpointed source offsets and state, every kept row is
written exactly once.

The running aggregates read the clean table as a file stream (each file is
consumed once, tracked by the checkpoint), keep their totals in the state
store, and append only changed keys each micro-batch to a changelog tagged
with the batch id.  The current totals are the latest changelog row per key; a compaction writes
them as a snapshot so later reads skip the change folders it covers.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tasteflow import schemas
from tasteflow.functions import epoch_seconds_to_date

ROW_KEY = ["user_id", "item_id", "rating", "ts"]
BATCH_COLUMN = "batch"
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
CLEAN_STREAM_SCHEMA = StructType(schemas.CLEAN_RATINGS.fields + [StructField(BATCH_COLUMN, LongType(), True)])


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, if the session has no provider of its own.

    Spark's default holds all state in the executors' memory.
    """
    if spark.conf.get(STATE_PROVIDER, None):
        yield
        return
    spark.conf.set(STATE_PROVIDER, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(STATE_PROVIDER)


def ratings_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rating export files under ``source`` as a stream, oldest files first."""
    reader = spark.readStream.schema(schemas.RATINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def clean_rating_stream(ratings: DataFrame) -> DataFrame:
    """Complete, never-seen-before rows of a rating stream, with ``rating_date``."""
    complete = ratings.select(*ROW_KEY).na.drop(how="any")
    return complete.dropDuplicates(ROW_KEY).withColumn("rating_date", epoch_seconds_to_date("ts"))


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.text(path).schema
        return True
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def _run_only(batch: DataFrame) -> None:
    """Run a micro-batch whose files exist already, since its state must still be committed."""
    batch.write.format("noop").mode("overwrite").save()


class CleanRatingsWriter:
    """``foreachBatch`` function writing each micro-batch's rows to ``<target>/batch=<id>``."""

    def __init__(self, target: str):
        self.target = target.rstrip("/")

    def folder(self, batch_id: int) -> str:
        return f"{self.target}/{BATCH_COLUMN}={batch_id}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        folder = self.folder(batch_id)
        if _exists(batch.sparkSession, f"{folder}/_SUCCESS"):
            _run_only(batch)
            return
        batch.select(*ROW_KEY, "rating_date").write.mode("overwrite").parquet(folder)


def read_clean_stream_table(spark: SparkSession, target: str) -> DataFrame:
    """The clean table a clean stream maintains, ``batch`` column included."""
    return spark.read.schema(CLEAN_STREAM_SCHEMA).parquet(target)


def run_clean_stream(
    ratings: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the clean stream from a streaming ratings frame into ``target``."""
    writer = (
        clean_rating_stream(ratings)
        .writeStream.foreachBatch(CleanRatingsWriter(target))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    with _state_on_disk(ratings.sparkSession):
        return writer.start()


def clean_table_stream(spark: SparkSession, clean_folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The clean table's files as a stream, each file consumed once."""
    reader = spark.readStream.schema(CLEAN_STREAM_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(clean_folder)


def append_changes(changelog: str):
    """``foreachBatch`` function writing a micro-batch's changed keys to ``batch_id=<id>``.

    A replayed micro-batch finds its folder complete and writes nothing.
    """

    def write(changes: DataFrame, batch_id: int) -> None:
        folder = f"{changelog.rstrip('/')}/batch_id={batch_id}"
        if _exists(changes.sparkSession, f"{folder}/_SUCCESS"):
            _run_only(changes)
            return
        changes.write.mode("overwrite").parquet(folder)

    return write


def _run_changes(aggregated: DataFrame, changelog: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(append_changes(changelog))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    with _state_on_disk(aggregated.sparkSession):
        return writer.start()


def item_totals(clean: DataFrame) -> DataFrame:
    """Running per-item totals of a clean rating stream (state: count, sum, max)."""
    return clean.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("total_ratings"),
        F.sum("rating").alias("stars"),
        F.max("ts").alias("last_ts"),
    )


def user_totals(clean: DataFrame) -> DataFrame:
    """Running per-user segmentation features of a clean rating stream."""
    return clean.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rating_count"),
        F.sum("rating").alias("stars"),
    )


def run_item_counts_stream(clean: DataFrame, changelog: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    return _run_changes(item_totals(clean), changelog, checkpoint, available_now)


def run_user_features_stream(clean: DataFrame, changelog: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    return _run_changes(user_totals(clean), changelog, checkpoint, available_now)


def _latest_compaction(spark: SparkSession, snapshots: str | None) -> int | None:
    """Newest complete compaction under ``snapshots`` (a listing of success markers only)."""
    if not snapshots or not _exists(spark, snapshots):
        return None
    markers = spark.read.format("binaryFile").load(f"{snapshots.rstrip('/')}/upto=*/_SUCCESS").select("path")
    upto = markers.select(F.regexp_extract("path", r"upto=([0-9]+)", 1).cast("bigint").alias("upto"))
    return upto.agg(F.max("upto")).first()[0]


def current_snapshot(
    spark: SparkSession, changelog: str, key: str, values: list[str], snapshots: str | None = None
) -> DataFrame:
    """Latest changelog row per key: the current state of a running aggregate.

    With ``snapshots`` (see :func:`compact_changes`), the newest compaction is
    read instead of the changes it covers; the ``batch_id`` partitions up to it
    are pruned from the scan.
    """
    log = spark.read.parquet(changelog).select(key, *values, "batch_id")
    upto = _latest_compaction(spark, snapshots)
    if upto is not None:
        base = spark.read.parquet(f"{snapshots.rstrip('/')}/upto={upto}").select(key, *values, F.lit(upto).cast("bigint").alias("batch_id"))
        log = base.unionByName(log.where(F.col("batch_id") > F.lit(upto)))
    latest = log.groupBy(key).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return latest.select(key, *[F.col(f"v.{c}").alias(c) for c in values])


def compact_changes(spark: SparkSession, changelog: str, snapshots: str, key: str, values: list[str]) -> int | None:
    """Write the current state as ``<snapshots>/upto=<newest batch>``; returns that batch id.

    Readers given ``snapshots`` then skip every change folder up to it.  The
    change folders stay in place.
    """
    if not _exists(spark, changelog):
        return None
    newest = spark.read.parquet(changelog).agg(F.max("batch_id")).first()[0]
    if newest is None:
        return None
    folder = f"{snapshots.rstrip('/')}/upto={newest}"
    if not _exists(spark, f"{folder}/_SUCCESS"):
        current_snapshot(spark, changelog, key, values, snapshots).write.mode("overwrite").parquet(folder)
    return newest


ITEM_VALUES = ["total_ratings", "stars", "last_ts"]
USER_VALUES = ["rating_count", "stars"]


def item_counts_snapshot(spark: SparkSession, changelog: str, snapshots: str | None = None) -> DataFrame:
    """Current per-item totals: ``item_id, total_ratings, avg_rating, last_ts``."""
    snap = current_snapshot(spark, changelog, "item_id", ITEM_VALUES, snapshots)
    return snap.select(
        "item_id",
        F.col("total_ratings").cast("bigint"),
        (F.col("stars") / F.col("total_ratings")).alias("avg_rating"),
        F.col("last_ts").cast("bigint"),
    )


def user_features_snapshot(spark: SparkSession, changelog: str, snapshots: str | None = None) -> DataFrame:
    """Current per-user features: ``user_id, avg_rating, rating_count``."""
    snap = current_snapshot(spark, changelog, "user_id", USER_VALUES, snapshots)
    return snap.select(
        "user_id",
        (F.col("stars") / F.col("rating_count")).alias("avg_rating"),
        F.col("rating_count").cast("bigint"),
    )
