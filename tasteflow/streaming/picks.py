"""Stored recommendations kept honest between trainings.

A pick is withdrawn as soon as its user rates the item.  The picks themselves are
never rewritten, so they stay readable throughout: each micro-batch adds the pairs
it withdraws to a log, in a folder of its own, and readers leave them out.  A
replayed micro-batch writes its folder once.  The log is never larger than the picks
times the number of times they are rated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tasteflow.streaming.ratings import append_changes

PAIR = ["user_id", "item_id"]


def run_withdrawal_stream(ratings: DataFrame, picks: DataFrame, withdrawn: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Log the ``picks`` that a rating stream withdraws under the folder ``withdrawn``.

    Ratings with a null or NaN in any column withdraw nothing.  Progress is kept
    in ``checkpoint``, so a restart goes on where the last run stopped.  Stored picks take far
    more memory than their compressed files, so they are never broadcast.
    """
    rated = ratings.na.drop(how="any").select(*PAIR).join(picks.select(*PAIR).hint("merge"), PAIR, "left_semi")
    writer = rated.writeStream.foreachBatch(append_changes(withdrawn)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_picks(spark: SparkSession, picks: DataFrame, withdrawn: str) -> DataFrame:
    """The ``picks`` that are left, ranked anew without gaps: ``user_id, rank, item_id, score``."""
    gone = spark.read.schema("user_id bigint, item_id bigint").parquet(withdrawn)
    left = picks.join(gone.select(*PAIR).hint("merge"), PAIR, "left_anti")
    place = F.row_number().over(Window.partitionBy("user_id").orderBy("rank"))
    return left.select("user_id", place.alias("rank"), "item_id", "score")
