"""Dense, reversible 0-based indexes of ids, and the sparse rating matrix.

A dense index in sort order needs a global position for every row.  A
``row_number`` over an unpartitioned window would pull all ids into one task,
so instead the ids are range-partitioned in sort order, pinned with a reliable
checkpoint (range boundaries come from sampling, and must not change between
the counting pass and the numbering pass), counted per partition, and numbered
as ``partition offset + position within the partition``.  Only the per-partition
counts (one number per partition) reach the driver.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasteflow.config import state_root

# monotonically_increasing_id() puts the partition index in the bits above 33.
_PARTITION_SHIFT = 33


def dense_index(df: DataFrame, order: list[Column | str], name: str = "idx", partitions: int | None = None) -> DataFrame:
    """Adds ``name``: each row's 0-based position in ``order``.

    ``order`` must be a total order over the rows for the index to be unique
    and reproducible (for example distinct ids).  Without ``partitions`` their number follows the size
    of the rows, so that few ids do not make hundreds of files.
    """
    spark = df.sparkSession
    state_root(spark)
    dealt = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ranged = dealt.sortWithinPartitions(*order).checkpoint(eager=True)
    pid = F.spark_partition_id()
    counts = dict(ranged.groupBy(pid.alias("pid")).agg(F.count(F.lit(1)).alias("n")).collect())
    n_parts = ranged.rdd.getNumPartitions()
    sizes = [int(counts.get(i, 0)) for i in range(n_parts)]
    offsets = [0] + list(accumulate(sizes))[:-1]
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), pid + 1)
    local = F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), _PARTITION_SHIFT)
    return ranged.withColumn(name, offset + local)


def encode_column(df: DataFrame, column: str, name: str = "idx") -> DataFrame:
    """``(id, idx)`` for the distinct non-null values of ``column``, in ascending order."""
    ids = df.select(F.col(column).alias("id")).where(F.col("id").isNotNull()).distinct()
    return dense_index(ids, ["id"], name)


def encode_ids(ratings: DataFrame) -> DataFrame:
    """``kind, id, idx`` for every distinct user and item of ``ratings``.

    ``idx`` is the number of smaller ids of the same kind, so indexes run from
    0 without gaps and ``(kind, idx)`` gives the id back.  64-bit ids are kept
    exactly.
    """
    users = encode_column(ratings, "user_id").select(F.lit("user").alias("kind"), "id", "idx")
    items = encode_column(ratings, "item_id").select(F.lit("item").alias("kind"), "id", "idx")
    return users.unionByName(items)


def user_codes(codes: DataFrame) -> DataFrame:
    return codes.where(F.col("kind") == "user").select(F.col("id").alias("user_id"), F.col("idx").alias("user_idx"))


def item_codes(codes: DataFrame) -> DataFrame:
    return codes.where(F.col("kind") == "item").select(F.col("id").alias("item_id"), F.col("idx").alias("item_idx"))


def rated_pairs(ratings: DataFrame) -> DataFrame:
    """``user_id, item_id, value``: each pair's summed stars, kept as a checkpoint.

    Ids and matrix are both taken from it, so the ratings are read and cleaned once.
    Stars are summed per pair map-side before the shuffle, so a pair rated
    many times (replays) costs one partial row per partition.
    """
    state_root(ratings.sparkSession)
    return ratings.groupBy("user_id", "item_id").agg(F.sum("rating").cast("double").alias("value")).checkpoint()


def interaction_matrix(ratings: DataFrame, codes: DataFrame | None = None) -> DataFrame:
    """One row per (user, item) pair: summed stars plus both dense indexes."""
    pairs = rated_pairs(ratings)
    return code_pairs(pairs, encode_ids(pairs) if codes is None else codes)


def code_pairs(pairs: DataFrame, codes: DataFrame) -> DataFrame:
    """The ``pairs`` of known users and items with both dense indexes."""
    return (
        pairs.join(user_codes(codes), "user_id", "inner")
        .join(item_codes(codes), "item_id", "inner")
        .select("user_id", "item_id", "user_idx", "item_idx", "value")
    )
