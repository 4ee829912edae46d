"""Per-user top-N lists of unseen items, and their wide serving layout.

The popularity lists score few (user, item) pairs.  They rest on one
fact: a user's n best unseen items always lie within its ``n + seen_count``
best items overall.  Candidates are therefore generated per user only that
deep, the seen items are removed with an anti-join, and a windowed
``row_number`` (planned with a per-partition group limit before the shuffle)
keeps the first n.  The work is linear in users plus rated pairs.  The model's
lists score every pair, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasteflow.config import shuffle_partitions
from tasteflow.operators.implicit import ImplicitModel
from tasteflow.operators.indexing import dense_index, item_codes, user_codes

# Candidate ranks below this are joined to the global ranking by broadcast:
# every user asks for the first few ranks, so those keys are the hottest, and
# this many ranking rows is a fixed size bound whatever the data volume.
BROADCAST_RANKS = 65536
CANDIDATE_BLOCK = 1024


def exclude_seen(candidates: DataFrame, seen: DataFrame, keys: tuple[str, str] = ("user_id", "item_id")) -> DataFrame:
    """Removes candidates the user has rated, whatever the rating."""
    return candidates.join(seen.select(*keys), list(keys), "left_anti")


def top_n_per_user(
    scores: DataFrame,
    n: int = 5,
    user: str = "user_id",
    item: str = "item_id",
    score: str = "score",
) -> DataFrame:
    """Ranks 1..n within each user by descending score, ties by ascending item."""
    w = Window.partitionBy(user).orderBy(F.desc(score), F.asc(item))
    return (
        scores.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select(user, F.col("rank").cast("int").alias("rank"), item, F.col(score).cast("double").alias(score))
    )


def widen_recommendations(recs: DataFrame, n: int = 5) -> DataFrame:
    """One row per user: ``item_1, score_1, ..., item_n, score_n``; null past its list."""
    cols = []
    for k in range(1, n + 1):
        hit = F.col("rank") == k
        cols.append(F.max(F.when(hit, F.col("item_id"))).cast("bigint").alias(f"item_{k}"))
        cols.append(F.max(F.when(hit, F.col("score"))).cast("double").alias(f"score_{k}"))
    return recs.groupBy("user_id").agg(*cols)


def long_recommendations(gold: DataFrame, n: int = 5) -> DataFrame:
    """Back from the wide layout to ``user_id, rank, item_id, score`` rows."""
    entries = F.array(
        *[F.struct(F.lit(k).alias("rank"), F.col(f"item_{k}").alias("item_id"), F.col(f"score_{k}").alias("score")) for k in range(1, n + 1)]
    )
    return gold.select("user_id", F.inline(entries)).where(F.col("item_id").isNotNull())


def _join_ranks(candidates: DataFrame, ranking: DataFrame, rank: str) -> DataFrame:
    """Equi-join on a rank column, broadcasting the bounded hot head of the ranking."""
    head = ranking.where(F.col(rank) < BROADCAST_RANKS)
    tail = ranking.where(F.col(rank) >= BROADCAST_RANKS)
    hot = candidates.where(F.col(rank) < BROADCAST_RANKS).join(F.broadcast(head), rank, "inner")
    cold = candidates.where(F.col(rank) >= BROADCAST_RANKS).join(tail, rank, "inner")
    return hot.unionByName(cold)


def popular_unseen(ratings: DataFrame, n: int = 5) -> DataFrame:
    """Each user's n most-rated items it has not rated: ``user_id, rank, item_id, score``.

    ``score`` is the item's number of rating rows.  Items are placed in one
    global order (score descending, id ascending) by a distributed dense
    index; each user then takes the first ``n + seen`` positions of that
    order as candidates.  They are laid out in blocks of ``CANDIDATE_BLOCK``
    positions that are dealt over the tasks, so no task holds the whole list
    of a user who has rated most of the catalogue.
    """
    scores = ratings.groupBy("item_id").agg(F.count(F.lit(1)).cast("double").alias("score"))
    ranking = dense_index(scores, [F.desc("score"), F.asc("item_id")], "position")
    item_count = ranking.agg(F.count(F.lit(1))).scalar()
    seen = ratings.select("user_id", "item_id").distinct()
    depth = F.least(F.lit(n) + F.col("seen"), item_count)
    candidates = (
        seen.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("seen"))
        .select("user_id", depth.cast("bigint").alias("depth"))
        .select("user_id", "depth", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("depth") - 1, F.lit(CANDIDATE_BLOCK).cast("bigint"))).alias("first"))
        .repartition(shuffle_partitions(ratings.sparkSession), "user_id", "first")
        .select("user_id", F.explode(F.sequence("first", F.least(F.col("first") + CANDIDATE_BLOCK, "depth") - 1)).alias("position"))
    )
    ranked = _join_ranks(candidates, ranking.select("position", "item_id", "score"), "position")
    return top_n_per_user(exclude_seen(ranked.select("user_id", "item_id", "score"), seen), n)


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of each user block and item block, which follow one another."""
    held, current = [], None
    for batch in batches:
        cell = batch.column("user_block").to_numpy().astype(np.int64) << 32 | batch.column("item_block").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(cell)) + 1), len(cell)]
        for begin, end in zip(cuts, cuts[1:]):
            if begin < end:
                if held and cell[begin] != current:
                    yield pa.Table.from_batches(held)
                    held = []
                current = cell[begin]
                held.append(batch.slice(begin, end - begin))
    if held:
        yield pa.Table.from_batches(held)


def highest(scores: np.ndarray, n: int) -> np.ndarray:
    """Marks the ``n`` highest finite scores of every row, ties from the left."""
    if scores.shape[1] > n:
        least = -np.partition(-scores, n - 1, axis=1)[:, n - 1 : n]
        chosen = scores >= least
        crowded = chosen.sum(axis=1) > n
        above, level = scores[crowded] > least[crowded], scores[crowded] == least[crowded]
        chosen[crowded] = above | (level & (level.cumsum(axis=1) <= n - above.sum(axis=1, keepdims=True)))
    else:
        chosen = np.ones(scores.shape, bool)
    return chosen & np.isfinite(scores)


class ItemTiles:
    """Item factors in tiles of falling length, so that a search can end at items too short to matter.

    No product exceeds the lengths of its two factors multiplied.  Once a user's ``n`` best items
    score more than that for the longest factor of a tile, no later tile can hold a better one.
    """

    def __init__(self, factors: np.ndarray):
        lengths = np.linalg.norm(factors, axis=1)
        by_length = np.argsort(-lengths, kind="stable")
        # Within a tile items keep their order, which settles ties.
        self.items = [np.sort(by_length[at : at + ITEMS_AT_ONCE]) for at in range(0, len(factors), ITEMS_AT_ONCE)]
        self.factors = [factors[items].T for items in self.items]
        self.longest = [lengths[items].max() for items in self.items]
        self.tile, self.column = np.empty(len(factors), np.int64), np.empty(len(factors), np.int64)
        for number, items in enumerate(self.items):
            self.tile[items], self.column[items] = number, np.arange(len(items))

    def best(self, users: np.ndarray, seen_user: np.ndarray, seen_item: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """User, item and score of each user's ``n`` highest products with items that are not among its seen ones."""
        scores, items = np.full((len(users), n), -np.inf, np.float32), np.full((len(users), n), len(self.tile))
        reach = np.linalg.norm(users, axis=1) * ROUNDING
        by_tile = np.argsort(self.tile[seen_item], kind="stable")
        seen_user, seen_item = seen_user[by_tile], seen_item[by_tile]
        bounds, place = np.searchsorted(self.tile[seen_item], np.arange(len(self.items) + 1)), np.empty(len(users), np.int64)
        for number, (tile, factors, longest) in enumerate(zip(self.items, self.factors, self.longest)):
            open_users = np.flatnonzero(reach * longest >= scores[:, -1])
            if not len(open_users):
                break
            found = users[open_users] @ factors
            place[:] = -1
            place[open_users] = np.arange(len(open_users))
            own = slice(bounds[number], bounds[number + 1])
            row, column = place[seen_user[own]], self.column[seen_item[own]]
            found[row[row >= 0], column[row >= 0]] = -np.inf
            better = np.flatnonzero(found.max(axis=1) >= scores[open_users, -1])
            row, column = np.nonzero(highest(found[better], n))
            slot = n + np.arange(len(row)) - np.searchsorted(row, row)
            changed = open_users[better]
            both_scores, both_items = (np.pad(held[changed], ((0, 0), (0, n)), constant_values=held_none) for held, held_none in ((scores, -np.inf), (items, len(self.tile))))
            both_scores[row, slot], both_items[row, slot] = found[better[row], column], tile[column]
            order = np.lexsort((both_items, -both_scores))[:, :n]
            scores[changed], items[changed] = np.take_along_axis(both_scores, order, 1), np.take_along_axis(both_items, order, 1)
        user, rank = np.nonzero(np.isfinite(scores))
        return user, items[user, rank], scores[user, rank]


def _best_of_cell(cell: pa.Table, n: int) -> Iterator[pa.RecordBatch]:
    """The ``n`` best unseen items of one item block for every user of one user block."""
    first_item, first_seen = np.searchsorted(cell.column("kind").to_numpy(), [1, 2])
    users, items = cell.slice(0, first_item), cell.slice(first_item, first_seen - first_item)
    if not len(users) or not len(items):
        return
    user_ids, item_ids = users.column("user_idx").to_numpy(), items.column("item_idx").to_numpy()
    user_factors, item_factors = (np.vstack([c.flatten().to_numpy().reshape(len(c), -1) for c in side.column("features").chunks if len(c)]) for side in (users, items))
    seen, tiles = cell.slice(first_seen), ItemTiles(item_factors)
    seen_user, seen_item = np.searchsorted(user_ids, seen.column("user_idx").to_numpy()), np.searchsorted(item_ids, seen.column("item_idx").to_numpy())
    for begin in range(0, len(user_ids), USERS_AT_ONCE):
        own = slice(*np.searchsorted(seen_user, [begin, begin + USERS_AT_ONCE]))
        user, item, score = tiles.best(user_factors[begin : begin + USERS_AT_ONCE], seen_user[own] - begin, seen_item[own], n)
        found = [pa.array(user_ids[begin + user], pa.int32()), pa.array(item_ids[item], pa.int32()), pa.array(score, pa.float64())]
        yield pa.RecordBatch.from_arrays(found, names=["user_idx", "item_idx", "score"])


# A block of users and one of items are scored together; the largest arrays of a
# task are its factors and seen pairs.  Every factor is copied once per block of the
# other side, so large blocks keep the shuffle small.
USER_BLOCK = 65536
ITEM_BLOCK = 131072
# Scores held at once; they should fit the processor's cache.
USERS_AT_ONCE, ITEMS_AT_ONCE = 512, 1024
# Single-precision products may exceed the bound by their rounding error.
ROUNDING = 1.0001


def block_counts(users: int, items: int, slots: int) -> tuple[int, int]:
    """How many blocks of users and of items are scored against each other; at least ``slots`` pairs of blocks."""
    item_blocks = max(1, -(-items // ITEM_BLOCK))
    return max(-(-slots // item_blocks), -(-users // USER_BLOCK)), item_blocks


def recommend_unseen(model: ImplicitModel, matrix: DataFrame, codes: DataFrame, n: int = 5) -> DataFrame:
    """Each trained user's n highest-scoring unrated items: ``user_id, rank, item_id, score``."""
    users = model.userFactors.select(F.col("id").alias("user_idx"), "features")
    items = model.itemFactors.select(F.col("id").alias("item_idx"), "features")
    return best_unseen(users, items, matrix, codes, n)


def best_unseen(users: DataFrame, items: DataFrame, matrix: DataFrame, codes: DataFrame, n: int = 5) -> DataFrame:
    """The n items with the highest products of factors that are not in a user's rows of ``matrix``.

    ``users`` and ``items`` have ``features`` beside ``user_idx`` and ``item_idx``,
    which ``codes`` resolves.  Users and items are dealt into blocks.  Every pair of blocks is scored by a
    matrix product, the seen pairs among them are masked, and n items per
    user are kept; the best n over all item blocks follow.  However many items a user has
    rated, no row or list grows with it.  Ties go to the smaller item id, which
    has the smaller index.
    """
    spark = matrix.sparkSession
    user_blocks, item_blocks = block_counts(users.count(), items.count(), 2 * spark.sparkContext.defaultParallelism)
    user_block, item_block = F.pmod("user_idx", F.lit(user_blocks)), F.pmod("item_idx", F.lit(item_blocks))

    def part(kind: int, rows: DataFrame, user_block: Column, item_block: Column) -> DataFrame:
        # Rows without factors have an empty list: Spark's Arrow writer takes time with the square of a batch's null lists.
        columns = [F.col(c) if c in rows.columns else missing for c, missing in (("user_idx", F.lit(None)), ("item_idx", F.lit(None)), ("features", F.array()))]
        typed = [c.cast(t).alias(name) for c, t, name in zip(columns, ("int", "int", "array<float>"), ("user_idx", "item_idx", "features"))]
        return rows.select(user_block.alias("user_block"), item_block.alias("item_block"), F.lit(kind).alias("kind"), *typed)

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    parts = (part(0, users, user_block, every(item_blocks)), part(1, items, every(user_blocks), item_block), part(2, matrix, user_block, item_block))
    cell = ["user_block", "item_block"]
    ordered = reduce(DataFrame.unionByName, parts).repartition(shuffle_partitions(spark), *cell).sortWithinPartitions(*cell, "kind", "user_idx", "item_idx")

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _cells(batches):
            yield from _best_of_cell(rows, n)

    top = top_n_per_user(ordered.mapInArrow(best, "user_idx int, item_idx int, score double"), n, user="user_idx", item="item_idx")
    return top.join(user_codes(codes), "user_idx").join(item_codes(codes), "item_idx").select("user_id", "rank", "item_id", "score")
