"""Exact top-k inner-product search over an impact-ordered index.

Vectors are dealt into blocks.  In a block's index every dimension lists its
vectors by component, cut into segments of like value.  For a query, a segment's
impact is what its vectors gain at most over the dimension's worst value.
Segments of all dimensions are processed by descending impact, in a few rounds.
A vector's score is bounded by the impacts of its own segments where these are
processed, and by the next impact of the dimension elsewhere.  After each round the
vectors with the highest bounds get their exact scores, and all whose bound is below the
worst of these drop out.  The search stops only when that proof leaves few
vectors or no segment is left; those vectors get their exact scores.

Queries also come in blocks, and every query block meets every vector block, so no
task holds more than one block of each.  A vector block is copied to as many lanes as it
takes to keep all tasks busy, and each lane serves its share of the query blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasteflow.config import shuffle_partitions
from tasteflow.llm.common import cut_lineage

SCALE = 256
VECTOR_BLOCK = 8192
QUERY_BLOCK = 256
SEGMENTS = 64
ROUNDS = (0.75, 1.0)
FEW = 16


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Rows of integers, shorter ones filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(vectors), int(sizes.max(initial=0))), np.int64)
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return rows


class ImpactIndex:
    """One block's segments: the value range of each, and each vector's segment per dimension."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.ids, self.rows = ids, rows
        order = np.argsort(rows, axis=0, kind="stable")
        cuts = np.unique(np.linspace(0, len(ids), SEGMENTS + 1).astype(int))
        segment = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
        self.segments = np.empty(rows.shape[::-1], np.int64)
        np.put_along_axis(self.segments, order.T, segment[None, :], axis=1)
        ordered = np.take_along_axis(rows, order, axis=0)
        self.low, self.high = ordered[cuts[:-1]].T.copy(), ordered[cuts[1:] - 1].T.copy()

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The best ``k`` vectors other than ``query_id`` and their exact scores; ties to smaller ids."""
        width = min(len(query), self.rows.shape[1])
        query = np.pad(query[:width], (0, self.rows.shape[1] - width))
        least, most = np.sort((self.low * query[:, None], self.high * query[:, None]), axis=0)
        worst = least.min(axis=1, keepdims=True)
        impact, base = most - worst, int(worst.sum())
        order = np.argsort(-impact, axis=None, kind="stable")

        waiting, done = impact.copy(), 0
        possible, floor = np.flatnonzero(self.ids != query_id), np.iinfo(np.int64).min
        for share in ROUNDS:
            if len(possible) <= max(k, len(self.ids) // FEW):
                break
            now = order[done : int(share * len(order))]
            done += len(now)
            waiting.flat[now] = 0
            bounds = np.where(waiting > 0, waiting.max(axis=1, keepdims=True), impact)
            reach = np.zeros(len(self.ids), np.int64)
            for bound, segment in zip(bounds, self.segments):
                reach += bound[segment]
            reach = reach[possible]
            leading = possible[np.argpartition(reach, -k)[-k:]]
            floor = max(floor, int((self.rows[leading] @ query).min()) - base)
            possible = possible[reach >= floor]
        scores = self.rows[possible] @ query
        best = np.lexsort((self.ids[possible], -scores))[:k]
        return self.ids[possible[best]], scores[best]


def _blocks(rows: DataFrame, size: int) -> tuple[DataFrame, int]:
    """``id``, ``v`` dealt by a hash of the id into blocks of about ``size`` rows; their number."""
    count = max(1, -(-rows.count() // size))
    block = F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias("block")
    return rows.groupBy(block).agg(F.collect_list(F.struct("id", "v")).alias("members")), count


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = SCALE) -> DataFrame:
    """The ``k`` highest inner products of every query with all other vectors.

    ``vectors`` has ``vec_id`` and ``embedding``.  Components become
    floor(scale * x) and scores are exact integers.  Vectors that are null or hold
    a null, NaN or infinite component take no part; missing trailing components
    count as 0.  Returns ``query_id``, ``rank`` from 1, ``vec_id``, ``score``; equal
    scores go to the smaller id.  Rows that repeat a query's id count as that
    query itself.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    named = vectors.select(F.col("vec_id").alias("id"), "embedding", is_query.alias("asked"))
    rows = cut_lineage(named.where(F.col("embedding").isNotNull() & finite).select("id", whole.alias("v"), "asked"))
    index, blocks = _blocks(rows, VECTOR_BLOCK)
    queries, query_blocks = _blocks(rows.where("asked").dropDuplicates(["id"]), QUERY_BLOCK)
    tasks = max(vectors.sparkSession.sparkContext.defaultParallelism, shuffle_partitions(vectors.sparkSession))
    lanes = min(query_blocks, -(-tasks // blocks))

    def each(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    queries = queries.select(F.pmod("block", F.lit(lanes)).alias("lane"), F.col("members").alias("queries"), each(blocks).alias("block"))
    copies = index.withColumn("lane", each(lanes))
    pairs = queries.repartition(tasks, "block", "lane").join(copies.repartition(tasks, "block", "lane"), ["block", "lane"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        built = None
        for batch in batches:
            for block, asked, members in zip(batch.column("block").to_pylist(), batch.column("queries"), batch.column("members")):
                if built is None or built[0] != block:
                    built = block, ImpactIndex(members.values.field("id").to_numpy(), _matrix(members.values.field("v")))
                found = [(q, *built[1].search(q, v, k)) for q, v in zip(asked.values.field("id").to_numpy(), _matrix(asked.values.field("v")))]
                columns = [np.repeat([q for q, _, _ in found], [len(ids) for _, ids, _ in found]), *(np.concatenate(x) for x in list(zip(*found))[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = pairs.select("block", "queries", "members").mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
