"""Removal of lines that recur across documents, with levelled runs of line hashes.

The index keeps, for every line key seen, the number of documents that hold
it.  Each batch of documents adds one run, sorted by key, at level 0.  When a
level holds ``fanout`` runs, they merge into one run of the next level, so a key
is rewritten only a logarithmic number of times.  Keys that reach the document
threshold move to the settled keys; a later batch is anti-joined with those
before it adds its own run, since counting them further changes nothing.

A saved index can be opened again, so that tomorrow's batch meets today's lines.

A line's key is the line without ASCII white space at its ends and with A-Z
lower-cased, held as a 128-bit hash.
"""

from __future__ import annotations

import uuid
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tasteflow.config import fresh_state_dir

MIN_DOCUMENTS = 10
BATCHES = 4
MANIFEST = "version int, min_documents int, fanout int, levels array<array<string>>, settled array<string>"


def _key(line: bytes, min_length: int) -> bytes | None:
    """Hash of a line's key, or None for a key under ``min_length`` code points."""
    key = line.strip().lower()
    long_enough = len(key) >= min_length and (len(key) >= 4 * min_length or len(key.decode("utf-8", "replace")) >= min_length)
    return xxhash.xxh3_128_digest(key) if long_enough else None


def line_keys(text: Column, min_length: int = 1) -> Column:
    """Distinct line keys of a text as an array of 16-byte hashes; null is one empty line."""

    @F.arrow_udf("array<binary>")
    def keys(texts: pa.Array) -> pa.Array:
        lines = ((t.as_py() or "").encode().split(b"\n") for t in texts)
        return pa.array([list({_key(line, min_length) for line in own} - {None}) for own in lines], pa.list_(pa.binary()))

    return keys(text)


class LineIndex:
    """Document counts of line keys in levelled runs under ``folder``.

    ``levels`` and ``settled`` name the runs that hold open and settled keys.
    """

    def __init__(self, spark: SparkSession, folder: str, min_documents: int = MIN_DOCUMENTS, fanout: int = 2):
        self.spark, self.folder = spark, folder
        self.min_documents, self.fanout = min_documents, fanout
        self.levels: list[list[str]] = [[]]
        self.settled: list[str] = []
        self.version = 0

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> LineIndex:
        """The index as last saved in ``folder``; runs written after that do not count."""
        last = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").orderBy(F.desc("version")).first()
        index = cls(spark, folder, last.min_documents, last.fanout)
        index.levels, index.settled, index.version = last.levels, last.settled, last.version
        return index

    def save(self) -> None:
        """Make the present state the one that :meth:`open` finds."""
        self.version += 1
        state = [(self.version, self.min_documents, self.fanout, self.levels, self.settled)]
        self.spark.createDataFrame(state, MANIFEST).coalesce(1).write.mode("append").parquet(f"{self.folder}/manifest")

    def add(self, keys: DataFrame) -> None:
        """Add one batch: a row with ``key`` and ``n`` for the documents that hold the key."""
        for run in self.settled:
            keys = keys.join(self._settled_keys(run), "key", "left_anti")
        self._place(keys.groupBy("key").agg(F.sum("n").alias("n")), 0)

    def frequent(self) -> DataFrame:
        """All keys held by at least ``min_documents`` documents of the batches so far."""
        runs = [run for level in self.levels for run in level]
        if len(runs) > 1:
            self.levels = [[] for _ in self.levels]
            self._place(self._merged(runs), len(self.levels) - 1)
        return reduce(DataFrame.unionByName, map(self._settled_keys, self.settled))

    def _run(self, name: str) -> DataFrame:
        return self.spark.read.schema("key binary, n bigint, settled boolean").parquet(f"{self.folder}/{name}")

    def _settled_keys(self, name: str) -> DataFrame:
        return self._run(name).where("settled").select("key")

    def _merged(self, runs: list[str]) -> DataFrame:
        open_keys = [self._run(run).where("not settled").select("key", "n") for run in runs]
        return reduce(DataFrame.unionByName, open_keys).groupBy("key").agg(F.sum("n").alias("n"))

    def _place(self, counts: DataFrame, level: int) -> None:
        """Write a run, move its frequent keys to the settled ones, compact full levels."""
        name = f"run-{uuid.uuid4().hex}"
        split = counts.withColumn("settled", F.col("n") >= self.min_documents)
        split.sortWithinPartitions("settled", "key").write.partitionBy("settled").parquet(f"{self.folder}/{name}")
        self.settled.append(name)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(name)
        if len(self.levels[level]) == self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._place(self._merged(full), level + 1)


def frequent_lines(docs: DataFrame, min_length: int = 1, min_documents: int = MIN_DOCUMENTS, batches: int = BATCHES) -> DataFrame:
    """Keys of the lines found in at least ``min_documents`` rows of ``docs``.

    The documents enter the index in ``batches`` batches by a hash of their id.
    """
    spark = docs.sparkSession
    folder = fresh_state_dir(spark, "line-runs")
    batch = F.pmod(F.xxhash64("doc_id"), F.lit(batches)).cast("int")
    found = docs.select(batch.alias("batch"), F.explode(line_keys(F.col("text"), min_length)).alias("key"))
    found.groupBy("batch", "key").agg(F.count("*").alias("n")).write.partitionBy("batch").parquet(f"{folder}/batches")
    counted = spark.read.schema("key binary, n bigint, batch int").parquet(f"{folder}/batches")
    index = LineIndex(spark, folder, min_documents)
    for number in range(batches):
        index.add(counted.where(F.col("batch") == number).select("key", "n"))
    return index.frequent()


def drop_frequent_lines(docs: DataFrame, min_length: int = 1, min_documents: int = MIN_DOCUMENTS, batches: int = BATCHES) -> DataFrame:
    """Remove every line whose key recurs in at least ``min_documents`` documents.

    ``docs`` has ``doc_id`` and ``text``.  Returns one row per input row:
    ``doc_id``, ``n_lines`` before dropping, ``n_dropped`` and ``kept_text``, the
    other lines joined by a line feed.  A null or empty text is one empty
    line.  Each row counts as a document of its own, also where it repeats
    another.  Keys shorter than ``min_length`` code points always stay.
    """
    rows = docs.select("doc_id", "text")
    frequent = frequent_lines(rows, min_length, min_documents, batches)
    hits = rows.select("doc_id", F.explode(line_keys(F.col("text"), min_length)).alias("key")).join(frequent, "key")
    dropped = hits.groupBy("doc_id").agg(F.collect_set("key").alias("drop_keys"))

    @F.arrow_udf("struct<n_lines:bigint,n_dropped:bigint,kept_text:string>")
    def strip_lines(texts: pa.Array, drop_keys: pa.Array) -> pa.Array:
        out = []
        for text, keys in zip(texts, drop_keys):
            lines, gone = (text.as_py() or "").encode().split(b"\n"), set(keys.as_py() or ())
            kept = [line for line in lines if _key(line, min_length) not in gone] if gone else lines
            out.append((len(lines), len(lines) - len(kept), b"\n".join(kept).decode()))
        counts, gone, kept = zip(*out) if out else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.string())], ["n_lines", "n_dropped", "kept_text"]
        )

    return (
        rows.join(dropped, "doc_id", "left")
        .select("doc_id", strip_lines("text", "drop_keys").alias("r"))
        .select("doc_id", "r.n_lines", "r.n_dropped", "r.kept_text")
    )
