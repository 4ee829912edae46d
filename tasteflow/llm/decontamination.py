"""Benchmark passages in a corpus, found by spaced-seed hashing.

A passage leaks when ``WINDOW`` aligned words of a document and a benchmark item
agree in at least ``SIMILARITY`` of their places.  Each seed is a fixed mask over
consecutive words that ignores the places marked 0.  With up to two words of the
window replaced in any places, at least one seed still fits between them, so its
hash is the same on both sides and the pair is joined.  The words around each
joined hit are then compared place by place.  Shorter items have a seed of their own
and must occur whole and unchanged.

Documents are first tested against a bit filter of the benchmark's hashes.  The
filter has the same size for any benchmark; what it lets through by chance is
removed by the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasteflow.llm.common import character_kinds, code_points, each_text, folded_letters, hash_tokens, text_blocks

WINDOW = 13
SIMILARITY = 0.8
SEEDS = ("101100111", "1110001011", "11111")
SHORT_ITEMS = 2
FILTER_BITS = 26
_REACH = WINDOW - 1
_FACTORS = np.random.default_rng(5).integers(1, 2**63, (len(SEEDS), max(map(len, SEEDS))), dtype=np.uint64) | np.uint64(1)
_SEED_ROWS = "id bigint, at int, hash bigint, words binary"


def _seed_hashes(words: np.ndarray, seed: int) -> np.ndarray:
    """Hash of the seed laid at each word; the last places may reach beyond the end."""
    padded = np.concatenate((words, np.zeros(len(SEEDS[seed]), np.uint64)))
    total = np.full(len(words), seed, np.uint64)
    for place, mark in enumerate(SEEDS[seed]):
        if mark == "1":
            total += padded[place : place + len(words)] * _FACTORS[seed, place]
    total ^= total >> np.uint64(31)
    return total * np.uint64(0x9E3779B97F4A7C15)


def _may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether both filter bits of each hash are set."""
    found = np.ones(len(hashes), bool)
    for shift in (0, 32):
        place = (hashes >> np.uint64(shift)) & np.uint64((1 << FILTER_BITS) - 1)
        found &= (bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) != 0
    return found


def _seeds(texts: DataFrame, blank: int, bits=None) -> DataFrame:
    """Seed hashes of the texts of (``id``, ``text``), with the words around each.

    ``bits`` is the broadcast filter that hashes must pass, if any.  ``blank``
    stands for places outside the text.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds, folded = character_kinds(), folded_letters()
        around = np.arange(-_REACH, _REACH + 1)
        for batch in batches:
            ids, done = batch.column(0).to_numpy(zero_copy_only=False), 0
            for block in text_blocks(each_text(batch.column(1))):
                codes, starts = code_points(block, "\n")
                words, first = hash_tokens(folded[codes], starts, kinds, words_only=True)
                text = np.repeat(np.arange(len(block)), np.diff(first))
                for seed in range(len(SEEDS)):
                    hashes = _seed_hashes(words, seed)
                    fits = np.arange(len(words)) + len(SEEDS[seed]) <= first[text + 1]
                    if bits is None and seed == SHORT_ITEMS:
                        fits &= np.diff(first)[text] < WINDOW
                    hit = np.flatnonzero(fits if bits is None else fits & _may_hold(bits.value, hashes))
                    begin, end = first[text[hit]], first[text[hit] + 1]
                    place = hit[:, None] + around
                    inside = (place >= begin[:, None]) & (place < end[:, None])
                    near = np.where(inside, words[np.clip(place, 0, max(len(words) - 1, 0))] | np.uint64(2), np.uint64(blank)).astype(np.uint32)
                    raw = pa.array([row.tobytes() for row in near], pa.binary())
                    at = pa.array((hit - begin).astype(np.int32))
                    yield pa.RecordBatch.from_arrays([pa.array(ids[done + text[hit]], pa.int64()), at, pa.array(hashes[hit].view(np.int64)), raw], names=["id", "at", "hash", "words"])
                done += len(block)

    return texts.mapInArrow(find, _SEED_ROWS)


def _filter_bits(hashes: DataFrame) -> np.ndarray:
    """Bit filter of ``hash``, gathered as at most 2^(FILTER_BITS - 6) words of 64 bits."""
    size = F.lit((1 << FILTER_BITS) - 1)
    places = hashes.select(F.explode(F.array(F.col("hash").bitwiseAND(size), F.shiftright("hash", 32).bitwiseAND(size))).alias("place"))
    bit = F.expr("shiftleft(1L, cast(place & 63 as int))")
    words = places.groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    bits[words.column("word").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    return bits


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Passages of ``benchmark`` (``item_id``, ``text``) in ``docs`` (``doc_id``, ``text``).

    Returns one row per document and item that share a passage: ``doc_id``,
    ``item_id``, and ``first_word``, ``end_word`` of the matching words in the
    document.  Words are runs of letters and digits; case and punctuation do
    not count.  Items of fewer than ``WINDOW`` words match as a whole; those of fewer
    than five are too common to tell a leak and, like null texts, never match.
    """
    items = _seeds(benchmark.select("item_id", "text").where("text is not null"), 0).withColumnsRenamed({"id": "item_id", "at": "item_at", "words": "item_words"})
    bits = docs.sparkSession.sparkContext.broadcast(_filter_bits(items.select("hash")))
    hits = _seeds(docs.select("doc_id", "text").where("text is not null"), 1, bits)
    needed = WINDOW - int(WINDOW * (1 - SIMILARITY) + 1e-9)

    @F.arrow_udf("struct<first:int,end:int>")
    def matching(ours: pa.Array, theirs: pa.Array) -> pa.Array:
        """Range of places, relative to the hit, covered by windows that agree enough."""
        sides = [np.frombuffer(b"".join(side.to_pylist()), np.uint32).reshape(-1, 2 * _REACH + 1) for side in (ours, theirs)]
        sums = np.cumsum(np.pad(sides[0] == sides[1], ((0, 0), (1, 0))), axis=1)
        good = sums[:, WINDOW:] - sums[:, :-WINDOW] >= needed
        first, end = good.argmax(axis=1), good.shape[1] - 1 - good[:, ::-1].argmax(axis=1) + WINDOW
        words = sides[1] != 0
        size, found = words.sum(axis=1), good.any(axis=1)
        short = size < WINDOW
        first[short] = words[short].argmax(axis=1)
        end[short], found[short] = first[short] + size[short], sums[short, -1] == size[short]
        ranges = [pa.array((side - _REACH).astype(np.int32), mask=~found) for side in (first, end)]
        return pa.StructArray.from_arrays(ranges, ["first", "end"])

    compared = hits.join(items, "hash").select("id", "item_id", "at", matching("words", "item_words").alias("m")).where("m.first is not null")
    return (
        compared.groupBy(F.col("id").alias("doc_id"), "item_id")
        .agg(F.min(F.col("at") + F.col("m.first")).alias("first_word"), F.max(F.col("at") + F.col("m.end")).alias("end_word"))
    )


def drop_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; all columns stay."""
    leaking = find_leaks(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaking, "doc_id", "left_anti").select(docs.columns)
