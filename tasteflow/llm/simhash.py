"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's 64-bit fingerprint is the bitwise majority of its word-shingle
hashes.  Two fingerprints link when they differ in at most ``RADIUS`` bits.

Each of the 64 bit positions carries a non-zero vector of ``RADIUS + 1`` bits.
For every non-zero vector v, one table keeps the positions whose vector has an
odd inner product with v.  At most ``RADIUS`` differing positions span less
than the whole space, so some v is orthogonal to all of them, and its table
keeps none of them: both fingerprints get the same key there.  Every linked
pair therefore meets in at least one of the ``2^(RADIUS + 1) - 1`` tables.
"""

from __future__ import annotations

from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasteflow.llm.common import cut_lineage
from tasteflow.llm.components import connected_components

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
BUCKET_PART = 2048


def covering_masks(radius: int = RADIUS) -> list[int]:
    """One 64-bit mask per non-zero vector of ``radius + 1`` bits."""
    vectors = range(1, 2 ** (radius + 1))
    places = [1 + bit % len(vectors) for bit in range(64)]
    return [sum(1 << bit for bit, place in enumerate(places) if (place & v).bit_count() % 2) for v in vectors]


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one text: bit i is set if set in over half the shingle hashes.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    Fewer words than a shingle form one shingle; no words give 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    spans = zip(starts, starts[min(shingle_words, len(words)) :])
    shingles = (joined[a : b - 1] for a, b in spans)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8), bitorder="little").reshape(-1, 64)
        full = len(bits) // 255 * 255
        ones += bits[:full].reshape(-1, 255, 64).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
        ones += bits[full:].sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint column (as a signed 64-bit integer) of a text column."""

    @F.arrow_udf("bigint")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(t.as_py(), shingle_words) for t in texts], np.uint64).view(np.int64))

    return compute(text)


def _stars(bucket: pa.Array, radius: int) -> pa.Array:
    """Per bucket of ``fp``, ``owner`` members, the linked groups as stars.

    Each group is grown from its first member by breadth-first search over the
    members not reached yet, so a group of n members gives n - 1 links.
    """
    members = bucket.values
    prints = members.field("fp").to_numpy().view(np.uint64)
    owners = members.field("owner").to_numpy()
    bounds = bucket.offsets.to_numpy()
    heads, tails, offsets, made = [owners[:0]], [owners[:0]], [0], 0
    for begin, end in zip(bounds[:-1], bounds[1:]):
        left = np.arange(begin, end)
        while len(left) > 1:
            first, left = left[0], left[1:]
            frontier = [first]
            while frontier and len(left):
                near = np.bitwise_count(prints[left] ^ prints[frontier.pop()]) <= radius
                reached, left = left[near], left[~near]
                frontier.extend(reached)
                heads.append(np.full(len(reached), owners[first]))
                tails.append(owners[reached])
                made += len(reached)
        offsets.append(made)
    links = pa.StructArray.from_arrays([pa.array(np.concatenate(heads)), pa.array(np.concatenate(tails))], ["a", "b"])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), links)


def link_fingerprints(owned: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``radius`` bits.

    ``owned`` has one row per distinct fingerprint ``fp`` with the id that
    stands for it, ``owner``.  Only a spanning set of links is returned, which
    leaves the connected components as they are.  A table's bucket of more
    than ``BUCKET_PART`` members is dealt into parts, and each pair of parts is
    searched by a task of its own.
    """
    tables = F.array(*(F.struct(F.lit(i).alias("i"), F.lit(m - (m >> 63 << 64)).alias("m")) for i, m in enumerate(covering_masks(radius))))
    keyed = owned.withColumn("t", F.explode(tables)).select(
        F.xxhash64(F.col("t.i"), F.col("fp").bitwiseAND(F.col("t.m"))).alias("key"), "fp", "owner"
    )
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / BUCKET_PART).cast("int")
    dealt = (
        keyed.join(shared, "key")
        .withColumn("parts", parts)
        .withColumn("part", F.pmod(F.xxhash64("fp", "key"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .groupBy("key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
        .agg(F.collect_list(F.struct("fp", "owner")).alias("members"))
        .where(F.size("members") > 1)
    )

    @F.arrow_udf("array<struct<a:bigint,b:bigint>>")
    def stars(buckets: pa.Array) -> pa.Array:
        return _stars(buckets, radius)

    return dealt.select(F.explode(stars("members")).alias("link")).select("link.a", "link.b")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Group the documents of ``docs`` (``doc_id``, ``text``) by linked fingerprints.

    Returns one row per input row: ``doc_id``, ``fp`` and ``component_id``, the
    smallest document id that can be reached over links, itself included.
    Texts that are null or hold no word have the fingerprint 0 and link like
    any other.
    """
    prints = cut_lineage(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fp")))
    owned = cut_lineage(prints.groupBy("fp").agg(F.min("doc_id").alias("owner")))
    components = connected_components(link_fingerprints(owned, radius))
    labels = owned.join(components, owned.owner == components.node, "left").select(
        "fp", F.coalesce("component", "owner").alias("component_id")
    )
    return prints.join(labels, "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Keep of each near-duplicate group the document with the smallest id.

    All columns stay.  Of rows that repeat that id, one stays.
    """
    groups = near_duplicate_groups(docs, shingle_words, radius)
    rows = cut_lineage(groups.where("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("rows")))
    once = docs.join(rows.where("rows = 1").hint("shuffle_hash"), "doc_id", "left_semi")
    if not rows.where("rows > 1").isEmpty():
        again = docs.join(rows.where("rows > 1").hint("shuffle_hash"), "doc_id", "left_semi")
        once = once.unionByName(again.dropDuplicates(["doc_id"]))
    return once.select(docs.columns)
