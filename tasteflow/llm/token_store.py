"""Token ids of a corpus in directly addressable binary segments.

Ids are cut into chunks of eight bits.  Level 0 holds the low chunk of every
id.  A bitmap beside it marks the ids that continue; their next chunks form
level 1, and so on.  A rank directory gives the number of marks before every
block of a bitmap, so the place of any id's next chunk is found by one lookup
and one short bit count: any token can be read without decoding a block.

A store is a Parquet folder with one row per segment: the documents' ids, where
each begins, and the chunk levels, bitmaps and directories as binary.  Rows are
written by Spark, so a lost task is simply repeated and storage may be of any
kind.  Documents are in ascending id order over parts and segments.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tasteflow.llm.common import each_text, text_blocks

BLOCK_BYTES = 64
SEGMENT_TOKENS = 1 << 20
CACHE_WORDS = 1_200_000
SEGMENT = (
    "part int, first_token bigint, n_tokens bigint, first_doc bigint, last_doc bigint, doc_ids array<bigint>, doc_starts array<bigint>, "
    "levels array<binary>, marks array<binary>, ranks array<binary>"
)


def pack_ids(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
    """Chunk levels, continuation bitmaps and rank directories of unsigned 32-bit ids."""
    levels, marks, ranks = [], [], []
    while len(ids):
        more = ids > 0xFF
        bitmap = np.packbits(more, bitorder="little")
        ones = np.add.reduceat(np.bitwise_count(bitmap), np.arange(0, len(bitmap), BLOCK_BYTES), dtype=np.uint32)
        levels.append((ids & 0xFF).astype(np.uint8).tobytes())
        marks.append(bitmap.tobytes())
        ranks.append((np.cumsum(ones, dtype=np.uint32) - ones).tobytes())
        ids = ids[more] >> 8
    return levels, marks, ranks


def unpack_ids(levels: list[bytes], marks: list[bytes]) -> np.ndarray:
    """All ids of a segment."""
    ids = np.zeros(len(levels[0]) if levels else 0, np.uint32)
    at = np.arange(len(ids))
    for shift, (level, mark) in enumerate(zip(levels, marks)):
        ids[at] |= np.frombuffer(level, np.uint8).astype(np.uint32) << np.uint32(8 * shift)
        at = at[np.unpackbits(np.frombuffer(mark, np.uint8), count=len(at), bitorder="little").view(bool)]
    return ids


def token_at(levels: list[bytes], marks: list[bytes], ranks: list[bytes], position: int) -> int:
    """One id of a segment, read through the rank directories."""
    value = 0
    for shift, (level, mark, rank) in enumerate(zip(levels, marks, ranks)):
        value |= level[position] << (8 * shift)
        byte, bit = divmod(position, 8)
        if not mark[byte] >> bit & 1:
            break
        block = byte // BLOCK_BYTES
        before = int.from_bytes(mark[block * BLOCK_BYTES : byte], "little").bit_count() + (mark[byte] & ((1 << bit) - 1)).bit_count()
        position = int.from_bytes(rank[4 * block : 4 * block + 4], "little") + before
    return value


class WordEncoder:
    """Whole-text encoding that hands each distinct word to the tokenizer once.

    A byte-level pre-tokenizer always splits before a single white-space
    character between two visible ones, so the ids of such a text are those of
    its space-separated words in turn.  Texts where that does not hold (double
    spaces, special tokens) and tokenizers of another kind get whole texts
    encoded.  The cache of words is cut back when it exceeds its size; it keeps
    the words met first, which are the common ones.
    """

    def __init__(self, definition: str, cache_words: int = CACHE_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        split = parts["pre_tokenizer"] or {}
        special = [token["content"] for token in parts["added_tokens"]]
        whole_words = not any(" " in content for content in special)
        self.by_word = whole_words and not parts["normalizer"] and split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]
        self.irregular = re.compile("|".join([r"^(?:[^\S\x1c-\x1f]|\Z)|[^\S\x1c-\x1f]\Z", *map(re.escape, special)]))
        self.words: dict[str, bytes | None] = {}
        self.cache_words = cache_words
        vocabulary = self.tokenizer.get_vocab()
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        if not self.by_word:
            return self._whole(texts)
        if len(self.words) > self.cache_words:
            self.words = dict(islice(self.words.items(), self.cache_words // 2))
        split = [text.split(" ") for text in texts]
        self._learn(set().union(*split).difference(self.words))
        encoded = []
        for text, words, first in zip(texts, split, self._whole([words[0] for words in split])):
            ids = list(map(self.words.get, words))
            if None in ids:
                encoded += self._whole([text])
            else:
                ids[0] = first
                encoded.append(b"".join(ids))
        return encoded

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(found.ids, "<u4").tobytes() for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> None:
        """Encode ``words``, each as it is after a space, many in one text; irregular ones have no ids of their own."""
        odd = set(filter(self.irregular.search, words))
        self.words.update(dict.fromkeys(odd))
        regular = list(words - odd)
        for at in range(0, len(regular), 1000):
            some = regular[at : at + 1000]
            raw = self._whole([" " + " ".join(some)])[0]
            ends = np.cumsum(self.sizes[np.frombuffer(raw, "<u4")])
            cuts = 4 * np.searchsorted(ends, np.cumsum([len(w.encode()) + 1 for w in some])) + 4
            begin = 0
            for word, end in zip(some, cuts.tolist()):
                self.words[word] = raw[begin:end]
                begin = end


@lru_cache(maxsize=1)
def _encoder(definition: str, cache_words: int) -> WordEncoder:
    """One encoder per worker process, so tasks share its cache."""
    return WordEncoder(definition, cache_words)


def write_tokens(
    docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 0, segment_tokens: int = SEGMENT_TOKENS,
    cache_words: int = CACHE_WORDS,
) -> None:
    """Encode the whole texts of ``docs`` (``doc_id``, ``text``) and write them to ``path``.

    ``end_id`` follows every document.  Special strings inside a text are
    encoded as the tokenizer does by default.  Each Python worker keeps the tokenizer and the ids of up
    to ``cache_words`` words, about 200 bytes each, for its later tasks; loading them anew for
    every task would take more memory.  Null texts count as empty.  Rows
    that repeat an id are kept, in the order of their texts.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(definition.value, cache_words), TaskContext.get().partitionId()
        doc_ids, texts, size, first = [], [], 0, 0

        def segment() -> pa.RecordBatch:
            lengths = np.fromiter((len(t) // 4 for t in texts), np.int64, len(texts))
            levels, marks, ranks = pack_ids(np.frombuffer(b"".join(texts), "<u4"))
            known = [i for i in doc_ids if i is not None] or [None]
            row = [part, first, size, known[0], known[-1], doc_ids, np.cumsum(lengths) - lengths, levels, marks, ranks]
            kinds = [pa.int32(), *[pa.int64()] * 4, *[pa.list_(pa.int64())] * 2, *[pa.list_(pa.binary())] * 3]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names=re.findall(r"(\w+) \w+[^ ]*(?:,|$)", SEGMENT))

        for batch in batches:
            ids = iter(batch.column(0).to_pylist())
            for block in text_blocks(each_text(batch.column(1))):
                for encoded in encoder.encode(block):
                    doc_ids.append(next(ids))
                    texts.append(encoded + end)
                    size += len(texts[-1]) // 4
                    if size >= segment_tokens:
                        yield segment()
                        doc_ids, texts, size, first = [], [], 0, first + size
        if texts:
            yield segment()

    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(segments, SEGMENT).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a store: ``doc_id``, ``start`` (ids of all documents before it), ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, the end id included.  The
    parts' offsets are broadcast: there is one for each task that wrote the store.
    """
    stored = spark.read.schema(SEGMENT).parquet(path)
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    offsets = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("offset"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                offset, doc_ids, starts, levels, marks = (column[row].as_py() for column in batch.columns)
                raw = unpack_ids(levels, marks).tobytes()
                bounds = [*starts, len(raw) // 4]
                texts = [raw[4 * a : 4 * b] for a, b in zip(bounds, bounds[1:])]
                begins = pa.array(np.array(starts, np.int64) + offset)
                yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), begins, pa.array(texts, pa.binary())], names=["doc_id", "start", "ids"])

    located = stored.join(F.broadcast(offsets), "part").select((F.col("offset") + F.col("first_token")).alias("offset"), "doc_ids", "doc_starts", "levels", "marks")
    return located.mapInArrow(documents, "doc_id bigint, start bigint, ids binary")


def read_token(spark: SparkSession, path: str, doc_id: int, position: int) -> int | None:
    """The id at ``position`` (from 0) of one stored document; None if there is none.

    Only the segments whose range of documents holds ``doc_id`` are read, and of
    these no block is decoded.  Of repeated ids the first document counts.
    """
    segments = spark.read.schema(SEGMENT).parquet(path).where(F.lit(doc_id).between(F.col("first_doc"), F.col("last_doc")))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, first, size, doc_ids, starts, *coded in zip(*(column.to_pylist() for column in batch.columns)):
                if doc_id in doc_ids:
                    place = doc_ids.index(doc_id)
                    at, end = starts[place] + position, [*starts, size][place + 1]
                    found = token_at(*coded, at) if starts[place] <= at < end else None
                    yield pa.RecordBatch.from_arrays([pa.array([x], pa.int64()) for x in (part, first, found)], names=["part", "first_token", "id"])

    columns = ["part", "first_token", "n_tokens", "doc_ids", "doc_starts", "levels", "marks", "ranks"]
    hit = segments.select(columns).mapInArrow(look_up, "part bigint, first_token bigint, id bigint").orderBy("part", "first_token").first()
    return hit and hit.id
