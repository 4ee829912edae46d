"""Shared steps of the corpus operators: reading, lineage cuts, text arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tasteflow.config import state_root

BLOCK_CHARS = 1 << 19
_POSITIONS = 4096
_MIX = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.random.default_rng(11).integers(1, 2**63, _POSITIONS, dtype=np.uint64) | np.uint64(1)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint on shared storage, so a lost executor costs no recomputation."""
    state_root(df.sparkSession)
    return df.checkpoint()


def each_text(column: pa.Array) -> Iterator[str | None]:
    """The texts of an Arrow column, with few of them in Python at a time."""
    for at in range(0, len(column), 64):
        yield from column[at : at + 64].to_pylist()


def text_blocks(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """Runs of whole texts holding about ``BLOCK_CHARS`` characters; null counts as empty."""
    block, size = [], 0
    for text in texts:
        block.append(text or "")
        size += len(block[-1])
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def code_points(texts: list[str], lead: str) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, each preceded by ``lead``, and where each text begins."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    codes = np.frombuffer((lead + lead.join(texts)).encode("utf-32-le", "surrogatepass"), np.uint32)
    return codes, np.cumsum(lengths) - lengths


def character_kinds() -> np.ndarray:
    """Per code point: 0 white space, 1 letter or digit, 2 anything else."""
    return np.fromiter((0 if c.isspace() else 1 if c.isalnum() else 2 for c in map(chr, range(0x110000))), np.uint8, 0x110000)


def folded_letters() -> np.ndarray:
    """Per code point: the lower-case code point of a letter or digit, else its own."""
    return np.fromiter((ord(c.lower()[0]) if c.isalnum() else ord(c) for c in map(chr, range(0x110000))), np.uint32, 0x110000)


def hash_tokens(codes: np.ndarray, starts: np.ndarray, kinds: np.ndarray, words_only: bool) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the tokens of many texts, and each text's first token.

    A token is a run of letters and digits or, unless ``words_only``, a run
    of other visible characters.  ``codes`` and ``starts`` come from
    :func:`code_points` with a white-space lead.  The second array has one
    more entry than there are texts, so neighbours bound a text's tokens.
    """
    kind = kinds[codes]
    runs = np.flatnonzero(np.concatenate(([True], kind[1:] != kind[:-1])))
    lengths = np.diff(runs, append=len(codes))
    place = np.arange(len(codes)) - np.repeat(runs, lengths)
    hashes = np.add.reduceat((codes.astype(np.uint64) + np.uint64(1)) * _POWERS[place % _POSITIONS], runs)
    hashes ^= hashes >> np.uint64(32)
    hashes *= _MIX
    hashes ^= hashes >> np.uint64(29)
    chosen = kind[runs] == 1 if words_only else kind[runs] > 0
    runs, hashes = runs[chosen], hashes[chosen]
    return hashes, np.append(np.searchsorted(runs, starts), len(runs))
