"""Language identification by naive Bayes over hashed character n-grams.

Training counts every n-gram of every labelled text per language, in one pass
with one partial count table per task.  The log-probability matrix has one row
per language and a fixed number of buckets, so its size does not depend on the
corpus; scoring broadcasts it and adds up its entries per text in numpy.

Letters are lower-cased and everything else counts as a word boundary.  Grams
do not span boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasteflow.llm.common import code_points, each_text, text_blocks

BUCKET_BITS = 16
ORDERS = (1, 2, 3)
UNKNOWN = "und"
MAX_LANGUAGES = 1000
_NO_GRAM = 1 << BUCKET_BITS
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def _letter_codes() -> np.ndarray:
    """Per code point: its lower-case letter, or 0 for anything but a letter."""
    return np.fromiter((ord(c.lower()[0]) if c.isalpha() else 0 for c in map(chr, range(0x110000))), np.uint32, 0x110000)


def _grams(texts: list[str], letters: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Per n-gram order the bucket of the gram at each position; where each text begins."""
    codes, starts = code_points(texts, " ")
    codes = letters[codes]
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != 0) | (codes[:-1] != 0)
    keep[starts] = True
    codes, starts = codes[keep], (np.cumsum(keep) - 1)[starts]
    padded = np.concatenate((codes, np.zeros(max(ORDERS), np.uint32)))
    buckets = []
    for order in ORDERS:
        parts = [padded[i : i + len(codes)] for i in range(order)]
        mixed = np.full(len(codes), order, np.uint32)
        for part, factor in zip(parts, _FACTORS):
            mixed = (mixed ^ part) * factor
            mixed ^= mixed >> np.uint32(15)
        bucket = (mixed & np.uint32(_NO_GRAM - 1)).astype(np.int32)
        spans = parts[0] == 0 if order == 1 else np.zeros(len(codes), bool)
        for inner in parts[1:-1]:
            spans |= inner == 0
        bucket[spans] = _NO_GRAM
        buckets.append(bucket)
    return buckets, starts


class LanguageModel:
    """Languages in a fixed order, their priors and the bucket log-probabilities."""

    def __init__(self, languages: list[str], documents: np.ndarray, counts: np.ndarray, smoothing: float):
        self.languages = languages
        self.priors = np.log(documents / documents.sum()) if languages else np.zeros(0)
        smooth = counts + smoothing
        self.log_probs = np.zeros((len(languages), _NO_GRAM + 1), np.float32)
        self.log_probs[:, :_NO_GRAM] = np.log(smooth / smooth.sum(axis=1, keepdims=True))

    def score(self, texts: list[str], letters: np.ndarray) -> np.ndarray:
        """Posterior probability of every language for each text."""
        buckets, starts = _grams(texts, letters)
        total = np.tile(self.priors, (len(texts), 1))
        for row, log_prob in enumerate(self.log_probs):
            for bucket in buckets:
                total[:, row] += np.add.reduceat(log_prob[bucket], starts, dtype=np.float64) / len(ORDERS)
        odds = np.exp(total - total.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def fit_language_model(labelled: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Count the n-grams of ``labelled`` (``text``, ``lang``) and estimate the model.

    Rows with a null language or text are left out.  No rows give a model
    that knows no language.  More than ``MAX_LANGUAGES`` labels are refused,
    because the matrix is broadcast.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = _letter_codes()
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            by_language: dict[str, list[str]] = {}
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                by_language.setdefault(lang, []).append(text)
            for lang, texts in by_language.items():
                table = counts.setdefault(lang, np.zeros(_NO_GRAM + 1, np.int64))
                for block in text_blocks(texts):
                    for bucket in _grams(block, letters)[0]:
                        table[:_NO_GRAM] += np.bincount(bucket, minlength=_NO_GRAM + 1)[:_NO_GRAM]
                table[_NO_GRAM] += len(texts)
        for lang, table in counts.items():
            found = np.flatnonzero(table)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found), pa.string()), pa.array(found, pa.int32()), pa.array(table[found], pa.int64())],
                names=["lang", "bucket", "n"],
            )

    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    counted = rows.mapInArrow(count, "lang string, bucket int, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = counted.limit(MAX_LANGUAGES * (_NO_GRAM + 1) + 1).toArrow()
    languages = sorted(set(table.column("lang").unique().to_pylist()))
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} language labels")
    counts = np.zeros((len(languages), _NO_GRAM + 1))
    place = {lang: i for i, lang in enumerate(languages)}
    at = np.fromiter((place[x] for x in table.column("lang").to_pylist()), np.int64, len(table))
    counts[at, table.column("bucket").to_numpy()] = table.column("n").to_numpy()
    return LanguageModel(languages, counts[:, _NO_GRAM], counts[:, :_NO_GRAM], smoothing)


def identify_language(spark, model: LanguageModel, text: Column) -> Column:
    """Struct of ``lang`` and ``score`` (posterior probability) for a text column.

    Null texts, texts without a letter, and every text when the model knows
    no language, get the language ``und`` with score 0.  Equal scores go to
    the language first in code-point order.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang string, score double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known, letters = shared.value, _letter_codes()
        names = pa.array([*known.languages, UNKNOWN], pa.string())
        for batch in batches:
            best, scores = [], []
            for block in text_blocks(each_text(batch)):
                if known.languages:
                    odds = known.score(block, letters)
                    best.append(odds.argmax(axis=1))
                    scores.append(odds.max(axis=1))
                else:
                    best.append(np.zeros(len(block), np.int64))
                    scores.append(np.zeros(len(block)))
            chosen = names.take(pa.array(np.concatenate(best or [np.zeros(0, np.int64)])))
            yield pa.StructArray.from_arrays([chosen, pa.array(np.concatenate(scores or [np.zeros(0)]), pa.float64())], ["lang", "score"])

    found = predict(text)
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    return F.when(has_letter(text), found).otherwise(unknown)


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def keep_identified(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose language the model learned from them tells with enough certainty.

    Texts without a letter go.  When no row has a language label there is
    nothing to judge by, and every text with a letter stays.
    """
    model = fit_language_model(docs)
    known = has_letter(F.col("text"))
    return docs.where(known & (identify_language(docs.sparkSession, model, F.col("text")).score >= min_score) if model.languages else known)
