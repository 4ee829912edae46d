"""Text quality by random-indexing word vectors and a small neural network.

Every token has a fixed sparse random index vector.  A word's vector adds up the
index vectors of its neighbours over the training texts, so words used alike get
like vectors, and no vocabulary has to be kept: tokens are hashed to a fixed
number of rows.  A document is the mean and the spread of its tokens' vectors and
their agreement with the next token's, which shows repetition.  A two-layer
network scores it, and a temperature fitted on texts that the network
did not see makes the score a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasteflow.llm.common import character_kinds, code_points, cut_lineage, each_text, hash_tokens, text_blocks

ROW_BITS = 15
WIDTH = 32
POOLED = 3 * WIDTH
REACH = 2
HIDDEN = 24
MAX_TRAINING_ROWS = 20_000
_TASKS = 8

#: Tokens whose vectors are in memory at once, so that very long texts need no more than others.
TOKENS_AT_ONCE = 1 << 16


def _index_vectors() -> np.ndarray:
    """Sparse random vectors of -1, 0 and 1, the same in every process."""
    random = np.random.default_rng(3)
    return random.choice(np.array([-1, 0, 1], np.float32), (1 << ROW_BITS, WIDTH), p=(0.08, 0.84, 0.08))


def _token_rows(texts: list[str], kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    codes, starts = code_points(texts, "\n")
    hashes, first = hash_tokens(codes, starts, kinds, words_only=False)
    return (hashes >> np.uint64(64 - ROW_BITS)).astype(np.int64), first


def _contexts(rows: np.ndarray, text: np.ndarray, index: np.ndarray) -> np.ndarray:
    """Sum of the index vectors near every token in its text, and a 1 to count it."""
    context = np.zeros((len(rows), WIDTH + 1), np.float32)
    context[:, WIDTH] = 1
    for gap in range(1, REACH + 1):
        same = (text[gap:] == text[:-gap])[:, None]
        context[gap:, :WIDTH] += index[rows[:-gap]] * same
        context[:-gap, :WIDTH] += index[rows[gap:]] * same
    return context


def _pool(texts: list[str], vectors: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Mean, spread and agreement with the next of every text's token vectors; zeros for no token."""
    rows, first = _token_rows(texts, kinds)
    sizes = np.diff(first)
    pooled = np.zeros((len(texts), POOLED))
    full = np.flatnonzero(sizes)
    if len(full):
        begins, following = first[full], np.arange(1, len(rows) + 1)
        following[first[full + 1] - 1] -= 1
        sums = np.zeros((3, len(full), WIDTH))
        for at in range(0, len(rows), TOKENS_AT_ONCE):
            end = min(at + TOKENS_AT_ONCE, len(rows))
            text = slice(np.searchsorted(begins, at, "right") - 1, np.searchsorted(begins, end))
            found, next_found = vectors[rows[at:end]], vectors[rows[following[at:end]]]
            for total, x in zip(sums, (found, found * found, found * next_found)):
                total[text] += np.add.reduceat(x, np.maximum(begins[text] - at, 0), axis=0, dtype=np.float64)
        mean, square, joint = sums / sizes[full, None]
        pooled[full] = np.hstack((mean, np.sqrt(np.maximum(square - mean * mean, 0)), joint - mean * mean))
    return pooled


@dataclass(frozen=True)
class QualityModel:
    """Word vectors, input scaling, network weights and temperature."""

    vectors: np.ndarray
    shift: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, ...]
    temperature: float

    def score(self, pooled: np.ndarray) -> np.ndarray:
        logits = _forward((pooled - self.shift) / self.scale, self.weights)[1]
        return 1 / (1 + np.exp(-np.clip(logits / self.temperature, -30, 30)))


def _forward(inputs: np.ndarray, weights: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    into, bias, out, offset = weights
    hidden = np.tanh(inputs @ into + bias)
    return hidden, hidden @ out + offset[0]


def _train_network(inputs: np.ndarray, labels: np.ndarray, epochs: int = 60, rate: float = 0.01, decay: float = 1e-3) -> tuple[np.ndarray, ...]:
    """Logistic loss minimised with Adam over shuffled batches."""
    random = np.random.default_rng(7)
    weights = (random.normal(0, inputs.shape[1] ** -0.5, (inputs.shape[1], HIDDEN)), np.zeros(HIDDEN), random.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1))
    mean, square, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        for batch in np.array_split(random.permutation(len(inputs)), max(1, len(inputs) // 128)):
            x = inputs[batch]
            hidden, logits = _forward(x, weights)
            error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels[batch]) / len(batch)
            back = np.outer(error, weights[2]) * (1 - hidden**2)
            slopes = (x.T @ back + decay * weights[0], back.sum(axis=0), hidden.T @ error + decay * weights[2], np.array([error.sum()]))
            step += 1
            for w, g, m, s in zip(weights, slopes, mean, square):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return weights


def _fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature, 1 or more, with the least logistic loss."""
    tried = np.exp(np.linspace(0, 4, 101))
    losses = [np.mean(np.logaddexp(0, logits / t) - labels * logits / t) for t in tried]
    return float(tried[int(np.argmin(losses))])


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> QualityModel:
    """Learn word vectors and network from labelled documents.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``quality``
    (0 or 1; rows with null are left out, and of repeated ids the highest label
    counts).  At most ``max_rows`` labelled ids take part, picked by a hash of the
    id, so what the model needs on the driver has a fixed size.  Half of them, by
    a hash of the text, give the word vectors and the others train the network,
    which so meets words in the state in which new texts hold them.  Without
    any labelled text every score is 0.5.
    """
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    sample = cut_lineage(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality").repartition(_TASKS))
    for_words = F.pmod(F.xxhash64("text"), F.lit(2)) == 0

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds, index = character_kinds(), _index_vectors()
        total = np.zeros((1 << ROW_BITS, WIDTH + 1))
        for batch in batches:
            for block in text_blocks(each_text(batch.column(0))):
                rows, first = _token_rows(block, kinds)
                text = np.repeat(np.arange(len(block)), np.diff(first))
                for at in range(0, len(rows), TOKENS_AT_ONCE):
                    begin, end = max(0, at - REACH), min(len(rows), at + TOKENS_AT_ONCE + REACH)
                    own = slice(at - begin, at - begin + TOKENS_AT_ONCE)
                    context = _contexts(rows[begin:end], text[begin:end], index)[own]
                    order = np.argsort(rows[begin:end][own], kind="stable")
                    found, starts = np.unique(rows[begin:end][own][order], return_index=True)
                    total[found] += np.add.reduceat(context[order], starts, axis=0)
        found = np.flatnonzero(total[:, WIDTH])
        sums = pa.FixedSizeListArray.from_arrays(pa.array(total[found].ravel()), WIDTH + 1).cast(pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), sums], names=["row", "sums"])

    summed = sample.where(for_words).select("text").mapInArrow(gather, "row int, sums array<double>").groupBy("row")
    table = summed.agg(*(F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(WIDTH + 1))).toArrow()
    vectors = _index_vectors() * np.float32(0.5)
    sums = np.column_stack([table.column(i + 1).to_numpy() for i in range(WIDTH + 1)])
    vectors[table.column("row").to_numpy()] += (sums[:, :WIDTH] / np.maximum(sums[:, WIDTH:], 1)).astype(np.float32)

    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = character_kinds()
        for batch in batches:
            pooled = [row.tobytes() for block in text_blocks(each_text(batch.column(0))) for row in _pool(block, shared.value, kinds)]
            yield pa.RecordBatch.from_arrays([pa.array(pooled, pa.binary()), batch.column(1)], names=["pooled", "quality"])

    rows = sample.where(~for_words).mapInArrow(pool, "pooled binary, quality int").orderBy(F.xxhash64("pooled"), "quality").toArrow()
    pooled = np.frombuffer(b"".join(rows.column("pooled").to_pylist())).reshape(-1, POOLED)
    quality = rows.column("quality").to_numpy().astype(np.float64)
    if not len(quality):
        empty = (np.zeros((POOLED, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1))
        return QualityModel(vectors, np.zeros(POOLED), np.ones(POOLED), empty, 1.0)
    shift, scale = pooled.mean(axis=0), pooled.std(axis=0) + 1e-6
    inputs = (pooled - shift) / scale
    calibrating = np.arange(len(inputs)) % 5 == 4
    weights = _train_network(inputs[~calibrating], quality[~calibrating])
    temperature = _fit_temperature(_forward(inputs[calibrating], weights)[1], quality[calibrating]) if calibrating.any() else 1.0
    return QualityModel(vectors, shift, scale, weights, temperature)


def score_quality(spark, model: QualityModel, text: Column) -> Column:
    """Probability that a text is of good quality; null counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kinds, known = character_kinds(), shared.value
        for texts in batches:
            scores = [known.score(_pool(block, known.vectors, kinds)) for block in text_blocks(each_text(texts))]
            yield pa.array(np.concatenate(scores or [np.zeros(0)]))

    return score(text)
