"""Whitening of embeddings by their leading principal components, found with FEAST.

The covariance is summed over the cluster; what remains is a symmetric matrix as wide
as an embedding.  FEAST finds the eigenvectors of one interval of its eigenvalues: the
resolvent, integrated around the interval by quadrature (one complex shifted solve per
node), projects random vectors onto them, and Rayleigh-Ritz extracts the pairs from the
projected space.  The inertia of a shifted matrix counts the eigenvalues beyond the
shift.  That places the interval so that it holds the components asked for, and proves
afterwards that none of its eigenvalues was missed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasteflow.llm.common import cut_lineage

SCALE = 256
QUADRATURE = 8
MAX_PASSES = 60
_TINY = 1e-14


def negative_eigenvalues(matrix: np.ndarray) -> int:
    """How many eigenvalues of a symmetric matrix are negative, by pivoted LDL' and Sylvester's law."""
    left, negative = matrix.copy(), 0
    while len(left):
        size = np.abs(left)
        diagonal = int(size.diagonal().argmax())
        row, column = np.unravel_index(size.argmax(), size.shape)
        pair = size[row, column] * (1 + 17**0.5) / 8 > size[diagonal, diagonal]
        pivots = [row, column] if pair else [diagonal]
        block = left[np.ix_(pivots, pivots)]
        if not pair and block[0, 0] == 0:
            break
        negative += 1 if pair else int(block[0, 0] < 0)
        rest = np.delete(np.arange(len(left)), pivots)
        side = left[np.ix_(rest, pivots)]
        left = left[np.ix_(rest, rest)] - side @ np.linalg.solve(block, side.T)
        left = (left + left.T) / 2
    return negative


def _lower_end(matrix: np.ndarray, wanted: int, top: float) -> tuple[float, int]:
    """An interval's lower end with ``wanted`` eigenvalues above it, or more if they lie too close; their number."""

    def above(shift: float) -> int:
        return len(matrix) - negative_eigenvalues(matrix - shift * np.eye(len(matrix)))

    low, high, count = -1e-6 * top, top, len(matrix)
    while count > wanted and high - low > 1e-9 * top:
        middle = (low + high) / 2
        found = above(middle)
        if found >= wanted:
            low, count = middle, found
        else:
            high = middle
    return low, count


def leading_components(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` greatest eigenvalues of a positive semidefinite matrix, falling, and their unit eigenvectors as columns.

    Every eigenvector's largest entry is positive.
    """
    width = len(matrix)
    wanted = min(wanted, width)
    top = float(np.abs(matrix).sum(axis=0).max(initial=0)) * (1 + 1e-6)
    if not top:
        return np.zeros(wanted), np.eye(width)[:, :wanted]
    low, count = _lower_end(matrix, wanted, top)
    centre, radius = (low + top) / 2, (top - low) / 2
    turns = np.exp(1j * np.pi * (np.arange(QUADRATURE) + 0.5) / QUADRATURE)
    size = min(width, 2 * count + 8)
    while True:
        space = np.random.default_rng(7).normal(size=(width, size))
        best = np.inf
        for _ in range(MAX_PASSES):
            if size < width:
                solved = (np.linalg.solve((centre + radius * turn) * np.eye(width) - matrix, space.astype(complex)) * (radius * turn) for turn in turns)
                space = sum(solved).real / QUADRATURE
            basis = np.linalg.qr(space)[0]
            values, inner = np.linalg.eigh(basis.T @ matrix @ basis)
            space = basis @ inner
            inside = np.flatnonzero(values > low)[::-1]
            error = np.abs(matrix @ space[:, inside] - space[:, inside] * values[inside]).max(initial=0) / top
            if len(inside) == count and (error < _TINY or error > best / 2):
                break
            best = min(best, error) if len(inside) == count else np.inf
        if len(inside) == count or size == width:
            break
        size = min(width, 2 * size)
    chosen = space[:, inside[:wanted]]
    signs = np.sign(chosen[np.abs(chosen).argmax(axis=0), np.arange(chosen.shape[1])])
    return values[inside[:wanted]], chosen * signs


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _adder(width: int, summed: Callable[[np.ndarray], np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds up ``summed`` over the batches of ``x`` in a partition and returns it as one row."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in filter(len, batches):
            found = summed(_matrix(batch.column("x"), width)).ravel()
            total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(total)], total)], names=["x"])

    return add


def _total(rows: DataFrame, width: int, summed: Callable[[np.ndarray], np.ndarray], size: int, kind: str) -> np.ndarray:
    """Sum of ``summed`` (``size`` numbers per batch of ``x``) over all rows; only the result reaches the driver."""
    schema = f"x array<{kind}>"
    partial = rows.select("x").mapInArrow(_adder(width, summed), schema)
    for parts in (math.isqrt(rows.rdd.getNumPartitions()), 1):
        partial = partial.repartition(parts).mapInArrow(_adder(size, lambda x: x.sum(axis=0)), schema)
    return _matrix(partial.toArrow().column("x").combine_chunks(), size)[0]


def whiten(vectors: DataFrame, components: int = 4, scale: int = SCALE) -> DataFrame:
    """Project embeddings on their leading principal components, each scaled to variance 1.

    ``vectors`` has ``vec_id`` and ``embedding``.  Components become the integers
    floor(scale * c).  The fit counts every distinct vector once, so copies do not
    weigh more.  Returns one row per vector and component: ``vec_id``, ``component`` (from
    1, by falling variance), ``n`` (distinct vectors), ``deviation`` (squared distance from
    the mean times n squared, exact; null beyond 64 bits), ``whitened``, ``explained`` (the component's share of the
    variance) and ``identity_error`` (how far the covariance of the whitened fit is
    from the identity, at most).

    Vectors that are null or hold a null, NaN or infinite entry are left out;
    missing trailing entries count as 0.  A component without variance has a null
    ``whitened``.  No vectors give no rows.  The driver holds one matrix as wide as an embedding.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale))
    usable = vectors.where(F.col("embedding").isNotNull() & finite).select("vec_id", whole.alias("x"))
    width = usable.agg(F.max(F.size("x"))).first()[0] or 0
    padded = usable.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size("x"))))
    schema = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    if not width:
        return vectors.sparkSession.createDataFrame([], schema)

    fit = cut_lineage(padded.select("x").distinct())
    n = fit.count()
    sums = _total(fit, width, lambda x: x.sum(axis=0), width, "bigint")
    mean = sums / n

    def products(x: np.ndarray) -> np.ndarray:
        return (x - mean).T @ (x - mean)

    covariance = _total(fit, width, products, width**2, "double").reshape(width, width) / n
    variance, axes = leading_components((covariance + covariance.T) / 2, components)
    real = variance > 1e-12 * np.trace(covariance)
    weights = np.where(real, axes / np.sqrt(np.where(real, variance, 1)), 0)

    def whitened_products(x: np.ndarray) -> np.ndarray:
        projected = (x - mean) @ weights
        return projected.T @ projected

    identity = np.diag(real.astype(float))
    error = float(np.abs(_total(fit, width, whitened_products, identity.size, "double").reshape(identity.shape) / n - identity).max())
    explained = (variance / (np.trace(covariance) or 1)).tolist()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"), width)
            apart = n * x - sums
            fits = ((n * (x - mean)) ** 2).sum(axis=1) < 2.0**63
            deviation = pa.array((apart * apart).sum(axis=1), mask=~fits)
            scores = pa.array(((x - mean) @ weights).ravel(), mask=np.tile(~real, len(x)))
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * len(real), scores)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), deviation, lists], names=["vec_id", "deviation", "scores"])

    found = padded.mapInArrow(project, "vec_id bigint, deviation bigint, scores array<double>")
    shares = F.array(*map(F.lit, explained))
    return found.select("vec_id", "deviation", F.posexplode("scores").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
        F.element_at(shares, F.col("at") + 1).alias("explained"), F.lit(error).alias("identity_error"),
    )
