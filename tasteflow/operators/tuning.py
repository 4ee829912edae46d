"""Choice of the explicit model's rank and regularisation on validation rows."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasteflow.functions import pair_hash_bucket
from tasteflow.operators import evaluation, models
from tasteflow.operators.indexing import encode_ids

RANKS = (10, 50)
REGULARISATIONS = (0.01, 0.1)
TRAIN_PERCENT, FIT_PERCENT = 80, 64


def _score(model: models.FactorModel, rows: DataFrame) -> tuple[int, float | None]:
    """How many of ``rows`` the model can score, and its error over them."""
    errors = models.predict(model, rows.select("user_id", "item_id", "rating"))
    return errors.agg(F.count(F.lit(1)), evaluation.rmse_of("rating", "prediction")).first()


def tune_explicit_als(ratings: DataFrame, seed: int = 42) -> DataFrame:
    """Train every candidate on part of the training rows, choose on the rest, test the choice once.

    The split is that of :func:`tasteflow.operators.evaluation.split_ratings`; the last fifth of its
    training buckets are the validation rows.  Returns one row per candidate: ``rank, regularisation,
    rows_scored, validation_rmse, chosen, test_rmse``.  The least error wins, ties and missing
    errors go to the smaller rank, then to the larger regularisation.  The choice is trained
    again on all training rows; only then are the test rows read.

    The candidates share one cached set of rows and one id dictionary.  They train one after
    another, so executors hold the blocks of one model at a time.
    """
    spark = ratings.sparkSession
    rows = ratings.select("user_id", "item_id", "rating", pair_hash_bucket("user_id", "item_id", seed).alias("bucket")).persist()
    fitted, validation = rows.where(F.col("bucket") < FIT_PERCENT), rows.where(F.col("bucket").between(FIT_PERCENT, TRAIN_PERCENT - 1))
    candidates = list(product(RANKS, REGULARISATIONS))
    try:
        codes = encode_ids(fitted)

        def measure(candidate: tuple[int, float]) -> tuple[int, float | None]:
            return tuple(_score(models.fit_explicit_als(fitted, codes, candidate[0], reg=candidate[1], seed=seed), validation))

        if fitted.isEmpty():
            scores = [(0, None)] * len(candidates)
        else:
            scores = list(map(measure, candidates))
        order = [(error is None, error or 0.0, rank, -reg) for (rank, reg), (_, error) in zip(candidates, scores)]
        best = order.index(min(order))
        train, test = rows.where(F.col("bucket") < TRAIN_PERCENT), rows.where(F.col("bucket") >= TRAIN_PERCENT)
        test_error = None if train.isEmpty() else _score(models.fit_explicit_als(train, None, candidates[best][0], reg=candidates[best][1], seed=seed), test)[1]
    finally:
        rows.unpersist()
    report = [(*candidate, *score, n == best, test_error if n == best else None) for n, (candidate, score) in enumerate(zip(candidates, scores))]
    return spark.createDataFrame(report, "rank int, regularisation double, rows_scored bigint, validation_rmse double, chosen boolean, test_rmse double")
