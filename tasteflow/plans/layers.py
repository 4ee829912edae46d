"""The batch flow: raw layer, clean layer, serving table and metrics.

Each job reads what the job before it wrote, overwrites its own tables and
reports the rows written by reading them back.  Overwrites make every job
safe to rerun, also after a stop part way: a rerun replaces whatever a
partial run left.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasteflow import schemas
from tasteflow.config import state_root
from tasteflow.operators import cleaning, evaluation, folding, models, ranking, serving, tuning
from tasteflow.operators.indexing import code_pairs, encode_ids, item_codes, rated_pairs, user_codes
from tasteflow.sources.exports import Exports
from tasteflow.sources.lines import LATIN_1, malformed_lines, parse_movie_lines, parse_user_lines
from tasteflow.sources.tables import METRICS_TABLE, Store

RAW_TABLES = ("raw_ratings", "raw_movies", "raw_users")
CLEAN_TABLES = ("clean_ratings", "clean_movies", "clean_users")
GOLD_TABLE = "gold_recommendations"
FACTOR_TABLE = "item_factors"
VALID_TABLE = "valid_ratings"
QUARANTINE_TABLE = "quarantined_ratings"
MALFORMED_TABLE = "malformed_lines"
LOOKUP_TABLE = "recommendation_lookup"
HIT_RATE_TABLE = "hit_rates"
PERSONAL_TABLES = ("raw_ratings", "clean_ratings", GOLD_TABLE)
TUNED_TABLE = "tuned_models"
TUNED_MODEL = "explicit_als_tuned"


def _fixed(report: DataFrame) -> DataFrame:
    """The rows of a short report as they are now, whatever later happens to the tables."""
    return report.sparkSession.createDataFrame(report.collect(), report.schema)


def _row_counts(store: Store, tables: tuple[str, ...] | list[str], name_col: str = "table_name") -> DataFrame:
    parts = [
        store.read(t).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias(name_col), "row_count")
        for t in tables
    ]
    return _fixed(reduce(DataFrame.unionByName, parts))


def ingest_raw(store: Store, exports: Exports) -> DataFrame:
    """Land the exports as ``raw_ratings``, ``raw_movies`` and ``raw_users``.

    Declared schemas, no inference; the catalogue is decoded as Latin-1.
    Nothing is de-duplicated, filtered or validated.  Returns
    ``table_name, row_count`` of the written tables.
    """
    raw_ratings = exports.ratings.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.RATINGS.fields]
    )
    store.write(raw_ratings, "raw_ratings")
    store.write(parse_movie_lines(exports.movie_lines), "raw_movies")
    store.write(parse_user_lines(exports.user_lines), "raw_users")
    return _row_counts(store, RAW_TABLES)


def clean_tables(store: Store) -> dict[str, DataFrame]:
    """Clean-layer frames computed from the raw tables (not from the files)."""
    raw_movies = store.read("raw_movies").drop("line_no")
    raw_users = store.read("raw_users").drop("line_no")
    return {
        "clean_ratings": cleaning.clean_ratings(store.read("raw_ratings")),
        "clean_movies": cleaning.split_genres(cleaning.drop_duplicate_rows(cleaning.drop_incomplete_rows(raw_movies))),
        "clean_users": cleaning.drop_duplicate_rows(cleaning.drop_incomplete_rows(raw_users)),
    }


def build_clean(store: Store) -> DataFrame:
    """Drop and rewrite the three clean tables from the raw ones.

    Returns ``table_name, rows_before, rows_after``.
    """
    frames = clean_tables(store)
    for name in CLEAN_TABLES:
        store.recreate(frames[name], name)
    parts = [
        store.read(raw)
        .agg(F.count(F.lit(1)).alias("rows_before"))
        .select(
            F.lit(clean).alias("table_name"),
            "rows_before",
            store.read(clean).agg(F.count(F.lit(1))).scalar().alias("rows_after"),
        )
        for raw, clean in zip(RAW_TABLES, CLEAN_TABLES)
    ]
    return _fixed(reduce(DataFrame.unionByName, parts))


def build_gold(store: Store, n: int = schemas.TOP_N, **als_params) -> DataFrame:
    """Train the served implicit model on all clean ratings and publish the top-n table.

    Writes ``gold_recommendations`` (data and schema replaced), one row per
    user with a recommendation, and returns the written rows.  Files hold
    separate, sorted ranges of users, so a lookup reads one of them.
    """
    ratings = store.read("clean_ratings")
    recs = recommend_all(ratings, n, store, **als_params)
    wide = ranking.widen_recommendations(recs, n)
    return store.replace(wide.repartitionByRange("user_id").sortWithinPartitions("user_id"), GOLD_TABLE)


def recommend_all(ratings: DataFrame, n: int = schemas.TOP_N, store: Store | None = None, **als_params) -> DataFrame:
    """Implicit model on all ratings, then every user's n best unseen items.

    With a ``store``, the model's item factors are kept in ``item_factors``, for
    :func:`fold_in_new_ratings`.
    """
    pairs = rated_pairs(ratings)
    codes = encode_ids(pairs)
    models.check_dense_ids(codes)
    matrix = code_pairs(pairs, codes).persist()
    try:
        model = models.fit_implicit_als(matrix, **als_params)
        if store:
            store.replace(models.FactorModel(model, codes).item_factors().select("item_id", "features"), FACTOR_TABLE)
        recs = ranking.recommend_unseen(model, matrix, codes, n).checkpoint(eager=True)
    finally:
        matrix.unpersist()
    return recs


def fold_in_new_ratings(store: Store, ratings: DataFrame, since: int, n: int = schemas.TOP_N, **objective) -> DataFrame:
    """Fresh picks from the stored model for everyone who has rated at or after ``since``.

    ``ratings`` are the clean ratings of all times and ``objective`` the ``reg`` and ``alpha`` of the
    training.  The stored item factors stay as they are; new raters get picks like
    everyone else.  Replaces these users' rows of ``gold_recommendations`` and no others.  Returns
    the new picks: ``user_id, rank, item_id, score``.
    """
    store.restore(GOLD_TABLE)
    items, stored = store.read(FACTOR_TABLE), store.read(GOLD_TABLE)
    latest = ratings.groupBy("user_id").agg(F.max("ts").alias("latest"))
    active = latest.where(F.col("latest") >= since).select("user_id")
    pairs = rated_pairs(ratings).join(active, "user_id", "left_semi").join(items.select("item_id"), "item_id", "left_semi").checkpoint()
    users = folding.fold_in_users(items, pairs, **objective).checkpoint()
    codes = encode_ids(users.select("user_id").unionByName(items.select("item_id"), allowMissingColumns=True))
    coded_users, coded_items = users.join(user_codes(codes), "user_id"), items.join(item_codes(codes), "item_id")
    recs = ranking.best_unseen(coded_users, coded_items, code_pairs(pairs, codes), codes, n).checkpoint()
    others = stored.join(users, "user_id", "left_anti").select(stored.columns)
    table = others.unionByName(ranking.widen_recommendations(recs, n))
    store.rewrite(table.repartitionByRange("user_id").sortWithinPartitions("user_id"), GOLD_TABLE)
    return recs


def baseline_rmse(store: Store, seed: int = 42) -> DataFrame:
    """Score the global-mean baseline on the split of the clean table and store it."""
    split = evaluation.split_ratings(store.read("clean_ratings"), seed=seed)
    row = evaluation.baseline_metrics(split, "global_mean")
    return store.store_metric("global_mean", row).select("model", "train_rows", "test_rows", "train_mean", "rmse")


def quarantine_ratings(store: Store, ratings: DataFrame, movie_lines: DataFrame) -> DataFrame:
    """Write passing rows to ``valid_ratings`` and failing rows, with reason, to
    ``quarantined_ratings``; returns the quarantined rows."""
    state_root(store.spark)
    classified = cleaning.classify_ratings(ratings, parse_movie_lines(movie_lines)).checkpoint()
    store.write(cleaning.valid_ratings(classified), VALID_TABLE)
    return store.write(cleaning.quarantined_ratings(classified), QUARANTINE_TABLE)


def refresh_all(store: Store, exports: Exports, n: int = schemas.TOP_N, **als_params) -> DataFrame:
    """Raw, clean, gold and baseline metric in order; ``table_name, row_count`` per table."""
    ingest_raw(store, exports)
    build_clean(store)
    build_gold(store, n, **als_params)
    baseline_rmse(store)
    return _row_counts(store, list(RAW_TABLES + CLEAN_TABLES) + [GOLD_TABLE, METRICS_TABLE])


def malformed_export_lines(exports: Exports) -> DataFrame:
    """Catalogue and profile lines that cannot form a row: ``source, line_no, reason, line``."""
    movies = malformed_lines(exports.movie_lines, "movie_lines", 3, encoding=LATIN_1)
    return movies.unionByName(malformed_lines(exports.user_lines, "user_lines", 5))


def refresh_delivery(store: Store, exports: Exports, n: int = schemas.TOP_N, **als_params) -> DataFrame:
    """Everything :func:`refresh_all` does, and a table of the lines that could not be read."""
    store.write(malformed_export_lines(exports), MALFORMED_TABLE)
    report = refresh_all(store, exports, n, **als_params)
    return report.unionByName(_row_counts(store, [MALFORMED_TABLE]))


def publish_lookup(store: Store, recs: DataFrame, movies: DataFrame) -> DataFrame:
    """Write every user's picks with titles and genres as the dashboard's table; returns it.

    Files hold separate, sorted ranges of users, so a lookup of one user skips
    all others.
    """
    state_root(store.spark)
    rows = serving.lookup_rows(recs, movies).checkpoint()
    return store.replace(rows.repartitionByRange("user_id").sortWithinPartitions("user_id", "rank"), LOOKUP_TABLE)


def evaluate_served_model(store: Store, ratings: DataFrame, n: int = schemas.TOP_N, **als_params) -> DataFrame:
    """Held-out hits of the served model's lists beside those of plain popularity.

    Both see only the training rows.  The two hit rates are stored in
    ``hit_rates`` under their labels, replacing earlier ones.
    """
    split = evaluation.split_ratings(ratings)
    train = evaluation.train_rows(split)
    report = _fixed(evaluation.hit_report(split, ranking.popular_unseen(train, n), recommend_all(train, n, **als_params)))
    labelled = F.array(
        F.struct(F.lit("popularity").alias("model"), F.col("popular_hit_rate").alias("hit_rate")),
        F.struct(F.lit("implicit_als").alias("model"), F.col("model_hit_rate").alias("hit_rate")),
    )
    store.write(report.select(F.inline(labelled)), HIT_RATE_TABLE)
    return report


def erase_closed_accounts(store: Store, profiles: DataFrame) -> DataFrame:
    """Erase the users without a row in ``profiles`` (``user_id``) from the stored ratings and picks.

    Returns ``table_name, rows_before, rows_removed, rows_left``.  All other rows stay as they
    are.  Each table is judged on its own, so a run after a stop part way
    ends with the same tables, and a further run removes nothing.
    """
    known, report = profiles.select("user_id").distinct(), []
    for name in PERSONAL_TABLES:
        store.restore(name)
        table = store.read(name)
        closed = table.select("user_id").distinct().join(known, "user_id", "left_anti").where("user_id is not null")
        before = left = table.count()
        if not closed.isEmpty():
            kept = table.join(closed, "user_id", "left_anti").select(table.columns)
            if name == GOLD_TABLE:
                kept = kept.repartitionByRange("user_id").sortWithinPartitions("user_id")
            left = store.rewrite(kept, name).count()
        report.append((name, before, before - left, left))
    return store.spark.createDataFrame(report, "table_name string, rows_before bigint, rows_removed bigint, rows_left bigint")


def tune_explicit_als(store: Store, ratings: DataFrame) -> DataFrame:
    """Choose the explicit model on validation rows and store its parameters and test error.

    See :func:`tasteflow.operators.tuning.tune_explicit_als`.  The chosen row goes
    to ``tuned_models`` and its error to the metrics table, each under the label
    ``explicit_als_tuned`` in place of earlier ones.
    """
    report = tuning.tune_explicit_als(ratings)
    chosen = report.where("chosen")
    store.write(chosen.select(F.lit(TUNED_MODEL).alias("model"), "rank", "regularisation", "test_rmse"), TUNED_TABLE)
    store.store_metric(TUNED_MODEL, chosen.select(F.col("test_rmse").alias("rmse")))
    return report
