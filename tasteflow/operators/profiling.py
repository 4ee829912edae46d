"""Profiles of a table: statistics, shapes, null counts and repetition.

Each report is a single aggregate over its input (one pass), reshaped into
one row per column afterwards; the reshaping works on the one-row result,
never on the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tasteflow.functions import strict_double


def _unpivot_one_row(agg: DataFrame, rows: list[tuple[str, list[Column]]], names: list[str]) -> DataFrame:
    """Turn a one-row aggregate into one row per entry of ``rows``."""
    structs = [F.struct(F.lit(label).alias(names[0]), *[c.alias(n) for c, n in zip(cols, names[1:])]) for label, cols in rows]
    return agg.select(F.inline(F.array(*structs)))


def describe_table(df: DataFrame) -> DataFrame:
    """Count, mean, sample stddev, min and max of every column.

    ``count`` counts non-null values (NaN is a value).  For text columns the
    mean and stddev are over the values that read as decimal numbers, and min
    and max follow code-point order.  Min and max are returned as text, mean
    and stddev as doubles; stddev is null below two values.
    """
    aggs: list[Column] = []
    rows: list[tuple[str, list[Column]]] = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, NumericType):
            num = c.cast("double")
        elif isinstance(f.dataType, StringType):
            num = strict_double(c)
        else:
            num = F.lit(None).cast("double")
        aggs += [
            F.count(c).alias(f"c{i}"),
            F.avg(num).alias(f"m{i}"),
            F.stddev_samp(num).alias(f"s{i}"),
            F.min(c).cast("string").alias(f"lo{i}"),
            F.max(c).cast("string").alias(f"hi{i}"),
        ]
        rows.append((f.name, [F.col(f"c{i}"), F.col(f"m{i}"), F.col(f"s{i}"), F.col(f"lo{i}"), F.col(f"hi{i}")]))
    summary = df.agg(*aggs)
    return _unpivot_one_row(summary, rows, ["column_name", "count", "mean", "stddev", "min", "max"]).select(
        "column_name",
        F.col("count").cast("bigint"),
        F.col("mean").cast("double"),
        F.col("stddev").cast("double"),
        "min",
        "max",
    )


def table_shape(df: DataFrame, table_name: str, column_count: int | None = None) -> DataFrame:
    """``table_name, row_count, column_count`` of one frame."""
    width = len(df.columns) if column_count is None else column_count
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table_name).alias("table_name"),
        F.col("row_count").cast("bigint"),
        F.lit(width).cast("int").alias("column_count"),
    )


def column_report(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: type, nullability and null count, in one pass.

    NaN is a value, not a null, so it is not counted here even though
    cleaning drops it.
    """
    aggs = [F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"n{i}") for i, f in enumerate(df.schema.fields)]
    rows = [
        (f.name, [F.lit(f.dataType.simpleString()), F.lit(f.nullable), F.col(f"n{i}")])
        for i, f in enumerate(df.schema.fields)
    ]
    counted = _unpivot_one_row(df.agg(*aggs), rows, ["column_name", "data_type", "nullable", "null_count"])
    return counted.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "data_type",
        F.col("nullable").cast("boolean"),
        F.col("null_count").cast("bigint"),
    )


def rating_cardinality(ratings: DataFrame) -> DataFrame:
    """Exact distinct users, distinct items and total rows, in one aggregate."""
    return ratings.agg(
        F.count_distinct("user_id").alias("distinct_users"),
        F.count_distinct("item_id").alias("distinct_items"),
        F.count(F.lit(1)).alias("total_ratings"),
    )


def approx_rating_cardinality(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct users and items, exact row count.

    With ``rsd`` 0.01 a 5% error is five standard errors away; the sketch
    is merged map-side, so no id set is ever shuffled.
    """
    return ratings.agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("approx_users"),
        F.approx_count_distinct("item_id", rsd).cast("bigint").alias("approx_items"),
        F.count(F.lit(1)).alias("total_ratings"),
    )


def cleaning_audit(before: DataFrame, after: DataFrame) -> DataFrame:
    """Row counts before and after a cleaning step, as one row."""
    return before.agg(F.count(F.lit(1)).alias("original_count")).select(
        "original_count", after.agg(F.count(F.lit(1))).scalar().alias("clean_count")
    )


def cast_audit(ratings: DataFrame) -> DataFrame:
    """Rows before and after the strict cast of ratings, counted in one pass."""
    user = F.col("user_id").try_cast("bigint")
    item = F.col("item_id").try_cast("bigint")
    star = F.col("rating").try_cast("double")
    kept = user.isNotNull() & item.isNotNull() & star.isNotNull() & ~F.isnan(star)
    return ratings.agg(F.count(F.lit(1)).alias("original_count"), F.count_if(kept).alias("clean_count"))


def duplicate_report(ratings: DataFrame) -> DataFrame:
    """Repetition in the rating export.

    ``exact_repeat_rows`` = rows minus distinct rows (null equals null, NaN
    equals NaN); ``pairs_rated_again`` = non-null (user, item) pairs on two or
    more distinct rows; ``pairs_conflicting`` = those with two or more
    distinct valid stars.  Rows are first collapsed to distinct rows with
    their multiplicity (combined map-side), then to pairs, then to one row.
    """
    distinct_rows = ratings.groupBy("user_id", "item_id", "rating", "ts").agg(F.count(F.lit(1)).alias("copies"))
    valid_star = F.when(~F.isnan("rating"), F.col("rating"))
    pairs = distinct_rows.groupBy("user_id", "item_id").agg(
        F.sum("copies").alias("copies"),
        F.count(F.lit(1)).alias("rows"),
        (F.min(valid_star) != F.max(valid_star)).alias("conflicting"),
    )
    keyed = F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & (F.col("rows") >= 2)
    return pairs.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum("copies") - F.sum("rows"), F.lit(0)).cast("bigint").alias("exact_repeat_rows"),
        F.count_if(keyed).cast("bigint").alias("pairs_rated_again"),
        F.count_if(keyed & F.col("conflicting")).cast("bigint").alias("pairs_conflicting"),
    )


def orphan_report(ratings: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Ratings whose user has no profile row, or whose item has no catalogue row.

    Ratings are pre-aggregated per id before the join, so a hot id (a
    shared account holding a large share of all rows) crosses the shuffle as
    one partial count per partition instead of as its rows.  The join is an
    outer one: Spark moves an anti-join below the aggregation, where all rows
    of a hot id meet in one task.
    """

    def missing(kind: str, key: str, known: DataFrame) -> DataFrame:
        per_id = ratings.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
        orphans = per_id.join(known.select(key).distinct().withColumn("_known", F.lit(True)), key, "left").where("_known is null")
        return orphans.agg(
            F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_ids"),
        ).select(F.lit(kind).alias("kind"), "rows", "distinct_ids")

    return missing("unknown_user", "user_id", users).unionByName(missing("unknown_item", "item_id", items))


SECONDS_PER_DAY = 86400
# A task sorts several blocks; small ones spread evenly over the tasks.
ARRIVAL_BLOCK_ROWS = 1 << 16


def late_arrivals(export: DataFrame, block_rows: int = ARRIVAL_BLOCK_ROWS) -> DataFrame:
    """How late rows arrive: ``late_days, rows`` (0 for rows on time).

    ``export`` must be a Parquet scan of the export files: arrival order is
    file path, then row position in the file (``_metadata``).  A row is late
    by the amount its ``ts`` lies below the largest ``ts`` of every row that
    arrived before it; ``late_days`` rounds that up to whole days.  Rows
    without ``ts`` are left out.

    The running maximum needs no global sort: arrival order is cut into blocks
    of ``block_rows`` rows, each block takes a running maximum over its own
    rows (one window partition per block), and the maximum of all earlier
    blocks is added: of the file's own, then of the files before it.
    """
    scan = export.select(
        "ts",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    ).withColumn("_block", F.floor(F.col("_row") / F.lit(block_rows)).cast("bigint"))
    blocks = scan.groupBy("_file", "_block").agg(F.max("ts").alias("m"))
    files = blocks.groupBy("_file").agg(F.max("m").alias("m"))
    in_file = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    by_file = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        blocks.select("_file", "_block", F.max("m").over(in_file).alias("_here"))
        .join(files.select("_file", F.max("m").over(by_file).alias("_before")), "_file")
        .select("_file", "_block", F.greatest("_here", "_before").alias("_earlier"))
    )
    within = F.max("ts").over(
        Window.partitionBy("_file", "_block").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    )
    prior = F.greatest(within, F.col("_earlier"))
    lateness = F.greatest(prior - F.col("ts"), F.lit(0))
    days = F.coalesce(F.ceil(lateness / F.lit(SECONDS_PER_DAY)), F.lit(0)).cast("bigint")
    return (
        scan.join(offsets, ["_file", "_block"], "left")
        .select("ts", days.alias("late_days"))
        .where(F.col("ts").isNotNull())
        .groupBy("late_days")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
