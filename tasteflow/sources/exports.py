"""The three exports of the rating service, loaded from a folder.

``<folder>/ratings.parquet``, ``<folder>/movie_lines.parquet`` and
``<folder>/user_lines.parquet`` are read with their declared schemas, so the
scan never infers types and column pruning reaches the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tasteflow import schemas
from tasteflow.sources.files import read_delimited


def export_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(schemas.RATINGS).parquet(export_path(folder, "ratings"))


def read_movie_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(schemas.MOVIE_LINES).parquet(export_path(folder, "movie_lines"))


def read_user_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(schemas.USER_LINES).parquet(export_path(folder, "user_lines"))


@dataclass(frozen=True)
class Exports:
    """The rating fact table and the two raw line files."""

    ratings: DataFrame
    movie_lines: DataFrame
    user_lines: DataFrame

    @classmethod
    def from_text_files(
        cls,
        spark: SparkSession,
        ratings_path: str,
        movies_path: str,
        users_path: str,
        line_end: str = "\n",
    ) -> "Exports":
        """The exports as shipped: three headerless ``::`` text files.

        Ratings are read with their declared schema; the catalogue and profile
        files are read as whole lines (their fields are parsed later, with the
        same rules as the line tables).  Catalogue lines keep their original
        bytes, so Latin-1 text survives.  ``line_no`` is the line's position in
        its file, from 1, and blank lines count.
        """
        ratings = read_delimited(spark, ratings_path, [f.name for f in schemas.RATINGS.fields], schema=schemas.RATINGS)
        user_lines = _whole_lines(spark, users_path, line_end).withColumn("line", F.col("line").cast("string"))
        return cls(ratings, _whole_lines(spark, movies_path, line_end), user_lines)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Exports":
        return cls(
            read_ratings(spark, folder),
            read_movie_lines(spark, folder),
            read_user_lines(spark, folder),
        )


def _whole_lines(spark: SparkSession, path: str, line_end: str) -> DataFrame:
    """Every line of a text file as its bytes, blank ones included, with its position from 1.

    Lines are numbered within the blocks that tasks read; the blocks' line
    counts, one row per block, give where each begins.
    """
    lines = spark.read.option("lineSep", line_end).text(path).select(
        F.col("value").cast("binary").alias("line"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
    )
    blocks = lines.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_lines"), F.min("_id").alias("_first"))
    earlier = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("_file", "_block", (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    return lines.join(F.broadcast(starts), ["_file", "_block"]).select((F.col("_id") + F.col("_shift") + 1).alias("line_no"), "line")
