"""Declared schemas of every input and layer table.

Nothing is inferred: the exports are read with these types, and every column
is nullable because the exports carry nulls in any field.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

RATINGS = StructType(
    [
        StructField("user_id", LongType(), True),
        StructField("item_id", LongType(), True),
        StructField("rating", DoubleType(), True),
        StructField("ts", LongType(), True),
    ]
)

MOVIE_LINES = StructType(
    [
        StructField("line_no", LongType(), True),
        StructField("line", BinaryType(), True),
    ]
)

USER_LINES = StructType(
    [
        StructField("line_no", LongType(), True),
        StructField("line", StringType(), True),
    ]
)

MOVIES = StructType(
    [
        StructField("item_id", LongType(), True),
        StructField("title", StringType(), True),
        StructField("genres", StringType(), True),
    ]
)

MOVIES_TEXT = StructType(
    [
        StructField("item_id", StringType(), True),
        StructField("title", StringType(), True),
        StructField("genres", StringType(), True),
    ]
)

USERS = StructType(
    [
        StructField("user_id", LongType(), True),
        StructField("gender", StringType(), True),
        StructField("age", IntegerType(), True),
        StructField("occupation", IntegerType(), True),
        StructField("zip_code", StringType(), True),
    ]
)

CLEAN_RATINGS = StructType(RATINGS.fields + [StructField("rating_date", DateType(), True)])

CLEAN_MOVIES = StructType(
    MOVIES.fields + [StructField("genres_list", ArrayType(StringType(), True), True)]
)

TOP_N = 5


def gold_schema(n: int = TOP_N) -> StructType:
    """Wide serving layout: user_id, then item_k and score_k for k = 1..n."""
    fields = [StructField("user_id", LongType(), True)]
    for k in range(1, n + 1):
        fields.append(StructField(f"item_{k}", LongType(), True))
        fields.append(StructField(f"score_{k}", DoubleType(), True))
    return StructType(fields)
