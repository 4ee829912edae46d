"""Parsing of ``::``-separated export lines into typed rows.

The catalogue and profile exports arrive one physical line per row
(``line_no``, ``line``).  Parsing is a projection of built-in string
expressions, so it runs in the scan's code-generated stage and every column
the query does not use is pruned.

Rules shared by every parser:

* the catalogue's bytes are Latin-1, so each byte is one character;
* the text is split at every ``::``, left to right, into positional fields;
  there is no quote character and nothing is trimmed;
* an empty or missing field is null, surplus fields are dropped;
* an empty line gives no row, repeated lines give repeated rows;
* an integer field that does not read as an integer of its type is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATOR = "::"
LATIN_1 = "ISO-8859-1"

MOVIE_FIELDS = ("item_id", "title", "genres")
USER_FIELDS = ("user_id", "gender", "age", "occupation", "zip_code")
MOVIE_TYPES = {"item_id": "bigint", "title": "string", "genres": "string"}
USER_TYPES = {
    "user_id": "bigint",
    "gender": "string",
    "age": "int",
    "occupation": "int",
    "zip_code": "string",
}


def line_text(line: Column, encoding: str | None) -> Column:
    """Decoded text of a line column; binary lines are decoded with ``encoding``."""
    return F.decode(line, encoding) if encoding else line


def split_fields(text: Column, sep: str = SEPARATOR) -> Column:
    """All ``sep``-separated fields of a line, empty ones included."""
    return F.split(text, _literal_pattern(sep), -1)


def field(fields: Column, position: int) -> Column:
    """Field ``position`` (0-based) of a split line; null if empty or missing."""
    return F.nullif(F.try_element_at(fields, F.lit(position + 1)), F.lit(""))


def typed_field(fields: Column, position: int, spark_type: str) -> Column:
    value = field(fields, position)
    return value if spark_type == "string" else value.try_cast(spark_type)


def parse_lines(
    lines: DataFrame,
    names: tuple[str, ...],
    types: dict[str, str],
    encoding: str | None = None,
    sep: str = SEPARATOR,
    line_col: str = "line",
    keep: tuple[str, ...] = ("line_no",),
) -> DataFrame:
    """Positional parse of delimited lines into typed columns.

    ``keep`` columns of the line table (by default ``line_no``) are carried
    in front of the parsed fields.
    """
    text = line_text(F.col(line_col), encoding)
    parts = split_fields(F.col("_text"), sep)
    return (
        lines.select(*keep, text.alias("_text"))
        .where(F.col("_text") != F.lit(""))
        .select(
            *keep,
            *[typed_field(parts, i, types[name]).alias(name) for i, name in enumerate(names)],
        )
    )


def parse_movie_lines(movie_lines: DataFrame) -> DataFrame:
    """Latin-1 catalogue lines to ``line_no, item_id, title, genres``.

    A ``::`` inside a title shifts the fields, so what follows it becomes the
    genres, exactly as a positional reader sees the file.
    """
    return parse_lines(movie_lines, MOVIE_FIELDS, MOVIE_TYPES, encoding=LATIN_1)


def parse_movie_lines_as_text(movie_lines: DataFrame) -> DataFrame:
    """Catalogue lines with every field kept as text; ``'0042'`` stays ``'0042'``."""
    return parse_lines(
        movie_lines, MOVIE_FIELDS, {name: "string" for name in MOVIE_FIELDS}, encoding=LATIN_1
    )


def parse_user_lines(user_lines: DataFrame) -> DataFrame:
    """Profile lines to ``line_no, user_id, gender, age, occupation, zip_code``.

    Zip codes stay text, so leading zeros, ZIP+4 and foreign codes survive.
    """
    return parse_lines(user_lines, USER_FIELDS, USER_TYPES)


def malformed_lines(
    lines: DataFrame,
    source: str,
    field_count: int,
    encoding: str | None = None,
    sep: str = SEPARATOR,
) -> DataFrame:
    """Lines that cannot form a well-shaped row, with the first reason that applies.

    Reasons, in order: ``blank`` (empty line), ``too_few_fields``,
    ``too_many_fields`` and ``bad_id`` (first field not an integer).  Empty
    fields alone do not make a line malformed.
    """
    text = line_text(F.col("line"), encoding)
    parts = split_fields(F.col("line_text"), sep)
    n = F.size(parts)
    first = F.try_element_at(parts, F.lit(1))
    reason = (
        F.when(F.col("line_text") == F.lit(""), F.lit("blank"))
        .when(n < field_count, F.lit("too_few_fields"))
        .when(n > field_count, F.lit("too_many_fields"))
        .when(first.try_cast("bigint").isNull(), F.lit("bad_id"))
    )
    return (
        lines.select("line_no", text.alias("line_text"))
        .select(F.lit(source).alias("source"), "line_no", reason.alias("reason"), F.col("line_text").alias("line"))
        .where(F.col("reason").isNotNull())
    )


def _literal_pattern(sep: str) -> str:
    """Regex matching ``sep`` literally (``split`` takes a pattern)."""
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
