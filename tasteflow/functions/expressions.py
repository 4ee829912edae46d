"""Column expressions used across operators.

All are built-in Spark SQL expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# A text value that reads as a decimal number: optional sign, digits with an
# optional fraction (or a bare fraction), optional exponent, surrounding blanks.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Valid stars of the rating scale.
VALID_STARS = [1.0, 2.0, 3.0, 4.0, 5.0]


def epoch_seconds_to_date(ts: Column | str) -> Column:
    """Calendar date (UTC) of epoch seconds, independent of the session zone.

    ``from_unixtime`` follows ``spark.sql.session.timeZone``; counting whole
    days since 1970-01-01 does not, so 978307199 is 2000-12-31 and 978307200
    is 2001-01-01 whatever the session says.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(ts / F.lit(SECONDS_PER_DAY)).cast("int"))


def split_pipe_list(text: Column | str) -> Column:
    """Split at every ``|``; nothing trimmed or deduplicated, empty pieces kept."""
    text = F.col(text) if isinstance(text, str) else text
    return F.split(text, r"\|", -1)


def pair_hash_bucket(user: Column | str, item: Column | str, seed: int = 42, buckets: int = 100) -> Column:
    """Deterministic bucket of a (user, item) pair in ``0 .. buckets-1``.

    The first 8 hex digits of the MD5 of ``'<seed>:<user>:<item>'`` read as an
    unsigned 32-bit number, modulo ``buckets``.  It depends only on the pair, so
    repeats of a pair land in the same bucket whatever the partitioning.
    """
    user = F.col(user) if isinstance(user, str) else user
    item = F.col(item) if isinstance(item, str) else item
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), user.cast("string"), item.cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(buckets))


def strict_double(text: Column | str) -> Column:
    """The double a text value reads as when it is a decimal number, else null.

    Words such as ``NaN`` or ``Infinity`` are not decimal numbers here, unlike
    a plain cast.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def is_whole_star(rating: Column | str) -> Column:
    """True for a rating on the 1..5 star scale."""
    rating = F.col(rating) if isinstance(rating, str) else rating
    return rating.isin(*VALID_STARS)
