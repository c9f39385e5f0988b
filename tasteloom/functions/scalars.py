"""Shared scalar expressions that must be consistent across operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    greatest,
    least,
    rint,
    unix_seconds,
)

# Round scores to nine decimal places so that floating-point summation order does not affect ranks.
RANKING_SCALE = 1e9

_SECONDS_PER_DAY = 86_400


def is_finite(column: str | Column) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity. Null input gives null."""
    return F.abs(column) < float("inf")


def clamp(value: Column, low: str | Column, high: str | Column) -> Column:
    """Clamp a non-null `value` to the range [`low`, `high`]."""
    return least(greatest(value, low), high)


def ranking_key(score: str | Column) -> Column:
    """Scale and round a score to an integer-valued sort key."""
    return rint((col(score) if isinstance(score, str) else score) * RANKING_SCALE)


def ranking_order(score_column: str, id_column: str) -> list[Column]:
    """Return the sort order used by all rankings: score descending with nulls last, then id ascending."""
    return [ranking_key(score_column).desc_nulls_last(), col(id_column).asc()]


def to_utc_date(timestamp_column: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp_column) / _SECONDS_PER_DAY).cast("int")
    )
