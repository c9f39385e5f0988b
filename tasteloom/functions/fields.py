"""Field parsing and formatting for the comma-separated text formats."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    format_string,
    greatest,
    length,
    lit,
    lpad,
    ltrim,
    regexp_extract,
    rtrim,
    when,
)

# Regex patterns for field padding, ids and decimal numbers.
PADDING_PATTERN = r"[ \t]*+"
ID_PATTERN = r"[+-]?[0-9]++"
NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# Photo filenames: `004120.jpg` is user 4120 and `img_00001377.jpg` is item 1377.
USER_PHOTO_PATTERN = rf"^({ID_PATTERN})\.[^.]*\z"
ITEM_PHOTO_PATTERN = rf"^(?:[^_]*_)?+({ID_PATTERN})\.[^.]*\z"

# Minimum number of digits for ids in a ratings file.
USER_ID_DIGITS = 6
ITEM_ID_DIGITS = 8


def trim_field(field: Column) -> Column:
    """Trim leading and trailing spaces and tabs."""
    return btrim(field, lit(" \t"))


def extract_id_text(filename: Column, pattern: str) -> Column:
    """Extract the raw id string from a photo filename; null if it is missing or overflows a bigint."""
    id_text = regexp_extract(filename, pattern, 1)
    return when(id_text.try_cast("bigint").isNotNull(), id_text)


def extract_id(filename: Column, pattern: str) -> Column:
    """Extract the numeric id from a photo filename; null if it is missing or overflows a bigint."""
    return regexp_extract(filename, pattern, 1).try_cast("bigint")


def zero_pad_id(column: str, min_digits: int) -> Column:
    """Zero-pad an id to `min_digits` digits, preserving its sign. Longer ids are never truncated."""
    digits = ltrim(col(column).cast("string"), lit("-"))
    sign = when(col(column) < 0, "-").otherwise("")
    return concat(sign, lpad(digits, greatest(length(digits), lit(min_digits)), "0"))


def format_decimal(column: str) -> Column:
    """Format a finite number to six decimal places, with no exponent or trailing zeros: `4`, `3.5`, `-0.25`."""
    number = col(column).cast("double")
    fixed_point = coalesce(
        number.try_cast("decimal(38, 6)").cast("string"), format_string("%.6f", number)
    )
    return rtrim(rtrim(fixed_point, lit("0")), lit("."))
