"""Parsers and writers for the three headerless, comma-separated text formats.

    ratings         004120,00001377,4              extra fields are ignored
    user features   0.31,-1.2,004120.jpg           any number of feature values
    item features   img_00001377.jpg,0.8,2e-1      any number of feature values

Fields are never quoted and may be padded with spaces and tabs. Ids must fit in 64 bits and numbers must be
finite. Any other line, including a header or blank line, is malformed.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    forall,
    get,
    isnotnull,
    isnull,
    size,
    split,
    substring_index,
    when,
)

from tasteloom.functions.fields import (
    ID_PATTERN,
    ITEM_ID_DIGITS,
    ITEM_PHOTO_PATTERN,
    NUMBER_PATTERN,
    PADDING_PATTERN,
    USER_ID_DIGITS,
    USER_PHOTO_PATTERN,
    extract_id,
    zero_pad_id,
    format_decimal,
    trim_field,
)
from tasteloom.functions.scalars import is_finite
from tasteloom.operators.features import with_item_id, with_user_id
from tasteloom.operators.ratings import is_valid_rating, filter_valid_ratings
from tasteloom.sources.files import Folder
from tasteloom.sources.lines import PENDING, SUPERSEDED, read_lines

_ID_FIELD = f"{PADDING_PATTERN}{ID_PATTERN}{PADDING_PATTERN}"
_NUMBER_FIELD = f"{PADDING_PATTERN}{NUMBER_PATTERN}{PADDING_PATTERN}"


@dataclass(frozen=True)
class TextFormat:
    """A text input format. `parse` replaces `line` with typed columns and `bad_line`, the raw text if malformed."""

    kind: str
    parse: Callable[[DataFrame], DataFrame]

    def read(self, spark: SparkSession, path: str, with_seq: bool = False) -> DataFrame:
        """Read and parse every line at `path`, adding `file_name`, `line_no` and optionally `seq` in file order."""
        return read_lines(spark, path, self.parse, with_seq)


def filter_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the rows that parsed successfully."""
    return parsed.filter(isnull("bad_line")).drop("bad_line")


def filter_malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return the malformed lines as `line`, with `file_name` and `line_no` where available."""
    location_cols = [
        name for name in ("file_name", "line_no") if name in parsed.columns
    ]
    return parsed.filter(isnotnull("bad_line")).select(
        *location_cols, col("bad_line").alias("line")
    )


def user_photo_names(lines: DataFrame) -> DataFrame:
    """Replace a user feature `line` with its photo `name`, `id_text` and `user_id`, without parsing the vector."""
    return with_user_id(lines.withColumn("name", _last_field()).drop("line"))


def item_photo_names(lines: DataFrame) -> DataFrame:
    """Replace an item feature `line` with its photo `name`, `id_text` and `item_id`, without parsing the vector."""
    return with_item_id(lines.withColumn("name", _first_field()).drop("line"))


def read_user_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read the photo name and id from every line of the user feature files."""
    return read_lines(spark, path, user_photo_names)


def read_item_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read the photo name and id from every line of the item feature files."""
    return read_lines(spark, path, item_photo_names)


def write_ratings(ratings: DataFrame, folder: str) -> DataFrame:
    """Export the valid ratings with zero-padded ids, replacing any previous export. Return the written `line`s."""
    fields = (
        zero_pad_id("user_id", USER_ID_DIGITS),
        zero_pad_id("item_id", ITEM_ID_DIGITS),
        format_decimal("rating"),
    )
    return write_fields(filter_valid_ratings(ratings).select(*fields), folder)


def write_fields(df: DataFrame, folder: str) -> DataFrame:
    """Write each row as a comma-separated line, replacing the previous export in `folder`. Return the written `line`s.

    The export is staged in a hidden directory and then renamed to `export=ID`. The previous export is archived
    under `_superseded`, so Spark readers never see a partial export and nothing is deleted.
    """
    target = Folder(df.sparkSession, folder)
    export_name = f"export={uuid.uuid4()}"
    df.selectExpr("concat_ws(',', *)").write.text(
        f"{target.path}/{PENDING}/{export_name}"
    )
    for existing_name in target.names():
        if existing_name.startswith("export="):
            target.rename(existing_name, f"{SUPERSEDED}/{existing_name}")
    target.rename(f"{PENDING}/{export_name}", export_name)
    return df.sparkSession.read.text(f"{target.path}/{export_name}").toDF("line")


def _first_field() -> Column:
    return trim_field(substring_index("line", ",", 1))


def _last_field() -> Column:
    return trim_field(substring_index("line", ",", -1))


def _flag_malformed(
    parsed: DataFrame, line_pattern: str, in_range: Column
) -> DataFrame:
    is_valid = col("line").rlike(line_pattern) & in_range
    return parsed.withColumn(
        "bad_line", when(is_valid, None).otherwise(col("line"))
    ).drop("line")


def _parse_ratings(lines: DataFrame) -> DataFrame:
    fields = split("line", ",", 4)
    dtypes = {"user_id": "bigint", "item_id": "bigint", "rating": "double"}
    parsed = lines.withColumns(
        {
            name: get(fields, i).try_cast(dtype)
            for i, (name, dtype) in enumerate(dtypes.items())
        }
    )
    return _flag_malformed(
        parsed, rf"^{_ID_FIELD},{_ID_FIELD},{_NUMBER_FIELD}(?:,|\z)", is_valid_rating()
    )


def _parse_features(
    lines: DataFrame,
    id_column: str,
    photo_id: Column,
    features_start: int,
    line_pattern: str,
) -> DataFrame:
    fields = split("line", ",")
    features = F.slice(fields, features_start, size(fields) - 1).try_cast(
        "array<double>"
    )
    in_range = isnotnull(id_column) & forall("features", is_finite)
    return _flag_malformed(
        lines.withColumns({id_column: photo_id, "features": features}),
        line_pattern,
        in_range,
    )


def _parse_user_features(lines: DataFrame) -> DataFrame:
    line_pattern = rf"^(?:{_NUMBER_FIELD},)*+[^,]*+\z"
    return _parse_features(
        lines, "user_id", extract_id(_last_field(), USER_PHOTO_PATTERN), 1, line_pattern
    )


def _parse_item_features(lines: DataFrame) -> DataFrame:
    line_pattern = rf"^[^,]*+(?:,{_NUMBER_FIELD})*+\z"
    return _parse_features(
        lines,
        "item_id",
        extract_id(_first_field(), ITEM_PHOTO_PATTERN),
        2,
        line_pattern,
    )


RATINGS = TextFormat("ratings", _parse_ratings)
USER_FEATURES = TextFormat("user_features", _parse_user_features)
ITEM_FEATURES = TextFormat("item_features", _parse_item_features)
INPUT_FORMATS = (RATINGS, USER_FEATURES, ITEM_FEATURES)
