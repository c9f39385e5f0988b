"""Deduplication of the feature log, which may have many rows per id, and conversion to vectors."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, max_by

from tasteloom.functions.fields import (
    ITEM_PHOTO_PATTERN,
    USER_PHOTO_PATTERN,
    extract_id_text,
)
from tasteloom.functions.vectors import is_usable_vector, l2_normalize
from tasteloom.primitives.vectors import Vectors

# Output dimensions of the photo models.
USER_DIMS = 24
ITEM_DIMS = 40


def get_latest_features(features: DataFrame, key: str) -> DataFrame:
    """Return each id's latest `features` by `seq`, valid or not, and its row count as `n_feature_rows`."""
    return (
        features.filter(isnotnull(key))
        .groupBy(key)
        .agg(
            max_by("features", "seq").alias("features"),
            count("*").alias("n_feature_rows"),
        )
    )


def get_usable_features(features: DataFrame, key: str, dims: int) -> DataFrame:
    """Return each id's latest features if they are valid. Never falls back to an earlier row."""
    return (
        get_latest_features(features, key)
        .filter(is_usable_vector("features", dims))
        .select(key, "features")
    )


def build_unit_vectors(features: DataFrame, key: str, dims: int) -> Vectors:
    """L2-normalize the valid features so that cosine similarity reduces to a dot product."""
    return Vectors(
        get_usable_features(features, key, dims).select(
            key, l2_normalize("features").alias("vector")
        ),
        key,
        dims,
    )


def with_user_id(df: DataFrame, name_col: str = "name") -> DataFrame:
    """Add `id_text` (zero padding preserved) and `user_id`, parsed from photo filenames like `004120.jpg`."""
    return _with_id(df, name_col, USER_PHOTO_PATTERN, "user_id")


def with_item_id(df: DataFrame, name_col: str = "name") -> DataFrame:
    """Add `id_text` and `item_id`, parsed from photo filenames like `img_00001377.jpg`."""
    return _with_id(df, name_col, ITEM_PHOTO_PATTERN, "item_id")


def _with_id(df: DataFrame, name_col: str, pattern: str, key: str) -> DataFrame:
    return df.withColumn("id_text", extract_id_text(col(name_col), pattern)).withColumn(
        key, col("id_text").cast("bigint")
    )
