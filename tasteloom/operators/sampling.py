"""Synthetic starter ratings sampled from the user and item catalogs."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, conv, lit, md5, substring

from tasteloom.primitives.joins import lookup_join
from tasteloom.primitives.ordering import with_position
from tasteloom.session import run_concurrently


def sample_ratings(
    user_catalog: DataFrame, item_catalog: DataFrame, n: int = 88, seed: int = 42
) -> DataFrame:
    """Sample `n` triples of user, item and rating (1 to 5), uniformly and with replacement.

    A catalog has `file_name`, `line_no` and `id_text`; entries without an id are skipped. Returns `draw_no`,
    `user_key`, `item_key` and `rating`. Samples come from a hash of `draw_no`, so they do not depend on partitioning.
    """
    spark = user_catalog.sparkSession
    order_cols = ["file_name", "line_no"]
    valid_catalogs = (
        catalog.select(*order_cols, "id_text").dropna()
        for catalog in (user_catalog, item_catalog)
    )
    indexed_catalogs = run_concurrently(
        spark,
        *(partial(with_position, catalog, order_cols) for catalog in valid_catalogs),
    )

    samples = spark.range(1, n + 1).toDF("draw_no")
    for side, (catalog, size) in zip(("user", "item"), indexed_catalogs):
        sampled_positions = samples.withColumn(
            "position", _uniform_int(seed, side, max(size, 1))
        )
        keys = catalog.select("position", col("id_text").alias(f"{side}_key"))
        samples = lookup_join(sampled_positions, keys, "position", "inner").drop(
            "position"
        )
    return samples.withColumn(
        "rating", (_uniform_int(seed, "rating", 5) + 1).cast("int")
    )


def _uniform_int(seed: int, salt: str, upper_bound: int) -> Column:
    """Return a pseudorandom integer in `[0, upper_bound)`, derived from the first 60 bits of an MD5 digest."""
    digest = md5(concat_ws(":", lit(seed), lit(salt), "draw_no"))
    return conv(substring(digest, 1, 15), 16, 10).cast("bigint") % upper_bound
