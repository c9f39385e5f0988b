"""Tables updated incrementally from the rating stream. Results do not depend on arrival order or batch boundaries.

Every job takes a stream, an output directory and an optional trigger interval `every` (see `start_merge_stream`).
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    lit,
    pmod,
    window,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from tasteloom.functions.scalars import to_utc_date
from tasteloom.functions.vectors import divide_vector
from tasteloom.operators.neighborhood import NeighborAggregates
from tasteloom.operators.ratings import (
    PAIR_KEYS,
    deduplicate_ratings,
    compute_item_means,
    aggregate_latest_ratings,
    filter_valid_ratings,
)
from tasteloom.plans.updates import latest_ratings_table
from tasteloom.primitives.bitmaps import filter_by_ids
from tasteloom.primitives.blocks import holding
from tasteloom.primitives.vectors import Vectors
from tasteloom.session import checkpoint
from tasteloom.sources.text_formats import (
    RATINGS,
    filter_malformed_lines,
    filter_valid_lines,
)
from tasteloom.sources.versioned import VersionedTable, read_table
from tasteloom.streaming.runner import start_merge_stream


def ingest_rating_files(
    lines: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append a stream of `file_name, line` to the table `ratings`, or where bad to `quarantine/ratings`."""
    spark = lines.sparkSession
    quarantine = VersionedTable(spark, f"{output_dir}/quarantine/ratings")

    def quarantine_malformed_lines(parsed: DataFrame, label: str) -> DataFrame:
        quarantine.merge(filter_malformed_lines(parsed).hint("rebalance"), label)
        return filter_valid_lines(parsed)

    table = VersionedTable(spark, f"{output_dir}/ratings")
    return start_merge_stream(
        RATINGS.parse(lines), table, quarantine_malformed_lines, every=every
    )


def summarize_ingested_files(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return `n_good`, `n_bad` and `rating_sum` for each file ingested by `ingest_rating_files`."""
    table = VersionedTable(spark, f"{output_dir}/ratings")
    if not table.newest():
        return spark.createDataFrame(
            [], "file_name string, n_good bigint, n_bad bigint, rating_sum double"
        )
    ingested = table.read().unionByName(
        read_table(spark, f"{output_dir}/quarantine/ratings"), allowMissingColumns=True
    )
    return ingested.groupBy("file_name").agg(
        count("rating").alias("n_good"),
        count("line").alias("n_bad"),
        zeroifnull(F.sum("rating")).alias("rating_sum"),
    )


def maintain_latest_ratings(
    ratings: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest rating per user-item pair. The table keeps the highest `seq`, so the query is stateless."""
    table = latest_ratings_table(ratings.sparkSession, output_dir)
    return start_merge_stream(
        ratings, table, lambda batch, _: _deduplicate_batch(batch), every=every
    )


def maintain_item_means(
    ratings: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the running rating count, sum and mean of the items in each micro-batch."""
    table = VersionedTable(ratings.sparkSession, output_dir, keys=["item_id"])
    return start_merge_stream(
        compute_item_means(ratings), table, output_mode="update", every=every
    )


def maintain_daily_item_ratings(
    ratings: DataFrame,
    output_dir: str,
    max_delay: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `n_ratings` and `mean_rating` per item and UTC `rating_day`, deduplicating by `seq` and `rated_at`.

    Late data is included by default. A `max_delay` watermark such as "30 days" bounds the state and drops later rows.
    """
    daily_stats = (
        filter_valid_ratings(
            ratings.withWatermark("rated_at", max_delay) if max_delay else ratings
        )
        .filter(isnotnull("rated_at"))
        .dropDuplicates(["seq", "rated_at"])
        .groupBy("item_id", window("rated_at", "24 hours"))
        .agg(count("*").alias("n_ratings"), avg("rating").alias("mean_rating"))
        .select(
            "item_id",
            to_utc_date("window.start").alias("rating_day"),
            "n_ratings",
            "mean_rating",
        )
    )
    table = VersionedTable(
        ratings.sparkSession, output_dir, keys=["item_id", "rating_day"]
    )
    return start_merge_stream(daily_stats, table, output_mode="update", every=every)


def maintain_user_tastes(
    ratings: DataFrame,
    item_vectors: Vectors,
    output_dir: str,
    every: str | None = None,
    n_buckets: int = 16,
) -> StreamingQuery:
    """Maintain each user's `n_items`, `mean_rating` and `taste`, the mean of rating times item vector.

    Aggregates for the users in a batch are recomputed from their current ratings, because subtracting a replaced rating
    would accumulate rounding errors. Those ratings are stored in a side table bucketed by user, and a batch reads only
    the affected buckets. Set `n_buckets` above the number of users per batch, and do not change it between runs.
    """
    spark, item_vectors = ratings.sparkSession, item_vectors.checkpoint()
    ratings_table = VersionedTable(
        spark,
        f"{output_dir}/current_ratings",
        ["bucket", *PAIR_KEYS],
        "seq",
        partition_by=["bucket"],
    )
    bucket = pmod(F.hash("user_id"), lit(n_buckets))

    @contextmanager
    def recompute_tastes(batch: DataFrame, label: str) -> Iterator[DataFrame]:
        valid_ratings = filter_valid_ratings(batch).select(*PAIR_KEYS, "rating", "seq")
        # Cache the batch, as it is read three times: for range partition bounds, the shuffle and the distinct users.
        with holding(valid_ratings):
            # A single shuffle co-locates each user-item pair's rows and limits the number of files per bucket.
            bucketed = valid_ratings.withColumn("bucket", bucket).repartitionByRange(
                "bucket", *PAIR_KEYS
            )
            ratings_table.merge(_deduplicate_batch(bucketed, "bucket"), label)
            users = checkpoint(valid_ratings.select("user_id").distinct())
        users_per_bucket = dict(users.groupBy(bucket).count().collect())
        bucket_rows = ratings_table.read_unmerged().filter(
            col("bucket").isin(*users_per_bucket)
        )
        user_ratings = deduplicate_ratings(
            filter_by_ids(bucket_rows, users, "user_id", sum(users_per_bucket.values()))
        )
        with NeighborAggregates.of(
            user_ratings, item_vectors
        ).dealt_once() as aggregates:
            yield aggregates.sums.select(
                "user_id",
                col("n_neighbors").alias("n_items"),
                (col("neighbor_rating_sum") / col("n_neighbors")).alias("mean_rating"),
                divide_vector("rated_vector_sum", "n_neighbors").alias("taste"),
            )

    tastes_table = VersionedTable(spark, output_dir, keys=["user_id"], wide=True)
    return start_merge_stream(ratings, tastes_table, recompute_tastes, every=every)


def _deduplicate_batch(batch: DataFrame, *extra_columns: str) -> DataFrame:
    return aggregate_latest_ratings(batch, *extra_columns).select(
        *PAIR_KEYS, "rating", "seq", *extra_columns
    )
