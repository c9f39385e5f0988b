"""Streaming jobs for model serving: prediction, error monitoring and online learning between training runs.

Every job takes its streams, an output directory and an optional trigger interval `every` (see `start_merge_stream`).
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    explode,
    expr,
    floor,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    try_divide,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from tasteloom.functions.scalars import to_utc_date
from tasteloom.operators.factor_model import FactorModel
from tasteloom.operators.factorization import update_factors_incrementally
from tasteloom.operators.neighborhood import NeighborPredictor
from tasteloom.operators.ratings import (
    PAIR_KEYS,
    broadcast_pairs_if_small,
    filter_valid_ratings,
)
from tasteloom.primitives.blocks import holding
from tasteloom.primitives.joins import lookup_join
from tasteloom.session import checkpoint, scratch_table
from tasteloom.sources.model_store import load_model, model_to_rows, model_table
from tasteloom.sources.versioned import VersionedTable
from tasteloom.streaming.runner import start_merge_stream

_SECONDS_PER_HOUR = 3_600


def serve_predictions(
    requests: DataFrame,
    predictor: NeighborPredictor,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append each request with its predictions. Pass a `prepared` predictor so that batches only perform lookups."""

    @contextmanager
    def predict_batch(batch: DataFrame, _: str) -> Iterator[DataFrame]:
        # Cache the batch; otherwise each use rereads all its columns from the source.
        with holding(batch):
            yield predictor.narrowed_to(batch).predict_each(batch)

    return start_merge_stream(
        requests,
        VersionedTable(requests.sparkSession, output_dir),
        predict_batch,
        every=every,
    )


def match_feedback(
    requests: DataFrame,
    ratings: DataFrame,
    model: FactorModel,
    output_dir: str,
    window_hours: int = 168,
    max_delay: str | None = None,
    every: str | None = None,
    n_salts: int = 4,
) -> StreamingQuery:
    """Append `request_id`, `seq`, `rating` and `prediction` for each rating within `window_hours` after a request.

    Events may arrive out of order or arbitrarily late. The join key is the user-item pair plus a time bucket, which
    avoids comparing each row with the pair's full history. Ratings are deduplicated first to prevent join fan-out.

    Without `max_delay` no row can be evicted, so events are stored in the side table `seen` and each batch is joined
    with it. A `max_delay` watermark such as "30 days" drops later rows and keeps only recent ones in streaming state.
    In that mode, requests are salted with `n_salts` values and ratings are replicated to each, spreading a hot key over
    that many state stores. For a given `output_dir`, do not change `n_salts` or whether `max_delay` is set.
    """
    spark = requests.sparkSession
    if max_delay:
        requests = requests.withWatermark("requested_at", max_delay)
        ratings = ratings.withWatermark("rated_at", max_delay)
    valid_requests = requests.dropna(subset=[*PAIR_KEYS, "requested_at"]).select(
        "request_id", *PAIR_KEYS, "requested_at"
    )
    valid_ratings = (
        filter_valid_ratings(ratings)
        .filter(isnotnull("rated_at"))
        .select("seq", *PAIR_KEYS, "rating", "rated_at")
    )
    table = VersionedTable(spark, output_dir)
    history_table = VersionedTable(spark, f"{output_dir}/seen")
    dedup_keys = ["seq", "rated_at"]
    within_window = f"rated_at >= requested_at AND rated_at <= requested_at + INTERVAL {window_hours} HOURS"

    def to_time_bucket(timestamp_column: str) -> Column:
        return floor(
            unix_seconds(timestamp_column) / (window_hours * _SECONDS_PER_HOUR)
        )

    def add_time_buckets(
        requests_df: DataFrame, ratings_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        buckets = array(
            to_time_bucket("requested_at"), to_time_bucket("requested_at") + 1
        )
        return requests_df.withColumn(
            "period", explode(buckets)
        ), ratings_df.withColumn("period", to_time_bucket("rated_at"))

    def score_matches(matches: DataFrame, _: str) -> DataFrame:
        feedback = checkpoint(matches.select("request_id", "seq", *PAIR_KEYS, "rating"))
        return (
            model.narrowed_to(feedback)
            .score(feedback)
            .select("request_id", "seq", "rating", "prediction")
        )

    if max_delay:
        left, right = add_time_buckets(
            valid_requests, valid_ratings.dropDuplicates(dedup_keys)
        )
        salted_requests = left.withColumn(
            "lane", pmod(F.hash("request_id"), lit(n_salts))
        )
        replicated_ratings = right.withColumn(
            "lane", explode(sequence(lit(0), lit(n_salts - 1)))
        )
        matches = salted_requests.join(
            replicated_ratings, [*PAIR_KEYS, "period", "lane"]
        ).filter(within_window)
        return start_merge_stream(matches, table, score_matches, every=every)

    def split_events(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        is_request = isnull("rated_at")
        return df.filter(is_request).select(valid_requests.columns), df.filter(
            ~is_request
        ).select(valid_ratings.columns)

    def join_within_window(requests_df: DataFrame, ratings_df: DataFrame) -> DataFrame:
        return lookup_join(
            *add_time_buckets(requests_df, ratings_df), [*PAIR_KEYS, "period"], "inner"
        ).filter(within_window)

    def match_batch(batch: DataFrame, label: str) -> DataFrame:
        batch = scratch_table(batch)
        if not history_table.newest():
            history_table.merge(batch.limit(0))
        # A batch replayed after a restart must not join with the rows it already wrote.
        history = history_table.read(
            version - 1 if (version := history_table.version_of(label)) else None
        )
        if (pairs := broadcast_pairs_if_small(batch)) is not None:
            history = history.join(pairs, PAIR_KEYS, "left_semi")
        (old_requests, old_ratings), (new_requests, batch_ratings) = split_events(
            history
        ), split_events(batch)
        new_ratings = scratch_table(
            batch_ratings.dropDuplicates(dedup_keys).join(
                old_ratings, dedup_keys, "left_anti"
            )
        )
        history_table.merge(
            new_requests.unionByName(new_ratings, allowMissingColumns=True), label
        )
        new_request_matches = join_within_window(
            new_requests, old_ratings.unionByName(new_ratings)
        )
        return score_matches(
            new_request_matches.unionByName(
                join_within_window(old_requests, new_ratings)
            ),
            label,
        )

    return start_merge_stream(
        valid_requests.unionByName(valid_ratings, allowMissingColumns=True),
        table,
        match_batch,
        every=every,
    )


def monitor_model_error(
    ratings: DataFrame, model: FactorModel, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain `n_scored`, `n_unscored` (cold starts) and `mse` per UTC `rating_day`, without deduplicating."""
    table = VersionedTable(ratings.sparkSession, output_dir, keys=["rating_day"])
    sum_columns = ["n_scored", "n_unscored", "squared_error"]

    def compute_running_totals(batch: DataFrame, _: str) -> DataFrame:
        valid_ratings = filter_valid_ratings(batch).filter(isnotnull("rated_at"))
        scored = model.narrowed_to(valid_ratings).score(valid_ratings)
        metrics = scored.select(
            to_utc_date("rated_at").alias("rating_day"),
            isnotnull("prediction").cast("bigint").alias("n_scored"),
            isnull("prediction").cast("bigint").alias("n_unscored"),
            expr("pow(rating - prediction, 2) AS squared_error"),
        )
        if table.newest():
            metrics = metrics.unionByName(table.read().drop("mse"))
        totals = metrics.groupBy("rating_day").agg(
            *(F.sum(name).alias(name) for name in sum_columns)
        )
        return totals.withColumn("mse", try_divide("squared_error", "n_scored"))

    return start_merge_stream(ratings, table, compute_running_totals, every=every)


def learn_online(
    ratings: DataFrame, model_dir: str, inertia: float = 10.0, every: str | None = None
) -> StreamingQuery:
    """Update the model saved in `model_dir` from the rating stream (see `update_factors_incrementally`).

    Each batch writes only the updated factors and commits a version that `load_model` can load for serving.
    """
    spark = ratings.sparkSession

    def compute_factor_updates(batch: DataFrame, _: str) -> DataFrame:
        return model_to_rows(
            update_factors_incrementally(batch, load_model(spark, model_dir), inertia)
        )

    return start_merge_stream(
        ratings, model_table(spark, model_dir), compute_factor_updates, every=every
    )
