"""Predictor evaluation: training error, leave-one-out validation and temporal holdout metrics."""

from itertools import accumulate
from math import ceil, log2

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    element_at,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    var_pop,
    when,
    zeroifnull,
)

from tasteloom.operators.factor_model import FactorModel
from tasteloom.operators.neighborhood import NeighborAggregates, with_item_mean
from tasteloom.operators.ratings import (
    PAIR_KEYS,
    checkpoint_inputs,
    deduplicate_ratings,
    compute_item_means,
    aggregate_latest_ratings,
    filter_unrated_pairs,
    get_holdout_ratings,
    filter_valid_ratings,
)
from tasteloom.operators.recommend import recommend_by_factors, with_all_estimates
from tasteloom.primitives.bitmaps import split_by_bloom_filter
from tasteloom.primitives.joins import lookup_join
from tasteloom.primitives.ordering import with_running_totals
from tasteloom.primitives.search import SearchSettings
from tasteloom.primitives.vectors import Vectors
from tasteloom.session import checkpoint, task_count

_COPIES_PER_RUN = 65_536
_RATINGS_PER_TASK = 500_000


def join_predictions(
    ratings: DataFrame, predictions: DataFrame, rows_per_task: int = _RATINGS_PER_TASK
) -> DataFrame:
    """Join each valid rating to every `prediction` for its pair, so k ratings and k predictions give k * k rows.

    Duplicate predictions are counted and joined once, then expanded after a round-robin repartition, so the output
    of a skewed pair is spread across all tasks. The join uses one partition per `rows_per_task` ratings, so the
    data that each task aggregates and sorts stays bounded as the log grows.
    """
    valid_ratings = filter_valid_ratings(ratings)
    n_partitions = max(
        task_count(ratings.sparkSession), ceil(valid_ratings.count() / rows_per_task)
    )
    prediction_counts = (
        predictions.repartition(n_partitions, *PAIR_KEYS)
        .groupBy(*PAIR_KEYS, "prediction")
        .agg(count("*").alias("n_copies"))
    )
    return (
        valid_ratings.repartition(n_partitions, *PAIR_KEYS)
        .join(prediction_counts.hint("merge"), PAIR_KEYS)
        .withColumn(
            "n_left", explode(expr(f"sequence(n_copies, 1, -{_COPIES_PER_RUN})"))
        )
        .repartition(n_partitions)
        .withColumn(
            "copy", explode(expr(f"sequence(1, least(n_left, {_COPIES_PER_RUN}))"))
        )
        .select(*ratings.columns, "prediction")
    )


def compute_pair_errors(ratings: DataFrame, model: FactorModel) -> DataFrame:
    """Return `n_rows`, `mean_rating`, `prediction` and the summed `squared_error` for each rated pair."""
    pair_stats = (
        filter_valid_ratings(ratings)
        .groupBy(PAIR_KEYS)
        .agg(
            count("*").alias("n_rows"),
            avg("rating").alias("mean_rating"),
            var_pop("rating").alias("variance"),
        )
    )
    squared_error = expr("n_rows * (variance + pow(mean_rating - prediction, 2))")
    return (
        model.score(pair_stats)
        .withColumn("squared_error", squared_error)
        .drop("variance")
    )


def mean_squared_error(errors: DataFrame) -> DataFrame:
    """Aggregate the output of `compute_pair_errors` into one row.

    `row_mse` counts each scored rating once. `joined_mse` is the error over the `n_joined` rows of
    `join_predictions`, where a pair with k ratings has k times the weight; the join itself is never materialized.
    """
    scored_rows = "if(prediction IS NULL, 0, n_rows)"
    return errors.selectExpr(
        f"zeroifnull(sum({scored_rows})) AS n_scored",
        f"zeroifnull(sum(n_rows - {scored_rows})) AS n_unscored",
        f"try_divide(sum(squared_error), sum({scored_rows})) AS row_mse",
        f"zeroifnull(sum(n_rows * {scored_rows})) AS n_joined",
        f"try_divide(sum(n_rows * squared_error), sum(n_rows * {scored_rows})) AS joined_mse",
    )


def predict_holdout(
    history: DataFrame,
    test_ratings: DataFrame,
    user_vectors: Vectors,
    item_vectors: Vectors,
    model: FactorModel,
) -> DataFrame:
    """Return pairs first rated in `test_ratings`, with their `rating` and each method's estimate from `history` only."""
    latest_ratings, user_vectors, item_vectors = checkpoint_inputs(
        history, user_vectors, item_vectors
    )
    holdout = filter_unrated_pairs(deduplicate_ratings(test_ratings), latest_ratings)
    return with_all_estimates(
        holdout, latest_ratings, user_vectors, item_vectors, model
    )


def evaluate_holdout(
    history: DataFrame,
    test_ratings: DataFrame,
    user_vectors: Vectors,
    item_vectors: Vectors,
    model: FactorModel,
) -> DataFrame:
    """Return `n_pairs`, `mse` and `mae` per `method` for pairs first rated in `test_ratings`, predicted from `history`."""
    estimates = predict_holdout(
        history, test_ratings, user_vectors, item_vectors, model
    )
    errors = with_item_mean(estimates, compute_item_means(history)).selectExpr(
        "rating - coalesce(user_cf, mean_rating, 0) AS user_cf",
        "rating - coalesce(item_cf, mean_rating, 0) AS item_cf",
        "rating - coalesce(mean_rating, 0) AS item_mean",
        "rating - stored_model AS stored_model",
    )
    summaries = (
        struct(
            lit(method).alias("method"),
            count(method).alias("n_pairs"),
            avg(F.pow(method, 2)).alias("mse"),
            avg(F.abs(method)).alias("mae"),
        )
        for method in errors.columns
    )
    return errors.agg(array(*summaries).alias("summaries")).select(inline("summaries"))


def evaluate_leave_one_out(
    ratings: DataFrame, user_vectors: Vectors, item_vectors: Vectors
) -> DataFrame:
    """Return `n_pairs` and `mse` by `method` and `source`, predicting each rated pair with its own ratings held out.

    Nothing is refitted: each pair's contribution is subtracted from the aggregates that include it.
    """
    pairs = checkpoint(aggregate_latest_ratings(ratings).drop("seq"))

    def predict_leave_one_out(vectors: Vectors) -> DataFrame:
        aggregates = NeighborAggregates.of(pairs, vectors)
        candidates, without_vector = split_by_bloom_filter(
            pairs, aggregates.vectors.frame, [vectors.key]
        )
        estimates = aggregates.estimate(
            candidates, own_rating="rating"
        ).withColumnRenamed(aggregates.method, "estimate")
        return estimates.unionByName(
            without_vector, allowMissingColumns=True
        ).withColumn("method", lit(aggregates.method))

    # Only pairs without an estimate fall back to the item mean. Group equivalent ones so they share a single lookup.
    fallback_keys = (
        when(isnull("estimate"), col(name)).alias(name)
        for name in pairs.drop("user_id").columns
    )
    grouped_errors = (
        predict_leave_one_out(user_vectors)
        .unionByName(predict_leave_one_out(item_vectors))
        .groupBy("method", *fallback_keys)
        .agg(
            count("*").alias("n_pairs"),
            expr("sum(pow(rating - estimate, 2)) AS neighbor_error"),
        )
    )
    item_totals = compute_item_means(ratings).selectExpr(
        "item_id", "n_ratings AS item_rows", "rating_sum AS item_sum"
    )
    item_mean = expr("try_divide(item_sum - rating_sum, item_rows - n_rows)")
    source = when(isnotnull("neighbor_error"), "neighbors").when(
        item_mean.isNotNull(), "item_mean"
    )
    squared_error = coalesce(
        "neighbor_error",
        col("n_pairs") * F.pow(col("rating") - zeroifnull(item_mean), 2),
    )
    return (
        lookup_join(grouped_errors, item_totals, "item_id")
        .groupBy("method", source.otherwise("default").alias("source"))
        .agg(
            F.sum("n_pairs").alias("n_pairs"),
            (F.sum(squared_error) / F.sum("n_pairs")).alias("mse"),
        )
    )


def evaluate_ranking(
    history: DataFrame,
    test_ratings: DataFrame,
    model: FactorModel,
    k: int = 10,
    like_threshold: float = 4.0,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return mean precision, recall and NDCG at `k` over the `n_users` who liked a new item in `test_ratings`."""
    likes = checkpoint(
        get_holdout_ratings(test_ratings, history)
        .filter(col("rating") >= like_threshold)
        .select(PAIR_KEYS)
    )
    users = model.users.only(likes).checkpoint()
    hits = (
        recommend_by_factors(
            users.known(history), FactorModel(users, model.items), k, settings
        )
        .join(likes, PAIR_KEYS, "left_semi")
        .groupBy("user_id")
        .agg(
            count("*").alias("n_hits"),
            F.sum(1 / F.log2(col("place") + 1)).alias("gain"),
        )
    )
    like_counts = (
        likes.groupBy("user_id")
        .agg(count("*").alias("n_liked"))
        .join(users.frame, "user_id", "left_semi")
    )
    ideal_dcg_by_rank = lit(
        list(accumulate(1 / log2(rank + 1) for rank in range(1, k + 1)))
    )
    ideal_dcg = element_at(ideal_dcg_by_rank, least("n_liked", lit(k)).cast("int"))
    return (
        like_counts.join(hits, "user_id", "left")
        .fillna(0, ["n_hits", "gain"])
        .agg(
            count("*").alias("n_users"),
            avg(col("n_hits") / k).alias(f"precision_at_{k}"),
            avg(col("n_hits") / col("n_liked")).alias(f"recall_at_{k}"),
            avg(col("gain") / ideal_dcg).alias(f"ndcg_at_{k}"),
        )
    )


def backtest_item_mean(requests: DataFrame, ratings: DataFrame) -> DataFrame:
    """For each `request_id`, return the count (`n_prior`) and mean (0 if none) of its item's strictly earlier ratings."""
    rating_events = (
        filter_valid_ratings(ratings)
        .filter(isnotnull("rated_at"))
        .groupBy("item_id", col("rated_at").alias("time"))
        .agg(count("*").alias("n_rated"), F.sum("rating").alias("rating_sum"))
    )
    has_item_and_time = isnotnull("item_id") & isnotnull("requested_at")
    request_events = requests.filter(has_item_and_time).selectExpr(
        "item_id",
        "requested_at AS time",
        "0L AS n_rated",
        "0d AS rating_sum",
        "request_id",
    )
    timeline = with_running_totals(
        request_events.unionByName(rating_events, allowMissingColumns=True),
        "item_id",
        ["time", asc_nulls_last("request_id")],
        {"n_prior": col("n_rated"), "prior_sum": col("rating_sum")},
    )
    predictions = timeline.filter("n_rated = 0").selectExpr(
        "request_id",
        "n_prior",
        "zeroifnull(try_divide(prior_sum, n_prior)) AS prediction",
    )
    return predictions.union(
        requests.filter(~has_item_and_time).selectExpr("request_id", "0L", "0d")
    )
