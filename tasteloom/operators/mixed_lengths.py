"""Neighborhood-based prediction from variable-length feature vectors.

Only vectors of the same length are compared. As in `neighborhood`, neighbors are pre-aggregated independently of
the requests. Here they are grouped by length and summed in fixed-width slices, so one query plan handles any length.
"""

from functools import partial
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    isnull,
    lit,
    nullifzero,
    size,
    sort_array,
    struct,
    when,
)

from tasteloom.functions.scalars import clamp
from tasteloom.functions.vectors import NEGLIGIBLE_WEIGHT, dot, l2_normalize
from tasteloom.operators.features import get_latest_features
from tasteloom.operators.neighborhood import coalesce_prediction, with_item_mean
from tasteloom.operators.ratings import (
    OTHER_KEY,
    PAIR_KEYS,
    deduplicate_ratings,
    compute_item_means,
    lookup_observed,
)
from tasteloom.primitives.blocks import Blocks
from tasteloom.primitives.vectors import Vectors
from tasteloom.session import run_concurrently, scratch_table

_WIDTH = 12


def predict_with_any_lengths(
    requests: DataFrame,
    ratings: DataFrame,
    user_features: DataFrame,
    item_features: DataFrame,
) -> DataFrame:
    """Add `user_length` and `item_length` (null without a valid vector) and the predictions `user_cf` and `item_cf`."""
    tables = (
        deduplicate_ratings(ratings),
        _normalize_features(user_features, "user_id"),
        _normalize_features(item_features, "item_id"),
    )
    latest, users, items = run_concurrently(
        requests.sparkSession, *(partial(scratch_table, table) for table in tables)
    )
    rows = with_item_mean(
        lookup_observed(requests, latest), compute_item_means(ratings)
    )
    for side, unit_vectors in (("user", users), ("item", items)):
        mean_length, count = unit_vectors.agg(avg(size("vector")), F.count("*")).first()
        vectors = Vectors(unit_vectors, f"{side}_id", ceil(mean_length or 1), count)
        blocks = Blocks.of(
            vectors.known(latest), OTHER_KEY[vectors.key], vectors, requests
        )
        rows = _with_estimate(scratch_table(rows), blocks, vectors, side)
    predictions = (
        coalesce_prediction(col(method))[0].alias(method)
        for method in ("user_cf", "item_cf")
    )
    return rows.select(*requests.columns, "user_length", "item_length", *predictions)


def _normalize_features(features: DataFrame, key: str) -> DataFrame:
    """Return each id's latest features as an L2-normalized `vector`, dropping invalid ones."""
    is_valid = "forall(features, x -> abs(x) < double('inf')) AND exists(features, x -> x != 0)"
    return (
        get_latest_features(features, key)
        .filter(is_valid)
        .select(key, l2_normalize("features").alias("vector"))
    )


def _with_vector_length(rows: DataFrame) -> DataFrame:
    """Add `_length`, 0 for a null vector. A nullable column would add filters that prevent shuffle reuse in joins."""
    return rows.withColumn("_length", coalesce(array_size("vector"), lit(0)))


def _sum_by_vector_length(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Compute unweighted (`_plain`) and rating-weighted (`_rated`) vector sums and rating stats by key and length."""
    stats = {
        "_n": F.count("*"),
        "_total": F.sum("rating"),
        "_lowest": F.min("rating"),
        "_highest": F.max("rating"),
    }
    weights = {"_plain": "1", "_rated": "rating"}
    columns = [aggregate.alias(name) for name, aggregate in stats.items()]
    for name, weight in weights.items():
        elements = ", ".join(
            f"sum({weight} * get(vector, start + {offset}))" for offset in range(_WIDTH)
        )
        columns.append(expr(f"array({elements}) AS {name}"))
    return (
        _with_vector_length(rows)
        .withColumn("start", explode(expr(f"sequence(0, _length - 1, {_WIDTH})")))
        .groupBy(*keys, "_length", "start")
        .agg(*columns)
        .groupBy(*keys, "_length")
        .agg(
            sort_array(collect_list(struct("start", *stats, *weights))).alias("slices")
        )
        .selectExpr(
            *keys,
            "_length",
            *(f"slices[0].{name} AS {name}" for name in stats),
            *(
                f"slice(flatten(slices.{name}), 1, _length) AS {name}"
                for name in weights
            ),
        )
    )


def _with_estimate(
    requests: DataFrame, blocks: Blocks, vectors: Vectors, side: str
) -> DataFrame:
    """Add the vector length for `side` and, for unrated pairs, the weighted mean rating of same-length neighbors."""
    with_vectors = _with_vector_length(blocks.attach(requests, vectors))
    joined = blocks.look_up(
        with_vectors,
        blocks.summarize(vectors, _sum_by_vector_length),
        "_length",
        bounded=False,
    )
    weight = when(isnull("observed_rating"), (dot("vector", "_plain") + col("_n")) / 2)
    mean = clamp(
        (dot("vector", "_rated") + col("_total")) / 2 / col("_weight"),
        "_lowest",
        "_highest",
    )
    return joined.withColumn("_weight", weight).select(
        *requests.columns,
        nullifzero("_length").alias(f"{side}_length"),
        when(col("_weight") > col("_n") * NEGLIGIBLE_WEIGHT, mean).alias(f"{side}_cf"),
    )
