"""Rating prediction with user-based and item-based collaborative filtering.

A prediction is the mean of the neighbors' ratings `r`, weighted by the similarity `(x . v + 1) / 2` between
the unit vectors of the request, `x`, and of each neighbor, `v`. The weight is linear in `v`, so the neighbors
can be pre-aggregated independently of the requests:

    sum of weights          = (x . sum(v)     + count)  / 2
    sum of weighted ratings = (x . sum(r * v) + sum(r)) / 2

Each request then costs two dot products regardless of the number of neighbors, and no similarity matrix
is needed.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, isnotnull, lit, when

from tasteloom.functions.scalars import clamp
from tasteloom.functions.vectors import NEGLIGIBLE_WEIGHT, divide_vector, dot
from tasteloom.operators.ratings import (
    OTHER_KEY,
    PAIR_KEYS,
    checkpoint_inputs,
    deduplicate_ratings,
    broadcast_pairs_if_small,
    compute_item_means,
    lookup_observed,
)
from tasteloom.primitives.bitmaps import split_by_bloom_filter
from tasteloom.primitives.blocks import (
    Aggregate,
    Blocks,
    BlockAggregates,
    persist_to_disk,
)
from tasteloom.primitives.joins import lookup_join
from tasteloom.primitives.vectors import Vectors, sum_vectors
from tasteloom.session import checkpoint, run_concurrently

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class NeighborAggregates:
    """Pre-aggregated neighbor sums for one collaborative filtering method.

    With user vectors, `sums` has one row per item, aggregated over the users who rated it. With item vectors
    it has one row per user, aggregated over the items they rated. Neighbors without a vector are excluded.
    """

    vectors: Vectors
    blocks: Blocks
    summaries: BlockAggregates
    knows_requests: bool

    @classmethod
    def of(
        cls,
        latest_ratings: DataFrame,
        vectors: Vectors,
        requests: DataFrame | None = None,
    ) -> NeighborAggregates:
        """Build the aggregates from a table with one rating per user-item pair.

        If `requests` is given, the ratings are pre-filtered to approximately those it needs, and only the
        requested pairs can be estimated.
        """
        key = OTHER_KEY[vectors.key]
        vectors = vectors.checkpoint()
        if not vectors.count:
            logger.warning(
                "No %s has a usable vector of %d numbers.", vectors.key, vectors.dims
            )
        if requests is not None:
            latest_ratings, _ = split_by_bloom_filter(latest_ratings, requests, [key])
        latest_ratings = vectors.known(latest_ratings.select(*PAIR_KEYS, "rating"))
        blocks = Blocks.of(latest_ratings, key, vectors, requests)
        return cls(
            vectors,
            blocks,
            blocks.summarize(vectors, _neighbor_sum_aggregator(vectors)),
            requests is not None,
        )

    @property
    def sums(self) -> DataFrame:
        """The neighbor sums, one row per id."""
        return self.summaries.frame

    @property
    def key(self) -> str:
        """The id column of `sums`."""
        return OTHER_KEY[self.vectors.key]

    @property
    def method(self) -> str:
        """The prediction method name: `user_cf` or `item_cf`."""
        return self.vectors.key.replace("_id", "_cf")

    @contextmanager
    def dealt_once(self) -> Iterator[NeighborAggregates]:
        """Yield the same aggregates, reusing the block-partitioned ratings until the context exits."""
        with self.blocks.dealt_once() as blocks:
            yield replace(
                self,
                summaries=blocks.summarize(
                    self.vectors, _neighbor_sum_aggregator(self.vectors)
                ),
            )

    def persist(self) -> NeighborAggregates:
        """Return a copy whose sums are eagerly persisted, partitioned by block, for reuse."""
        with replace(
            self, blocks=self.blocks.with_crowded_stored()
        ).dealt_once() as partitioned:
            # Every query plan that uses a cached table embeds its lineage, so checkpoint to truncate it.
            persisted = replace(
                partitioned,
                summaries=BlockAggregates(
                    partitioned.summaries.ordinary,
                    checkpoint(partitioned.summaries.crowded),
                ),
            )
            persist_to_disk(*persisted._sums_in_blocks())
        return persisted

    def unpersist(self) -> None:
        """Release the persisted sums. Any further use partitions them into blocks again."""
        for table in self._sums_in_blocks():
            table.unpersist()

    def expecting(self, requests: DataFrame) -> NeighborAggregates:
        """Return a copy restricted to `requests`, whose ids determine which blocks receive each vector."""
        return replace(
            self,
            blocks=replace(self.blocks, pairs=requests.select(PAIR_KEYS)),
            knows_requests=True,
        )

    def attach(self, pairs: DataFrame, summed: bool = False) -> DataFrame:
        """Left join each pair's `vector` and `sums`. Set `summed` if the pairs are among the aggregated ratings."""
        with_vectors = self.blocks.attach(
            pairs, self.vectors, known=summed or self.knows_requests
        )
        return self.blocks.look_up(with_vectors, self.summaries)

    def estimate(
        self,
        pairs: DataFrame,
        own_rating: str | None = None,
        unless: Column | None = None,
    ) -> DataFrame:
        """Add the neighbors' weighted mean rating in a column named after `method`.

        The estimate is null if the pair has no vector, no neighbors or a negligible total weight. If the pairs
        are among the aggregated ratings, `own_rating` names the column to subtract for a leave-one-out estimate.
        Rows matching `unless` get null and skip the dot products.
        """
        count = col("n_neighbors")
        rating_sum = col("neighbor_rating_sum")
        dims = self.vectors.dims
        weight_sum = (dot("vector", "vector_sum", dims) + count) / 2
        weighted_total = (dot("vector", "rated_vector_sum", dims) + rating_sum) / 2
        if own_rating:
            count = count - 1
            weight_sum = weight_sum - 1
            weighted_total = weighted_total - col(own_rating)
        if unless is not None:
            weight_sum = when(~unless, weight_sum)
            weighted_total = when(~unless, weighted_total)
        joined = self.attach(pairs, summed=bool(own_rating))
        with_totals = joined.withColumns(
            {"_weight": weight_sum, "_total": weighted_total}
        )
        # Tiny weights amplify rounding error, so clamp the mean to the range of the neighbors' ratings.
        mean = clamp(col("_total") / col("_weight"), "lowest_rating", "highest_rating")
        has_weight = (count > 0) & (col("_weight") > count * NEGLIGIBLE_WEIGHT)
        return with_totals.select(
            *pairs.columns, when(has_weight, mean).alias(self.method)
        )

    def tastes(self, min_neighbors: int = 1, centered: bool = False) -> Vectors:
        """Return the sums as preference vectors for vector search. If `centered`, ratings are mean-centered."""
        # Use an exact zero when all ratings are equal, so that rounding error does not break ties.
        centered_element = "if(lowest_rating < highest_rating, rated - plain * neighbor_rating_sum / n_neighbors, 0)"
        centered_sum = f"zip_with(rated_vector_sum, vector_sum, (rated, plain) -> {centered_element})"
        offset = "0" if centered else "neighbor_rating_sum"
        preference = divide_vector(
            f"concat({centered_sum}, array({offset}), vector_sum, array(n_neighbors))",
            "n_neighbors",
        )
        eligible = self.sums.filter(col("n_neighbors") >= min_neighbors)
        return Vectors(
            eligible.select(self.key, preference.alias("vector")),
            self.key,
            2 * self.vectors.dims + 2,
        )

    def _sums_in_blocks(self) -> tuple[DataFrame, DataFrame]:
        """Return the block-partitioned lookup tables used by `attach`."""
        return self.summaries.ordinary, self.blocks.in_every_block(
            self.summaries.crowded
        )


@dataclass(frozen=True)
class NeighborPredictor:
    """Predicts the observed rating if there is one, falling back to the neighbor estimate, the item mean, then 0."""

    current: DataFrame
    means: DataFrame
    neighborhoods: tuple[NeighborAggregates, ...]

    @classmethod
    def of(
        cls, requests: DataFrame, ratings: DataFrame, *vectors: Vectors
    ) -> NeighborPredictor:
        """Build a predictor for `requests` that is user-based, item-based or both, depending on `vectors`."""
        latest_ratings, *vectors = checkpoint_inputs(ratings, *vectors)
        return cls(
            latest_ratings,
            compute_item_means(ratings),
            tuple(
                NeighborAggregates.of(latest_ratings, side, requests)
                for side in vectors
            ),
        )

    @classmethod
    def prepared(cls, ratings: DataFrame, *vectors: Vectors) -> NeighborPredictor:
        """Build a predictor for arbitrary requests, eagerly persisted for reuse across batches until `unpersist`."""
        latest_ratings, *vectors = checkpoint_inputs(ratings, *vectors)
        means, *neighborhoods = run_concurrently(
            ratings.sparkSession,
            partial(checkpoint, compute_item_means(ratings)),
            *(NeighborAggregates.of(latest_ratings, side).persist for side in vectors),
        )
        return cls(latest_ratings, means, tuple(neighborhoods))

    def unpersist(self) -> None:
        """Release the data that a `prepared` predictor persists on the executors."""
        for side in self.neighborhoods:
            side.unpersist()

    def narrowed_to(self, requests: DataFrame) -> NeighborPredictor:
        """Return a predictor restricted to one batch. For a small batch, large tables are filtered without a shuffle.

        `requests` is read several times, so it should be cheap to evaluate.
        """
        neighborhoods = tuple(side.expecting(requests) for side in self.neighborhoods)
        if (pairs := broadcast_pairs_if_small(requests)) is None:
            return replace(self, neighborhoods=neighborhoods)
        neighborhoods = tuple(
            replace(side, vectors=side.vectors.only(pairs)) for side in neighborhoods
        )
        latest_ratings = self.current.join(pairs, PAIR_KEYS, "left_semi")
        means = self.means.join(pairs, "item_id", "left_semi")
        return NeighborPredictor(latest_ratings, means, neighborhoods)

    def predict(self, requests: DataFrame) -> DataFrame:
        """Add `prediction` and its `source`. The predictor must have exactly one method."""
        (aggregates,) = self.neighborhoods
        return self.evidence(requests).select(
            *requests.columns, *coalesce_prediction(col(aggregates.method))
        )

    def predict_each(self, requests: DataFrame) -> DataFrame:
        """Add one prediction column per method: `user_cf`, `item_cf` or both."""
        methods = [aggregates.method for aggregates in self.neighborhoods]
        prediction_cols = (
            coalesce_prediction(col(method))[0].alias(method) for method in methods
        )
        return self.evidence(requests).select(*requests.columns, *prediction_cols)

    def evidence(self, requests: DataFrame) -> DataFrame:
        """Add the prediction sources: `mean_rating`, `observed_rating` and, if unrated, each method's estimate."""
        df = with_item_mean(lookup_observed(requests, self.current), self.means)
        for aggregates in self.neighborhoods:
            df = aggregates.estimate(df, unless=isnotnull("observed_rating"))
        return df


def with_item_mean(requests: DataFrame, means: DataFrame) -> DataFrame:
    """Add the item's `mean_rating`, or null if it has no ratings."""
    return lookup_join(requests, means.select("item_id", "mean_rating"), "item_id")


def coalesce_prediction(estimate: Column) -> tuple[Column, Column]:
    """Return `prediction` and `source` from the first non-null of `observed_rating`, `estimate` and `mean_rating`."""
    return _coalesce_with_source(
        observed=col("observed_rating"),
        neighbors=estimate,
        item_mean=col("mean_rating"),
    )


def predict_from_neighbors(
    requests: DataFrame, ratings: DataFrame, vectors: Vectors
) -> DataFrame:
    """Add `prediction` and `source`, using user-based CF for user vectors and item-based CF for item vectors."""
    return NeighborPredictor.of(requests, ratings, vectors).predict(requests)


def predict_item_mean(requests: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add `prediction` and `source` using only the item-mean cold-start fallback."""
    prediction_cols = _coalesce_with_source(item_mean=col("mean_rating"))
    return with_item_mean(requests, compute_item_means(ratings)).select(
        *requests.columns, *prediction_cols
    )


def predict_from_centered_users(
    requests: DataFrame, ratings: DataFrame, user_vectors: Vectors
) -> DataFrame:
    """Predict with user-based CF, centering each rating on its user's mean to remove user bias.

    Users without ratings default to the global mean of the latest ratings.
    """
    latest_ratings, user_vectors = checkpoint_inputs(ratings, user_vectors)
    user_means = latest_ratings.groupBy("user_id").agg(avg("rating").alias("level"))
    centered = lookup_join(latest_ratings, user_means, "user_id").withColumn(
        "rating", col("rating") - col("level")
    )
    predictor = NeighborPredictor(
        latest_ratings,
        compute_item_means(ratings),
        (NeighborAggregates.of(centered, user_vectors, requests),),
    )
    baseline = coalesce("level", latest_ratings.agg(avg("rating")).scalar())
    prediction_cols = coalesce_prediction(baseline + col("user_cf"))
    return lookup_join(predictor.evidence(requests), user_means, "user_id").select(
        *requests.columns, *prediction_cols
    )


def _neighbor_sum_aggregator(vectors: Vectors) -> Aggregate:
    return partial(
        sum_vectors,
        dims=vectors.dims,
        weights={"vector_sum": "1", "rated_vector_sum": "rating"},
        long_job=not vectors.is_small,
        n_neighbors=F.count("*"),
        neighbor_rating_sum=F.sum("rating"),
        lowest_rating=F.min("rating"),
        highest_rating=F.max("rating"),
    )


def _coalesce_with_source(**sources: Column) -> tuple[Column, Column]:
    source = coalesce(
        *(when(value.isNotNull(), name) for name, value in sources.items()),
        lit("default"),
    )
    return coalesce(*sources.values(), lit(0.0)).alias("prediction"), source.alias(
        "source"
    )
