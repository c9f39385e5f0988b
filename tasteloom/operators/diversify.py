"""Diversity re-ranking with maximal marginal relevance (MMR)."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, greatest, lit, struct

from tasteloom.functions.arrow import to_matrix
from tasteloom.functions.scalars import RANKING_SCALE, ranking_order
from tasteloom.functions.vectors import similarity
from tasteloom.operators.factor_model import FactorModel
from tasteloom.operators.ratings import PAIR_KEYS
from tasteloom.primitives.joins import broadcast_if_small, lookup_join
from tasteloom.primitives.ordering import top_per_group
from tasteloom.primitives.vectors import Vectors
from tasteloom.session import checkpoint


def diversify_requests(
    requests: DataFrame,
    item_vectors: Vectors,
    model: FactorModel,
    k: int = 5,
    penalty: float = 2.0,
    max_in_memory_items: int = 2_048,
) -> DataFrame:
    """Greedily select up to `k` of each user's requested items, returning `user_id`, `place`, `item_id` and `gain`.

    An item's gain is its score minus `penalty` times its maximum similarity to the items already selected. Users with
    up to `max_in_memory_items` candidates are processed in a single pass. Larger candidate sets stay distributed, at
    the cost of one pass per selected item.
    """
    scored = checkpoint(
        model.score(requests.select(PAIR_KEYS).distinct(), "score", drop_unknown=True)
    )
    heavy_users = checkpoint(
        scored.groupBy("user_id").count().filter(col("count") > max_in_memory_items)
    )
    n_heavy_users = heavy_users.count()
    heavy_users = broadcast_if_small(heavy_users, n_heavy_users, row_bytes=16)

    def get_candidates(how: str) -> DataFrame:
        return item_vectors.attach(
            lookup_join(scored, heavy_users, "user_id", how), how="inner"
        )

    selected = _select_in_memory(
        get_candidates("left_anti"), item_vectors.dims, k, penalty
    )
    if n_heavy_users:
        for selection in _select_iteratively(
            get_candidates("left_semi"), item_vectors.dims, k, penalty
        ):
            selected = selected.unionByName(selection)
    return selected


def _select_in_memory(
    candidates: DataFrame, dims: int, k: int, penalty: float
) -> DataFrame:
    def rerank_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pool = batch["pool"].flatten()
            users = batch["user_id"].to_numpy()[
                batch["pool"].value_parent_indices().to_numpy()
            ]
            items, scores = (
                pool.field("item_id").to_numpy(),
                pool.field("score").to_numpy(),
            )
            vectors, max_similarity = to_matrix(pool.field("vector"), dims), np.zeros(
                len(pool)
            )
            for rank in range(1, k + 1):
                gains = scores - penalty * max_similarity
                order = np.lexsort((items, -np.rint(gains * RANKING_SCALE), users))
                unique_users, first_idx = np.unique(users[order], return_index=True)
                best_idx = order[first_idx]
                ranks = np.full(len(best_idx), rank, dtype=np.int32)
                yield pa.record_batch(
                    {
                        "user_id": unique_users,
                        "place": ranks,
                        "item_id": items[best_idx],
                        "gain": gains[best_idx],
                    }
                )
                selected_vectors = vectors[
                    best_idx[np.searchsorted(unique_users, users)]
                ]
                max_similarity = np.maximum(
                    max_similarity, ((vectors * selected_vectors).sum(axis=1) + 1) / 2
                )
                users, items, scores, vectors, max_similarity = (
                    np.delete(column, best_idx, axis=0)
                    for column in (users, items, scores, vectors, max_similarity)
                )

    candidates_by_user = candidates.groupBy("user_id").agg(
        collect_list(struct("item_id", "score", "vector")).alias("pool")
    )
    return candidates_by_user.mapInArrow(
        rerank_batches, "user_id bigint, place int, item_id bigint, gain double"
    )


def _select_iteratively(
    candidates: DataFrame, dims: int, k: int, penalty: float
) -> Iterator[DataFrame]:
    remaining = candidates.withColumn("closest", lit(0.0))
    for rank in range(1, k + 1):
        remaining = checkpoint(
            remaining.withColumn("gain", col("score") - penalty * col("closest"))
        )
        top_items = checkpoint(
            top_per_group(remaining, ["user_id"], ranking_order("gain", "item_id"), 1)
        )
        yield top_items.select("user_id", lit(rank).alias("place"), "item_id", "gain")
        selected = top_items.selectExpr(
            "user_id", "item_id AS picked_id", "vector AS picked_vector"
        )
        remaining = (
            lookup_join(remaining, selected, "user_id", "inner")
            .filter("item_id != picked_id")
            .withColumn(
                "closest",
                greatest("closest", similarity("vector", "picked_vector", dims)),
            )
            .drop("picked_id", "picked_vector")
        )
