"""A latent factor model that scores a user-item pair as the dot product of the user and item factors."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tasteloom.functions.vectors import dot, is_finite_vector
from tasteloom.operators.ratings import broadcast_pairs_if_small, union_sides
from tasteloom.primitives.blocks import Blocks
from tasteloom.primitives.joins import colocated_join
from tasteloom.primitives.vectors import Vectors

DEFAULT_RANK = 10


def to_factor_vectors(
    factors: DataFrame, key: str, rank: int = DEFAULT_RANK
) -> Vectors:
    """Build user or item vectors from a `factors` column. Ids without `rank` finite values are dropped as unknown."""
    valid_factors = factors.filter(is_finite_vector("factors", rank))
    return Vectors(
        valid_factors.select(key, col("factors").cast("array<double>").alias("vector")),
        key,
        rank,
    )


@dataclass(frozen=True)
class FactorModel:
    """User and item factors as two tables. Supports the full range of 64-bit ids."""

    users: Vectors
    items: Vectors

    @classmethod
    def from_rows(cls, df: DataFrame, rank: int) -> FactorModel:
        """Build a model from a DataFrame in the format returned by `to_rows`."""
        users, items = (
            to_factor_vectors(df.filter(col("side") == side), "id", rank)
            for side in ("user", "item")
        )
        return cls(users.keyed_by("user_id"), items.keyed_by("item_id"))

    @property
    def rank(self) -> int:
        """The number of latent factors."""
        return self.users.dims

    def to_rows(self) -> DataFrame:
        """Return the user and item factors as one DataFrame with columns `side`, `id` and `factors`."""
        return union_sides(self.users.frame, self.items.frame).select(
            "side", "id", col("vector").alias("factors")
        )

    def narrowed_to(self, df: DataFrame) -> FactorModel:
        """Filter the model to the ids in `df` if it is small enough to broadcast, to avoid shuffling large tables."""
        pairs = broadcast_pairs_if_small(df)
        return (
            self
            if pairs is None
            else FactorModel(self.users.only(pairs), self.items.only(pairs))
        )

    def score(
        self,
        pairs: DataFrame,
        output_col: str = "prediction",
        drop_unknown: bool = False,
    ) -> DataFrame:
        """Add each row's unclipped score. Rows with an unknown id get null, or are dropped if `drop_unknown` is set.

        Rows are never shuffled after factors are joined: item factors are either broadcast or replicated to user blocks.
        """
        how = "inner" if drop_unknown else "left"
        items = replace(self.items, count=self.items.count or self.items.frame.count())
        if items.is_small or pairs.isStreaming:
            with_factors = items.attach(
                self.users.attach(pairs, "user_vector", how), "item_vector", how
            )
        else:
            blocks = Blocks.of(pairs, "user_id", items)
            with_factors = blocks.deal(blocks.rows)
            for side, column in ((items, "item_vector"), (self.users, "user_vector")):
                block_factors = blocks.send(side).withColumnRenamed("vector", column)
                with_factors = colocated_join(
                    with_factors,
                    block_factors,
                    [side.key],
                    how,
                    hashed=side is self.users,
                )
        return with_factors.select(
            *pairs.columns,
            dot("user_vector", "item_vector", self.rank).alias(output_col),
        )
