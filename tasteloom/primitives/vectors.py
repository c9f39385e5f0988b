"""Lookup joins and aggregations for tables of fixed-length vectors."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    lit,
    sort_array,
    struct,
)

from tasteloom.primitives.joins import (
    BLOCK,
    broadcast_if_small,
    fits_broadcast,
    rebalance_by_key,
    lookup_join,
)
from tasteloom.session import checkpoint

# Maximum size of a block's vectors, reached only if every row in the block references a distinct vector.
_BLOCK_BYTES = 512 << 20

_ROW_OVERHEAD_BYTES = 64
_FAST_CODEGEN_SUMS = 48
_MAX_CODEGEN_SUMS = 88


@dataclass(frozen=True)
class Vectors:
    """A vector table whose `frame` has a unique, non-null id in the `key` column and `dims` finite values in `vector`.

    `count` is set once the vectors are checkpointed.
    """

    frame: DataFrame
    key: str
    dims: int
    count: int | None = None

    @property
    def is_small(self) -> bool:
        """Whether the row count is known and the table is small enough to broadcast."""
        return self.count is not None and fits_broadcast(
            self.frame, self.count, 8 * self.dims + _ROW_OVERHEAD_BYTES
        )

    def checkpoint(self) -> Vectors:
        """Materialize and count the vectors once for reuse."""
        if self.count is not None:
            return self
        checkpointed_df = checkpoint(self.frame)
        return Vectors(checkpointed_df, self.key, self.dims, checkpointed_df.count())

    def keyed_by(self, key: str) -> Vectors:
        """Return the vectors with the id column renamed to `key`, such as `neighbor_id`."""
        return Vectors(
            self.frame.withColumnRenamed(self.key, key), key, self.dims, self.count
        )

    def only(self, rows: DataFrame) -> Vectors:
        """Return the vectors whose id occurs in `rows` (semi join)."""
        return Vectors(
            self.frame.join(rows.select(self.key).distinct(), self.key, "left_semi"),
            self.key,
            self.dims,
        )

    def without(self, rows: DataFrame) -> Vectors:
        """Return the vectors whose id does not occur in `rows` (anti join)."""
        return Vectors(
            self.frame.join(rows.select(self.key).distinct(), self.key, "left_anti"),
            self.key,
            self.dims,
        )

    def attach(
        self, rows: DataFrame, output_col: str = "vector", how: str = "left"
    ) -> DataFrame:
        """Join each row to its vector as `output_col`. With `how="inner"`, unmatched rows are dropped."""
        lookup_df = self.frame.select(self.key, col("vector").alias(output_col))
        return lookup_join(
            rows, broadcast(lookup_df) if self.is_small else lookup_df, self.key, how
        )

    def known(self, rows: DataFrame) -> DataFrame:
        """Filter `rows` to those whose id has a vector."""
        ids = self.frame.select(self.key)
        if self.count is not None:
            ids = broadcast_if_small(ids, self.count, row_bytes=32)
        return lookup_join(rows, ids, self.key, "left_semi")

    def attach_for_sums(self, rows: DataFrame, partition_key: str) -> DataFrame:
        """Inner join `rows` to their `vector` and rebalance by `partition_key`.

        Broadcast vectors are joined after the shuffle so that only narrow rows are shuffled.
        """
        if self.is_small:
            return self.attach(rebalance_by_key(rows, partition_key), how="inner")
        return rebalance_by_key(self.attach(rows, how="inner"), partition_key)

    def block_count(self, n_rows: int) -> int:
        """Return the number of blocks needed to hold `n_rows` vectors, rounded up to a multiple of the core count."""
        cores = self.frame.sparkSession.sparkContext.defaultParallelism
        return cores * max(
            1,
            ceil(
                n_rows * (8 * self.dims + _ROW_OVERHEAD_BYTES) / (_BLOCK_BYTES * cores)
            ),
        )

    def in_blocks(self, routing_table: DataFrame, n_blocks: int) -> DataFrame:
        """Replicate each vector to every block assigned to it by `build_routing_table`."""
        return routing_table.join(
            self.frame.select(self.key, "vector"), self.key
        ).repartitionById(n_blocks, BLOCK)


def sum_vectors(
    rows: DataFrame,
    key: str | Sequence[str],
    dims: int,
    weights: Mapping[str, str],
    long_job: bool = False,
    **aggregates: Column,
) -> DataFrame:
    """Group by `key` and compute `aggregates`, plus a weighted sum of `vector` for each named entry in `weights`.

    Each element is a separate partial aggregate. Long vectors are summed in slices and then concatenated,
    because the JVM takes seconds to compile a very wide aggregate, a cost that only a `long_job` amortizes.
    """
    keys = [key] if isinstance(key, str) else list(key)
    n_slices = ceil(
        dims * len(weights) / (_MAX_CODEGEN_SUMS if long_job else _FAST_CODEGEN_SUMS)
    )
    slice_width = ceil(dims / n_slices)
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    for name, weight in weights.items():
        element_sums = ", ".join(
            f"sum({weight} * get(vector, start + {i}))" for i in range(slice_width)
        )
        agg_exprs.append(expr(f"array({element_sums}) AS {name}"))
    if n_slices == 1:
        return rows.withColumn("start", lit(0)).groupBy(keys).agg(*agg_exprs)
    return (
        rows.withColumn(
            "start", explode(expr(f"sequence(0, {dims - 1}, {slice_width})"))
        )
        .groupBy(*keys, "start")
        .agg(*agg_exprs)
        .groupBy(keys)
        .agg(
            sort_array(collect_list(struct("start", *aggregates, *weights))).alias(
                "slices"
            )
        )
        .selectExpr(
            *keys,
            *(f"slices[0].{name} AS {name}" for name in aggregates),
            *(
                f"slice(flatten(slices.{name}), 1, {dims}) AS {name}"
                for name in weights
            ),
        )
    )
