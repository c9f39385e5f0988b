"""Block-partitioned vector aggregation that avoids shuffling a vector per row or a sum per key.

Rows of id pairs are partitioned into blocks while still narrow, before vectors are joined. Each block receives one
copy of every vector it needs, however many rows use it. Rows with the same key share a block, so their sums are
computed locally and requests are routed to that block. Only hot keys are spread across all blocks, and only their
partial sums are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tasteloom.primitives.joins import (
    BLOCK,
    build_routing_table,
    broadcast_if_small,
    colocated_join,
    lookup_join,
)
from tasteloom.primitives.vectors import Vectors
from tasteloom.session import checkpoint, run_concurrently, scratch_table

# Above this many rows per block, a key's partial sums are smaller than the vectors they aggregate.
_HOT_KEY_ROWS_PER_BLOCK = 8

# Aggregates rows that have a `vector` column by the given grouping columns, which are kept in the output.
Aggregate = Callable[[DataFrame, list[str]], DataFrame]


class BlockAggregates(NamedTuple):
    """Per-key aggregates for regular keys (`ordinary`, still partitioned by block) and hot keys (`crowded`)."""

    ordinary: DataFrame
    crowded: DataFrame

    @property
    def frame(self) -> DataFrame:
        """The union of the regular-key and hot-key aggregates."""
        return self.ordinary.drop(BLOCK).unionByName(self.crowded)


@dataclass(frozen=True)
class Blocks:
    """A partitioning of `rows` into `count` blocks by `key`, with the hot keys in `crowded` spread across blocks.

    `pairs` holds the id pairs from `rows` and from any requests provided up front.
    """

    rows: DataFrame
    pairs: DataFrame
    key: str
    vector_key: str
    count: int
    crowded: DataFrame
    is_held: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        vectors: Vectors,
        requests: DataFrame | None = None,
    ) -> Blocks:
        """Materialize `df`, size the blocks and detect hot keys. `vectors` provides the vector key and dimension."""
        id_cols = [key, vectors.key]
        if requests is None:
            df = pairs = scratch_table(df)
        else:
            request_pairs = requests.select(*id_cols, lit(True).alias("_asked"))
            pairs = scratch_table(
                df.unionByName(request_pairs, allowMissingColumns=True)
            )
            df = pairs.filter(isnull("_asked")).drop("_asked")
        key_counts = scratch_table(pairs.groupBy(key).count())
        n_keys, n_rows = key_counts.agg(
            F.count("*"), zeroifnull(F.sum("count"))
        ).first()
        # A key's sums take as much space as a few vectors, which matters when keys have only one or two rows.
        n_blocks = vectors.block_count(max(n_rows, 4 * n_keys))
        threshold = _HOT_KEY_ROWS_PER_BLOCK * n_blocks
        hot_keys = key_counts.filter(col("count") > threshold).select(
            key, lit(True).alias("_crowded")
        )
        return cls(
            df,
            pairs.select(id_cols),
            *id_cols,
            n_blocks,
            broadcast_if_small(hot_keys, n_rows // threshold, row_bytes=32),
        )

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition `df` by block. It must contain both id columns."""
        return self._moved(df).drop("_crowded")

    def send(self, vectors: Vectors, df: DataFrame | None = None) -> DataFrame:
        """Replicate each vector once to every block where `df` (by default, `pairs`) references it."""
        return vectors.in_blocks(
            self._routes(self.pairs if df is None else df, vectors.key), self.count
        )

    def attach(
        self, requests: DataFrame, vectors: Vectors, known: bool = True
    ) -> DataFrame:
        """Partition `requests` by block and left-join their `vector`. Pass `known=False` if they are not in `pairs`."""
        if not known:
            requests = scratch_table(requests)
        block_vectors = self.send(vectors, None if known else requests)
        return colocated_join(self.deal(requests), block_vectors, [vectors.key], "left")

    def summarize(self, vectors: Vectors, aggregate: Aggregate) -> BlockAggregates:
        """Join the rows with `vectors` and aggregate by key, dropping rows without a vector."""
        regular_rows, hot_rows = (
            colocated_join(df, vectors.in_blocks(routes, self.count), [vectors.key])
            for df, routes in self._parts()
        )
        return BlockAggregates(
            aggregate(regular_rows, [self.key, BLOCK]), aggregate(hot_rows, [self.key])
        )

    def in_every_block(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every block, since requests in any block may need a hot key's aggregates."""
        replicated = df.withColumn(
            BLOCK, explode(sequence(lit(0), lit(self.count - 1)))
        )
        return replicated.repartitionById(self.count, BLOCK)

    def look_up(
        self,
        df: DataFrame,
        aggregates: BlockAggregates,
        *extra_keys: str,
        bounded: bool = True,
    ) -> DataFrame:
        """Left-join per-key aggregates onto `df`, which must already be partitioned by block.

        Pass `bounded=False` for aggregates of unbounded size to avoid replicating them to all blocks or holding
        them in memory.
        """
        on = [self.key, *extra_keys]
        values = struct(*aggregates.crowded.drop(*on).columns)
        if bounded:
            replicated = self.in_every_block(aggregates.crowded)
        else:
            replicated = aggregates.crowded.join(
                df.select(*on, BLOCK).distinct(), on
            ).repartitionById(self.count, BLOCK)
        lookups = {"_whole": aggregates.ordinary, "_merged": replicated}
        joined = df
        for name, lookup in lookups.items():
            joined = colocated_join(
                joined,
                lookup.select(*on, BLOCK, values.alias(name)),
                on,
                "left",
                hashed=bounded,
            )
        return joined.withColumn("_found", coalesce(*lookups)).select(
            *df.columns, "_found.*"
        )

    def with_crowded_stored(self) -> Blocks:
        """Return a copy with the hot keys checkpointed, so that repeated partitioning does not recompute them."""
        hot_keys = checkpoint(self.crowded)
        return replace(
            self, crowded=broadcast_if_small(hot_keys, hot_keys.count(), row_bytes=32)
        )

    @contextmanager
    def dealt_once(self) -> Iterator[Blocks]:
        """Like `held`, but persist only the partitioned rows, for a single aggregation.

        Regular keys, hot keys and their routing tables then share one scan of the input.
        """
        with holding(self._moved(self.rows)):
            yield replace(self, is_held=True)

    @contextmanager
    def held(self) -> Iterator[Blocks]:
        """Persist the partitioned rows and routing tables within the context, so that only vectors are shuffled."""
        persisted = replace(self, is_held=True)
        with holding(self._moved(self.rows)), holding(
            *(routes for _, routes in persisted._parts())
        ):
            yield persisted

    def _parts(self) -> list[tuple[DataFrame, DataFrame]]:
        """Return the rows and routing table for regular keys, then for hot keys.

        Spark reuses the vector shuffle for identical routing tables unless they are cached, so the two subsets
        share a routing table by default and get their own when persisted.
        """
        partitioned = self._moved(self.rows)
        shared_routes = self._routes(self.pairs, self.vector_key)
        subsets = partitioned.filter(isnull("_crowded")), partitioned.filter(
            col("_crowded").eqNullSafe(True)
        )
        return [
            (
                df,
                (
                    build_routing_table(df, self.vector_key)
                    if self.is_held
                    else shared_routes
                ),
            )
            for df in subsets
        ]

    def _placed(self, df: DataFrame) -> DataFrame:
        hash_key = when(
            col("_crowded") | isnull(self.key), col(self.vector_key)
        ).otherwise(col(self.key))
        block_id = pmod(xxhash64(hash_key.cast("bigint")), lit(self.count)).cast("int")
        return lookup_join(df, self.crowded, self.key).withColumn(
            BLOCK, zeroifnull(block_id)
        )

    def _moved(self, df: DataFrame) -> DataFrame:
        return self._placed(df).repartitionById(self.count, BLOCK)

    def _routes(self, df: DataFrame, key: str) -> DataFrame:
        return build_routing_table(self._placed(df), key)


def persist_to_disk(*dfs: DataFrame) -> None:
    """Eagerly persist DataFrames to executor disk. Unlike a checkpoint, this preserves their partitioning."""
    run_concurrently(
        dfs[0].sparkSession, *(df.persist(StorageLevel.DISK_ONLY).count for df in dfs)
    )


@contextmanager
def holding(*dfs: DataFrame) -> Iterator[None]:
    """Persist DataFrames with `persist_to_disk` on entry and unpersist them on exit."""
    try:
        persist_to_disk(*dfs)
        yield
    finally:
        for df in dfs:
            df.unpersist()
