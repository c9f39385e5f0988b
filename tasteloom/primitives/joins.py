"""Join and grouping helpers for DataFrames with skewed keys."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, broadcast, isnotnull

MAX_BROADCAST_BYTES = 64 << 20

# Column holding the partition id in DataFrames partitioned with `repartitionById`.
BLOCK = "_block"


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df`, whose integer keys may be heavily skewed, with a `lookup` table that has one or a few rows per key.

    Adaptive query execution (AQE) splits a hot key across tasks only if the join shuffles both sides itself and no
    downstream operator relies on its output partitioning. An input straight from `groupBy(key)`, or a second join on
    the same key, silently disables this. Joining on temporary derived keys always leaves AQE free to split the
    join, or to broadcast the lookup table if it turns out to be small.
    """
    keys = [on] if isinstance(on, str) else list(on)
    join_keys = {f"_by_{key}": _opaque_key(key) for key in keys}
    return (
        df.withColumns(join_keys)
        .join(lookup.withColumns(join_keys).drop(*keys), list(join_keys), how)
        .drop(*join_keys)
    )


def fits_broadcast(df: DataFrame, n_rows: int, row_bytes: int) -> bool:
    """Return whether broadcast joins are enabled and the estimated size is within `MAX_BROADCAST_BYTES`."""
    broadcast_enabled = (
        df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
    )
    return broadcast_enabled and n_rows * row_bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, n_rows: int, row_bytes: int) -> DataFrame:
    """Add a broadcast hint if `df` can be broadcast; otherwise return it unchanged for a shuffle join."""
    return broadcast(df) if fits_broadcast(df, n_rows, row_bytes) else df


def rebalance_by_key(df: DataFrame, key: str) -> DataFrame:
    """Repartition by `key`, splitting hot keys across as many tasks as needed.

    Most keys have a few rows scattered across partitions, so map-side aggregation does not reduce them. After
    rebalancing, it produces about one row per key, which pays off for wide or repeated aggregations.
    """
    return df.withColumn("_by", _opaque_key(key)).hint("rebalance", "_by").drop("_by")


def build_routing_table(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct (key, block) pairs in `df`, excluding null keys."""
    return df.select(key, BLOCK).filter(isnotnull(key)).distinct().repartition(key)


def colocated_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hashed: bool = False,
) -> DataFrame:
    """Join two DataFrames that are co-partitioned by block, without a shuffle.

    If `hashed` is true, use a hash join: each block of `right` must fit in memory, but wide `left` rows need no sort.
    """
    return left.join(
        right.hint("shuffle_hash" if hashed else "merge"), [*on, BLOCK], how
    )


def cross_join_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with disjoint columns into one row."""
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), summaries
    )
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def _opaque_key(key: str) -> Column:
    """Transform an integer key one-to-one so that, unlike an alias, the optimizer cannot trace it to the original."""
    return bitwise_not(key)
