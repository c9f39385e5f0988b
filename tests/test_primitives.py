"""Tests for joins, ordering, tiling and connected components, mainly under skew (one key has a third of the rows)."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from tasteloom.primitives.components import connected_components
from tasteloom.primitives.joins import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    rebalance_by_key,
    lookup_join,
)
from tasteloom.primitives.ordering import with_position, with_running_totals
from tasteloom.primitives.tiles import TileShape, map_tiles, tile_groups
from tasteloom.primitives.vectors import sum_vectors
from tasteloom.session import session_settings
from tests.support import assert_same_rows, frame

N_ROWS = 60_000

# Thresholds scaled down to the test data, so that Spark plans as it would for large tables.
LARGE_TABLE_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def skewed(spark):
    return spark.range(N_ROWS, numPartitions=12).selectExpr(
        "if(id % 3 = 0, 500, id % 997) AS key", "xxhash64(id) AS noise"
    )


def test_lookup_join_splits_hot_key_against_unmaterialized_aggregates(spark, skewed):
    with session_settings(spark, LARGE_TABLE_CONF):
        with_counts_df = lookup_join(skewed, skewed.groupBy("key").count(), "key")
        joined_df = lookup_join(
            with_counts_df,
            skewed.groupBy("key").agg(F.max("noise").alias("top")),
            "key",
        )
        rows = joined_df.withColumn("task", spark_partition_id()).collect()
    key_counts = Counter(row.key for row in rows)
    assert len(rows) == N_ROWS and all(
        row["count"] == key_counts[row.key] for row in rows
    )
    assert max(Counter(row.task for row in rows).values()) < N_ROWS / 8


def test_rebalance_splits_hot_key(spark, skewed):
    with session_settings(spark, LARGE_TABLE_CONF):
        aggregated_df = (
            rebalance_by_key(skewed, "key")
            .groupBy("key")
            .agg(F.max("noise"), F.count("*").alias("n"))
        )
        assert sum(row.n for row in aggregated_df.collect()) == N_ROWS
    assert "skewed" in aggregated_df._jdf.queryExecution().executedPlan().toString()


def test_lookup_join_matches_extreme_ids_but_not_null(spark):
    ids = [(None,), (0,), (-1,), (2**63 - 1,), (-(2**63),)]
    df = frame(spark, "key bigint", ids)
    actual = lookup_join(df, df.withColumn("found", lit(True)), "key")
    assert_same_rows(actual, [(key, None if key is None else True) for (key,) in ids])


def test_only_small_tables_are_broadcast(spark):
    df = spark.range(3)
    assert broadcast_if_small(df, MAX_BROADCAST_BYTES, row_bytes=8) is df
    assert broadcast_if_small(df, 3, row_bytes=8) is not df


@pytest.mark.parametrize(
    ("dims", "long_job"), [(3, False), (41, False), (41, True), (2_048, True)]
)
def test_sum_vectors_supports_any_dimension(spark, dims, long_job):
    matrix = np.random.default_rng(dims).normal(size=(3, dims))
    df = frame(
        spark,
        "key bigint, weight double, vector array<double>",
        zip([1, 1, 2], [2, 3, 0], matrix.tolist()),
    )
    actual = sum_vectors(
        df, "key", dims, {"plain": "1", "weighted": "weight"}, long_job, n=F.count("*")
    )
    expected_first_row = (
        1,
        2,
        (matrix[0] + matrix[1]).tolist(),
        (2 * matrix[0] + 3 * matrix[1]).tolist(),
    )
    assert_same_rows(
        actual, [expected_first_row, (2, 1, matrix[2].tolist(), [0.0] * dims)]
    )


def test_positions_are_dense_and_ordered(spark, skewed):
    with session_settings(spark, LARGE_TABLE_CONF):
        indexed_df, count = with_position(skewed, ["key", "noise"])
    assert count == N_ROWS
    assert [row.position for row in sorted(indexed_df.collect())] == list(range(N_ROWS))


def test_running_totals_accumulate_across_hot_key_partitions(spark, skewed):
    value_exprs = {"rank": lit(1), "total": col("noise") % 100}
    with session_settings(spark, LARGE_TABLE_CONF):
        totals = with_running_totals(
            skewed, "key", [desc("noise")], value_exprs
        ).collect()
    window = Window.partitionBy("key").orderBy(desc("noise"))
    assert_same_rows(
        totals,
        skewed.withColumns(
            {name: F.sum(expr).over(window) for name, expr in value_exprs.items()}
        ),
    )


def test_tiles_are_bounded_and_cover_every_pair_of_a_group_once(spark):
    def make_vectors(group_sizes):
        rows = [
            (group, id_, [float(id_), float(group)])
            for group, size in group_sizes.items()
            for id_ in range(size)
        ]
        return frame(spark, "group bigint, id bigint, vector array<double>", rows)

    def summarize_tile(tile):
        is_intact = all(
            (block.vectors == np.c_[block.ids, [tile.group] * len(block.ids)]).all()
            for block in (tile.left, tile.right)
        )
        yield [tile.group], [max(tile.shape)], [tile.shape[0] * tile.shape[1]], [
            is_intact
        ]

    tiled = tile_groups(
        make_vectors({1: 900, 2: 3, 3: 5}),
        make_vectors({1: 700, 2: 1, 4: 5}),
        TileShape(100, 100),
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    ):
        tile_stats = map_tiles(
            tiled,
            summarize_tile,
            "group bigint, side bigint, pairs bigint, intact boolean",
        ).toPandas()
    assert tile_stats.groupby("group").pairs.sum().to_dict() == {1: 900 * 700, 2: 3}
    assert tile_stats.intact.all() and tile_stats.side.max() < 150


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = (np.random.default_rng(1).permutation(300) - 20).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((5_000, leaf) for leaf in range(1_000, 1_200)),
        (9_000, 9_000),
    ]
    expected = [(node, -20) for node in range(-19, 280)] + [
        (node, 1_000) for node in [*range(1_001, 1_200), 5_000]
    ]
    assert_same_rows(
        connected_components(frame(spark, "node bigint, parent bigint", edges)),
        expected,
    )
