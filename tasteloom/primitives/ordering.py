"""Ranking, row numbering and running totals that avoid sorting an entire group in one task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from tasteloom.session import checkpoint


def top_per_group(
    rows: DataFrame, keys: Sequence[str | Column], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top `k` rows per group, with their rank in a `place` column.

    For `k` up to 1,000, Spark applies the limit within each task before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", rank).filter(F.col("place") <= k)


def with_position(
    rows: DataFrame, order_by: Sequence[str | Column]
) -> tuple[DataFrame, int]:
    """Add a consecutive, zero-based `position` column in sort order. Return the result and the row count."""
    sorted_rows = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned = checkpoint(
        sorted_rows.withColumns(
            {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    # One row per partition is collected and broadcast.
    stats = sorted(
        partitioned.groupBy("_slice").agg(F.min("_row"), count("*")).collect()
    )
    starts = list(accumulate((n_rows for _, _, n_rows in stats), initial=0))
    offsets = pa.table(
        {
            "_slice": pa.array(
                [partition_id for partition_id, _, _ in stats], pa.int32()
            ),
            "_shift": pa.array(
                [
                    start - min_row_id
                    for start, (_, min_row_id, _) in zip(starts, stats)
                ],
                pa.int64(),
            ),
        }
    )
    with_offsets = partitioned.join(
        broadcast(rows.sparkSession.createDataFrame(offsets)), "_slice"
    )
    return (
        with_offsets.select(
            *rows.columns, (F.col("_row") + F.col("_shift")).alias("position")
        ),
        starts[-1],
    )


def with_running_totals(
    rows: DataFrame,
    key: str,
    order_by: Sequence[str | Column],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add a cumulative sum of each of `measures` per non-null `key`, up to and including the current row.

    Rows are range-partitioned evenly, regardless of key boundaries. Only a partition's last key can continue into
    later partitions, so just one total per partition needs to be carried over and broadcast.
    """
    partitioned = checkpoint(
        rows.repartitionByRange(key, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    totals = partitioned.groupBy("_slice", key).agg(
        *(F.sum(col).alias(name) for name, col in measures.items())
    )
    boundaries = totals.groupBy("_slice").agg(
        F.min(key).alias("_first"),
        F.max(key).alias("_last"),
        *(max_by(name, key).alias(name) for name in measures),
    )
    first_keys = boundaries.select(
        "_slice", F.col("_first").alias(key), lit(False).alias("_closes")
    )
    last_key_totals = boundaries.select(
        "_slice", F.col("_last").alias(key), lit(True).alias("_closes"), *measures
    )
    key_window = Window.partitionBy(key).orderBy("_slice", "_closes")
    offsets = (
        first_keys.unionByName(last_key_totals, allowMissingColumns=True)
        .select(
            "_slice",
            key,
            "_closes",
            *(
                F.sum(name).over(key_window).alias(f"_carried_{name}")
                for name in measures
            ),
        )
        .filter(~F.col("_closes"))
    )
    local_window = (
        Window.partitionBy("_slice", key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = (
        (F.sum(col).over(local_window) + zeroifnull(f"_carried_{name}")).alias(name)
        for name, col in measures.items()
    )
    return partitioned.join(broadcast(offsets), ["_slice", key], "left").select(
        *rows.columns, *running_totals
    )
