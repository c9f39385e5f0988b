"""Byte-balanced sharding via histogram sort, using only DataFrame operations."""

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    octet_length,
    row_number,
    shiftleft,
    shiftrightunsigned,
    split,
    when,
    xxhash64,
    zeroifnull,
)

from tasteloom.llm.texts import unique_column_name
from tasteloom.session import task_count, workspace

# The shard key is a text hash followed by an id hash. Each round splits an interval into 2^9 buckets, so the first four
# rounds use only the text hash. Further rounds are needed only to split a large group of duplicate texts.
_TEXT_BITS, _ID_BITS, _PROBE_BITS = 36, 26, 9
_KEY_END = 1 << (_TEXT_BITS + _ID_BITS)

# Slices (the partitions within a shard) only parallelize the sort, so they can tolerate much more skew than shards.
_SLICE_TOLERANCE = 0.25


class SplitCandidate(NamedTuple):
    """A candidate range boundary, with exact byte and row counts for all smaller keys."""

    key: int
    n_bytes: int
    n_rows: int


def assign_shards(
    docs: DataFrame, n_shards: int, tolerance: float = 0.002
) -> DataFrame:
    """Add the columns `size` (text bytes plus 1), `shard` and `slot` (contiguous 0-based index within the shard).

    Rows are range-partitioned on a hash key, so their order is pseudo-random. Each boundary is refined with exact
    counts until it is within `tolerance` (a fraction of the shard size) of its target, or as close as document
    boundaries allow. Duplicate texts are adjacent, and span shards only when needed to meet the tolerance.

    The same refinement rounds split each shard into task-sized slices and compute their row offsets. The documents
    are therefore shuffled only once, no task sorts a whole shard, and the result is ordered by shard and slot.

    Every row gets a slot, including duplicates and rows with a null id; a null text has size 1. Existing columns are
    preserved unless they share a name with a new one. Empty input gives empty output, and small inputs may leave
    some shards empty.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    key_col = unique_column_name(docs, "key")
    slice_col = unique_column_name(docs, "slice")
    keyed_df = docs.withColumns(
        {
            "size": zeroifnull(octet_length("text")).cast("long") + 1,
            key_col: _shard_key(),
        }
    )
    slices_per_shard = -(-task_count(docs.sparkSession) // n_shards)
    tolerances = [
        tolerance * slices_per_shard,
        *[_SLICE_TOLERANCE] * (slices_per_shard - 1),
    ] * n_shards
    with workspace(docs.sparkSession) as materialize:
        boundaries = find_range_boundaries(
            materialize(keyed_df.select(col(key_col).alias("key"), "size")), tolerances
        )

    shard_starts = sorted(boundaries[::slices_per_shard])
    slice_starts = sorted(set(boundaries))
    shard_ids = [bisect_right(shard_starts, start) - 1 for start in slice_starts]
    slot_offsets = [
        start.n_rows - shard_starts[shard_id].n_rows
        for start, shard_id in zip(slice_starts, shard_ids)
    ]
    row_index = (
        row_number().over(
            Window.partitionBy(slice_col).orderBy(key_col, "doc_id", "size")
        )
        - 1
    )
    partitioned_df = _with_interval_index(
        keyed_df, key_col, [start.key for start in slice_starts], slice_col
    ).repartitionById(len(slice_starts), slice_col)
    return partitioned_df.withColumns(
        {
            "shard": _array_literal(shard_ids)[col(slice_col)].cast("int"),
            "slot": _array_literal(slot_offsets)[col(slice_col)] + row_index,
        }
    ).drop(key_col, slice_col)


def write_shards(docs: DataFrame, path: str, n_shards: int) -> None:
    """Write the documents to a new Parquet directory, partitioned by shard and sorted by slot."""
    assign_shards(docs, n_shards).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def find_range_boundaries(
    sizes_df: DataFrame, tolerances: Sequence[float]
) -> list[SplitCandidate]:
    """Split `key, size` rows into ranges of roughly equal total size and return the lower bound of each.

    `tolerances` has one entry per range: the allowed error of its lower bound, as a fraction of the range size. Each
    round refines only the intervals that contain an unresolved boundary, and collects one row per histogram bucket.
    """
    candidates = [SplitCandidate(0, 0, 0)]
    pending_intervals = {(candidates[0], _KEY_END)}
    while pending_intervals:
        candidates = sorted(
            {
                *candidates,
                *_compute_split_candidates(sizes_df, sorted(pending_intervals)),
            }
        )
        range_bytes = candidates[-1].n_bytes / len(tolerances)
        boundaries = [candidates[0]]
        pending_intervals = set()
        for range_index, tolerance in enumerate(tolerances[1:], 1):
            target_bytes = range_index * range_bytes
            high_index = bisect_right(
                candidates,
                target_bytes,
                hi=len(candidates) - 1,
                key=lambda candidate: candidate.n_bytes,
            )
            low = candidates[high_index - 1]
            high = candidates[high_index]
            nearest = (
                low
                if target_bytes - low.n_bytes <= high.n_bytes - target_bytes
                else high
            )
            boundaries.append(nearest)
            is_splittable = high.n_rows - low.n_rows > 1 and high.key - low.key > 1
            if (
                is_splittable
                and abs(nearest.n_bytes - target_bytes) > tolerance * range_bytes
            ):
                pending_intervals.add((low, high.key))
    return boundaries


def _compute_split_candidates(
    sizes_df: DataFrame, intervals: Sequence[tuple[SplitCandidate, int]]
) -> list[SplitCandidate]:
    """Build a histogram over equal-width intervals and return a candidate at both edges of each non-empty bucket."""
    interval_width = intervals[0][1] - intervals[0][0].key
    bucket_width = max(1, interval_width >> _PROBE_BITS)
    lower_bounds = [low.key for low, _ in intervals]
    in_range_df = _with_interval_index(
        sizes_df, "key", lower_bounds, "interval"
    ).filter(
        (col("key") - _array_literal(lower_bounds)[col("interval")]).between(
            0, interval_width - 1
        )
    )
    histogram_df = in_range_df.groupBy(
        "interval", col("key").bitwiseAND(-bucket_width)
    ).agg(F.sum("size"), count("*"))
    buckets_by_interval = [[] for _ in intervals]
    for interval_index, *bucket in sorted(histogram_df.collect()):
        buckets_by_interval[interval_index].append(bucket)

    def add_bucket(acc: SplitCandidate, bucket: list[int]) -> SplitCandidate:
        return SplitCandidate(
            bucket[0] + bucket_width, acc.n_bytes + bucket[1], acc.n_rows + bucket[2]
        )

    candidates = []
    for (low, end), buckets in zip(intervals, buckets_by_interval):
        bucket_ends = list(accumulate(buckets, add_bucket, initial=low))
        next_keys = [*(bucket[0] for bucket in buckets), end]
        candidates += bucket_ends + [
            previous._replace(key=next_key)
            for previous, next_key in zip(bucket_ends, next_keys)
        ]
    return candidates


def _shard_key() -> Column:
    text_hash = shiftrightunsigned(xxhash64("text"), 64 - _TEXT_BITS)
    return shiftleft(text_hash, _ID_BITS).bitwiseOR(
        shiftrightunsigned(xxhash64("doc_id"), 64 - _ID_BITS)
    )


def _with_interval_index(
    df: DataFrame, key_col: str, starts: Sequence[int], output_col: str
) -> DataFrame:
    """Add the index of the last value in sorted `starts` <= `key_col` (0 if none), using an unrolled binary search."""
    n_steps = (len(starts) - 1).bit_length()
    padded_starts = _array_literal(
        [*starts, *[_KEY_END] * ((1 << n_steps) - len(starts))]
    )
    df = df.withColumn(output_col, lit(0))
    for bit in reversed(range(n_steps)):
        next_index = col(output_col) + (1 << bit)
        df = df.withColumn(
            output_col,
            when(padded_starts[next_index] <= col(key_col), next_index).otherwise(
                col(output_col)
            ),
        )
    return df


def _array_literal(values: Sequence[int]) -> Column:
    """Build a bigint array literal from a single string to avoid one JVM call per element."""
    return split(lit(",".join(map(str, values))), ",").cast("array<bigint>")
