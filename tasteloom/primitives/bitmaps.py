"""Broadcast bitmaps and Bloom filters that avoid shuffling an entire table for a join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    expr,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from tasteloom.primitives.joins import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    fits_broadcast,
    lookup_join,
)
from tasteloom.session import checkpoint

# Column holding each row's bit index in the bitmap.
POSITION = "_position"

_WORDS_PER_ROW = 8
_BITS_PER_ROW = 64 * _WORDS_PER_ROW
_ROW_BYTES = 128
_MAX_BITS = MAX_BROADCAST_BYTES // _ROW_BYTES * _BITS_PER_ROW

# With n bits per key, the Bloom filter's false positive rate is about 1/n.
_FILTER_BITS_PER_KEY = 8
_MIN_FILTER_BITS_PER_KEY = 2


def bitmap_fits_broadcast(df: DataFrame, n_bits: int) -> bool:
    """Return whether a bitmap of `n_bits` bits can be broadcast."""
    return fits_broadcast(df, n_bits // _BITS_PER_ROW, _ROW_BYTES)


def split_by_bitmap(
    df: DataFrame, set_bits: DataFrame, group_cols: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that match `set_bits` on `POSITION` and `group_cols`, and rows that do not."""
    join_keys = [*group_cols, "_slot"]
    slot = expr(f"{POSITION} DIV {_BITS_PER_ROW}")
    word_index = f"int({POSITION} % {_BITS_PER_ROW} DIV 64)"
    mask = f"shiftleft(1L, int({POSITION} % 64))"
    words = array(
        *(
            expr(f"bit_or(if({word_index} = {i}, {mask}, 0L))")
            for i in range(_WORDS_PER_ROW)
        )
    )
    bitmap = (
        set_bits.withColumn("_slot", slot).groupBy(join_keys).agg(words.alias("_words"))
    )
    joined = df.withColumn("_slot", slot).join(broadcast(bitmap), join_keys, "left")
    is_set = expr(f"(coalesce(get(_words, {word_index}), 0L) & {mask}) != 0")
    columns = df.drop(POSITION).columns
    return joined.filter(is_set).select(columns), joined.filter(~is_set).select(columns)


def split_by_bloom_filter(
    df: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that may match `lookup` on the integer keys `on`, and rows that definitely do not.

    The first result contains every match plus some false positives from hash collisions. Falls back to an exact
    split, which shuffles `df`, only if a sufficiently selective filter cannot be broadcast.
    """
    ids = lookup.select(*on)
    n_ids = ids.count()
    if not bitmap_fits_broadcast(df, _MIN_FILTER_BITS_PER_KEY * n_ids):
        return lookup_join(df, ids.distinct(), on, "left_semi"), lookup_join(
            df, ids.distinct(), on, "left_anti"
        )
    n_bits = min(max(_FILTER_BITS_PER_KEY * n_ids, _BITS_PER_ROW), _MAX_BITS)
    position = pmod(xxhash64(*(col(name).cast("bigint") for name in on)), lit(n_bits))
    return split_by_bitmap(
        df.withColumn(POSITION, position), ids.withColumn(POSITION, position)
    )


def filter_by_ids(df: DataFrame, ids: DataFrame, key: str, n_ids: int) -> DataFrame:
    """Return exactly the rows whose `key` is among the `n_ids` distinct `ids`. `df` should be cheap to scan twice.

    If `ids` cannot be broadcast, apply a Bloom filter and anti-join the much smaller set of false positives.
    """
    if fits_broadcast(ids, n_ids, row_bytes=32):
        return lookup_join(df, broadcast(ids), key, "left_semi")
    candidates, _ = split_by_bloom_filter(df.filter(isnotnull(key)), ids, [key])
    false_positives = checkpoint(
        candidates.select(key).distinct().join(ids, key, "left_anti")
    )
    return lookup_join(
        candidates,
        broadcast_if_small(false_positives, false_positives.count(), row_bytes=32),
        key,
        "left_anti",
    )
