"""NumPy helpers for hashes, ragged arrays and spans, for code that runs on executors."""

from collections.abc import Iterator

import numpy as np

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start .. start + length - 1`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment of `values`. Empty segments sum to 0."""
    non_empty = offsets[1:] > offsets[:-1]
    sums = np.zeros(len(non_empty), dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def look_up(
    sorted_keys: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the `query_keys` found in `sorted_keys`, and the indices of those matches in `sorted_keys`."""
    indices = np.searchsorted(sorted_keys, query_keys)
    found = indices < len(sorted_keys)
    found[found] = sorted_keys[indices[found]] == query_keys[found]
    return found, indices[found]


def lookup_sorted(
    sorted_keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    """Return the value, or row of values, for each query key, using `default` for missing keys."""
    found, indices = look_up(sorted_keys, query_keys)
    result = np.full((len(query_keys), *values.shape[1:]), default, values.dtype)
    result[found] = values[indices]
    return result


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > ends[:-1]
    return starts[is_start], ends[np.roll(is_start, -1)]


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Split all rows into consecutive slices of total weight at most `max_weight`. A single-row slice may exceed it."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, end)
        start = end
