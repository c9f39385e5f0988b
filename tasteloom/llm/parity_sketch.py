"""Parity sketches of shingle sets, used to filter pairs by Jaccard similarity with no false negatives.

Each shingle flips the sketch bit selected by its hash. Shingles that two sets share cancel out, so the Hamming
distance between two sketches is at most the size of the sets' symmetric difference. The bound holds however the bits
are grouped or folded, which gives two filters:

- Prefix filter: split into *segments*, two sketches at distance d differ in at most d of them. By the pigeonhole
  principle they agree on one of the first d + 1 non-empty segments of each, under any global ordering.
- Hamming filter: *folded* to a few bits per shingle, sketches are compared in bulk with XOR and popcount.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from tasteloom.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix64,
    segment_indices,
    concat_ranges,
)

_MIN_SEGMENT_BITS = 6
_FOLDED_BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class Threshold:
    """A minimum Jaccard similarity of `numerator / denominator`, using integer arithmetic so that ties are exact."""

    numerator: int
    denominator: int

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        """Build a threshold. It must be at least 0.5 so that matching sets fall in the same or adjacent size bands."""
        if not 0.5 <= similarity <= 1:
            raise ValueError("The similarity threshold must be from 0.5 to 1.")
        return cls(*Fraction(similarity).limit_denominator(10_000).as_integer_ratio())

    def max_difference(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the largest symmetric difference at which sets of these sizes still meet the threshold."""
        return (
            (size + other_size)
            * (self.denominator - self.numerator)
            // (self.denominator + self.numerator)
        )

    def largest_partner(self, size: np.ndarray, n_shared: np.ndarray) -> np.ndarray:
        """Return the maximum size of a match for a set with only `n_shared` elements that occur in other sets."""
        return n_shared * (self.denominator + self.numerator) // self.numerator - size

    def can_link(self, size: np.ndarray, n_shared: np.ndarray) -> np.ndarray:
        """Return whether a set has enough shared elements to possibly match another set."""
        return (n_shared > 0) & (n_shared * self.denominator >= size * self.numerator)


def build_pigeonhole_keys(
    shingles: np.ndarray,
    frequencies: np.ndarray,
    n_shared: np.ndarray,
    sizes: np.ndarray,
    threshold: Threshold,
) -> tuple[np.ndarray, np.ndarray]:
    """Return join keys for a batch of sets and the key count per set. Any pair that meets the threshold shares a key.

    Only the `n_shared` shingles that also occur in other sets are sketched. Unique shingles always count as
    differences, so they are subtracted from the allowed sketch distance. A pair joins in the size band (a power of
    two) of its larger set, where sketches have about one segment per shingle. Segments are ordered by their rarest
    shingle, so common phrases are the last to become keys.
    """
    max_match_size = threshold.largest_partner(sizes, n_shared)
    base_band = _size_band(sizes)
    n_bands = 1 + (_size_band(max_match_size) > base_band)
    set_idx = segment_indices(n_bands)
    band = concat_ranges(base_band, n_bands)
    max_size_in_band = np.minimum(max_match_size[set_idx], (2 << band) - 1)
    n_keys = (
        threshold.max_difference(sizes[set_idx], max_size_in_band)
        - (sizes - n_shared)[set_idx]
        + 1
    )

    shingle_idx = concat_ranges(
        lengths_to_offsets(n_shared)[set_idx], n_shared[set_idx]
    )
    n_segments = 1 << np.maximum(band, _MIN_SEGMENT_BITS)
    sketch = segment_indices(n_shared[set_idx])
    segment = lengths_to_offsets(n_segments)[sketch] + (
        shingles[shingle_idx].view(np.int64) & (n_segments[sketch] - 1)
    )
    # Segments are too sparse to materialize, so each is represented by the XOR of the indices of its set bits.
    fingerprints = np.zeros(n_segments.sum(), np.uint64)
    min_frequency = np.full(n_segments.sum(), ~np.uint16(0))
    np.bitwise_xor.at(fingerprints, segment, shingles[shingle_idx])
    np.minimum.at(min_frequency, segment, frequencies[shingle_idx])

    non_empty = np.flatnonzero(fingerprints)
    sketch = segment_indices(n_segments)[non_empty]
    band_key = (band + 1).astype(np.uint64) * GOLDEN_RATIO_64
    keys = mix64(fingerprints[non_empty] + band_key[sketch])
    n_non_empty = np.bincount(sketch, minlength=len(band))
    rarest = np.lexsort((keys, sketch << 16 | min_frequency[non_empty]))
    rarest = rarest[
        concat_ranges(
            lengths_to_offsets(n_non_empty)[:-1], np.minimum(n_keys, n_non_empty)
        )
    ]
    # Two sketches that both have too few non-empty segments may agree only on empty ones, so add a per-band fallback key.
    sparse = np.flatnonzero(n_non_empty < n_keys)
    keys = np.append(keys[rarest], band_key[sparse])
    key_set_idx = set_idx[np.append(sketch[rarest], sparse)]
    return keys[np.argsort(key_set_idx, kind="stable")].view(np.int64), np.bincount(
        key_set_idx, minlength=len(sizes)
    )


def merge_component_labels(
    sets: list[np.ndarray], sizes: np.ndarray, labels: np.ndarray, threshold: Threshold
) -> np.ndarray:
    """Merge the `labels` of matching sets, keeping the smallest. `sets` holds each set's sorted shared shingles.

    Sets that already have the same label are never compared, so a cluster of duplicates costs one check per member.
    Other pairs are verified on their exact shingles only if their folded sketches pass the Hamming filter.
    """
    n_shared = np.array([len(shingles) for shingles in sets])
    sketches = _build_parity_sketches(sets, n_shared)
    n_unique = sizes - n_shared
    labels = labels.copy()
    pending = np.ones(len(sets), bool)
    while True:
        # Every edge between components has an endpoint outside the largest one, so its sets need not be used as probes.
        distinct_labels, counts = np.unique(labels[pending], return_counts=True)
        if len(distinct_labels) < 2:
            return labels
        probe = np.argmax(pending & (labels != distinct_labels[counts.argmax()]))
        pending[probe] = False
        candidates = np.flatnonzero(pending & (labels != labels[probe]))
        max_distances = (
            threshold.max_difference(sizes[probe], sizes[candidates])
            - n_unique[probe]
            - n_unique[candidates]
        )
        is_close = (
            np.bitwise_count(sketches[candidates] ^ sketches[probe]).sum(
                axis=1, dtype=np.int64
            )
            <= max_distances
        )
        for candidate, max_distance in zip(
            candidates[is_close], max_distances[is_close]
        ):
            low, high = sorted((labels[probe], labels[candidate]))
            if (
                low != high
                and _symmetric_difference_size(sets[probe], sets[candidate])
                <= max_distance
            ):
                labels[labels == high] = low


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes)[1].astype(np.int64) - 1


def _build_parity_sketches(sets: list[np.ndarray], n_shared: np.ndarray) -> np.ndarray:
    """Return a matrix of 64-bit words with one folded sketch per row."""
    n_words = int(n_shared.mean()) * _FOLDED_BITS_PER_SHINGLE // 64 + 1
    shingles = np.concatenate(sets)
    sketches = np.zeros(len(sets) * n_words, np.uint64)
    word_idx = (
        segment_indices(n_shared) * n_words + (shingles >> 6).view(np.int64) % n_words
    )
    np.bitwise_xor.at(sketches, word_idx, np.uint64(1) << (shingles & 63))
    return sketches.reshape(len(sets), n_words)


def _symmetric_difference_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the size of the symmetric difference of two sorted sets."""
    merged = np.sort(np.concatenate([left, right]), kind="stable")
    return len(merged) - 2 * np.count_nonzero(merged[1:] == merged[:-1])
