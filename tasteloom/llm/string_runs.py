"""Front coding and longest-common-prefix (LCP) merging for sorted runs of fixed-width byte strings.

Strings are stored as the rows of a byte matrix. Based on Bingmann, Sanders and Schimek, "Communication-Efficient
String Sorting" (2020).
"""

from collections.abc import Sequence

import numpy as np

from tasteloom.llm.arrays import lengths_to_offsets


def to_byte_strings(matrix: np.ndarray) -> np.ndarray:
    """Return the rows as NumPy byte strings for bytewise sorting and searching."""
    return np.ascontiguousarray(matrix).view(f"S{matrix.shape[1]}").ravel()


def common_prefixes(matrix: np.ndarray) -> np.ndarray:
    """Return the LCP array: the number of leading bytes each row shares with the previous row."""
    mismatches = np.ones((len(matrix), matrix.shape[1] + 1), bool)
    np.not_equal(matrix[1:], matrix[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1)


def front_code(matrix: np.ndarray, prefix_lengths: np.ndarray) -> np.ndarray:
    """Strip the common prefix from each row and concatenate the remaining bytes."""
    return matrix[np.arange(matrix.shape[1]) >= prefix_lengths[:, None]]


def front_decode(
    tails: np.ndarray, prefix_lengths: np.ndarray, width: int
) -> np.ndarray:
    """Reconstruct the byte matrix from the output of `front_code`."""
    matrix = np.zeros((len(prefix_lengths), width), np.uint8)
    matrix[np.arange(width) >= prefix_lengths[:, None]] = tails
    for column in range(prefix_lengths.max(initial=0)):
        source_rows = np.flatnonzero(prefix_lengths <= column)
        matrix[:, column] = np.repeat(
            matrix[source_rows, column],
            np.diff(source_rows, append=len(prefix_lengths)),
        )
    return matrix


def merge_runs(
    tails: bytes, prefix_lengths: np.ndarray, run_bounds: Sequence[int], width: int
) -> tuple[list[int], list[int]]:
    """Merge front-coded runs with a loser tree. Return the string indices in sorted order and their LCP array.

    Each node stores its loser and that loser's LCP with the string that beat it. The next string in the winner's run
    moves up the same path, where every LCP, including its own, is relative to the winner. The longer LCP wins without
    a byte comparison; on a tie, the comparison starts after the common prefix. Bytes known to be equal are never
    reread, so the runs do not need to be decoded.
    """
    base_offsets = (lengths_to_offsets(width - prefix_lengths)[1:] - width).tolist()
    lcps = prefix_lengths.tolist()
    n_runs = len(run_bounds) - 1
    # Each entry is (lcp, string_index, run). An exhausted run has an LCP of -1, so it loses every comparison.
    nodes: list[tuple[int, int, int] | None] = [None] * n_runs

    def sift_up(lcp: int, string_index: int, run: int) -> None:
        node = (run + n_runs) >> 1
        while node and (other := nodes[node]):
            if other[0] > lcp:
                nodes[node] = (lcp, string_index, run)
                lcp, string_index, run = other
            elif other[0] == lcp >= 0:
                offset = base_offsets[string_index]
                other_offset = base_offsets[other[1]]
                depth = lcp
                while (
                    depth < width
                    and tails[offset + depth] == tails[other_offset + depth]
                ):
                    depth += 1
                if (
                    depth < width
                    and tails[other_offset + depth] < tails[offset + depth]
                ):
                    nodes[node] = (depth, string_index, run)
                    _, string_index, run = other
                else:
                    nodes[node] = (depth, other[1], other[2])
            node >>= 1
        nodes[node] = (lcp, string_index, run)

    for run, (start, end) in enumerate(zip(run_bounds, run_bounds[1:])):
        sift_up(0 if start < end else -1, start, run)
    order, merged_lcps = [], []
    for _ in lcps:
        lcp, string_index, run = nodes[0]
        order.append(string_index)
        merged_lcps.append(lcp)
        string_index += 1
        sift_up(
            lcps[string_index] if string_index < run_bounds[run + 1] else -1,
            string_index,
            run,
        )
    return order, merged_lcps
