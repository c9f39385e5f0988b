"""Exact substring deduplication across documents, using a distributed merge sort of suffixes.

Sorting the suffix at every byte would shuffle dozens of times the corpus size, so this uses a sparse suffix array that
still finds every match. Each window of `min_length` bytes selects a content-defined *anchor* (minimizer): the substring
of about half its length with the smallest hash. Equal windows have equal anchors at equal offsets, and adjacent windows
usually share one. Only suffixes at anchors that occur more than once in the corpus are sorted. Each includes the few
preceding bytes and represents all windows that selected its anchor.

1. Each block of documents sorts its suffixes, deduplicates them locally, and stores one front-coded run.
2. The runs are range-partitioned on sampled boundaries and shuffled in front-coded form.
3. A loser tree merges each range. The longest-common-prefix (LCP) array identifies byte-identical windows.
4. Spans of windows that occur in an earlier document are sent back to their blocks and removed.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, lit, pmod, posexplode, xxhash64

from tasteloom.functions.arrow import chunks
from tasteloom.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    merge_spans,
    is_run_start,
    segment_sums,
    concat_ranges,
)
from tasteloom.llm.blocks import (
    BLOCK_BYTES,
    MAX_FREQUENCY,
    Block,
    Blocks,
    pack_binary,
    unpack_binary,
)
from tasteloom.llm.string_runs import (
    to_byte_strings,
    common_prefixes,
    front_code,
    front_decode,
    merge_runs,
)
from tasteloom.llm.texts import Texts
from tasteloom.session import scratch_table, session_settings, task_count, workspace

_SPAN_SCHEMA = "doc_id long, start int, end int"
_CODED_SCHEMA = "tails binary, entries binary"
_RUN_SCHEMA = f"n_suffixes long, {_CODED_SCHEMA}, samples array<binary>, spans array<struct<{_SPAN_SCHEMA}>>"
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, removed array<struct<start int, end int>>, kept binary"
)

_SUFFIXES_PER_RANGE = 200_000
_SAMPLE_STEP, _SAMPLES_PER_RANGE = 64, 32
_WINDOWS_PER_PASS = 1 << 16


@dataclass(frozen=True)
class _WindowLayout:
    """The window length and the sizes and record layout derived from it."""

    window: int

    @property
    def anchor(self) -> int:
        """Anchor length: about half a window, as a multiple of 8 bytes."""
        return max(1, self.window // 16) * 8

    @property
    def reach(self) -> int:
        """Maximum offset of an anchor within its window."""
        return self.window - self.anchor

    @property
    def width(self) -> int:
        """Sort key width in bytes: a flag marking single-window suffixes, followed by the suffix."""
        return 1 + self.window

    @property
    def entry(self) -> np.dtype:
        """Dtype of a suffix's metadata. Its windows start between `least` and `most` bytes before `position`."""
        scalar_fields = [
            ("doc_id", "<i8"),
            ("position", "<i4"),
            ("least", "u1"),
            ("most", "u1"),
            ("shared", "u1"),
        ]
        return np.dtype([*scalar_fields, ("before", "u1", (self.reach,))])


def remove_repeated_passages(
    docs: DataFrame,
    min_length: int = 50,
    hot_anchor: int = 50_000,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every substring of at least `min_length` (16 to 254) bytes that also occurs in a document with a lower id.

    Returns one row per document with `doc_id`, `n_bytes`, the maximal `removed` UTF-8 byte spans, and the `kept` bytes.
    A span may split a multi-byte character, so decode `kept` with `make_valid_utf8`. Substrings repeated only within
    a single document are not removed.

    Identical suffixes are deduplicated per block before the shuffle. An anchor that occurs at least `hot_anchor` times
    could still skew one partition with its many contexts, so its windows are sorted individually and can be spread
    across partitions. This does not change the result.

    Null texts are treated as empty. Rows with a null id cannot be ordered and are dropped. For duplicate ids, the
    maximum text is used. Other columns are ignored, and empty input gives empty output.
    """
    if not 16 <= min_length <= 254:
        raise ValueError("min_length must be from 16 to 254.")
    spark = docs.sparkSession
    shape = _WindowLayout(min_length)
    blocks = Blocks.deal(docs, block_bytes)
    # The runs are several times larger than the duplicated text, so stronger compression pays off.
    with workspace(spark) as materialize, session_settings(
        spark, {"spark.sql.parquet.compression.codec": "zstd"}
    ):
        sort_block = partial(_sort_block, shape, min(hot_anchor, MAX_FREQUENCY))
        runs_df = materialize(
            blocks.map_with_frequencies(
                partial(_find_anchors, shape), sort_block, _RUN_SCHEMA
            )
        )
        boundaries = spark.sparkContext.broadcast(
            _sample_range_boundaries(runs_df, shape)
        )

        def partition_runs(batches):
            for batch in batches:
                yield from (
                    _partition_run(shape, boundaries.value, batch[row : row + 1])
                    for row in range(len(batch))
                )

        segments_df = runs_df.select("tails", "entries").mapInArrow(
            partition_runs, f"range int, {_CODED_SCHEMA}"
        )
        segments_by_range = segments_df.repartitionById(
            len(boundaries.value) + 1, "range"
        ).groupBy("range")
        range_spans_df = segments_by_range.applyInArrow(
            lambda segments: _merge_range(shape, segments), _SPAN_SCHEMA
        )
        spans_df = scratch_table(range_spans_df.union(runs_df.select(inline("spans"))))
    return blocks.map_with_rows(spans_df, _remove_spans, _RESULT_SCHEMA)


def _find_anchors(
    shape: _WindowLayout, block: Block
) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
    """Return each anchor's position, the start offsets of its first and last windows, and its fingerprint."""
    texts = block.texts
    uint64_values = texts.loads()
    anchor_offsets = np.zeros(len(texts.data), np.uint8)
    for chunk in chunks(len(texts.data) - shape.window + 1, _WINDOWS_PER_PASS):
        n_candidates = chunk.stop - chunk.start + shape.reach
        hashes = np.zeros(n_candidates, np.uint64)
        for offset in range(chunk.start, chunk.start + shape.anchor, 8):
            hashes = (
                hashes ^ (hashes >> 29) ^ uint64_values[offset : offset + n_candidates]
            ) * GOLDEN_RATIO_64
        # Pack the position into the low bits so the minimum also gives the argmin, with ties going to the leftmost.
        positions = np.arange(n_candidates, dtype=np.uint64)
        hashes = hashes >> 24 << 24 | positions
        n_covered = 1
        while n_covered <= shape.reach:
            step = min(n_covered, shape.reach + 1 - n_covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            n_covered = n_covered + step
        anchor_offsets[chunk] = (hashes - positions[: len(hashes)]).astype(np.uint8)

    is_valid_start = np.ones(len(anchor_offsets), bool)
    n_invalid_starts = np.minimum(texts.lengths, shape.window - 1)
    is_valid_start[
        concat_ranges(texts.bounds[1:] - n_invalid_starts, n_invalid_starts)
    ] = False
    same_anchor = np.zeros(len(anchor_offsets) + 1, bool)
    same_anchor[1:-1] = (
        is_valid_start[1:]
        & is_valid_start[:-1]
        & (anchor_offsets[1:] + 1 == anchor_offsets[:-1])
    )
    first_starts = np.flatnonzero(is_valid_start & ~same_anchor[:-1])
    last_starts = np.flatnonzero(is_valid_start & ~same_anchor[1:])
    anchors = first_starts + anchor_offsets[first_starts]
    return (anchors, first_starts, last_starts), texts.hash_spans(
        anchors, anchors + shape.anchor
    )


def _sort_block(
    shape: _WindowLayout,
    hot_anchor: int,
    block: Block,
    found: tuple[np.ndarray, ...],
    frequencies: np.ndarray,
) -> pa.Table:
    """Return one row with the block's sorted run, evenly spaced key samples, and the duplicate spans found locally."""
    is_hot = frequencies >= hot_anchor
    hot_window_starts = concat_ranges(
        found[1][is_hot], (found[2] - found[1] + 1)[is_hot]
    )
    anchors, first_starts, last_starts = (
        np.concatenate([column[(frequencies > 1) & ~is_hot], hot_window_starts])
        for column in found
    )
    doc_indices = np.searchsorted(block.texts.bounds, anchors, "right") - 1

    records = _build_anchor_records(
        shape, block.texts, anchors, anchors - last_starts, anchors - first_starts
    )
    records[len(records) - len(hot_window_starts) :, 0] = 1
    order = np.argsort(to_byte_strings(records), kind="stable")
    is_group_start = is_run_start(to_byte_strings(records)[order])
    is_duplicate = (
        doc_indices[order]
        > doc_indices[order[is_group_start]][np.cumsum(is_group_start) - 1]
    )
    spans = _merge_block_spans(
        block,
        first_starts[order[is_duplicate]],
        last_starts[order[is_duplicate]] + shape.window,
        doc_indices[order[is_duplicate]],
    )

    order = order[~is_duplicate]
    records = records[order]
    entries = np.zeros(len(order), shape.entry)
    keys = records[:, : shape.width]
    entries["doc_id"], entries["position"] = (
        block.ids[doc_indices[order]],
        anchors[order] - block.texts.bounds[doc_indices[order]],
    )
    entries["before"], entries["least"], entries["most"] = (
        records[:, shape.width : -2],
        *records[:, -2:].T,
    )
    entries["shared"] = common_prefixes(keys)
    # Truncate non-hot keys to the anchor length so a range boundary never separates suffixes with the same anchor.
    samples = [
        key[: None if key[0] else 1 + shape.anchor].tobytes()
        for key in keys[::_SAMPLE_STEP]
    ]
    return pa.table(
        {
            "n_suffixes": [len(keys)],
            "tails": [front_code(keys, entries["shared"]).tobytes()],
            "entries": [entries.tobytes()],
            "samples": pa.array([samples], pa.list_(pa.binary())),
            "spans": pa.ListArray.from_arrays([0, len(spans)], spans.to_struct_array()),
        }
    )


def _build_anchor_records(
    shape: _WindowLayout,
    texts: Texts,
    anchors: np.ndarray,
    min_offsets: np.ndarray,
    max_offsets: np.ndarray,
) -> np.ndarray:
    """Pack each anchor's sort key, reversed left context and min/max offsets, zeroing bytes outside its windows."""
    contexts = sliding_window_view(
        np.pad(texts.data, (shape.reach, shape.window)), shape.reach + shape.window
    )
    records = np.zeros((len(anchors), shape.width + shape.reach + 2), np.uint8)
    for rows in chunks(len(anchors), _WINDOWS_PER_PASS):
        left_context, suffix = np.hsplit(contexts[anchors[rows]], [shape.reach])
        records[rows, 1 : shape.width] = suffix * (
            np.arange(shape.window) < shape.window - min_offsets[rows, None]
        )
        records[rows, shape.width : -2] = left_context[:, ::-1] * (
            np.arange(shape.reach) < max_offsets[rows, None]
        )
    records[:, -2], records[:, -1] = min_offsets, max_offsets
    return records


def _sample_range_boundaries(runs_df: DataFrame, shape: _WindowLayout) -> np.ndarray:
    """Return evenly spaced boundary keys. Like Spark's range partitioner, this collects a small sample per range."""
    n_suffixes = runs_df.agg(F.sum("n_suffixes")).first()[0] or 0
    n_ranges = max(
        task_count(runs_df.sparkSession), n_suffixes // _SUFFIXES_PER_RANGE + 1
    )
    downsample_factor = max(
        1, n_suffixes // (_SAMPLE_STEP * _SAMPLES_PER_RANGE * n_ranges)
    )
    samples_df = runs_df.select(
        "n_suffixes", posexplode("samples").alias("place", "key")
    )
    sample_table = (
        samples_df.filter(
            pmod(xxhash64(*samples_df.columns), lit(downsample_factor)) == 0
        )
        .select("key")
        .toArrow()
    )
    keys = np.sort(np.array(sample_table["key"].to_pylist(), f"S{shape.width}"))
    step = len(keys) // n_ranges + 1
    return np.unique(keys[step::step])


def _partition_run(
    shape: _WindowLayout, boundaries: np.ndarray, run: pa.RecordBatch
) -> pa.RecordBatch:
    """Split a run into one segment per non-empty range, re-encoding each so that it starts with a full key."""
    entries = unpack_binary(run["entries"], shape.entry).copy()
    keys = front_decode(
        unpack_binary(run["tails"], np.uint8), entries["shared"], shape.width
    )
    sizes = np.diff(
        np.searchsorted(to_byte_strings(keys), boundaries), prepend=0, append=len(keys)
    )
    range_ids = np.flatnonzero(sizes).astype(np.int32)
    segment_bounds = lengths_to_offsets(sizes[range_ids])
    entries["shared"][segment_bounds[:-1]] = 0
    tails = pack_binary(
        front_code(keys, entries["shared"]),
        lengths_to_offsets(shape.width - entries["shared"])[segment_bounds],
    )
    return pa.record_batch(
        {
            "range": range_ids,
            "tails": tails,
            "entries": pack_binary(entries, segment_bounds),
        }
    )


def _merge_range(shape: _WindowLayout, segments: pa.Table) -> pa.Table:
    """Merge a range's segments and return the spans of windows that also occur in a document with a lower id.

    The windows of a suffix all overlap at its anchor, so each suffix produces at most one span.
    """
    packed_entries = Texts.of(segments["entries"])
    entries, run_bounds = (
        packed_entries.data.view(shape.entry),
        (packed_entries.bounds // shape.entry.itemsize).tolist(),
    )
    tails = unpack_binary(segments["tails"], np.uint8).tobytes()
    order, suffix_lcps = map(
        np.array, merge_runs(tails, entries["shared"], run_bounds, shape.width)
    )
    entries = entries[order]
    doc_ids, min_offsets, max_offsets = (
        entries[name].copy() for name in ("doc_id", "least", "most")
    )
    context_order = np.argsort(to_byte_strings(entries["before"]))
    context_lcps = common_prefixes(entries["before"][context_order])
    context_ranks = np.argsort(context_order)

    min_match_offsets = np.full(len(entries), shape.reach, np.int32)
    max_match_offsets = np.full(len(entries), -1, np.int32)
    for offset in range(shape.reach + 1):
        # Windows starting `offset` bytes before the anchor are equal if both suffix and left context match far enough.
        rows = np.flatnonzero((min_offsets <= offset) & (offset <= max_offsets))
        suffix_groups = np.cumsum(suffix_lcps < shape.width - offset)[rows]
        context_groups = np.cumsum(context_lcps < offset)[context_ranks[rows]]
        unique_windows, window_indices = np.unique(
            suffix_groups << 32 | context_groups, return_inverse=True
        )
        min_doc_ids = np.full(len(unique_windows), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, window_indices, doc_ids[rows])
        duplicate_rows = rows[doc_ids[rows] > min_doc_ids[window_indices]]
        min_match_offsets[duplicate_rows], max_match_offsets[duplicate_rows] = (
            np.minimum(min_match_offsets[duplicate_rows], offset),
            offset,
        )
    starts = entries["position"] - max_match_offsets
    ends = entries["position"] - min_match_offsets + shape.window
    return pa.table({"doc_id": doc_ids, "start": starts, "end": ends}).filter(
        max_match_offsets >= 0
    )


def _merge_block_spans(
    block: Block, starts: np.ndarray, ends: np.ndarray, doc_indices: np.ndarray
) -> pa.RecordBatch:
    """Merge block-relative byte spans into sorted, maximal, document-relative spans."""
    # Leave a one-byte gap between documents so that spans never merge across a document boundary.
    doc_offsets = block.texts.bounds + np.arange(len(block.texts.bounds))
    starts, ends = merge_spans(starts + doc_indices, ends + doc_indices)
    doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
    starts, ends = (
        (column - doc_offsets[doc_indices]).astype(np.int32)
        for column in (starts, ends)
    )
    return pa.record_batch(
        {"doc_id": block.ids[doc_indices], "start": starts, "end": ends}
    )


def _remove_spans(block: Block, spans: pa.Table) -> pa.Table:
    texts = block.texts

    def to_block_offsets(doc_spans):
        doc_indices = np.searchsorted(block.ids, doc_spans["doc_id"].to_numpy())
        return (
            doc_spans["start"].to_numpy() + texts.bounds[doc_indices],
            doc_spans["end"].to_numpy() + texts.bounds[doc_indices],
            doc_indices,
        )

    removed_spans = _merge_block_spans(block, *to_block_offsets(spans))
    starts, ends, doc_indices = to_block_offsets(removed_spans)
    span_bounds = np.searchsorted(doc_indices, np.arange(len(texts.bounds)))
    edges = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(texts.data)]]
    )
    keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    return pa.table(
        {
            "doc_id": block.ids,
            "n_bytes": texts.lengths,
            "removed": pa.ListArray.from_arrays(
                span_bounds, removed_spans.select(["start", "end"]).to_struct_array()
            ),
            "kept": pack_binary(
                texts.data[keep_mask],
                lengths_to_offsets(
                    texts.lengths - segment_sums(ends - starts, span_bounds)
                ),
            ),
        }
    )
