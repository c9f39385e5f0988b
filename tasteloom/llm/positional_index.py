"""Positional inverted index with phrase and proximity search.

The index is document-partitioned, as in a search engine: each row is a *segment* holding the postings for a few
megabytes of text. Building it therefore needs no shuffle, posting lists are bounded by the segment size, and each
segment evaluates a block of phrase queries independently.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    xxhash64,
)

from tasteloom.llm.arrays import (
    lengths_to_offsets,
    look_up,
    is_run_start,
    segment_indices,
    concat_ranges,
    slice_by_weight,
)
from tasteloom.llm.blocks import BLOCK_BYTES, block_count, unpack_binary
from tasteloom.llm.texts import ALPHANUMERIC, Texts, Words, split_text_batches
from tasteloom.session import Store

# `terms` holds the sorted 64-bit hashes of a segment's words. `term_bounds` holds their offsets into `positions`.
# Positions are word offsets within the segment's concatenated documents.
_SEGMENT_SCHEMA = "doc_ids array<long>, n_words array<long>, terms binary, term_bounds binary, positions binary"
_MATCH_SCHEMA = "segment long, entry int, doc_id long, phrase_id long, spans array<struct<start long, end long>>"

_MAX_CANDIDATES = 1 << 20


def build_index(docs: DataFrame, segment_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Build the index segments. Write them to a table before searching so that their `segment` ids are stable.

    Words are runs of ASCII alphanumerics and non-ASCII characters, with only A to Z lowercased.
    Every row is indexed as a document, including duplicates and rows with a null id. A null text has no words.
    """

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, segment_bytes):
            words = _tokenize(batch["text"])
            positions = np.argsort(words.hashes, kind="stable")
            term_starts = np.flatnonzero(is_run_start(words.hashes[positions]))
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(batch)], batch["doc_id"]
                    ),
                    "n_words": [words.counts],
                    "terms": [words.hashes[positions[term_starts]].tobytes()],
                    "term_bounds": [
                        np.append(term_starts, len(positions))
                        .astype(np.uint32)
                        .tobytes()
                    ],
                    "positions": [positions.astype(np.uint32).tobytes()],
                }
            )

    texts = docs.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(build_segments, _SEGMENT_SCHEMA).withColumn(
        "segment", monotonically_increasing_id()
    )


def list_indexed_documents(index: DataFrame) -> DataFrame:
    """Return each document's `segment`, `entry` (its position in the segment), `doc_id` and `n_words`."""
    entries = index.select(
        "segment",
        posexplode(arrays_zip("doc_ids", "n_words")).alias("entry", "document"),
    )
    return entries.select(
        "segment", "entry", col("document.doc_ids").alias("doc_id"), "document.n_words"
    )


def find_phrases(
    index: DataFrame,
    phrases: DataFrame,
    store: Store,
    slop: int = 0,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Search the index for each phrase's `text`, matching its words in order with at most `slop` intervening words.

    Returns one row per document and `phrase_id` (which several phrases may share) with the document's `segment`,
    `entry` and `doc_id`, and the `spans` of all matches as word offsets, one per start position. A phrase without words
    matches nothing. Phrases are broadcast in blocks of about `block_bytes`, and each block scans the index once.
    """
    n_blocks = block_count(phrases, block_bytes)
    matches = []
    block = pmod(xxhash64("phrase_id", "text"), lit(n_blocks))
    for block_id in range(n_blocks):
        block_phrases = (
            phrases.filter(block == block_id).select("phrase_id", "text").toArrow()
        )
        words = _tokenize(block_phrases["text"])
        phrases_bc = index.sparkSession.sparkContext.broadcast(
            (
                block_phrases["phrase_id"].to_numpy(),
                *np.unique(words.hashes, return_inverse=True),
                words.bounds,
            )
        )

        def search(
            batches: Iterator[pa.RecordBatch], phrases_bc=phrases_bc
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from (
                    _search_segment(batch[row : row + 1], *phrases_bc.value, slop)
                    for row in range(len(batch))
                )

        matches.append(store(index.mapInArrow(search, _MATCH_SCHEMA)))
        phrases_bc.destroy()
    return reduce(DataFrame.union, matches)


def _tokenize(column: pa.Array | pa.ChunkedArray) -> Words:
    return Texts.of(column).ascii_lower().words(ALPHANUMERIC)


class _Postings:
    """One segment's posting lists for the terms in a query vocabulary."""

    def __init__(self, segment: pa.RecordBatch, vocabulary: np.ndarray) -> None:
        bounds = unpack_binary(segment["term_bounds"], np.uint32).astype(np.int64)
        present, term_idx = look_up(
            unpack_binary(segment["terms"], np.uint64), vocabulary
        )
        self.lengths = np.zeros(len(vocabulary), np.int64)
        self.lengths[present] = np.diff(bounds)[term_idx]
        self._starts = lengths_to_offsets(self.lengths)
        self._positions = unpack_binary(segment["positions"], np.uint32)[
            concat_ranges(bounds[term_idx], self.lengths[present])
        ]
        # Pack all (term, position) pairs into one sorted array. Seeking past a list's end gives an out-of-range position.
        self._keys = np.append(
            segment_indices(self.lengths) << 34 | self._positions,
            np.iinfo(np.int64).max,
        )

    def of(self, terms: np.ndarray) -> np.ndarray:
        """Return the concatenated posting lists of `terms`."""
        return self._positions[
            concat_ranges(self._starts[terms], self.lengths[terms])
        ].astype(np.int64)

    def first_from(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after the given position."""
        return self._keys[np.searchsorted(self._keys, (terms << 34) + positions)] - (
            terms << 34
        )


def _search_segment(
    segment: pa.RecordBatch,
    phrase_ids: np.ndarray,
    vocabulary: np.ndarray,
    terms: np.ndarray,
    bounds: np.ndarray,
    slop: int,
) -> pa.RecordBatch:
    postings = _Postings(segment, vocabulary)
    lengths = np.diff(bounds)
    phrases = np.flatnonzero(
        (lengths > 0)
        & (np.diff(lengths_to_offsets(postings.lengths[terms] == 0)[bounds]) == 0)
    )
    words = concat_ranges(bounds[phrases], lengths[phrases])
    frequency_order = np.zeros_like(terms)
    frequency_order[words] = words[
        np.argsort(
            segment_indices(lengths[phrases]) << 32 | postings.lengths[terms[words]]
        )
    ]
    n_candidates = postings.lengths[terms[frequency_order[bounds[phrases]]]] * (
        slop + 1
    )
    chunks = slice_by_weight(n_candidates, _MAX_CANDIDATES)
    matches = [
        _intersect_postings(
            postings, phrases[chunk], terms, bounds, frequency_order, slop
        )
        for chunk in chunks
    ]
    phrase, start, end = np.concatenate([np.empty((3, 0), np.int64), *matches], axis=1)

    doc_bounds = lengths_to_offsets(segment["n_words"].flatten().to_numpy())
    entry = np.searchsorted(doc_bounds, start, "right") - 1
    rows = np.stack(
        [entry, phrase_ids[phrase], start - doc_bounds[entry], end - doc_bounds[entry]]
    )
    rows = rows[:, end <= doc_bounds[entry + 1]]
    entry, phrase_id, start, end = rows[:, np.lexsort(rows[::-1])]
    group_starts = np.flatnonzero(is_run_start(entry, phrase_id))
    spans = pa.StructArray.from_arrays([start, end], ["start", "end"])
    return pa.record_batch(
        {
            "segment": pa.repeat(segment["segment"][0], len(group_starts)),
            "entry": entry[group_starts].astype(np.int32),
            "doc_id": segment["doc_ids"].flatten().take(entry[group_starts]),
            "phrase_id": phrase_id[group_starts],
            "spans": pa.ListArray.from_arrays(
                np.append(group_starts, len(entry)), spans
            ),
        }
    )


def _intersect_postings(
    postings: _Postings,
    phrases: np.ndarray,
    terms: np.ndarray,
    bounds: np.ndarray,
    frequency_order: np.ndarray,
    slop: int,
) -> np.ndarray:
    """Return the phrase, start and end of each match. `frequency_order` lists each phrase's words, rarest first."""
    lengths = np.diff(bounds)
    rarest = frequency_order[bounds[phrases]]
    n_postings = postings.lengths[terms[rarest]]
    max_starts = postings.of(terms[rarest]) - np.repeat(
        rarest - bounds[phrases], n_postings
    )
    starts = np.maximum(max_starts[:, None] - np.arange(slop + 1), 0)
    candidates = np.sort(
        np.repeat(phrases, n_postings)[:, None] << 32 | starts, axis=None
    )
    phrase, start = np.divmod(candidates[is_run_start(candidates)], 1 << 32)

    # Each remaining word must occur at its expected offset from the start, or at most `slop` positions later.
    for rank in range(1, lengths[phrases].max()):
        word = frequency_order[bounds[phrase] + np.minimum(rank, lengths[phrase] - 1)]
        expected = start + word - bounds[phrase]
        within_slop = postings.first_from(terms[word], expected) <= expected + slop
        phrase = phrase[within_slop]
        start = start[within_slop]

    # Verify that the words occur in order, with the first one exactly at the start position.
    end = start
    for offset in range(lengths[phrase].max(initial=0)):
        active = offset < lengths[phrase]
        end = np.where(
            active,
            postings.first_from(terms[bounds[phrase] + offset * active], end) + 1,
            end,
        )
        within_slop = end - start <= offset + 1 + (slop if offset else 0)
        phrase = phrase[within_slop]
        start = start[within_slop]
        end = end[within_slop]
    return np.stack([phrase, start, end])
