"""Hash-partition documents into blocks of bounded size and compute corpus-wide fingerprint frequencies."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64, zeroifnull

from tasteloom.llm.arrays import lengths_to_offsets, is_run_start
from tasteloom.llm.texts import Texts, release_memory
from tasteloom.session import task_count

BLOCK_BYTES = 4 << 20

# Frequencies are shuffled as uint16 and saturate at this value, so it means "at least this many".
MAX_FREQUENCY = np.iinfo(np.uint16).max

# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
ROW_BYTES = 64

_BLOCKS_PER_BUCKET = 2


def block_count(docs: DataFrame, block_bytes: int) -> int:
    """Return the number of blocks of `block_bytes` needed to hold the documents. Triggers a scan of `text`."""
    total_bytes = (
        docs.agg(F.sum(zeroifnull(octet_length("text")) + ROW_BYTES)).first()[0] or 0
    )
    return total_bytes // block_bytes + 1


@dataclass(frozen=True)
class Block:
    """The documents in one block, sorted by ascending `doc_id`."""

    ids: np.ndarray
    texts: Texts

    @classmethod
    def of(cls, rows: pa.Table) -> "Block":
        """Build a block from `rows`, deduplicating by `doc_id` and keeping the lexicographically greatest text."""
        release_memory()
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "descending")])
        rows = rows.filter(is_run_start(rows["doc_id"].to_numpy()))
        return cls(rows["doc_id"].to_numpy(), Texts.of(rows["text"]))


@dataclass(frozen=True)
class Blocks:
    """Rows of `block, doc_id, text`. Blocks are assigned by hashing `doc_id` to avoid skew by source or text."""

    rows: DataFrame
    count: int

    @classmethod
    def deal(cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> "Blocks":
        """Hash-partition documents into blocks, dropping rows with a null `doc_id`."""
        docs = docs.select(col("doc_id").cast("long"), "text").filter(
            col("doc_id").isNotNull()
        )
        n_tasks = task_count(docs.sparkSession)
        n_blocks = max(n_tasks, block_count(docs, block_bytes))
        return cls(
            _with_block_id(docs, n_blocks).repartition(n_tasks, "block"), n_blocks
        )

    def map_with_rows(
        self,
        rows: DataFrame,
        map_fn: Callable[[Block, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `map_fn` to each block and the subset of `rows` whose `doc_id` hashes to that block."""
        cogrouped = self.rows.groupBy("block").cogroup(
            _with_block_id(rows, self.count).groupBy("block")
        )
        return cogrouped.applyInArrow(
            lambda docs, block_rows: map_fn(Block.of(docs), block_rows), schema
        )

    def map_with_frequencies[Study](
        self,
        analyze_fn: Callable[[Block], tuple[Study, np.ndarray]],
        map_fn: Callable[[Block, Study, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `map_fn` to each block along with the corpus-wide frequencies of its fingerprints.

        `analyze_fn` returns an arbitrary analysis result for a block and an array of 64-bit fingerprints. `map_fn`
        receives the block, that result and one frequency per fingerprint. Equal fingerprints get equal frequencies.
        Frequencies are never undercounted, and are overcounted only in the rare case that fingerprints collide on
        both their bucket and their low 32 bits.

        Each block pre-aggregates its fingerprints into one row of packed counts per bucket, and receives the totals
        in the same layout. This shuffles about five bytes per distinct fingerprint per block, regardless of frequency.
        """
        n_buckets = max(
            task_count(self.rows.sparkSession), self.count // _BLOCKS_PER_BUCKET
        )

        def to_keys(fingerprints):
            return ((fingerprints >> 32) * n_buckets >> 32 << 32) | (
                fingerprints & 0xFFFFFFFF
            )

        def count_fingerprints(docs):
            _, fingerprints = analyze_fn(Block.of(docs))
            return _pack_counts(
                docs["block"][0].as_py(),
                *np.unique(to_keys(fingerprints), return_counts=True),
            )

        def process_block(docs, totals):
            block = Block.of(docs)
            analysis, fingerprints = analyze_fn(block)
            _, inverse = np.unique(to_keys(fingerprints), return_inverse=True)
            return map_fn(
                block,
                analysis,
                unpack_binary(totals.sort_by("bucket")["totals"], np.uint16)[inverse],
            )

        by_block = self.rows.groupBy("block")
        counts = by_block.applyInArrow(
            count_fingerprints,
            "block long, bucket long, residues binary, counts binary",
        )
        totals = counts.groupBy("bucket").applyInArrow(
            _sum_bucket_counts, "block long, bucket long, totals binary"
        )
        return by_block.cogroup(totals.groupBy("block")).applyInArrow(
            process_block, schema
        )


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `values` at `offsets` into a binary column, which Spark can shuffle without per-element processing."""
    byte_offsets = pa.array(np.asarray(offsets) * values.itemsize).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def unpack_binary(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack a binary column into a single flat array of `dtype`."""
    return Texts.of(column).data.view(dtype)


def _with_block_id(rows: DataFrame, n_blocks: int) -> DataFrame:
    return rows.withColumn("block", pmod(xxhash64("doc_id"), lit(n_blocks)))


def _pack_counts(block_id: int, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
    buckets, sizes = np.unique((keys >> 32).view(np.int64), return_counts=True)
    return pa.table(
        {
            "block": np.full(len(buckets), block_id),
            "bucket": buckets,
            "residues": pack_binary(keys.astype(np.uint32), lengths_to_offsets(sizes)),
            "counts": pack_binary(
                np.minimum(counts, MAX_FREQUENCY).astype(np.uint16),
                lengths_to_offsets(sizes),
            ),
        }
    )


def _sum_bucket_counts(rows: pa.Table) -> pa.Table:
    release_memory()
    counts = Texts.of(rows["counts"])
    _, inverse = np.unique(
        unpack_binary(rows["residues"], np.uint32), return_inverse=True
    )
    totals = np.minimum(
        np.bincount(inverse, counts.data.view(np.uint16)), MAX_FREQUENCY
    ).astype(np.uint16)
    return rows.select(["block", "bucket"]).append_column(
        "totals", pack_binary(totals[inverse], counts.bounds // 2)
    )
