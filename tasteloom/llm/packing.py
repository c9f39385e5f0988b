"""Pack tokenised documents into training sequences using Karmarkar-Karp multiway differencing."""

import heapq
from bisect import insort
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    pmod,
    rpad,
    sort_array,
    struct,
)

from tasteloom.llm.arrays import lengths_to_offsets
from tasteloom.llm.blocks import block_count, pack_binary
from tasteloom.llm.texts import Texts, release_memory
from tasteloom.llm.tokens import Vocabulary, encode, read_vocabulary

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

# A window's load (total tokens) and the indices of its chunks.
PackedWindow = tuple[int, tuple[int, ...]]

# The document's index within its block, and the chunk's start and length within that document.
DocumentChunk = tuple[int, int, int]

# Packing more chunks at once barely improves the balance but increases the cost per chunk.
_PIECES_PER_PARTITION = 2000


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    end_id: int = 0,
    block_bytes: int = 8 << 20,
    trim_rounds: int = 2,
) -> DataFrame:
    """Tokenise the documents, append `end_id` to each, and pack them into sequences of at most `capacity` tokens.

    Returns one row per chunk: its `doc_id`, its `start` and `length` within the document's `doc_tokens`, its
    `sequence_id` and `offset` in that sequence, and its `ids` as little-endian 32-bit integers. A long document fills
    whole sequences, and its remainder is packed like a short document. `trim_rounds` reduces padding at the cost of
    an extra split in about a fifth of the documents; with 0, documents that fit in a sequence are never split.

    Rows are hash-partitioned into blocks of about `block_bytes`, each packed independently. This is the only shuffle,
    and the result does not depend on input partitioning or the cluster. Sequence ids are unique but not consecutive.

    Every row is treated as a document, including duplicates and rows with a null id. A null or empty text encodes to
    just `end_id`. Other columns are ignored, and empty input returns no rows.
    """
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(
        tuple(read_vocabulary(tokenizer_path))
    )

    def pack_block(table: pa.Table) -> pa.Table:
        release_memory()
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        token_ids, doc_offsets = encode(
            Vocabulary(*broadcast_vocabulary.value), Texts.of(table["text"])
        )
        token_counts = np.diff(doc_offsets) + 1
        chunks = sorted(
            _assign_offsets(
                _pack_sequences(token_counts.tolist(), capacity, trim_rounds)
            )
        )
        doc_index, start, length, sequence_index, offset = np.array(chunks).T
        return pa.table(
            {
                "doc_id": table["doc_id"].take(doc_index),
                "start": start,
                "length": length,
                "doc_tokens": token_counts[doc_index],
                "sequence_id": (table["block"][0].as_py() << 32) + sequence_index,
                "offset": offset,
                "ids": pack_binary(
                    np.insert(token_ids, doc_offsets[1:], end_id),
                    lengths_to_offsets(length),
                ),
            }
        )

    n_blocks = block_count(docs, block_bytes)
    block_id = pmod(F.hash("doc_id", "text"), lit(n_blocks))
    docs_with_block = docs.select(
        col("doc_id").cast("long"),
        make_valid_utf8("text").alias("text"),
        block_id.alias("block"),
    )
    return (
        docs_with_block.repartitionById(n_blocks, "block")
        .groupBy("block")
        .applyInArrow(pack_block, PIECE_SCHEMA)
    )


def assemble_sequences(
    chunks: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate chunks into one row per `sequence_id`, with chunk `lengths` and token `ids` padded to `capacity`."""
    sorted_chunks = sort_array(collect_list(struct("offset", "length", "ids")))
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.length").alias("lengths"),
            rpad(token_ids, 4 * capacity, lit(pad_id.to_bytes(4, "little"))).alias(
                "ids"
            ),
        )
    )


def pack_windows(lengths: Sequence[int], capacity: int) -> list[PackedWindow]:
    """Balance chunks across the minimum number of windows that could hold them, adding windows until none overflows."""
    n_windows, overflow, windows, n_attempts = 0, sum(lengths), [], 0
    while overflow:
        n_windows = n_windows + max(-(-overflow // capacity), n_attempts)
        n_attempts = n_attempts + 1
        windows = balance_windows(lengths, n_windows)
        overflow = sum(load - capacity for load, _ in windows if load > capacity)
    return windows


def balance_windows(lengths: Sequence[int], n_windows: int) -> list[PackedWindow]:
    """Distribute chunks across `n_windows` windows of near-equal load using the largest differencing method.

    Each chunk starts as its own partition. The two partitions with the largest spread between maximum and minimum
    window load are merged, pairing the fullest windows with the emptiest, until one remains. A partition stores only
    its non-empty windows, in ascending load order, so the cost of a merge is proportional to the smaller side.
    """
    heap = [
        (-length, index, [(length, (index,))]) for index, length in enumerate(lengths)
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, index, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(heap)
        merged, smaller = (
            (first, second) if len(first) >= len(second) else (second, first)
        )
        n_paired = max(0, len(merged) + len(smaller) - n_windows)
        window_pairs = zip(merged[:n_paired], reversed(smaller[:n_paired]))
        del merged[:n_paired]
        for window in [
            (left[0] + right[0], left[1] + right[1]) for left, right in window_pairs
        ] + smaller[n_paired:]:
            insort(merged, window)
        min_load = merged[0][0] if len(merged) == n_windows else 0
        heapq.heappush(heap, (min_load - merged[-1][0], index, merged))
    return heap[0][2]


def _pack_sequences(
    token_counts: list[int], capacity: int, trim_rounds: int
) -> Iterator[list[DocumentChunk]]:
    """Pack a block's documents into sequences and yield the chunks of each sequence."""
    for doc_index, n_tokens in enumerate(token_counts):
        yield from (
            [(doc_index, start, capacity)]
            for start in range(0, n_tokens - capacity + 1, capacity)
        )
    remainders = [
        (doc_index, n_tokens - remainder, remainder)
        for doc_index, n_tokens in enumerate(token_counts)
        if (remainder := n_tokens % capacity)
    ]
    n_groups = -(-len(remainders) // _PIECES_PER_PARTITION)
    for group in range(n_groups):
        chunks = remainders[group::n_groups]
        for _ in range(trim_rounds):
            chunks = _split_overflow(chunks, capacity)
        for _, chunk_indices in pack_windows(
            [length for *_, length in chunks], capacity
        ):
            yield [chunks[index] for index in chunk_indices]


def _split_overflow(chunks: list[DocumentChunk], capacity: int) -> list[DocumentChunk]:
    """Balance chunks across the minimum number of windows and split any significant overflow into new chunks.

    Differencing needs small chunks to balance windows, and these are scarce with only two or three documents per window.
    """
    lengths = [length for *_, length in chunks]
    trimmed = list(chunks)
    for load, chunk_indices in balance_windows(lengths, -(-sum(lengths) // capacity)):
        longest_index = max(chunk_indices, key=lengths.__getitem__)
        excess = load - capacity
        doc_index, start, length = chunks[longest_index]
        if capacity // 128 < excess < length:
            trimmed[longest_index] = (doc_index, start, length - excess)
            trimmed.append((doc_index, start + length - excess, excess))
    return trimmed


def _assign_offsets(
    sequences: Iterable[list[DocumentChunk]],
) -> Iterator[tuple[int, ...]]:
    """Yield each chunk's fields, followed by its sequence index and its offset in that sequence."""
    for sequence_index, chunks in enumerate(sequences):
        offset = 0
        for chunk in sorted(chunks):
            yield *chunk, sequence_index, offset
            offset += chunk[2]
