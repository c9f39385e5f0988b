"""Text batches as flat byte arrays, word and n-gram extraction, and helpers for running text kernels on DataFrames."""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tasteloom.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix64,
    concat_ranges,
    slice_by_weight,
)

# Kernels use tens of bytes of memory per byte of text, so their input is split into slices of this size.
SLICE_BYTES = 1 << 20

# Maps a slice of input columns to one array per output field.
Kernel = Callable[[pa.RecordBatch], Sequence]

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching a single-byte regex to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


@dataclass(frozen=True)
class Words:
    """64-bit word hashes for a batch of texts. The hashes of text `i` are `hashes[bounds[i] : bounds[i + 1]]`."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """Number of words in each text."""
        return np.diff(self.bounds)

    def shingles(self, width: int) -> "Words":
        """Hash each shingle of `width` consecutive words. A shorter, non-empty text produces a single shingle."""
        n_shingles = np.maximum(self.counts - width + 1, np.minimum(self.counts, 1))
        starts = lengths_to_offsets(self.counts + width)
        padded = np.zeros(starts[-1] + width, np.uint64)
        padded[concat_ranges(starts[:-1], self.counts)] = self.hashes
        combined = np.zeros(starts[-1], np.uint64)
        for shift in range(width):
            combined *= GOLDEN_RATIO_64
            combined += padded[shift : shift + starts[-1]]
        return Words(
            mix64(combined[concat_ranges(starts[:-1], n_shingles)]),
            lengths_to_offsets(n_shingles),
        )


@dataclass(frozen=True)
class Texts:
    """A batch of texts in one UTF-8 buffer. Text `i` is `data[bounds[i] : bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Create a batch from an Arrow column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        column = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __iter__(self) -> Iterator[bytes]:
        return (
            self.data[start:end].tobytes()
            for start, end in zip(self.bounds[:-1], self.bounds[1:])
        )

    @property
    def lengths(self) -> np.ndarray:
        """Length of each text in bytes."""
        return np.diff(self.bounds)

    def ascii_lower(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.bounds)

    def matches(self, byte_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a `byte_class`."""
        return np.frombuffer(self.data.tobytes().translate(byte_table), bool)

    def runs(self, byte_table: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of maximal runs of bytes in a `byte_class`. Runs never span texts."""
        is_match = self.matches(byte_table)
        continues_run = np.zeros(len(is_match) + 1, bool)
        continues_run[1:-1] = is_match[1:] & is_match[:-1]
        continues_run[self.bounds] = False
        return (
            np.flatnonzero(is_match & ~continues_run[:-1]),
            np.flatnonzero(is_match & ~continues_run[1:]) + 1,
        )

    def words(self, byte_table: bytes, stem_bytes: int | None = None) -> Words:
        """Hash each span from `runs` as a word. Words longer than `stem_bytes` are split in two at that offset."""
        starts, ends = self.runs(byte_table)
        if stem_bytes:
            split_points = starts[ends - starts > stem_bytes] + stem_bytes
            starts, ends = (
                np.sort(np.append(edges, split_points), kind="stable")
                for edges in (starts, ends)
            )
        return Words(
            self.hash_spans(starts, ends), np.searchsorted(starts, self.bounds)
        )

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte span. Spans must be non-empty."""
        n_chunks = (ends - starts + 7) >> 3
        bounds = lengths_to_offsets(n_chunks)
        chunk_offsets = np.repeat(starts - 8 * bounds[:-1], n_chunks) + np.arange(
            0, 8 * bounds[-1], 8
        )
        remaining = np.repeat(ends, n_chunks) - chunk_offsets
        chunks = self.loads()[chunk_offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix64(
            np.add.reduceat(
                mix64(chunks + remaining.view(np.uint64) * GOLDEN_RATIO_64), bounds[:-1]
            )
        )

    def loads(self) -> np.ndarray:
        """Return the eight bytes starting at each offset as a little-endian uint64."""
        return np.ndarray(
            len(self.data), "<u8", np.pad(self.data, (0, 8)), strides=(1,)
        )

    def byte_grams(self, order: int) -> np.ndarray:
        """Return the n-gram of `order` (up to 7) bytes ending at each offset, packed as a big-endian integer.

        Each text is left-padded with 0xFF, which never occurs in UTF-8.
        """
        packed_bytes = np.ndarray(
            len(self.data), ">i8", np.pad(self.data, (7, 1)), strides=(1,)
        )
        ngrams = ngram_suffixes(packed_bytes.astype(np.int64), order)
        for prefix_length in range(1, order):
            ngrams[
                self.bounds[:-1][self.lengths >= prefix_length] + prefix_length - 1
            ] |= (1 << 8 * order) - (1 << 8 * prefix_length)
        return ngrams


def ngram_suffixes(ngrams: np.ndarray, n_bytes: int) -> np.ndarray:
    """Return the last `n_bytes` bytes of each packed n-gram."""
    return ngrams & ((1 << 8 * n_bytes) - 1)


def dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values (unordered) and each input's index into them. Uses hashing instead of sorting."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def release_memory() -> None:
    """Release unused memory to the OS. In reused workers, Arrow and NumPy would each retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most `max_bytes` of `text`. A larger text gets its own slice."""
    for batch in batches:
        release_memory()
        for rows in slice_by_weight(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), max_bytes
        ):
            yield batch[rows]


def text_struct(
    inputs: Mapping[str, Column],
    kernel: Kernel,
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `kernel` to `inputs`, which must include `text`, and return a struct column with the given `schema`.

    Only the input columns are sent to Python. Multiple such columns in one projection share a Python worker.
    """
    struct_type = StructType.fromDDL(schema)
    input_names = list(inputs)
    arrow_schema = to_arrow_schema(struct_type)

    @arrow_udf(struct_type)
    def apply(*columns: pa.Array) -> pa.Array:
        batches = split_text_batches(
            [pa.record_batch(list(columns), input_names)], slice_bytes
        )
        results = [
            pa.record_batch(list(kernel(batch)), arrow_schema).to_struct_array()
            for batch in batches
        ]
        return pa.chunked_array(results, pa.struct(arrow_schema)).combine_chunks()

    return apply(*inputs.values())


def with_text_columns(
    df: DataFrame, inputs: Mapping[str, Column], kernel: Kernel, schema: str
) -> DataFrame:
    """Add the fields of a `text_struct` as columns, replacing existing columns with the same names."""
    output_names = StructType.fromDDL(schema).names
    passthrough_cols = [
        df[quote_identifier(name)]
        for name in df.columns
        if name.lower() not in output_names
    ]
    # Wrap the UDF in a generator expression so it is evaluated once, even if a later filter uses one of its columns.
    return df.select(
        *passthrough_cols, inline(array(text_struct(inputs, kernel, schema)))
    )


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks so that Spark treats special characters literally."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
