"""Pairwise vector comparison using tiled matrix multiplication with a bounded tile size.

Within each group, left rows are hash-partitioned into tile rows and right rows into tile columns. A shuffle
co-locates each tile's two blocks in one task, which multiplies them and emits only the required results.
Pairs are never shuffled, and a group of any size can be distributed across as many tasks as it has tiles.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from math import ceil, sqrt
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, expr, lit, pmod
from pyspark.sql.types import StructType

from tasteloom.primitives.joins import (
    BLOCK,
    build_routing_table,
    broadcast_if_small,
    colocated_join,
    lookup_join,
)
from tasteloom.primitives.vectors import Vectors
from tasteloom.session import checkpoint, scratch_table, task_count

_LEFT, _RIGHT, _MARK = range(3)
_TILE_KEY_COLUMNS = ("group", "tile_row", "tile_column", "role")
_MIN_BLOCK_ROWS = 256
_OUTPUT_BATCH_ROWS = 65_536


@dataclass(frozen=True)
class TileShape:
    """Target number of left rows and right rows per tile."""

    rows: int = 16_384
    columns: int = 65_536


class Block(NamedTuple):
    """One side of a tile, sorted by id. Each vector has a numeric payload in `values` and an integer in `tags`."""

    ids: np.ndarray
    vectors: np.ndarray
    values: np.ndarray
    tags: np.ndarray


class Tile(NamedTuple):
    """A left and a right block from one group, with the indices of their marked pairs sorted by row."""

    group: int
    left: Block
    right: Block
    marked_rows: np.ndarray
    marked_columns: np.ndarray

    @property
    def shape(self) -> tuple[int, int]:
        """Row counts of the left and right blocks."""
        return len(self.left.ids), len(self.right.ids)

    def marked(self, rows: slice, columns: slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the marked pairs in a slice of the tile, relative to that slice."""
        span = slice(*np.searchsorted(self.marked_rows, [rows.start, rows.stop]))
        in_range = (self.marked_columns[span] >= columns.start) & (
            self.marked_columns[span] < columns.stop
        )
        return (
            self.marked_rows[span][in_range] - rows.start,
            self.marked_columns[span][in_range] - columns.start,
        )

    def part(self, row_mask: np.ndarray, column_mask: np.ndarray) -> "Tile":
        """Return the sub-tile selected by boolean masks over the left and right rows."""
        pair_mask = row_mask[self.marked_rows] & column_mask[self.marked_columns]
        row_indices = np.flatnonzero(row_mask)
        column_indices = np.flatnonzero(column_mask)
        return Tile(
            self.group,
            Block(*(field[row_indices] for field in self.left)),
            Block(*(field[column_indices] for field in self.right)),
            np.searchsorted(row_indices, self.marked_rows[pair_mask]),
            np.searchsorted(column_indices, self.marked_columns[pair_mask]),
        )


# Maps a tile to output chunks, each a sequence of equal-length columns. NaN is converted to null.
TileFunction = Callable[[Tile], Iterable[Sequence[np.ndarray]]]


def tile_groups(
    left: DataFrame,
    right: DataFrame,
    shape: TileShape,
    marks: DataFrame | None = None,
    max_groups: int | None = None,
) -> DataFrame:
    """Assign rows to tiles so that each left-right pair within a `group` occurs in exactly one tile.

    Both inputs have `group`, `id`, `vector` and optionally `value` and a tag in `partner`; they are scanned twice.
    `marks` lists pairs as `group`, `id` (left) and `partner` (right). Passing `max_groups` can avoid a shuffle.
    """
    grid_sizes = (
        _union_with_roles(left, right, None)
        .groupBy("group")
        .agg(
            F.ceil(count_if(col("role") == _LEFT) / shape.rows).alias("n_rows"),
            F.ceil(count_if(col("role") == _RIGHT) / shape.columns).alias("n_columns"),
        )
    )
    nonempty_grids = grid_sizes.where("n_rows > 0 AND n_columns > 0")
    if max_groups:
        nonempty_grids = broadcast_if_small(nonempty_grids, max_groups, row_bytes=48)
    return _replicate_to_tiles(
        lookup_join(
            _union_with_roles(left, right, marks), nonempty_grids, "group", "inner"
        )
    )


def find_large_groups(
    left: DataFrame, right: DataFrame, key: str, shape: TileShape
) -> DataFrame:
    """Return the `key` of each group that exceeds one tile on either side, checkpointed for repeated joins."""
    left_keys, right_keys = (
        df.groupBy(key).count().where(col("count") > limit).select(key)
        for df, limit in ((left, shape.rows), (right, shape.columns))
    )
    large_group_keys = checkpoint(left_keys.union(right_keys).distinct())
    return broadcast_if_small(large_group_keys, large_group_keys.count(), row_bytes=32)


def tile_small_groups(left: DataFrame, right: DataFrame) -> DataFrame:
    """Assign each group to one tile without a shuffle. Inputs must exclude the groups from `find_large_groups`."""
    return _tile_single_grid(_union_with_roles(left, right, None), 1, 1)


def tile_tables(
    left: DataFrame,
    n_left: int,
    right: DataFrame,
    n_right: int,
    shape: TileShape,
    marks: DataFrame | None = None,
) -> DataFrame:
    """Assign rows to tiles like `tile_groups`, for two tables with known row counts that form a single group."""
    cores = left.sparkSession.sparkContext.defaultParallelism
    n_columns = max(1, ceil(n_right / shape.columns))
    min_tile_rows = max(1, ceil(n_left / shape.rows))
    target_tile_count = ceil(min_tile_rows * n_columns / cores) * cores
    n_rows = max(
        min_tile_rows, min(target_tile_count // n_columns, n_left // _MIN_BLOCK_ROWS)
    )
    return _tile_single_grid(_union_with_roles(left, right, marks), n_rows, n_columns)


def tile_triangle(vectors: DataFrame, n_vectors: int, block_rows: int) -> DataFrame:
    """Tile the self-join of a table with a known row count, keeping only the upper-triangular tiles."""
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        1,
        ceil(n_vectors / block_rows),
        min(ceil(3 * sqrt(cores)), n_vectors // _MIN_BLOCK_ROWS),
    )
    return _tile_single_grid(
        _union_with_roles(vectors, vectors, None), n_blocks, n_blocks
    ).where("tile_row <= tile_column")


def map_tiles(
    tiled_df: DataFrame,
    tile_fn: TileFunction,
    schema: str,
    vectors: Vectors | None = None,
) -> DataFrame:
    """Distribute tiles round-robin across tasks and apply `tile_fn` to one tile at a time.

    If ids repeat across many groups, build the tiles without vectors and pass `vectors` here, so that a task
    receives each vector only once. Rows with no matching vector are dropped.
    """
    n_partitions = task_count(tiled_df.sparkSession)
    if vectors is not None:
        tiled_df = scratch_table(tiled_df.drop("vector"))
        # Rows are sorted after the vector join, which doubles the memory required.
        n_partitions = vectors.block_count(2 * tiled_df.count())
    column_names = StructType.fromDDL(schema).names
    tile_index = (
        F.hash("group").cast("bigint")
        + col("tile_row") * col("n_columns")
        + col("tile_column")
    )

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _to_batches(
            (chunk for tile in _to_tiles(batches) for chunk in tile_fn(tile)),
            column_names,
        )

    assigned_df = tiled_df.withColumn(
        BLOCK, pmod(tile_index, lit(n_partitions)).cast("int")
    )
    partitioned_df = assigned_df.repartitionById(n_partitions, BLOCK)
    if vectors is not None:
        partitioned_df = colocated_join(
            partitioned_df,
            vectors.keyed_by("id").in_blocks(
                build_routing_table(assigned_df, "id"), n_partitions
            ),
            ["id"],
        )
    return (
        partitioned_df.select(*_TILE_KEY_COLUMNS, "id", "partner", "value", "vector")
        .sortWithinPartitions(*_TILE_KEY_COLUMNS, "id")
        .mapInArrow(process_partition, schema)
    )


def _union_with_roles(
    left: DataFrame, right: DataFrame, marks: DataFrame | None
) -> DataFrame:
    defaults = {
        "group": "0L",
        "partner": "0L",
        "value": "0d",
        "vector": "CAST(array() AS array<double>)",
    }

    def tag_with_role(df: DataFrame, role: int) -> DataFrame:
        columns = (
            name if name in df.columns else f"{default} AS {name}"
            for name, default in defaults.items()
        )
        return df.selectExpr(f"{role} AS role", "CAST(id AS bigint) AS id", *columns)

    combined_df = tag_with_role(left, _LEFT).union(tag_with_role(right, _RIGHT))
    return (
        combined_df if marks is None else combined_df.union(tag_with_role(marks, _MARK))
    )


def _tile_single_grid(df: DataFrame, n_rows: int, n_columns: int) -> DataFrame:
    n_partitions = task_count(df.sparkSession)
    if n_rows * n_columns > 16 * n_partitions:
        # Each row is replicated many times, so repartition to avoid bottlenecking the write on a few input partitions.
        df = df.repartition(n_partitions)
    return _replicate_to_tiles(
        df.selectExpr("*", f"{n_rows}L AS n_rows", f"{n_columns}L AS n_columns")
    )


def _replicate_to_tiles(df: DataFrame) -> DataFrame:
    def explode_tile_indices(
        replicated_role: int, hash_key: str, count_col: str
    ) -> Column:
        hash_bucket = f"array(pmod(xxhash64({hash_key}), {count_col}))"
        return explode(
            expr(
                f"if(role = {replicated_role}, sequence(0L, {count_col} - 1), {hash_bucket})"
            )
        )

    tile_rows_df = df.withColumn(
        "tile_row", explode_tile_indices(_RIGHT, "id", "n_rows")
    )
    return tile_rows_df.withColumn(
        "tile_column",
        explode_tile_indices(_LEFT, f"if(role = {_MARK}, partner, id)", "n_columns"),
    )


def _to_runs(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Split a sorted batch into contiguous runs with the same tile and role."""
    keys = np.column_stack([batch[name].to_numpy() for name in _TILE_KEY_COLUMNS])
    ids, partners, values = (
        batch[name].to_numpy() for name in ("id", "partner", "value")
    )
    offsets = batch["vector"].offsets.to_numpy()
    flat_vectors = batch["vector"].values.to_numpy()
    boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
    for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
        *tile_key, role = keys[start].tolist()
        elements = flat_vectors[offsets[start] : offsets[end]]
        yield tile_key, role, (
            ids[start:end],
            partners[start:end],
            values[start:end],
            elements,
        )


def _to_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[Tile]:
    runs = (run for batch in batches if len(batch) for run in _to_runs(batch))
    for (group, _, _), tile_runs in groupby(runs, key=itemgetter(0)):
        columns_by_role = {
            role: [
                np.concatenate(chunks)
                for chunks in zip(*(columns for _, _, columns in role_runs))
            ]
            for role, role_runs in groupby(tile_runs, key=itemgetter(1))
        }
        if _LEFT not in columns_by_role or _RIGHT not in columns_by_role:
            continue
        left, right = (
            Block(ids, flat_vectors.reshape(len(ids), -1), values, tags)
            for ids, tags, values, flat_vectors in (
                columns_by_role[_LEFT],
                columns_by_role[_RIGHT],
            )
        )
        marked_rows = marked_columns = np.empty(0, dtype=np.intp)
        if _MARK in columns_by_role:
            ids, partners, _, _ = columns_by_role[_MARK]
            marked_rows = np.searchsorted(left.ids[:-1], ids)
            marked_columns = np.searchsorted(right.ids[:-1], partners)
            is_match = (left.ids[marked_rows] == ids) & (
                right.ids[marked_columns] == partners
            )
            marked_rows = marked_rows[is_match]
            marked_columns = marked_columns[is_match]
        yield Tile(group, left, right, marked_rows, marked_columns)


def _to_batches(
    chunks: Iterable[Sequence[np.ndarray]], names: list[str]
) -> Iterator[pa.RecordBatch]:
    def concat_chunks(buffer: list) -> pa.RecordBatch:
        return pa.record_batch(
            [
                pa.array(np.concatenate(column), from_pandas=True)
                for column in zip(*buffer)
            ],
            names,
        )

    buffer, n_buffered_rows = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_buffered_rows += len(chunk[0])
        if n_buffered_rows >= _OUTPUT_BATCH_ROWS:
            yield concat_chunks(buffer)
            buffer, n_buffered_rows = [], 0
    if n_buffered_rows:
        yield concat_chunks(buffer)
