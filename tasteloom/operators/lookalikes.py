"""Grouping of visually near-duplicate items, such as variants of the same garment."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, expr, min_by, xxhash64

from tasteloom.functions.arrow import chunks
from tasteloom.functions.scalars import RANKING_SCALE
from tasteloom.primitives.components import connected_components
from tasteloom.primitives.joins import lookup_join
from tasteloom.primitives.points import Points
from tasteloom.primitives.scorers import SIMILARITY
from tasteloom.primitives.search import SearchSettings
from tasteloom.primitives.selection import COLUMNS_PER_PRODUCT, ROWS_PER_PRODUCT
from tasteloom.primitives.tiles import Tile, TileShape, map_tiles, tile_groups
from tasteloom.primitives.vectors import Vectors
from tasteloom.session import checkpoint

_MIN_SAMPLED_CLUSTER_SIZE = 8


def find_lookalike_groups(
    vectors: Vectors,
    min_similarity: float = 0.99,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return the `group_id` (smallest id) and `group_size` of each id's connected component in the similarity graph.

    The search is exact. Identical vectors are deduplicated first, and only enough edges are kept to connect
    each component, so a garment with a million variants never produces a row per pair.
    """
    key = vectors.key
    hashed = checkpoint(vectors.frame.withColumn("digest", xxhash64("vector")))
    canonical = hashed.groupBy("digest").agg(
        F.min(key).alias("first_id"), min_by("vector", key).alias("first_vector")
    )
    node = expr(f"if(vector = first_vector, first_id, {key})")
    members = checkpoint(
        lookup_join(hashed, canonical, "digest").select(
            key, "vector", node.alias("node")
        )
    )
    distinct = members.filter(col(key) == col("node")).select(
        col(key).alias("id"), "vector"
    )
    points = Points(distinct, distinct.count(), vectors.dims)
    if not points.count:
        return members.selectExpr(key, "node AS group_id", "1L AS group_size")

    threshold = min_similarity - 0.5 / RANKING_SCALE
    tile = settings.tile or TileShape()
    shape = TileShape(tile.rows, min(tile.columns, COLUMNS_PER_PRODUCT))
    edges = _find_edges_in_cells(
        points, threshold, settings.cell_count(points.count), shape
    )

    with_roots = lookup_join(members, connected_components(edges), "node")
    grouped = with_roots.select(key, coalesce("parent", "node").alias("group_id"))
    return lookup_join(
        grouped,
        grouped.groupBy("group_id").agg(count("*").alias("group_size")),
        "group_id",
    )


def _find_edges_in_cells(
    points: Points, threshold: float, n_cells: int, shape: TileShape
) -> DataFrame:
    """Find edges by comparing each point only with the cells that could contain a match.

    Each cell has a sampled point as its anchor. If the sample shows a dense cluster around an anchor, nearby
    points are linked directly to it and are not compared with clustered points whose anchor is connected to
    their own. This handles a dense cluster of variants in linear time.
    """
    sample_ids, sample = points.sample_for_cells(n_cells)
    cells = SIMILARITY.cells(sample, n_cells)
    sample_cells = cells.locate(sample)
    anchor_indices = np.zeros(len(cells.axes), dtype=np.intp)
    anchor_indices[sample_cells] = np.arange(len(sample))
    anchors = sample[anchor_indices]
    n_anchors = len(anchor_indices)
    anchor_edges = np.nonzero(SIMILARITY.scores(anchors, anchors) >= threshold)
    root_ids = sample_ids[anchor_indices][
        _union_components(np.arange(n_anchors), *anchor_edges)
    ]

    def is_near_anchor(vectors: np.ndarray, cell: np.ndarray) -> np.ndarray:
        return (np.vecdot(vectors, anchors[cell]) + 1) / 2 >= threshold

    dense = (
        np.bincount(
            sample_cells[is_near_anchor(sample, sample_cells)], minlength=n_anchors
        )
        >= _MIN_SAMPLED_CLUSTER_SIZE
    )

    def assign_groups(vectors: np.ndarray) -> np.ndarray:
        """Return each point's cell index, offset by `n_anchors` if it is in a dense cluster around the anchor."""
        cell = cells.locate(vectors)
        return cell + n_anchors * (dense[cell] & is_near_anchor(vectors, cell))

    def get_candidate_groups(vectors: np.ndarray, groups: np.ndarray) -> np.ndarray:
        reachable = cells.reachable(vectors, np.full(len(vectors), threshold))
        connected = (groups >= n_anchors)[:, None] & (
            root_ids[groups % n_anchors, None] == root_ids
        )
        # Similarity is symmetric, so only search groups with an equal or higher index.
        return np.hstack([reachable, reachable & dense & ~connected]) & (
            np.arange(2 * n_anchors) >= groups[:, None]
        )

    routed = points.with_columns(
        group=points.label(assign_groups),
        root=points.label(lambda vectors: root_ids[cells.locate(vectors)]),
        visits=points.cells(get_candidate_groups, col("group")),
    )
    tiled = tile_groups(
        routed.withColumn("group", explode("visits")),
        routed,
        shape,
        max_groups=2 * n_anchors,
    )
    return _find_edges_in_tiles(tiled, threshold).union(
        routed.filter(col("group") >= n_anchors).select("id", "root")
    )


def _find_edges_in_tiles(tiled: DataFrame, threshold: float) -> DataFrame:
    """Return a minimal set of `node, parent` edges per tile that connects all pairs with similarity >= `threshold`."""

    def process_tile(tile: Tile) -> Iterator[tuple]:
        ids = np.union1d(tile.left.ids, tile.right.ids)
        left = np.searchsorted(ids, tile.left.ids)
        right = np.searchsorted(ids, tile.right.ids)
        roots = np.arange(len(ids))
        for chunk in chunks(len(left), ROWS_PER_PRODUCT):
            edge_mask = (
                SIMILARITY.scores(tile.left.vectors[chunk], tile.right.vectors)
                >= threshold
            )
            if np.count_nonzero(edge_mask) > len(ids):
                edge_mask &= roots[left[chunk], None] != roots[right]
            rows, columns = np.divmod(np.flatnonzero(edge_mask), len(right))
            roots = _union_components(roots, left[chunk][rows], right[columns])
        has_parent = ids != ids[roots]
        yield ids[has_parent], ids[roots][has_parent]

    return map_tiles(tiled, process_tile, "node bigint, parent bigint")


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge the components of indices `src[i]` and `dst[i]` using union-find, keeping the smallest root."""
    while (disjoint := roots[src] != roots[dst]).any():
        src = roots[src[disjoint]]
        dst = roots[dst[disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
