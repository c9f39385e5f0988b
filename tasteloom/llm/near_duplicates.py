"""An exact Jaccard self-join on word shingles using parity sketches, returned as connected components.

Documents that share a pigeonhole key are candidates, but a hot key may cover a third of the corpus, so candidate pairs
are never materialized. They are compared in bounded-size *tiles* instead, which emit only edges that merge components:

1. Each candidate's *leader* is the smallest id it shares a key with. Candidates are grouped by leader, and each group
   is split into slightly overlapping tiles. This links nearly all duplicates, at a cost linear in their number.
2. A *cross-component key* is one whose documents are still in different components. Documents that share such a key
   are compared in a second set of tiles, so no edge between components is missed.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tasteloom.functions.arrow import chunks
from tasteloom.llm.arrays import (
    lengths_to_offsets,
    is_run_start,
    segment_indices,
    segment_sums,
)
from tasteloom.llm.blocks import BLOCK_BYTES, Block, Blocks, pack_binary
from tasteloom.llm.parity_sketch import (
    Threshold,
    merge_component_labels,
    build_pigeonhole_keys,
)
from tasteloom.llm.texts import NOT_SPACE, Words, quote_identifier, release_memory
from tasteloom.primitives.components import connected_components
from tasteloom.primitives.joins import broadcast_if_small, lookup_join
from tasteloom.session import Store, scratch_table, task_count, workspace

_SKETCHED_SCHEMA = (
    "doc_id long, size long, largest_partner long, shingles binary, keys array<long>"
)

# Fixed weight added to each document's shingle count, which bounds a tile's document count as well as its bytes.
_DOCUMENT_OVERHEAD = 1000

# One in this many documents of a leader group is also assigned to another of the group's tiles.
_BRIDGE_DOC_STRIDE = 32


def find_near_duplicate_components(
    docs: DataFrame,
    similarity: float = 0.75,
    shingle_words: int = 5,
    tile_weight: int = 1_000_000,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    Text is split on ASCII whitespace, with ASCII letters lowercased. A document's shingle set is its distinct runs
    of `shingle_words` words, or a single shingle of all its words if it has fewer. Two documents are linked if the
    Jaccard similarity of their sets, computed on 64-bit hashes, is at least `similarity`. A tile holds about
    `tile_weight` shingles per side; this does not affect the result.

    Null or blank texts have no shingles and no edges. Rows with a null id are dropped. For duplicate ids, the
    lexicographically greatest text is used. Other columns are ignored, and empty input returns no rows.
    """
    threshold = Threshold.of(similarity)
    blocks = Blocks.deal(docs, block_bytes)
    with workspace(docs.sparkSession) as materialize:
        shingle_fn = partial(_build_shingle_sets, shingle_words)
        sketch_fn = partial(_sketch_block, threshold)
        sketches = materialize(
            blocks.map_with_frequencies(shingle_fn, sketch_fn, _SKETCHED_SCHEMA)
        )
        postings = materialize(_build_candidate_postings(sketches))
        candidates = materialize(
            postings.groupBy("doc_id", "size").agg(F.min("leader").alias("leader"))
        )
        leader_group_edges = _find_component_edges(
            _build_leader_group_tiles(candidates, tile_weight, materialize),
            sketches,
            threshold,
        )
        parent_mappings = [
            _broadcast_if_small(connected_components(leader_group_edges))
        ]

        group_members = _assign_tile_groups(
            _with_component_id(candidates, parent_mappings), tile_weight, materialize
        )
        cross_component_keys = materialize(
            _find_cross_component_keys(postings, group_members)
        )
        if not cross_component_keys.isEmpty():
            remaining_edges = _find_component_edges(
                _build_cross_component_tiles(
                    postings, _broadcast_if_small(cross_component_keys), group_members
                ),
                sketches,
                threshold,
            )
            parent_mappings.append(
                _broadcast_if_small(connected_components(remaining_edges))
            )
        return scratch_table(
            _with_component_id(
                sketches.select("doc_id", col("size").alias("n_shingles")),
                parent_mappings,
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Keep one full row, the one with the smallest id, per component from `find_near_duplicate_components`.

    Rows with a null id cannot be grouped and are kept. For duplicate ids, one row with the greatest text is kept.
    """
    components = find_near_duplicate_components(docs, similarity, shingle_words)
    near_duplicate_ids = components.filter("doc_id != component_id").select("doc_id")
    canonical_docs = docs.join(
        _broadcast_if_small(near_duplicate_ids), "doc_id", "left_anti"
    )
    columns = [quote_identifier(name) for name in docs.columns]
    repeated_ids = scratch_table(
        docs.select("doc_id")
        .dropna()
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
        .drop("count")
    )
    if repeated_ids.isEmpty():
        return canonical_docs.select(*columns)
    max_text_row = max_by(struct(*columns), coalesce("text", lit("")))
    deduplicated = (
        canonical_docs.join(repeated_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(max_text_row.alias("row"))
        .select("row.*")
    )
    return (
        canonical_docs.join(repeated_ids, "doc_id", "left_anti")
        .select(*columns)
        .union(deduplicated)
    )


def _build_shingle_sets(shingle_words: int, block: Block) -> tuple[Words, np.ndarray]:
    """Return each document's distinct shingle hashes in ascending order."""
    shingles = block.texts.ascii_lower().words(NOT_SPACE).shingles(shingle_words)
    for start, end in zip(shingles.bounds[:-1], shingles.bounds[1:]):
        shingles.hashes[start:end].sort()
    is_first = is_run_start(segment_indices(shingles.counts), shingles.hashes)
    shingle_sets = Words(
        shingles.hashes[is_first], lengths_to_offsets(is_first)[shingles.bounds]
    )
    return shingle_sets, shingle_sets.hashes


def _sketch_block(
    threshold: Threshold, block: Block, shingle_sets: Words, frequencies: np.ndarray
) -> pa.Table:
    """Return one sketch row per document. Documents with too few shared shingles to match get no shingles or keys."""
    sizes = shingle_sets.counts
    is_shared = frequencies > 1
    n_shared = segment_sums(is_shared, shingle_sets.bounds)
    can_link = threshold.can_link(sizes, n_shared)
    is_shared &= np.repeat(can_link, sizes)
    n_keys = np.zeros_like(sizes)
    keys, n_keys[can_link] = build_pigeonhole_keys(
        shingle_sets.hashes[is_shared],
        frequencies[is_shared],
        n_shared[can_link],
        sizes[can_link],
        threshold,
    )
    return pa.table(
        {
            "doc_id": block.ids,
            "size": sizes,
            "largest_partner": threshold.largest_partner(sizes, n_shared),
            "shingles": pack_binary(
                shingle_sets.hashes[is_shared], lengths_to_offsets(n_shared * can_link)
            ),
            "keys": pa.ListArray.from_arrays(lengths_to_offsets(n_keys), keys),
        }
    )


def _build_candidate_postings(sketches: DataFrame) -> DataFrame:
    """Return `key, doc_id, size, leader` postings for keys where a document may have a match of compatible size."""
    postings = sketches.select(
        explode("keys").alias("key"), "doc_id", "size", "largest_partner"
    )
    key_stats = postings.groupBy("key").agg(
        F.min("doc_id").alias("leader"),
        F.max("doc_id").alias("last"),
        F.min("size").alias("smallest"),
        F.max("largest_partner").alias("largest_wanted"),
    )
    joined = lookup_join(postings, key_stats.filter("leader != last"), "key", "inner")
    size_filtered = joined.filter(
        "largest_partner >= smallest AND size <= largest_wanted"
    )
    return size_filtered.select("key", "doc_id", "size", "leader")


def _build_leader_group_tiles(
    candidates: DataFrame, tile_weight: int, materialize: Store
) -> DataFrame:
    """Return `tile, doc_id, component_id` rows. Bridge documents connect a group's tiles in a tree rooted at its leader."""
    leader_groups = materialize(
        candidates.groupBy("leader").agg(_part_count(tile_weight).alias("n_parts"))
    )
    part = pmod(xxhash64("doc_id"), col("n_parts"))
    bridge_part = when(
        pmod(F.hash("doc_id"), lit(_BRIDGE_DOC_STRIDE)) == 0, shiftright(part, 4)
    ).otherwise(part)
    tile_ids = array_distinct(
        array(xxhash64("leader", part), xxhash64("leader", bridge_part))
    )
    assignments = lookup_join(
        candidates, _broadcast_if_small(leader_groups), "leader"
    ).select(explode(tile_ids).alias("tile"), "doc_id")
    leader_assignments = leader_groups.select(
        xxhash64("leader", lit(0).cast("long")), "leader"
    )
    return assignments.union(leader_assignments).withColumn(
        "component_id", col("doc_id")
    )


def _assign_tile_groups(
    candidates: DataFrame, tile_weight: int, materialize: Store
) -> DataFrame:
    """Add each document's tile group (`family`) and the group's number of tile-sized partitions (`n_parts`).

    A large component forms its own group, flagged by `is_component`. Other documents are grouped by leader.
    """
    component_flags = candidates.groupBy("component_id").agg(
        (_part_count(tile_weight // 8 + 1) > 1).alias("is_component")
    )
    flagged_candidates = lookup_join(
        candidates, _broadcast_if_small(materialize(component_flags)), "component_id"
    )
    group_key = when(col("is_component"), col("component_id")).otherwise(col("leader"))
    group_members = flagged_candidates.withColumn(
        "family", xxhash64("is_component", group_key)
    )
    tile_groups = materialize(
        group_members.groupBy("family").agg(_part_count(tile_weight).alias("n_parts"))
    )
    return _broadcast_if_small(
        materialize(
            lookup_join(group_members, _broadcast_if_small(tile_groups), "family").drop(
                "size", "leader"
            )
        )
    )


def _find_cross_component_keys(
    postings: DataFrame, group_members: DataFrame
) -> DataFrame:
    """Return a `key, other, n_other_parts` row per tile group for each key shared by multiple components."""
    labelled_postings = lookup_join(
        postings.select("key", "doc_id"), group_members, "doc_id"
    )
    component_bounds = F.min("component_id").alias("low"), F.max("component_id").alias(
        "high"
    )
    key_window = Window.partitionBy("key")
    return (
        labelled_postings.groupBy(
            "key", col("family").alias("other"), col("n_parts").alias("n_other_parts")
        )
        .agg(*component_bounds)
        .withColumn(
            "is_open", F.min("low").over(key_window) != F.max("high").over(key_window)
        )
        .filter("is_open")
        .select("key", "other", "n_other_parts")
    )


def _build_cross_component_tiles(
    postings: DataFrame, cross_component_keys: DataFrame, group_members: DataFrame
) -> DataFrame:
    """Return `tile, doc_id, component_id` rows that co-locate each pair of documents sharing a key across components.

    A tile pairs one partition from each of two tile groups. A document is replicated only to groups with which it
    directly shares a cross-component key, and a group flagged `is_component` is never paired with itself.
    """
    other_group = when(col("other").isNotNull(), struct("other", "n_other_parts"))
    groups_by_doc = (
        lookup_join(postings, cross_component_keys, "key")
        .groupBy("doc_id")
        .agg(collect_set(other_group).alias("met"))
    )
    part_key = xxhash64("family", pmod(xxhash64("doc_id"), col("n_parts")))
    other_part_key = xxhash64("other", "other_part")
    return (
        lookup_join(
            groups_by_doc.select("doc_id", inline("met")), group_members, "doc_id"
        )
        .filter("family != other OR NOT is_component")
        .withColumn(
            "other_part",
            explode(sequence(lit(0).cast("long"), col("n_other_parts") - 1)),
        )
        .withColumn(
            "tile",
            xxhash64(
                least(part_key, other_part_key), greatest(part_key, other_part_key)
            ),
        )
        .select("tile", "doc_id", "component_id")
    )


def _find_component_edges(
    tiles: DataFrame, sketches: DataFrame, threshold: Threshold
) -> DataFrame:
    """Return `node, parent` edges between components that are connected within a tile."""

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        release_memory()
        batch_chunks = (
            batch[row_slice].to_pydict()
            for batch in batches
            for row_slice in chunks(len(batch), 256)
        )
        rows = (row for chunk in batch_chunks for row in zip(*chunk.values()))
        edges = set()
        for _, tile_rows in groupby(rows, itemgetter(0)):
            _, labels, sizes, packed_shingles = zip(*tile_rows)
            shingle_sets = [
                np.frombuffer(shingles, np.uint64) for shingles in packed_shingles
            ]
            edges.update(
                zip(
                    labels,
                    merge_component_labels(
                        shingle_sets, np.array(sizes), np.array(labels), threshold
                    ).tolist(),
                )
            )
        yield pa.record_batch(
            list(np.array(list(edges), np.int64).reshape(-1, 2).T), ["node", "parent"]
        )

    tile_sketches = lookup_join(
        tiles, sketches.select("doc_id", "size", "shingles"), "doc_id", "inner"
    )
    partitioned = tile_sketches.repartition(
        task_count(tiles.sparkSession), "tile"
    ).sortWithinPartitions("tile", "doc_id")
    return partitioned.select("tile", "component_id", "size", "shingles").mapInArrow(
        find_partition_edges, "node long, parent long"
    )


def _part_count(tile_weight: int) -> Column:
    return ceil(F.sum(col("size") + _DOCUMENT_OVERHEAD) / tile_weight)


def _with_component_id(df: DataFrame, parent_mappings: list[DataFrame]) -> DataFrame:
    """Add each document's final `component_id` by applying the `node` to `parent` mappings in order."""
    df = df.withColumn("node", col("doc_id"))
    for mapping in parent_mappings:
        df = (
            lookup_join(df, mapping, "node")
            .withColumn("node", coalesce("parent", "node"))
            .drop("parent")
        )
    return df.withColumnRenamed("node", "component_id")


def _broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` is small enough. Expects a materialized table with a few integer columns."""
    return broadcast_if_small(df, df.count(), 96)
