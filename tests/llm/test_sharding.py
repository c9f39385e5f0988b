from collections import Counter, defaultdict
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from tasteloom.llm import queries
from tasteloom.llm.sharding import assign_shards, write_shards
from tasteloom.session import session_settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    generate_text,
    with_conflicting_columns,
)


def shard_sizes(rows):
    """Return the size of each shard in bytes, asserting that its slots are contiguous."""
    slots, sizes = defaultdict(list), Counter()
    for row in rows:
        slots[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return sizes


def test_splits_only_large_duplicate_groups_across_shards(spark):
    texts = [generate_text(0, 10)] * 2000 + [
        generate_text(1 + seed // 2, 10) for seed in range(4000)
    ]
    with session_settings(spark, {"spark.sql.shuffle.partitions": "20"}):
        sharded = assign_shards(make_documents(spark, texts), 5, tolerance=0.01)
    rows = sharded.collect()
    shards_by_text = defaultdict(set)
    sizes = shard_sizes(rows)
    assert sizes == pytest.approx(dict.fromkeys(range(5), sizes.total() / 5), rel=0.02)
    for row in rows:
        shards_by_text[row.text].add(row.shard)
    assert [
        text for text, shards in shards_by_text.items() if len(shards) > 1
    ] == texts[:1]
    assert [(row.shard, row.slot) for row in rows] == sorted(
        (row.shard, row.slot) for row in rows
    )
    assert (
        max(Counter(sharded.selectExpr("spark_partition_id()").collect()).values())
        < 2 * len(texts) / 20
    )
    assert collect_by_doc_id(
        assign_shards(make_documents(spark, texts).repartition(7), 5, tolerance=0.01)
    ) == collect_by_doc_id(sharded)


def test_assigns_shards_to_edge_case_rows(spark):
    rows = [*EDGE_CASE_TEXTS, "y" * 2_000_000, *[(None, None), (50, "twice")] * 3]
    actual = assign_shards(
        with_conflicting_columns(make_documents(spark, rows)), 8
    ).collect()
    assert len(actual) == len(rows) and set(shard_sizes(actual)) <= set(range(8))
    assert all(
        row.size == len((row.text or "").encode()) + 1
        and row.key == row.slice == "extra"
        for row in actual
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_documents(spark, []), 8).collect() == []


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        make_documents(spark, [generate_text(seed, 5) for seed in range(200)]),
        str(tmp_path / "shards"),
        2,
    )
    slots = [
        pq.read_table(tmp_path / f"shards/shard={shard}")["slot"].to_pylist()
        for shard in range(2)
    ]
    assert sum(map(len, slots)) == 200 and all(
        shard_slots == list(range(len(shard_slots))) for shard_slots in slots
    )


def test_sample_corpus_is_sharded_evenly_with_one_shuffle_and_no_python_udfs(
    spark, sample_folder, sample_texts
):
    sharded = queries.balanced_shards(spark, sample_folder)
    plan = sharded._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    rows = collect_by_doc_id(sharded)
    expected = {
        doc_id: (len(text.encode()) + 1, crc32(text.encode()), "bytes")
        for doc_id, text in sample_texts.items()
    }
    assert {doc_id: row[1:4] for doc_id, row in rows.items()} == expected
    sizes = shard_sizes(rows.values())
    assert sizes == pytest.approx(dict.fromkeys(range(8), sizes.total() / 8), rel=0.05)
