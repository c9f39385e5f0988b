"""Interpolated modified Kneser-Ney byte n-gram models (Chen and Goodman, 1998), trained with Spark.

In back-off form, a byte's log-probability is a sum of weights: one per known context preceding it and one per known
n-gram ending with it. Any number of models can therefore be stored as sorted arrays of hashes and weights, and a
text can be scored by summing lookups, wherever the arrays are stored. ASCII letters are lowercased first.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    crc32,
    element_at,
    explode,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    try_divide,
    when,
    xxhash64,
)

from tasteloom.llm.arrays import lengths_to_offsets, mix64, segment_sums, lookup_sorted
from tasteloom.llm.blocks import block_count, pack_binary, unpack_binary
from tasteloom.llm.texts import (
    Texts,
    dictionary_encode,
    ngram_suffixes,
    split_text_batches,
    text_struct,
    unique_column_name,
)
from tasteloom.primitives.joins import fits_broadcast, lookup_join
from tasteloom.session import scratch_table, task_count, workspace

_UNIFORM_LOG_PROB = -log(256)
_ENTRY_BYTES = 12
_LOOKUP_RESULT_SCHEMA = "block long, range long, weights binary"

# A batch slice is shared by several models, each of which scores its distinct n-grams once per slice.
_SLICE_BYTES = 4 << 20

# A task flushes its partial counts once it has buffered more than this many rows.
_MAX_PENDING = 1_000_000

# Each replica of a hash range serves about as many lookups as this many text blocks request in total.
_BLOCKS_PER_COPY = 4


@dataclass(frozen=True)
class NgramModels:
    """The sorted arrays of all models, stored as consecutive chunks in rows of `hashes, weights`."""

    arrays: DataFrame
    n_entries: int
    order: int


def train_models(docs: DataFrame, model: Column, order: int) -> NgramModels:
    """Train a byte n-gram model of `order` (1 to 7) for each value of the integer `model` column, on all its text.

    There is no sampling or pruning. Counts are pre-aggregated per task, so a frequent n-gram costs one row per task.
    """
    if not 1 <= order <= 7:
        raise ValueError("The order must be from 1 to 7.")
    texts = docs.select(model.alias("model"), "text")
    partial_counts = texts.mapInArrow(
        lambda batches: _count_ngrams(batches, order), "model long, gram long, n long"
    )
    with workspace(docs.sparkSession) as materialize:
        counts = {
            order: materialize(
                partial_counts.groupBy("model", "gram").agg(F.sum("n").alias("n"))
            )
        }
        for length in range(order - 1, 0, -1):
            counts[length] = (
                counts[length + 1]
                .groupBy("model", _ngram_suffix(length))
                .agg(count("*").alias("n"))
            )
        levels = (df.withColumn("length", lit(length)) for length, df in counts.items())
        entries = _compute_weights(
            materialize(
                _apply_discounting(materialize(reduce(DataFrame.union, levels)))
            ),
            order,
        )
        hashed_entries = materialize(
            entries.mapInArrow(_hash_entries, "hash long, weight float")
        )
        arrays = hashed_entries.orderBy("hash").mapInArrow(
            _to_array_batches, "hashes array<long>, weights array<float>"
        )
        return NgramModels(scratch_table(arrays), hashed_entries.count(), order)


def with_log_likelihood(
    docs: DataFrame, model: Column, models: NgramModels, block_bytes: int = _SLICE_BYTES
) -> DataFrame:
    """Add the `log_likelihood` (natural log) of each full text under the model selected by the `model` column.

    Null or empty texts get null. Untrained models fall back to a uniform distribution over bytes. The model arrays
    are broadcast if their entry count is small enough. Otherwise each block of about `block_bytes` of text fetches
    the entries it needs through a shuffle, with the same result.
    """
    if not fits_broadcast(models.arrays, models.n_entries, _ENTRY_BYTES):
        return _score_with_shuffle(docs, model, models, block_bytes)
    broadcast_arrays = docs.sparkSession.sparkContext.broadcast(
        _concat_model_chunks(models.arrays.toArrow())
    )
    order = models.order

    def score_batch(batch: pa.RecordBatch) -> list:
        return [_compute_log_likelihoods(batch, order, *broadcast_arrays.value)]

    score_struct = text_struct(
        {"text": col("text"), "model": model},
        score_batch,
        "log_likelihood double",
        block_bytes,
    )
    return docs.withColumn("log_likelihood", score_struct["log_likelihood"])


def _compute_log_likelihoods(
    batch: pa.RecordBatch | pa.Table,
    order: int,
    sorted_hashes: np.ndarray,
    weights: np.ndarray,
) -> pa.Array:
    """Score rows of `model, text` using the model entries in `sorted_hashes` and `weights`."""
    log_likelihood = np.full(len(batch), np.nan)
    for model_id, row_indices, texts in _group_by_model(batch):
        ngrams, ngram_indices = dictionary_encode(texts.byte_grams(order))
        log_probs = np.full(len(ngrams), _UNIFORM_LOG_PROB)
        for hashes in _entry_hashes(model_id, ngrams, order):
            distinct_hashes, hash_indices = dictionary_encode(hashes)
            log_probs += lookup_sorted(sorted_hashes, weights, distinct_hashes, 0)[
                hash_indices
            ]
        log_likelihood[row_indices] = segment_sums(
            log_probs[ngram_indices], texts.bounds, float
        )
    return pa.array(log_likelihood, from_pandas=True)


def _concat_model_chunks(pieces: pa.Table) -> list[np.ndarray]:
    """Concatenate model chunks into a hash array and a weight array, sorted by hash."""
    sorted_chunks = pieces.take(pc.sort_indices(pc.list_element(pieces["hashes"], 0)))
    return [
        pc.list_flatten(sorted_chunks[name]).to_numpy()
        for name in ("hashes", "weights")
    ]


def _group_by_model(
    batch: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray, Texts]]:
    """Yield each model id, as a one-element array, with the indices and lowercased texts of its non-empty rows."""
    model_ids = batch["model"].to_numpy()
    has_text = Texts.of(batch["text"]).lengths > 0
    for model_id in np.unique(model_ids[has_text]).reshape(-1, 1):
        row_indices = np.flatnonzero(has_text & (model_ids == model_id))
        yield model_id, row_indices, Texts.of(
            batch["text"].take(row_indices)
        ).ascii_lower()


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        sums = (
            pa.concat_tables(tables)
            .group_by(["model", "gram"], use_threads=False)
            .aggregate([("n", "sum")])
        )
        return sums.rename_columns({"n_sum": "n"}).to_batches(1 << 16)

    pending = []
    for batch in split_text_batches(batches, _SLICE_BYTES):
        for model_id, _, texts in _group_by_model(batch):
            ngrams, counts = np.unique(texts.byte_grams(order), return_counts=True)
            pending.append(
                pa.table(
                    {"model": model_id.repeat(len(ngrams)), "gram": ngrams, "n": counts}
                )
            )
        if sum(map(len, pending)) > _MAX_PENDING:
            yield from merge_counts(pending)
            pending = []
    if pending:
        yield from merge_counts(pending)


def _apply_discounting(counts: DataFrame) -> DataFrame:
    """Compute each n-gram's discounted probability (`kept`) and its context's `backoff` probability mass."""
    n1, n2, n3, n4 = (count_if(col("n") == k) for k in range(1, 5))

    def estimate_discount(k: int, n_k: Column, n_k_plus_1: Column) -> Column:
        # The closed form requires n-grams with each small count, which low orders and small corpora may lack.
        estimate = k - (k + 1) * try_divide(n1, n1 + 2 * n2) * try_divide(
            n_k_plus_1, n_k
        )
        return when((estimate > 0) & (estimate < k), estimate).otherwise(k / 2)

    discounts_by_count = array(
        estimate_discount(1, n1, n2),
        estimate_discount(2, n2, n3),
        estimate_discount(3, n3, n4),
    )
    discounts = counts.groupBy("model", "length").agg(
        discounts_by_count.alias("discounts")
    )
    discount = col("discounts")[least("n", lit(3)).cast("int") - 1]
    # Window partitions stay small because a context has at most 256 successors.
    context_window = Window.partitionBy("model", "length", shiftright("gram", 8))
    context_total = F.sum("n").over(context_window)
    return lookup_join(counts, discounts, ["model", "length"]).select(
        "model",
        "length",
        "gram",
        ((col("n") - discount) / context_total).alias("kept"),
        (F.sum(discount).over(context_window) / context_total).alias("backoff"),
        (col("gram") == F.min("gram").over(context_window)).alias("opens_context"),
    )


def _compute_weights(discounted: DataFrame, order: int) -> DataFrame:
    """Return rows of `model, kind, gram, weight`, where `kind` is the n-gram length, negated for context entries.

    An n-gram's weight is its gain over backing off: log(kept + backoff * lower) - log(backoff * lower).
    """
    contexts = discounted.where("opens_context").selectExpr(
        "model", "-length", "gram >> 8", "ln(backoff)"
    )
    entries, lower_order = [contexts], None
    for length in range(1, order + 1):
        level = discounted.where(col("length") == length).withColumn(
            "suffix", _ngram_suffix(length - 1)
        )
        level = (
            level.join(lower_order, ["model", "suffix"])
            if lower_order
            else level.withColumn("lower", lit(1 / 256))
        )
        entries.append(
            level.selectExpr(
                "model", "length", "gram", "log1p(kept / (backoff * lower))"
            )
        )
        lower_order = level.selectExpr(
            "model", "gram AS suffix", "kept + backoff * lower AS lower"
        )
    return reduce(DataFrame.union, entries).toDF("model", "kind", "gram", "weight")


def _ngram_suffix(length: int) -> Column:
    return col("gram").bitwiseAND(lit((1 << 8 * length) - 1).cast("long")).alias("gram")


def _hash_ngrams(
    model_id: np.ndarray, kind: np.ndarray | int, ngrams: np.ndarray
) -> np.ndarray:
    return mix64(
        mix64(mix64(model_id).view(np.int64) + kind).view(np.int64) + ngrams
    ).view(np.int64)


def _entry_hashes(
    model_id: np.ndarray, ngrams: np.ndarray, order: int
) -> Iterator[np.ndarray]:
    """Yield the hashes of all model entries that may contribute to the score of each of `ngrams`."""
    for length in range(1, order + 1):
        yield _hash_ngrams(model_id, length, ngram_suffixes(ngrams, length))
        yield _hash_ngrams(model_id, -length, ngram_suffixes(ngrams, length) >> 8)


def _hash_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = _hash_ngrams(
            *(batch[name].to_numpy() for name in ("model", "kind", "gram"))
        )
        yield pa.record_batch(
            {"hash": hashes, "weight": batch["weight"].cast(pa.float32())}
        )


def _to_array_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        list_arrays = [
            pa.ListArray.from_arrays([0, len(batch)], column)
            for column in batch.columns
        ]
        yield pa.record_batch(list_arrays, ["hashes", "weights"])


def _score_with_shuffle(
    docs: DataFrame, model: Column, models: NgramModels, block_bytes: int
) -> DataFrame:
    """Hash-partition the distinct texts into blocks and score each block with only the model entries it needs.

    The arrays are partitioned by hash range. A block sends each range one packed lookup request, so an n-gram is
    shuffled once per block regardless of its frequency. Ranges are replicated to limit the requests per replica.
    """
    order = models.order
    join_keys = [
        unique_column_name(docs, "text_key"),
        unique_column_name(docs, "text_check"),
    ]
    n_tasks = task_count(docs.sparkSession)
    n_blocks = max(n_tasks, block_count(docs, block_bytes))
    n_ranges = models.n_entries * _ENTRY_BYTES // block_bytes + 1
    n_replicas = -(-n_blocks // (_BLOCKS_PER_COPY * n_ranges))

    def build_requests(texts: pa.Table) -> pa.Table:
        required_hashes = _get_required_hashes(texts, order)
        range_ids, sizes = np.unique(
            ((required_hashes >> 32) + 2**31) * n_ranges >> 32, return_counts=True
        )
        block_ids = pa.repeat(texts["block"][0], len(range_ids))
        return pa.table(
            {
                "block": block_ids,
                "range": range_ids,
                "needed": pack_binary(required_hashes, lengths_to_offsets(sizes)),
            }
        )

    def score_block(texts: pa.Table, responses: pa.Table) -> pa.Table:
        model_subset = _get_required_hashes(texts, order), unpack_binary(
            responses.sort_by("range")["weights"], np.float32
        )
        return texts.select(join_keys).append_column(
            "log_likelihood", _compute_log_likelihoods(texts, order, *model_subset)
        )

    range_bounds = (
        shiftright((shiftright(element_at("hashes", index), 32) + 2**31) * n_ranges, 32)
        for index in (1, -1)
    )
    ranges = models.arrays.withColumn("range", explode(sequence(*range_bounds)))
    replicas = ranges.withColumn(
        "copy", explode(sequence(lit(0).cast("long"), lit(n_replicas - 1)))
    )

    keyed_docs = docs.withColumns(
        dict(zip(join_keys, [xxhash64(model, "text"), crc32("text")]))
    )
    distinct_texts = (
        keyed_docs.where(col("text") != "")
        .select(*join_keys, model.alias("model"), "text")
        .distinct()
    )
    texts_with_block = distinct_texts.withColumn(
        "block", pmod(join_keys[0], lit(n_blocks))
    )
    blocks = texts_with_block.repartition(n_tasks, "block").groupBy("block")
    requests = blocks.applyInArrow(
        build_requests, "block long, range long, needed binary"
    )
    requests_by_replica = requests.withColumn(
        "copy", col("block") % n_replicas
    ).groupBy("range", "copy")
    responses = requests_by_replica.cogroup(
        replicas.groupBy("range", "copy")
    ).applyInArrow(_lookup_weights, _LOOKUP_RESULT_SCHEMA)
    schema = f"{join_keys[0]} long, {join_keys[1]} long, log_likelihood double"
    scores = scratch_table(
        blocks.cogroup(responses.groupBy("block")).applyInArrow(score_block, schema)
    )
    return (
        keyed_docs.drop("log_likelihood")
        .join(scores, join_keys, "left")
        .drop(*join_keys)
    )


def _get_required_hashes(table: pa.Table, order: int) -> np.ndarray:
    """Return the sorted, distinct hashes of all entries that may be needed to score rows of `model, text`."""
    ngrams_by_model = (
        (model_id, dictionary_encode(texts.byte_grams(order))[0])
        for model_id, _, texts in _group_by_model(table)
    )
    hash_arrays = (
        dictionary_encode(hashes)[0]
        for model_id, ngrams in ngrams_by_model
        for hashes in _entry_hashes(model_id, ngrams, order)
    )
    return np.unique(np.concatenate([np.empty(0, np.int64), *hash_arrays]))


def _lookup_weights(requests: pa.Table, pieces: pa.Table) -> pa.Table:
    packed_hashes = Texts.of(requests["needed"])
    weights = lookup_sorted(
        *_concat_model_chunks(pieces), packed_hashes.data.view(np.int64), 0
    ).astype(np.float32)
    return requests.select(["block", "range"]).append_column(
        "weights", pack_binary(weights, packed_hashes.bounds // 8)
    )
