"""Language identification using prediction by partial matching (Cleary and Witten, 1984; escapes from Moffat, 1990).

Each language has a tree of the byte contexts seen in its training texts. A byte is encoded in the longest context it
followed in training, with an escape cost for every longer known context. The statistics are not updated during
encoding, so each distinct n-gram is scored once. The predicted language is the one with the shortest code length.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tasteloom.llm.arrays import look_up, segment_sums, lookup_sorted
from tasteloom.llm.sampling import select_text_metadata, sample_training_texts
from tasteloom.llm.texts import (
    Texts,
    dictionary_encode,
    ngram_suffixes,
    split_text_batches,
    with_text_columns,
)
from tasteloom.session import workspace

UNDETERMINED = "und"

# One level of a context tree: sorted n-grams (context plus byte) with their code lengths, and sorted contexts with
# their escape costs, both in bits. A tree lists its levels by depth, starting from the empty context.
ContextTreeLevel = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A context tree per language, with contexts of up to `max_context` bytes."""

    trees: dict[str, list[ContextTreeLevel]]
    max_context: int


def train_language_model(
    docs: DataFrame, max_context: int = 4, max_training_bytes: int = 8 << 20
) -> LanguageModel:
    """Train on the `text` and `lang` columns of a sample of `max_training_bytes`, which also bounds the model size.

    Rows with a null `lang` or no text are ignored, and duplicate texts are counted once.
    """
    if not 0 <= max_context <= 6:
        raise ValueError("max_context must be from 0 to 6.")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            for label in batch["label"].unique():
                texts = Texts.of(batch["text"].filter(pc.equal(batch["label"], label)))
                ngrams, counts = np.unique(
                    texts.byte_grams(max_context + 1), return_counts=True
                )
                yield pa.record_batch(
                    {"lang": pa.repeat(label, len(ngrams)), "gram": ngrams, "n": counts}
                )

    with workspace(docs.sparkSession) as materialize:
        sample = sample_training_texts(
            docs,
            select_text_metadata(docs, col("lang").alias("label")),
            max_training_bytes,
            materialize,
        )
        partial_counts = sample.mapInArrow(
            count_ngrams, "lang string, gram long, n long"
        )
        total_counts = (
            partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
        )
    trees = {}
    for lang in sorted(total_counts["lang"].unique().to_pylist()):
        lang_counts = total_counts.filter(pc.equal(total_counts["lang"], lang))
        trees[lang] = build_context_tree(
            lang_counts["gram"].to_numpy(), lang_counts["n"].to_numpy(), max_context
        )
    return LanguageModel(trees, max_context)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, its posterior probability `score` under a uniform prior, and the full text's `code_bits`.

    If a text is null or has no letters, or the model has no languages, the result is `und` with a score of 0 and
    null `code_bits`. Ties are broken alphabetically by language. Rows are processed independently without a shuffle.
    Existing columns are preserved unless they share a name with an output column.
    """
    broadcast_trees = docs.sparkSession.sparkContext.broadcast(
        list(model.trees.values())
    )
    languages = np.array([*model.trees, UNDETERMINED])
    order = model.max_context + 1

    def predict_batch(batch: pa.RecordBatch) -> list:
        texts = Texts.of(batch["text"])
        ngrams, ngram_indices = dictionary_encode(texts.byte_grams(order))
        bits = [
            segment_sums(
                compute_code_lengths(tree, ngrams)[ngram_indices],
                texts.bounds,
                np.float64,
            )
            for tree in broadcast_trees.value
        ]
        is_classifiable = batch["has_letter"].fill_null(False).to_numpy(
            zero_copy_only=False
        ) & bool(bits)
        bits = np.array(bits or [np.zeros(len(batch))])
        posterior = 1 / np.exp2(bits.min(axis=0) - bits).sum(axis=0)
        best_indices = np.where(is_classifiable, bits.argmin(axis=0), -1)
        return [
            languages[best_indices].tolist(),
            posterior * is_classifiable,
            pa.array(bits.min(axis=0), mask=~is_classifiable),
        ]

    inputs = {"text": col("text"), "has_letter": col("text").rlike(r"\p{L}")}
    return with_text_columns(
        docs, inputs, predict_batch, "lang_pred string, score double, code_bits double"
    )


def build_context_tree(
    max_order_ngrams: np.ndarray, counts: np.ndarray, max_context: int
) -> list[ContextTreeLevel]:
    """Build a context tree from the counts of n-grams of `max_context + 1` bytes.

    A context's escape count is its number of distinct successors. After an escape, those successors are excluded from
    the next shorter context. This scales the remaining probabilities equally, so the factor is folded into the escape.
    """
    # Below the empty context, fall back to a uniform distribution over bytes.
    levels = []
    lower_order_ngrams = np.array([0])
    lower_order_probs = np.array([1 / 256])
    for depth in range(max_context + 1):
        ngrams, ngram_indices = np.unique(
            ngram_suffixes(max_order_ngrams, depth + 1), return_inverse=True
        )
        ngram_counts = np.bincount(ngram_indices, counts)
        contexts, context_indices, n_successors = np.unique(
            ngrams >> 8, return_inverse=True, return_counts=True
        )
        totals = np.bincount(context_indices, ngram_counts) + n_successors
        suffix_probs = lookup_sorted(
            lower_order_ngrams, lower_order_probs, ngram_suffixes(ngrams, depth), 0
        )
        remaining_mass = np.maximum(
            1 - np.bincount(context_indices, suffix_probs), np.finfo(float).tiny
        )
        lower_order_ngrams = ngrams
        lower_order_probs = ngram_counts / totals[context_indices]
        levels.append(
            (
                ngrams,
                -np.log2(lower_order_probs),
                contexts,
                -np.log2(n_successors / totals / remaining_mass),
            )
        )
    return levels


def compute_code_lengths(
    tree: list[ContextTreeLevel], ngrams: np.ndarray
) -> np.ndarray:
    """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
    bits = np.zeros(len(ngrams))
    unmatched_indices = np.arange(len(ngrams))
    for depth, (known_ngrams, ngram_bits, contexts, escape_bits) in reversed(
        list(enumerate(tree))
    ):
        suffixes = ngram_suffixes(ngrams[unmatched_indices], depth + 1)
        found, positions = look_up(known_ngrams, suffixes)
        bits[unmatched_indices[found]] += ngram_bits[positions]
        unmatched_indices = unmatched_indices[~found]
        bits[unmatched_indices] += lookup_sorted(
            contexts, escape_bits, suffixes[~found] >> 8, 0
        )
    bits[unmatched_indices] += 8
    return bits
