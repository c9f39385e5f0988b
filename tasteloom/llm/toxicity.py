"""Toxicity scoring with two class-conditional Kneser-Ney word bigram models that share back-off counts.

Toxic and ordinary texts differ in only one or two words per hundred. With independently estimated models, sampling
noise in the remaining words would dominate that signal, so both models are derived from pooled counts. An n-gram's
count and back-off discount are split between the classes by its observed toxic rate only to the extent that there is
evidence that this rate is unusual. Rare and neutral n-grams use the prior rate and contribute equally to both classes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, make_valid_utf8, pmod

from tasteloom.llm.arrays import segment_sums, lookup_sorted
from tasteloom.llm.sampling import select_text_metadata, sample_training_texts
from tasteloom.llm.texts import (
    ALPHANUMERIC,
    Texts,
    split_text_batches,
    with_text_columns,
)
from tasteloom.session import workspace

_DISCOUNT = 0.75

# An n-gram is neutral if its class odds are within this factor of the prior odds. The margin allows for
# differences in language and topic distribution between the classes.
_NEUTRAL_ODDS = 3.0

# Log-likelihood ratio against the neutral hypothesis at which an n-gram's observed rate gets half the weight.
_EVIDENCE_THRESHOLD = 4.0

# Longer words are split into a stem and a suffix, so that inflections of the same insult share counts.
_STEM_BYTES = 5

_N_FOLDS = 3
_WORD_BITS = 31
_WORD_MASK = (1 << _WORD_BITS) - 1

# One n-gram order of both models: sorted n-grams, their discounted probabilities, sorted contexts and their back-off
# weights. The value arrays have one column for the ordinary class and one for the toxic class.
NgramLevel = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ToxicityModel:
    """Unigram and bigram levels, and the logistic calibration that maps a per-word log-likelihood ratio to a score."""

    levels: list[NgramLevel]
    midpoint: float = 0.0
    scale: float = 1.0


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_training_bytes: int = 16 << 20
) -> ToxicityModel:
    """Train on a `max_training_bytes` sample of the documents whose `toxic` label is 0 or 1.

    `max_training_bytes` also bounds the model size. Duplicate texts count once. The score is calibrated with 3-fold
    cross-validation on the same sample.
    """
    valid_labels = labels.select(
        "doc_id", col("toxic").cast("int").alias("label")
    ).filter("label IN (0, 1)")
    with workspace(docs.sparkSession) as materialize:
        sample = sample_training_texts(
            docs,
            select_text_metadata(docs, "doc_id").join(valid_labels, "doc_id"),
            max_training_bytes,
            materialize,
        )
        sample = sample.withColumn("fold", pmod("text_key", lit(_N_FOLDS)))
        counts = materialize(_count_continuations(sample))

        def fit_model(count_column: str) -> ToxicityModel:
            table = (
                counts.select("bigram", "label", count_column)
                .filter(col(count_column) > 0)
                .toArrow()
            )
            return ToxicityModel(
                estimate_ngram_levels(*(values.to_numpy() for values in table.columns))
            )

        out_of_fold = pa.concat_tables(
            score_toxicity(
                sample.filter(col("fold") == fold), fit_model(f"without_{fold}")
            )
            .selectExpr(
                "label", "toxic_log_likelihood - ordinary_log_likelihood AS ratio"
            )
            .toArrow()
            for fold in range(_N_FOLDS)
        )
        return ToxicityModel(
            fit_model("n").levels,
            *calibrate(*(values.to_numpy() for values in out_of_fold.columns)),
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `ordinary_log_likelihood` and `toxic_log_likelihood`, averaged over all words, and a `score` from 0 to 1.

    A score of 0.5 or more means toxic. A null text, or one without words, is equally likely under both classes
    and scores below 0.5, like any neutral text. Rows are scored independently, without a shuffle. Existing
    columns are preserved unless they share a name with an output column.
    """
    levels = docs.sparkSession.sparkContext.broadcast(model.levels)
    midpoint = model.midpoint
    scale = model.scale

    def score_batch(batch: pa.RecordBatch) -> list:
        bigrams, offsets = hash_word_bigrams(batch["text"])
        unique_bigrams, inverse = np.unique(bigrams, return_inverse=True)
        class_log_probs = np.log(
            compute_bigram_probabilities(levels.value, unique_bigrams)
        ).T
        n_words = np.maximum(np.diff(offsets), 1)
        ordinary, toxic = (
            segment_sums(log_probs[inverse], offsets, float) / n_words
            for log_probs in class_log_probs
        )
        return [
            ordinary,
            toxic,
            _logistic(np.arcsinh((toxic - ordinary - midpoint) / scale)),
        ]

    schema = "ordinary_log_likelihood double, toxic_log_likelihood double, score double"
    return with_text_columns(
        docs, {"text": make_valid_utf8("text")}, score_batch, schema
    )


def hash_word_bigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return bigrams of lowercased word hashes (previous word in the high bits, 0 at text start) and text offsets."""
    words = Texts.of(pc.utf8_lower(column)).words(ALPHANUMERIC, _STEM_BYTES)
    word_hashes = (words.hashes >> (64 - _WORD_BITS)).view(np.int64)
    return (
        _lag_within_segments(word_hashes, words.bounds) << _WORD_BITS | word_hashes,
        words.bounds,
    )


def estimate_ngram_levels(
    bigrams: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> list[NgramLevel]:
    """Estimate the unigram and bigram levels from per-class bigram counts. Unigrams use continuation counts."""
    return [
        _build_ngram_level(bigrams & _WORD_MASK, labels, np.ones(len(counts))),
        _build_ngram_level(bigrams, labels, counts),
    ]


def compute_bigram_probabilities(
    levels: list[NgramLevel], bigrams: np.ndarray
) -> np.ndarray:
    """Return the interpolated probability P(word | previous word) of each bigram under both classes."""
    probabilities = np.full((len(bigrams), 2), 2.0**-_WORD_BITS)
    for (ngrams, discounted, contexts, backoff), lookup_keys in zip(
        levels, (bigrams & _WORD_MASK, bigrams)
    ):
        probabilities *= lookup_sorted(contexts, backoff, lookup_keys >> _WORD_BITS, 1)
        probabilities += lookup_sorted(ngrams, discounted, lookup_keys, 0)
    return probabilities


def calibrate(labels: np.ndarray, ratios: np.ndarray) -> tuple[float, float]:
    """Return the positive log-likelihood ratio threshold that best separates the classes, and the logistic scale."""
    ordinary, toxic = (np.sort(ratios[labels == label]) for label in (0, 1))
    unique_ratios = np.unique(np.append(ratios[ratios > 0], 0))
    if len(unique_ratios) < 2 or not (len(ordinary) and len(toxic)):
        return 1.0, 1.0
    thresholds = (unique_ratios[1:] + unique_ratios[:-1]) / 2
    recall, false_positive_rate = (
        1 - np.searchsorted(class_ratios, thresholds) / len(class_ratios)
        for class_ratios in (toxic, ordinary)
    )
    # Ordinary texts far outnumber toxic ones, so the false positive rate is weighted more heavily than recall.
    midpoint = float(thresholds[np.argmax(recall - 4 * false_positive_rate)])
    return midpoint, midpoint / 10


def _count_continuations(sample: DataFrame) -> DataFrame:
    """Count distinct preceding words per `bigram` and `label`, in total (`n`) and with each fold held out.

    Counting contexts instead of occurrences, as Kneser-Ney does for its lower orders, prevents a passage duplicated
    across many documents from outweighing one that appears in a single document.
    """

    def extract_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            bigrams, offsets = hash_word_bigrams(batch["text"])
            metadata = {
                name: np.repeat(batch[name].to_numpy(), np.diff(offsets))
                for name in ("label", "fold")
            }
            yield pa.record_batch(
                {
                    "bigram": bigrams,
                    "before": _lag_within_segments(bigrams >> _WORD_BITS, offsets),
                    **metadata,
                }
            )

    trigrams = sample.mapInArrow(
        extract_trigrams, "bigram long, before long, label int, fold long"
    )
    distinct_trigrams = trigrams.groupBy("bigram", "before", "label").agg(
        F.min("fold").alias("first"), F.max("fold").alias("last")
    )
    fold_count_exprs = (
        f"int(count_if(first != {fold} OR last != {fold})) AS without_{fold}"
        for fold in range(_N_FOLDS)
    )
    return distinct_trigrams.groupBy("bigram", "label").agg(
        expr("int(count(*)) AS n"), *map(expr, fold_count_exprs)
    )


def _build_ngram_level(
    ngrams: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> NgramLevel:
    ngrams, ngram_idx = np.unique(ngrams, return_inverse=True)
    pooled_counts = np.bincount(ngram_idx, counts)
    toxic_counts = np.bincount(ngram_idx, counts * labels)
    prior = (toxic_counts.sum() + 1) / (pooled_counts.sum() + 2)
    toxic_fraction = np.full(len(ngrams), prior)
    is_repeated = pooled_counts > 1
    toxic_fraction[is_repeated] = _estimate_toxic_fraction(
        toxic_counts[is_repeated], pooled_counts[is_repeated], prior
    )
    contexts, context_idx = np.unique(ngrams >> _WORD_BITS, return_inverse=True)
    discounted = np.empty((len(ngrams), 2), np.float32)
    backoff = np.empty((len(contexts), 2), np.float32)
    for label, class_fraction in enumerate([1 - toxic_fraction, toxic_fraction]):
        totals = np.bincount(context_idx, pooled_counts * class_fraction)
        discounted[:, label] = (
            (pooled_counts - _DISCOUNT) * class_fraction / totals[context_idx]
        )
        backoff[:, label] = (
            np.bincount(context_idx, _DISCOUNT * class_fraction) / totals
        )
    return ngrams, discounted, contexts, backoff


def _estimate_toxic_fraction(
    toxic_counts: np.ndarray, pooled_counts: np.ndarray, prior: float
) -> np.ndarray:
    """Shrink each n-gram's observed toxic rate toward the prior, with less shrinkage for stronger evidence."""
    observed_rate = (toxic_counts + 0.01 * prior) / (pooled_counts + 0.01)
    neutral_bounds = (
        prior * odds / (prior * odds + 1 - prior)
        for odds in (1 / _NEUTRAL_ODDS, _NEUTRAL_ODDS)
    )
    neutral_rate = np.clip(observed_rate, *neutral_bounds)
    evidence = toxic_counts * np.log(observed_rate / neutral_rate) + (
        pooled_counts - toxic_counts
    ) * np.log((1 - observed_rate) / (1 - neutral_rate))
    weight = np.maximum(
        _logistic(evidence - _EVIDENCE_THRESHOLD) - _logistic(-_EVIDENCE_THRESHOLD), 0
    ) / _logistic(_EVIDENCE_THRESHOLD)
    return prior + weight * (observed_rate - prior)


def _lag_within_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    shifted = np.append(0, values)
    shifted[offsets] = 0
    return shifted[:-1]


def _logistic(values: np.ndarray | float) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
