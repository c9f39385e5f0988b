"""Document quality filtering based on text statistics and per-language n-gram perplexity bands."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    greatest,
    lit,
    log,
    pmod,
    sqrt,
    when,
    xxhash64,
)

from tasteloom.llm.arrays import (
    lengths_to_offsets,
    merge_spans,
    mix64,
    segment_indices,
    segment_sums,
    concat_ranges,
)
from tasteloom.llm.kneser_ney import train_models, with_log_likelihood
from tasteloom.llm.texts import (
    ALPHANUMERIC,
    NOT_SPACE,
    Texts,
    Words,
    byte_class,
    text_struct,
)
from tasteloom.primitives.joins import broadcast_if_small, lookup_join
from tasteloom.session import scratch_table

_REPEAT_NGRAM_SIZE = 5
_SYMBOLS = byte_class(rb"[#*$%&|<>]")
_WORD_CHAR_START_BYTES = byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]")

# Relative bin width of the log-scale histogram used to approximate quantiles.
_BIN_WIDTH = 0.001


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    Each language's band is centred on the median per-word log-perplexity of its documents, and is measured as a log
    ratio to that median. Its half-width is `band_spreads` interquartile ranges, with a floor of `min_band`. Short
    texts have higher variance, so the half-width grows by `short_text_slack` divided by the square root of the word
    count. Languages with fewer than `min_band_docs` documents have no band.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    order: int = 4
    band_spreads: float = 3.0
    min_band: float = 0.15
    short_text_slack: float = 3.0
    min_band_docs: int = 50


def text_counts() -> Column:
    """Return a struct of counts for each full `text`, all 0 if it is null or empty. Words split on ASCII whitespace.

    The fields are `n_words`, `word_chars` (characters in words), `n_symbols` (any of `#*$%&|<>`), `n_dup_lines`
    (non-blank lines that duplicate an earlier line), `n_repeat_words` (words covered by a 5-gram that repeats within
    the text) and `n_terms` (alphanumeric tokens).
    """

    def compute_counts(batch: pa.RecordBatch) -> list:
        texts = Texts.of(batch["text"])
        words = texts.words(NOT_SPACE)
        lines_per_text = (
            list(filter(bytes.strip, text.split(b"\n"))) for text in texts
        )
        return [
            words.counts,
            segment_sums(texts.matches(_WORD_CHAR_START_BYTES), texts.bounds),
            segment_sums(texts.matches(_SYMBOLS), texts.bounds),
            [len(lines) - len(set(lines)) for lines in lines_per_text],
            _count_repeated_words(words),
            np.diff(np.searchsorted(texts.runs(ALPHANUMERIC)[0], texts.bounds)),
        ]

    schema = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_terms long"
    return text_struct({"text": col("text")}, compute_counts, schema)


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Evaluate each `doc_id, text, lang` row against the quality rules.

    Returns `doc_id`, the text counts, `base_failed` (too short or too repetitive), `kept`, `log_perplexity` with its
    bounds `band_low` and `band_high`, and a `row_key`. The models are byte-level, but perplexity is normalised per
    alphanumeric token, so extra symbols penalise a text instead of diluting its score. Gibberish, noise and
    wrong-language text score above the band; filler scores below it.

    Texts are split by hash into two folds, with one Kneser-Ney model trained per language and fold. Scoring is
    out-of-fold, so neither a text nor its exact duplicates can leak into the model that scores it.

    A null or empty text fails the base rules and has no perplexity. A null `lang` is treated as a separate language.
    Duplicate rows and null ids are evaluated normally, other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(
        "doc_id",
        "text",
        xxhash64("lang").alias("language"),
        _row_key().alias("row_key"),
    )
    fold = pmod(F.hash("text"), lit(2))
    models = train_models(texts, xxhash64("language", fold), rules.order)
    scored = with_log_likelihood(texts, xxhash64("language", 1 - fold), models)
    with_counts = scratch_table(
        scored.withColumns(
            {"counts": text_counts(), "text_key": xxhash64("text")}
        ).drop("text")
    )
    n_terms = greatest("n_terms", lit(1))
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    metric_cols = {
        "base_failed": (col("n_words") < rules.min_words) | is_repetitive,
        "log_perplexity": -col("log_likelihood") / n_terms,
    }
    metrics = with_counts.select("*", "counts.*").withColumns(metric_cols)

    bands = scratch_table(_compute_perplexity_bands(metrics, rules))
    half_width = col("reach") + rules.short_text_slack / sqrt(n_terms)
    low = exp(col("median") - half_width)
    high = exp(col("median") + half_width)
    return lookup_join(
        metrics, broadcast_if_small(bands, bands.count(), 64), "language"
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
        ),
        (
            ~col("base_failed")
            & coalesce(col("log_perplexity").between(low, high), lit(True))
        ).alias("kept"),
        "log_perplexity",
        low.alias("band_low"),
        high.alias("band_high"),
        "row_key",
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `assess_quality`, preserving all columns."""
    rejected = scratch_table(
        assess_quality(docs, rules).filter(~col("kept")).select("row_key").distinct()
    )
    rejected = broadcast_if_small(rejected, rejected.count(), 32)
    return docs.join(rejected, _row_key() == rejected["row_key"], "left_anti")


def _row_key() -> Column:
    return xxhash64("doc_id", "text", "lang")


def _count_repeated_words(words: Words) -> np.ndarray:
    ngrams = words.shingles(_REPEAT_NGRAM_SIZE)
    _, inverse, counts = np.unique(
        ngrams.hashes ^ mix64(segment_indices(ngrams.counts)),
        return_inverse=True,
        return_counts=True,
    )
    starts = concat_ranges(words.bounds[:-1], ngrams.counts)[counts[inverse] > 1]
    starts, ends = merge_spans(starts, starts + _REPEAT_NGRAM_SIZE)
    covered = np.zeros(len(words.hashes), bool)
    covered[concat_ranges(starts, ends - starts)] = True
    return np.diff(lengths_to_offsets(covered)[words.bounds])


def _compute_perplexity_bands(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute each language's band `median` and `reach` (half-width) from a histogram of its deduplicated texts."""
    bin_value = (F.round(log("log_perplexity") / _BIN_WIDTH) * _BIN_WIDTH).alias(
        "value"
    )
    deduplicated = (
        metrics.filter(col("log_perplexity") > 0)
        .select("language", "text_key", bin_value)
        .distinct()
    )
    histogram = deduplicated.groupBy("language", "value").count()
    language_window = Window.partitionBy("language")
    cdf = F.sum("count").over(language_window.orderBy("value")) / F.sum("count").over(
        language_window
    )
    q1, median, q3 = (
        F.min(when(col("share") >= quantile, col("value")))
        for quantile in (0.25, 0.5, 0.75)
    )
    half_width = greatest(rules.band_spreads * (q3 - q1), lit(rules.min_band))
    return (
        histogram.withColumn("share", cdf)
        .groupBy("language")
        .agg(
            median.alias("median"),
            half_width.alias("reach"),
            F.sum("count").alias("n_docs"),
        )
        .filter(col("n_docs") >= rules.min_band_docs)
    )
