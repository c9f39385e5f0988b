"""Queries that run each corpus operator with its production settings on the full tables in a data directory."""

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from tasteloom.llm.decontamination import measure_contamination
from tasteloom.llm.html_extraction import extract_main_text
from tasteloom.llm.language_id import identify_language, train_language_model
from tasteloom.llm.near_duplicates import find_near_duplicate_components
from tasteloom.llm.packing import pack_documents
from tasteloom.llm.pii import replace_personal_data
from tasteloom.llm.quality import assess_quality
from tasteloom.llm.sharding import assign_shards
from tasteloom.llm.substring_dedup import remove_repeated_passages
from tasteloom.llm.toxicity import score_toxicity, train_toxicity_model

# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_SETTING = "spark.tasteloom.surrogate.secret"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark` or `pages` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path to the byte-level tokenizer in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )


def get_surrogate_key(spark: SparkSession) -> bytes | None:
    """Return the secret key for PII surrogates from the session config, or None if unset."""
    return spark.conf.get(SURROGATE_KEY_SETTING, "").encode() or None


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on two thirds of them and holding out the rest for evaluation."""
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", _fold_id(3) == 1)
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "code_bits"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, training on 80% of the labels and holding out the rest for evaluation."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _fold_id(5) == 0
    model = train_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "toxic_log_likelihood",
        "ordinary_log_likelihood",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return each chunk with a checksum of its token ids."""
    chunks = pack_documents(read_corpus_table(spark, data_dir), get_tokenizer_path())
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def _word_ngrams_sql(table: str, key: str, word_pattern: str, ngram_size: int) -> str:
    """Build DuckDB SQL for each word's position (`place`) and the n-gram (`run`) of up to `ngram_size` words it starts."""
    words = f"regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '{word_pattern}')"
    return f"""
        SELECT {key}, place, list(word) OVER ahead AS run
        FROM (
            SELECT {key}, unnest(words) AS word, unnest(range(len(words))) AS place
            FROM (SELECT DISTINCT {key}, {words} AS words FROM {table})
        )
        WINDOW ahead AS (PARTITION BY {key} ORDER BY place ROWS BETWEEN CURRENT ROW AND {ngram_size - 1} FOLLOWING)
    """


NEAR_DUPLICATE_GROUPS_SQL = f"""
    WITH RECURSIVE runs AS ({_word_ngrams_sql("documents", "doc_id", r"[^\x20\x09-\x0D]+", 5)}),
    sets AS (SELECT DISTINCT doc_id, array_to_string(run, ' ') AS shingle FROM runs WHERE len(run) = 5 OR place = 0),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM sets),
    links AS (
        SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
    ),
    reached AS (
        SELECT doc_id, doc_id AS one FROM documents WHERE doc_id IS NOT NULL
        UNION SELECT doc_id, other FROM reached JOIN links USING (one)
    )
    SELECT doc_id, coalesce(size, 0) AS n_shingles, min(one) AS component_id
    FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id) GROUP BY ALL
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 0.75."""
    return find_near_duplicate_components(read_corpus_table(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 50-byte substring that occurs in an earlier document and report per-document results."""
    n_removed = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return remove_repeated_passages(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

BENCHMARK_CONTAMINATION_SQL = f"""
    WITH runs AS ({_word_ngrams_sql("documents", "doc_id", _TERM_PATTERN, 13)}),
    windows AS (
        SELECT item_id, run AS phrase FROM ({_word_ngrams_sql("benchmark", "item_id", _TERM_PATTERN, 13)})
        WHERE len(run) = 13 OR place = 0
    ),
    phrases AS (
        SELECT doc_id, place, run[1:width] AS phrase FROM runs, (SELECT DISTINCT len(phrase) AS width FROM windows)
    ),
    hit_words AS (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + len(phrase))) AS hit
        FROM phrases JOIN windows USING (phrase)
    ),
    hits AS (
        SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
            string_agg(DISTINCT item, ',' ORDER BY item) AS items
        FROM hit_words GROUP BY doc_id
    ),
    lengths AS (SELECT doc_id, count(*) AS n_words FROM runs GROUP BY doc_id)
    SELECT doc_id, coalesce(n_words, 0) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
        sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * n_hit >= n_words, false) AS contaminated
    FROM documents LEFT JOIN lengths USING (doc_id) LEFT JOIN hits USING (doc_id)
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 13-gram overlap with the benchmark and the items it matches."""
    report = measure_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from every web page."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII and secrets in every document with surrogates."""
    docs = replace_personal_data(
        read_corpus_table(spark, data_dir), get_surrogate_key(spark)
    )
    return docs.select(
        "doc_id",
        "text",
        size("replacements").cast("long").alias("n_replacements"),
        "replacements",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all documents to eight shards balanced by byte size. Adding a shard incrementally is not supported."""
    docs = read_corpus_table(spark, data_dir).withColumn(
        "text_crc32", crc32(coalesce("text", lit("")))
    )
    return assign_shards(docs, 8).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess every document using its text statistics and its perplexity relative to others in the same language."""
    return assess_quality(read_corpus_table(spark, data_dir)).drop("row_key")


def _fold_id(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
