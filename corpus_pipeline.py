"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory of input tables.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, when

from tasteloom.llm.decontamination import drop_contaminated
from tasteloom.llm.near_duplicates import drop_near_duplicates
from tasteloom.llm.packing import pack_documents
from tasteloom.llm.pii import replace_personal_data
from tasteloom.llm.quality import drop_low_quality
from tasteloom.llm.queries import (
    read_corpus_table,
    get_surrogate_key,
    get_tokenizer_path,
)
from tasteloom.llm.texts import unique_column_name
from tasteloom.session import build_session, scratch_table, workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, too short, repetitive, or perplexity outliers."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Rows with no id or no words are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words match benchmark passages. Rows with no words are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with surrogates and recompute `n_chars` for modified texts. No rows are dropped."""
    replacements_col = unique_column_name(docs, "replacements")
    replaced = replace_personal_data(docs, get_surrogate_key(spark), replacements_col)
    n_chars = when(size(replacements_col) > 0, length("text")).otherwise(col("n_chars"))
    return replaced.withColumn("n_chars", n_chars).drop(replacements_col)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row, treating null text as empty, and return the segments of packed 1,024-token sequences."""
    return pack_documents(docs, get_tokenizer_path()).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("ngram_jaccard_join", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii", pseudonymise),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materialising each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    with workspace(spark) as materialize:
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir))
        return scratch_table(STAGES[-1][1](spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "data", help="folder with the Parquet tables documents and benchmark"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run_pipeline(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
