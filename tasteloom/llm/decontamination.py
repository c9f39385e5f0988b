"""Benchmark decontamination: detect and drop training documents that contain benchmark passages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from tasteloom.llm.positional_index import (
    build_index,
    find_phrases,
    list_indexed_documents,
)
from tasteloom.primitives.joins import broadcast_if_small, lookup_join
from tasteloom.session import scratch_table, workspace

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
    slop: int = 0,
) -> DataFrame:
    """Index the documents and search for every n-gram of `window_words` words from each benchmark `item_id, text`.

    For each row, returns `doc_id`, `n_words`, `n_hit` (words covered by any match), the sorted matching `item_ids`, and
    `contaminated` (true if there are hits and they cover at least `min_percent` of the words). An item shorter than
    `window_words` forms a single window. `slop` is the number of intervening words allowed within a match.

    Every input row gets a result, including duplicates and rows with a null id. Null text in either table counts as
    having no words. Items with a null id produce hits but are omitted from `item_ids`. Other columns are ignored, and
    either table may be empty.
    """
    items = benchmark.select(xxhash64("item_id").alias("phrase_id"), "item_id", "text")
    with workspace(docs.sparkSession) as materialize:
        index = materialize(build_index(docs))
        windows = materialize(_build_word_windows(items, window_words))
        matches = lookup_join(
            find_phrases(index, windows, materialize, slop),
            items.drop("text").distinct(),
            "phrase_id",
        )
        hits = matches.groupBy("segment", "entry").agg(
            _count_covered_positions(flatten(collect_set("spans"))).alias("n_hit"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        n_hit = zeroifnull("n_hit")
        return scratch_table(
            list_indexed_documents(index)
            .join(hits, ["segment", "entry"], "left")
            .select(
                "doc_id",
                "n_words",
                n_hit.alias("n_hit"),
                coalesce("item_ids", array()).alias("item_ids"),
                ((n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))).alias(
                    "contaminated"
                ),
            )
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop the rows that `measure_contamination` flags as contaminated, preserving all columns."""
    # Ids may be null or duplicated, so use a hash of id and text as the join key.
    row_key = xxhash64(docs["doc_id"], docs["text"])
    report = measure_contamination(
        docs.select(row_key.alias("doc_id"), "text"),
        benchmark,
        window_words,
        min_percent,
    )
    contaminated = report.filter("contaminated").select("doc_id")
    contaminated = broadcast_if_small(contaminated, contaminated.count(), 32)
    return docs.join(contaminated, row_key == contaminated["doc_id"], "left_anti")


def _build_word_windows(items: DataFrame, window_words: int) -> DataFrame:
    words = items.select(
        "phrase_id", regexp_extract_all("text", lit(_WORD_PATTERN), 0).alias("words")
    )
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    windows = transform(
        starts, lambda start: array_join(F.slice("words", start, window_words), " ")
    )
    return (
        words.filter(size("words") > 0)
        .select("phrase_id", explode(windows).alias("text"))
        .distinct()
    )


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions in the union of the half-open spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = greatest(acc["end"], span["end"])
        return struct(
            (acc["n"] + end - greatest(acc["end"], span["start"])).alias("n"),
            end.alias("end"),
        )

    initial_value = struct(
        lit(0).cast("long").alias("n"), lit(0).cast("long").alias("end")
    )
    return aggregate(sort_array(spans), initial_value, merge_span, lambda acc: acc["n"])
