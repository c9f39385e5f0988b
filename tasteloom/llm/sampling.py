"""Deterministic, size-bounded stratified sampling of labelled texts for classifier training."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, octet_length, xxhash64

from tasteloom.llm.blocks import ROW_BYTES
from tasteloom.session import Store, task_count


def select_text_metadata(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """Select `columns` plus the text's hash (`text_key`) and byte `size` for each document with non-empty text."""
    size = octet_length("text") + ROW_BYTES
    return docs.filter(col("text") != "").select(
        *columns, xxhash64("text").alias("text_key"), size.alias("size")
    )


def sample_training_texts(
    docs: DataFrame, labelled_metadata: DataFrame, max_bytes: int, store: Store
) -> DataFrame:
    """Sample distinct `label, text_key, text` rows from `docs` using `labelled_metadata`, excluding null labels.

    The `max_bytes` budget is split evenly across labels. Each label takes whole texts in hash order until its budget is
    reached, so the sample exceeds `max_bytes` by less than one text per label. Only sampled texts are shuffled.
    """
    metadata = store(
        labelled_metadata.filter(col("label").isNotNull())
        .select("label", "text_key", "size")
        .distinct()
    )
    totals = store(
        metadata.groupBy("label").agg(
            F.sum("size").alias("n_bytes"), count("*").alias("n_texts")
        )
    )
    label_budget = max_bytes / max(1, totals.count())
    # Prefilter by hash to about twice the budget so that no window partition holds all of a label's texts.
    fraction = 2 * label_budget / col("n_bytes") + 32 / col("n_texts")
    candidates = metadata.join(totals, "label").filter(
        col("text_key") / 2.0**64 + 0.5 <= fraction
    )
    bytes_before = F.sum("size").over(
        Window.partitionBy("label").orderBy("text_key")
    ) - col("size")
    sampled_keys = (
        candidates.withColumn("before", bytes_before)
        .filter(col("before") < label_budget)
        .select("label", "text_key")
    )
    texts = (
        select_text_metadata(docs, "text")
        .join(broadcast(sampled_keys), "text_key")
        .select("label", "text_key", "text")
    )
    return store(
        texts.distinct().repartition(
            min(task_count(docs.sparkSession), max_bytes >> 20 or 1)
        )
    )
