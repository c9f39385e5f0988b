"""Replace PII and secrets across a corpus with realistic, consistent surrogates."""

from collections.abc import Iterator
from functools import reduce
from itertools import compress, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    crc32,
    element_at,
    get,
    make_valid_utf8,
    octet_length,
    row_number,
    sha2,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tasteloom.llm.entities import DETECTORS, find_mentions
from tasteloom.llm.surrogates import generate_surrogate, render
from tasteloom.llm.texts import quote_identifier
from tasteloom.primitives.joins import broadcast_if_small
from tasteloom.session import Store, scratch_table, workspace

_MENTION_SCHEMA = "text_key long, text_check long, start long, end long, kind string, value string, written string"
_TEXT_KEYS = ["text_key", "text_check"]
_EDIT_BYTES = 128
_GENDERED_KINDS = ["female_name", "male_name"]


def replace_personal_data(
    docs: DataFrame, key: bytes | None = None, report_col: str = "replacements"
) -> DataFrame:
    """Pseudonymise `text` and record each replacement's `start`, `end`, `kind` and `surrogate` in `report_col`.

    Detects names, email and IP addresses, phone, card, account and social security numbers, and credentials.
    Each entity maps to one surrogate across the corpus regardless of formatting, which preserves referential
    integrity. Surrogates are unique within a kind and never collide with a real value in the corpus. A given name's
    gender is inferred from the whole corpus; if it is unknown or conflicting, the surrogate is gender-neutral. Spans
    are UTF-8 byte offsets into the original text.

    The secret `key` determines the surrogates. It defaults to a digest of all detected entities, which makes runs
    reproducible and cannot be derived without the original data.

    Texts without entities, including null and empty ones, are unchanged and have no replacements. Rows are matched
    on text alone, and all are preserved, including duplicates. Other columns pass through, except that an existing
    `report_col` is replaced.
    """
    with workspace(docs.sparkSession) as store:
        texts = docs.select(
            *_text_key_columns(docs), make_valid_utf8("text").alias("text")
        )
        mentions = _with_category(
            store(texts.mapInArrow(_detect_mentions, _MENTION_SCHEMA).distinct())
        )
        entities = store(_deduplicate_entities(mentions))
        surrogates = assign_surrogates(
            entities, key or _compute_entity_digest(entities), store
        )
        surrogate = arrow_udf(_render_surrogates, "string")(
            "written", "kind", "surrogate"
        )
        edits = scratch_table(
            mentions.drop("kind")
            .join(_with_category(surrogates), ["category", "value"])
            .withColumn("surrogate", surrogate)
            .groupBy(*_TEXT_KEYS)
            .agg(
                sort_array(
                    collect_list(struct("start", "end", "kind", "surrogate"))
                ).alias("replacements")
            )
        )
        n_bytes = (
            mentions.agg(F.sum(octet_length("written") + _EDIT_BYTES)).first()[0] or 0
        )

    edits = broadcast_if_small(edits, n_bytes, 1)
    joined = docs.join(
        edits,
        [
            key_col == edits[name]
            for key_col, name in zip(_text_key_columns(docs), _TEXT_KEYS)
        ],
        "left",
    )
    rewritten = coalesce(
        _apply_edits(docs["text"], edits["replacements"]), docs["text"]
    ).alias("text")
    output_cols = (name for name in docs.columns if name.lower() != report_col.lower())
    return joined.select(
        *(
            rewritten if name == "text" else docs[quote_identifier(name)]
            for name in output_cols
        ),
        coalesce(edits["replacements"], array()).alias(report_col),
    )


def assign_surrogates(entities: DataFrame, key: bytes, store: Store) -> DataFrame:
    """Assign each distinct `kind, value` a unique `surrogate` that does not collide with any real value.

    Each round generates a candidate for every unassigned entity. Candidates that match a real value or an already
    assigned surrogate are rejected. When candidates collide, the first entity in `kind, value` order gets the surrogate.
    """
    assigned = []
    pending = entities
    reserved = entities.select(col("value").alias("surrogate"))
    for attempt in count():

        @arrow_udf("string")
        def generate_candidates(kinds: pa.Array, values: pa.Array) -> pa.Array:
            candidates = [
                generate_surrogate(key, *entity, attempt)
                for entity in zip(kinds.to_pylist(), values.to_pylist())
            ]
            return pa.array(candidates, pa.string())

        available = pending.withColumn(
            "surrogate", generate_candidates("kind", "value")
        ).join(reserved, "surrogate", "left_anti")
        is_first = (
            row_number().over(Window.partitionBy("surrogate").orderBy("kind", "value"))
            == 1
        )
        assigned.append(
            store(
                available.withColumn("first", is_first)
                .filter("first")
                .select("kind", "value", "surrogate")
            )
        )
        pending = store(pending.join(assigned[-1], ["kind", "value"], "left_anti"))
        if pending.isEmpty():
            return reduce(DataFrame.union, assigned)
        reserved = reserved.union(assigned[-1].select("surrogate"))


def _text_key_columns(docs: DataFrame) -> list[Column]:
    return [
        xxhash64(docs["text"]).alias("text_key"),
        crc32(docs["text"]).alias("text_check"),
    ]


def _with_category(df: DataFrame) -> DataFrame:
    """Add a `category` column: the `kind`, with gendered name kinds mapped to `given_name`."""
    return df.withColumn(
        "category",
        when(df["kind"].isin(_GENDERED_KINDS), "given_name").otherwise(df["kind"]),
    )


def _deduplicate_entities(mentions: DataFrame) -> DataFrame:
    """Return one `kind, value` row per category and value, resolving gender across mentions."""
    has_female, has_male = (bool_or(col("kind") == kind) for kind in _GENDERED_KINDS)
    kind = (
        when(has_female == has_male, col("category"))
        .when(has_female, "female_name")
        .otherwise("male_name")
    )
    return (
        mentions.groupBy("category", "value")
        .agg(kind.alias("kind"))
        .select("kind", "value")
    )


def _detect_mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"].fill_null("")
        hint_matches = np.column_stack(
            [pc.match_substring_regex(texts, detector.hint) for detector in DETECTORS]
        )
        mentions = []
        for row in np.flatnonzero(hint_matches.any(axis=1)):
            text = texts[row].as_py()
            char_offset = 0
            byte_offset = 0
            for start, end, kind, value in find_mentions(
                text, compress(DETECTORS, hint_matches[row])
            ):
                char_offset, byte_offset = end, byte_offset + len(
                    text[char_offset:end].encode()
                )
                mentions.append(
                    (
                        row,
                        byte_offset - len(text[start:end].encode()),
                        byte_offset,
                        kind,
                        value,
                        text[start:end],
                    )
                )
        if mentions:
            rows, *columns = map(pa.array, zip(*mentions))
            names = [*_TEXT_KEYS, "start", "end", "kind", "value", "written"]
            yield pa.record_batch(
                [*batch.select(_TEXT_KEYS).take(rows).columns, *columns], names
            )


def _compute_entity_digest(entities: DataFrame) -> bytes:
    """Compute an order-independent 256-bit digest of all entities."""
    digest = sha2(concat_ws("\n", "kind", "value"), 256)
    words = (
        bit_xor(conv(substring(digest, start, 8), 16, 10).cast("long"))
        for start in range(1, 64, 8)
    )
    return repr(tuple(entities.agg(*words).first())).encode()


def _render_surrogates(
    written: pa.Array, kinds: pa.Array, surrogates: pa.Array
) -> pa.Array:
    return pa.array(
        map(render, written.to_pylist(), kinds.to_pylist(), surrogates.to_pylist()),
        pa.string(),
    )


def _apply_edits(text: Column, edits: Column) -> Column:
    """Apply the sorted `edits` to `text`, or return null if there are none."""

    def rewrite(text_bytes: Column) -> Column:
        def concat_gap_and_surrogate(edit: Column, index: Column) -> Column:
            prev_end = zeroifnull(get(edits, index - 1)["end"])
            return concat(
                substr(text_bytes, prev_end + 1, edit["start"] - prev_end).cast(
                    "string"
                ),
                edit["surrogate"],
            )

        suffix = substr(text_bytes, element_at(edits, -1)["end"] + 1).cast("string")
        return concat(
            array_join(transform(edits, concat_gap_and_surrogate), ""), suffix
        )

    # Bind the text to a lambda argument so it is cast to binary once rather than once per edit.
    return when(
        edits.isNotNull(),
        transform(array(make_valid_utf8(text).cast("binary")), rewrite)[0],
    )
