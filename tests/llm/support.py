"""Synthetic documents and helpers for testing the corpus operators."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that the operators use for their output and temporary columns.
CONFLICTING_COLUMN_NAMES = (
    "block key _key slice size shard slot score label count row_key text_key replacements n_words kept segment leader "
    "component_id language model start end a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "a\x00b",
    "Ünï ÇØDE   漢字 😀   x",
    "12 34 !?",
    "x" * 3000,
]

ENGLISH_SYLLABLES = "th e an d ing er ou wh sh st re on".split()
FINNISH_SYLLABLES = "kä ää lla ssa mi nen ku ko yy tä pi ja".split()


def generate_text(
    seed: int, n_words: int, syllables: list[str] = ENGLISH_SYLLABLES
) -> str:
    """Generate `n_words` words of one to four random syllables each."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words in `text`."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_documents(spark: SparkSession, rows: list) -> DataFrame:
    """Create a documents DataFrame from texts (assigned IDs from 0) or `(doc_id, text[, lang])` tuples."""
    rows = [
        (*row, "en")[:3] if isinstance(row, tuple) else (doc_id, row, "en")
        for doc_id, row in enumerate(rows)
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with those used by the operators."""
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def collect_by_doc_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by `doc_id`, asserting that the IDs are unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}
