"""Main text extraction from web pages using two-pass, rule-based block classification (based on Pomikálek, 2011)."""

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from tasteloom.llm.html_blocks import HEADING_TAGS, PAGE, TextBlock, extract_text_blocks
from tasteloom.llm.texts import with_text_columns

# The most common function words in English, German, French and Spanish, two lines per language.
STOP_WORDS = frozenset("""
    a about after all an and are as at be been but by can for from had has have he her his i if in into is it its not
    of on or our she so than that the their there they this to was we were when which who will with would you
    aber als am an auch auf aus bei das dass dem den der des die ein eine einem einen einer er es für hat ich im in
    ist mit nach nicht noch nur oder sich sie sind über um und von vor war werden wie wir wird zu zum zur
    à au aux avec ce ces cette dans de des du elle en est et été il ils je la le les leur mais ne nous on ont ou par
    pas plus pour que qui sa se ses son sont sur un une vous
    a al como con cuando de del el ella en entre era es esta este fue ha la las le lo los más muy no o para pero por
    que se si sin sobre son su sus un una y ya
    """.split())

# Matches the heading of a reader comments section in the same languages.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(?i)(\d+ |readers?'? )?(comments|kommentare|commentaires|comentarios)( \(\d+\))?:?"
)
_SUBHEADING_TAGS = HEADING_TAGS - {"h1"}

# CONTENT and BOILERPLATE are final. SHORT (too short to classify) and PROBABLE (likely prose) depend on their neighbours.
CONTENT = "content"
BOILERPLATE = "boilerplate"
SHORT = "short"
PROBABLE = "probable"


@dataclass(frozen=True)
class BlockRules:
    """First-pass thresholds. Lengths are in characters; densities are fractions of words or characters."""

    stop_words: frozenset[str] = STOP_WORDS
    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.1
    high_stop_density: float = 0.2
    max_link_density: float = 0.3
    max_article_link_density: float = 0.6


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add a `text` column containing the article blocks of each page's `html`, one per line.

    The first pass classifies each block independently by length, stop word density and link density. The second
    resolves ambiguous blocks from their nearest neighbours with a final label. Markup is also used: menus, adverts,
    comments and similar elements are always boilerplate, and if a page marks up its article, the article's
    boundaries are treated as content.

    Rows are processed independently without a shuffle, so duplicates are preserved. Null or empty HTML and pages
    without content produce an empty string; malformed markup is parsed on a best-effort basis. Other columns are
    preserved, but an existing `text` column is overwritten.
    """

    def extract_batch(batch: pa.RecordBatch) -> list:
        return [
            [extract_page_text(html or "", rules) for html in batch["text"].to_pylist()]
        ]

    return with_text_columns(
        pages, {"text": make_valid_utf8("html")}, extract_batch, "text string"
    )


def extract_page_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Return the content blocks of a single page, joined by newlines."""
    blocks = _drop_comment_section(
        _select_main_article(
            [block for block in extract_text_blocks(html) if not block.furniture]
        )
    )
    region = max((block.region for block in blocks), default=PAGE)
    labels = [_classify_block(block, rules) for block in blocks]
    # If an article element has no prose but other blocks do, treat it as a teaser rather than the main article.
    prose_region = max(
        (block.region for block, label in zip(blocks, labels) if label == CONTENT),
        default=region,
    )
    if not any(block.region == region and block.tag == "h1" for block in blocks):
        region = prose_region
    region_blocks = [
        (block, label) for block, label in zip(blocks, labels) if block.region >= region
    ]
    return "\n".join(
        _select_content_by_context(
            region_blocks, BOILERPLATE if region == PAGE else CONTENT
        )
    )


def _select_main_article(blocks: list[TextBlock]) -> list[TextBlock]:
    """Of several article elements, keep only the page's own: the one with the headline, or else the longest."""
    articles_with_h1 = {block.article for block in blocks if block.tag == "h1"}
    lengths = Counter()
    for block in blocks:
        if block.article > 0 or (block.article and block.article in articles_with_h1):
            lengths[block.article] += len(block.text)
    main_article = max(
        lengths,
        key=lambda article: (
            article in articles_with_h1,
            article > 0,
            lengths[article],
        ),
        default=0,
    )
    return [block for block in blocks if block.article in (0, main_article)]


def _drop_comment_section(blocks: list[TextBlock]) -> list[TextBlock]:
    """Drop the reader comments subheading, if there is one, and all blocks after it."""
    return list(
        takewhile(
            lambda block: block.tag not in _SUBHEADING_TAGS
            or not _COMMENTS_HEADING_PATTERN.fullmatch(block.text),
            blocks,
        )
    )


def _classify_block(block: TextBlock, rules: BlockRules) -> str:
    length = len(block.text)
    in_article = block.region != PAGE
    if block.link_chars > length * (
        rules.max_article_link_density if in_article else rules.max_link_density
    ):
        return SHORT if in_article and block.tag == "h1" else BOILERPLATE
    if "©" in block.text and length <= rules.long_length and not in_article:
        return BOILERPLATE
    if length < rules.short_length:
        return SHORT
    words = block.text.lower().split()
    stop_density = sum(map(rules.stop_words.__contains__, words)) / len(words)
    if stop_density >= rules.high_stop_density and length > rules.long_length:
        return CONTENT
    if stop_density >= rules.low_stop_density:
        return PROBABLE
    return (
        SHORT
        if in_article or block.tag in ("p", "pre") or block.tag in HEADING_TAGS
        else BOILERPLATE
    )


def _select_content_by_context(
    labelled_blocks: Sequence[tuple[TextBlock, str]], boundary_label: str
) -> Iterable[str]:
    """Yield the text of blocks that have or inherit the content label. `boundary_label` applies beyond both ends."""
    if boundary_label == BOILERPLATE and all(
        label != CONTENT for _, label in labelled_blocks
    ):
        labelled_blocks = [
            (block, CONTENT if label == PROBABLE and block.tag == "p" else label)
            for block, label in labelled_blocks
        ]
    preceding = _forward_fill_labels(labelled_blocks, boundary_label)
    following = _forward_fill_labels(labelled_blocks[::-1], boundary_label)[::-1]
    for (block, label), *neighbours in zip(labelled_blocks, preceding, following):
        content_containers = [
            container
            for neighbour_label, container in neighbours
            if neighbour_label == CONTENT
        ]
        if label == PROBABLE:
            is_content = bool(content_containers)
        elif label == SHORT:
            # Between content and boilerplate, keep a block if it is the content's heading or shares its container.
            is_content_heading = (
                block.tag in HEADING_TAGS and neighbours[1][0] == CONTENT
            )
            is_content = (
                len(content_containers) == 2
                or is_content_heading
                or block.container in content_containers
            )
        else:
            is_content = label == CONTENT
        if is_content:
            yield block.text


def _forward_fill_labels(
    labelled_blocks: Sequence[tuple[TextBlock, str]], boundary_label: str
) -> list[tuple[str, int | None]]:
    """For each block, return the label and container of the nearest preceding block with a final label."""
    filled, last_final = [], (boundary_label, None)
    for block, label in labelled_blocks:
        filled.append(last_final)
        if label in (CONTENT, BOILERPLATE):
            last_final = (label, block.container)
    return filled
