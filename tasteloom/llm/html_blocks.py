"""Parsing of an HTML page into text blocks annotated with their markup context."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tag categories: containers group blocks, block-level tags end a block, void tags are empty, non-text tags show no prose.
_CONTAINER_TAGS = frozenset(
    "article aside body div footer form header main nav section td".split()
)
_BLOCK_LEVEL_TAGS = (
    _CONTAINER_TAGS
    | HEADING_TAGS
    | frozenset(
        "address blockquote caption center dd details dialog dl dt fieldset figcaption figure hgroup hr html legend li "
        "menu ol p pre summary table tbody tfoot th thead tr ul".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)

# Maps a start tag to the open elements it implicitly closes when their end tag is omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and class or id keywords that identify boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright disclaimer footer masthead menu modal nav navbar navigation newsletter notice pager pagination popup "
    "promo related replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Class names with these prefixes describe a layout or topic rather than boilerplate, e.g. "has-sidebar" or "tag-cookies".
_MODIFIER_CLASS_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")

_ATTR_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Page regions, ordered by how strongly the markup indicates article content.
PAGE, MAIN, ARTICLE = range(3)


@dataclass(frozen=True, slots=True)
class TextBlock:
    """The text between two block-level tags.

    `container` is the id of the enclosing container element, and `article` the id of the enclosing article, if any.
    The article id is negative when the article is nested in boilerplate, such as a teaser or a reader comment.
    """

    text: str
    link_chars: int
    tag: str
    container: int
    region: int
    article: int
    furniture: str | None


class _Element(NamedTuple):
    """An open element and the context it applies to its text, including context inherited from its ancestors."""

    tag: str = ""
    block_tag: str = ""
    container: int = 0
    region: int = PAGE
    article: int = 0
    furniture: str | None = None
    unseen: bool = False
    link: bool = False


def extract_text_blocks(html: str) -> list[TextBlock]:
    """Return the page's non-empty blocks in order, with character references decoded and whitespace collapsed."""
    parser = _TextBlockParser()
    # Browsers treat "<![" as the start of a comment, whereas the standard library parser may reject it.
    parser.feed(html.replace("<![", "<!_["))
    parser.close()
    parser.end_block()
    return parser.blocks


class _TextBlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[TextBlock] = []
        self._open = [_Element()]
        self._n_open = Counter()
        self._n_containers = 0
        self._parts = []
        self._link_chars = 0
        self._first = None
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br" and not self._open[-1].unseen:
            # Treat a single <br> as whitespace and two in a row as a paragraph break.
            if self._after_break:
                self.end_block()
            self._parts.append(" ")
            self._after_break = True
        elif tag in _BLOCK_LEVEL_TAGS and not self._open[-1].unseen:
            self.end_block()
            while (
                open_tag := self._open[-1].block_tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)
        elif tag == "a" and self._open[-1].tag == "a":
            self.handle_endtag("a")
        if tag not in _VOID_TAGS:
            self._open.append(self._element(tag, dict(attrs)))
            self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_LEVEL_TAGS and not self._open[-1].unseen:
            self.end_block()
        closed_tag = None
        while self._n_open[tag] and closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._n_open[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.unseen:
            return
        self._parts.append(data)
        if not data.isspace():
            self._first, self._after_break = self._first or element, False
            self._link_chars += len(" ".join(data.split())) if element.link else 0

    def end_block(self) -> None:
        if (element := self._first) and (
            text := " ".join("".join(self._parts).split())
        ):
            context = (
                element.block_tag,
                element.container,
                element.region,
                element.article,
                element.furniture,
            )
            self.blocks.append(TextBlock(text, self._link_chars, *context))
        self._parts, self._link_chars, self._first, self._after_break = (
            [],
            0,
            None,
            False,
        )

    def _element(self, tag: str, attrs: dict[str, str | None]) -> _Element:
        _, block_tag, container, region, article, boilerplate, hidden, in_link = (
            self._open[-1]
        )
        is_boilerplate = tag in _BOILERPLATE_TAGS or (
            tag == "header" and region == PAGE
        )
        if attrs:
            is_boilerplate = is_boilerplate or (
                tag not in ("html", "body") and _has_boilerplate_attrs(attrs, region)
            )
            hidden = (
                hidden
                or "hidden" in attrs
                or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style") or ""))
            )
        if tag in _CONTAINER_TAGS:
            container = self._n_containers = self._n_containers + 1
        if tag == "main" or attrs.get("role") == "main":
            region, boilerplate = max(region, MAIN), None
        elif is_boilerplate and tag in _BLOCK_LEVEL_TAGS:
            boilerplate = tag if boilerplate in (None, "form") else boilerplate
        elif is_boilerplate:
            hidden = True
        elif tag == "article":
            # Ignore an enclosing form, because some sites wrap the whole page in one.
            region = ARTICLE
            article = container if boilerplate in (None, "form") else -container
            boilerplate = None
        in_link = in_link or (tag == "a" and "href" in attrs)
        block_tag = tag if tag in _BLOCK_LEVEL_TAGS else block_tag
        return _Element(
            tag,
            block_tag,
            container,
            region,
            article,
            boilerplate,
            hidden or tag in _NON_TEXT_TAGS,
            in_link,
        )


def _has_boilerplate_attrs(attrs: dict[str, str | None], region: int) -> bool:
    names = f"{attrs.get('class') or ''} {attrs.get('id') or ''}".split()
    words = {
        word.lower()
        for name in names
        if not name.startswith(_MODIFIER_CLASS_PREFIXES)
        for word in _ATTR_WORD_PATTERN.findall(name)
    }
    is_page_header = (
        "header" in words
        and region == PAGE
        and words.isdisjoint({"article", "entry", "post"})
    )
    return (
        is_page_header
        or attrs.get("role") in _BOILERPLATE_ROLES
        or not words.isdisjoint(_BOILERPLATE_KEYWORDS)
    )
