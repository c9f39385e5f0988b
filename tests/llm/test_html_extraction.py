import re
from html import unescape

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tasteloom.llm import queries
from tasteloom.llm.html_extraction import extract_main_text, extract_page_text
from tests.llm.support import with_conflicting_columns

LONG_TEXT = " ".join(
    ["The river rose in the night and the people of the town went up to the hills."] * 3
)
MEDIUM_TEXT = (
    "It was the third time in a year that the water had come up to the old bridge."
)
KEYWORDS = " ".join(["shoes boots sandals trainers slippers"] * 7)
NAV_LINKS_HTML = '<div><a href="/a">Home</a> | <a href="/b">About the site</a></div>'
HTML_FRAGMENTS = [
    " ",
    *'< > </ <! <![ <!-- <? & &# &#x110000; " = / p a li br article script x'.split(),
]

PAGES = {
    "a short block between content": (
        f"<div>{LONG_TEXT}</div><div>So.</div><div>{LONG_TEXT}</div>",
        [LONG_TEXT, "So.", LONG_TEXT],
    ),
    "a short block between boilerplate": (
        f"{NAV_LINKS_HTML}<div>Sign in</div>{NAV_LINKS_HTML}<div>{LONG_TEXT}</div>",
        [LONG_TEXT],
    ),
    "a short block at the border": (
        f"<div><p>{LONG_TEXT}<p>The end.</div><div>Print</div>{NAV_LINKS_HTML}",
        [LONG_TEXT, "The end."],
    ),
    "a heading before content": (
        f"{NAV_LINKS_HTML}<h1>Flood</h1><div>{LONG_TEXT}</div><h3>More</h3>{NAV_LINKS_HTML}",
        ["Flood", LONG_TEXT],
    ),
    "probable prose": (
        f"{NAV_LINKS_HTML}<div>{MEDIUM_TEXT}</div>{NAV_LINKS_HTML}<div>{LONG_TEXT}</div><div>{MEDIUM_TEXT}</div>",
        [LONG_TEXT, MEDIUM_TEXT],
    ),
    "no stop words": (
        f"<div>{LONG_TEXT}</div><div>{KEYWORDS}</div><div>{LONG_TEXT}</div>",
        [LONG_TEXT, LONG_TEXT],
    ),
    "linked prose": (
        f'<p><a href="/">{LONG_TEXT}</a></p><p>{LONG_TEXT[:-6]}<a href="/">hills</a>.</p>',
        [LONG_TEXT],
    ),
    "furniture that reads like prose": (
        f'<header>{LONG_TEXT}</header><div class="cookieNotice">{LONG_TEXT}</div><p>{LONG_TEXT}</p><aside>{LONG_TEXT}</aside>'
        f'<form>{LONG_TEXT}</form><section id="comments"><article>{LONG_TEXT}</article></section><footer>{LONG_TEXT}</footer>',
        [LONG_TEXT],
    ),
    "a marked article": (
        f'<body class="sidebar"><p>{LONG_TEXT}</p><article><header><h1>Sale</h1></header><p class="ad">{LONG_TEXT}'
        f"<p>{KEYWORDS}<ul><li>One<li>Two</ul></article>",
        ["Sale", KEYWORDS, "One", "Two"],
    ),
    "several article elements": (
        f'<div class="content-sidebar"><article><h1>Own</h1><p>Yes.<article>{LONG_TEXT}</article></article></div>'
        f"<article>{LONG_TEXT}</article>",
        ["Own", "Yes."],
    ),
    "a teaser beside unmarked prose": (
        f"<div>{LONG_TEXT}</div>{NAV_LINKS_HTML}<article>Read on</article>",
        [LONG_TEXT],
    ),
    "comments under a heading": (
        f"<p>{LONG_TEXT}<div><h3>2 Comments</h3><p>{LONG_TEXT}</div>",
        [LONG_TEXT],
    ),
    "a page inside a form": (
        f"<form><nav>Menu</nav><article>{MEDIUM_TEXT}</article></form>",
        [MEDIUM_TEXT],
    ),
    "unseen text": (
        '<title>T</title><article>a<script>x="</p>"</script><style>p{}</style><!-- <p>c --><i hidden>d</i>b</article>',
        ["ab"],
    ),
    "references and white space": (
        '<ARTICLE><P title="a>b"> 1 &lt;\n 2&nbsp;&amp;amp; <b>caf&#233;</b>s<br>x<br> <br>y &copy z',
        ["1 < 2 &amp; cafés x", "y © z"],
    ),
    "nothing but boilerplate": (f"{NAV_LINKS_HTML}<div>© Someone</div>", []),
}


@pytest.mark.parametrize("case", PAGES)
def test_extracts_content_blocks_and_drops_boilerplate(case):
    html, expected_blocks = PAGES[case]
    assert extract_page_text(html) == "\n".join(expected_blocks)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_malformed_html(parts):
    assert all(
        line == " ".join(line.split())
        for line in extract_page_text("<article>" + "".join(parts)).split("\n")
    )


def test_handles_null_empty_and_deeply_nested_html(spark):
    nested_html = "<article>" + "<div><b>" * 20_000 + f"<p>{MEDIUM_TEXT}" * 20_000
    pages = spark.createDataFrame(
        [(html, "old") for html in (None, "", "<p>", nested_html, nested_html)],
        "html string, text string",
    )
    texts = [
        row.text for row in extract_main_text(with_conflicting_columns(pages)).collect()
    ]
    assert texts == ["", "", "", *["\n".join([MEDIUM_TEXT] * 20_000)] * 2]
    assert extract_main_text(pages.limit(0)).collect() == []


def test_extracts_article_text_from_sample_pages(spark, sample_folder):
    expected = {}
    for page in pq.read_table(f"{sample_folder}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(unescape(re.sub("<.*?>", "", part)).split())
            for part in article.split("<p>")
        )
        text = "\n".join(filter(None, blocks))
        expected[page["page_id"]] = (page["url"], text, len(text))
    assert {
        row.page_id: row[1:]
        for row in queries.page_texts(spark, sample_folder).collect()
    } == expected
