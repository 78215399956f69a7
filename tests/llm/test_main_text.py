"""Test main text extraction on handwritten pages, with and without semantic markup. All content is synthetic."""

import html
import re
import time

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jamcast.llm import queries
from jamcast.llm.main_text import extract_main_text
from tests.compare import assert_rows
from tests.llm.corpus import LONG_TEXT, PAGES, generate_prose

QUERY = queries.page_texts

FIRST, SECOND, ASIDE = (
    generate_prose(seed, 70) for seed in ("first", "second", "aside")
)
NAV_LINKS_HTML = "<a href='/'>Home</a> | <a href='/about'>About us</a>"
BODY_HTML = f"<h1>Title</h1><p>{FIRST}</p><p>Yes.</p><h2>Part two</h2><p>{SECOND}</p><p>The end.</p>"
EXPECTED_BODY_BLOCKS = ["Title", FIRST, "Yes.", "Part two", SECOND, "The end."]

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav>
        <main><article>{BODY_HTML}<footer>By us</footer></article>
        <section id=comments><article><p>{ASIDE}</article></section></main><aside><p>{ASIDE}</aside><footer>{ASIDE}""",
    "named": f"""<body class="has-sidebar"><div class=topMenu>{NAV_LINKS_HTML}</div><div class="cookie-banner">{ASIDE}</div>
        <div class="post tag-social">{BODY_HTML}</div><div id=sidebar><p>{ASIDE}</div><div role=contentinfo>{ASIDE}</div>""",
    "unnamed": f"<div>{NAV_LINKS_HTML}</div><div>Log in</div><div>{BODY_HTML}</div><div><p>{ASIDE}</div><div>© 2024 {ASIDE}</div>",
    "outweighed by comments": f"<div>{NAV_LINKS_HTML}</div><div>{BODY_HTML}</div><div>{f'<div><p>{ASIDE}</div>' * 9}</div>",
    "titled comments": f"<article>{BODY_HTML}<div><h3>9 Comments</h3>{f'<p>{ASIDE}' * 9}</div></article>",
    "in sections": f"<div>{ASIDE}</div><section>{BODY_HTML.replace('<h2>', '</section><section><h2>')}</section>",
    "flat": f"<body><div>{NAV_LINKS_HTML}</div>{BODY_HTML}<div>{NAV_LINKS_HTML}</div><div>All rights reserved</div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{BODY_HTML}<tr><td>Imprint<td>{NAV_LINKS_HTML}</table>",
    "wrapped in a form": f"<form><div class='has sidebar'><div>{BODY_HTML}</div></div></form><form><p>{ASIDE}</form>",
    "advert within": "<article>"
    + BODY_HTML.replace(
        "<p>Yes.</p>", f"<div class=ad>{ASIDE}</div><p>Yes.<ul>{NAV_LINKS_HTML}</ul>"
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_main_text(LAYOUTS[layout]).split("\n\n") == EXPECTED_BODY_BLOCKS


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p> a\n\t&amp;&nbsp;&#x1F600; <b>b</b>c<br>d &lt;p&gt; 1 < 2",
            "a & 😀 bc d <p> 1 < 2",
        ),
        ("<article>one<br> <br>two</article>", "one\n\ntwo"),
        (
            "<TITLE>x</TITLE><script>a = '</p><p>'</script><style>p{}</style><!-- <p>x --><P title='>'>text",
            "text",
        ),
        (
            "<p>shown<span hidden>no</span><span style='display: none'>no</span><button>no</button>",
            "shown",
        ),
        ("<p title='the hidden truth'>text", "text"),
        (
            "<article><header><h1><a href=/>Title</a></h1>Today</header><p>See <a href=/>it</a>",
            "Title\n\nSee it",
        ),
        (
            f"<div>{NAV_LINKS_HTML}</div><div><p>{'文章' * 50}<p>終わり</div>",
            f"{'文章' * 50}\n\n終わり",
        ),
        (f"<nav>{NAV_LINKS_HTML}</nav><footer>{ASIDE}</footer>", ""),
    ],
)
def test_decodes_and_normalizes_text(page, expected):
    assert extract_main_text(page) == expected


def test_short_blocks_are_classified_by_adjacent_blocks():
    blocks = [
        NAV_LINKS_HTML,
        "between menus",
        NAV_LINKS_HTML,
        FIRST,
        "between prose",
        SECOND,
        NAV_LINKS_HTML,
        "word " * 60,
    ]
    assert extract_main_text("".join(f"<div>{block}</div>" for block in blocks)).split(
        "\n\n"
    ) == [FIRST, "between prose", SECOND]


_HTML_FRAGMENTS = "< > </ <p> </p> <b> </b> <h1> <a href= ' \" = <!-- <![ <script> <article> <td> <br> &# x \x00".split(
    " "
)


@settings(database=None, deadline=None, max_examples=500)
@given(st.lists(st.sampled_from([*_HTML_FRAGMENTS, " ", "9" * 5000])))
def test_handles_malformed_markup(fragments):
    text = extract_main_text("".join(fragments))
    assert text == "\n\n".join(" ".join(block.split()) for block in text.split("\n\n"))


@pytest.mark.parametrize(
    "fragment", ["<a ", "<div>x", "<b></i>", "<!--", "<a b='", "<script>", "<h1>x</h1>"]
)
def test_pathological_markup_takes_linear_time(fragment):
    start_time = time.process_time()
    extract_main_text(fragment * 40_000)
    assert time.process_time() - start_time < 10


def test_extracts_text_from_edge_case_pages(result_on, odd_corpus):
    text_by_id = {
        3: "plain text",
        4: "Title\n\nText",
        5: LONG_TEXT,
        6: "école",
        7: "win",
        8: "<",
    }
    expected = [
        (page_id, url, text_by_id.get(page_id, "")) for page_id, url, _ in PAGES
    ]
    assert_rows(result_on(odd_corpus), [(*row, len(row[2])) for row in expected])


def test_empty_corpus_returns_no_rows(result_on, empty_corpus):
    assert result_on(empty_corpus).num_rows == 0


def test_extracts_exact_article_text_from_sample_pages(result_on, sample_dir):
    def extract_article_text(page):
        blocks = re.split(
            "<p>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text_blocks = (html.unescape(re.sub("<.*?>", " ", block)) for block in blocks)
        return "\n\n".join(
            " ".join(block.split()) for block in text_blocks if block.strip()
        )

    pages = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    expected = [(page["page_id"], extract_article_text(page["html"])) for page in pages]
    assert_rows(result_on(sample_dir).select(["page_id", "text"]), expected)
