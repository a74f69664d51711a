"""Tests for site template detection and main text extraction, using synthetic pages and sites."""

import re
from html import unescape

import pytest

from tablewright.llm import queries
from tablewright.llm.site_templates import extract_main_text, learn_templates
from tests.llm.made_up import make_text

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"

MARKUP_CASES = [
    (None, ""),
    ("", ""),
    ("plain\n\t text", "plain text"),
    ("<p>a &amp;lt; b&nbsp;&#x1F600; 1 < 2</p>", "a &lt; b 😀 1 < 2"),
    (
        "<p>un<b>bro</b>ken <i>and</i> <i>spaced</i><br>next<p>last",
        "unbroken and spaced next last",
    ),
    ("<script>var p='</p>x';</script><style>p{}</style><!-- <p>c</p> --><p>a", "a"),
    (
        "<title>t</title><p title='1 > 0'>a</p></div></span><p>b<script>never closed",
        "a b",
    ),
    (
        "<header><h1>Site</h1></header><nav>n</nav><p>the text</p><footer>f</footer>",
        "the text",
    ),
    (
        "<div class='cookie-notice'>c</div><form>f<input></form><p hidden>h</p><p>a</p>",
        "a",
    ),
    (
        "<p>x</p><article><header><h1>T</h1></header><p>a<div class=ad>b</div>c</article>",
        "T a c",
    ),
    (
        "<article>a</article><div id='comments'><article>a long comment</article></div>",
        "a",
    ),
    ("<aside><article>teaser</article></aside><main><p>a</p></main><p>x</p>", "a"),
    (
        "<body class='has-sidebar'><form><h1>T</h1><p>the whole text</p></form>",
        "T the whole text",
    ),
    (
        "<ul><li><a href=a>one</a><li><a href=b>two</a></ul><p>see <a href=c>it</a></p>",
        "see it",
    ),
    ("<table><tr><td>a<td>b<tr><td class=ad>c<td>d</table>", "a b d"),
    ("<p>one</p><p><span class='ad'>x</span>two</p>", "one two"),
    ("<div>" * 20_000 + "deep", "deep"),
    ("<p>word</p>" * 60_000, " ".join(["word"] * 60_000)),
]


@pytest.fixture
def extracted(cluttered):
    def extract(rows: list) -> list:
        pages_df = cluttered(PAGES_SCHEMA, rows)
        return (
            extract_main_text(pages_df, learn_templates(pages_df))
            .orderBy("page_id")
            .collect()
        )

    return extract


def make_non_semantic_page(body: str, page_index: int = 0) -> str:
    """Build a page with no semantic markup to distinguish the template from the article."""
    return f"""<div class=k1><span>Home</span> <span>World</span></div>
        <div class=k2>Offer number {page_index % 3}</div><div class=k3>{body}</div>
        <p>All rights reserved.</p>"""


def test_removes_recurring_subtrees_per_host(extracted):
    articles = [make_text(30, seed) for seed in range(13)]
    hosts = (
        ["https://User@A.example:8080"]
        + ["http://a.example"] * 11
        + ["http://b.example"]
    )
    actual = extracted(
        [
            (n, f"{hosts[n]}/{n}", make_non_semantic_page(f"<p>{articles[n]}</p>", n))
            for n in range(13)
        ]
    )
    assert [row.text for row in actual[:12]] == articles[:12]
    assert all(
        row.template_chars > 0 and row.furniture_chars == 0 for row in actual[:12]
    )
    assert (
        actual[12].text
        == f"Home World Offer number 0 {articles[12]} All rights reserved."
    )


def test_duplicate_pages_and_shared_paragraphs_are_not_treated_as_templates(extracted):
    quote = make_text(9, 100)
    duplicate_text = make_text(40, 101)
    texts = [[duplicate_text]] * 40 + [
        [make_text(20, seed), *[quote] * (seed % 2)] for seed in range(10)
    ]
    bodies = ["".join(f"<p>{paragraph}</p>" for paragraph in text) for text in texts]
    actual = extracted(
        [
            (n, "http://a.example/", make_non_semantic_page(b))
            for n, b in enumerate(bodies)
        ]
    )
    assert [row.text for row in actual] == list(map(" ".join, texts))


def test_removes_notice_repeated_in_every_article(extracted):
    page = "<article><p>{}</p><div>Support our journalism</div></article>"
    actual = extracted(
        [(n, "http://a.example/", page.format(make_text(9, n))) for n in range(6)]
    )
    assert [row.text for row in actual] == [make_text(9, n) for n in range(6)]


def test_removes_menu_but_keeps_shared_quote_in_small_section_of_large_host(extracted):
    menu = "<div class=k1>Chess Go Bridge</div>"
    quote = make_text(9, 10_000)
    texts = [make_text(6, seed) for seed in range(6000)]
    pages = [f"<p>{text}</p>" for text in texts]
    for n in range(50):
        pages[n], texts[n] = f"{menu}{pages[n]}<p>{quote}</p>", f"{texts[n]} {quote}"
    actual = extracted([(n, "http://a.example/", page) for n, page in enumerate(pages)])
    assert [row.text for row in actual] == texts


def test_extracts_main_text_from_single_page_markup(extracted):
    actual = extracted(
        [(n, f"http://{n}.example", html) for n, (html, _) in enumerate(MARKUP_CASES)]
    )
    assert [(row.text, row.n_chars) for row in actual] == [
        (t, len(t)) for _, t in MARKUP_CASES
    ]


def test_handles_null_keys_duplicate_keys_and_empty_input(extracted):
    rows = [(None, None, "<p>a</p>"), (1, "no address", "<p>a</p>")] + [
        (2, "http://a/", "a")
    ] * 9
    assert [(row.page_id, row.url, row.text) for row in extracted(rows)] == [
        (page_id, url, "a") for page_id, url, _ in rows
    ]
    assert extracted([]) == []


def test_job_returns_article_text_for_each_page(spark, corpus, corpus_dir):
    def extract_article_text(html: str) -> str:
        inner_html = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        return " ".join(unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = (
        corpus("pages").set_index("page_id").html.map(extract_article_text).to_dict()
    )
    actual = queries.page_main_text(spark, corpus_dir).collect()
    assert {row.page_id: row.text for row in actual} == expected
