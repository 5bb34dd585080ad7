"""Tests for main-text extraction from HTML. All pages are synthetic."""

import html
import re

import pytest

from chartmill.llm.main_text import extract_main_text, page_texts
from tests.llm.corpora import prose, sample_rows, with_conflicting_columns
from tests.support import index_rows_by_key

PAGE_SCHEMA = "page_id long, url string, html string"
A, B, C = (prose(seed, 40, 40) for seed in "abc")
NOISE = prose("noise", 15)
LINKS = "".join(f'<li><a href="/{n}">link {n}</a>' for n in range(6))

PAGES = {
    "null": (None, ""),
    "empty": ("", ""),
    "only a head": ("<head><title>t</title><style>p{}</style></head>", ""),
    "only furniture": (f"<nav>{NOISE}</nav><footer><p>{A}</p></footer>", ""),
    "plain text": ("just  text", "just text"),
    "references": (
        "<p>a &amp;amp; &lt;b&gt;&nbsp;&#233;&#x1F600; &copy</p>",
        "a &amp; <b> é😀 ©",
    ),
    "huge reference": (f"<p>a&#{'9' * 5000};</p>", "a�"),
    "inline": (
        "<p> one<b>two</b>\n\t<i>three</i> </p><p></p><p>four",
        "onetwo three\nfour",
    ),
    "semantic": (
        f"<header>{NOISE}</header><nav><ul>{LINKS}</ul></nav><main><article><h1>T</h1><p>{A}<p>{B}"
        f"<aside>{NOISE}</aside><form><label>{NOISE}</label></form><script>'</p>'</script><p>x"
        f"</article><section id=comments><p>{C} {C} {C} {C}</section></main><footer>{NOISE}",
        f"T\n{A}\n{B}\nx",
    ),
    "divs": (
        f'<div class="page has-sidebar"><div class=cookieNotice>{NOISE}</div><div><h1>T</h1>'
        f'<div class=k><div>{A}</div><div class="ad-slot">{NOISE}</div><ul>{LINKS}</ul><div>{B}'
        f"</div><div>{C}</div></div></div><div class=sidebar>{A} {B} {C} {A}</div></div>",
        f"T\n{A}\n{B}\n{C}",
    ),
    "sections": (
        f"<article><p>lead<section class=x><h2>H</h2><p>{A}<p>{B}</section>"
        "<ul><li>i<li><a href=/>j</a></ul><table><tr><td>k<td>l</table></article>",
        f"lead\nH\n{A}\n{B}\ni\nj\nk\nl",
    ),
    "own header": (
        f"<article><header><h1>T</h1><p>{NOISE}</header><p>{A}<div><a href=/>{NOISE}</a></div>",
        f"T\n{A}",
    ),
    "named header": (
        f"<div class=site-header><h1>S</h1></div><div class=k><div class=entry-header><h1>T</h1>"
        f"<p>{NOISE}</div><p>{A}<p>{B}</div>",
        f"T\n{A}\n{B}",
    ),
    "wrapper named after its layout": (
        f"<div class=page-with-sidebar><div class=k><p>{A}<p>{B}</div><div class=sidebar>{C}</div>",
        f"{A}\n{B}",
    ),
    "empty placeholders": (
        f"<article></article><div class=main></div><div><p>{A}</div>",
        A,
    ),
    "no classes": (
        f"<div>{NOISE}</div><div><h1>T</h1><p>{A}<h2 id=side-effects>H</h2><p>{B}</div>"
        f"<div><p>{C}<p>{NOISE}</div><div>{NOISE}</div>",
        f"T\n{A}\nH\n{B}",
    ),
    "two parts": (
        f"<main><h1>T</h1><div class=k><p>{A}<p>{B}<p>{C}</div><div class=u>{NOISE}</div>"
        f"<div class=k><p>x</div><div class=v><div><p>{NOISE}</div><div><p>{NOISE}</div></div>",
        f"T\n{A}\n{B}\n{C}\nx",
    ),
    "one long div": (f"<div><div>{A} {B}</div><div>x</div></div>", f"{A} {B}\nx"),
    "table layout": (
        f"<table><tr><td><ul>{LINKS}</ul><td class=m>{A}<br><br>{B}<td>{NOISE}</table>",
        f"{A}\n{B}",
    ),
    "all in a form": (
        f"<form><div class=menu>{NOISE}</div><div><p>{A}</div></form>",
        A,
    ),
    "hidden": (
        f'<p>{A}<span hidden>x</span><span class="ad">y</span>.<![if x]>',
        f"{A}.",
    ),
    "repeated blocks": (f"<div><p>{A}<p>{A}</p></b></span></div>", f"{A}\n{A}"),
    "deep": ("<div>" * 20_000 + A, A),
    "long": ("<article>" + f"<p>{A}" * 20_000, "\n".join([A] * 20_000)),
}


def extract_page_texts(spark, pages):
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    pages_df = spark.createDataFrame(rows, PAGE_SCHEMA)
    rows_by_id = index_rows_by_key(extract_main_text(pages_df), "page_id")
    assert all(row.n_chars == len(row.text) for row in rows_by_id.values())
    return [rows_by_id[page_id].text for page_id in range(len(pages))]


@pytest.fixture(scope="module")
def texts(spark):
    return dict(
        zip(
            PAGES,
            extract_page_texts(spark, [(None, page) for page, _ in PAGES.values()]),
        )
    )


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text_from_standalone_page(texts, name):
    assert texts[name] == PAGES[name][1]


def test_host_vote_overrides_misleading_page_and_supports_multiple_templates(
    spark, many_tasks
):
    def make_page(page_number, article, comments):
        return f'<div class="q q-{page_number}"><p>{article}</div><div class=z><p>{comments}</div>'

    main_template_pages = [
        (f"https://Example.org:80/{n}", make_page(n, A, "short")) for n in range(30)
    ]
    other_template_pages = [
        (f"http://example.org/x/{n}", f"<div class=y><p>{C}</div>") for n in range(4)
    ]
    misleading_html = make_page(99, "brief", B)
    misleading_pages = [
        (url, misleading_html)
        for url in ("http://example.org/?m", "http://example.net/", "?")
    ]
    assert extract_page_texts(
        spark, main_template_pages + other_template_pages + misleading_pages
    ) == [A] * 30 + [C] * 4 + ["brief", B, B]


def test_empty_selected_container_yields_no_text_and_empty_pages_do_not_vote(spark):
    def make_page(article):
        return (
            "//example.org/",
            f"<div class=q>{article}</div><div class=z><p>{NOISE}</div>",
        )

    empty_pages = [("//example.org/app", "<div id=app></div>")] * 40
    pages = [make_page(f"<p>{A}")] * 3 + [
        make_page(""),
        make_page(f"<div class=ad>{B}</div>"),
    ]
    assert extract_page_texts(spark, pages + empty_pages) == [A] * 3 + [""] * 42


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    pages_df = spark.createDataFrame([(None, "//h", "<p>a")] * 2, PAGE_SCHEMA)
    rows = extract_main_text(
        with_conflicting_columns(pages_df, "host", "blocks", "votes", "text")
    ).collect()
    assert [(row.text, row.host) for row in rows] == [("a", {"own": 1})] * 2
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    rows_by_id = index_rows_by_key(page_texts(spark, sample_dir), "page_id")
    for page in sample_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        assert rows_by_id[page["page_id"]].text == "\n".join(filter(None, blocks))
