"""Tests for main-text extraction on synthetic pages with layouts not seen in training."""

from __future__ import annotations

from random import Random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from depmine.llm.extraction import (
    extract_main_text,
    extract_texts_from_html,
    train_extractor,
)
from depmine.llm.html_layouts import compose_labelled_pages
from depmine.llm.html_tree import parse_page
from depmine.sources.tables import create_literal_table
from tests.llm.corpus import documents, collect_ordered, prose

LONG_PARAGRAPH = " Some words make up this sentence, and it goes on for a while." * 4

# The blocks that start with K are the main text.
LAYOUTS = {
    "named parts and a long thread": f"""<body class="has-sidebar"><div id="top"><a href=/>Home</a> <a>About</a></div>
        <div class="cookieBanner">Cookies.{LONG_PARAGRAPH}</div><div class="wrap"><div class="post"><h1>K</h1><p>K{LONG_PARAGRAPH}</p>
        <div class="ad">Buy.{LONG_PARAGRAPH}</div><p>K</p><ul><li>K<li>K</ul></div><div class="sidebar"><h3>More</h3><p>{LONG_PARAGRAPH}</p>
        </div></div><div id="comments">{f'<div class="comment"><b>Al</b><p>{LONG_PARAGRAPH}</p></div>' * 30}</div>
        <div class="footer">2020</div>""",
    "semantic elements": f"""<header><h1>Site</h1><nav><a>x</a></nav></header><main><article><header><h1>K</h1></header>
        <p>K{LONG_PARAGRAPH}</p><aside>{LONG_PARAGRAPH}</aside><h2>K</h2><pre>K</pre><table><tr><td>K<td>K</table><form><p>{LONG_PARAGRAPH}</p></form>
        <section class="comments"><article><p>{LONG_PARAGRAPH}</p></article></section></article></main><aside>{LONG_PARAGRAPH}</aside>""",
    "a layout table": f"""<table><tr><td><a>a</a><br><a>b</a></td><td><h1>K</h1><p>K{LONG_PARAGRAPH}<p>K{LONG_PARAGRAPH}</td></tr></table>
        <div><a>Legal</a> <a>Help</a></div>""",
    "no telling markup": f"""<div class="x1"><a>a</a> <a>b</a></div><div class="x2"><h2>K</h2><div>K{LONG_PARAGRAPH}</div>
        <div>K{LONG_PARAGRAPH}</div></div><div class="x3">Copyright 2020 someone</div>""",
    "inside a form": f'<form><div class="menu"><a>a</a></div><div id="content"><h1>K</h1><p>K{LONG_PARAGRAPH}</div></form>',
    "unknown names": f'<div class="q1">{LONG_PARAGRAPH}</div><article><h1>K</h1><p>K{LONG_PARAGRAPH}</article><div class="q2"><p>{LONG_PARAGRAPH}',
    "no article element": f'<nav><a>a</a></nav><h1>K</h1><p>K{LONG_PARAGRAPH}<div class="ad">{LONG_PARAGRAPH}</div><p>K{LONG_PARAGRAPH}<footer>c',
    "paragraphs only": "<html><body><p>K a</p><p>K b</p>",
    "a short article": "<article><p>K</p></article><footer>x</footer>",
    "no article": f'<nav><a>Home</a></nav><div class="ad">{LONG_PARAGRAPH}</div><article></article><footer>c</footer>',
}


def pages(spark, html_pages: list):
    return documents(spark, html_pages).withColumnRenamed("text", "html")


@pytest.fixture(scope="module")
def model(spark):
    random = Random(0)
    return train_extractor(
        compose_labelled_pages(
            pages(spark, [None, *[prose(random, 300) for _ in range(9)]])
        )
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_unseen_layouts(model, layout):
    expected_blocks = [
        text for text in parse_page(LAYOUTS[layout]).texts if text.startswith("K")
    ]
    assert extract_texts_from_html(pa.array([LAYOUTS[layout]]), model) == [
        "\n\n".join(expected_blocks)
    ]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>a &amp;amp; b&nbsp;&#233;&#x4E2D; &lt;i&gt;\n\t c </p>",
            ["a &amp; b é中 <i> c"],
        ),
        (
            "<p><b>o</b>ne<br>two<p>three<div>four</div>five",
            ["one two", "three", "four", "five"],
        ),
        (
            '<title>t</title><script>x="</p><p>"</script><style>p{}</style><!-- <p>c --><![if IE]>a',
            ["a"],
        ),
        (
            'a<span hidden>b</span><div style="display: none"><p>c</div><button>d</button>e',
            ["ae"],
        ),
        ("<p hidden>a<p>b</i></div>c<svg/>d < e", ["bcd < e"]),
    ],
)
def test_parses_page_into_text_blocks(html, blocks):
    assert parse_page(html).texts == blocks


@given(
    st.lists(
        st.sampled_from(
            [*'<>/&#;!-[?=" x', *"<p> </p> <li> <a> </a> <td <svg>".split()]
        )
    ).map("".join)
)
def test_handles_malformed_markup(model, html):
    assert len(extract_texts_from_html(pa.array([html]), model)) == 1


def test_handles_empty_long_and_deeply_nested_pages(spark, model):
    long_page = "<article>" + f"<p>K{LONG_PARAGRAPH}" * 3_000
    nested_page = "<div>" * 3_000 + f"<article><h1>K</h1><p>K{LONG_PARAGRAPH}"
    docs = pages(
        spark, [None, "", " ", "<html>", long_page, long_page, nested_page]
    ).withColumn("text", lit(0))
    texts = collect_ordered(extract_main_text(docs, model), "text")
    assert texts == [""] * 4 + ["\n\n".join([f"K{LONG_PARAGRAPH}"] * 3_000)] * 2 + [
        f"K\n\nK{LONG_PARAGRAPH}"
    ]


def test_training_labels_determine_extracted_content(spark):
    rows = [
        (f"<article>story {n}</article><aside>note {n}</aside>", f"note {n}")
        for n in range(30)
    ] + [(None, None)]
    model = train_extractor(
        create_literal_table(spark, rows, "html string, main_text string")
    )
    assert extract_texts_from_html(
        pa.array(["<article>a story</article><aside>a note</aside>"]), model
    ) == ["a note"]
