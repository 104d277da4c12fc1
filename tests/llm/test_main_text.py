"""All pages in these tests are synthetic."""

import html
import re

import pytest
from pyspark.sql import functions as F

from forecourt.llm import queries
from forecourt.llm.html_blocks import extract_text_blocks
from forecourt.llm.main_text import (
    extract_main_text,
    fit_block_classifier,
    load_labelled_blocks,
)
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import generate_prose, read_table_rows

TITLE, FIRST, SECOND, CHATTER = (
    " ".join(generate_prose(seed, n).split()) for seed, n in enumerate([6, 45, 70, 50])
)
ARTICLE = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p>"
LINKS = "<ul>" + "".join(f'<li><a href="/{n}">Page {n}</a>' for n in range(6)) + "</ul>"
LAYOUTS = [
    f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main>{ARTICLE}</main><aside><p>{CHATTER}</aside><footer>Bye",
    f'<div id="cookieBar"><p>{CHATTER}</div><div class="post">{ARTICLE}</div><div id="comments"><article>{CHATTER}',
    f'<body class="sidebar"><div class="has-sidebar"><article>{ARTICLE}<div class="comment">{CHATTER}</div></article>',
    f"<form><div>{LINKS}</div><article>{ARTICLE}<form><p>{CHATTER}<button>Send</button></form></article></form>",
    f"<div>{CHATTER}</div><article><header><h1>{TITLE}</h1></header><p>{FIRST}<p class=ad>Buy now<p>{SECOND}{LINKS}",
    f"<main>{ARTICLE}<article><a href=/next>Another story</a></article></main>",
    f"<div>{LINKS}</div><div>{ARTICLE}</div><div>Copyright 2020 by nobody</div>",
    f"<table><tr><td>{LINKS}<td>{ARTICLE}<tr><td><a href=/>Home</a> | <a href=/top>Top</a></table>",
    f"<div><p>{CHATTER}</div><div>{ARTICLE}</div><div>{LINKS}</div><div><h3>Two replies</h3><p>{CHATTER}</div>",
    f'<nav>{LINKS}</nav><div class="content-sidebar-wrap"><article>{ARTICLE}</article><aside>{CHATTER}</aside></div>',
    ARTICLE,
]


def extract_texts(spark, pages):
    pages_df = make_df(
        spark, "page_id bigint, html string", list(enumerate(pages))
    ).withColumn("text", F.lit(1))
    return [
        row.text
        for row in extract_main_text(
            pages_df, fit_block_classifier(load_labelled_blocks())
        )
        .sort("page_id")
        .collect()
    ]


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        (
            "<p>a &amp; b&#33; &lt;p&gt; &eacute;&#x1F697; &amp;amp;",
            ["a & b! <p> é🚗 &amp;"],
        ),
        (
            "<p> un<b>bro</b>ken \n\t word<br>next<br> <br>apart</p>",
            ["unbroken word next", "apart"],
        ),
        (
            '<title>t</title><script>"</p><p>x"</script><style>p{}</style><!-- <p>c --><P>kept',
            ["kept"],
        ),
        (
            '<p>a <span hidden>b</span>c<div style="display: none"><p>d</div><p title="x>y">e',
            ["a c", "e"],
        ),
        (
            "<div>before<p>inside</p>after</div></div></p>tail",
            ["before", "inside", "after", "tail"],
        ),
        ("<![if x]><![odd[y]]><p>text<a href='cut", ["text"]),
        ("<p>AT&T", ["AT&T"]),
    ],
)
def test_splits_html_into_normalized_text_blocks(page, texts):
    assert [block.text for block in extract_text_blocks(page)] == texts


def test_link_density_counts_characters_and_closes_links_at_block_end():
    assert [
        block.link_density
        for block in extract_text_blocks("<p>ab <a href=x>cd</p><p>ef <a name=y>gh</a>")
    ] == [0.5, 0]


def test_extracts_article_from_unseen_layouts(spark):
    assert extract_texts(spark, LAYOUTS) == [f"{TITLE}\n{FIRST}\n{SECOND}"] * len(
        LAYOUTS
    )


def test_handles_null_empty_duplicate_deeply_nested_and_long_pages(spark):
    long_page = "<article>" + f"<p>{FIRST}" * 5000
    nested_page = "<div>" * 20_000 + f"<p>{FIRST}"
    pages = [None, "", f"<nav>{LINKS}</nav>", long_page, nested_page, nested_page]
    assert extract_texts(spark, pages) == [
        "",
        "",
        "",
        "\n".join([FIRST] * 5000),
        FIRST,
        FIRST,
    ]
    assert extract_texts(spark, []) == []


def test_extracts_exact_article_text_from_sample_pages(spark, sample_folder):
    expected = []
    for page in read_table_rows(sample_folder, "pages"):
        article = re.sub(
            "<b>|<br>", "", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("</?(?:p|h1)>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.page_main_texts(spark, sample_folder), expected)
