"""Tests for main text extraction: DOM parsing, inference and holdout accuracy. All pages are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gemtally.llm import jobs
from gemtally.llm.dom import TEXT, parse_page
from gemtally.llm.extraction import (
    extract_main_text,
    generate_seed_labels,
    train_extractor,
)
from gemtally.llm.starter_pages import generate_starter_pages
from gemtally.llm.tree_model import group_nodes_by_depth, sum_product
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import LONG_TEXT, prose, table

ARTICLE_PARAGRAPHS = [prose(n, 70) + "." for n in range(3)]
MENU = (
    "<ul>"
    + "".join(
        f"<li><a href='/{name}'>{name}</a>" for name in ("Home", "News", "About us")
    )
    + "</ul>"
)
PAGES = {
    f"""<body class="has-sidebar"><header><h1>The Site</h1>{MENU}</header><div id="cookieBar"><p>We use cookies.</div>
    <main><article><h1>Owls &amp; moths</h1><p>{ARTICLE_PARAGRAPHS[0]}<div class="ad-slot">{prose(9, 30)}</div><h2>At  night</h2>
    <p>See <a href="/x">the <b>m</b>ap</a>,<br>page&#32;2.<ul><li>One<li>Two</ul>
    <footer>Filed under birds</footer></article>
    <section class="comments"><article><p>{prose(8, 900)}</p></article></section></main>
    <aside><p>{prose(7, 80)}</p></aside><form><label>Mail</label><button>Send</button></form><footer>© Us</footer>""": [
        "Owls & moths",
        ARTICLE_PARAGRAPHS[0],
        "At night",
        "See the map, page 2.",
        "One",
        "Two",
    ],
    f"""<div>{MENU}</div><table><tr><td>{MENU}<td><h1>Bare</h1><p>{ARTICLE_PARAGRAPHS[1]}<p>{ARTICLE_PARAGRAPHS[2]}</table>
    <div><a href="/terms">Terms</a> | <a href="/privacy">Privacy</a></div>""": [
        "Bare",
        *ARTICLE_PARAGRAPHS[1:],
    ],
    f"<nav>{MENU}</nav><footer>All rights reserved.</footer>": [],
    f"<article><h1>Long 😀</h1><p>{LONG_TEXT}": ["Long 😀", LONG_TEXT],
    "<article><h1>Deep</h1>" + "<div>Line" * 3_000: ["Deep", *["Line"] * 3_000],
    "<article><h1>Short</h1></article><div id=comments>"
    + "<p>I agree with all of it." * 3_000: ["Short"],
    "<div class=row><nav>Up</nav>" * 40
    + "<article><h1>Wrapped</h1><p>Tightly.": ["Wrapped", "Tightly."],
    f"<nav>{MENU}</nav><div class='post category-legal has-comments'><h1>Filed</h1><p>{ARTICLE_PARAGRAPHS[0]}": [
        "Filed",
        ARTICLE_PARAGRAPHS[0],
    ],
    f"<main class=content-sidebar-wrap><article><h1>Wide</h1><p>Yes.</article><aside>{ARTICLE_PARAGRAPHS[1]}": [
        "Wide",
        "Yes.",
    ],
    "<article><h1>Law</h1><h2 id=legal-status>Legal status</h2><p>Open.": [
        "Law",
        "Legal status",
        "Open.",
    ],
    f"""<article><h1>Inline</h1><p>{ARTICLE_PARAGRAPHS[0]}</p><ins class=adsbygoogle>Buy now</ins><p>See <a class=modal>this</a>.</p>
    <a class="share" href="/share">Share</a></article>""": [
        "Inline",
        ARTICLE_PARAGRAPHS[0],
        "See this.",
    ],
    f"""<div id=maincontent><h1>Fused</h1><p>{ARTICLE_PARAGRAPHS[0]}<div class=adbox>{ARTICLE_PARAGRAPHS[1]}</div></div>
    <div class=usercomments><p>{ARTICLE_PARAGRAPHS[1]}<p>{ARTICLE_PARAGRAPHS[2]}</div>""": [
        "Fused",
        ARTICLE_PARAGRAPHS[0],
    ],
    "Plain text": ["Plain text"],
    "": [],
    None: [],
}


def make_pages_df(spark, rows):
    return table(
        spark,
        rows,
        page_id=pa.int64(),
        html=pa.string(),
        text=pa.string(),
        url=pa.string(),
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(generate_seed_labels(spark))


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<title>t</title><script>a='</p>'</script><style>p{}</style><!-- c --><p><b>a<br><p>b</b> c",
            ["a", "b c"],
        ),
        ("a<div>b</div></p></span>c<hr>d", ["a", "b", "c", "d"]),
        (
            "<p>a<span hidden>x<span>y</span>z</span> <button>no</button>b<svg><title>i</title></svg>",
            ["a b"],
        ),
        (
            "<div style='display: none'><p>x</div>&lt;b&gt;&nbsp;&#x41;&copy <![odd[ ]]>z",
            ["<b> A© z"],
        ),
        (
            "<b><p>a</b>b</p><dl><dt>c<dd>d</dl><my-box>e</my-box>f",
            ["ab", "c", "d", "e", "f"],
        ),
    ],
)
def test_parses_text_blocks_from_malformed_html(markup, blocks):
    assert [node.text for node in parse_page(markup) if node.tag == TEXT] == blocks


def test_sum_product_matches_brute_force_enumeration():
    parent = np.array([-1, 0, 0, 2, 2, 3, -1, 6])
    potentials = np.random.default_rng(1).normal(size=(8, 2, 2))
    nodes = np.arange(8)
    weights = np.zeros((8, 2, 2))
    for labels in map(np.array, product((0, 1), repeat=8)):
        indices = nodes, np.append(labels, 1)[parent], labels
        weights[indices] += np.exp(potentials[indices].sum())
    pair_marginals, log_partition = sum_product(
        parent, group_nodes_by_depth(parent), potentials
    )
    assert log_partition == pytest.approx(np.log(weights[0].sum()))
    assert pair_marginals == pytest.approx(weights / weights[0].sum())


def test_extracts_handwritten_pages_and_edge_cases(spark, model):
    rows = [*enumerate(PAGES), (None, "Plain text"), (None, "Plain text")]
    expected = [
        (page_id, None, text, len(text))
        for page_id, markup in rows
        for text in ["\n".join(PAGES[markup])]
    ]
    assert_same_rows(extract_main_text(make_pages_df(spark, rows), model), expected)
    assert collect_rows(extract_main_text(make_pages_df(spark, []), model)) == []


def test_exact_match_rate_on_held_out_layouts(spark, model):
    holdout_pages = [
        (page_id, *page)
        for page_id, page in enumerate(generate_starter_pages(400, seed=1))
    ]
    extracted = dict(
        collect_rows(
            extract_main_text(make_pages_df(spark, holdout_pages), model).select(
                "page_id", "text"
            )
        )
    )
    assert sum(
        extracted[page_id] == text for page_id, _, text in holdout_pages
    ) >= 0.97 * len(holdout_pages)


def test_training_raises_without_labelled_pages(spark):
    with pytest.raises(ValueError, match="no labelled page"):
        train_extractor(make_pages_df(spark, [(1, "<p>a", None), (2, None, "a")]))


def test_job_extracts_article_from_every_sample_page(spark, sample_data):
    def extract_article(markup):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    data_dir = sample_data("0.01")
    pages = collect_rows(pq.read_table(f"{data_dir}/pages.parquet"))
    expected = [
        (page_id, url, text, len(text))
        for page_id, url, markup in pages
        for text in [extract_article(markup)]
    ]
    assert_same_rows(jobs.main_texts(spark, data_dir, own_pages=20), expected)
