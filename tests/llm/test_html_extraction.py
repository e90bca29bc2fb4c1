"""Test tree-model marginals against brute force, and main text extraction on unseen pages. All pages are synthetic."""

import html
import itertools
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import collect_by_id, prose, with_conflicting_columns
from tests.support import to_multiset, create_df, read_table
from tripledger.llm import queries, tree_model
from tripledger.llm.dom import Forest
from tripledger.llm.html_extraction import extract_main_text, train_content_model
from tripledger.llm.starter_pages import generate_page, generate_starter_pages

PAGE = "page_id long, html string"
ONE = prose(1, 60)
TWO = prose(2, 25)
REMARK = prose(3, 90)

# Each of these pages has the main text "Title", ONE and TWO.
LAYOUTS = [
    f"""<header><h1><a href=/>Site</a></h1><p>News of the day</p></header><main><article><header><h1>Title</h1></header>
    <p>{ONE}<div class=ad-slot>Buy now</div><p>{TWO}<footer>Filed under <a href=/x>x</a></footer></article>
    <section id=comments><h2>Replies</h2>{f"<article><p>{REMARK}</p></article>" * 300}</section></main>""",
    f"""<div id=cookieNotice><p>{REMARK}</p><button>OK</button></div><div class="wrap has-sidebar"><div class=post>
    <h1>Title</h1><div class=entry-content><p>{ONE}</p><p>{TWO}</p></div><span class=share>Share this</span></div>
    <div class=sidebar><h3>About</h3><p>{REMARK}</p></div></div><div id=footer>All rights reserved</div>""",
    f"""<div class=x1><a href=/>Home</a> | <a href=/a>About us</a></div><div class=x2><h1>Title</h1><div>{ONE}</div>
    <div>{TWO}</div></div><div class=x3><ul><li><a href=/1>Another story</a><li><a href=/2>One more</a></ul></div>
    <div class=x4>Made by someone in 2024</div>""",
    f"""<form><table><tr><td><a href=/>Home</a><br><a href=/b>Shop</a><td><h1>Title</h1><p>{ONE}<p>{TWO}
    <tr><td>Imprint and <a href=/c>contact</a></table></form>""",
    f"""<div class=a><p>{REMARK}</p><button>OK</button></div><div class=b><h1>Title</h1><p>{ONE}<p>{TWO}<div class=c>
    <h3>Your views</h3>{f"<div class=d><span>Sam</span><p>{REMARK}</p></div>" * 6}</div></div>""",
    f"<h1>Title</h1><p>{ONE}</p><p>{TWO}</p><form><p>Sign up for more</p><input></form>",
]


@pytest.fixture(scope="module")
def model(spark):
    return train_content_model(generate_starter_pages(spark))


def extract_texts(spark, model, sources):
    results_by_id = collect_by_id(
        extract_main_text(create_df(spark, list(enumerate(sources)), PAGE), model),
        "page_id",
    )
    return [results_by_id[page_id]["text"] for page_id in range(len(sources))]


def test_message_passing_marginals_and_gradient_match_brute_force():
    rng = np.random.default_rng(0)
    parents = np.array([0, 0, 1, 1, 0, 4, 5])
    trees = tree_model.Trees(parents, np.array([0, 1, 2, 2, 1, 2, 3]))
    shares = np.array([0, 0, 0.5, 0.2, 0, 0, 0.3])
    featurized = tree_model.FeaturizedTrees(
        trees, rng.integers(4, size=(2, 7)), 4, shares, tied=np.zeros(7, bool)
    )
    states = np.array(
        [
            (1, *non_root_states)
            for non_root_states in itertools.product([0, 1], repeat=6)
        ]
    )

    def compute_probs(weights):
        scores = weights[:, featurized.features].sum(axis=1)
        edge_logits = scores[states[:, parents], np.arange(7)]
        potentials = np.exp(
            (
                states * (edge_logits + scores[2] * shares)
                - np.logaddexp(0, edge_logits)
            )[:, 1:].sum(axis=1)
        )
        return potentials / potentials.sum()

    weights = rng.normal(size=(3, 4))
    assert tree_model.infer(weights, featurized).marginals == pytest.approx(
        compute_probs(weights) @ states
    )
    steps = 1e-6 * np.eye(12).reshape(12, 3, 4)
    numerical_gradient = [
        np.log(compute_probs(weights + step)[43] / compute_probs(weights - step)[43])
        / 2e-6
        for step in steps
    ]
    assert tree_model.gradient(
        weights, featurized, states[43]
    ).ravel() == pytest.approx(numerical_gradient, abs=1e-6)


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        ("<p>a\n <B>b</b>c<br>d<p>e</P>f", ["a bc d", "e", "f"]),
        (
            "1 < 2 &amp;&amp; &lt;p&gt; &#233;&#xE9;&nbsp;&copy &am",
            ["1 < 2 && <p> éé © &am"],
        ),
        ("&#" + "9" * 5000 + ";&#" + "0" * 5000 + "65;", ["�A"]),
        (
            '<script>"</p>"</SCRIPT >a<!-- <p> -->b<style>p{}</style><title>t</title>',
            ["ab"],
        ),
        (
            '<p title="a>b" id=x>c <span hidden>d <span>e</span> f</span>g<svg><text>h</text></svg>',
            ["c g"],
        ),
        ('<div style="display: none"><p>a</div>b<select><option>c</select>', ["b"]),
        (
            "</div>a<ul><li>b<li>c</ul>d<hr>e<p class='cut off",
            ["a", "b", "c", "d", "e"],
        ),
    ],
)
def test_parsed_blocks_match_browser_rendering(source, blocks):
    forest = Forest()
    forest.add_page(source)
    assert forest.blocks == blocks


def test_extracts_main_text_from_hand_written_layouts(spark, model):
    assert extract_texts(spark, model, LAYOUTS) == [f"Title\n\n{ONE}\n\n{TWO}"] * len(
        LAYOUTS
    )


def test_extracts_main_text_from_held_out_pages(spark, model):
    pages = [generate_page(seed) for seed in range(10_000, 10_400)]
    texts = extract_texts(spark, model, [page.html for page in pages])
    assert sum(text == page.text for text, page in zip(texts, pages)) >= 0.9 * len(
        pages
    )


def test_training_labels_determine_extracted_content(spark):
    def build_page(seed):
        return f"<article><p>{prose(seed)}</p></article><aside><p>{prose(-seed)}</p></aside>"

    training_rows = [(build_page(seed), prose(-seed)) for seed in range(1, 40)] + [
        (None, "x"),
        ("<p>x", None),
    ]
    aside_model = train_content_model(
        create_df(spark, training_rows, "html string, text string"), max_pages=20
    )
    assert extract_texts(spark, aside_model, [build_page(99)]) == [prose(-99)]
    with pytest.raises(ValueError):
        train_content_model(create_df(spark, [], "html string, text string"))


def test_handles_very_long_and_deeply_nested_pages(spark, model):
    paragraphs = [prose(seed, 30) for seed in range(8000)]
    long_page = "<nav><a href=/>Home</a></nav><article>" + "".join(
        f"<p>{paragraph}" for paragraph in paragraphs
    )
    actual = extract_texts(
        spark,
        model,
        [
            long_page,
            "<div>" * 3000 + f"<p>{ONE}<p>{TWO}",
            "<a " * 50_000,
            "<!--" * 50_000,
        ],
    )
    assert actual == ["\n\n".join(paragraphs), f"{ONE}\n\n{TWO}", "", ""]


def test_handles_edge_case_rows(spark, model):
    rows = [(1, None), (2, ""), (3, "<nav><a href=/>Home</a></nav>"), (4, ONE)]
    rows += [(None, "<article><p>Caf&eacute; 😀")] * 2
    pages_df = with_conflicting_columns(create_df(spark, rows, PAGE)).selectExpr(
        "*", "'old' AS text", "0 AS N_CHARS"
    )
    expected = [
        (1, "", 0),
        (2, "", 0),
        (3, "", 0),
        *[(None, "Café 😀", 6)] * 2,
        (4, ONE, len(ONE)),
    ]
    assert to_multiset(
        extract_main_text(pages_df, model), "page_id", "text", "n_chars"
    ) == Counter(expected)
    assert extract_texts(spark, model, []) == []


def test_query_extracts_article_text_from_every_page(spark, medium_data):
    results_by_id = collect_by_id(queries.page_texts(spark, medium_data), "page_id")
    for page in read_table(medium_data, "pages"):
        blocks = re.split(
            r"</?(?:p|h1)>",
            re.search(r"<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        texts = (
            " ".join(html.unescape(re.sub(r"<br?>", "", block)).split())
            for block in blocks
        )
        assert results_by_id[page["page_id"]]["text"] == "\n\n".join(
            filter(None, texts)
        )
