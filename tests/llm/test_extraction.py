"""Test DOM parsing, sum-product inference, and main text extraction on unseen layouts."""

import html
import random
import re
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import with_conflicting_columns, pages, generate_text
from tests.support import collect_tuples
from tiepoint.llm.corpus import read_corpus
from tiepoint.llm.dom import parse
from tiepoint.llm.extraction import (
    PRIOR_MODEL,
    extract_text,
    label_from_markup,
    train_extractor,
)
from tiepoint.llm.queries import main_text
from tiepoint.llm.trees import Forest, TreeField
from tiepoint.operators.frames import create_literal_df

LAYOUTS = {
    "landmarks": """<header><h1>{short}</h1><nav>{menu}</nav></header>
        <main><article>{article}<aside>{long}</aside></article><section id=comments>{comments}</section></main>
        <form><label>{short}</label></form><footer>{long}</footer>""",
    "class names": """<div class=topMenu>{menu}</div><div class='cookie-notice'><p>{long}</div>
        <div class='page with-sidebar'><div class=post-body>{article}<div class=ad>{long}</div></div>
        <div class=sidebar><p>{long}</div></div><div class=comment-list>{comments}</div><div id=footer>{short}</div>""",
    "no names": """<div class=c1>{menu}</div><div class=c2>{short}</div>
        <div class=c3><div class=c4>{article}</div><div class=c5>{menu}</div></div><div class=c6>{short}</div>""",
    "unmarked discussion": """<div>{menu}</div><div><div>{article}</div>
        <div><div><p>{long}</div><div><p>{long}</div><div><p>{long}</div></div></div><div>{short}</div>""",
    "unmarked comments": """<div><h1>{short}</h1>{menu}</div><div>{article}</div>
        <div><h2>{short}</h2><div><b>{short}</b><p>{long}</div><div><b>{short}</b><p>{long}</div></div>""",
    "table": "<table><tr><td colspan=2>{menu}<tr><td>{menu}<td>{article}<tr><td colspan=2>{short}</table>",
    "page-wide form": "<form id=page><nav>{menu}</nav><article>{article}</article><footer>{long}</footer></form>",
    "teasers": """<main><article>{article}</article>
        <div><article><h2><a href=/>{short}</a></h2><p>{short}</article></div></main>""",
    "comments under a heading": "<main>{article}<div><h2>12 Comments</h2>{comments}</div></main>",
    "comments as siblings": "<main>{article}<h3>Kommentare (3)</h3>{long}<h4>{short}</h4>{comments}</main>",
    "articles as comments": "<article>{article}<div class=replies><article>{comments}</article></div></article>",
}


def generate_page(rng: random.Random, layout: str) -> tuple[str, str]:
    title = generate_text(rng, 5)
    items = [generate_text(rng, 2), generate_text(rng, 3)]
    paragraphs = [
        f"{generate_text(rng, rng.choice([25, 40, 80]))}.",
        *(
            f"{generate_text(rng, rng.choice([1, 8, 60]))}."
            for _ in range(rng.randint(1, 6))
        ),
    ]
    article = f"<h1>{title}</h1>{''.join(f'<p>{text}' for text in paragraphs)}<ul><li>{items[0]}<li>{items[1]}</ul>"
    page = layout.format(
        article=article,
        menu="<ul>"
        + "".join(
            f"<li><a href=/{word}>{word}</a>" for word in generate_text(rng, 6).split()
        )
        + "</ul>",
        short=generate_text(rng, 6),
        long=f"{generate_text(rng, 50)}.",
        comments="".join(
            f"<div><p>{generate_text(rng, 70)}.</p></div>"
            for _ in range(rng.randint(0, 12))
        ),
    )
    return page, "\n".join([title, *paragraphs, *items])


def blocks(page: str | None) -> list[str]:
    return [node.text for node in parse(page) if node.text]


@pytest.fixture(scope="module")
def model(spark, medium) -> TreeField:
    return train_extractor(label_from_markup(read_corpus(spark, medium, "pages")))


def test_parse_decodes_entities_collapses_whitespace_and_splits_blocks():
    page = (
        "<title>t</title><style>p{}</style><script>x='</p>'</script><!-- c --><p> a &amp;\n b<b>c</p>d<br>e"
        "<p>&#233;&lt;i&gt;<span hidden>no</span><button><div>no</div></button>!"
        "<div style='display: none'><p>no</div><li>f<li>g"
    )
    assert blocks(page) == ["a & bc", "d e", "é<i>!", "f", "g"]


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <b> </b> <li> <td> <svg> </svg> <h1> <![x < &#x & <!-- --> <a/> w".split()
        )
    )
)
@settings(deadline=None, database=None)
def test_arbitrary_markup_parses_to_valid_tree(fragments):
    nodes = parse("".join(fragments))
    assert all(
        0 <= node.parent < index and node.depth == nodes[node.parent].depth + 1
        for index, node in enumerate(nodes)
        if index
    )


def test_sum_product_equals_enumeration():
    rng = np.random.default_rng(4)
    parent = np.array([-1, 0, 1, 1, 0, -1, 5])
    depth = np.array([0, 1, 2, 2, 1, 0, 1])
    kinds = np.array([0, 0, 1, 1, 1, 0, 1])
    field = TreeField(rng.normal(size=(4, 3)), rng.normal(size=(2, 3, 3)))
    features = rng.normal(size=(7, 4))
    children = np.flatnonzero(parent >= 0)
    node_weights = np.zeros((7, 3))
    edge_weights = np.zeros((7, 3, 3))
    for states in map(np.array, product(range(3), repeat=7)):
        edge_states = (states[parent[children]], states[children])
        weight = np.exp(
            (features @ field.unary)[range(7), states].sum()
            + field.pairwise[kinds[children], *edge_states].sum()
        )
        node_weights[range(7), states] += weight
        edge_weights[children, *edge_states] += weight
    node_marginals, edge_marginals = field.marginals(
        Forest(parent, depth), features, kinds
    )
    assert np.allclose(
        node_marginals, node_weights / node_weights[0].sum()
    ) and np.allclose(edge_marginals, edge_weights / node_weights[0].sum())


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_text_from_unseen_layouts(spark, model, layout):
    rng = random.Random(layout)
    htmls, expected = zip(
        *(generate_page(rng, LAYOUTS[layout]) for _ in range(40)), strict=True
    )
    assert collect_tuples(
        extract_text(pages(spark, htmls), model), "page_id", "text"
    ) == list(enumerate(expected))


def test_extracts_all_sections_without_semantic_markup(spark, model):
    rng = random.Random(2)
    parts = [
        (
            generate_text(rng, 3),
            f"{generate_text(rng, 60)}.",
            f"{generate_text(rng, 60)}.",
        )
        for _ in range(5)
    ]
    sections = "".join(
        "<div><h2>{}</h2><p>{}<p>{}</div>".format(*part) for part in parts
    )
    page = f"<div><a href=/>Home</a></div><div><h1>Title</h1>{sections}</div><div>Imprint</div>"
    expected = "\n".join(["Title", *(block for part in parts for block in part)])
    assert collect_tuples(extract_text(pages(spark, [page]), model), "text") == [
        (expected,)
    ]


def test_separates_article_from_boilerplate_without_paragraph_tags(spark, model):
    text = f"{generate_text(random.Random(3), 80)}."
    page = f"<div><a href=/>Home</a></div><div>{text}<br><br>{text}</div><div>Imprint</div>"
    assert collect_tuples(extract_text(pages(spark, [page]), model), "text") == [
        (f"{text} {text}",)
    ]


def test_keeps_text_after_teasers_and_article_headings_that_mention_comments(
    spark, model
):
    before, teaser, after = (
        f"{generate_text(random.Random(seed), 50)}." for seed in range(3)
    )
    page = f"<main><h1>Comments</h1><p>{before}<h2>Related posts</h2><p>{teaser}<h2>Comments in code</h2><p>{after}"
    expected = "\n".join(["Comments", before, "Comments in code", after])
    assert collect_tuples(extract_text(pages(spark, [page]), model), "text") == [
        (expected,)
    ]


def test_manual_labels_override_prior(spark):
    rng = random.Random(1)
    examples = [generate_page(rng, LAYOUTS["landmarks"]) for _ in range(80)]
    labels_without_title = [
        (page_id, page, text.partition("\n")[2])
        for page_id, (page, text) in enumerate(examples)
    ]
    trained_model = train_extractor(
        create_literal_df(
            spark,
            labels_without_title[20:],
            "page_id bigint, html string, main_text string",
        ),
        50,
    )
    extracted_df = extract_text(
        pages(spark, [page for page, _ in examples[:20]]), trained_model
    )
    assert collect_tuples(extracted_df, "page_id", "text") == [
        (page_id, text) for page_id, _, text in labels_without_title[:20]
    ]


def test_handles_edge_case_pages(spark, model):
    long_text = generate_text(random.Random(0), 100_000)
    htmls = [
        None,
        "",
        "<nav>only a menu</nav>",
        "<article></article><footer>Goodbye.</footer>",
        "Plain \U0001f600 text.",
    ]
    htmls += ["<div>" * 3000 + f"<p>{long_text}", f"<p>Odd &#{'9' * 5000}; reference."]
    pages_df = pages(spark, htmls)
    texts = ["", "", "", "", "Plain \U0001f600 text.", long_text, "Odd � reference."]
    expected = [
        (page_id, None, text, len(text))
        for page_id, text in enumerate(texts)
        for _ in range(2)
    ]
    assert (
        collect_tuples(
            extract_text(with_conflicting_columns(pages_df.union(pages_df)), model),
            "page_id",
            "url",
            "text",
            "n_chars",
        )
        == expected
    )


def test_handles_empty_input(spark):
    assert train_extractor(label_from_markup(pages(spark))) is PRIOR_MODEL
    assert collect_tuples(extract_text(pages(spark), PRIOR_MODEL)) == []


def test_query_extracts_articles_from_sample_pages(spark, small):
    def extract_article(page: str) -> str:
        parts = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("</?br?>", "", part)).split())
                    for part in parts
                ),
            )
        )

    expected = sorted(
        (row["page_id"], extract_article(row["html"]))
        for row in pq.read_table(f"{small}/pages.parquet").to_pylist()
    )
    assert collect_tuples(main_text(spark, small), "page_id", "text") == expected
