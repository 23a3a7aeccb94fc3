"""Tests for HTML parsing, message passing and main text extraction on held-out pages. All pages are synthetic."""

import random
from itertools import product

import numpy as np
import pytest

from lanescope.llm import tree_model
from lanescope.llm.html_extraction import extract_main_text, train_extractor
from lanescope.llm.page_tree import parse_pages
from lanescope.llm.tree_model import (
    BOILERPLATE,
    CONTENT,
    STATES,
    WRAPPER,
    Forest,
    FeaturizedForest,
)
from tests.llm.made_up import assert_same_multiset, prose
from tests.support import make_df

PAGES_SCHEMA = "page_id long, url string, html string, text string"
FOREST = Forest(np.array([-1, 0, 1, 1, 0, -1, 5]), np.array([0, 1, 2, 2, 1, 0, 1]))


def labelled_page(seed):
    rng = random.Random(seed)

    def random_text(max_words=60):
        return prose(rng.randrange(10**9), rng.randint(1, max_words))

    def wrap(tag, css_class, inner):
        return (
            f"<{tag}>{inner}</{tag}>"
            if tag != "div" and seed % 2
            else f'<div class="{css_class}">{inner}</div>'
        )

    def maybe(markup):
        return markup * rng.randint(0, 1)

    title, *paragraphs = blocks = [
        random_text(8),
        *(random_text() for _ in range(rng.randint(1, 8))),
    ]
    menu = wrap(
        "nav",
        "menu",
        "".join(f'<li><a href="/">{random_text(2)}</a>' for _ in range(4)),
    )
    body = "".join(
        f"<p>{paragraph}</p>" + maybe(maybe(wrap("div", "ad", random_text())))
        for paragraph in paragraphs
    )
    comments = "".join(
        wrap("div", "comment", f"<p>{random_text(90)}</p>")
        for _ in range(rng.randint(1, 6))
    )
    main_html = wrap("article", "post", f"<h1>{title}</h1>{body}") + maybe(
        wrap("div", "comments", comments)
    )
    trailing_html = maybe(wrap("aside", "sidebar", f"<p>{random_text()}</p>")) + maybe(
        wrap("footer", "footer", random_text(12))
    )
    return (
        f"<html><title>{title}</title><body>{maybe(menu)}{main_html}{trailing_html}",
        "\n\n".join(blocks),
    )


@pytest.fixture(scope="module")
def weights(spark):
    edge_cases = [(None, "no page"), ("<p>no label", None), ("", "")]
    return train_extractor(
        make_df(
            spark,
            "html string, text string",
            [*map(labelled_page, range(120)), *edge_cases],
        )
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<P>a &amp;\n\t b&nbsp;<B>c</B>d<br>e<p>&#233;&copy; 1 < 2",
            ["a & b cd e", "é© 1 < 2"],
        ),
        (
            '<script>t = "</p><p>x"</script><style>p{}</style><!-- <p>y --><title>z</title>a',
            ["a"],
        ),
        (
            "<p title=\"a > b\" x='<p>'>a<div>b<p>c</div>d</span></table>",
            ["a", "b", "c", "d"],
        ),
        (
            '<div hidden><div>x</div>y</div><i style="display: none">z</i>a<svg><text>x</text></svg>b',
            ["ab"],
        ),
        (
            "<div><button>x<span>y</div>a<ul><li>b<li>c</ul><input hidden>d",
            ["a", "b", "c", "d"],
        ),
        (
            "a<![if x]><?pi?>b &lt;p&gt; &#" + "9" * 5000 + ";<p c='",
            ["ab <p> \N{REPLACEMENT CHARACTER}"],
        ),
        ("a" + "<b <!-- <p x='" * 30_000, ["a"]),
    ],
    ids=["text", "scripts", "attributes", "hidden", "unclosed", "odd markup", "broken"],
)
def test_parses_text_blocks_from_arbitrary_markup(page, blocks):
    assert list(filter(None, parse_pages([page]).texts)) == blocks


def enumerate_state_probabilities(potentials):
    """Return the parent states, node states and probability of every state assignment to the nodes of FOREST."""
    assignments = np.array(list(product(STATES, repeat=7)))
    parent_states = np.where(
        FOREST.parents < 0, WRAPPER, assignments[:, FOREST.parents]
    )
    unnormalized = np.exp(
        potentials[parent_states, assignments, np.arange(7)].sum(axis=1)
    )
    return parent_states, assignments, unnormalized / unnormalized.sum()


def test_message_passing_marginals_match_enumeration():
    potentials = np.random.default_rng(0).normal(size=(3, 3, 7))
    parent_states, assignments, probabilities = enumerate_state_probabilities(
        potentials
    )
    expected = np.zeros((3, 3, 7))
    np.add.at(
        expected, (parent_states, assignments, np.arange(7)), probabilities[:, None]
    )
    assert tree_model.compute_pairwise_marginals(FOREST, potentials) == pytest.approx(
        expected
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    featurized = FeaturizedForest(FOREST, rng.random((2, 7)), rng.random(7))
    initial_weights = rng.normal(size=(4, 3, 2))
    states = FOREST.states_around(np.array([0, 0, 1, 1, 0, 0, 0]))
    assert states.tolist() == [WRAPPER, CONTENT, CONTENT, CONTENT, *[BOILERPLATE] * 3]

    def log_likelihood(weights):
        _, assignments, probabilities = enumerate_state_probabilities(
            tree_model.compute_log_potentials(weights, featurized)[0]
        )
        return np.log(probabilities[(assignments == states).all(axis=1)].item())

    steps = 1e-5 * np.eye(initial_weights.size).reshape(-1, *initial_weights.shape)
    numerical_gradient = [
        (
            log_likelihood(initial_weights + step)
            - log_likelihood(initial_weights - step)
        )
        / 2e-5
        for step in steps
    ]
    assert tree_model.compute_log_likelihood_gradient(
        initial_weights, featurized, states
    ).ravel() == pytest.approx(numerical_gradient, abs=1e-6)


def test_extracts_exact_text_from_held_out_pages(spark, weights):
    rows = [
        (seed, f"https://example.com/{seed}", *labelled_page(seed))
        for seed in range(1000, 1200)
    ]
    assert_same_multiset(
        extract_main_text(make_df(spark, PAGES_SCHEMA, rows), weights),
        [(*row[:2], row[3]) for row in rows],
    )


def test_extracts_full_text_from_edge_case_and_long_pages(spark, weights):
    blocks = [prose(n, 12) for n in range(5000)]
    paragraphs = "".join(f"<p>{block}" for block in blocks)
    long_page = f'<html><body><article><h1>Long</h1>{paragraphs}</article><div class="comments">{paragraphs * 2}</div>'
    page, text = labelled_page(1001)
    rows = [
        (1, None, None, ""),
        (None, "u", "", ""),
        (2, "u", "<div>" * 3000, ""),
        *[(3, "u", page, text)] * 2,
    ]
    rows.append((4, "u", long_page, "\n\n".join(["Long", *blocks])))
    assert_same_multiset(
        extract_main_text(make_df(spark, PAGES_SCHEMA, rows), weights),
        [(*row[:2], row[3]) for row in rows],
    )
    assert extract_main_text(make_df(spark, PAGES_SCHEMA, []), weights).collect() == []


def test_training_requires_labelled_pages(spark):
    with pytest.raises(ValueError, match="labelled"):
        train_extractor(make_df(spark, PAGES_SCHEMA, []))
