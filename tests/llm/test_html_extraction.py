"""Test HTML parsing, BiLSTM gradients and text extraction on layouts unseen in training. All pages are synthetic."""

import html
import re
from itertools import compress
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import support
from tests.llm.support import random_text
from tests.support.compare import assert_rows_equal
from tests.support.tables import frame
from tidegraph.llm import bilstm, queries
from tidegraph.llm.html_blocks import parse_page
from tidegraph.llm.html_extraction import (
    fit_block_labeller,
    label_blocks,
    extract_main_text,
)
from tidegraph.llm.html_features import block_features

MENU = (
    "<ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/a>About us</a></ul>"
)
LAYOUTS = {
    "semantic": (
        "<header><h1><a>Site</a></h1><p>{line}</p></header><nav>{menu}</nav><main><article><header><h1>{title}</h1>"
        "</header>{body}<aside>{line}</aside></article><section id=comments><h2>Replies</h2><article><p>{remark}</p>"
        "</article></section></main><aside><p>{remark}</p></aside><form><label>Mail</label><input><button>Send"
        "</button></form><footer>{line}</footer>"
    ),
    "named": (
        "<form id=page><div class='wrap has-sidebar'><div class=cookieBanner>{line}</div><div id=topnav>{menu}</div>"
        "<div class=post-content><h1>{title}</h1>{body}<div class=ad-slot>{line}</div></div><div class=comment-list>"
        "<p>{remark}</p></div><div class=sidebar><p>{remark}</p></div><div class=site-footer>{line}</div></div></form>"
    ),
    "anonymous": (
        "<div><div class=x1>{menu}</div><div class=x2><div class=x3><h1>{title}</h1>{body}</div>"
        "<div class=x4><h3>More</h3>{menu}</div></div><div class=x5>{line}</div></div>"
    ),
    "filed under social": "<nav>{menu}</nav><article class='post tag-social'><h2>{title}</h2>{body}</article>",
    "has a sidebar": (
        "<nav>{menu}</nav><article><h1>{title}</h1><div class='entry-content has-sidebar'>{body}</div></article>"
        "<footer>{line}</footer>"
    ),
    "contradicting classes": (
        "<nav>{menu}</nav><article class='story sponsored'><h1>{title}</h1><div class='content sidebar-right'>{body}"
        "</div></article><article class=comment><p>{remark}</p></article><footer>{line}</footer>"
    ),
    "unnamed discussion": (
        "<nav>{menu}</nav><article><h1>{title}</h1>{body}<section><h2>6 Comments</h2>"
        + "<div><p>{remark}</p></div>" * 6
        + "</section></article><footer>{line}</footer>"
    ),
    "wrapped in a menu's class": (
        "<div class=topbar>{menu}</div><div class='page nav-open'><div><h1>{title}</h1>{body}</div></div>"
        "<div class=footer>{line}</div>"
    ),
    "teasers after the article": (
        "<nav>{menu}</nav><main><article><h1>{title}</h1>{body}</article><section><h2>Read next</h2>"
        + "<article><h3><a href=/o>{line}</a></h3><p>{remark}</p></article>" * 3
        + "</section></main><footer>{line}</footer>"
    ),
    "table": "<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td><a>{line}</a></table><div><a>Terms</a> | <a>Help</a>",
}
HTML_FRAGMENTS = (
    "< > </ /> <! <![ ]]> ] [ <!-- --> <? <!DOCTYPE CDATA[ & &# &#x ; 9999999999 = ' \" p a <p> </p> <li> <td> "
    "<h1> <h2>Comments</h2> <article <div class= role= hidden sidebar <script> </script> <svg> <textarea> <plaintext>"
).split() + [" ", "\x00"]


def random_sentence(rng, num_words):
    return " ".join(random_text(rng, num_words).split()) + "."


def render_page(rng, layout, num_paragraphs):
    blocks = [
        random_sentence(rng, 6),
        *(random_sentence(rng, rng.randint(15, 90)) for _ in range(num_paragraphs)),
    ]
    body = "".join(f"<p>{block}</p>" for block in blocks[1:])
    boilerplate = {"line": random_sentence(rng, 9), "remark": random_sentence(rng, 40)}
    return layout.format(menu=MENU, title=blocks[0], body=body, **boilerplate), blocks


@pytest.fixture(scope="module")
def labeller(spark, sample):
    return fit_block_labeller(spark.read.parquet(f"{sample.folder}/pages.parquet"))


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>a <b>b</b>c\n\t d<p>e<br>f</p>g", ["a bc d", "e f", "g"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#x1F642; &copy x &nope;",
            ["<p> &amp; é🙂 © x &nope;"],
        ),
        (
            "<title>t</title><style>p{}</style><script>x='</p>'</script><!-- <p>c -->a<noscript>n</noscript>",
            ["a"],
        ),
        (
            "<p>a<span hidden>x</span>b<div style='display: none'><p>x</div><p hidden>x<p title='>'>c",
            ["ab", "c"],
        ),
        (
            "</div></b>1 < 2<ul><li>a<li>b</ul><table><tr><td>c<td>d",
            ["1 < 2", "a", "b", "c", "d"],
        ),
        ("<p>a <![ b</p><p>c<![ endif ]>d<![foo[ x ]]>e<![if !IE]>f", ["a", "cdef"]),
        (f"&#{'9' * 5000};&#{'0' * 5000}65;", ["\N{REPLACEMENT CHARACTER}A"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=[
        "inline",
        "references",
        "unread",
        "hidden",
        "broken",
        "marked sections",
        "long numbers",
        "deep",
    ],
)
def test_parse_page_extracts_text_blocks(markup, blocks):
    assert [block.text for block in parse_page(markup).blocks] == blocks


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.sampled_from(HTML_FRAGMENTS) | st.text(max_size=2), max_size=30).map(
        "".join
    )
)
def test_parse_page_handles_malformed_markup(markup):
    page = parse_page(markup)
    assert np.isfinite(block_features([page])).all()
    assert all(
        block.text == " ".join(block.text.split()) != "" for block in page.blocks
    )


@pytest.mark.parametrize(
    ("rest", "hints"),
    [("<article>a</article>", ("sidebar",)), ("<footer>a</footer>", ())],
)
def test_page_wrapper_class_hint_applies_only_when_article_is_outside(rest, hints):
    page = parse_page(
        f"<div class=sidebar><h1>Name</h1><p>most of the text</p></div>{rest}"
    )
    assert page.elements[1].hints == hints


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    initial = bilstm.initial_weights(5, 4, 3, rng)
    weights = {
        name: value + rng.normal(0, 0.1, value.shape) for name, value in initial.items()
    }
    features = rng.normal(size=(9, 5))
    lengths = np.array([3, 0, 5, 1])
    score_grads = rng.normal(size=9)
    for name, gradient in (
        bilstm.ForwardPass(weights, features, lengths).gradients(score_grads).items()
    ):
        delta = 1e-6 * rng.normal(size=gradient.shape)
        perturbed_weights = (
            weights | {name: weights[name] + step} for step in (delta, -delta)
        )
        scores_plus, scores_minus = (
            bilstm.ForwardPass(params, features, lengths).scores
            for params in perturbed_weights
        )
        assert score_grads @ (scores_plus - scores_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-5
        )


def test_scores_use_bidirectional_context_within_own_sequence_only():
    rng = np.random.default_rng(2)
    weights = bilstm.initial_weights(5, 8, 4, rng)
    features = rng.normal(size=(9, 5))
    lengths = np.array([2, 5, 2])
    perturbed = features + 3 * (np.arange(9) == 4)[:, None]
    differs = (
        bilstm.ForwardPass(weights, features, lengths).scores
        != bilstm.ForwardPass(weights, perturbed, lengths).scores
    )
    assert differs.tolist() == [False] * 2 + [True] * 5 + [False] * 2


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_exact_article_from_unseen_layouts(labeller, layout):
    rng = Random(3)
    cases = [render_page(rng, LAYOUTS[layout], rng.randint(2, 12)) for _ in range(50)]
    pages = [parse_page(markup) for markup, _ in cases]
    labelled_pages = zip(pages, label_blocks(pages, labeller), strict=True)
    extracted = [
        [block.text for block in compress(page.blocks, labels)]
        for page, labels in labelled_pages
    ]
    assert (
        np.mean(
            [
                actual == blocks
                for actual, (_, blocks) in zip(extracted, cases, strict=True)
            ]
        )
        >= 0.95
    )


@pytest.mark.parametrize(
    ("article", "replies"),
    [
        ("<p>{word}</p>", 0),
        ("<h1>{word}</h1><p>{word}</p>", 0),
        ("<p>{text}</p><p><a href=/s>{word} {word}</a></p><pre>{word}</pre>", 0),
        ("<p>{text}</p>", 40),
        ("", 0),
    ],
    ids=["one word", "two words", "link and code", "long discussion", "empty"],
)
def test_extracts_short_and_non_prose_articles_in_full(labeller, article, replies):
    rng, pages, expected = Random(5), [], []
    for _ in range(50):
        article_html = article.format(
            word=random_sentence(rng, 3).split()[0], text=random_sentence(rng, 40)
        )
        comments = "".join(f"<p>{random_sentence(rng, 60)}</p>" for _ in range(replies))
        before = f"<nav>{MENU}</nav><div class=ad>{random_sentence(rng, 8)}</div>"
        after = f"<div class=comments>{comments}</div><footer>{random_sentence(rng, 8)}</footer>"
        pages.append(parse_page(f"{before}<article>{article_html}</article>{after}"))
        expected.append([block.text for block in parse_page(article_html).blocks])
    labelled_pages = zip(pages, label_blocks(pages, labeller), strict=True)
    extracted = [
        [block.text for block in compress(page.blocks, labels)]
        for page, labels in labelled_pages
    ]
    assert (
        np.mean(
            [
                actual == blocks
                for actual, blocks in zip(extracted, expected, strict=True)
            ]
        )
        >= 0.95
    )


def test_handles_edge_case_and_very_long_pages(spark, labeller):
    long_page, blocks = render_page(Random(4), LAYOUTS["semantic"], 3_000)
    empty_pages = [None, "", "<html><body></body></html>", f"<nav>{MENU}</nav>"]
    snippets = [
        ("no tags at all", "no tags at all"),
        ("<p>one line</p>", "one line"),
        ("<article>a</article>", "a"),
    ]
    cases = [
        *((markup, "") for markup in empty_pages),
        *snippets,
        (long_page, "\n\n".join(blocks)),
    ] * 2
    pages_df = support.with_clashing_columns(
        frame(spark, [(markup,) for markup, _ in cases], "html string")
    )
    assert [
        row[0] for row in pages_df.select(extract_main_text("html", labeller)).collect()
    ] == [text for _, text in cases]


def test_report_contains_article_text_for_every_page(spark, sample):
    def build_expected_row(page):
        article_html = re.search(
            "<article>(.*)</article>", page.html or "<article></article>", re.DOTALL
        )[1]
        blocks = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in re.split("<p>", article_html)
        )
        text = "\n\n".join(filter(None, blocks))
        return page.page_id, page.url, text, len(text)

    assert_rows_equal(
        queries.page_texts(spark, sample.folder),
        list(map(build_expected_row, sample["pages"])),
    )
