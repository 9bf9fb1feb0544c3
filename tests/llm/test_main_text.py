"""Tests for main text extraction. All pages defined here are synthetic."""

import html
import random
import re
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpus import random_text, read_table_rows, table
from tests.support import assert_same_rows, rows
from tillroll.llm.chain_crf import ChainCrf, forward_backward
from tillroll.llm.main_text import (
    PRIOR_CRF,
    extract_main_text,
    main_text_column,
    train_extractor,
)
from tillroll.llm.queries import page_main_text
from tillroll.llm.tables import read_corpus_table

FIRST_PARAGRAPH = "The harbour was closed for a week, and the boats stayed in the bay until the storm had passed."
SECOND_PARAGRAPH = "On the eighth day the first ferry left again, with far more people on board than usual."

SEMANTIC_PAGE = f"""
    <head><title>T</title></head><body class="has-sidebar"><header><h1>Site</h1></header><nav><a href=/>Home</a></nav>
    <div class="cookie-notice">We use cookies.</div><main><article class="post tag-ads"><header><h1>Storm</h1></header>
    <p>{FIRST_PARAGRAPH}<div class="adSlot">Buy now, while stocks last.</div>
    <div>Un<b>broken</b>&nbsp;&amp;\n &#x263A;<br>on</div>
    <ul><li><a href="a>b">One</a><li>Two</ul><table><tr><td>1<td>2</table><script>x = "<p>no</p>"</script><!-- <p>no -->
    <form><label>Mail</label><button>Go</button></form><p hidden>no</p><section id="comments"><article><p>{SECOND_PARAGRAPH}
    </article></section></article><aside>{SECOND_PARAGRAPH}</aside></main><footer>© Site</footer>
"""
PLAIN_PAGE = f"""
    <div><a href=/>Home</a> <a href=/n>News</a></div><div id=w><div id=c><h1>Storm</h1><p>{FIRST_PARAGRAPH}</p><p>Yes.</p>
    <p>{SECOND_PARAGRAPH}</p></div><article><a href=/x>Another story that you may like to read</a></article></div>
    <div>© Site, all rights kept.</div>
"""
PAGES = {
    SEMANTIC_PAGE: f"Storm {FIRST_PARAGRAPH} Unbroken & ☺ on One Two 1 2",
    PLAIN_PAGE: f"Storm {FIRST_PARAGRAPH} Yes. {SECOND_PARAGRAPH}",
    f"<form id=page><main><p>{FIRST_PARAGRAPH}<p>1 < 2 <a href='cut": f"{FIRST_PARAGRAPH} 1 < 2",
    FIRST_PARAGRAPH: FIRST_PARAGRAPH,
    "<nav>Only a menu</nav><script>never closed": "",
    "": "",
}

COMMENT_TEXT = "I was on that ferry myself and have never seen such a crowd in all my years on the island."
BODY = f"<h1>Storm</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}"
ARTICLE = f"Storm {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
COMMENT_CARD = f"<div><div>ann, 2 May</div><p>{COMMENT_TEXT}</div>"
# The expected main text of each layout is exactly ARTICLE.
LAYOUTS = {
    "layout class": f'<div class="wrap sidebar-right"><article>{BODY}</article><div class=sidebar>{COMMENT_TEXT}</div></div>',
    "layout id": f"<div id=content-sidebar-wrap><div>{BODY}</div><div class=sidebar>{COMMENT_TEXT}</div></div>",
    "state class": f'<article class="post comments-open">{BODY}</article>',
    "page in a form": f"<form><div><a href=/>Home</a></div><div>{BODY}</div></form>",
    "site name in a banner": f"<div class=banner><h1>Site</h1><p>{COMMENT_TEXT * 3}</div><div>{BODY}</div>",
    "comments in the article": f"<article>{BODY}<div><h3>3 Comments</h3><div><p>{COMMENT_TEXT}</div></div></article>",
    "comments outweigh it": f"<div>{BODY}</div><div><div><h3>Comments (9)</h3></div>{f'<p>{COMMENT_TEXT}' * 9}</div>",
    "comments as articles": f"<div>{BODY}</div><div><h2>Comments</h2>{f'<article>{COMMENT_TEXT}</article>' * 9}</div>",
    "unnamed comments beside it": f"<div>{BODY}</div><div>{COMMENT_CARD * 20}</div>",
    "unnamed comments in it": f"<div>{BODY}<div>{COMMENT_CARD * 2}</div></div>",
    "related links": f"<article>{BODY}<div><h3>Related articles</h3><ul><li><a href=/a>Calm</a></ul></div></article>",
    "adverts": f"<article><div>Advertisement</div>{BODY}<div><b>Sponsored:</b> Boots at half price.</div></article>",
    "notices": f"<div>We use cookies to count visits.<button>OK</button></div>{BODY}<div>Site. All rights reserved.",
    "wrapped paragraphs": f"<div><h1>Storm</h1><div><div><p>{FIRST_PARAGRAPH}</div></div><div><div><p>{SECOND_PARAGRAPH}</div></div></div>",
    "table": f"<table><tr><td><a href=/>Home</a><td><h1>Storm</h1>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<tr><td>Since 1990</table>",
}
# Articles with passages that resemble boilerplate. All of their text must be preserved.
BOILERPLATE_LIKE_PAGES = [
    f"<article><h1>Comments</h1><p>{FIRST_PARAGRAPH}<h2>Discussion</h2><p>{SECOND_PARAGRAPH}<h2>5 thoughts on ferries</h2><p>Yes.</article>",
    f"<article>{BODY}<p>Sponsored walks paid for the pier.<p>They said that we use cookies too much.</article>",
    f"<article><h1>Storm</h1><p>Copyright Ann. All rights reserved.<p>We use cookies.</article>",
    f"<div>{BODY}<p>Copyright Ann. All rights reserved.</div>",
    f"<div><h1>Storm</h1><section><h2>Before</h2><p>{FIRST_PARAGRAPH}</section><section><h2>After</h2><p>{SECOND_PARAGRAPH}</section></div>",
    f"<article>{BODY}<div><p>Step 1<p>{FIRST_PARAGRAPH}</div><div><p>Step 2<p>{SECOND_PARAGRAPH}</div></article>",
]


@pytest.fixture(scope="module")
def trained(spark, typical):
    return train_extractor(read_corpus_table(spark, typical, "pages"))


def score_all_labellings(scores, transitions):
    return {
        labels: np.dot(labels, scores)
        + sum(transitions[a][b] for a, b in pairwise(labels))
        for labels in product((0, 1), repeat=len(scores))
    }


@pytest.mark.parametrize("length", range(1, 8))
def test_viterbi_and_marginals_match_brute_force(length):
    rng = np.random.default_rng(length)
    scores = rng.normal(size=8)
    transitions = rng.normal(size=(2, 2))
    path_scores = score_all_labellings(scores[:length], transitions)
    model = ChainCrf(
        {str(i): score for i, score in enumerate(scores)}, transitions.tolist()
    )
    assert tuple(model.viterbi([[str(i)] for i in range(length)])) == max(
        path_scores, key=path_scores.get
    )
    marginals, transition_counts = forward_backward(
        scores[None], np.arange(8)[None] < length, transitions
    )
    path_weights = np.exp(list(path_scores.values()))
    assert marginals[0, :length] == pytest.approx(
        np.average(list(path_scores), axis=0, weights=path_weights)
    )
    assert transition_counts[0, 1] == pytest.approx(
        np.average(
            [list(pairwise(path)).count((0, 1)) for path in path_scores],
            weights=path_weights,
        )
    )


def test_extracts_articles_from_typical_dataset(spark, typical):
    def extract_article(page):
        return " ".join(
            html.unescape(
                re.sub("<[^>]*>", " ", re.search("(?s)<article>.*</article>", page)[0])
            ).split()
        )

    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in read_table_rows(typical, "pages")
    ]
    assert_same_rows(page_main_text(spark, typical), expected)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_despite_misleading_or_missing_markup_hints(trained, layout):
    assert (
        extract_main_text(trained, LAYOUTS[layout])
        == extract_main_text(PRIOR_CRF, LAYOUTS[layout])
        == ARTICLE
    )


@pytest.mark.parametrize(
    "page", BOILERPLATE_LIKE_PAGES, ids=range(len(BOILERPLATE_LIKE_PAGES))
)
def test_preserves_text_that_resembles_boilerplate(trained, page):
    assert extract_main_text(trained, page) == " ".join(
        re.sub("<[^>]*>", " ", page).split()
    )


def test_extraction_resumes_at_heading_after_related_links(trained):
    page = f"<article><h1>Storm</h1><p>{FIRST_PARAGRAPH}<h2>Related links</h2><p>Calm<h2>After</h2><p>{SECOND_PARAGRAPH}</article>"
    assert (
        extract_main_text(trained, page)
        == f"Storm {FIRST_PARAGRAPH} After {SECOND_PARAGRAPH}"
    )


def test_extracts_text_from_unseen_layouts(spark, trained):
    edge_cases = {
        "<article>" + "<div><p>x " * 30_000: " ".join("x" * 30_000),
        "<a " * 100_000: "",
        None: "",
    }
    pages_df = table(
        spark, "pages", [(None, None, page) for page in [*PAGES, *edge_cases, ""]]
    )
    assert rows(pages_df.select(main_text_column(trained))) == [
        (text,) for text in [*PAGES.values(), *edge_cases.values(), ""]
    ]
    assert [extract_main_text(PRIOR_CRF, page) for page in PAGES] == list(
        PAGES.values()
    )


def test_training_on_labelled_pages_outperforms_prior(spark):
    rng = random.Random(11)

    def generate_labelled_page():
        blocks = [
            (rng.choice(["p", "p", "h6"]), random_text(rng, rng.randint(4, 40)))
            for _ in range(8)
        ]
        page = "".join(f"<{tag}>{text}</{tag}>" for tag, text in blocks)
        return page, " ".join(text for tag, text in blocks if tag == "p")

    train_pages, test_pages = (
        [generate_labelled_page() for _ in range(n_pages)] for n_pages in (80, 20)
    )
    model = train_extractor(
        spark.createDataFrame(train_pages, "html string, article string"), "article"
    )
    assert [extract_main_text(model, page) for page, _ in test_pages] == [
        text for _, text in test_pages
    ]
    assert (
        sum(extract_main_text(PRIOR_CRF, page) == text for page, text in test_pages) < 5
    )
