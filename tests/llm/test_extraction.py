"""Tests for main-text extraction from HTML. The pages built here are synthetic."""

import html
import random
import re
from collections import Counter

import pytest

from tests.llm.texts import (
    read_input_rows,
    has_clashing_columns,
    pages,
    make_sentence,
    table,
    with_conflicting_columns,
)
from tillstar.llm import extraction
from tillstar.llm.markup import LINK_WORDS, WORDS, tokenize

FIRST = make_sentence(1, 40)
SECOND = make_sentence(2, 30)
NOISE = make_sentence(3, 60)
BODY = f"<p>{FIRST}</p><p>{SECOND}</p>"
LINKS = "<ul>" + "<li><a href='/x?a=>'>Some page</a>" * 8 + "</ul>"


def extract(page: str) -> str:
    return extraction.select_main_text(tokenize(page), extraction.PRIOR_WEIGHTS)


def test_max_subarray_matches_brute_force():
    rng = random.Random(1)
    for _ in range(200):
        scores = [rng.randint(-5, 4) for _ in range(rng.randint(0, 12))]
        spans = [(a, b) for b in range(len(scores) + 1) for a in range(b + 1)]
        start, end = extraction.find_max_subarray(scores)
        assert sum(scores[start:end]) == max(sum(scores[a:b]) for a, b in spans)


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{LINKS}</div><div>{BODY}</div><div>{LINKS}<div>All rights reserved</div></div>",
        f"<table><tr><td>{LINKS}<td>{FIRST}<br>{SECOND}<td>{LINKS}</table>",
        f"<header>{NOISE}</header><main>{BODY}</main><aside><article>{NOISE}</article></aside>",
        f'<div class="cookie-notice">{NOISE}</div>{BODY}<div id=comments><p>{NOISE}</div>',
        f'<article><p>{FIRST}<div class="ad"><b>{NOISE}</b></div><p>{SECOND}</article>',
        f'<div class="page has-sidebar">{BODY}<form><label>{NOISE}</label><input></form></div>',
        f'<div class="content-sidebar-wrap"><div class="post category-social">{BODY}</div></div>',
        f"<form><nav>{LINKS}<article>{BODY}</article>{NOISE}</form>",
        f"<title>{NOISE}</title><SCRIPT>a='</p>{NOISE}'</script ><!-- <p>{NOISE} -->{BODY}<style>x",
        f'</div></p>{BODY}<p hidden>{NOISE}</p><p style="display: none">{NOISE}</p><a href="',
    ],
)
def test_extracts_only_article_across_layouts(page):
    assert extract(page) == f"{FIRST}\n{SECOND}"


@pytest.mark.parametrize(
    "listing",
    [
        "<table>" + "<tr><td>Tea</td><td>12</td></tr>" * 20 + "</table>",
        "<ol>" + "<li>Tea<li>12" * 20 + "</ol>",
        "<dl>" + "<dt>Tea</dt><dd>12</dd>" * 20 + "</dl>",
    ],
    ids=["table", "list", "definitions"],
)
def test_article_includes_short_items_and_excludes_menus(listing):
    archive = "<ul>" + "<li><a href='/may'>May</a> (12)</li>" * 20 + "</ul>"
    page = f"{archive}<p>{FIRST}</p>{listing}<p>{SECOND}</p>{LINKS}<p>All rights reserved</p>"
    assert extract(page).split("\n") == [FIRST, *["Tea", "12"] * 20, SECOND]


def test_decodes_html_entities_and_normalizes_whitespace():
    page = "<h1> A  title </h1><p><a>Fish</a> &amp;\n ch<b>ip</b>s &lt;b&gt; &#233; 1 < 2</p>"
    assert extract(page) == "A title\nFish & chips <b> é 1 < 2"


def test_parses_adversarial_markup_in_linear_time():
    for fragment in ["<div>", "</b>", "<a ", "<!--", "<script>", '<p x="', "&#1", "<"]:
        extract("<i>" + fragment * 50_000)
    assert extract("&#" + "9" * 5000 + ";") == "�"


def test_learned_weights_preserve_signs_and_fit_labels(spark):
    labelled_page = f"<h2>Menu</h2><article>{BODY}<ul><li>One<li>Two</ul></article>"
    weights = extraction.fit_token_weights(
        pages(spark, [(n, None, labelled_page) for n in range(500)])
    )
    assert {kind for kind, weight in weights.items() if weight > 0} == {
        WORDS,
        LINK_WORDS,
    }
    unlabelled_tokens = tokenize(re.sub("</?article>", "", labelled_page))
    assert (
        extraction.select_main_text(unlabelled_tokens, weights)
        == f"{FIRST}\n{SECOND}\nOne\nTwo"
    )
    assert (
        extraction.select_main_text(unlabelled_tokens, extraction.PRIOR_WEIGHTS)
        == f"Menu\n{FIRST}\n{SECOND}"
    )


def test_learns_from_known_text_without_semantic_markup(spark):
    page = f"<h2>Menu</h2>{BODY}<ul><li>One<li>Two</ul>"
    article = f"{FIRST}\n{SECOND}\nOne\nTwo"
    rows = [
        *[(page, article)] * 500,
        (page, None),
        (page, "Not on the page"),
        (None, article),
    ]
    labelled_df = table(spark, rows, html="string", truth="string")
    weights = extraction.fit_token_weights(labelled_df, known_text="truth")
    assert extract(page) != article
    assert extraction.select_main_text(tokenize(page), weights) == article


def test_weights_converge_as_corpus_grows():
    counts = {
        (WORDS, True): 400,
        (LINK_WORDS, True): 9,
        (LINK_WORDS, False): 3,
        ("div", False): 6,
    }
    small_corpus_weights, large_corpus_weights = (
        extraction._compute_log_odds_weights(
            Counter({key: count * scale for key, count in counts.items()})
        )
        for scale in (10**4, 10**10)
    )
    assert small_corpus_weights == pytest.approx(large_corpus_weights, abs=0.01)


def test_handles_edge_case_rows_and_empty_input(spark):
    htmls = [None, "", f"<nav>{NOISE}</nav>", "plain", "plain", BODY * 5000]
    input_df = with_conflicting_columns(
        pages(spark, [(n, None, page) for n, page in enumerate(htmls)])
    )
    weights = extraction.fit_token_weights(input_df.limit(0))
    rows = sorted(extraction.extract_main_text(input_df, weights).collect())
    long_text = "\n".join([FIRST, SECOND] * 5000)
    assert [row.text for row in rows] == ["", "", "", "plain", "plain", long_text]
    assert all(map(has_clashing_columns, rows))
    assert extraction.extract_main_text(input_df.limit(0)).collect() == []


def test_extract_page_texts_returns_full_article_for_each_page(spark, large_tables):
    expected = []
    for page in read_input_rows(large_tables, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert (
        sorted(extraction.extract_page_texts(spark, large_tables).collect()) == expected
    )
