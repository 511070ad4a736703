"""Tests for main-text extraction on synthetic HTML pages with various layouts."""

from __future__ import annotations

from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.made_up import (
    sort_rows,
    get_physical_plan,
    prose,
    add_conflicting_columns,
)
from walletgrade.llm import html_content
from walletgrade.llm.html_tokens import tokenize_page
from walletgrade.session import create_local_dataframe

MENU = "<ul>" + "<li><a href='/a?b>c'>Some link</a>" * 6 + "</ul>"
HEAD = (
    "<!DOCTYPE html><head><title>Site</title><script>if (a<b) x('</p>')</script></head>"
)
LAYOUTS = {
    "semantic": "<header><h1>Site</h1><nav>{menu}</nav></header><main><article><header><h1>{title}"
    "</h1></header>{first}<aside>{junk}</aside>{rest}<footer>{short}</footer></article>"
    "<section id=comments><article><p>{junk} {junk} {junk}</article></section></main>",
    "named": "<div class='page has-sidebar'><div id=cookieNotice>{short}</div><div class=post>"
    "<h1>{title}</h1><div class=entry-content>{first}<div class='ad-slot'><p>{junk}</div>{rest}"
    "</div></div><div class=sidebar><p>{short}</p></div></div>",
    "nameless": "<div class=a1>{menu}</div><div class=b2>{short}</div><div class=c3><H1>{title}"
    "</H1>{first}{rest}</div><div class=d4><h3>Replies</h3><div><a href=x>kim</a><p>{junk}</p>"
    "</div><div><a href=x>sam</a><p>{junk}</p></div></div><div>{short}</div>",
    "sections": "<div>{menu}</div><div><h2>{title}</h2><div class=k>{first}</div><!-- <p>old -->"
    "<div class=k>{rest}</div></div><form><p>{short}<input></form>",
    "table": "<form><table><tr><td>{menu}<td><h1>{title}</h1>{first}{rest}<tr><td>{short}</table>",
    "links inside": "<div><h1>{title}</h1>{first}<div class=q7>{menu}</div>{rest}</div>",
    "stray tags": "<span><div><header><h1>{title}</h1></header>{first}</span>{rest}</div>{short}",
    "boxed": "<div>{short}</div><div><h2>{title}</h2><div>{first}</div>{rest}</div><p>{short}",
    "tagged": "<div><p>{junk} {junk} {junk} {junk} {junk}</div><article class='tag-social'>"
    "<h1 id=social-media>{title}</h1>{first}{rest}</article>",
    "unnamed replies": "<main><div class=m1><h1>{title}</h1>{first}{rest}</div><div class=m2>"
    "<div><b>kim</b><p>{junk}</p></div></div></main>",
}


def generate_page(layout, seed):
    title, *blocks = [
        prose((seed, n), num_words) for n, num_words in enumerate((5, 70, 1, 45, 90, 2))
    ]
    html_blocks = [
        f"<p>\n  {text.replace(' ', ' <em>', 1).replace('é', '&eacute;')}"
        for text in blocks
    ]
    parts = {
        "title": title,
        "first": html_blocks[0],
        "rest": "</p>".join(html_blocks[1:]),
        "menu": MENU,
    }
    html = LAYOUTS[layout].format(junk=prose(seed, 60), short=prose(seed, 12), **parts)
    return f"{HEAD}<body>{html}", "\n".join([title, *blocks])


def pages(spark, rows):
    return add_conflicting_columns(
        create_local_dataframe(spark, rows, "html string, text string")
    )


@pytest.fixture(scope="module", params=["text", None])
def weights(request, spark):
    labelled_pages = [
        generate_page(layout, seed) for layout in LAYOUTS for seed in range(20)
    ]
    return html_content.fit_weights(
        pages(spark, [*labelled_pages, (None, None)]), request.param
    )


@given(st.lists(st.integers(-9, 9), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    sums = [
        sum(scores[start:end]) for start, end in combinations(range(len(scores) + 1), 2)
    ]
    assert sum(scores[html_content.find_max_subarray(scores)]) == max([0, *sums])


def test_weights_reward_words_and_penalize_tags(weights):
    assert all(
        (weight > 0) == kind.endswith("_words") for (kind, _), weight in weights.items()
    )
    prior_weights = html_content.weights_from_counts({})
    assert weights["paragraph_words", True] > prior_weights["paragraph_words", True]
    assert weights["article_tag", False] < prior_weights["article_tag", False]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_exact_article_text_from_unseen_pages(weights, layout):
    html, expected = generate_page(layout, "unseen")
    assert html_content.extract_page_text(html, weights) == expected


@pytest.mark.parametrize("paragraphs", [1, 6, 20])
@pytest.mark.parametrize(
    "layout",
    [
        "<main><section>{lead}</section><section>{rest}</section></main>",
        "<main><div class=a>{lead}</div><div class=b><div>{rest}</div></div>{reply}</main>",
        "<div><section><div>{lead}</div></section><section><div>{rest}</div></section></div>",
        "<section>{lead}</section><aside>{short}</aside><section>{rest}</section>",
        "<div><div class=a>{lead}</div><div class=b>{rest}</div>{reply}</div>",
    ],
)
def test_extracts_full_article_across_sibling_containers(weights, layout, paragraphs):
    title, lead, *rest = [
        prose(n, num_words) for n, num_words in enumerate((5, 60, *[50] * paragraphs))
    ]
    html = f"{HEAD}<body>{MENU}{layout}<div>{{short}}</div>".format(
        lead=f"<h1>{title}</h1><p>{lead}</p>",
        rest="".join(f"<p>{text}</p>" for text in rest),
        reply=f"<div><b>kim</b><p>{prose('reply', 60)}</p></div>",
        short=prose("short", 12),
    )
    assert html_content.extract_page_text(html, weights) == "\n".join(
        [title, lead, *rest]
    )


def test_weak_labels_come_from_markup_not_core_region():
    tokens = tokenize_page(
        f"<div><h1>Title</h1><p>{prose(1, 90)}</div><article>Its own</article>"
    )
    assert [(t.text, t.in_core) for t in tokens if t.declared] == [("Its own", False)]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("just  words", "just words"),
        (
            "<article>1 < 2 &amp;lt; &#x33;<b>4</b>&nbsp;5<br>6<a href='",
            "1 < 2 &lt; 34 5\n6",
        ),
        (f"<p>&#{'0' * 5000}65; &#{'9' * 5000};", "A �"),
        ("<div><div>One two.</div><div>Three.</div></div>", "One two.\nThree."),
        ("<nav>menu</nav><script>unclosed <p>text", ""),
        ("<div>" * 30_000 + "deep" + "</span>" * 30_000, "deep"),
        ("<p>before" + "<a b='" * 30_000, "before"),
    ],
    ids=[
        "bare",
        "references",
        "long numbers",
        "boxes",
        "no content",
        "deep",
        "unclosed",
    ],
)
def test_handles_edge_case_markup(html, text):
    assert (
        html_content.extract_page_text(html, html_content.weights_from_counts({}))
        == text
    )


def test_handles_edge_case_rows(spark, weights):
    long_page = "<article>" + "<p>word</p>" * 30_000, "\n".join(["word"] * 30_000)
    rows = [(None, ""), ("", ""), long_page, *[generate_page("named", 0)] * 2]
    result_df = html_content.extract_main_text(
        pages(spark, [(h, "old") for h, _ in rows]), weights
    )
    assert sort_rows(result_df.select("html", "text").collect()) == sort_rows(rows)
    assert "Exchange" not in get_physical_plan(result_df)


def test_empty_table_yields_prior_weights(spark):
    weights = html_content.fit_weights(pages(spark, []))
    assert weights == html_content.weights_from_counts({})
    assert html_content.extract_main_text(pages(spark, []), weights).isEmpty()
