"""Test main text extraction from synthetic pages, using both prior and learned weights."""

from __future__ import annotations

import html
import re
from itertools import islice, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellarbook.llm.extraction import (
    TokenWeights,
    find_max_subarray,
    extract_main_text,
    fit_token_weights,
)
from cellarbook.llm.queries import page_texts
from cellarbook.llm.tables import read_table
from tests.compare import rows
from tests.llm import layouts
from tests.llm.build import prose, table

FIRST = prose(1, 40)
SECOND = prose(2, 40)
OTHER = prose(3, 30)
BODY = f"<h1>A title</h1><p>{FIRST}</p><p>{SECOND}</p>"
TEXT = f"A title\n{FIRST}\n{SECOND}"
LINKS = "<div>" + "<div><a href='/x'>Some page</a></div>" * 8 + "</div>"

PAGES = {
    "furniture around": (
        f"<header><h1>Site</h1></header><nav>{OTHER}</nav><div id=cookie-notice>{OTHER}</div><article>{BODY}</article>"
        f"<aside>{OTHER}</aside><section class='comments'><article><p>{OTHER * 9}</article></section><footer>{OTHER}",
        TEXT,
    ),
    "furniture within": (
        f"<p>{FIRST}<div class='ad'>{OTHER}</div><form><label>Mail</label><input></form><p hidden>No</p><p>{SECOND}",
        f"{FIRST}\n{SECOND}",
    ),
    "only density tells": (
        f"{LINKS}<div>{BODY}</div>{LINKS}<div>All rights kept</div>",
        TEXT,
    ),
    "wrappers": (
        f"<body class=sidebar><form><div class='has-sidebar'><nav><main>{BODY}</main></div></form>",
        TEXT,
    ),
    "a titled form beside the article": (
        f"<form><h1>Join us</h1><p>{OTHER}</p></form><div>{BODY}</div>",
        TEXT,
    ),
    "a name that only starts like furniture": (
        f"<div class='commentary address navy'>{BODY}</div>",
        TEXT,
    ),
    "the article's own header": (
        f"<article><header><h1>A title</h1></header><p>{FIRST}<p>{SECOND}</article>",
        TEXT,
    ),
    "code and comments": (
        "<title>No</title><script>x = '</p><p>no'</script><STYLE>p {}</STYLE><!-- <p>no --><p title='a>b'>Yes</p>",
        "Yes",
    ),
    "references": (
        "<p> 1 &lt;b&gt; <i>&amp;</i>amp;\n\t&#233;&nbsp;x < y<br>z</p>",
        "1 <b> &amp; é x < y\nz",
    ),
    "overlong reference": (f"<p>a &#{'9' * 5000};</p>", "a �"),
    "cut off": (f"<p>{FIRST}</i></div><p>End<a href='", f"{FIRST}\nEnd"),
    "deeply nested": ("<div>" * 20_000 + "Deep" + "</span>" * 20_000, "Deep"),
    "no markup": ("Just words", "Just words"),
    "no article": (
        "<nav><a href=/>Home</a></nav><p> </p><footer>Small print</footer>",
        "",
    ),
}


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(-5, 5)))
def test_max_subarray_matches_brute_force(scores):
    start, stop = find_max_subarray(scores)
    bounds = range(len(scores) + 1)
    assert sum(scores[start:stop]) == max(
        sum(scores[low:high]) for low in bounds for high in bounds
    )


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text_with_prior_weights(name):
    page, text = PAGES[name]
    assert TokenWeights().main_text(page) == text


def test_supervised_fit_learns_layout_misclassified_by_prior(spark):
    def make_page(seed: int) -> str:
        return f"<div class=k1><p>{prose(seed)}</p></div><div class=zq><p>{prose(-seed - 99, 60)}</p></div>"

    labelled = table(
        spark,
        "html string, label string",
        [(make_page(seed), prose(seed)) for seed in range(20)],
    )
    assert TokenWeights().main_text(make_page(50)) != prose(50)
    assert fit_token_weights(labelled, label_column="label").main_text(
        make_page(50)
    ) == prose(50)


def test_unsupervised_fit_generalizes_to_held_out_pages(spark):
    pages = [
        layouts.page(layout, seed)[:1]
        for layout in layouts.LAYOUTS
        for seed in range(60)
    ]
    weights = fit_token_weights(table(spark, "html string", pages))
    for layout in layouts.LAYOUTS:
        held_out = [layouts.page(layout, seed) for seed in range(1000, 1100)]
        assert (
            sum(weights.main_text(page) == text for page, text in held_out) >= 95
        ), layout


def test_rare_layout_extraction_is_unaffected_by_high_key_cardinality(spark):
    def make_page(seed: int) -> str:
        return f"<div class=k1><p>{prose(seed, 20)}</p></div><div class=zq><p>{prose(-seed - 99, 15)}</p></div>"

    # Each synthetic container has more words than all pages of the rare layout combined.
    class_names = [
        "".join(letters) for letters in islice(product("bcdfghjk", repeat=6), 101_000)
    ]
    containers = [f"<p class={name}>{'a ' * 200}" for name in class_names]
    noise_pages = [
        ("<article>" + "".join(containers[start::100]), None) for start in range(100)
    ]
    rare_pages = [(make_page(seed), prose(seed, 20)) for seed in range(5)]
    held_out, text = make_page(50), prose(50, 20)
    assert TokenWeights().main_text(held_out) != text
    for labelled in (rare_pages, rare_pages + noise_pages):
        weights = fit_token_weights(
            table(spark, "html string, label string", labelled), label_column="label"
        )
        assert rows(
            extract_main_text(table(spark, "html string", [(held_out,)]), weights),
            "text",
        ) == [(text,)]
        assert weights.main_text(held_out) == text


def test_joined_and_broadcast_counts_produce_same_rows(spark):
    markup = [
        layouts.page(layout, seed)[0]
        for layout in layouts.LAYOUTS
        for seed in range(20)
    ]
    markup += [
        None,
        "",
        *(page for page, _ in PAGES.values()),
        *["<x-y class=k1>A copy</x-y>"] * 40_000,
    ]
    pages = table(
        spark,
        "page_id int, html string",
        list(enumerate(markup)),
        clashing=["text", "key", "tally"],
    )
    broadcast = fit_token_weights(pages)
    joined = fit_token_weights(pages, broadcast_tallies=3)
    assert joined.has_rare and not broadcast.has_rare
    assert rows(extract_main_text(pages, joined)) == rows(
        extract_main_text(pages, broadcast)
    )


def test_handles_null_empty_tied_duplicate_and_very_long_pages(spark):
    markup = [
        None,
        "",
        "<div>one</div><div>two</div>",
        BODY,
        BODY,
        f"<p>{FIRST}</p>" * 10_000,
    ]
    pages = table(
        spark,
        "page_id int, html string",
        list(enumerate(markup)),
        clashing=["text", "label"],
    )
    extracted = rows(
        extract_main_text(pages, fit_token_weights(pages)), "page_id", "text"
    )
    assert [text for _, text in extracted] == [
        "",
        "",
        "one",
        TEXT,
        TEXT,
        "\n".join([FIRST] * 10_000),
    ]
    empty_df = table(spark, "html string", [])
    assert rows(extract_main_text(empty_df, fit_token_weights(empty_df))) == []


def test_weights_fitted_on_sample_pages_generalize_to_other_layouts(spark, sample_dir):
    weights = fit_token_weights(read_table(spark, sample_dir, "pages"))
    assert {name: weights.main_text(page) for name, (page, _) in PAGES.items()} == {
        name: text for name, (_, text) in PAGES.items()
    }


def test_extracts_full_article_from_each_sample_page(spark, sample_dir):
    expected = []
    for page_id, url, page in rows(read_table(spark, sample_dir, "pages")):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert rows(page_texts(spark, sample_dir)) == expected
