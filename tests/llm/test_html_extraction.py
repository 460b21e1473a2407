"""Test main-text extraction on synthetic pages with various layouts."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starloom.llm.html_extraction import (
    TokenWeights,
    find_max_subarray,
    extract_main_text,
    fit_token_weights,
)
from starloom.llm.html_tokens import read_page
from starloom.llm.tables import read_table
from tests.llm.support import create_df, random_words, with_conflicting_columns
from tests.support.compare import collect_sorted_rows

PAGE_SCHEMA = "page_id bigint, html string"
PROSE = (
    "The river rose for three days and nobody in the town could say when it would stop."
)
MENU = "<ul>" + "<li><a href='/x'>Some section</a></li>" * 6 + "</ul>"

CASES = [
    (
        f"<head><title>T</title><script>x = '</p><article>'</script></head><header>{PROSE}</header>"
        f"<nav>{MENU}</nav><article><header><h1>Title</h1></header><p>One <b>bo</b>ld\n &amp; "
        f"&#233;<!-- <p>no --><div class='ad-slot'>{PROSE}</div><p><a href='a>b'>End.</a></article>"
        f"<div>{PROSE * 20}</div><footer>{PROSE}</footer>",
        "Title\nOne bold & é\nEnd.",
    ),
    (
        f"<div>{MENU}</div><div><h1>A long wet week</h1><p><a href=x>Look</a>: {PROSE}</p>"
        f"<aside>{PROSE}</aside><ul><li>one<li>two</ul><p>{PROSE}</p></div>"
        f"<div id='userComments'><p>{PROSE * 3}</p></div><div><div>Imprint</div></div>",
        f"A long wet week\nLook: {PROSE}\none\ntwo\n{PROSE}",
    ),
    (
        f"<main><article class='post tag-social'><p>{PROSE}<form><label>Name</label></form>"
        f"<article>{PROSE * 3}</article></article><article>Teaser text</article></main>",
        PROSE,
    ),
    (
        "<form><div class='sidebar-left'><nav>Menu</nav><article><h1>Kept</h1>too",
        "Kept\ntoo",
    ),
    (
        "<P CLASS=cookie-bar>Accept<P>Shown<span hidden>no</span> text<BR>more",
        "Shown text\nmore",
    ),
    (
        "<article><table><tr><td>a<td>b</table>1 < 2 &lt;p&gt;</b></article>x",
        "a\nb\n1 < 2 <p>",
    ),
    ("just words", "just words"),
    (
        f"<main><p>{PROSE}<p>{PROSE}</main><article>Teaser text</article>",
        f"{PROSE}\n{PROSE}",
    ),
    (f"<article><h1>Teaser</h1></article>{MENU}<main><p>{PROSE}</main>", PROSE),
    (
        f"<div><p>{PROSE}<p>{PROSE}</div><article>Teaser text</article>",
        f"{PROSE}\n{PROSE}",
    ),
    (
        f"<article><h1>First</h1>{PROSE}</article><div><hr></div><article>{PROSE}</article>",
        f"First\n{PROSE}\n{PROSE}",
    ),
    (f"<nav>{MENU}</nav><script>never closed <p>{PROSE}", ""),
    ("<article>" + "<div><p>word</p>" * 50_000, "\n".join(["word"] * 50_000)),
    ("<a " * 100_000, ""),
    ("", ""),
    (None, ""),
]


@pytest.mark.parametrize("trained", [False, True])
def test_extracts_only_article_text(spark, small_dir, trained):
    sample = read_table(spark, small_dir, "pages")
    weights = fit_token_weights(sample) if trained else TokenWeights()
    rows = [(None, CASES[6]), (0, CASES[0]), *enumerate(CASES)]
    pages = with_conflicting_columns(
        create_df(spark, [(i, html) for i, (html, _) in rows], PAGE_SCHEMA)
    )
    result = extract_main_text(pages, weights)
    assert result.columns == [*pages.columns, "text"]
    assert collect_sorted_rows(result, "page_id", "text") == [
        (i, text) for i, (_, text) in rows
    ]


def test_learns_tag_weights_for_unusual_layout_from_labels(spark):
    rng, rows, expected = random.Random(9), [], []
    for page_id in range(120):
        lines = [" ".join(random_words(rng, 3)) for _ in range(8)]
        boilerplate = "<ul>" + "<li>entry</li>" * 20 + "</ul><div>"
        content = "</div><div>".join(lines)
        page = f"{boilerplate}{content}</div>{boilerplate}"
        rows.append((page_id, page, len(boilerplate), len(boilerplate + content)))
        expected.append((page_id, "\n".join(lines)))
    pages = create_df(spark, rows, f"{PAGE_SCHEMA}, content_start int, content_end int")
    weights = fit_token_weights(pages.filter("page_id >= 20"))
    held_out = pages.filter("page_id < 20")
    assert (
        collect_sorted_rows(extract_main_text(held_out, weights), "page_id", "text")
        == expected[:20]
    )
    assert (
        collect_sorted_rows(extract_main_text(held_out), "page_id", "text")
        != expected[:20]
    )


@given(st.lists(st.integers(-5, 5), max_size=30))
def test_max_subarray_matches_brute_force(scores):
    sums = (
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    )
    assert sum(scores[find_max_subarray(scores)]) == max(sums)


@given(
    st.lists(
        st.sampled_from([*"<>/=\"' x&", "<p", "</p>", "<li>", "<main>", "<!--", "<h1>"])
    )
)
def test_tokenizes_arbitrary_markup_in_offset_order(parts):
    offsets = [token.offset for token in read_page("".join(parts)).tokens]
    assert offsets == sorted(offsets)


def test_fit_and_extract_handle_empty_input(spark):
    pages = create_df(spark, [], PAGE_SCHEMA)
    assert extract_main_text(pages, fit_token_weights(pages)).isEmpty()
