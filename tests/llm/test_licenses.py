"""Test license scanning on synthetic documents that quote public licenses."""

import random
import re
import textwrap
from itertools import combinations, pairwise

import pytest

from starloom.llm.license_templates import TEMPLATES, Template
from starloom.llm.licenses import find_license_matches, scan_licenses
from tests.llm.support import (
    apply_random_edits,
    create_df,
    random_words,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows
from tests.support.plans import get_physical_plan

FULL_TEXTS = {template.license: template.text for template in reversed(TEMPLATES)}


def dice(a: str, b: str) -> float:
    bigrams_a, bigrams_b = (
        set(pairwise(re.findall(r"[^\W_]+", text.lower()))) for text in (a, b)
    )
    return 2 * len(bigrams_a & bigrams_b) / (len(bigrams_a) + len(bigrams_b))


def test_each_embedded_template_matches_only_its_own_license(spark):
    docs = create_df(
        spark, [(i, f"Lorem ipsum. {t.text} Dolor.") for i, t in enumerate(TEMPLATES)]
    )
    result = scan_licenses(docs)
    assert collect_sorted_rows(
        result.selectExpr("doc_id", "findings.license", "dice")
    ) == [(i, [template.license], 1.0) for i, template in enumerate(TEMPLATES)]
    assert not re.search(
        "Python|Pandas|Arrow|NestedLoop|Cartesian", get_physical_plan(result)
    )


def test_size_filter_keeps_all_templates_that_meet_threshold(spark):
    rng = random.Random(6)
    words = random_words(rng, 120)
    templates = [
        Template(str(size), " ".join(words[:size])) for size in range(10, 121, 5)
    ]
    sizes = [rng.randrange(10, 121) for _ in range(60)]
    edited_bodies = [
        apply_random_edits(rng, words[3 : size - 3], rng.randrange(8)) for size in sizes
    ]
    texts = [
        " ".join(words[:3] + body + words[size - 3 : size])
        for size, body in zip(sizes, edited_bodies, strict=True)
    ]
    matches = find_license_matches(
        create_df(spark, enumerate(texts)), templates, 80
    ).collect()
    full_matches = [
        m
        for m in matches
        if (m.first_word, m.end_word) == (0, len(texts[m.doc_id].split()))
    ]
    assert {(m.doc_id, m.license): m.dice for m in full_matches} == {
        (i, template.license): pytest.approx(score)
        for i, text in enumerate(texts)
        for template in templates
        if (score := dice(text, template.text)) >= 0.8
    }


def test_finds_short_notices_within_sentences(spark):
    cases = [
        ("This software is licensed under the MIT License.", [("MIT", 1.0, 3, 8)]),
        ("This program is distributed under the MIT License.", [("MIT", 1.0, 3, 8)]),
        (
            "This software is released under the ISC License; you may use it.",
            [("ISC", 1.0, 3, 8)],
        ),
        (
            "This work is licensed under the MIT License. Its fonts: released under the ISC License",
            [("MIT", 1.0, 0, 8), ("ISC", 1.0, 10, 15)],
        ),
    ]
    result = scan_licenses(
        create_df(spark, enumerate(text for text, _ in cases))
    ).collect()
    assert [row.findings for row in sorted(result)] == [
        findings for _, findings in cases
    ]


def test_best_score_matches_brute_force_over_all_spans(spark):
    rng = random.Random(7)
    template_words = [random_words(rng, size, vocabulary=6) for size in range(4, 16)]
    templates = [
        Template(str(i), " ".join(words)) for i, words in enumerate(template_words)
    ]
    docs = [
        random_words(rng, 5, 6)
        + apply_random_edits(rng, words, rng.randrange(3))
        + random_words(rng, 5, 6)
        for words in template_words * 4
    ]
    expected = {}
    for i, words in enumerate(docs):
        spans = [
            " ".join(words[a:b]) for a, b in combinations(range(len(words) + 1), 2)
        ]
        for template in templates:
            if (best_score := max(dice(span, template.text) for span in spans)) >= 0.8:
                expected[i, template.license] = pytest.approx(best_score)
    matches = find_license_matches(
        create_df(spark, enumerate(map(" ".join, docs))), templates, 80
    )
    result = matches.groupBy("doc_id", "license").max("dice").collect()
    assert {(i, name): best_score for i, name, best_score in result} == expected


def test_handles_modified_licenses_duplicates_and_edge_cases(spark):
    modified_bsd = FULL_TEXTS["BSD-3-Clause"].replace(
        "the copyright holder", "Example Ltd"
    )
    cases = [
        (textwrap.indent(modified_bsd, " * "), ["BSD-3-Clause"]),
        (
            "All rights reserved.\n" + FULL_TEXTS["MIT"],
            ["MIT", "LicenseRef-All-Rights-Reserved"],
        ),
        ("LICENCED!! UNDER!! CC | BY-NC | 4.0", ["CC-BY-NC-4.0"]),
        ("filler " * 300_000 + "Released under the MIT License.", ["MIT"]),
        ("Released under the ISC License. " * 300, ["ISC"]),
        (
            "The use of this software is subject to the terms of a licence that we sell.",
            [],
        ),
        (FULL_TEXTS["MIT"][:300], []),
        ("", []),
        (None, []),
    ]
    rows = [(i, text) for i, (text, _) in enumerate(cases)]
    docs = with_conflicting_columns(
        create_df(spark, [*rows, rows[0], (None, FULL_TEXTS["ISC"])])
    )
    assert collect_sorted_rows(
        scan_licenses(docs).selectExpr("doc_id", "findings.license")
    ) == [
        (None, ["ISC"]),
        *((i, licenses) for i, (_, licenses) in enumerate(cases)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_df(spark, [])).isEmpty()
