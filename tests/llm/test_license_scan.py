"""Tests for license scanning on injected notices. The surrounding texts and the small templates are synthetic."""

import random
import re

import pytest

from ordermill.llm import queries
from ordermill.llm.license_scan import TemplateIndex, license_matches
from ordermill.llm.license_templates import COMMON_TEMPLATES, Template
from tests.llm import corpora
from tests.llm.corpora import make_documents, generate_text

INDEX = TemplateIndex(COMMON_TEMPLATES)


def render_template(template: Template) -> str:
    return re.sub("[{}]", "", template.text)


def scan_licenses(
    text: str, index: TemplateIndex = INDEX, min_coverage: float = 0.75
) -> list[tuple[str, str, float]]:
    return [
        (name, text[start:end], coverage)
        for name, _, start, end, coverage in index.scan([text], min_coverage)[0]
    ]


def count_aligned_words(template: list[str], text: list[str]) -> int:
    """Count the matching words in the best local alignment, using the full Smith-Waterman matrix."""
    best = (0, 0)
    prev_row = [(0, 0)] * (len(text) + 1)
    for word in template:
        row = [(0, 0)]
        for j, token in enumerate(text):
            diag = (
                (prev_row[j][0] + 2, prev_row[j][1] + 1)
                if word == token
                else (prev_row[j][0] - 1, prev_row[j][1])
            )
            cell = max(
                diag,
                (prev_row[j + 1][0] - 1, prev_row[j + 1][1]),
                (row[-1][0] - 1, row[-1][1]),
            )
            row.append(cell if cell[0] > 0 else (0, 0))
        best, prev_row = max(best, *row), row
    return best[1]


def test_distinguishes_each_template_from_similar_licenses():
    for template in COMMON_TEMPLATES:
        matches = scan_licenses(
            f"{generate_text(1, 30)}\n{render_template(template)}\n{generate_text(2, 30)}"
        )
        assert matches == [
            (template.license, render_template(template).rstrip("."), 1.0)
        ]


def test_matches_notice_despite_case_comment_markers_and_small_edits():
    notice = "PERMISSION to use, copy, modify and distribute\n * this SOFTWARE for any lawful purpose with or "
    notice += (
        "without fee\n * is hereby granted, provided that the above copyright notice "
    )
    notice += "and this notice appear in all copies"
    assert scan_licenses(f"🙂 é /* {notice}. */") == [("ISC", notice, 32 / 34)]


@pytest.mark.parametrize(
    "text",
    [
        "Released under the Acme License.",
        "Licensed under the Apache License, Version 1.1.",
        "All rights are",
        "under the MIT",
    ],
)
def test_near_misses_do_not_match(text):
    assert scan_licenses(text) == []


@pytest.mark.parametrize("seed", range(20))
def test_coverage_matches_full_alignment(seed):
    rng = random.Random(seed)
    template = [f"w{rng.randrange(40)}" for _ in range(80)]
    text = template[rng.randrange(10) :]
    for _ in range(8):
        pos = rng.randrange(len(text))
        text[pos : pos + rng.randrange(2)] = ["edit"] * rng.randrange(2)
    index = TemplateIndex([Template("own", " ".join(template))])
    [(_, _, coverage)] = scan_licenses(" ".join(["x", *text, "y"]), index, 0.5)
    assert coverage == count_aligned_words(template, text) / 80


def test_breaks_ties_by_template_order():
    index = TemplateIndex(
        [Template("first", "free for all"), Template("second", "Free for all!")]
    )
    assert (
        scan_licenses("free for all, free for all", index)
        == [("first", "free for all", 1.0)] * 2
    )


def test_handles_irregular_rows_and_notices_at_end_of_long_text(spark):
    long_text = f"{generate_text(1, 300_000)} All rights reserved. Released under the MIT License."
    texts = [
        None,
        "",
        "Released under the",
        "MIT License",
        long_text,
        *["all rights reserved"] * 2,
    ]
    docs = (
        corpora.with_conflicting_columns(make_documents(spark, texts))
        .repartition(1)
        .sortWithinPartitions("doc_id")
    )
    rows = sorted(docs.withColumn("matches", license_matches("text")).collect())
    spans = [
        [row.text[match.start : match.end] for match in row.matches] for row in rows
    ]
    assert spans == [
        [],
        [],
        [],
        [],
        ["All rights reserved", "Released under the MIT License"],
        *[texts[-1:]] * 2,
    ]
    corpora.assert_conflicting_columns_preserved(rows)


def test_empty_input_or_empty_index_returns_no_matches(spark):
    assert make_documents(spark, []).select(license_matches("text")).collect() == []
    assert (
        INDEX.scan([None], 0.75) == [[]]
        and scan_licenses("all rights reserved", TemplateIndex([])) == []
    )


def test_query_finds_exactly_the_expected_licenses_in_sample_corpus(spark, medium):
    phrases = {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "MIT License",
    }
    texts = corpora.load_sample_texts(medium)
    expected = {
        doc_id: [name for name in phrases if phrases[name] in text]
        for doc_id, text in texts.items()
    }
    assert {
        row.doc_id: row.licenses
        for row in queries.license_scan(spark, medium).collect()
    } == expected
    assert any(expected.values())
