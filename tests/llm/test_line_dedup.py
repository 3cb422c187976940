"""Tests for line deduplication, checked against a brute-force reference implementation."""

import random

import pytest

from ordermill.llm import queries
from ordermill.llm.line_dedup import WHITESPACE_CHARS, remove_repeated_lines
from tests.llm import corpora
from tests.llm.corpora import make_documents, sort_rows


def brute_force_dedup(texts: list[str], min_lines: int) -> list[tuple[str, list[int]]]:
    seen, result = set(), []
    for text in texts:
        lines, repeated = text.split("\n"), set()
        non_blank_indices = [
            i for i, line in enumerate(lines) if line.strip(WHITESPACE_CHARS)
        ]
        for start in range(len(non_blank_indices) - min_lines + 1):
            run_indices = non_blank_indices[start : start + min_lines]
            run = tuple(lines[i].strip(WHITESPACE_CHARS) for i in run_indices)
            repeated.update(run_indices if run in seen else ())
            seen.add(run)
        result.append(
            (
                "\n".join(line for i, line in enumerate(lines) if i not in repeated),
                sorted(repeated),
            )
        )
    return result


def run_line_dedup(spark, texts, *options) -> list[tuple[str, list[int]]]:
    rows = sorted(
        remove_repeated_lines(make_documents(spark, texts), *options).collect()
    )
    return [(row.text, row.repeated_lines) for row in rows]


def test_keeps_first_occurrence_and_removes_entire_duplicate_runs(spark):
    texts = ["a\nb\nc\nd\ne", "x\nb\n\n c \r\nd\ne\ny", "a\nb\nz", None, ""]
    assert run_line_dedup(spark, texts) == [
        (texts[0], []),
        ("x\n\ny", [1, 3, 4, 5]),
        ("z", [0, 1]),
        (None, []),
        ("", []),
    ]


def test_keeps_shared_footer_only_in_first_document(spark, like_a_cluster):
    # The footer is synthetic test data.
    texts = [f"page {number}\nAll rights reserved." for number in range(200)]
    assert run_line_dedup(spark, texts) == [
        (texts[0], []),
        *((f"page {number}", [1]) for number in range(1, 200)),
    ]


def test_deduplicates_single_line_passage_over_fifty_words(spark):
    passage = corpora.generate_text(1, 51)
    texts = [passage, f"a\n{passage}\nb", f" {passage}\r"]
    assert run_line_dedup(spark, texts) == [(passage, []), ("a\nb", [1]), ("", [0])]


def test_removes_short_duplicates_within_document_and_near_long_run(spark):
    texts = ["a\n\na", "b\nc\nx\nb\nc", "a\nb\nc\nx\ny\nc"]
    assert run_line_dedup(spark, texts) == [
        ("a\n", [2]),
        ("b\nc\nx", [3, 4]),
        ("y", [0, 1, 2, 3, 5]),
    ]


@pytest.mark.parametrize(
    "min_lines, gram_lines", [(1, 1), (1, 2), (2, 2), (3, 2), (3, 3), (5, 1)]
)
def test_finds_all_duplicate_runs(spark, like_a_cluster, min_lines, gram_lines):
    rng = random.Random(min_lines)
    texts = [
        "\n".join(rng.choices(["a", "b", " b", "c", "dd", ""], k=rng.randrange(25)))
        for _ in range(60)
    ]
    assert run_line_dedup(spark, texts, min_lines, gram_lines) == brute_force_dedup(
        texts, min_lines
    )


def test_very_long_texts(spark):
    numbered_lines = [f"line {number}" for number in range(60_000)]
    texts = [
        "\n".join(numbered_lines),
        "\n".join(["new", *numbered_lines[500:], "end"]),
        "again\n" * 30_000,
    ]
    assert run_line_dedup(spark, texts) == brute_force_dedup(texts, 1)
    assert run_line_dedup(spark, texts, 3) == brute_force_dedup(texts, 3)


def test_null_ids_sort_last_and_duplicate_rows_get_same_result(spark):
    docs = corpora.with_conflicting_columns(
        make_documents(spark, ["a\nb\nc"] * 5, [None, 4, 4, 9, 9])
    )
    rows = remove_repeated_lines(docs).collect()
    expected = [(None, ""), (4, "a\nb\nc"), (4, "a\nb\nc"), (9, ""), (9, "")]
    assert sort_rows((row.doc_id, row.text) for row in rows) == sort_rows(expected)
    corpora.assert_conflicting_columns_preserved(rows)


def test_empty_table_returns_no_rows(spark):
    assert run_line_dedup(spark, []) == []


def test_query_matches_brute_force_on_sample_corpus(spark, medium):
    texts = [text for _, text in sorted(corpora.load_sample_texts(medium).items())]
    rows = sorted(queries.line_dedup(spark, medium).collect())
    assert [(row.text, row.repeated_lines) for row in rows] == brute_force_dedup(
        texts, 1
    )
    assert 0 < sum(row.n_removed_lines > 0 for row in rows) < len(rows) / 2
