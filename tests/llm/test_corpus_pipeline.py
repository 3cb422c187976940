"""Tests for the corpus pipeline, using synthetic documents with known edge cases."""

from collections import Counter

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from ordermill.llm.frames import materialize_and_clean_shuffle
from tests.llm import corpora
from tests.llm.corpora import make_documents, generate_text

FOOTER = "kalo mine\nsuta ripo\nzuka lomi"
PASSAGE = generate_text(100, 51)
EDGE_CASE_DOCS = {
    100: None,
    101: "",
    102: generate_text(1, 80, "да не по ра ст"),
    110: f"{generate_text(110, 80)}\n{FOOTER}",
    111: f"{generate_text(111, 80)}\n{FOOTER}",
    112: FOOTER,
    120: generate_text(120, 3000),
    121: f"{generate_text(120, 3000)} kalo",
    130: f"{generate_text(130, 200)}({PASSAGE})",
    131: f"[{PASSAGE}]{generate_text(131, 200)}",
    140: generate_text(140, 60_000),
    None: generate_text(150, 80),
}
CLEAN_DOCS = {doc_id: generate_text(doc_id, 10 + 5 * doc_id) for doc_id in range(30)}
IRREGULAR_IDS = [1, 2, 3, 7, 7, 8, None]
IRREGULAR_TEXTS = [
    None,
    "",
    " \n",
    generate_text(4, 80),
    generate_text(4, 80),
    generate_text(5, 60_000),
    generate_text(6, 80),
]


@pytest.fixture(scope="module")
def results(spark) -> dict[str, list]:
    rows = [*CLEAN_DOCS.items(), *EDGE_CASE_DOCS.items(), (3, CLEAN_DOCS[3])]
    langs = [None if doc_id in (5, 102) else "kalo" for doc_id, _ in rows]
    docs = make_documents(
        spark, [text for _, text in rows], [doc_id for doc_id, _ in rows], lang=langs
    )
    docs = corpora.with_conflicting_columns(docs).withColumns(
        {"n_chars": length("text"), "repeated_lines": lit(7)}
    )
    stage_outputs, input_dtypes = {}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize_and_clean_shuffle(stage(spark, docs, "unused"))
        stage_outputs[name] = docs.collect()
    return stage_outputs


def get_stage_texts(results, stage: str) -> dict:
    return {row.doc_id: row.text for row in results[stage]}


def test_each_stage_applies_only_expected_changes(results):
    expected = {
        doc_id: text
        for doc_id, text in (CLEAN_DOCS | EDGE_CASE_DOCS).items()
        if doc_id not in (100, 101, 102)
    }
    assert get_stage_texts(results, "language_id") == expected

    expected[111] = generate_text(111, 80)
    del expected[112]
    assert get_stage_texts(results, "line_dedup") == expected

    del expected[121]
    assert get_stage_texts(results, "simhash_near_dedup") == expected
    assert len(results["simhash_near_dedup"]) == len(expected)

    expected |= {
        130: f"{generate_text(130, 200)}()",
        131: f"[]{generate_text(131, 200)}",
    }
    assert get_stage_texts(results, "suffix_array_dedup") == expected
    assert {row.doc_id for row in results["best_fit_packing"]} == set(expected)


def test_preserves_extra_columns_and_updates_n_chars(results):
    rows = results["suffix_array_dedup"]
    assert all(row.n_chars == len(row.text) and row.repeated_lines == 7 for row in rows)
    corpora.assert_conflicting_columns_preserved(rows)


@pytest.mark.parametrize(
    "stage, kept_ids",
    [
        ("language_id", [7, 7, 8, None]),
        ("line_dedup", [1, 2, 3, 7, 7, 8, None]),
        ("simhash_near_dedup", [1, 7, 8, None]),
        ("suffix_array_dedup", [1, 2, 3, 8, None]),
    ],
)
def test_stage_handles_irregular_rows_in_isolation(spark, stage, kept_ids):
    docs = make_documents(
        spark,
        IRREGULAR_TEXTS,
        IRREGULAR_IDS,
        lang=["kalo"] * 6 + [None],
        source=[None] * 7,
    )
    docs = docs.withColumns(
        {
            name: lit(name)
            for name in ("repeated_spans", "leader", "place", "draw", "a.b")
        }
    )
    input_by_id = {row.doc_id: row for row in docs.collect()}
    result = dict(corpus_pipeline.STAGES)[stage](spark, docs, "unused")
    assert result.dtypes == docs.dtypes
    assert corpora.sort_rows(result.collect()) == corpora.sort_rows(
        map(input_by_id.get, kept_ids)
    )


def test_line_dedup_stage_removes_one_and_two_line_duplicates(spark):
    footer = generate_text(200, 4)
    texts = {doc_id: f"{text}\n{footer}" for doc_id, text in CLEAN_DOCS.items()}
    texts |= {
        40: PASSAGE,
        41: f"{generate_text(41, 20)}\n{PASSAGE}",
        42: f"{PASSAGE}\n{footer}",
    }
    result = corpus_pipeline.delete_repeated_lines(
        spark, make_documents(spark, list(texts.values()), list(texts)), "unused"
    )
    expected = CLEAN_DOCS | {0: texts[0], 40: PASSAGE, 41: generate_text(41, 20)}
    assert corpora.sort_rows(result.collect()) == corpora.sort_rows(expected.items())


def test_language_filter_keeps_non_blank_documents_in_unlabeled_corpus(spark):
    result = corpus_pipeline.keep_known_languages(
        spark,
        make_documents(spark, IRREGULAR_TEXTS, IRREGULAR_IDS, lang=[None] * 7),
        "unused",
    )
    assert Counter(row.doc_id for row in result.collect()) == Counter([7, 7, 8, None])


def test_packs_all_irregular_rows(spark):
    docs = corpora.with_conflicting_columns(
        make_documents(
            spark, IRREGULAR_TEXTS, IRREGULAR_IDS, length=[None] * 7, piece=["x"] * 7
        )
    )
    first_pieces = [
        row
        for row in corpus_pipeline.pack_sequences(spark, docs, "unused").collect()
        if row.piece == 0
    ]
    assert Counter(row.doc_id for row in first_pieces) == Counter(IRREGULAR_IDS)
    assert {
        row.doc_id: row.length for row in first_pieces if row.doc_id in (1, 2, 3, 8)
    } == {1: 1, 2: 1, 3: 1, 8: 2048}


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    make_documents(spark, [], lang=[]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_packs_most_of_sample_corpus(spark, small, tmp_path):
    packed_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, small, str(tmp_path)).collect()
    }
    assert packed_ids == {
        row.doc_id
        for row in spark.read.parquet(
            f"{tmp_path}/suffix_array_dedup.parquet"
        ).collect()
    }
    texts = corpora.load_sample_texts(small)
    assert (
        len({texts[doc_id] for doc_id in packed_ids})
        == len(packed_ids)
        > 0.75 * len(texts)
    )
