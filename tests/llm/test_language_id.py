"""Tests for language identification on held-out texts. The two toy languages are synthetic."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from ordermill.llm import queries
from ordermill.llm.language_id import fit_language_model, sample_cutoffs
from tests.llm import corpora
from tests.llm.corpora import make_documents, generate_text

SYLLABLES = {"north": "ka lo mi ne su ta", "south": "br ög ich zw eu ft"}


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (generate_text(seed, 5 + seed, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(80)
    ]
    rows += [(None, "west"), ("123", "east"), ("no label", None), *[rows[0]] * 100]
    return corpora.with_conflicting_columns(
        make_documents(
            spark, [text for text, _ in rows], lang=[lang for _, lang in rows]
        )
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training, centroids=3, texts_per_language=60)


def predict_languages(spark, model, texts) -> list:
    return [
        row[1]
        for row in sorted(
            make_documents(spark, texts)
            .select("doc_id", model.predict("text"))
            .collect()
        )
    ]


def test_fits_multiple_unit_norm_centroids_per_language(model):
    assert model.languages == ["north"] * 3 + ["south"] * 3
    assert np.allclose(np.linalg.norm(model.centroids, axis=0), 1, atol=1e-4)


def test_fit_ignores_row_order_and_duplicates(training, model):
    refitted = fit_language_model(
        training.select("text", "lang").distinct(), centroids=3, texts_per_language=60
    )
    assert np.array_equal(refitted.centroids, model.centroids)


@pytest.mark.parametrize("size", [1, 2000])
def test_sample_cutoffs_select_smallest_hashes_for_common_and_rare_languages(
    spark, size
):
    hashed = spark.range(30_000).selectExpr(
        "if(id < 5, 'rare', 'common') AS lang", "xxhash64(id div 2) AS draw"
    )
    rows = hashed.collect()
    bottom_k = {
        lang: sorted({row.draw for row in rows if row.lang == lang})[:size]
        for lang in ("rare", "common")
    }
    assert dict(sample_cutoffs(hashed, size).collect()) == {
        lang: hashes[-1] for lang, hashes in bottom_k.items()
    }


def test_accepts_short_and_very_long_texts(spark, model):
    mostly_south = f"{generate_text(1, 50, SYLLABLES['north'])[:12]} {generate_text(2, 250_000, SYLLABLES['south'])}"
    preds = predict_languages(
        spark,
        model,
        ["Kalo!", generate_text(500, 40, SYLLABLES["south"]).upper(), mostly_south],
    )
    assert [(pred.lang, pred.rejected) for pred in preds] == [
        ("north", False),
        ("south", False),
        ("south", False),
    ]
    assert all(0 < pred.score <= 1 for pred in preds)


def test_rejects_unknown_languages_but_reports_nearest_language(spark, model):
    preds = predict_languages(
        spark,
        model,
        [
            generate_text(3, 60, "да не по ра ст"),
            generate_text(4, 60, "qx yj dv pq xy"),
        ],
    )
    assert all(pred.rejected and pred.lang in SYLLABLES for pred in preds)


def test_texts_without_letters_are_undetermined(spark, model):
    assert set(predict_languages(spark, model, [None, "", " \n", "12 + 3 = 15 ✓"])) == {
        ("und", 0.0, True)
    }


def test_breaks_ties_alphabetically_by_language(spark):
    tied_model = fit_language_model(
        make_documents(spark, ["same words"] * 2, lang=["b", "a"])
    )
    assert predict_languages(spark, tied_model, ["same words"])[0].lang == "a"


def test_model_fitted_on_empty_table_predicts_undetermined(spark):
    empty_model = fit_language_model(make_documents(spark, [], lang=[]))
    assert predict_languages(spark, empty_model, ["some words", "123"]) == [
        ("und", 0.0, False),
        ("und", 0.0, True),
    ]
    assert predict_languages(spark, empty_model, []) == []


def test_held_out_accuracy_on_sample_corpus(spark, medium):
    labels = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(f"{medium}/documents.parquet").to_pylist()
    }
    rows = queries.language_identification(spark, medium).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )
    assert np.mean([row.rejected for row in rows]) < 0.03
