"""Test the batched Viterbi search against the sentencepiece library and brute-force segmentation."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from ordermill.llm import queries
from ordermill.llm.sentence_pieces import UNBATCHED_WORD_CHARS, Lattice, PieceModel
from tests.llm import corpora
from tests.llm.corpora import make_documents, generate_text


@pytest.fixture(scope="module")
def model():
    return PieceModel(queries.resolve_tokenizer_path(queries.PIECE_MODEL))


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model.serialized)


def segment_words(lattice: Lattice, words: list[str]) -> list[list[str]]:
    paths = lattice.best_paths(
        np.array([[ord(character) for character in word] for word in words], np.uint32)
    )
    return [
        [lattice.pieces[piece_id] for piece_id in path if piece_id >= 0]
        for path in paths
    ]


def random_vocabulary(seed: int) -> list[str]:
    rng = random.Random(seed)
    return sorted(
        {
            "a",
            "b",
            *("".join(rng.choices("ab", k=rng.randint(2, 5))) for _ in range(25)),
        }
    )


WORDS = ["".join(letters) for letters in product("ab", repeat=9)]


@pytest.mark.parametrize("seed", range(5))
def test_unigram_path_maximizes_score(seed):
    rng = random.Random(seed)
    scores = {piece: -rng.uniform(1, 9) for piece in random_vocabulary(seed)}

    def max_score(word: str) -> float:
        return max(
            (
                scores[piece] + max_score(word[len(piece) :])
                for piece in scores
                if word.startswith(piece)
            ),
            default=0,
        )

    for word, pieces in zip(
        WORDS, segment_words(Lattice(scores, merging=False), WORDS)
    ):
        assert "".join(pieces) == word and sum(
            map(scores.get, pieces)
        ) == pytest.approx(max_score(word))


@pytest.mark.parametrize("seed", range(20))
def test_bpe_path_matches_greedy_merging_with_tied_and_unordered_ranks(seed):
    rng = random.Random(seed)
    scores = {piece: -float(rng.randrange(8)) for piece in random_vocabulary(seed)}

    def apply_merges(parts: list[str]) -> list[str]:
        candidates = [
            (-scores[pair], i)
            for i in range(len(parts) - 1)
            if (pair := parts[i] + parts[i + 1]) in scores
        ]
        if not candidates:
            return parts
        _, i = min(candidates)
        return apply_merges([*parts[:i], parts[i] + parts[i + 1], *parts[i + 2 :]])

    assert segment_words(Lattice(scores, merging=True), WORDS) == [
        apply_merges(list(word)) for word in WORDS
    ]
    unbatched_word = "".join(rng.choices("ab", k=2 * UNBATCHED_WORD_CHARS))
    assert segment_words(Lattice(scores, merging=True), [unbatched_word]) == [
        apply_merges(list(unbatched_word))
    ]


def test_edge_case_and_long_texts_match_sentencepiece_and_round_trip(
    spark, model, library
):
    rng = random.Random(3)
    parts = [
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\0",
        "the",
        "ing",
        "a",
        "=",
        "-",
        "é",
        "梦",
        "龘",
        "🙂",
        "<s>",
        "<0x41>",
        "7",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(300)]
    texts += [
        None,
        "",
        " ",
        " " * 70,
        "a" * 200_000,
        "ab" * 700,
        "-" * 500,
        *["twice"] * 2,
    ]
    texts += [generate_text(1, 9000).replace(" ", ""), generate_text(2, 300_000)]
    docs = corpora.with_conflicting_columns(make_documents(spark, texts)).withColumn(
        "ids", model.encode("text")
    )
    rows = sorted(docs.withColumn("back", model.decode("ids")).collect())
    assert [row.ids for row in rows] == [
        None if text is None else library.encode(text) for text in texts
    ]
    assert [row.back for row in rows] == texts
    corpora.assert_conflicting_columns_preserved(rows)


def test_decode_skips_control_tokens_and_invalid_ids(spark, model, library):
    hello_ids = library.encode("Hello")
    valid = [[], [library.bos_id(), *hello_ids, library.eos_id()]]
    valid += [[library.piece_to_id(piece)] for piece in ("<0xFF>", "<unk>", "<0x20>")]
    df = spark.createDataFrame(
        list(enumerate([*valid, [-1, None, *hello_ids, 10**6], None])),
        "at int, ids array<int>",
    )
    decoded = [row[1] for row in sorted(df.select("at", model.decode("ids")).collect())]
    assert decoded == [*map(library.decode, valid), "Hello", None]


def test_handles_empty_table_and_null_or_empty_text(spark, model):
    assert (
        make_documents(spark, []).select(model.decode(model.encode("text"))).collect()
        == []
    )
    assert make_documents(spark, [None]).select(
        model.decode(model.encode("text"))
    ).collect() == [(None,)]
    assert make_documents(spark, [""]).select(model.encode(col("text"))).collect() == [
        ([],)
    ]


def test_query_matches_sentencepiece_on_sample_corpus(spark, medium, library):
    rows = queries.sentencepiece_round_trip(spark, medium).collect()
    expected = {
        doc_id: library.encode(text)
        for doc_id, text in corpora.load_sample_texts(medium).items()
    }
    assert {row.doc_id: row.ids for row in rows} == expected
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in rows)
