"""Test token pieces against the tokenizers library, and sequence packing against its invariants and lower bounds."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pytest
from tokenizers import Tokenizer

from ordermill.llm import queries
from ordermill.llm.packing import (
    solve_subset_sum,
    minimum_slack_patterns,
    pack_pieces,
    assemble_sequences,
)
from ordermill.llm.token_pieces import token_pieces
from tests.llm import corpora
from tests.llm.corpora import make_documents, sort_rows, generate_text


def reference_pieces(texts, tokenizer_name: str, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(queries.resolve_tokenizer_path(tokenizer_name)))
    pieces = []
    for doc_id, text in texts:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_ids = ids[start : start + capacity]
            pieces.append(
                (doc_id, piece_index, start, len(piece_ids), piece_ids.tobytes())
            )
    return pieces


def validate_and_count_sequences(rows: list, capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, and return the number of sequences."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


@pytest.mark.parametrize("seed", range(25))
def test_subset_sum_is_optimal(seed):
    rng = random.Random(seed)
    available = {length: rng.randint(0, 5) for length in rng.sample(range(3, 60), 4)}
    capacity = rng.randrange(120)
    subset = solve_subset_sum(available, capacity)
    totals = (
        np.dot(counts, list(available))
        for counts in product(*(range(limit + 1) for limit in available.values()))
    )
    assert subset <= Counter(available) and sum(subset.elements()) == max(
        total for total in totals if total <= capacity
    )


def test_minimum_slack_beats_greedy_longest_first():
    assert (
        sum(pattern.sequences for pattern in minimum_slack_patterns({3: 2, 2: 4}, 7))
        == 2
    )


def test_pattern_count_stays_small_for_billions_of_pieces():
    rng = random.Random(1)
    available = {length: rng.randrange(10**10 // length) for length in range(1, 513)}
    patterns = list(minimum_slack_patterns(available, 512))
    used = Counter()
    for pieces, num_sequences in patterns:
        used.update({length: count * num_sequences for length, count in pieces.items()})
    total_tokens = sum(length * count for length, count in available.items())
    assert used == available and len(patterns) < 2000
    assert sum(pattern.sequences for pattern in patterns) < 1.001 * total_tokens / 512


def test_duplicates_get_distinct_positions_and_invalid_lengths_are_unassigned(
    spark, like_a_cluster
):
    lengths = [None, 0, -1, 10, 10, *[3] * 200, *[4] * 100]
    pieces = spark.createDataFrame(
        [(length, "replaced") for length in lengths], "length int, offset string"
    )
    rows = pack_pieces(corpora.with_conflicting_columns(pieces), 10).collect()
    assert Counter(row.length for row in rows) == Counter(lengths)
    assert {row.length for row in rows if row.sequence_id is None} == {None, 0, -1}
    assert (
        validate_and_count_sequences(
            [row for row in rows if row.sequence_id is not None], 10
        )
        == 102
    )
    corpora.assert_conflicting_columns_preserved(rows)
    with pytest.raises(ValueError, match="2 pieces are longer"):
        pack_pieces(pieces, 9)


@pytest.mark.parametrize(
    "name, by_word", [(queries.PACKING_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_token_pieces_match_reference_for_edge_case_and_long_texts(
    spark, name, by_word
):
    rng = random.Random(2)
    parts = [
        " ",
        "\n",
        "\t\r",
        "\x1c",
        " ",
        "́",
        "e",
        "ΟΣ",
        "İ",
        "'s",
        "It",
        "12",
        "!?",
        "🙂",
        "\0",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(200)]
    texts += [
        None,
        "",
        "a " * 15,
        "a " * 16,
        generate_text(1, 30_000),
        "twice",
        "twice",
    ]
    ids = [*range(len(texts) - 3), None, -1, -1]
    docs = corpora.with_conflicting_columns(make_documents(spark, texts, ids))
    rows = token_pieces(
        docs, queries.resolve_tokenizer_path(name), 16, 0, by_word
    ).collect()
    assert sort_rows(rows) == sort_rows(reference_pieces(zip(ids, texts), name, 16))


def test_assembled_sequences_contain_token_ids_at_piece_offsets(spark):
    docs = make_documents(spark, [generate_text(seed, seed) for seed in range(40)])
    packed = pack_pieces(
        token_pieces(
            docs, queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER), 32, 0
        ),
        32,
    )
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    for piece in packed.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


def test_handles_empty_table_and_null_text(spark):
    assert queries.packing_layout(make_documents(spark, [])).collect() == []
    assert queries.packing_layout(make_documents(spark, [None])).collect() == [
        (0, 0, 0, 1, zlib.crc32(bytes(4)), 0, 0)
    ]


def test_query_packs_sample_corpus_near_optimally(spark, medium):
    rows = queries.best_fit_packing(spark, medium).collect()
    expected = reference_pieces(
        corpora.load_sample_texts(medium).items(), queries.PACKING_TOKENIZER, 2048
    )
    assert sorted(row[:5] for row in rows) == sorted(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    )
    assert (
        validate_and_count_sequences(rows, 2048)
        <= sum(row.length for row in rows) / 2048 + 2
    )
