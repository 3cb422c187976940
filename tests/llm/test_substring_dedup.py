"""Test suffix arrays and repeated span detection against brute-force substring sorting and counting."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm import queries
from ordermill.llm.substring_dedup import remove_repeated_spans, repeated_spans
from ordermill.llm.suffix_arrays import (
    SortedRun,
    build_lcp_array,
    merge_runs,
    build_suffix_array,
)
from tests.llm import corpora
from tests.llm.corpora import make_documents, sort_rows, generate_text


def brute_force_spans(
    texts: list[str | None], width: int
) -> list[list[tuple[int, int]]]:
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(data[i : i + width])
        for data in encoded
        for i in range(len(data) - width + 1)
    )
    result = []
    for data in encoded:
        spans = []
        for i in range(len(data) - width + 1):
            if counts[hash(data[i : i + width])] > 1:
                spans.append(
                    (spans.pop()[0] if spans and spans[-1][1] >= i else i, i + width)
                )
        result.append(spans)
    return result


def assert_matches_brute_force(spark, texts, width, ids=None, **options):
    rows = repeated_spans(make_documents(spark, texts, ids), width, **options).collect()
    actual = (
        (row.doc_id, row.text, [tuple(span) for span in row.repeated_spans])
        for row in rows
    )
    assert sort_rows(actual) == sort_rows(
        zip(ids or range(len(texts)), texts, brute_force_spans(texts, width))
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"ab", b"\0", b"\xff", b"abcabc" * 20]), max_size=40
    ),
    st.integers(1, 500),
)
def test_suffix_and_lcp_arrays_match_brute_force(parts, limit):
    data = b"".join(parts)
    text = np.frombuffer(data, np.uint8)
    suffix_array = build_suffix_array(text)
    suffixes = [data[start:] for start in suffix_array]
    assert suffixes == sorted(data[start:] for start in range(len(data)))
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert build_lcp_array(text, suffix_array, limit).tolist() == [
        min(limit, length) for length in lcp_lengths
    ]


def test_merge_flags_duplicates_across_runs():
    strings = [[b"ab", b"cd"], [b"aa", b"zz"], [b"b\0"], [b"cd", b"ef"], [b"ef", b"zy"]]
    runs = [
        SortedRun(np.array(keys, "S2"), np.arange(len(keys)) + 2 * i)
        for i, keys in enumerate(strings)
    ]
    repeated = np.zeros(10, bool)
    merge_runs(runs, repeated)
    assert np.flatnonzero(repeated).tolist() == [1, 6, 7, 8]


@pytest.mark.parametrize(
    "width, shard_bytes, merge_size",
    [(1, 64, 9), (24, 200, 3), (24, 2**18, 512), (400, 900, 4)],
)
def test_spans_are_independent_of_shard_and_merge_sizes(
    spark, like_a_cluster, width, shard_bytes, merge_size
):
    rng = random.Random(width)
    passages = [generate_text(seed, 150) for seed in range(4)] + ["ab" * 400]

    def sample_excerpt() -> str:
        start = rng.randrange(300)
        return rng.choice(passages)[start : start + rng.randrange(600)] + generate_text(
            rng.random(), 6
        )

    texts = [
        "".join(sample_excerpt() for _ in range(rng.randrange(4))) for _ in range(40)
    ]
    assert_matches_brute_force(
        spark, [*texts, "?"], width, shard_bytes=shard_bytes, merge_size=merge_size
    )


def test_span_must_meet_minimum_length_within_one_document(spark):
    passage = generate_text(1, 200, "a b c d e f")
    texts = [
        f"1{passage[:400]}1",
        f"2{passage[:400]}2",
        f"3{passage[:399]}3",
        passage[200:400],
        passage[400:600],
    ]
    rows = sorted(
        repeated_spans(make_documents(spark, [*texts, passage[200:600]])).collect()
    )
    assert [[tuple(span) for span in row.repeated_spans] for row in rows] == [
        [(1, 401)],
        [(1, 401)],
        [],
        [],
        [],
        [],
    ]


def test_handles_nulls_duplicate_rows_and_large_duplicate_group(spark):
    first, second, third = (generate_text(seed, 30) for seed in range(3))
    texts = [
        None,
        "",
        first,
        first,
        second,
        third,
        f"{third}!",
        *[generate_text(9, 20)] * 40,
    ]
    ids = [0, 1, 2, 2, 2, None, None, *range(10, 50)]
    assert_matches_brute_force(spark, texts, 30, ids, shard_bytes=256, merge_size=8)


def test_handles_texts_exceeding_shard_size(spark):
    long_text = generate_text(5, 120_000)
    assert_matches_brute_force(
        spark, [long_text, long_text[240_000:260_000], "x" * 300_000], 400
    )


def test_removal_preserves_other_columns_and_character_boundaries(spark):
    texts = ["one é-shared middle-ä end", "two ĩ-shared middle-ö", "untouched", None]
    rows = sorted(
        remove_repeated_spans(
            corpora.with_conflicting_columns(make_documents(spark, texts)), 10
        ).collect()
    )
    assert [row.text for row in rows] == ["one  end", "two ", "untouched", None]
    corpora.assert_conflicting_columns_preserved(rows)


def test_handles_empty_table(spark):
    assert remove_repeated_spans(make_documents(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_corpus(spark, small):
    texts = corpora.load_sample_texts(small)
    expected = []
    for (doc_id, text), spans in zip(
        texts.items(), brute_force_spans(list(texts.values()), 400)
    ):
        deduped = bytearray(data := text.encode())
        for start, end in reversed(spans):
            del deduped[start:end]
        expected.append(
            (
                doc_id,
                len(data),
                len(data) - len(deduped),
                len(spans),
                hashlib.sha256(deduped).hexdigest(),
            )
        )
    assert any(row[3] for row in expected)
    assert sorted(
        row[:5] for row in queries.suffix_array_dedup(spark, small).collect()
    ) == sorted(expected)


def test_query_returns_deduplicated_text_and_digest_of_raw_bytes(spark, tmp_path):
    # Synthetic texts. In UTF-8, "é" and "ĩ" share their last byte and "ä" and "ö" their first, so span boundaries split them.
    passage, duplicate_text, unique_text = (
        generate_text(seed, 120) for seed in range(3)
    )
    cases = [
        (f"one é{passage}ä end", b"one \xc3\xa4 end", "one  end"),
        (f"two ĩ{passage}ö", b"two \xc4\xb6", "two "),
        (f"three {passage}ü", b"three \xbc", "three "),
        (duplicate_text, b"", ""),
        (f"<{duplicate_text}|{duplicate_text}>", b"<|>", "<|>"),
        (unique_text, unique_text.encode(), unique_text),
        ("", b"", ""),
        (None, b"", None),
    ]
    make_documents(spark, [text for text, _, _ in cases]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = queries.suffix_array_dedup(spark, str(tmp_path))
    assert result.columns[:5] == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    ]
    actual = [
        (row.n_bytes - row.n_removed, row.kept_sha256, row.text)
        for row in sorted(result.collect())
    ]
    assert actual == [
        (len(deduped), hashlib.sha256(deduped).hexdigest(), text)
        for _, deduped, text in cases
    ]
