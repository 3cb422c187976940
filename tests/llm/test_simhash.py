"""Test SimHash fingerprints and near-duplicate classes against a brute-force all-pairs comparison."""

import random
import re

import pytest
import xxhash

from ordermill.llm import queries
from ordermill.llm.simhash import drop_near_duplicates, near_duplicate_classes, simhash
from tests.llm import corpora
from tests.llm.corpora import make_documents, sort_rows, generate_text


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def brute_force_classes(
    texts: dict[int, str | None], max_distance: int
) -> list[tuple[int, int, int]]:
    hashes = {doc_id: reference_fingerprint(text) for doc_id, text in texts.items()}
    component_ids = {}
    for root in sorted(hashes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += [
                    other
                    for other in hashes
                    if (hashes[node] ^ hashes[other]).bit_count() <= max_distance
                ]
    return sorted((doc_id, hashes[doc_id], component_ids[doc_id]) for doc_id in hashes)


def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "ONE\vtwo",
        "Äb c\x1cd e\r\nf g",
        "a b c d",
        generate_text(1, 70_000),
    ]
    rows = sorted(
        make_documents(spark, texts).select("doc_id", simhash("text")).collect()
    )
    assert [row[1] % 2**64 for row in rows] == [
        reference_fingerprint(text) for text in texts
    ]


@pytest.mark.parametrize(
    "max_distance, cell_size", [(0, 256), (2, 256), (2, 3), (3, 8), (6, 256)]
)
def test_classes_match_brute_force_with_many_near_duplicates(
    spark, max_distance, cell_size
):
    rng, texts = random.Random(4), [None, ""]
    for seed in range(3):
        words = generate_text(seed, 150).split()
        for _ in range(70):
            words[rng.randrange(len(words))] = str(rng.random())
            texts.append(" ".join(words))
    rng.shuffle(texts)
    expected = brute_force_classes(dict(enumerate(texts)), max_distance)
    rows = near_duplicate_classes(
        make_documents(spark, texts), 3, max_distance, cell_size
    ).collect()
    assert (
        sorted((row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows)
        == expected
    )
    assert 3 < len({component_id for _, _, component_id in expected}) < len(texts)


def test_component_ids_ignore_nulls_and_dedup_keeps_one_row_per_class(spark):
    first, second, third = (generate_text(seed, 40) for seed in range(3))
    docs = make_documents(
        spark,
        [first, first.replace("k", "K"), second, third, third],
        [None, 7, None, 3, 3],
        source="edcba",
    )
    classes = (
        near_duplicate_classes(corpora.with_conflicting_columns(docs))
        .drop("fingerprint")
        .collect()
    )
    assert sort_rows(classes) == sort_rows(
        [(None, 7), (7, 7), (None, None), (3, 3), (3, 3)]
    )

    deduped = drop_near_duplicates(corpora.with_conflicting_columns(docs)).collect()
    assert sort_rows((row.doc_id, row.source) for row in deduped) == sort_rows(
        [(7, "d"), (None, "c"), (3, "a")]
    )
    corpora.assert_conflicting_columns_preserved(deduped)


def test_handles_empty_table(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_corpus(spark, small, like_a_cluster):
    classes = brute_force_classes(corpora.load_sample_texts(small), 2)
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in classes
    ]
    assert (
        sorted(map(tuple, queries.simhash_near_dedup(spark, small).collect()))
        == expected
    )
