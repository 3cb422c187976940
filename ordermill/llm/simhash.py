"""SimHash near-duplicate detection with a byte-position inverted index and count filtering.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. Each task uses posting
lists keyed by byte position and value to count the bytes two fingerprints share, keeps the candidate pairs that meet
that threshold, and verifies their Hamming distance.

A global posting list would hold 1/256 of the corpus, so the index is partitioned into buckets (the ``cell`` column)
of fingerprints that match on all bytes under a mask. The masks guarantee that every near-duplicate pair shares a
bucket. Tasks emit a spanning forest instead of every edge, and Spark merges the forests into connected components.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    to_json,
    when,
)
from xxhash import xxh64_intdigest

from ordermill.llm import arrays
from ordermill.llm.frames import (
    document_key,
    to_keyed_rows,
    materialize_and_clean_shuffle,
)
from ordermill.llm.workers import returns_memory
from ordermill.operators.components import connected_components
from ordermill.operators.keys import lookup
from ordermill.operators.windows import top_per_group

HASH_SEED = 42
FINGERPRINT_BYTES = 8
SHINGLES_PER_BATCH = 2**15
PAIRS_PER_BATCH = 2**20


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash fingerprint. A bit is 1 if it is set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, only A to Z are lowercased, and every occurrence of a shingle counts.
    Text with fewer than ``shingle_words`` words forms a single shingle. Null or blank text has fingerprint 0.
    """

    @returns_memory
    def fingerprint_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                (
                    _compute_fingerprint(text_bytes, shingle_words)
                    for text_bytes in arrays.iter_utf8_bytes(texts)
                ),
                pa.int64(),
            )

    return arrow_udf(fingerprint_batches, "long")(text)


def near_duplicate_classes(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    split_threshold: int = 256,
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its component.

    Fingerprints within Hamming distance ``max_distance`` are connected, as are all texts with no words. Duplicate
    input rows are preserved. Null ids are ignored when labelling, so ``component_id`` is null only if every id in the
    component is. Buckets with over ``split_threshold`` fingerprints are split further, which doesn't affect the result.
    """
    components_df = _assign_components(
        docs, shingle_words, max_distance, split_threshold
    )
    return components_df.select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    split_threshold: int = 256,
) -> DataFrame:
    """Keep exactly one row per component of ``near_duplicate_classes``: the one with the smallest id, nulls last.

    Ties on id are broken by a hash of the text, then by the remaining columns.
    """
    components_df = _assign_components(
        docs, shingle_words, max_distance, split_threshold
    )
    canonical_keys_df = (
        components_df.filter(col("key") == col("leader")).select("key").distinct()
    )
    deduped_df = top_per_group(
        to_keyed_rows(docs),
        ["key"],
        [to_json(col("row").dropFields("text"))],
        1,
        "copy",
    )
    return deduped_df.join(canonical_keys_df, "key", "left_semi").select("row.*")


def _compute_fingerprint(text_bytes: bytes, shingle_words: int) -> int:
    words = text_bytes.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(hash_batch := np.fromiter(islice(hashes, SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(hash_batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, split_threshold: int
) -> DataFrame:
    """Return each document's ``key`` and ``fingerprint``, with the smallest key in its component as ``leader``."""
    if not 0 <= max_distance <= FINGERPRINT_BYTES - 2:
        raise ValueError(
            f"max_distance must lie between 0 and {FINGERPRINT_BYTES - 2}."
        )
    fingerprints_df = materialize_and_clean_shuffle(
        docs.select(
            document_key().alias("key"),
            simhash("text", shingle_words).alias("fingerprint"),
        )
    )
    buckets_df = _bucket_fingerprints(
        fingerprints_df.select("fingerprint").distinct(), max_distance, split_threshold
    )
    partitioned_df = buckets_df.repartition("mask", "cell").sortWithinPartitions(
        "mask", "cell", "fingerprint"
    )
    edges_df = partitioned_df.mapInArrow(
        partial(_spanning_edges, max_distance=max_distance), "one long, other long"
    )

    roots_df = connected_components(edges_df, "one", "other").withColumnRenamed(
        "node", "fingerprint"
    )
    components_df = lookup(fingerprints_df, roots_df, "fingerprint").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    return lookup(
        components_df,
        components_df.groupBy("root").agg(F.min("key").alias("leader")),
        "root",
    )


def _block_masks(num_blocks: int, max_distance: int) -> list[int]:
    """Split the fingerprint bytes into blocks and return every mask that covers all but ``max_distance`` of them."""
    block_bits = [
        sum(0xFF << 8 * int(byte) for byte in block)
        for block in np.array_split(range(FINGERPRINT_BYTES), num_blocks)
    ]
    masks = [
        sum(subset) for subset in combinations(block_bits, num_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _bucket_fingerprints(
    fingerprints_df: DataFrame, max_distance: int, split_threshold: int
) -> DataFrame:
    """Bucket fingerprints into rows of ``mask``, ``cell`` and ``fingerprint``, dropping singleton coarse buckets.

    Buckets larger than ``split_threshold`` are split using masks that cover all but ``max_distance`` bytes. This caps
    them at ``256 ** max_distance`` distinct fingerprints, regardless of how many near-duplicates the corpus has.
    """

    def build_masks(num_blocks: int) -> Column:
        return lit(_block_masks(num_blocks, max_distance)).cast("array<long>")

    def apply_masks(df: DataFrame, masks: Column) -> DataFrame:
        exploded_df = df.select("fingerprint", explode(masks).alias("mask"))
        return exploded_df.withColumn(
            "cell", col("fingerprint").bitwiseAND(col("mask"))
        )

    coarse_df = apply_masks(fingerprints_df, build_masks(max_distance + 2))
    bucket_sizes_df = coarse_df.groupBy("mask", "cell").count().filter(col("count") > 1)
    fine_masks = F.filter(
        build_masks(FINGERPRINT_BYTES),
        lambda mask: mask.bitwiseAND(col("mask")) == col("mask"),
    )
    selected_masks = when(col("count") > split_threshold, fine_masks).otherwise(
        array("mask")
    )
    return apply_masks(
        lookup(coarse_df, bucket_sizes_df, ["mask", "cell"], "inner"), selected_masks
    )


def _spanning_edges(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_group(batches, "mask", "cell"):
        masks = batch["mask"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        is_distinct = arrays.change_mask(masks, fingerprints)
        masks = masks[is_distinct]
        fingerprints = fingerprints[is_distinct]
        nodes, node_idx = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        for left, right in _find_candidate_pairs(
            masks, fingerprints, FINGERPRINT_BYTES - max_distance
        ):
            is_match = (
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                )
                <= max_distance
            )
            roots = _union_roots(
                roots, node_idx[left[is_match]], node_idx[right[is_match]]
            )
        is_non_root = nodes[roots] != nodes
        yield pa.record_batch(
            {"one": nodes[is_non_root], "other": nodes[roots[is_non_root]]}
        )


def _find_candidate_pairs(
    masks: np.ndarray, fingerprints: np.ndarray, min_matches: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row index pairs that share a bucket and match in at least ``min_matches`` byte positions.

    Bytes under the mask are identical across a bucket, so they count as matches without being indexed, unless they
    alone meet the threshold.
    """
    bucket_ids = np.cumsum(arrays.change_mask(masks, fingerprints & masks))
    implicit_matches = masks.view(np.uint8).reshape(-1, FINGERPRINT_BYTES) != 0
    implicit_matches[implicit_matches.sum(axis=1) >= min_matches] = False
    rows, positions = np.nonzero(~implicit_matches)
    terms = (
        bucket_ids[rows] * FINGERPRINT_BYTES + positions
    ) * 256 + fingerprints.view(np.uint8).reshape(-1, FINGERPRINT_BYTES)[
        rows, positions
    ]

    order = np.argsort(terms, kind="stable")
    postings = rows[order]
    next_posting = np.argsort(order) + 1
    pair_counts = np.searchsorted(terms[order], terms, "right") - next_posting
    required_matches = min_matches - implicit_matches.sum(axis=1)
    for row_slice in arrays.slices_by_weight(
        np.bincount(rows, pair_counts).astype(np.int64), PAIRS_PER_BATCH
    ):
        term_slice = slice(*np.searchsorted(rows, (row_slice.start, row_slice.stop)))
        candidate_rows = postings[
            arrays.concat_ranges(next_posting[term_slice], pair_counts[term_slice])
        ]
        pairs, match_counts = np.unique(
            np.repeat(rows[term_slice], pair_counts[term_slice]) * len(fingerprints)
            + candidate_rows,
            return_counts=True,
        )
        left, right = np.divmod(pairs, len(fingerprints))
        meets_threshold = match_counts >= required_matches[left]
        yield left[meets_threshold], right[meets_threshold]


def _union_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return each node's union-find root after adding edges, using min-root hooking and pointer jumping."""
    while (disjoint := roots[src] != roots[dst]).any():
        src = roots[src[disjoint]]
        dst = roots[dst[disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
