"""Exact top-k search over sparse integer vectors using exhaustive term-at-a-time scoring.

Each candidate shard is converted to an inverted index with one posting list per term. Queries are processed in small
batches, with each term's weighted postings accumulated into a dense score array. A partial sort selects the top
results per shard, and Spark merges them across shards.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, isnotnull, struct, transform

from ordermill.llm import arrays
from ordermill.llm.vector_search import (
    Tiling,
    top_k_indices,
    is_finite,
    search_in_tiles,
)

SCORES_PER_BATCH = 2**17
# Posting lists that cover more than this fraction of a shard are stored as dense arrays, without row indices.
DENSE_POSTINGS_RATIO = 0.125


def exact_top_k(
    queries: DataFrame, candidates: DataFrame, k: int = 20, tiling: Tiling = Tiling()
) -> DataFrame:
    """Return the top ``k`` candidates per query by inner product, as ``query_id, rank, vec_id, score``.

    Both DataFrames need ``vec_id`` and ``entries``, an array of structs with integer ``term`` and ``weight``; other
    columns are ignored. Self-matches (same id) are excluded. Candidates that share no term with the query are still
    ranked, with score 0, and ties go to the smaller id. If there are at most ``k`` candidates, all are returned.

    Rows with a null id or array are dropped. Entries containing a null are ignored, and weights of repeated terms
    are summed. Rows are deduplicated by id, keeping the smallest array. The job fails if scores could overflow int64.
    """

    def clean_vectors(vectors: DataFrame) -> DataFrame:
        valid_entries = F.filter(
            "entries", lambda entry: entry["term"].isNotNull() & (entry["weight"] != 0)
        )
        return vectors.filter(isnotnull("entries")).select(
            "vec_id", valid_entries.alias("entries")
        )

    return search_in_tiles(
        clean_vectors(queries),
        clean_vectors(candidates),
        partial(_search_shard, k=k),
        k,
        "long",
        tiling,
    )


def quantize_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    """Quantize each ``embedding`` to ``entries`` of dimension index and ``floor(scale * x)`` for ``exact_top_k``.

    Drops vectors that are null or contain a null or non-finite component.
    """
    entries = transform(
        "embedding",
        lambda x, term: struct(
            term.alias("term"), floor(x.cast("double") * scale).alias("weight")
        ),
    )
    return vectors.filter(is_finite("embedding")).select(
        "vec_id", entries.alias("entries")
    )


def _flatten_entries(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten all entries into parallel arrays of row indices, terms and weights."""
    entries = vectors["entries"].combine_chunks()
    terms, weights = (
        entries.flatten().field(name).to_numpy().astype(np.int64)
        for name in ("term", "weight")
    )
    return pc.list_parent_indices(entries).to_numpy(), terms, weights


def _iter_postings(
    vectors: pa.Table, score_dtype: type
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each term with its posting list: ascending row indices and the corresponding weights."""
    rows, terms, weights = _flatten_entries(vectors)
    order = np.argsort(terms, kind="stable")
    group_starts = np.flatnonzero(arrays.change_mask(terms[order], rows[order]))
    weights = np.add.reduceat(weights[order], group_starts).astype(score_dtype)
    rows = rows[order[group_starts]]
    terms = terms[order[group_starts]]
    for start, stop in pairwise(
        [*np.flatnonzero(arrays.change_mask(terms)).tolist(), len(terms)]
    ):
        yield int(terms[start]), rows[start:stop], weights[start:stop]


def _select_score_dtype(block: pa.Table, shard: pa.Table) -> type:
    """Return int32 if all scores fit, otherwise int64, bounding scores by the product of each side's largest L1 norm."""
    bound = 1.0
    for rows, _, weights in map(_flatten_entries, (block, shard)):
        bound *= np.bincount(rows, np.abs(weights.astype(float)), minlength=1).max()
    if bound >= 2**63:
        raise OverflowError("The weights are too large for 64-bit inner products.")
    return np.int32 if bound < 2**31 else np.int64


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    score_dtype = _select_score_dtype(block, shard)
    postings = {}
    for term, rows, weights in _iter_postings(shard, score_dtype):
        if len(rows) > DENSE_POSTINGS_RATIO * len(shard):
            dense_weights = np.zeros(len(shard), score_dtype)
            dense_weights[rows] = weights
            rows, weights = None, dense_weights
        postings[term] = rows, weights

    candidate_ids = shard["vec_id"].to_numpy()
    batch_size = max(1, SCORES_PER_BATCH // len(shard))
    for start in range(0, len(block), batch_size):
        query_batch = block.slice(start, batch_size)
        scores = np.zeros((len(query_batch), len(shard)), score_dtype)
        for term, query_rows, query_weights in _iter_postings(query_batch, score_dtype):
            if term in postings:
                rows, weights = postings[term]
                scores[query_rows if rows is None else np.ix_(query_rows, rows)] += (
                    query_weights[:, None] * weights
                )
        for query_id, row_scores in zip(query_batch["vec_id"].to_numpy(), scores):
            top_indices = top_k_indices(row_scores, k + 1)
            top_indices = top_indices[candidate_ids[top_indices] != query_id]
            yield top_indices, row_scores[top_indices]
