"""Shared vector search helpers: each pair of query block and candidate shard is searched in one bounded task."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from ordermill.llm.frames import materialize_and_clean_shuffle
from ordermill.operators.windows import top_per_group

# Yields the row indices and scores of the top candidates for each query, in query order.
ShardSearch = Callable[[pa.Table, pa.Table], Iterable[tuple[np.ndarray, np.ndarray]]]
SCORE_TYPES = {"long": np.int64, "double": np.float64}


class Tiling(NamedTuple):
    """Average number of queries and candidates per task. Rows are hash-partitioned by their unique id."""

    queries: int = 8192
    candidates: int = 8192


def is_finite(vector: Column | str) -> Column:
    """Return whether a vector is non-null and has no null, NaN or infinite component."""
    return coalesce(forall(vector, lambda x: F.abs(x) < float("inf")), lit(False))


def top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the unordered indices of the ``k`` highest scores using a partial sort. Ties favour the lower index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    kth_score = np.partition(scores, -k)[-k]
    return np.concatenate(
        (np.flatnonzero(scores > kth_score), np.flatnonzero(scores == kth_score))
    )[:k]


def search_in_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    search_fn: ShardSearch,
    k: int,
    score_type: str,
    tiling: Tiling,
) -> DataFrame:
    """Run ``search_fn`` on each pair of query block and shard, and merge the results into each query's top ``k``.

    Both DataFrames need a ``vec_id``, and the tables passed to ``search_fn`` are sorted by it. Rows with a null id are
    dropped, and duplicate ids keep the row whose other columns sort first. The result has ``query_id``, one-based
    ``rank``, ``vec_id`` and ``score``, with ties broken by the smaller id.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries = _deduplicate_by_id(queries)
    candidates = _deduplicate_by_id(candidates)
    num_blocks = max(1, -(-queries.count() // tiling.queries))
    num_shards = max(1, -(-candidates.count() // tiling.candidates))

    def assign_tiles(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        bucketed = df.withColumn(
            bucket_col, pmod(xxhash64("vec_id"), lit(num_buckets)).cast("int")
        )
        return bucketed.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        )

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        block = block.sort_by("vec_id")
        shard = shard.sort_by("vec_id")
        results = list(search_fn(block, shard)) if len(block) and len(shard) else []
        query_indices = np.repeat(
            np.arange(len(results)), [len(indices) for indices, _ in results]
        )
        return pa.table(
            {
                "query_id": block["vec_id"].take(query_indices),
                "vec_id": shard["vec_id"].take(
                    np.concatenate(
                        [np.empty(0, np.int64), *(indices for indices, _ in results)]
                    )
                ),
                "score": np.concatenate(
                    [
                        np.empty(0, SCORE_TYPES[score_type]),
                        *(scores for _, scores in results),
                    ]
                ),
            }
        )

    query_groups = assign_tiles(
        queries, "block", num_blocks, "shard", num_shards
    ).groupBy("block", "shard")
    candidate_groups = assign_tiles(
        candidates, "shard", num_shards, "block", num_blocks
    ).groupBy("block", "shard")
    tile_results = query_groups.cogroup(candidate_groups).applyInArrow(
        search_tile, f"query_id long, vec_id long, score {score_type}"
    )
    top_k = top_per_group(
        tile_results, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    vectors_with_id = vectors.withColumn("vec_id", col("vec_id").cast("long")).filter(
        isnotnull("vec_id")
    )
    tiebreak_cols = [name for name in vectors.columns if name != "vec_id"]
    return materialize_and_clean_shuffle(
        top_per_group(vectors_with_id, ["vec_id"], tiebreak_cols, 1, "copy").drop(
            "copy"
        )
    )
