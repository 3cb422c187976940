"""Helpers for building small test corpora. All texts and vectors here are synthetic."""

import random
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "count",
    "rank",
    "block",
    "start",
    "copy",
    "fingerprint",
    "others",
    "_key_hash",
)


def make_documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
    **extra_cols,
):
    """Create a multi-partition documents DataFrame. IDs count up from 0 unless ``ids`` is given."""
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    }
    columns |= {
        name: pa.array(values, pa.string())
        for name, values in {"text": texts, **extra_cols}.items()
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def make_embeddings(
    spark: SparkSession, vectors: Sequence, ids: Sequence[int | None] | None = None
) -> DataFrame:
    vec_ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table(
            {"vec_id": vec_ids, "embedding": pa.array(vectors, pa.list_(pa.float32()))}
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su ta ri po é zu"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def load_sample_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def load_sample_vectors(data_dir: str) -> tuple[np.ndarray, np.ndarray]:
    table = pq.read_table(f"{data_dir}/embeddings.parquet").sort_by("vec_id")
    return table["vec_id"].to_numpy(), np.array(table["embedding"].to_pylist())


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
