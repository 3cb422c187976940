"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from ordermill.sources import files

_PROCESS_FOLDER = f"ordermill-{uuid.uuid4().hex}"
_MATERIALIZED_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_TEMPORARY_DFS: ContextVar[list[DataFrame]] = ContextVar("temporary_steps")


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ordermill-"))
    return sc.getCheckpointDir()


def scratch_root(spark: SparkSession) -> str:
    """This process's own folder inside ``spark.checkpoint.dir``."""
    return f"{_shared_folder(spark).rstrip('/')}/{_PROCESS_FOLDER}"


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the scratch space."""
    return f"{scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, to truncate lineage and give Spark accurate size statistics."""
    spark = df.sparkSession
    path = scratch_folder(spark, "step")
    df.write.parquet(path, compression=compression)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _MATERIALIZED_FOLDERS[materialized_df] = path
    _TEMPORARY_DFS.get([]).append(materialized_df)
    return materialized_df


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and collect aggregate metrics during the write."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(
            observation, *(column.alias(name) for name, column in metrics.items())
        )
    )
    return materialized_df, observation.get


def release(*dfs: DataFrame) -> None:
    """Delete the folders that ``materialize`` created for these DataFrames, which must not be read afterwards."""
    for df in dfs:
        if path := _MATERIALIZED_FOLDERS.pop(df, None):
            file_system, jvm_path = files.hadoop_path(df.sparkSession, path)
            file_system.delete(jvm_path, True)


@contextmanager
def temporary_steps() -> Iterator[None]:
    """Track the DataFrames that this thread materializes within a ``with`` block and release them on exit."""
    temporary_dfs: list[DataFrame] = []
    token = _TEMPORARY_DFS.set(temporary_dfs)
    try:
        yield
    finally:
        _TEMPORARY_DFS.reset(token)
        release(*temporary_dfs)


def release_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch folder. DataFrames that still read from it become unusable."""
    file_system, jvm_path = files.hadoop_path(spark, scratch_root(spark))
    file_system.delete(jvm_path, True)
