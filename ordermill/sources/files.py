"""File system utilities that use the Hadoop FileSystem API to support any storage Spark can read."""

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# For Parquet files that mostly contain IDs, which compress poorly with Spark's default codec.
HIGH_COMPRESSION_CODEC = "zstd"


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all the files in a folder."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.getContentSummary(jvm_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.makeQualified(jvm_path).toString()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths in ``folder`` that match a glob pattern."""
    file_system, glob = hadoop_path(
        spark, re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder) + f"/{pattern}"
    )
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(glob) or []
    )


def list_completed_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the names of the folders in ``parent`` that contain a ``_SUCCESS`` marker."""
    return [marker.split("/")[-2] for marker in glob_paths(spark, parent, "*/_SUCCESS")]
