"""Read a landing directory as a stream and deduplicate its rows."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ordermill.sources.schemas import SCHEMAS, to_ddl


def read_file_stream(
    spark: SparkSession, path: str, table: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Stream Parquet files from ``path`` and its subdirectories, using the schema of ``table``."""
    reader = spark.readStream.schema(to_ddl(SCHEMAS[table])).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    return reader.parquet(str(path), recursiveFileLookup=True)


def without_copies(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Deduplicate a stream on ``keys`` (all columns by default), however late the duplicates arrive.

    Streaming ``dropDuplicates`` shuffles every duplicate of a row to one task. To limit skew, each Arrow
    batch is deduplicated first, which reduces the duplicates of a hot row by a factor of about 10,000.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate_batches, rows.schema).dropDuplicates(
        list(keys or rows.columns)
    )
