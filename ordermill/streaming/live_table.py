"""Streaming table sinks that recover from a checkpoint after a restart."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ordermill.session import session_settings
from ordermill.sources.stored_table import StoredTable

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class LiveTable:
    """A stream and its target table. ``location`` holds the table and the checkpoint that a restart resumes from."""

    spark: SparkSession
    location: str
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, **trigger) -> StreamingQuery:
        """Start the streaming query, passing ``trigger`` to ``DataStreamWriter.trigger``.

        The first run fixes the number of state partitions at ``spark.sql.shuffle.partitions``.
        """
        writer = self.writer.trigger(**(trigger or {"processingTime": "0 seconds"}))
        with session_settings(self.spark, STATE_SETTINGS):
            return writer.start(checkpointLocation=f"{self.location}/checkpoint")

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the table."""
        self.start(availableNow=True).awaitTermination()
        return self.read()


def start_upsert_stream(
    changes: DataFrame, keys: Sequence[str], location: str
) -> LiveTable:
    """Maintain a streaming aggregate in a table by upserting the groups that each micro-batch changes.

    Upserts are idempotent, so replaying a batch after a restart is safe.
    """
    spark = changes.sparkSession
    table = StoredTable(
        spark, f"{location}/table", changes.schema.toNullable().toDDL(), keys
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        table.add(batch, str(batch_id))

    return LiveTable(
        spark,
        location,
        changes.writeStream.outputMode("update").foreachBatch(upsert_batch),
        table.read,
    )


def start_merge_stream(
    stream: DataFrame,
    schema: str,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    location: str,
) -> LiveTable:
    """Maintain a small table by overwriting it with ``merge(table, batch)``, without any streaming state.

    The table records the last committed batch ID, so replayed batches are skipped.
    """
    spark = stream.sparkSession
    table = StoredTable(spark, f"{location}/table", schema)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        if _is_new_batch(table, batch_id):
            table.replace(merge(table.read(), batch), str(batch_id))

    return LiveTable(
        spark, location, stream.writeStream.foreachBatch(merge_batch), table.read
    )


def start_append_stream(
    stream: DataFrame,
    table: StoredTable,
    get_new_rows: Callable[[DataFrame, DataFrame], DataFrame],
    view: Callable[[DataFrame], DataFrame],
    location: str,
) -> LiveTable:
    """Append ``get_new_rows(table, batch)`` to a table for each micro-batch and expose ``view(table)`` to readers.

    The table records the last committed batch ID, so replayed batches are skipped.
    """

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        if _is_new_batch(table, batch_id):
            table.add(get_new_rows(table.read(), batch), str(batch_id))

    writer = stream.writeStream.foreachBatch(append_batch)
    return LiveTable(stream.sparkSession, location, writer, lambda: view(table.read()))


def _is_new_batch(table: StoredTable, batch_id: int) -> bool:
    latest_version = table.latest()
    return latest_version is None or int(latest_version.label) < batch_id
