"""Ingest received payment files into a typed table and quarantine invalid records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from ordermill.operators.keys import union_all
from ordermill.sources.received_files import (
    read_received_files,
    validate_payment_records,
)
from ordermill.sources.schemas import RAW_SCHEMAS, to_ddl
from ordermill.sources.scratch import scratch_folder
from ordermill.sources.stored_table import StoredTable
from ordermill.sources.tables import Source

_PAYMENT_SCHEMA = RAW_SCHEMAS["raw_order_payments"]
_LINEAGE_SCHEMA = {"file_id": "bigint", "record_no": "bigint"}
_STORED_SCHEMA = (
    _LINEAGE_SCHEMA
    | _PAYMENT_SCHEMA
    | {"outcome": "string", "content": "string", "destination": "string"}
)


class PaymentIngestion:
    """Manages the typed payments table and its quarantine.

    Both are partitions of one stored table, so a load parses each file once and writes to both atomically:
    every record lands in exactly one of them, even after a crash. A third partition has one row per loaded
    file, and is the only partition the next load reads.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._table = StoredTable(
            spark, location, to_ddl(_STORED_SCHEMA), partition_by=["destination"]
        )

    def load(self, received_files: DataFrame) -> None:
        """Load payment files, skipping any whose ``file_id`` has already been loaded."""
        new_files = received_files.join(
            self._part("files").select("file_id"), "file_id", "left_anti"
        )
        destination = when(col("outcome") == "loaded", "payments").otherwise(
            "quarantine"
        )
        records = validate_payment_records(new_files).withColumn(
            "destination", destination
        )
        self._table.add(
            union_all(
                [
                    records,
                    new_files.select("file_id", lit("files").alias("destination")),
                ]
            )
        )

    def payments(self) -> DataFrame:
        """Return the loaded payments with their source file id and record number."""
        return self._part("payments").select(*_LINEAGE_SCHEMA, *_PAYMENT_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Return the rejected records with their rejection reason and original text."""
        return self._part("quarantine").select(
            *_LINEAGE_SCHEMA, col("outcome").alias("reason"), "content"
        )

    def _part(self, destination: str) -> DataFrame:
        return self._table.read().filter(col("destination") == destination)


def load_payment_files(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Load the received payment files into the table at ``location`` and return every record's outcome."""
    ingestion = PaymentIngestion(spark, location or scratch_folder(spark, "payments"))
    ingestion.load(read_received_files(spark, source, "raw_order_payments"))
    loaded = ingestion.payments().withColumn("outcome", lit("loaded"))
    rejected = ingestion.quarantine().withColumnRenamed("reason", "outcome")
    return union_all([loaded, rejected]).select(
        *_LINEAGE_SCHEMA, "outcome", *_PAYMENT_SCHEMA
    )
