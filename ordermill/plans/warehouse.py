"""Warehouse tables stored under one folder and published in the Spark catalog, with one namespace per layer."""

import logging
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from ordermill.models.layers import LAYERS
from ordermill.session import run_in_parallel
from ordermill.sources import files
from ordermill.sources.scratch import scratch_root
from ordermill.sources.stored_table import StoredTable, Version
from ordermill.sources.tables import MissingRelations

log = logging.getLogger(__name__)

CHECK_RESULTS = "check_results"
VIEW_SIZES = "view_sizes"
RUN_SUMMARY = "run_summary"
QUARANTINE = "quarantine"
RESTATEMENT = "restatement"
MONTHLY_TOTALS = "monthly_totals"
KEPT_TABLES = {name: name.replace("raw_", "kept_") for name in LAYERS["raw"]}

NAMESPACES = LAYERS | {
    "kept": tuple(KEPT_TABLES.values()),
    "serving": (MONTHLY_TOTALS,),
    "audit": (CHECK_RESULTS, VIEW_SIZES, RUN_SUMMARY, QUARANTINE, RESTATEMENT),
}
NAMESPACE_OF = {
    name: namespace for namespace, names in NAMESPACES.items() for name in names
}
VIEWS = (*LAYERS["staging"], *LAYERS["intermediate"])
TABLES = tuple(name for name in NAMESPACE_OF if name not in VIEWS)


def catalog_name(name: str) -> str:
    """The name under which SQL clients find a relation, such as ``marts.mart_monthly_revenue``."""
    return f"{NAMESPACE_OF[name]}.{name}"


class Warehouse(Mapping[str, DataFrame]):
    """A mapping of names to published relations, usable as the source for any query.

    A table is replaced by writing a new version and then pointing the catalog at it, so readers never
    see a partial write. Namespace names are fixed, so a catalog exposes one warehouse at a time.
    Without a ``location``, tables are written to scratch space, which is useful for trial runs.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = files.qualify_path(
            spark, str(location or f"{scratch_root(spark)}/warehouse")
        )

    def __contains__(self, name: object) -> bool:
        return name in NAMESPACE_OF and self.spark.catalog.tableExists(
            catalog_name(name)
        )

    def __getitem__(self, name: str) -> DataFrame:
        self.require(name)
        return self.spark.table(catalog_name(name))

    def __iter__(self) -> Iterator[str]:
        return (name for name in NAMESPACE_OF if name in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def require(self, *names: str) -> None:
        """Raise ``MissingRelations`` listing any of the given relations that are not published."""
        missing = [name for name in names if name not in self]
        if missing:
            raise MissingRelations(missing)

    def storage(self, name: str) -> StoredTable:
        """Return the versioned storage for a table."""
        return StoredTable(self.spark, f"{self.location}/{NAMESPACE_OF[name]}/{name}")

    def snapshot(self) -> dict[str, DataFrame]:
        """Return the tables as currently stored, as a source for readers that must not modify the catalog."""
        tables = {name: self.storage(name) for name in TABLES}
        existing = [name for name, table in tables.items() if table.latest()]
        return dict(
            zip(
                existing,
                run_in_parallel(self.spark, lambda name: tables[name].read(), existing),
            )
        )

    def superseded(self) -> list[Version]:
        """Return the table versions that have been replaced. The warehouse owner is responsible for deleting them."""
        return [
            version for name in TABLES for version in self.storage(name).superseded()
        ]

    def replace_table(self, name: str, df: DataFrame, label: str = "") -> int:
        """Replace the table's contents with ``df``, publish it, and return the row count observed during the write."""
        observation = Observation()
        version = self.storage(name).replace(
            df.observe(observation, count("*").alias("rows")), label
        )
        self.publish_table(name, version.path, df.schema)
        log.info(
            "Replaced %s with %d rows", catalog_name(name), observation.get["rows"]
        )
        return observation.get["rows"]

    def publish_stored(self, name: str, label: str | None = None) -> bool:
        """Publish the latest stored version if it matches ``label`` (when given). Return whether it was published."""
        table = self.storage(name)
        version = table.latest()
        if version is None or label not in (None, version.label):
            return False
        self.publish_table(name, version.path, table.read_versions(version).schema)
        return True

    def publish_table(self, name: str, path: str, schema: StructType) -> None:
        """Register the Parquet data at ``path`` as an external table, without moving it."""
        table = catalog_name(name)
        location = _quote_sql_string(files.qualify_path(self.spark, path))
        if name in self:
            if self.spark.catalog.getTable(table).tableType != "EXTERNAL":
                raise ValueError(
                    f"{table} is a view or a managed table, and is not this warehouse's to replace"
                )
            if self._columns(table) == [
                (field.name, field.dataType.simpleString()) for field in schema
            ]:
                self.spark.sql(f"ALTER TABLE {table} SET LOCATION {location}")
                return
            self.spark.sql(f"DROP TABLE {table}")
        self._create_namespace(name)
        self.spark.sql(
            f"CREATE TABLE {table} ({schema.toNullable().toDDL()}) USING parquet LOCATION {location}"
        )

    def publish_view(self, name: str, sql: str) -> None:
        """Create or replace a view."""
        self._create_namespace(name)
        self.spark.sql(f"CREATE OR REPLACE VIEW {catalog_name(name)} AS {sql}")

    def _columns(self, table: str) -> list[tuple[str, str]]:
        return [
            (row.col_name, row.data_type)
            for row in self.spark.sql(f"DESCRIBE TABLE {table}").collect()
        ]

    def _create_namespace(self, name: str) -> None:
        namespace = NAMESPACE_OF[name]
        location = _quote_sql_string(f"{self.location}/{namespace}")
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {location}"
        )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
