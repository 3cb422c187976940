"""Where queries get their relations from."""

from collections.abc import Callable, Iterable, Mapping
from functools import wraps
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from ordermill.sources import files
from ordermill.sources.schemas import SCHEMAS, to_ddl

Source = str | PathLike | Mapping[str, DataFrame]
Query = Callable[[SparkSession, Source], DataFrame]


class MissingRelations(KeyError):
    """A job needs relations that are not there."""

    def __init__(self, names: Iterable[str]):
        self.names = list(names)
        super().__init__(self.names)

    def __str__(self) -> str:
        return f"Missing relations: {', '.join(self.names)}"


def table_path(folder: str | PathLike, name: str) -> str:
    """Where a folder of Parquet tables keeps the named one, as a file or as a folder of parts."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def missing_tables(
    spark: SparkSession, source: Source, names: Iterable[str]
) -> list[str]:
    """Those of the named tables that the source lacks."""
    if isinstance(source, Mapping):
        return [name for name in names if name not in source]
    return [name for name in names if not files.exists(spark, table_path(source, name))]


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """One input table, with its declared schema."""
    if not isinstance(source, Mapping):
        return spark.read.schema(to_ddl(SCHEMAS[name])).parquet(
            table_path(source, name)
        )
    if name not in source:
        raise MissingRelations([name])
    return source[name]


def has_model(source: Source, name: str) -> bool:
    """Whether the source has the named model ready, so that it need not be derived."""
    return isinstance(source, Mapping) and name in source


def model(build: Query) -> Query:
    """Mark a query as a named relation: a source that already holds it is asked instead.

    The same report therefore reads stored marts from a warehouse, and derives them from raw tables.
    """

    @wraps(build)
    def stored_or_built(spark: SparkSession, source: Source) -> DataFrame:
        return (
            source[build.__name__]
            if has_model(source, build.__name__)
            else build(spark, source)
        )

    return stored_or_built
