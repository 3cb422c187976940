"""Read the daily CSV export in parallel, regardless of file size.

Files are UTF-8 and comma-delimited, with a header and LF or CRLF line endings. Double quotes in a quoted field are
escaped by doubling. Empty fields are null. Columns are matched by name, and unknown columns are kept as strings.
"""

import csv
import logging
from collections.abc import Callable, Collection, Mapping
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    first,
    from_csv,
    inline,
    lit,
    octet_length,
    raise_error,
    repeat,
    replace,
    rtrim,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from ordermill.functions.csv_text import matches
from ordermill.operators.windows import number_rows_in_partition
from ordermill.sources import files
from ordermill.sources.schemas import RAW_SCHEMAS, Schema, to_ddl
from ordermill.sources.scratch import materialize

log = logging.getLogger(__name__)
Result = TypeVar("Result")

_CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "FAILFAST"}
_FILE_PATH_COLUMN = "_metadata.file_path"
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'

# Tables whose free-text columns routinely contain line breaks.
FREE_TEXT_TABLES = ("raw_order_reviews",)
# Error messages raised when a ``read_export`` option is required, keyed by option name.
_READ_OPTION_ERRORS = {
    "line_breaks": "The export must be read with line_breaks",
    "fractions": "An integer column has a fraction",
}

# File name patterns for the marketplace's own download, where most files are prefixed with the shop name.
DOWNLOAD_FILE_PATTERNS = {
    "raw_orders": "*_orders_dataset.csv",
    "raw_order_items": "*_order_items_dataset.csv",
    "raw_order_payments": "*_order_payments_dataset.csv",
    "raw_order_reviews": "*_order_reviews_dataset.csv",
    "raw_customers": "*_customers_dataset.csv",
    "raw_sellers": "*_sellers_dataset.csv",
    "raw_products": "*_products_dataset.csv",
    "raw_product_category_translation": "product_category_name_translation.csv",
}


def locate_exports(
    spark: SparkSession, folder: str, file_names: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Return each raw table's export path, either a file or a folder of part files. Other files are ignored.

    Use the name in ``file_names`` if given. Otherwise try ``<table>.csv``, then the table's download file pattern.
    """
    folder, file_names = str(folder).rstrip("/"), dict(file_names or {})
    unknown_tables = [table for table in file_names if table not in RAW_SCHEMAS]
    if unknown_tables:
        raise ValueError(f"Not raw tables: {', '.join(unknown_tables)}")

    def resolve_path(table: str) -> str:
        expected_path = f"{folder}/{file_names.get(table, f'{table}.csv')}"
        if table in file_names or files.exists(spark, expected_path):
            return expected_path
        download_paths = files.glob_paths(spark, folder, DOWNLOAD_FILE_PATTERNS[table])
        return download_paths[0] if len(download_paths) == 1 else expected_path

    paths = {table: resolve_path(table) for table in RAW_SCHEMAS}
    missing_paths = [path for path in paths.values() if not files.exists(spark, path)]
    if missing_paths:
        raise FileNotFoundError(
            f"The export is incomplete; missing: {', '.join(missing_paths)}"
        )
    return paths


def export_fingerprint(spark: SparkSession, paths: Mapping[str, str]) -> str:
    """Hash the export's file paths, sizes and modification times without reading file contents."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(list(paths.values()))
    )
    digest = bit_xor(
        xxhash64("path", "length", "modificationTime", lit(repr(sorted(paths.items()))))
    )
    return files_df.agg(F.hex(coalesce(digest, lit(0)))).first()[0]


def load_export(
    spark: SparkSession, path: str, table: str, write: Callable[[DataFrame], Result]
) -> Result:
    """Read a raw table's export and pass it to ``write``, which must leave no partial output on failure.

    A typical export is read exactly once. An unexpected line break or fractional value fails the write, which is
    then retried with the corresponding read option. Multiline parsing is first enabled only for files with quoted
    line breaks, and for all files if that also fails.
    """
    options = {"line_breaks": table in FREE_TEXT_TABLES, "fractions": False}
    while True:
        try:
            return write(read_export(spark, path, RAW_SCHEMAS[table], **options))
        except (PySparkException, Py4JJavaError) as error:
            # A multiline record's continuation lines can raise any error before its first line is read.
            retry_option = (
                "fractions"
                if _READ_OPTION_ERRORS["fractions"] in str(error)
                else "line_breaks"
            )
            if options[retry_option] is True:
                raise
            log.info(
                "Reading %s again, allowing for %s",
                path,
                retry_option.replace("_", " "),
            )
            if retry_option == "line_breaks" and not options[retry_option]:
                options[retry_option] = _files_with_line_breaks(spark, path) or True
            else:
                options[retry_option] = True


def read_export(
    spark: SparkSession,
    path: str,
    schema: Schema,
    line_breaks: bool | Collection[str] = True,
    fractions: bool = False,
) -> DataFrame:
    """Read an export into a typed DataFrame with unknown columns last. Fail on missing columns or malformed records.

    Spark's ``multiLine`` mode is avoided because it reads each file in a single task and converts quoted CRLF to LF
    when records end in CRLF. Instead, ``line_breaks`` reassembles records from lines; without it, a quoted line break
    fails the read. Pass a collection of URIs to enable it for those files only. Integers may be written as ``40.0``.
    A fractional value in an integer column requires ``fractions``, which reads all integer columns as doubles.
    """
    header_row = spark.read.text(path).filter(col("value") != "").first()
    header = next(csv.reader([header_row.value])) if header_row else []
    missing_or_duplicate_cols = [name for name in schema if header.count(name) != 1]
    if missing_or_duplicate_cols:
        raise ValueError(
            f"{path} must have each of these columns once: {', '.join(missing_or_duplicate_cols)}"
        )

    is_multiline = (
        lit(line_breaks)
        if isinstance(line_breaks, bool)
        else col(_FILE_PATH_COLUMN).isin(*line_breaks)
    )
    records_df = _read_single_line_records(spark, path, header_row.value, ~is_multiline)
    if line_breaks:
        records_df = records_df.unionByName(
            _read_multiline_records(spark, path, header, is_multiline)
        )
    dtypes = [schema.get(name, "string") for name in header]
    record_ddl = to_ddl(
        {
            f"_{index}": "double" if dtype == "int" else dtype
            for index, dtype in enumerate(dtypes)
        }
    )
    # Use a generator instead of a projection so that Spark doesn't reparse the record for each field.
    fields_df = records_df.select(
        inline(array(from_csv("record", record_ddl, _CSV_OPTIONS)))
    )

    def build_col(name: str, index: int) -> Column:
        value = col(f"_{index}")
        if dtypes[index] == "int" and not fractions:
            cast_error = raise_error(
                lit(f"{_READ_OPTION_ERRORS['fractions']} or is out of range: {name}")
            )
            value = when(
                value.eqNullSafe(value.try_cast("int")), value.cast("int")
            ).otherwise(cast_error)
        return value.alias(name)

    return fields_df.select(
        *(
            build_col(name, index)
            for name, index in _get_column_positions(header, schema).items()
        )
    )


def _get_column_positions(header: list[str], schema: Schema) -> dict[str, int]:
    """Map column names to field positions, appending underscores to unknown names that are empty or ambiguous."""
    positions = {name: header.index(name) for name in schema}
    for index, name in enumerate(header):
        if name not in schema:
            while not name or name.lower() in map(str.lower, positions):
                name += "_"
            positions[name] = index
    return positions


def _files_with_line_breaks(spark: SparkSession, path: str) -> list[str]:
    """Return the URIs of files with quoted line breaks.

    These are safe to collect, as they are a subset of the file listing that Spark holds for any read.
    """
    return [
        row[0]
        for row in spark.read.text(path)
        .filter(_has_odd_quotes())
        .select(_FILE_PATH_COLUMN)
        .distinct()
        .collect()
    ]


def _read_single_line_records(
    spark: SparkSession, path: str, header_line: str, file_filter: Column
) -> DataFrame:
    """Read one record per non-header line from the files matching ``file_filter``, in a single pass.

    The CSV reader treats each line as a single field, and is used to drop the headers and check that they match.
    """
    read_options = {
        "sep": "\x1f",
        "quote": "",
        "header": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    lines_df = (
        spark.read.options(**read_options)
        .schema(StructType().add(header_line, "string"))
        .csv(path)
    )
    lines_df = lines_df.filter(file_filter).toDF("value")
    line_break_error = raise_error(lit(_READ_OPTION_ERRORS["line_breaks"]))
    return lines_df.select(
        when(_has_odd_quotes(), line_break_error)
        .otherwise(col("value"))
        .alias("record")
    )


def _has_odd_quotes() -> Column:
    text = col("value")
    quote_count = octet_length(text) - octet_length(replace(text, lit('"')))
    return text.contains('"') & (quote_count % 2 == 1)


def _is_non_empty() -> Column:
    return ~col("value").isin("", "\r")


def _read_lines_with_quote_counts(
    spark: SparkSession, path: str, file_filter: Column
) -> DataFrame:
    """Read the lines of the files matching ``file_filter``, adding ``is_header`` and ``odd_lines``.

    ``odd_lines`` is the inclusive running count, per file, of lines with an odd number of quotes. Each task counts
    within its own file blocks, and a per-block offset then accounts for the preceding blocks. The lines are
    materialized first, because Spark splits files differently when executors are added or removed.
    """
    lines_df = (
        spark.read.text(path, lineSep="\n")
        .filter(file_filter)
        .select(
            "value",
            col(_FILE_PATH_COLUMN).alias("file"),
            col("_metadata.file_block_start").alias("block"),
            _has_odd_quotes().cast("int").alias("odd"),
        )
    )
    numbered_df = number_rows_in_partition(
        lines_df, "position", counted=col("odd") == 1, count="odd_in_task"
    )
    lines_df = materialize(numbered_df, files.HIGH_COMPRESSION_CODEC)

    file_window = Window.partitionBy("file")
    running_window = file_window.orderBy("block")
    unclosed_quote_error = raise_error(
        concat(lit("A quote is never closed in "), "file")
    )
    running_count = when(
        F.sum("odd_in_block").over(file_window) % 2 == 0,
        F.sum("odd_in_block").over(running_window),
    )
    block_offsets_df = (
        lines_df.groupBy("file", "block")
        .agg(
            F.sum("odd").alias("odd_in_block"),
            F.max("odd_in_task").alias("last_count"),
            F.min(when(_is_non_empty(), col("position"))).alias("first_filled"),
        )
        .select(
            "file",
            "block",
            (running_count.otherwise(unclosed_quote_error) - col("last_count")).alias(
                "correction"
            ),
            first("first_filled", ignorenulls=True)
            .over(running_window)
            .alias("header_position"),
        )
    )
    return lines_df.join(materialize(block_offsets_df), ["file", "block"]).withColumns(
        {
            "odd_lines": col("odd_in_task") + col("correction"),
            "is_header": col("position").eqNullSafe(col("header_position")),
        }
    )


def _read_multiline_records(
    spark: SparkSession, path: str, header: list[str], file_filter: Column
) -> DataFrame:
    """Read non-header records as text from the files matching ``file_filter``, reassembling multiline records.

    A line with an odd number of quotes either opens or closes a multiline record. The per-file running count
    of these lines determines which, and provides the grouping key for reassembly. Only lines of multiline
    records are shuffled. They are validated first, because two stray quotes would otherwise merge all the
    lines between them into one row.
    """
    header_matches = translate("value", '"\r', "") == ",".join(header).replace('"', "")
    header_error = raise_error(
        concat(lit("The header differs from the other files' in "), "file")
    )
    is_body = (
        when(~col("is_header"), True)
        .when(header_matches, False)
        .otherwise(header_error)
    )
    body_df = _read_lines_with_quote_counts(spark, path, file_filter).filter(is_body)

    is_multiline = (col("odd") == 1) | (col("odd_lines") % 2 == 1)
    prefix, suffix = (
        repeat(lit('"'), expr(f"int({count} % 2)"))
        for count in ("(odd_lines - odd)", "odd_lines")
    )
    is_well_formed = matches(
        concat(prefix, "value", suffix), rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?"
    )
    stray_quote_error = raise_error(
        concat(lit("A stray quote stands inside a field in "), "file")
    )
    validated_line = (
        when(is_well_formed, col("value")).otherwise(stray_quote_error).alias("value")
    )
    sorted_lines = sort_array(collect_list(struct("block", "position", validated_line)))
    merged_df = (
        body_df.filter(is_multiline)
        .groupBy("file", expr("(odd_lines - odd) div 2"))
        .agg(array_join(sorted_lines["value"], "\n").alias("value"))
    )
    records_df = (
        body_df.filter(~is_multiline & _is_non_empty())
        .select("value")
        .unionByName(merged_df.select("value"))
    )
    return records_df.select(rtrim("value", lit("\r")).alias("record"))
