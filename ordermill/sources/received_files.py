"""Parse and validate CSV files received between exports, stored one file per row in the ``export_files`` table.

Each task splits its own files into records, so file contents are never shuffled.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_min,
    array_position,
    arrays_zip,
    col,
    count,
    count_if,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    posexplode_outer,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from ordermill.functions import csv_text
from ordermill.functions.times import TIME_PATTERN
from ordermill.sources.schemas import RAW_SCHEMAS, Schema
from ordermill.sources.tables import Source, read_table

_NUMERIC_PARSERS = {"int": csv_text.strict_int, "double": csv_text.strict_double}

_INTEGER_PATTERN = "-?(?:0|[1-9][0-9]{0,17})"
_DECIMAL_PATTERN = _INTEGER_PATTERN + r"\.[0-9]++"


def read_received_files(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Return the received files whose target table is ``table``."""
    return read_table(spark, source, "export_files").filter(
        col("target_table") == table
    )


def _split_records(files_df: DataFrame, **header_exprs: Column) -> DataFrame:
    """Explode files into one row per record, with the header as record 0. Evaluate ``header_exprs`` once per file."""
    header = transform(csv_text.split_fields(get("records", 0)), csv_text.unquote)
    split_files_df = (
        files_df.withColumn("records", csv_text.split_records(col("csv_text")))
        .withColumn("header", header)
        .withColumns({"width": size("header"), **header_exprs})
    )
    exploded_records = posexplode_outer("records").alias("record_no", "record")
    records_df = split_files_df.select(
        "file_id", "target_table", "width", *header_exprs, exploded_records
    )
    return records_df.withColumns(
        {
            "record_no": col("record_no").cast("long"),
            "fields": csv_text.split_fields(col("record")),
        }
    )


def _parse_records(files_df: DataFrame, schema: Schema) -> DataFrame:
    """Parse non-header records into one string column per schema field."""
    positions = array(
        *(array_position("header", name).cast("int") - 1 for name in schema)
    )
    records_df = _split_records(files_df, places=positions).filter(col("record_no") > 0)
    fields_df = records_df.select(
        "file_id",
        "record_no",
        "record",
        (array_min("places") >= 0).alias("has_all_columns"),
        (size("fields") == col("width")).alias("fits_header"),
        *(
            get("fields", col("places")[index]).alias(name)
            for index, name in enumerate(schema)
        ),
    )
    return fields_df.withColumns(
        {name: csv_text.parse_field(col(name)) for name in schema}
    )


def _build_typed_columns(schema: Schema) -> dict[str, Column]:
    return {
        name: (
            _NUMERIC_PARSERS[dtype](col(name))
            if dtype in _NUMERIC_PARSERS
            else col(name)
        )
        for name, dtype in schema.items()
    }


def check_export_files(spark: SparkSession, source: Source) -> DataFrame:
    """Validate each file's target table and header against the raw schemas before loading."""
    columns_by_table = map_from_arrays(
        lit(list(RAW_SCHEMAS)),
        array(*(lit(list(schema)) for schema in RAW_SCHEMAS.values())),
    )
    headers_df = read_table(spark, source, "export_files").select(
        "file_id",
        "target_table",
        try_element_at(columns_by_table, "target_table").alias("expected"),
        transform(
            split(csv_text.first_line(col("csv_text")), ","), csv_text.unquote
        ).alias("found"),
    )

    def format_names(names: Column) -> Column:
        return when(size(names) > 0, array_join(sort_array(names), ","))

    header_diff_df = headers_df.withColumns(
        {
            "missing_names": format_names(array_except("expected", "found")),
            "extra_names": format_names(array_except("found", "expected")),
        }
    )
    status = (
        when(isnull("expected"), "unknown_table")
        .when(isnull("found"), "empty")
        .when(isnotnull("missing_names"), "missing_columns")
        .when(isnotnull("extra_names"), "extra_columns")
        .when(col("found") != col("expected"), "reordered")
        .otherwise("ok")
    )
    return header_diff_df.select(
        "file_id",
        "target_table",
        status.alias("verdict"),
        "missing_names",
        "extra_names",
    )


def scan_review_files(spark: SparkSession, source: Source) -> DataFrame:
    """Read the received review files, keeping free text exactly as written.

    Records whose field count differs from the header's are skipped without renumbering the rest. Missing
    columns and non-integer scores are returned as null.
    """
    schema = RAW_SCHEMAS["raw_order_reviews"]
    parsed_df = _parse_records(
        read_received_files(spark, source, "raw_order_reviews"), schema
    )
    return (
        parsed_df.filter("fits_header")
        .withColumns(_build_typed_columns(schema))
        .select("file_id", "record_no", *schema)
    )


def validate_payment_records(files_df: DataFrame) -> DataFrame:
    """Validate each record in the payment files, setting ``outcome`` to ``loaded`` or a rejection reason.

    Valid records have the typed payment columns; rejected records keep their raw text in ``content``.
    """
    schema = RAW_SCHEMAS["raw_order_payments"]
    typed_record = struct(
        *(value.alias(name) for name, value in _build_typed_columns(schema).items())
    )
    has_parse_error = greatest(
        *(isnotnull(name) & isnull(f"typed.{name}") for name in schema)
    )
    outcome = (
        when(~col("has_all_columns"), "bad_header")
        .when(~col("fits_header"), "bad_field_count")
        .when(isnull("order_id"), "missing_order_id")
        .when(has_parse_error, "bad_number")
        .otherwise("loaded")
    )
    validated_df = (
        _parse_records(files_df, schema)
        .withColumn("typed", typed_record)
        .withColumn("outcome", outcome)
    )
    is_valid = col("outcome") == "loaded"
    return validated_df.select(
        "file_id",
        "record_no",
        "outcome",
        *(when(is_valid, col(f"typed.{name}")).alias(name) for name in schema),
        when(~is_valid, col("record")).alias("content"),
    )


def infer_export_types(spark: SparkSession, source: Source) -> DataFrame:
    """Infer each received column's type from all its values, to detect drift from the declared schemas.

    Values with leading zeros are not treated as numeric, so codes such as zip prefixes remain strings.
    """
    files_df = read_table(spark, source, "export_files").filter(
        isnotnull("target_table")
    )
    named_fields = when(size("fields") == col("width"), arrays_zip("names", "fields"))
    value = col("value")
    timestamp = when(
        csv_text.matches(value, TIME_PATTERN), value.try_cast("timestamp_ntz")
    )
    type_counts_df = (
        _split_records(files_df, names=col("header"))
        .select(
            "target_table",
            "record_no",
            inline(named_fields).alias("column_name", "field"),
        )
        .filter(col("column_name") != "")
        .withColumn(
            "value", when(col("record_no") > 0, csv_text.parse_field(col("field")))
        )
        .groupBy("target_table", "column_name")
        .agg(
            count(value).alias("filled_values"),
            count_if(csv_text.matches(value, _INTEGER_PATTERN)).alias("integer_values"),
            count_if(csv_text.matches(value, _DECIMAL_PATTERN)).alias("decimal_values"),
            count(timestamp).alias("time_values"),
        )
    )
    non_null_count = col("filled_values")
    inferred_type = (
        when(non_null_count == 0, "string")
        .when(non_null_count == col("integer_values"), "bigint")
        .when(non_null_count == col("integer_values") + col("decimal_values"), "double")
        .when(non_null_count == col("time_values"), "timestamp")
        .otherwise("string")
    )
    return type_counts_df.withColumn("inferred_type", inferred_type)
