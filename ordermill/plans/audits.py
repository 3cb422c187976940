"""Post-build audit metrics, computed on the relations as they are read back."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    lit,
    struct,
)

from ordermill.functions.exact import from_cents, sum_or_zero, to_cents
from ordermill.models.layers import LAYERS
from ordermill.models.staging import STAGING_RULES
from ordermill.operators.keys import union_all
from ordermill.sources.schemas import RAW_SCHEMAS

Relations = Mapping[str, DataFrame]

BASE_RELATIONS = {
    "int_orders_enriched": "stg_orders",
    "int_order_financials": "stg_order_items",
}

CONTROL_COLUMNS = {
    "mart_monthly_revenue": "total_revenue",
    "mart_order_performance": "actual_delivery_days",
    "mart_seller_performance": "total_revenue",
    "mart_product_performance": "total_revenue",
    "mart_payment_analysis": "total_value",
}


def _profile_relation(
    relations: Relations, name: str, *extra_aggs: Column
) -> DataFrame:
    return relations[name].agg(
        lit(name).alias("relation"), count("*").alias("row_count"), *extra_aggs
    )


def _profile_with_input_counts(
    relations: Relations, inputs: Mapping[str, str], *extra_aggs: Column
) -> DataFrame:
    """Profile each relation and add the name and row count of its input relation."""
    profiles = union_all(
        _profile_relation(relations, name, *extra_aggs) for name in inputs
    )
    input_counts = union_all(
        relations[base].agg(
            lit(name).alias("relation"),
            lit(base).alias("input"),
            count("*").alias("input_rows"),
        )
        for name, base in inputs.items()
    )
    return profiles.join(input_counts, "relation")


def row_counts(relations: Relations, names: Iterable[str]) -> DataFrame:
    """Return the row count of each named relation."""
    return union_all(_profile_relation(relations, name) for name in names)


def raw_audit(relations: Relations) -> DataFrame:
    """Count rows, null cells and string characters per raw table to detect data corrupted during a load."""

    def profile_table(name: str) -> DataFrame:
        schema = RAW_SCHEMAS[name]
        nulls_sql = " + ".join(f"int({column} IS NULL)" for column in schema)
        chars_sql = " + ".join(
            f"coalesce(length({column}), 0L)"
            for column, dtype in schema.items()
            if dtype == "string"
        )
        totals = sum_or_zero(expr(nulls_sql)).alias("null_cells"), sum_or_zero(
            expr(chars_sql)
        ).alias("text_chars")
        return _profile_relation(relations, name, *totals)

    return union_all(map(profile_table, RAW_SCHEMAS)).withColumnRenamed(
        "relation", "table_name"
    )


def column_audit(relations: Relations) -> DataFrame:
    """Profile each raw column: whether it is undeclared, its row and non-null counts, and its staged sum (integers only)."""

    def profile_columns(view: str) -> DataFrame:
        rule = STAGING_RULES[view]
        raw_df = relations[rule.table]
        declared_schema = RAW_SCHEMAS[rule.table]
        staged_sums = (
            (
                relations[view].agg(sum_or_zero(rule.renamed.get(name, name))).scalar()
                if declared_schema.get(name) == "int"
                else lit(None).cast("long")
            )
            for name in raw_df.columns
        )
        column_stats = (
            struct(
                lit(name).alias("column_name"),
                lit(name not in declared_schema).alias("is_extra"),
                "rows_loaded",
                col("filled")[index].alias("filled_rows"),
                staged_sum.alias("staged_total"),
            )
            for index, (name, staged_sum) in enumerate(zip(raw_df.columns, staged_sums))
        )
        positional_df = raw_df.toDF(
            *(f"column_{index}" for index in range(len(raw_df.columns)))
        )
        non_null_counts = array(*map(count, positional_df.columns))
        counts = positional_df.agg(
            count("*").alias("rows_loaded"), non_null_counts.alias("filled")
        )
        return counts.select(
            lit(rule.table).alias("table_name"), array(*column_stats).alias("columns")
        )

    return union_all(map(profile_columns, STAGING_RULES)).select(
        "table_name", inline("columns")
    )


def staging_audit(relations: Relations) -> DataFrame:
    """Count the rows each staging view drops because of a missing id or name."""
    return _profile_with_input_counts(
        relations, {name: rule.table for name, rule in STAGING_RULES.items()}
    ).select(
        "relation",
        col("input").alias("source_table"),
        col("input_rows").alias("source_rows"),
        "row_count",
        (col("input_rows") - col("row_count")).alias("dropped_rows"),
    )


def intermediate_audit(relations: Relations) -> DataFrame:
    """Measure each intermediate view's join fan-out from duplicate customers, products, categories and sellers."""
    return _profile_with_input_counts(
        relations, BASE_RELATIONS, count_distinct("order_id").alias("distinct_orders")
    ).select(
        "relation",
        col("input_rows").alias("base_rows"),
        "row_count",
        (col("row_count") - col("input_rows")).alias("added_rows"),
        "distinct_orders",
    )


def mart_audit(relations: Relations) -> DataFrame:
    """Return one row per mart column, with the mart's row count and the column's non-null count."""

    def profile_mart(name: str) -> DataFrame:
        counts_sql = ", ".join(
            f"'{column}', count({column})" for column in relations[name].columns
        )
        return _profile_relation(
            relations, name, expr(f"map({counts_sql})").alias("filled")
        )

    column_stats = union_all(map(profile_mart, LAYERS["marts"])).select(
        "*", explode("filled").alias("column_name", "filled_rows")
    )
    return column_stats.select("relation", "column_name", "row_count", "filled_rows")


def mart_control_totals(relations: Relations) -> DataFrame:
    """Return each mart's row count and the sum of its main measure, for reconciling two warehouses."""
    return union_all(
        _profile_relation(
            relations,
            name,
            from_cents(sum_or_zero(to_cents(column))).alias("control_total"),
        )
        for name, column in CONTROL_COLUMNS.items()
    )
