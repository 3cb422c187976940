"""Quarantine export rows that fail data quality checks and publish the marts from the remaining rows.

The rules are derived from the declared checks, so a new check on a staging relation becomes a new quarantine rule.
Orphans are detected by key and duplicates by hash, so valid rows are not shuffled as long as few rows are invalid.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get_json_object,
    isnotnull,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from ordermill.functions.exact import from_cents, sum_or_zero, to_cents
from ordermill.models.intermediate import select_intermediate_sql, with_intermediate
from ordermill.models.layers import LAYERS, build_all_models
from ordermill.models.staging import STAGING_RULES
from ordermill.operators.keys import lookup, union_all
from ordermill.plans.audits import mart_control_totals
from ordermill.plans.layers import replace_marts
from ordermill.plans.refresh import publish_check_results, clear_check_results
from ordermill.plans.warehouse import KEPT_TABLES, QUARANTINE, Warehouse
from ordermill.quality.declared import ACCEPTED_VALUES, DECLARED_CHECKS, NOT_NULL, Check
from ordermill.session import run_in_parallel
from ordermill.sources.files import HIGH_COMPRESSION_CODEC
from ordermill.sources.schemas import RAW_SCHEMAS
from ordermill.sources.scratch import materialize
from ordermill.sources.tables import Source, read_table

ACCEPTED = "kept"
ORDER_CHILD_TABLES = ("raw_order_items", "raw_order_payments", "raw_order_reviews")
# Child table -> (parent table, foreign key). Each child row must reference an accepted parent row.
PARENT_KEYS = {
    "raw_orders": ("raw_customers", "customer_id"),
    **dict.fromkeys(ORDER_CHILD_TABLES, ("raw_orders", "order_id")),
}
AMOUNT_COLUMNS = {"raw_order_items": "price", "raw_order_payments": "payment_value"}

# The declared checks only cover ``order_item_id`` downstream, in ``int_order_financials``.
_ROW_CHECKS = (*DECLARED_CHECKS, Check("stg_order_items", "order_item_id", NOT_NULL))


def quarantine_and_publish(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Publish the marts from the raw rows that pass the checks, and account for every row.

    Each row gets the first matching outcome: ``missing_value``, ``bad_value``, ``orphan`` (no accepted customer or
    order), ``copy`` (a duplicate; items, payments and reviews are exempt) or ``kept``. No values are repaired, and
    the raw tables are unchanged. Accepted rows go to the ``kept`` namespace and the rest, as JSON, to
    ``audit.quarantine``. Returns row counts and amounts per table and outcome, plus a ``published`` row per mart.
    """
    warehouse = (
        source
        if isinstance(source, Warehouse) and location is None
        else Warehouse(spark, location)
    )
    clear_check_results(warehouse)
    raw_dfs = {table: read_table(spark, source, table) for table in RAW_SCHEMAS}

    def process_table(table: str, orphan_keys: DataFrame | None) -> DataFrame:
        classified = _assign_outcomes(raw_dfs[table], table, orphan_keys)
        warehouse.replace_table(
            KEPT_TABLES[table],
            classified.filter(col("outcome") == ACCEPTED).select("row.*"),
        )
        content = to_json("row", {"ignoreNullFields": "false"}).alias("content")
        return classified.filter(col("outcome") != ACCEPTED).select(
            lit(table).alias("relation"), "outcome", content
        )

    def process_level(tables: Sequence[str]) -> list[DataFrame]:
        orphan_keys = None
        if tables[0] in PARENT_KEYS:
            parent, key = PARENT_KEYS[tables[0]]
            orphan_keys = _find_orphan_keys(
                map(raw_dfs.get, tables), warehouse[KEPT_TABLES[parent]], key
            )
        return run_in_parallel(
            spark, lambda table: process_table(table, orphan_keys), tables
        )

    dependency_levels = [
        [table for table in RAW_SCHEMAS if table not in PARENT_KEYS],
        ["raw_orders"],
        ORDER_CHILD_TABLES,
    ]
    rejected_dfs = [df for tables in dependency_levels for df in process_level(tables)]
    warehouse.replace_table(QUARANTINE, union_all(rejected_dfs))

    accepted_dfs = {table: warehouse[name] for table, name in KEPT_TABLES.items()}
    mart_inputs = with_intermediate(
        spark, accepted_dfs, select_intermediate_sql(spark, accepted_dfs)
    )
    replace_marts(warehouse, mart_inputs)
    publish_check_results(
        warehouse,
        build_all_models(
            spark, mart_inputs | {name: warehouse[name] for name in LAYERS["marts"]}
        ),
    )
    mart_totals = mart_control_totals(warehouse).withColumn("outcome", lit("published"))
    return _summarize_outcomes(accepted_dfs, warehouse[QUARANTINE]).unionByName(
        mart_totals
    )


def _fails_check(table: str, check_name: str) -> Column:
    """Build a predicate for raw rows that fail any ``check_name`` check on the table's staging relation."""
    view, rule = next(
        (view, rule) for view, rule in STAGING_RULES.items() if rule.table == table
    )
    staged_to_raw = {
        staged: raw for raw, staged in (*rule.times.items(), *rule.renamed.items())
    }
    failed = lit(False)
    for check in _ROW_CHECKS:
        if (check.relation, check.name) == (view, check_name):
            failed |= Check(
                table,
                staged_to_raw.get(check.column, check.column),
                check.name,
                check.accepted,
            ).suspects()
    return failed


def _find_orphan_keys(
    child_dfs: Iterable[DataFrame], parent_df: DataFrame, key: str
) -> DataFrame:
    """Return the values of ``key`` that appear in any of ``child_dfs`` but not in ``parent_df``."""
    child_keys = [df.select(key, lit(True).alias("unknown")) for df in child_dfs]
    all_keys = union_all(
        [*child_keys, parent_df.select(key, lit(False).alias("unknown"))]
    )
    return materialize(
        all_keys.groupBy(key).agg(F.min("unknown").alias("unknown")).filter("unknown"),
        HIGH_COMPRESSION_CODEC,
    )


def _mark_rejected(condition: Column, reason: str) -> Column:
    return (
        when((col("outcome") == ACCEPTED) & condition, reason)
        .otherwise(col("outcome"))
        .alias("outcome")
    )


def _assign_outcomes(
    raw_df: DataFrame, table: str, orphan_keys: DataFrame | None
) -> DataFrame:
    """Return each ``row`` with its ``outcome``. ``orphan_keys`` is required for tables that have a parent."""
    outcome = when(_fails_check(table, NOT_NULL), "missing_value").when(
        _fails_check(table, ACCEPTED_VALUES), "bad_value"
    )
    classified = raw_df.select(
        struct("*").alias("row"), outcome.otherwise(ACCEPTED).alias("outcome")
    )
    if table in PARENT_KEYS:
        _, key = PARENT_KEYS[table]
        with_orphan_flag = lookup(
            classified.withColumn(key, col("row")[key]), orphan_keys, key
        )
        classified = with_orphan_flag.select(
            "row", _mark_rejected(isnotnull("unknown"), "orphan")
        )
    if table in ORDER_CHILD_TABLES:
        return classified

    hash_counts = raw_df.groupBy(
        xxhash64(*RAW_SCHEMAS[table]).alias("row_hash")
    ).count()
    duplicate_hashes = materialize(
        hash_counts.filter(col("count") > 1).select("row_hash")
    )
    value_columns = [f"row.{name}" for name in RAW_SCHEMAS[table]]
    hashed = classified.withColumn("row_hash", xxhash64(*value_columns))
    unique_rows, candidates = (
        hashed.join(duplicate_hashes, "row_hash", how).drop("row_hash")
        for how in ("left_anti", "left_semi")
    )

    # Duplicates differ only by this nondeterministic id, so materialize it before taking the minimum.
    with_ids = materialize(
        candidates.withColumn("number", monotonically_increasing_id())
    )
    with_ids = with_ids.withColumn("values", struct(*value_columns))
    with_min_id = lookup(
        with_ids,
        with_ids.groupBy("values").agg(F.min("number").alias("first")),
        "values",
    )
    return unique_rows.unionByName(
        with_min_id.select("row", _mark_rejected(col("number") > col("first"), "copy"))
    )


def _summarize_outcomes(
    accepted_dfs: Mapping[str, DataFrame], quarantine: DataFrame
) -> DataFrame:
    """Return the stored row count and total amount per table and outcome."""
    amount = coalesce(
        *(get_json_object("content", f"$.{name}") for name in AMOUNT_COLUMNS.values())
    )
    rejected = quarantine.select(
        "relation",
        "outcome",
        when(col("relation").isin(*AMOUNT_COLUMNS), amount).cast("double"),
    )
    accepted = (
        df.select(lit(table), lit(ACCEPTED), AMOUNT_COLUMNS.get(table, lit(None)))
        for table, df in accepted_dfs.items()
    )
    return (
        union_all(
            df.toDF("relation", "outcome", "amount") for df in (rejected, *accepted)
        )
        .groupBy("relation", "outcome")
        .agg(
            count("*").alias("row_count"),
            from_cents(sum_or_zero(to_cents("amount"))).alias("control_total"),
        )
    )
