"""Restate the marts with data that arrived after the export, and report the changes to consumers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    explode_outer,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from ordermill.models.facts import weighted_items
from ordermill.models.intermediate import select_intermediate_sql, with_intermediate
from ordermill.models.layers import LAYERS
from ordermill.models.staging import stg_orders
from ordermill.operators.keys import union_all
from ordermill.plans.audits import CONTROL_COLUMNS
from ordermill.plans.layers import replace_marts
from ordermill.plans.order_updates import VERSION, orders_upsert
from ordermill.plans.refresh import clear_check_results
from ordermill.plans.warehouse import RESTATEMENT, Warehouse
from ordermill.sources.files import HIGH_COMPRESSION_CODEC
from ordermill.sources.received_files import (
    read_received_files,
    scan_review_files,
    validate_payment_records,
)
from ordermill.sources.schemas import RAW_SCHEMAS
from ordermill.sources.scratch import materialize
from ordermill.sources.tables import Source, read_table

# Warehouse subfolder that holds the marts as they were before the restatement.
BASELINE_BUILD = "before_restatement"

ROW_KEYS = {
    "mart_monthly_revenue": "substring(string(order_month), 1, 7)",
    "mart_order_performance": "order_id",
    "mart_seller_performance": "seller_id",
    "mart_product_performance": "category",
    "mart_payment_analysis": "payment_type",
}


def restate_marts(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Publish the marts with order updates and payment and review files applied, and return the changed rows.

    Baseline marts are published first from the export alone, with orders deduplicated, and remain readable as a
    warehouse in the ``before_restatement`` subfolder. The diff is stored as ``audit.restatement``. Both builds start
    from ``source``, so updates and files are never double-counted. Any previous summary is cleared.
    """
    warehouse = Warehouse(spark, location)
    baseline = Warehouse(spark, f"{warehouse.location}/{BASELINE_BUILD}")
    exported = {name: read_table(spark, source, name) for name in RAW_SCHEMAS}
    clear_check_results(warehouse)

    # Late-arriving data never changes an item or duplicates an order, so both builds share these.
    intermediate_sql = select_intermediate_sql(spark, exported)
    exported["weighted_items"] = materialize(
        weighted_items(spark, exported), HIGH_COMPRESSION_CODEC
    )
    exported_orders = stg_orders(spark, source).distinct()
    replace_marts(
        baseline,
        with_intermediate(
            spark, exported | {"stg_orders": exported_orders}, intermediate_sql
        ),
    )

    payments = validate_payment_records(
        read_received_files(spark, source, "raw_order_payments")
    ).filter(col("outcome") == "loaded")
    received = {
        "raw_order_payments": payments,
        "raw_order_reviews": scan_review_files(spark, source),
    }
    combined = {
        name: union_all([exported[name], df.select(*RAW_SCHEMAS[name])])
        for name, df in received.items()
    }
    merged_orders = orders_upsert(spark, source, batches=1).drop(*VERSION)
    replace_marts(
        warehouse,
        with_intermediate(
            spark, exported | combined | {"stg_orders": merged_orders}, intermediate_sql
        ),
    )

    baseline_tables = baseline.snapshot()
    changes = union_all(
        diff_mart_builds(name, baseline_tables[name], warehouse[name])
        for name in LAYERS["marts"]
    )
    warehouse.replace_table(RESTATEMENT, changes)
    return warehouse[RESTATEMENT]


def diff_mart_builds(mart: str, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return one row per key that differs between two mart builds, ignoring duplicates and using null-safe equality."""
    installments = (
        col("payment_installments")
        if "payment_installments" in new_df.columns
        else lit(None).cast("int")
    )
    key = struct(
        expr(ROW_KEYS[mart]).alias("row_key"),
        installments.alias("payment_installments"),
    ).alias("key")
    builds = {"old": old_df, "new": new_df}
    paired_df = (
        union_all(
            df.select(key, struct("*").alias(build)) for build, df in builds.items()
        )
        .groupBy("key")
        .agg(*(collect_set(build).alias(build) for build in builds))
        .withColumn("old", explode_outer("old"))
        .withColumn("new", explode_outer("new"))
    )

    def get_name_if_changed(column: str) -> Column:
        return when(~col("old")[column].eqNullSafe(col("new")[column]), column)

    change_type = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    return paired_df.filter(~col("old").eqNullSafe(col("new"))).select(
        lit(mart).alias("relation"),
        "key.*",
        change_type.alias("change"),
        when(
            change_type == "changed",
            concat_ws(",", *map(get_name_if_changed, sorted(new_df.columns))),
        ).alias("changed_columns"),
        *(
            col(build)[CONTROL_COLUMNS[mart]].cast("double").alias(f"{build}_amount")
            for build in ("old", "new")
        ),
    )
