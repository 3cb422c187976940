"""Tests for the daily refresh and its stages, from the CSV export to the run summary."""

import logging
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import concat, lit

from ordermill.models.layers import LAYERS, build_all_marts, build_all_models
from ordermill.models.staging import STAGING_RULES
from ordermill.plain_sql import plain_sql
from ordermill.plans import audits, stored_marts
from ordermill.plans.refresh import publish_check_results, run_refresh
from ordermill.plans.warehouse import CHECK_RESULTS, RUN_SUMMARY, Warehouse
from ordermill.quality.reconciliation import revenue_reconciliation
from ordermill.reports.dashboards import dash_kpis
from tests.comparing import assert_matches_sql, collect_rows
from tests.marketplaces import (
    make_clean_tables,
    item,
    order,
    read_raw_tables,
    make_dirty_tables,
    write_export,
)

pytestmark = pytest.mark.usefixtures("empty_catalog")


class SimulatedCrash(Exception):
    pass


@pytest.fixture
def location(tmp_path) -> str:
    return str(tmp_path / "the shop's warehouse")


@pytest.fixture
def export(tmp_path_factory):
    return lambda tables: write_export(tmp_path_factory.mktemp("export"), tables)


def test_clean_export_publishes_summary_and_invalid_export_clears_it(
    spark, export, location
):
    refresh = run_refresh(spark, export(make_clean_tables()), location)
    assert refresh.passed and collect_rows(refresh.summary()) == [(3, 42.75, 2, 2)]
    report = refresh.report().collect()
    assert len(report) == 23 and sum(row.checks_run for row in report) == 54
    assert [row.row_count for row in report] == [
        refresh.warehouse[row.relation].count() for row in report
    ]
    assert {
        row[0]: row[1:]
        for row in collect_rows(audits.mart_control_totals(refresh.warehouse))
    } == {
        "mart_monthly_revenue": (2, 42.75),
        "mart_order_performance": (3, 17.0),
        "mart_seller_performance": (2, 42.75),
        "mart_product_performance": (2, 42.75),
        "mart_payment_analysis": (1, 33.0),
    }
    assert {
        path.split("/")[-3] for path in dash_kpis(spark, refresh.warehouse).inputFiles()
    } == {"monthly_totals"}
    for layer, table_type in (
        ("raw", "EXTERNAL"),
        ("staging", "VIEW"),
        ("intermediate", "VIEW"),
        ("marts", "EXTERNAL"),
    ):
        published = {
            table.name: table.tableType for table in spark.catalog.listTables(layer)
        }
        assert published == dict.fromkeys(LAYERS[layer], table_type)

    refresh = run_refresh(
        spark,
        export(make_clean_tables() | {"raw_orders": [order("a", status="lost")]}),
        location,
    )
    assert not refresh.passed and refresh.summary().isEmpty()
    failed_checks_df = refresh.checks().filter("NOT passed")
    assert collect_rows(failed_checks_df) == [
        ("stg_orders", "order_status", "accepted_values", 1, False)
    ]
    assert collect_rows(
        spark.sql("SELECT total_orders, total_revenue FROM marts.mart_monthly_revenue")
    ) == [(1, 15.5)]


def test_missing_file_aborts_refresh_before_any_table_is_replaced(
    spark, export, location
):
    with pytest.raises(FileNotFoundError, match="shops.csv"):
        run_refresh(
            spark, export(make_clean_tables()), location, {"raw_sellers": "shops.csv"}
        )
    assert not list(Warehouse(spark, location))


def test_failed_stage_skips_downstream_stages(spark, export, location):
    with pytest.raises((PySparkException, Py4JJavaError), match="no time"):
        run_refresh(
            spark,
            export(make_clean_tables() | {"raw_orders": [order("a", "last week")]}),
            location,
        )
    assert not {"mart_monthly_revenue", CHECK_RESULTS, RUN_SUMMARY} & set(
        Warehouse(spark, location)
    )


def test_failed_refresh_clears_stale_summary_and_check_results(spark, export, location):
    assert run_refresh(spark, export(make_clean_tables()), location).passed
    with pytest.raises(
        (PySparkException, Py4JJavaError),
        match="order_approved_at holds text that is no time",
    ):
        run_refresh(
            spark,
            export(
                make_clean_tables()
                | {"raw_orders": [order("a", order_approved_at="soon")]}
            ),
            location,
        )
    warehouse = Warehouse(spark, location)
    for tables in (warehouse, warehouse.snapshot()):
        assert tables[RUN_SUMMARY].isEmpty() and tables[CHECK_RESULTS].isEmpty()


def test_checks_evaluate_every_timestamp_column(spark, marketplace, location):
    raw_tables = read_raw_tables(spark, marketplace(**make_clean_tables()))
    models = build_all_models(
        spark,
        raw_tables
        | {
            name: df.limit(0) for name, df in build_all_marts(spark, raw_tables).items()
        },
    )
    empty_models = {name: df.limit(0) for name, df in models.items()}
    for view, rule in STAGING_RULES.items():
        for column in rule.times:
            staged_df = rule.apply(
                raw_tables[rule.table].withColumn(
                    column, concat("order_id", lit(" soon"))
                )
            )
            with pytest.raises(
                (PySparkException, Py4JJavaError),
                match=f"{column} holds text that is no time",
            ):
                publish_check_results(
                    Warehouse(spark, location), empty_models | {view: staged_df}
                )


def test_existing_managed_table_is_not_replaced(spark, location):
    spark.sql("CREATE NAMESPACE marts")
    spark.range(3).write.saveAsTable("marts.mart_payment_analysis")
    with pytest.raises(ValueError, match="managed table"):
        Warehouse(spark, location).replace_table(
            "mart_payment_analysis", spark.range(1)
        )
    assert spark.table("marts.mart_payment_analysis").count() == 3


@pytest.mark.parametrize("name", LAYERS["marts"])
def test_mart_rebuild_overwrites_entire_table(spark, unruly, location, name):
    Warehouse(spark, location).replace_table(name, spark.range(3))
    rebuild = getattr(stored_marts, name.replace("mart_", "rebuild_"))
    assert_matches_sql(rebuild(spark, unruly, location), plain_sql(name), unruly)
    assert_matches_sql(spark.table(f"marts.{name}"), plain_sql(name), unruly)
