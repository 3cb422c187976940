"""Tests for the physical plan properties that queries need to scale on a large cluster."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from ordermill.models import intermediate, marts, staging
from ordermill.quality.declared import dq_report
from ordermill.quality.suites import dq_mart_suite
from ordermill.reports import dashboards, revenue
from tests.marketplaces import make_clean_tables, read_raw_tables


@pytest.fixture
def plan_of(spark, small, like_a_cluster, capsys):
    def explain(query) -> str:
        query(spark, small).explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def parse_scanned_columns(plan: str) -> set[str]:
    return {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }


@pytest.mark.parametrize(
    "query", [*intermediate.INTERMEDIATE_MODELS, *marts.MART_MODELS]
)
def test_models_scan_each_table_once_without_forced_broadcast(plan_of, query):
    plan = plan_of(query)
    tables = re.findall(r"Location: .*/(\w+)\.parquet", plan)
    assert tables and len(tables) == len(set(tables))
    assert not re.search("Broadcast|Cartesian|Python|SinglePartition|Window", plan)


@pytest.mark.parametrize("query", staging.STAGING_MODELS)
def test_staging_pushes_down_filters_and_never_shuffles(plan_of, query):
    plan = plan_of(query)
    assert "PushedFilters: [IsNotNull(" in plan and "Exchange" not in parse_operators(
        plan
    )


@pytest.mark.parametrize(
    "query", [marts.mart_seller_performance, marts.mart_product_performance]
)
def test_item_marts_avoid_sort_aggregate(plan_of, query):
    assert "SortAggregate" not in parse_operators(plan_of(query))


def test_chart_query_prunes_unused_columns(plan_of):
    assert parse_scanned_columns(plan_of(dashboards.dash_monthly_revenue_trend)) == {
        "order_id",
        "customer_id",
        "order_purchase_timestamp",
        "product_id",
        "seller_id",
        "price",
        "product_category_name",
        "product_category_name_english",
    }


def test_items_are_shuffled_once_when_dimension_tables_are_small(spark, large, capsys):
    marts.revenue_per_order(spark, large).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" not in plan and plan.count("hashpartitioning(order_id") == 1


def test_rankings_apply_limit_before_shuffle(plan_of):
    assert "TakeOrderedAndProject" in parse_operators(
        plan_of(dashboards.dash_top_sellers)
    )
    assert (
        parse_operators(plan_of(revenue.top_products_per_category)).count(
            "WindowGroupLimit"
        )
        == 2
    )


@pytest.mark.parametrize(
    ("query", "scans"),
    [(dq_report, 2), (dq_mart_suite, 0), (dashboards.run_summary, 0)],
)
def test_mart_checks_reuse_materialized_inputs(plan_of, query, scans):
    tables = re.findall(r"Location: .*/(\w+)\.parquet", plan_of(query))
    for name in ("raw_orders", "raw_order_items", "raw_customers", "raw_products"):
        assert tables.count(name) == scans


@pytest.mark.parametrize(
    ("query", "table", "rows"),
    [
        (intermediate.int_orders_enriched, "raw_customers", 30_002),
        (intermediate.int_order_financials, "raw_products", 60_002),
        (intermediate.int_order_financials, "raw_sellers", 90_001),
    ],
)
def test_duplicate_rows_are_distributed_across_partitions(
    spark, marketplace, like_a_cluster, query, table, rows
):
    tables = make_clean_tables()
    tables[table] += tables[table][:1] * 29_999
    partition_counts_df = (
        query(spark, read_raw_tables(spark, marketplace(**tables)))
        .groupBy(spark_partition_id())
        .count()
    )
    counts = [row["count"] for row in partition_counts_df.collect()]
    assert sum(counts) == rows and max(counts) < rows / 4
