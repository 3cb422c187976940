"""Tests for the shuffle volume, write volume and partition sizes of the large jobs. All test data is synthetic."""

from collections import Counter
from contextlib import contextmanager
from hashlib import md5

import pytest
from pyspark.sql.functions import col, greatest, lit, spark_partition_id

from ordermill.learning import recommendations
from ordermill.models.intermediate import (
    INTERMEDIATE_SQL,
    select_intermediate_sql,
    query_staging,
)
from ordermill.operators.keys import repartition_unless_skewed
from ordermill.plain_sql import plain_sql
from ordermill.plans.quarantine import quarantine_and_publish
from ordermill.plans.refresh import run_refresh
from ordermill.plans.restatement import diff_mart_builds, restate_marts
from tests.comparing import assert_matches_sql, collect_rows
from tests.marketplaces import (
    make_clean_tables,
    customer,
    item,
    order,
    make_payment,
    make_review,
    make_seller,
    write_export,
)

pytestmark = pytest.mark.usefixtures("empty_catalog")

ORDERS = 2000


def make_workload_tables() -> dict[str, list[dict]]:
    """Build clean tables in which every order has its own customer, and one item, payment and review."""
    order_ids = [md5(str(n).encode()).hexdigest() for n in range(ORDERS)]
    return {
        "raw_orders": [order(order_id) for order_id in order_ids],
        "raw_customers": [customer(order_id) for order_id in order_ids],
        "raw_order_items": [
            item(order_id, product=f"p{n % 40}", seller="s1")
            for n, order_id in enumerate(order_ids)
        ],
        "raw_order_payments": [make_payment(order_id, 10.0) for order_id in order_ids],
        "raw_order_reviews": [make_review(order_id, 4) for order_id in order_ids],
        "raw_sellers": [make_seller("s1")],
        "raw_products": [
            {"product_id": f"p{n}", "product_category_name": "toys"} for n in range(40)
        ],
    }


@contextmanager
def rows_moved(spark):
    """Yield a counter of the rows ``shuffled`` and ``written`` by jobs in the ``with`` block, populated on exit."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, jvm_context.dagScheduler().nextStageId()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = jvm_context.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                shuffled=stage.shuffleWriteRecords(), written=stage.outputRecords()
            )


def test_recommendation_ranking_keeps_partition_size_bounded(
    spark, marketplace, monkeypatch
):
    monkeypatch.setattr(recommendations, "OFFERS_PER_TASK", 1000, raising=False)
    ranked_df = recommendations.product_recommendations(
        spark, marketplace(**make_workload_tables())
    )
    partition_sizes = [
        row["count"]
        for row in ranked_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 10 * ORDERS and max(partition_sizes) <= 1000


def test_quarantining_few_rows_does_not_shuffle_valid_rows(
    spark, marketplace, tmp_path
):
    tables = make_workload_tables()
    tables["raw_orders"] += [tables["raw_orders"][0], order("stranger")]
    with rows_moved(spark) as metrics:
        rows = collect_rows(
            quarantine_and_publish(spark, marketplace(**tables), str(tmp_path))
        )
    assert {row[1]: row[2] for row in rows if row[0] == "raw_orders"} == {
        "kept": ORDERS,
        "copy": 1,
        "orphan": 1,
    }
    assert (
        6 * ORDERS < metrics["written"] < 8 * ORDERS
        and metrics["shuffled"] < 24 * ORDERS
    ), metrics


@pytest.mark.parametrize(("copies", "spread"), [(2, False), (300, True)])
def test_skew_handling_applies_only_with_many_duplicates_and_preserves_results(
    spark, marketplace, copies, spread
):
    tables = {
        name: rows + rows[:1] + [{}] for name, rows in make_clean_tables().items()
    }
    for name in ("raw_customers", "raw_products"):
        tables[name] += tables[name][:1] * copies
    tables["raw_orders"] += [order("stranger")]
    tables["raw_order_items"] += [item("a", product=None, seller=None)]
    data_dir = marketplace(**tables)
    for name, sql in select_intermediate_sql(spark, data_dir).items():
        assert (sql == INTERMEDIATE_SQL[name]) == spread
        assert_matches_sql(
            query_staging(spark, data_dir, sql), plain_sql(name), data_dir
        )


def test_repartition_is_skipped_for_skewed_key(spark):
    uniform_df = spark.range(30_000).withColumn("key", col("id") % 10_000)
    skewed_df = uniform_df.withColumn("key", greatest("key", lit(3000)))
    assert (
        repartition_unless_skewed(skewed_df, "key") is skewed_df
        and repartition_unless_skewed(uniform_df, "key") is not uniform_df
    )


def test_restatement_reuses_joined_items_across_both_builds(
    spark, marketplace, tmp_path
):
    with rows_moved(spark) as metrics:
        assert (
            collect_rows(
                restate_marts(
                    spark, marketplace(**make_workload_tables()), str(tmp_path)
                )
            )
            == []
        )
    # Four rows are written per order: one each for the merged orders, the joined items and the two order marts.
    assert metrics["written"] // ORDERS == 4


def test_diff_mart_builds_shuffles_each_row_once(spark, like_a_cluster):
    baseline_df = spark.range(ORDERS).selectExpr(
        "string(id) AS order_id", "id % 7 AS actual_delivery_days"
    )
    with rows_moved(spark) as metrics:
        rows = collect_rows(
            diff_mart_builds(
                "mart_order_performance",
                baseline_df,
                baseline_df.filter("order_id <> '8'"),
            )
        )
    assert rows == [("mart_order_performance", "8", None, "removed", None, 1.0, None)]
    assert metrics["shuffled"] == 2 * ORDERS - 1


def test_refresh_avoids_extra_shuffles_when_input_has_no_duplicates(spark, tmp_path):
    export_dir = write_export(tmp_path / "export", make_workload_tables())
    with rows_moved(spark) as metrics:
        assert run_refresh(spark, export_dir, str(tmp_path / "warehouse")).passed
    assert ORDERS < metrics["shuffled"] < 16 * ORDERS, metrics
