"""Tests for republishing the marts after quarantining invalid rows or applying late-arriving data."""

import json

import pytest

from ordermill.models.layers import LAYERS
from ordermill.plans.quarantine import quarantine_and_publish
from ordermill.plans.restatement import BASELINE_BUILD, restate_marts
from ordermill.plans.warehouse import CHECK_RESULTS, QUARANTINE, RUN_SUMMARY, Warehouse
from ordermill.reports.dashboards import dash_kpis
from ordermill.sources.tables import read_table
from tests.comparing import query_duckdb, assert_same_rows, collect_rows
from tests.marketplaces import (
    make_clean_tables,
    customer,
    item,
    order,
    make_payment,
    make_received_file,
    make_review,
    make_seller,
    update,
)

pytestmark = pytest.mark.usefixtures("empty_catalog")


def test_quarantine_assigns_first_matching_outcome_to_each_row(
    spark, marketplace, tmp_path
):
    tables = make_clean_tables()
    tables["raw_customers"] += [
        *[customer("stateless", state=None)] * 2,
        customer("odd"),
    ]
    tables["raw_sellers"] += [make_seller("s1")] * 2
    tables["raw_orders"] += [
        tables["raw_orders"][0],
        order("odd", status="Delivered"),
        order("x", None, status="lost"),
    ]
    tables["raw_orders"] += [order("stateless")] * 2
    tables["raw_order_items"] += [item("a", 10.0), item("b", 3.0, order_item_id=None)]
    tables["raw_order_items"] += [item("stateless", 0.1), item("odd", 0.2)]
    tables["raw_order_payments"] += [make_payment("odd", 4.0, "cash")]
    tables["raw_order_reviews"] += [make_review("c", 6)]

    rows = collect_rows(
        quarantine_and_publish(spark, marketplace(**tables), str(tmp_path))
    )

    assert_same_rows(
        [row for row in rows if row[1] != "kept"],
        [
            ("raw_customers", "missing_value", 2, 0.0),
            ("raw_sellers", "copy", 2, 0.0),
            ("raw_orders", "missing_value", 1, 0.0),
            ("raw_orders", "bad_value", 1, 0.0),
            ("raw_orders", "orphan", 2, 0.0),
            ("raw_orders", "copy", 1, 0.0),
            ("raw_order_items", "missing_value", 1, 3.0),
            ("raw_order_items", "orphan", 2, 0.3),
            ("raw_order_payments", "bad_value", 1, 4.0),
            ("raw_order_reviews", "bad_value", 1, 0.0),
            ("mart_monthly_revenue", "published", 2, 52.75),
            ("mart_order_performance", "published", 3, 17.0),
            ("mart_seller_performance", "published", 2, 52.75),
            ("mart_product_performance", "published", 2, 52.75),
            ("mart_payment_analysis", "published", 1, 33.0),
        ],
    )
    assert ("raw_order_items", "kept", 5, 52.75) in rows
    warehouse = Warehouse(spark, str(tmp_path))
    assert collect_rows(warehouse[RUN_SUMMARY]) == [(3, 52.75, 2, 2)]
    [quarantined_row] = (
        warehouse[QUARANTINE].filter("relation = 'raw_order_payments'").collect()
    )
    assert json.loads(quarantined_row.content) == make_payment("odd", 4.0, "cash")


def test_quarantine_accounts_for_every_row_and_passes_all_checks(
    spark, unruly, tmp_path, like_a_cluster
):
    rows = collect_rows(quarantine_and_publish(spark, unruly, str(tmp_path)))
    for table in LAYERS["raw"]:
        assert [(sum(row[2] for row in rows if row[0] == table),)] == query_duckdb(
            unruly, f"SELECT count(*) FROM {table}"
        )
    assert [
        row.passed for row in Warehouse(spark, str(tmp_path))[CHECK_RESULTS].collect()
    ] == [True] * 54


def test_restatement_reports_changed_rows(spark, marketplace, tmp_path):
    # The received files are synthetic test data.
    payments_csv = "order_id,payment_sequential,payment_type,payment_installments,payment_value\na,2,,3,2.5\na,x,,,\n"
    reviews_csv = "review_id,order_id,review_score\nagain,b,3\n"
    data_dir = marketplace(
        **make_clean_tables(),
        raw_order_updates=[
            update(
                1, 1, "c", "2024-05-02 18:30:00", None, "2024-05-20", status="shipped"
            )
        ],
        export_files=[
            make_received_file(1, "raw_order_payments", payments_csv),
            make_received_file(2, "raw_order_reviews", reviews_csv),
        ],
    )
    assert_same_rows(
        collect_rows(restate_marts(spark, data_dir, str(tmp_path))),
        [
            (
                "mart_monthly_revenue",
                "2024-03",
                None,
                "changed",
                "avg_review_score",
                35.5,
                35.5,
            ),
            ("mart_monthly_revenue", "2024-04", None, "removed", None, 7.25, None),
            ("mart_monthly_revenue", "2024-05", None, "added", None, None, 7.25),
            (
                "mart_order_performance",
                "b",
                None,
                "changed",
                "avg_review_score",
                13.0,
                13.0,
            ),
            (
                "mart_order_performance",
                "c",
                None,
                "changed",
                "order_month,order_purchase_at",
                None,
                None,
            ),
            (
                "mart_seller_performance",
                "s1",
                None,
                "changed",
                "avg_review_score",
                37.25,
                37.25,
            ),
            ("mart_payment_analysis", None, 3, "added", None, None, 2.5),
        ],
    )
    builds = Warehouse(spark, str(tmp_path / BASELINE_BUILD)).snapshot(), Warehouse(
        spark, str(tmp_path)
    )
    assert [
        dash_kpis(spark, build).first().review_score_by_order for build in builds
    ] == [3.5, 3.75]
