"""Tests that data quality checks detect injected defects without false positives."""

import pytest

from ordermill.models.marts import mart_seller_performance
from ordermill.quality.declared import (
    Check,
    all_passed,
    build_checks,
    find_failing_values,
    run_checks,
)
from ordermill.quality.diagnostics import (
    dq_price_outliers,
    dq_repeated_positions,
    dq_status_conflicts,
)
from ordermill.quality.reconciliation import revenue_reconciliation
from ordermill.quality.suites import (
    RowCountThreshold,
    dq_ingestion_suite,
    dq_mart_suite,
)
from tests.comparing import collect_rows
from tests.marketplaces import (
    make_clean_tables,
    item,
    order,
    make_payment,
    read_raw_tables,
)


@pytest.fixture
def clean(spark, marketplace) -> dict:
    return read_raw_tables(spark, marketplace(**make_clean_tables()))


def test_checks_can_be_declared_on_any_relation(spark):
    rows = [(1, "S"), (1, "S"), (1, "s"), (2, "s"), (None, "XL"), (None, None)]
    relations = {"shirts": spark.createDataFrame(rows, "id int, size string")}
    checks = build_checks("shirts", key="id", size=["S", "M", "L"])
    assert {
        row[1:] for row in collect_rows(find_failing_values(relations, checks))
    } == {
        ("id", "not_null", None, 2),
        ("id", "unique", "1", 3),
        ("size", "not_null", None, 1),
        ("size", "accepted_values", "s", 2),
        ("size", "accepted_values", "XL", 1),
    }
    assert {row[1:4] for row in collect_rows(run_checks(relations, checks))} == {
        ("id", "not_null", 2),
        ("id", "unique", 1),
        ("size", "not_null", 1),
        ("size", "accepted_values", 2),
    }
    assert not all_passed(run_checks(relations, checks))
    assert all_passed(
        run_checks(relations, [Check("shirts", "id", "accepted_values", (1, 2))])
    )


def test_missing_table_is_logged_and_fails_only_its_own_checks(spark, clean, caplog):
    del clean["raw_order_items"]
    thresholds = {
        "raw_orders": RowCountThreshold(3),
        "raw_customers": RowCountThreshold(3, inclusive=True),
        "raw_order_items": RowCountThreshold(0),
    }
    assert set(collect_rows(dq_ingestion_suite(spark, clean, thresholds))) == {
        ("tables_exist", "raw", 7, False),
        ("min_rows", "raw_orders", 3, False),
        ("min_rows", "raw_customers", 3, True),
        ("min_rows", "raw_order_items", None, False),
        ("order_id_not_null", "raw_orders", 0, True),
        ("price_positive", "raw_order_items", None, False),
    }
    assert "raw_order_items" in caplog.text


def test_mart_suite_validates_materialized_marts(spark):
    # Synthetic marts with defects that a real build would never produce.
    mart_queries = {
        "mart_order_performance": "VALUES ('Late'), ('Lost'), (NULL) AS t(delivery_status)",
        "mart_seller_performance": "VALUES (1D), (0D), (-1D), (NULL) AS t(total_revenue)",
        "mart_product_performance": "VALUES ('toys'), ('toys'), (NULL) AS t(category)",
        "mart_monthly_revenue": "VALUES (DATE '2024-03', 1D), (DATE '2024-03', 0D) AS t(order_month, total_revenue)",
        "mart_payment_analysis": "VALUES ('boleto'), ('boleto'), ('Voucher') AS t(payment_type)",
    }
    report_df = dq_mart_suite(
        spark,
        {name: spark.sql(query) for name, query in mart_queries.items()},
        floors={},
    )
    assert set(collect_rows(report_df)) == {
        ("delivery_status_accepted", "mart_order_performance", 1, False),
        ("revenue_not_null", "mart_seller_performance", 1, False),
        ("revenue_positive", "mart_seller_performance", 2, False),
        ("category_unique", "mart_product_performance", 2, False),
        ("revenue_positive", "mart_monthly_revenue", 1, False),
        ("months_chronological", "mart_monthly_revenue", 1, False),
        ("payment_types_present", "mart_payment_analysis", 3, False),
    }


def test_duplicate_sequence_number_is_classified_as_copy_or_conflict(
    spark, marketplace
):
    data_dir = marketplace(
        raw_order_items=[
            item("a"),
            item("a"),
            item("a", 11.0),
            item("a", order_item_id=2),
            item("b"),
        ],
        raw_order_payments=[make_payment("a", None), make_payment("a", None)],
    )
    assert set(collect_rows(dq_repeated_positions(spark, data_dir))) == {
        ("stg_order_items", "a", 1, 3, 2, "conflicting"),
        ("stg_order_payments", "a", 1, 2, 1, "copy"),
    }


def test_price_in_cents_is_flagged_as_outlier_for_its_product(spark, marketplace):
    items = [
        item("a", 19.0),
        item("b", 21.0),
        item("c", 1990.0),
        item("gift", 0.0),
        item("d", 9999.0, "sold once"),
    ]
    assert collect_rows(
        dq_price_outliers(spark, marketplace(raw_order_items=items))
    ) == [("c", 1, "p1", "s1", 1990.0, 2, 21.0)]


def test_outliers_do_not_mask_each_other(spark, marketplace):
    data_dir = marketplace(
        raw_order_items=[item("usual", 20.0)] * 8 + [item("in cents", 2000.0)] * 2
    )
    assert (
        collect_rows(dq_price_outliers(spark, data_dir))
        == [("in cents", 1, "p1", "s1", 2000.0, 9, 20.0)] * 2
    )


def test_detects_conflicts_between_status_and_delivery_timestamps(spark, marketplace):
    delivery_date = "2024-03-05"
    conflicting_orders = [
        order("no_status", status=None),
        order(
            "unlisted_status",
            delivered=delivery_date,
            promised=delivery_date,
            status="Delivered",
        ),
        order("arrived_but_not_delivered", delivered=delivery_date, status="canceled"),
        order("no_delivery_time", promised=delivery_date),
        order("no_estimate", delivered=delivery_date),
    ]
    actual = dq_status_conflicts(
        spark,
        marketplace(
            raw_orders=conflicting_orders * 2 + make_clean_tables()["raw_orders"]
        ),
    ).collect()
    assert len(actual) == len(conflicting_orders) and all(
        row.conflict == row.order_id for row in actual
    )


def test_reconciliation_detects_revenue_missing_from_materialized_mart(spark, clean):
    incomplete_mart_df = mart_seller_performance(spark, clean).filter(
        "seller_id <> 's2'"
    )
    reconciliation_df = revenue_reconciliation(
        spark, clean | {"mart_seller_performance": incomplete_mart_df}
    )
    assert set(collect_rows(reconciliation_df)) == {
        ("mart_monthly_revenue", 42.75, 0.0, 0.0, 42.75),
        ("mart_seller_performance", 42.75, 0.0, -5.5, 37.25),
        ("mart_product_performance", 42.75, 0.0, 0.0, 42.75),
    }
