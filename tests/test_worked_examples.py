"""Tests for reports and diagnostics on a small marketplace dataset, using hand-calculated expected rows."""

from datetime import date, datetime

import pytest

from ordermill.quality import diagnostics, reconciliation
from ordermill.reports import customers, delivery, revenue, sellers
from tests import marketplaces
from tests.comparing import assert_same_rows, collect_rows
from tests.marketplaces import (
    customer,
    item,
    order,
    make_payment,
    make_product,
    make_review,
    make_seller,
    make_translation,
)

MARCH = datetime(2024, 3, 1)
MAY = datetime(2024, 5, 1)
HOUR, DAY = 3600, 86400


def make_milestones(approved_at: str, delivered_carrier_at: str) -> dict:
    return {
        "order_approved_at": approved_at,
        "order_delivered_carrier_date": delivered_carrier_at,
    }


TABLES = {
    "raw_orders": [
        *[
            order(
                "early",
                "2024-03-04",
                "2024-03-08",
                "2024-03-10",
                **make_milestones("2024-03-04 01:00:00", "2024-03-05")
            )
        ]
        * 2,
        order(
            "by hours",
            "2024-03-10",
            "2024-03-20 06:00:00",
            "2024-03-20",
            **make_milestones("2024-03-12", "2024-03-11")
        ),
        order(
            "late",
            "2024-03-11",
            "2024-03-31",
            "2024-03-16",
            **make_milestones("2024-03-11 03:00:00", "2024-03-15")
        ),
        order("open", "2024-05-01", None, "2024-05-20", status="shipped"),
    ],
    "raw_order_items": [
        *[item("early", 10.0, shipping_limit_date="2024-03-05")] * 2,
        item("by hours", 20.0, "p2", "s2", shipping_limit_date="2024-03-10 18:00:00"),
        item("late", 30.0, "p3", shipping_limit_date="2024-03-16"),
        item("late", 20.0, shipping_limit_date="2024-03-14"),
        item("open", None, "lost product", None),
        item("lost order", 10.0, "p3", "lost seller"),
    ],
    "raw_order_payments": [
        make_payment("early", 22.0),
        make_payment("by hours", 21.01),
        make_payment("late", None),
        make_payment("gift"),
    ],
    "raw_order_reviews": [
        *[make_review("early", 5, "twice")] * 2,
        *(make_review(order_id, 2, "shared") for order_id in ("by hours", "late")),
        *(make_review("late", score, "edited") for score in (1, 3)),
    ],
    "raw_customers": [
        *[customer("early", "one")] * 2,
        customer("by hours", "two"),
        customer("open", "one", None),
    ],
    "raw_sellers": [make_seller("s1"), make_seller("s2")],
    "raw_products": [
        make_product("p1"),
        make_product("p2", "livros"),
        make_product("p3"),
    ],
    "raw_product_category_translation": [make_translation("brinquedos", "toys")],
}

EXPECTED = {
    diagnostics.dq_orphan_keys: [
        ("stg_orders", "customer_id", "customer of late", 1),
        ("stg_order_items", "order_id", "lost order", 1),
        ("stg_order_items", "product_id", "lost product", 1),
        ("stg_order_items", "seller_id", "lost seller", 1),
        ("stg_order_payments", "order_id", "gift", 1),
        ("stg_products", "product_category_name", "livros", 1),
    ],
    diagnostics.dq_repeated_review_ids: [
        ("twice", 2, 1, 1, "copy"),
        ("shared", 2, 2, 1, "shared"),
        ("edited", 2, 1, 2, "conflicting"),
    ],
    diagnostics.dq_order_timeline: [
        ("by hours", "order_approved_at", "delivered_carrier_at", DAY)
    ],
    reconciliation.payment_reconciliation: [
        ("early", 22.0, 22.0, 0.0, "matched"),
        ("by hours", 21.0, 21.01, 0.01, "overpaid"),
        ("late", 52.0, 0.0, -52.0, "underpaid"),
        ("open", 1.0, None, None, "no_payment"),
        ("lost order", 11.0, None, None, "no_payment"),
        ("gift", None, 11.0, None, "no_items"),
    ],
    revenue.weekly_operations_review: [
        (date(2024, 3, 4), 2, 40.0, None, 50.0, "livros", "s1"),
        (date(2024, 3, 11), 1, 50.0, 25.0, 0.0, "toys", "s1"),
        (date(2024, 4, 29), 1, 0.0, None, None, None, None),
    ],
    revenue.category_scorecard: [
        ("toys", 3, 80 / 3, 3.5, 50.0),
        ("livros", 1, 20.0, 2.0, 0.0),
    ],
    revenue.top_products_per_category: [
        ("toys", 1, "p1", 40.0, 3, 50.0),
        ("toys", 2, "p3", 40.0, 2, 50.0),
        ("livros", 1, "p2", 20.0, 1, 100.0),
    ],
    delivery.days_late_distribution: [
        (-2, 1, 0, 100 / 3, 100 / 3),
        (0, 1, 1, 100 / 3, 200 / 3),
        (15, 1, 1, 100 / 3, 100.0),
    ],
    delivery.delivery_by_route: [
        ("QD", "QB", 2, 3.0, 7.0, 10, 50.0),
        ("QD", None, 1, 2.0, 20.0, 20, 0.0),
        (None, None, 1, 1.0, None, None, None),
    ],
    delivery.fulfilment_stage_durations: [
        (MARCH, "approval", 3, 52 * HOUR / 3, 3 * HOUR, 2 * DAY, 2 * DAY),
        (MARCH, "handling", 2, 58.0 * HOUR, 23 * HOUR, 93 * HOUR, 93 * HOUR),
        (MARCH, "transit", 3, 226.0 * HOUR, 222 * HOUR, 16 * DAY, 16 * DAY),
    ],
    delivery.review_score_by_delivery: [
        ("On Time", None, 1, 1, 5.0, 0.0),
        ("Late", 0, 1, 1, 2.0, 100.0),
        ("Late", 2, 1, 1, 2.0, 100.0),
        ("In Progress", None, 1, 0, None, None),
    ],
    sellers.seller_shipping_compliance: [
        ("s1", 2, 1, 50.0, 24.0, 1),
        ("s2", 1, 1, 100.0, 6.0, 1),
    ],
    # Join fan-out: the seller mart counts order "early" four times because both it and its customer appear twice.
    sellers.seller_revenue_concentration: [
        ("s1", 1, 130.0, 81.25, 81.25, 100 / 3),
        ("s2", 2, 20.0, 12.5, 93.75, 200 / 3),
        ("lost seller", 3, 10.0, 6.25, 100.0, 100.0),
    ],
    customers.customer_lifetime_value: [
        ("one", datetime(2024, 3, 4), MAY, 2, 20.0, 0, None),
        ("two", datetime(2024, 3, 10), datetime(2024, 3, 10), 1, 20.0, 52, "QB"),
    ],
    customers.customer_cohort_retention: [
        (MARCH, 0, 2, 2, 100.0),
        (MARCH, 2, 1, 2, 50.0),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return marketplaces.write(tmp_path_factory.mktemp("worked"), **TABLES)


@pytest.mark.parametrize("query", EXPECTED)
def test_query_returns_expected_rows(spark, folder, query):
    assert_same_rows(collect_rows(query(spark, folder)), EXPECTED[query])


def test_profile_covers_every_raw_column(spark, folder):
    profile = {
        row[:2]: row[2:]
        for row in collect_rows(diagnostics.profile_raw_columns(spark, folder))
    }
    assert len(profile) == 47
    assert profile["raw_orders", "order_id"] == (5, 0, 4, 2, 8)
    assert profile["raw_order_items", "price"] == (7, 1, 3, 3, None)
    assert profile["raw_sellers", "seller_city"] == (2, 2, 0, 0, None)
