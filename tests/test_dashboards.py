"""Tests for dashboard queries against hand-calculated results."""

from datetime import datetime

import pytest

from ordermill.reports import dashboards
from tests import marketplaces
from tests.comparing import assert_same_rows, collect_rows
from tests.marketplaces import (
    item,
    order,
    make_payment,
    make_product,
    make_review,
    make_translation,
)

MARCH = datetime(2024, 3, 1)
MAY = datetime(2024, 5, 1)


@pytest.fixture(scope="module")
def two_months(tmp_path_factory) -> str:
    """Write three March orders, one May order, a June order with no revenue and a duplicated undated order."""
    return marketplaces.write(
        tmp_path_factory.mktemp("two_months"),
        raw_orders=[
            order("a", "2024-03-01", "2024-03-03", "2024-03-10"),
            order("b", "2024-03-01", "2024-03-04", "2024-03-10"),
            order("c", "2024-03-01", "2024-03-12", "2024-03-10"),
            order("d", "2024-05-01", "2024-05-21", "2024-05-10"),
            order("without items", "2024-06-01", status="canceled"),
            *[order("undated", None, status="shipped")] * 2,
        ],
        raw_order_items=[
            item("a", 10.0),
            item("b", 20.0),
            item("c", 30.0),
            item("d", 100.0),
            item("undated", 7.0),
        ],
        raw_order_reviews=[
            make_review("a", 5),
            make_review("b", 5),
            make_review("c", 2),
            make_review("d", 1),
        ],
    )


def test_kpis_average_by_month_and_by_order(spark, two_months):
    assert dashboards.dash_kpis(spark, two_months).first().asDict() == {
        "total_gmv": 160.0,
        "total_orders": 7,
        "order_value_by_month": 60.0,
        "on_time_pct_by_month": 33.34,
        "review_score_by_month": 2.5,
        "order_value_by_order": 29.0,
        "on_time_pct_by_order": 50.0,
        "review_score_by_order": 3.25,
    }


@pytest.mark.parametrize(
    ("chart", "march", "may"),
    [
        (dashboards.dash_monthly_revenue_trend, 60.0, 100.0),
        (dashboards.dash_on_time_trend, 66.67, 0.0),
        (dashboards.dash_delivery_days_trend, 5.3, 20.0),
        (dashboards.dash_order_volume, 3, 1),
    ],
)
def test_trends_list_months_with_revenue_chronologically(
    spark, two_months, chart, march, may
):
    assert collect_rows(chart(spark, two_months)) == [(MARCH, march), (MAY, may)]


def test_status_chart_counts_duplicate_and_undated_rows(spark, two_months):
    counts = dict(collect_rows(dashboards.dash_delivery_status(spark, two_months)))
    assert counts == {"On Time": 2, "Late": 2, "Cancelled": 1, "In Progress": 2}


def test_tied_categories_rank_by_code_point_and_null_revenue_ranks_last(
    spark, marketplace
):
    prices = {"brinquedos": 5.0, "Zoo": 5.0, "free": 0.0, "empty": None, None: 99.0}
    data_dir = marketplace(
        raw_products=[make_product(str(category), category) for category in prices],
        raw_order_items=[
            item("a", price, str(category)) for category, price in prices.items()
        ],
        raw_product_category_translation=[make_translation("brinquedos", "toys")],
    )
    expected = [(1, "Zoo", 5.0), (2, "toys", 5.0), (3, "free", 0.0), (4, "empty", None)]
    assert collect_rows(dashboards.dash_category_revenue(spark, data_dir)) == expected


def test_null_seller_ranks_last_among_ties(spark, marketplace):
    prices = {None: 5.0, "b": 5.0, "B": 5.0, "a": None, "refunds": -1.0}
    data_dir = marketplace(
        raw_order_items=[
            item("a", price, seller=seller) for seller, price in prices.items()
        ]
    )
    expected = [
        (1, "B", 5.0),
        (2, "b", 5.0),
        (3, None, 5.0),
        (4, "refunds", -1.0),
        (5, "a", None),
    ]
    assert collect_rows(dashboards.dash_top_sellers(spark, data_dir)) == expected
    assert (
        collect_rows(dashboards.dash_top_sellers(spark, data_dir, top=2))
        == expected[:2]
    )


def test_payment_mix_counts_order_once_per_payment_plan(spark, marketplace):
    payments = [
        make_payment("a", 10.0),
        make_payment("a", 5.0),
        make_payment("a", 15.0, installments=2),
    ]
    data_dir = marketplace(
        raw_order_payments=[
            *payments,
            make_payment("b", 10.0, None),
            make_payment("c", None, "voucher"),
        ]
    )
    expected = [
        ("credit_card", 2, 30.0, 75.0),
        (None, 1, 10.0, 25.0),
        ("voucher", 1, None, None),
    ]
    assert_same_rows(
        collect_rows(dashboards.dash_payment_mix(spark, data_dir)), expected
    )


def test_payment_share_is_null_when_total_is_zero(spark, marketplace):
    data_dir = marketplace(raw_order_payments=[make_payment("a", 0.0)])
    assert collect_rows(dashboards.dash_payment_mix(spark, data_dir)) == [
        ("credit_card", 1, 0.0, None)
    ]
