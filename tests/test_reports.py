"""Edge case tests for the reports, using hand-calculated expected results."""

from datetime import datetime

from ordermill.reports import (
    customers,
    delivery,
    order_history,
    places,
    revenue,
    sellers,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.marketplaces import (
    customer,
    item,
    order,
    make_product,
    make_review,
    make_seller,
    update,
)


def test_backlog_counts_order_until_day_before_delivery(spark, marketplace):
    data_dir = marketplace(
        raw_orders=[
            order("slow", "2024-03-01 23:00:00", "2024-03-04 01:00:00", "2024-03-02"),
            order("same day", "2024-03-02 08:00:00", "2024-03-02 20:00:00"),
            order("never promised", "2024-03-05", status=None),
            order("cancelled", "2024-03-09", status="canceled"),
        ]
    )
    counts_by_day = {
        day.day: counts
        for day, _, *counts in collect_rows(
            delivery.open_order_backlog(spark, data_dir)
        )
    }
    assert counts_by_day == {1: [1, 0], 2: [1, 0], 3: [1, 1], 5: [1, 0]}


def test_trailing_window_includes_start_and_excludes_purchase_time(spark, marketplace):
    deliveries = {
        "too old": "2024-01-01 23:59:59",
        "at the start": "2024-01-02 00:00:00",
        "just before": "2024-03-31 23:59:59",
        "at the purchase": "2024-04-01 00:00:00",
    }
    orders = [
        order(order_id, None, delivered_at, "2024-02-01")
        for order_id, delivered_at in deliveries.items()
    ]
    orders.append(order("new", "2024-04-01", "2024-01-15", "2024-02-01"))
    data_dir = marketplace(
        raw_orders=orders, raw_order_items=[item(row["order_id"]) for row in orders] * 2
    )
    assert collect_rows(sellers.seller_trailing_on_time(spark, data_dir)) == [
        ("s1", "new", datetime(2024, 4, 1), 2, 50.0)
    ]


def test_recurring_status_starts_new_history_interval(spark, marketplace):
    statuses = [(4, 1, "shipped"), (1, 2, None), (2, 3, None), (3, 3, "shipped")]
    data_dir = marketplace(
        raw_orders=[order("a", status="shipped")],
        raw_order_updates=[
            update(update_id, day, "a", status=status)
            for update_id, day, status in statuses
        ]
        * 2,
    )
    jan_2 = datetime(2025, 1, 2)
    jan_3 = datetime(2025, 1, 3)
    assert collect_rows(
        order_history.order_status_history(spark, data_dir).orderBy("spell_no")
    ) == [
        ("a", 1, "shipped", None, jan_2, False, 2),
        ("a", 2, None, jan_2, jan_3, False, 2),
        ("a", 3, "shipped", jan_3, None, True, 1),
    ]


def test_revenue_growth_is_null_when_comparison_month_is_missing(spark, marketplace):
    sales = {"2023-02-01": 10.0, "2023-03-01": 15.0, "2024-02-01": 5.0}
    data_dir = marketplace(
        raw_orders=[order(day, bought=day) for day in sales],
        raw_order_items=[item(day, price) for day, price in sales.items()],
    )
    assert_same_rows(
        collect_rows(revenue.revenue_growth(spark, data_dir).drop("order_month")),
        [(10.0, None, None, 10.0), (15.0, 50.0, None, 25.0), (5.0, None, -50.0, 30.0)],
    )


def test_multi_category_order_counts_once_in_cube_total(spark, marketplace):
    data_dir = marketplace(
        raw_orders=[order("a")],
        raw_order_items=[item("a", 1.0), item("a", 2.0, "unknown")],
        raw_products=[make_product("p1", "toys")],
    )
    cube_df = revenue.revenue_cube(spark, data_dir).select(
        "level", "category", "total_orders", "revenue"
    )
    assert set(collect_rows(cube_df.filter("level >= 6"))) == {
        (6, "toys", 1, 1.0),
        (6, None, 1, 2.0),
        (7, None, 1, 3.0),
    }


def test_customers_are_linked_transitively(spark, marketplace):
    ids = "abcd"
    data_dir = marketplace(
        raw_orders=list(map(order, ids)),
        raw_customers=list(map(customer, ids, ids)),
        raw_order_reviews=[
            make_review(order_id, 5, review_id)
            for order_id, review_id in zip("cbbadd", "xxyyzz")
        ],
    )
    groups_df = customers.linked_customer_groups(spark, data_dir)
    assert sorted(collect_rows(groups_df)) == [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "a", 3),
        ("d", "d", 1),
    ]


def test_city_name_is_normalized_to_most_frequent_spelling_per_state(
    spark, marketplace
):
    duplicates = [customer("b", state="qb", customer_city="SAO TOME")] * 3
    data_dir = marketplace(
        raw_customers=[customer("a", customer_city="São Tomé"), *duplicates],
        raw_sellers=[
            make_seller("s1", "QB", seller_city="São Tomé"),
            make_seller("s2", "XD", seller_city="sao tome"),
        ],
    )
    assert set(collect_rows(places.city_name_cleanup(spark, data_dir))) == {
        ("QB", "São Tomé", 2, "QB", "São Tomé"),
        ("qb", "SAO TOME", 1, "QB", "São Tomé"),
        ("XD", "sao tome", 1, "XD", "sao tome"),
    }
