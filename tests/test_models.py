"""Tests for business rules in the staging, intermediate and mart layers against hand-calculated results."""

from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from ordermill.models import intermediate, marts, staging
from ordermill.session import session_settings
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


def test_staging_drops_only_rows_with_null_ids(spark, marketplace):
    data_dir = marketplace(
        raw_orders=[
            order("a", None, status=None),
            order("a", None, status=None),
            order(None),
        ],
        raw_order_reviews=[
            make_review("a", None),
            make_review(None, 5),
            {"order_id": "a", "review_score": 5},
        ],
        raw_product_category_translation=[
            make_translation("a", "toys"),
            make_translation("b", None),
            make_translation(None, "x"),
        ],
    )
    assert collect_rows(staging.stg_orders(spark, data_dir).select("order_id")) == [
        ("a",),
        ("a",),
    ]
    assert collect_rows(
        staging.stg_order_reviews(spark, data_dir).select("order_id", "review_score")
    ) == [("a", None)]
    assert collect_rows(staging.stg_product_categories(spark, data_dir)) == [
        ("a", "toys")
    ]


def test_date_without_time_parses_as_midnight(spark, marketplace):
    data_dir = marketplace(raw_orders=[order("a", "2024-03-01")])
    assert staging.stg_orders(spark, data_dir).first().order_purchase_at == MARCH


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "text",
    [
        *("soon", "", "2024", "2024-02-30", "2024-03-01 25:00:00"),
        *(
            "2024-03-01 1",
            "2024-03-01 10:3",
            "2024-03-01 10:30:00+05:00",
            "2024-03-01\n",
        ),
    ],
)
def test_invalid_timestamp_raises_with_column_name(spark, marketplace, text, ansi):
    data_dir = marketplace(raw_orders=[order("a", text)])
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(
            PySparkException,
            match="order_purchase_timestamp holds text that is no time",
        ):
            staging.stg_orders(spark, data_dir).collect()


def test_day_counts_use_dates_and_on_time_flag_uses_timestamps(spark, marketplace):
    data_dir = marketplace(
        raw_orders=[
            order(
                "overnight", "2024-03-01 23:00:00", "2024-03-02 01:00:00", "2024-03-10"
            ),
            order("hours late", "2024-03-01", "2024-03-10 10:00:00", "2024-03-10"),
            order("on the dot", "2024-03-01", "2024-03-10 00:00:00", "2024-03-10"),
            order("under way", "2024-03-01", None, "2024-03-10"),
        ]
    )
    enriched_df = intermediate.int_orders_enriched(spark, data_dir)
    metric_columns = (
        "actual_delivery_days",
        "estimated_delivery_days",
        "is_on_time",
        "days_late",
    )
    assert_same_rows(
        collect_rows(enriched_df.select("order_id", *metric_columns)),
        [
            ("overnight", 1, 9, True, -8),
            ("hours late", 9, 9, False, 0),
            ("on the dot", 9, 9, True, 0),
            ("under way", None, 9, None, None),
        ],
    )


def test_delivery_labels(spark, marketplace):
    cases = [
        ("delivered", "2024-03-05", "On Time"),
        ("delivered", "2024-03-11", "Late"),
        ("delivered", None, "Unknown"),
        ("Delivered", "2024-03-05", "Unknown"),
        (None, "2024-03-05", "Unknown"),
        ("canceled", "2024-03-05", "Cancelled"),
        ("unavailable", None, "Cancelled"),
        *(
            (status, None, "In Progress")
            for status in ("created", "approved", "invoiced", "processing", "shipped")
        ),
    ]
    orders = [
        order(str(n), "2024-03-01", delivered_at, "2024-03-10", status)
        for n, (status, delivered_at, _) in enumerate(cases)
    ]
    mart_df = marts.mart_order_performance(spark, marketplace(raw_orders=orders))
    labels = dict(collect_rows(mart_df.select("order_id", "delivery_status")))
    assert labels == {str(n): label for n, (*_, label) in enumerate(cases)}


def test_items_keep_untranslated_categories_and_repeat_payment_totals(
    spark, marketplace
):
    data_dir = marketplace(
        raw_order_items=[
            item("a", product=product_id)
            for product_id in ("toy", "book", "unfiled", "unknown")
        ],
        raw_products=[
            make_product("toy"),
            make_product("book", "livros"),
            make_product("unfiled", None),
        ],
        raw_product_category_translation=[
            make_translation("brinquedos", "toys"),
            make_translation("livros", None),
        ],
        raw_order_payments=[
            make_payment("a", 0.1),
            make_payment("a", 0.2, installments=6),
            make_payment("a", None, "voucher"),
        ],
    )
    financials_df = intermediate.int_order_financials(spark, data_dir)
    payment_columns = ("total_payment_value", "max_installments", "payment_types_count")
    assert set(
        collect_rows(
            financials_df.select(
                "product_id", "product_category_english", *payment_columns
            )
        )
    ) == {
        ("toy", "toys", 0.3, 6, 2),
        ("book", "livros", 0.3, 6, 2),
        ("unfiled", None, 0.3, 6, 2),
        ("unknown", None, 0.3, 6, 2),
    }


def test_monthly_mart(spark, marketplace):
    data_dir = marketplace(
        raw_orders=[
            order("punctual", "2024-03-01", "2024-03-04", "2024-03-10", "canceled"),
            order("late", "2024-03-31 23:59:59", "2024-04-08", "2024-04-05"),
            order("no items", "2024-03-15"),
            order("month without revenue", "2024-05-01"),
            order("no purchase time", None),
        ],
        raw_customers=[
            customer("punctual", "one person"),
            customer("late", "one person"),
        ],
        raw_order_items=[
            item("punctual", 1.0),
            item("late", 1.01),
            item("no purchase time"),
            item("unknown order"),
        ],
        raw_order_reviews=[
            make_review("punctual", 5),
            make_review("punctual", 4),
            make_review("punctual", 4),
            make_review("late", 1),
        ],
    )
    assert collect_rows(marts.mart_monthly_revenue(spark, data_dir)) == [
        (MARCH, 3, 1, 2.01, 1.01, 5.5, 2.67, 50.0)
    ]


def test_order_counts_once_per_seller(spark, marketplace):
    data_dir = marketplace(
        raw_orders=[
            order("big", delivered="2024-03-20", promised="2024-03-10"),
            order("small"),
        ],
        raw_order_items=[
            *[item("big")] * 5,
            item("small"),
            item("small", 7.0, seller="unlisted"),
        ],
        raw_order_reviews=[make_review("big", 1), make_review("small", 5)],
        raw_sellers=[make_seller("s1")],
    )
    assert set(collect_rows(marts.mart_seller_performance(spark, data_dir))) == {
        ("s1", "QD", None, 2, 6, 60.0, 30.0, 6.0, 3.0, 0.0),
        ("unlisted", None, None, 1, 1, 7.0, 7.0, 1.0, 5.0, None),
    }


def test_freight_share_is_null_for_zero_revenue_category(spark, marketplace):
    data_dir = marketplace(
        raw_order_items=[item("a", 0.0), item("a", 0.0), item("a", product="unfiled")],
        raw_products=[make_product("p1", "samples"), make_product("unfiled", None)],
    )
    assert collect_rows(marts.mart_product_performance(spark, data_dir)) == [
        ("samples", 1, 1, 2, 0.0, 0.0, 2.0, 1.0, None)
    ]


def test_order_counts_once_per_payment_plan(spark, marketplace):
    data_dir = marketplace(
        raw_order_payments=[
            make_payment("a", 1.0),
            make_payment("a", 1.01),
            make_payment("a", None, None, None),
        ]
    )
    assert set(collect_rows(marts.mart_payment_analysis(spark, data_dir))) == {
        ("credit_card", 1, 1, 2.01, 1.01),
        (None, None, 1, None, None),
    }


def test_duplicates_multiply_revenue_without_row_explosion(spark, marketplace):
    num_copies = 300
    data_dir = marketplace(
        raw_orders=[order("a")] * num_copies,
        raw_customers=[customer("a")] * num_copies,
        raw_order_items=[item("a", 0.01)],
        raw_sellers=[make_seller("s1")] * num_copies,
        raw_products=[make_product("p1")] * num_copies,
        raw_product_category_translation=[make_translation("brinquedos", "toys")]
        * num_copies,
    )
    assert (
        marts.mart_monthly_revenue(spark, data_dir).first().total_revenue
        == num_copies**5 / 100
    )
    assert (
        marts.mart_seller_performance(spark, data_dir).first().total_items_sold
        == num_copies**5
    )
    assert (
        marts.mart_product_performance(spark, data_dir).first().total_items_sold
        == num_copies**3
    )
