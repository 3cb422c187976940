"""Tests that streaming tables handle late rows, duplicates and crash replays without data loss or double counting."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from ordermill.session import session_settings
from ordermill.streaming import orders, revenue
from ordermill.streaming.arrivals import read_file_stream
from tests.comparing import assert_same_rows, collect_rows
from tests.marketplaces import (
    item,
    order,
    make_payment,
    make_product,
    make_review,
    make_translation,
    update,
    write_table,
)


def delete_last_commit(location: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after the last batch was written."""
    commits_dir = location / "checkpoint" / "commits"
    batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (
        str(batch_id),
        f"{batch_id}.crc",
        f".{batch_id}.crc",
        f".{batch_id}.crc.crc",
    ):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def replay(spark, tmp_path):
    """Return a runner that restarts a job per input batch, simulates a crash after each and collects the final rows."""

    def run_batches(job, *batches: dict[str, list[dict]]) -> list[tuple]:
        for batch_index, batch in enumerate(batches):
            for table, rows in batch.items():
                write_table(tmp_path / table / f"{batch_index}.parquet", table, rows)
            streams = [
                read_file_stream(spark, str(tmp_path / table), table) for table in batch
            ]
            result_df = job(*streams, str(tmp_path / "live")).catch_up()
            delete_last_commit(tmp_path / "live")
        return collect_rows(result_df)

    return run_batches


def test_daily_orders(replay):
    on_time_order = order("a", "2024-03-01 23:59:59", "2024-03-04", "2024-03-04")
    rows = replay(
        orders.daily_orders,
        {
            "raw_orders": [
                on_time_order,
                on_time_order,
                order("b", "2025-01-01", status=None),
                order("c", None),
                order(None),
            ]
        },
        {
            "raw_orders": [
                on_time_order,
                order("d", "2024-03-01", "2024-03-09", "2024-03-04", "canceled"),
            ]
        },
    )
    assert_same_rows(
        rows, [(date(2024, 3, 1), 2, 1, 50.0), (date(2025, 1, 1), 1, 0, None)]
    )


def test_hot_key_is_deduplicated_before_reaching_state_store(spark, tmp_path):
    write_table(tmp_path / "landing" / "0.parquet", "raw_orders", [order("a")] * 50_000)
    live_table = orders.daily_orders(
        read_file_stream(spark, str(tmp_path / "landing"), "raw_orders"),
        str(tmp_path / "live"),
    )
    query = live_table.start(availableNow=True)
    query.awaitTermination()
    [dedupe_operator] = [
        operator
        for operator in query.lastProgress.stateOperators
        if operator.operatorName == "dedupe"
    ]
    assert dedupe_operator.customMetrics["numDroppedDuplicateRows"] < 10
    assert collect_rows(live_table.read()) == [(date(2024, 3, 1), 1, 0, None)]


def test_order_status(replay):
    late_delivery = update(3, 2, "a", delivered="2024-03-20", promised="2024-03-10")
    rows = replay(
        orders.order_status,
        {
            "raw_order_updates": [
                update(2, 5, "a", status=None),
                update(4, 1, "b", status="shipped"),
                late_delivery,
            ]
        },
        {
            "raw_order_updates": [
                update(1, 5, "a", status="canceled"),
                late_delivery,
                update(5, 1, None),
            ]
        },
    )
    assert_same_rows(
        rows,
        [
            ("a", None, "Unknown", datetime(2025, 1, 5), 3, datetime(2025, 1, 2)),
            ("b", "shipped", "In Progress", datetime(2025, 1, 1), 1, None),
        ],
    )


def test_alerts_are_emitted_once_regardless_of_arrival_order(replay):
    def make_answered_review(order_id, score, answered_at, review_id=None):
        return make_review(
            order_id, score, review_id, review_answer_timestamp=answered_at
        )

    due_date = "2024-03-10"
    rows = replay(
        orders.late_order_reviews,
        {
            "raw_orders": [
                order("lost", promised=due_date),
                order("punctual", delivered=due_date, promised=due_date),
            ],
            "raw_order_reviews": [
                make_answered_review("slow", 2, due_date),
                make_answered_review("lost", 1, "2024-03-11", "early"),
            ],
        },
        {
            "raw_orders": [
                order("slow", delivered="2024-03-12", promised=due_date),
                order("lost", promised=due_date),
            ],
            "raw_order_reviews": [
                make_answered_review("lost", 2, "2024-03-12", "early"),
                make_answered_review("lost", 1, "2024-04-09 00:00:00", "just in time"),
                make_answered_review("lost", 1, "2024-04-09 00:00:01", "too late"),
                make_answered_review("lost", 0, "2024-03-11", "no score"),
                make_answered_review("lost", 3, "2024-03-11", "mild"),
                make_answered_review("punctual", 1, "2024-03-11"),
            ],
        },
    )
    alert_keys = [row[:2] for row in rows]
    assert_same_rows(
        alert_keys,
        [("slow", "review of slow"), ("lost", "early"), ("lost", "just in time")],
    )


def test_skewed_review_join_is_split_across_partitions(spark, like_a_cluster):
    ids_df = spark.range(90_000, numPartitions=16)
    timestamp_expr = "timestamp_ntz'2024-03-10'"
    orders_df = ids_df.selectExpr(
        "string(id) order_id",
        f"{timestamp_expr} estimated_delivery_at",
        f"{timestamp_expr} delivered_customer_at",
    )
    reviews_df = ids_df.selectExpr(
        "if(id % 3 = 0, '7', string(id)) order_id",
        "md5(string(id)) review_id",
        f"{timestamp_expr} review_answered_at",
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    by_partition = orders.reviews_of_missed_orders(reviews_df, orders_df, 30).groupBy(
        spark_partition_id()
    )
    with session_settings(spark, skew_join_conf):
        partition_sizes = [
            row[1] for row in by_partition.agg(count("*"), F.max("review_id")).collect()
        ]
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 15_000


def test_category_revenue(replay, marketplace):
    static_dir = marketplace(
        raw_orders=[order("a"), order("a"), order("undated", None)],
        raw_products=[make_product("p1"), make_product("p1")],
        raw_product_category_translation=[make_translation("brinquedos", "toys")] * 2,
    )
    rows = replay(
        lambda items_stream, location: revenue.category_revenue(
            items_stream, static_dir, location
        ),
        {"raw_order_items": [item("a", 0.1), item("undated"), item("unknown")]},
        {"raw_order_items": [item("a", 0.1), item("a", 0.1), item("a", None, None)]},
    )
    assert set(rows) == {
        (datetime(2024, 3, 1), "toys", 3, 0.3, 3.0),
        (datetime(2024, 3, 1), None, 1, 0.0, 1.0),
    }


def test_payment_analysis(replay):
    rows = replay(
        revenue.payment_analysis,
        {
            "raw_order_payments": [
                make_payment("a", 1.0),
                make_payment("a", None, None, None),
                make_payment(None),
            ]
        },
        {
            "raw_order_payments": [
                make_payment("a", 1.01),
                make_payment("b", None, None, None),
            ]
        },
    )
    assert_same_rows(
        rows, [("credit_card", 1, 1, 2.01, 1.01), (None, None, 2, None, None)]
    )
