"""Tests that skew-aware operators match their built-in equivalents and distribute hot keys across tasks."""

import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    lag,
    lead,
    lit,
    nullif,
    row_number,
    spark_partition_id,
)

from ordermill.operators.keys import (
    null_safe_join,
    latest_per_key,
    lookup,
    deduplicate_by_key,
)
from ordermill.operators.percentiles import exact_distribution
from ordermill.operators.tiles import join_in_tiles
from ordermill.operators.windows import (
    BLOCK_COLUMN,
    SplitWindow,
    number_rows_in_partition,
    top_per_group,
)
from ordermill.session import session_settings
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def readings(spark):
    rng = random.Random(4)
    keys = ["hot"] * 6 + [None, None, "a", "b"]
    rows = [
        (rng.choice([*keys, f"rare{n}"]), n, rng.randint(-5, 5), rng.choice("xy" * 2))
        for n in range(600)
    ]
    df = spark.createDataFrame(
        rows, "key string, position int, amount int, label string"
    )
    return df.withColumn("label", nullif("label", lit("y")))


@pytest.mark.parametrize("keys", [["key"], []])
def test_split_window_matches_builtin_window(spark, like_a_cluster, readings, keys):
    amount, label = col("amount"), col("label")
    split_window = SplitWindow(keys, ["position"])
    builtin_window = Window.partitionBy(*keys).orderBy("position")
    blocks_df = split_window.split(readings)
    actual_df = split_window.scan(
        blocks_df,
        {"so_far": amount},
        {"in_all": amount},
        {"before": label},
        {"after": label},
    )
    expected_df = readings.select(
        "*",
        F.sum(amount).over(builtin_window),
        F.sum(amount).over(Window.partitionBy(*keys)),
        lag(label).over(builtin_window),
        lead(label).over(builtin_window),
    )
    assert_same_rows(
        collect_rows(actual_df.drop(BLOCK_COLUMN)), collect_rows(expected_df)
    )
    assert (
        max(size for _, size in collect_rows(blocks_df.groupBy(BLOCK_COLUMN).count()))
        < 150
    )


@pytest.mark.parametrize("whole_stage", ["true", "false"])
def test_running_count_resets_per_partition(spark, whole_stage):
    with session_settings(spark, {"spark.sql.codegen.wholeStage": whole_stage}):
        numbered_df = number_rows_in_partition(
            spark.range(8, numPartitions=2),
            "position",
            col("id").isin(0, 2, 3, 6),
            "count",
        )
        ids, positions, counts = zip(*collect_rows(numbered_df))
    assert ids == tuple(range(8)) and list(positions) == sorted(set(positions))
    assert counts == (1, 1, 2, 3, 0, 0, 1, 1)


@pytest.mark.parametrize("bucket_width", [1, 64, 100_000])
def test_bucketed_percentiles_match_percentile_disc(
    spark, like_a_cluster, readings, bucket_width
):
    percentiles = (1, 50, 90, 100)
    values_df = readings.select("key", expr("nullif(amount, 5) * position AS value"))
    percentile_exprs = (
        expr(f"percentile_disc({p / 100}) WITHIN GROUP (ORDER BY value)").cast("int")
        for p in percentiles
    )
    expected_df = (
        values_df.dropna(subset="value")
        .groupBy("key")
        .agg(count("*"), avg("value"), *percentile_exprs)
    )
    assert_same_rows(
        collect_rows(
            exact_distribution(values_df, ["key"], "value", percentiles, bucket_width)
        ),
        collect_rows(expected_df),
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_matches_builtin_join(spark, like_a_cluster, readings, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("a", 2), ("a", 3), (None, 4)], "key string, found int"
    )
    assert_same_rows(
        collect_rows(lookup(readings, lookup_df, "key", how)),
        collect_rows(readings.join(lookup_df, "key", how)),
    )


def max_rows_per_task(spark, join_fn, hot_key: str, partitions: int) -> int:
    """Return the largest per-task row count after a join where about half of 90,000 rows have ``hot_key``."""
    ids_df = spark.range(90_000, numPartitions=16)
    facts_df = ids_df.selectExpr(
        f"if(rand(1) < 0.5, {hot_key}, string(id)) AS key", "md5(string(id)) AS payload"
    )
    lookup_df = deduplicate_by_key(
        ids_df.selectExpr("string(id) AS key", "id AS found"), "key"
    )
    by_partition = join_fn(facts_df, lookup_df, "key", "left").groupBy(
        spark_partition_id()
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with session_settings(spark, skew_join_conf):
        return max(
            row[1]
            for row in by_partition.agg(
                count("*"), F.max("payload"), F.max("found")
            ).collect()
        )


@pytest.mark.parametrize("hot_key", ["'7'", "NULL"])
def test_lookup_splits_hot_key_unlike_builtin_join(spark, like_a_cluster, hot_key):
    assert (
        max_rows_per_task(
            spark, lambda df, *args: df.join(*args), hot_key, partitions=8
        )
        > 45_000
    )
    assert max_rows_per_task(spark, lookup, hot_key, partitions=8) < 15_000


def test_skew_is_detected_with_thousands_of_partitions(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert max_rows_per_task(spark, lookup, "'7'", partitions=2500) < 15_000


def test_tiled_join_matches_builtin_join_and_distributes_hot_key(
    spark, like_a_cluster, readings
):
    left_df = readings.select("key", "position")
    right_df = readings.filter("amount > 2 AND key <> 'a'").select(
        "key", col("position").alias("other")
    )
    joined_df = join_in_tiles(left_df, right_df, "key", tile_rows=16)
    assert_same_rows(
        collect_rows(joined_df), collect_rows(left_df.join(right_df, "key"))
    )
    partition_sizes = [
        size
        for _, size in collect_rows(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


@pytest.mark.parametrize("k", [1000, 1001])
def test_top_per_group_limits_skewed_group_before_shuffle_by_key(
    spark, like_a_cluster, capsys, k
):
    df = spark.range(30_000, numPartitions=4).selectExpr(
        "if(id % 100 = 0, NULL, 'hot') AS key", "id"
    )
    top_df = top_per_group(df, ["key"], [desc("id")], k, "place")
    ranked_df = df.withColumn(
        "place", row_number().over(Window.partitionBy("key").orderBy(desc("id")))
    )
    assert_same_rows(
        collect_rows(top_df), [row for row in collect_rows(ranked_df) if row[2] <= k]
    )

    top_df.select("*").explain()
    pre_shuffle_plan = re.split(
        r"hashpartitioning\(key#\d+, \d+\)", capsys.readouterr().out
    )[-1]
    assert "Window" in pre_shuffle_plan


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    rows = [("a", 1, 9, "old"), ("a", 2, 1, "tied"), ("a", 2, 2, None)]
    versions_df = spark.createDataFrame(
        rows, "key string, day int, id int, note string"
    )
    assert collect_rows(latest_per_key(versions_df, "key", ["day", "id"])) == [
        ("a", 2, 2, None)
    ]


def test_null_safe_join_matches_null_keys(spark):
    left_df = spark.createDataFrame([(None, 1), ("a", 2)], "key string, one int")
    right_df = spark.createDataFrame([(None, 3)], "key string, other int")
    assert set(collect_rows(null_safe_join(left_df, right_df, ["key"], "left"))) == {
        (None, 1, 3),
        ("a", 2, None),
    }
