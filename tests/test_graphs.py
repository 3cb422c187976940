"""Tests for connected components and market basket metrics against brute-force results."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from ordermill.operators import baskets as basket_operators
from ordermill.operators.baskets import BasketNetwork, Baskets, frequent_pairs
from ordermill.operators.components import connected_components
from ordermill.operators.convergence import ConvergenceMonitor
from ordermill.operators.tiles import join_in_tiles
from ordermill.reports.baskets import product_basket_rank, products_bought_together
from tests.comparing import query_duckdb, collect_rows
from tests.marketplaces import item


def count_cooccurrences(basket_items) -> Counter:
    baskets = {}
    for basket_id, item_id in basket_items:
        baskets.setdefault(basket_id, set()).add(item_id)
    return Counter(
        pair
        for item_ids in baskets.values()
        for pair in combinations(sorted(item_ids), 2)
    )


@pytest.fixture(scope="module")
def contents() -> list[tuple[int, int]]:
    rng = random.Random(5)
    sizes = [150, 120, 120, 40, *(rng.randint(1, 6) for _ in range(300))]
    return [
        (basket_id, int(200 * rng.random() ** 2))
        for basket_id, size in enumerate(sizes)
        for _ in range(size)
    ]


def test_finds_connected_components_in_long_chains_and_stars(spark, like_a_cluster):
    chain = random.Random(3).sample(range(100), 100)
    star = [(1500, leaf) for leaf in range(1000, 1200)]
    edges = [
        *zip(chain, chain[1:]),
        *star,
        *star,
        (2001, 2000),
        (3000, 3000),
        (4000, None),
    ]
    roots = dict(
        collect_rows(
            connected_components(spark.createDataFrame(edges, "a int, b int"), "a", "b")
        )
    )
    assert roots == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(1001, 1200), 1500], 1000
    ) | {2001: 2000}


@pytest.mark.parametrize("least", [1, 2, 3])
def test_frequent_pairs_match_brute_force(spark, contents, least):
    baskets = Baskets.of(spark.createDataFrame(contents, "b int, i int"), "b", "i")
    actual = [
        (*sorted(pair), count)
        for *pair, count in collect_rows(frequent_pairs(baskets, least, tile_rows=16))
    ]
    assert sorted(actual) == sorted(
        (*pair, n) for pair, n in count_cooccurrences(contents).items() if n >= least
    )


@pytest.mark.parametrize("large_size", [4, 1024])
def test_neighbour_counts_match_brute_force(
    spark, like_a_cluster, contents, large_size
):
    network = BasketNetwork.of(
        Baskets.of(spark.createDataFrame(contents, "b int, i int"), "b", "i")
    )
    actual = collect_rows(
        network.neighbour_counts(16, large_size).select("item", "neighbour_count")
    )
    assert sorted(actual) == sorted(
        Counter(
            item_id for pair in count_cooccurrences(contents) for item_id in pair
        ).items()
    )


def assert_solves_rank_equations(spark, data_dir):
    weights = count_cooccurrences(
        query_duckdb(
            data_dir,
            "SELECT order_id, product_id FROM stg_order_items WHERE product_id NOTNULL",
        )
    )
    node_index = {
        node: i
        for i, node in enumerate(sorted({node for pair in weights for node in pair}))
    }
    adjacency = np.zeros((len(node_index), len(node_index)))
    for (a, b), weight in weights.items():
        adjacency[node_index[a], node_index[b]] = adjacency[
            node_index[b], node_index[a]
        ] = weight
    exact_ranks = np.linalg.solve(
        np.eye(len(node_index)) - 0.85 * adjacency / adjacency.sum(0),
        np.full(len(node_index), 0.15),
    )

    rows = sorted(collect_rows(product_basket_rank(spark, data_dir)))
    assert [row[:3] for row in rows] == list(
        zip(node_index, (adjacency > 0).sum(0), adjacency.sum(0))
    )
    assert [row[3] for row in rows] == pytest.approx(exact_ranks, rel=0.01)


@pytest.mark.parametrize("tables", ["medium", "unruly", "empty"])
def test_basket_rank_is_within_one_percent_of_exact_solution(spark, request, tables):
    assert_solves_rank_equations(spark, request.getfixturevalue(tables))


def test_basket_rank_converges_on_stars_and_chains(spark, marketplace):
    star = [
        (f"s{n}", product_id) for n in range(300) for product_id in ("hub", f"leaf{n}")
    ]
    chain = [(f"c{n}", f"link{n + offset}") for n in range(60) for offset in (0, 1)]
    bridge = [("bridge", "hub"), ("bridge", "link0")]
    data_dir = marketplace(
        raw_order_items=[
            item(order_id, product=product_id)
            for order_id, product_id in star + chain + bridge
        ]
    )
    assert_solves_rank_equations(spark, data_dir)


def test_order_with_every_product_is_not_expanded_into_pairs(spark):
    large_order_df = spark.range(200_000).selectExpr(
        "'giant' AS order_id", "string(id) AS product_id"
    )
    source = {
        "stg_order_items": large_order_df.union(
            spark.createDataFrame([("pair", "7"), ("pair", "8")])
        )
    }
    assert collect_rows(products_bought_together(spark, source)) == [
        ("7", "8", 2, 2, 2, 1.0)
    ]
    ranked_df = product_basket_rank(spark, source)
    assert collect_rows(ranked_df.groupBy("neighbour_count").count()) == [
        (199_999, 200_000)
    ]


def test_neighbour_counts_scale_linearly_for_two_large_overlapping_orders(
    spark, monkeypatch
):
    join_results = []

    def join_spy(*args):
        join_results.append(join_in_tiles(*args))
        return join_results[-1]

    monkeypatch.setattr(basket_operators, "join_in_tiles", join_spy)
    items_df = (
        spark.range(100_000)
        .selectExpr("1", "id")
        .union(spark.range(10_000, 120_000).selectExpr("2", "id"))
    )
    degrees_df = BasketNetwork.of(
        Baskets.of(items_df.toDF("b", "i"), "b", "i")
    ).neighbour_counts()
    degree_histogram = dict(collect_rows(degrees_df.groupBy("neighbour_count").count()))
    assert degree_histogram == {99_999: 10_000, 119_999: 90_000, 109_999: 20_000}
    assert sum(df.count() for df in join_results) < 10_000


def test_convergence_monitor_raises_when_error_stops_decreasing():
    monitor = ConvergenceMonitor("The trial", patience=3)
    for error in (5, 6, 7, 4, 4, 4):
        monitor.note(error)
    with pytest.raises(
        ArithmeticError, match="The trial stopped converging at an error of 4"
    ):
        monitor.note(4)
