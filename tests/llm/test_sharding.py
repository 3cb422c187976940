"""Test the slot map for balanced shards, contiguous positions and limited data movement when rebalancing."""

import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, octet_length

from ordermill.llm import queries
from ordermill.llm.frames import add_group_row_number, materialize_in_blocks
from ordermill.llm.sharding import SlotMap, rebalance_slots
from tests.llm import corpora
from tests.llm.corpora import make_documents


def compute_shard_sizes(
    sizes: list[int], owners: list[int], num_shards: int
) -> list[int]:
    return [
        sum(size for size, owner in zip(sizes, owners) if owner == shard)
        for shard in range(num_shards)
    ]


def assert_contiguous_positions(assignments) -> None:
    positions_by_shard = defaultdict(list)
    for shard, position in assignments:
        positions_by_shard[shard].append(position)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


@pytest.mark.parametrize("shards, most_moved", [(10, 0), (11, 0.11), (9, 0.12)])
def test_rebalance_data_movement_is_near_minimal(shards, most_moved):
    sizes = random.Random(1).choices([0, 5, 80, 100, 900], k=2000)
    before = rebalance_slots(sizes, 10, None, 0.002)
    after = rebalance_slots(sizes, shards, before, 0.002)
    assert set(after) == set(range(shards))
    assert max(compute_shard_sizes(sizes, after, shards)) <= 1.003 * min(
        compute_shard_sizes(sizes, after, shards)
    )
    assert sum(
        size for size, old, new in zip(sizes, before, after) if old != new
    ) <= most_moved * sum(sizes)


def test_oversized_slot_gets_dedicated_shard():
    sizes = [1000] + [1] * 300
    assert sorted(
        compute_shard_sizes(sizes, rebalance_slots(sizes, 4, [0] * 301, 0.002), 4)
    ) == [100, 100, 100, 1000]


def test_slot_map_persists_versions_and_reports_moved_records(spark, tmp_path):
    records = spark.range(3000).withColumn("size", col("id") % 7)
    slot_map = SlotMap(spark, str(tmp_path / "map"), ["id"], slots=512)
    assert [
        slot_map.rebalance(records, "size", num_shards) for num_shards in (4, 5)
    ] == [0, 1]

    reopened = SlotMap(spark, str(tmp_path / "map"), ["id"], slots=512)
    old, new = (
        dict(reopened.route(records, version).select("id", "shard").collect())
        for version in (0, None)
    )
    moved = dict(reopened.moved(records, since=0).select("id", "shard").collect())
    assert moved == {key: shard for key, shard in new.items() if shard != old[key]}
    assert set(old.values()) == {0, 1, 2, 3} and 450 < len(moved) < 750

    reopened.write(records, str(tmp_path / "shards"))
    assert (
        dict(
            spark.read.parquet(str(tmp_path / "shards")).select("id", "shard").collect()
        )
        == new
    )
    with pytest.raises(ValueError, match="512 slots"):
        SlotMap(spark, str(tmp_path / "map"), ["id"]).entries()
    with pytest.raises(LookupError):
        reopened.entries(7)


def test_only_oversized_keys_are_split_across_shards(spark, tmp_path):
    records = spark.range(6000).selectExpr(
        "id", "if(id < 2000, -1, id div 8) AS group", "1 AS size"
    )
    slot_map = SlotMap(spark, str(tmp_path), ["group"], scatter_by=["id"])
    slot_map.rebalance(records, "size", 10)
    rows = slot_map.route(records).collect()
    assert all(
        abs(count - 600) <= 2 for count in Counter(row.shard for row in rows).values()
    )
    shards_per_group = Counter(
        group for group, _ in {(row.group, row.shard) for row in rows}
    )
    assert shards_per_group.pop(-1) == 10 and set(shards_per_group.values()) == {1}


@pytest.mark.parametrize(
    "texts, ids",
    [([], []), ([None, "", "x" * 10**6, *["copy"] * 20], [1, None, None, *[5] * 20])],
)
def test_assigns_positions_to_all_edge_case_rows(spark, tmp_path, texts, ids):
    records = corpora.with_conflicting_columns(
        make_documents(spark, texts, ids)
    ).withColumn("position", lit("replaced"))
    slot_map = SlotMap(spark, str(tmp_path), ["doc_id"])
    slot_map.rebalance(records, octet_length("text"), 3)
    rows = slot_map.place(records).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(zip(ids, texts))
    assert_contiguous_positions((row.shard, row.position) for row in rows)
    assert all(
        row[name] == name for row in rows for name in corpora.CONFLICTING_COLUMNS
    )


def test_tied_row_positions_are_independent_of_fetch_order(spark):
    blocks = materialize_in_blocks(
        spark.range(200, numPartitions=2).selectExpr(
            "id", "id % 3 AS shard", "0 AS slot"
        )
    )
    forward_positions, reverse_positions = (
        dict(
            add_group_row_number(df, "shard", ["slot"], "position")
            .select("id", "position")
            .collect()
        )
        for df in (blocks, spark.createDataFrame(blocks.collect()[::-1], blocks.schema))
    )
    assert forward_positions == reverse_positions


def test_query_balances_shards_on_sample_corpus(spark, medium, like_a_cluster):
    rows = queries.virtual_slot_sharding(spark, medium).collect()
    encoded = {
        doc_id: text.encode()
        for doc_id, text in corpora.load_sample_texts(medium).items()
    }
    expected = [
        (doc_id, len(data) + 16, zlib.crc32(data)) for doc_id, data in encoded.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert len({(encoded[row.doc_id], row.shard) for row in rows}) == len(
        set(encoded.values())
    )
    assert_contiguous_positions((row.shard, row.slot) for row in rows)
    shard_sizes = compute_shard_sizes(
        [row.size for row in rows], [row.shard for row in rows], 40
    )
    assert max(shard_sizes) < 1.01 * min(shard_sizes)
