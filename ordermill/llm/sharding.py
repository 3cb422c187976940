"""Hash sharding over a fixed set of virtual slots. Rows are processed with built-in DataFrame functions only.

Each record hashes to one of several thousand slots, and a small map assigns each slot to a shard. The hash function
never changes. Rebalancing or changing the shard count writes a new version of the map, so only the records in
reassigned slots have to move.
"""

from bisect import bisect_left, insort
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, split, struct, when, xxhash64

from ordermill.llm.frames import add_group_row_number, materialize_in_blocks
from ordermill.sources.stored_table import StoredTable

MAP_SCHEMA = "virtual_slot int, shard int, bytes long, scattered boolean"


class SlotMap:
    """A versioned slot-to-shard map stored at ``path``. Supports one writer at a time and retains all versions.

    A record's slot is a null-safe hash of its ``key`` columns, so records with equal keys are co-located. The
    exception is a skewed slot larger than the mean shard size, which is permanently flagged as ``scattered``. Its
    records are rehashed with the ``scatter_by`` columns as a salt. Duplicate rows always share a shard.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        scatter_by: Sequence[str] = (),
        slots: int = 8192,
    ):
        self.spark = spark
        self.table = StoredTable(spark, path, MAP_SCHEMA)
        self.key = list(key)
        self.scatter_by = list(scatter_by)
        self.slots = slots

    def rebalance(
        self,
        df: DataFrame,
        size_col: Column | str,
        num_shards: int,
        tolerance: float = 0.002,
    ) -> int:
        """Rebalance the latest map across ``num_shards`` shards by slot size and return the new version number.

        Null sizes count as 0. Shard sizes differ by at most ``tolerance`` times the mean shard size, or by the size
        of one slot if that is larger. Empty slots are also assigned, so any future record can be routed.
        """

        def compute_slot_sizes(salt_flags: Sequence[bool]) -> list[int]:
            size_by_slot = dict(
                df.groupBy(self._slot(salt_flags).alias("slot"))
                .agg(F.sum(size_col))
                .collect()
            )
            return [size_by_slot.get(slot) or 0 for slot in range(self.slots)]

        assignments, salt_flags = (
            self.entries() if self.table.latest() else (None, [False] * self.slots)
        )
        sizes = compute_slot_sizes(salt_flags)
        total_size = sum(sizes)
        if self.scatter_by and max(sizes) * num_shards > total_size:
            salt_flags = [
                is_salted or slot_size * num_shards > total_size
                for is_salted, slot_size in zip(salt_flags, sizes)
            ]
            sizes = compute_slot_sizes(salt_flags)

        slot = col("id").cast("int")
        slot_map_df = self.spark.range(self.slots, numPartitions=1).select(
            slot.alias("virtual_slot"),
            _array_literal(
                rebalance_slots(sizes, num_shards, assignments, tolerance), "int"
            )[slot].alias("shard"),
            _array_literal(sizes, "long")[slot].alias("bytes"),
            _array_literal(salt_flags, "boolean")[slot].alias("scattered"),
        )
        return self.table.replace(slot_map_df).number

    def entries(self, version: int | None = None) -> tuple[list[int], list[bool]]:
        """Return each slot's shard and ``scattered`` flag at ``version``, which defaults to the latest."""
        matching_versions = [
            v for v in self.table.versions() if version in (None, v.number)
        ]
        if not matching_versions:
            raise LookupError(f"{self.table.path} holds no such version of a slot map.")
        rows = sorted(self.table.read_versions(matching_versions[-1]).collect())
        if len(rows) != self.slots:
            raise ValueError(
                f"{self.table.path} maps {len(rows)} slots, not {self.slots}."
            )
        return [row.shard for row in rows], [row.scattered for row in rows]

    def route(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Add the ``virtual_slot`` and ``shard`` columns without a shuffle or a join."""
        return df.withColumns(self._routing(version))

    def place(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Apply ``route`` and add ``position``, a zero-based row number within each shard with no gaps or ties."""
        routed_df = self.route(df, version).drop("position")
        blocks_df = materialize_in_blocks(
            routed_df.select("shard", struct("*").alias("row"))
        )
        return add_group_row_number(
            blocks_df, "shard", ["row.virtual_slot"], "position"
        ).select("row.*", "position")

    def moved(self, df: DataFrame, since: int, version: int | None = None) -> DataFrame:
        """Return the output of ``route`` for only the records whose shard differs from that in version ``since``."""
        routing = self._routing(version)
        return df.filter(routing["shard"] != self._routing(since)["shard"]).withColumns(
            routing
        )

    def write(self, df: DataFrame, path: str, version: int | None = None) -> None:
        """Write the records to a new directory as Parquet partitioned by shard. Large shards are split across tasks."""
        self.route(df, version).hint("rebalance", "shard").write.partitionBy(
            "shard"
        ).parquet(path)

    def _routing(self, version: int | None) -> dict[str, Column]:
        assignments, salt_flags = self.entries(version)
        return {
            "virtual_slot": self._slot(salt_flags),
            "shard": _array_literal(assignments, "int")[self._slot(salt_flags)],
        }

    def _slot(self, salt_flags: Sequence[bool]) -> Column:
        def hash_to_slot(*columns: str) -> Column:
            return pmod(xxhash64(*columns), lit(self.slots)).cast("int")

        is_salted = _array_literal(salt_flags, "boolean")[hash_to_slot(*self.key)]
        return when(is_salted, hash_to_slot(*self.key, *self.scatter_by)).otherwise(
            hash_to_slot(*self.key)
        )


def rebalance_slots(
    sizes: Sequence[int],
    num_shards: int,
    assignments: Sequence[int] | None,
    tolerance: float,
) -> list[int]:
    """Assign each slot to a shard, making few changes to the existing ``assignments``.

    Unassigned slots go to the least-loaded shard, largest slot first. Then, while two shards differ by more than the
    tolerance, the slot that comes closest to halving their difference moves from the larger shard to the smaller.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    previous = assignments or [num_shards] * len(sizes)
    new_assignments = [
        shard if shard < num_shards else slot % num_shards
        for slot, shard in enumerate(previous)
    ]
    loads = [0] * num_shards
    slots_by_shard: list[list[tuple[int, int]]] = [[] for _ in range(num_shards)]

    def assign_slot(slot: int, shard: int) -> None:
        new_assignments[slot] = shard
        loads[shard] += sizes[slot]
        insort(slots_by_shard[shard], (sizes[slot], slot))

    def try_move_slot() -> bool:
        target, *sources = sorted(range(num_shards), key=loads.__getitem__)
        for source in reversed(sources):
            gap = loads[source] - loads[target]
            if gap <= tolerance * sum(loads) / num_shards:
                break
            idx = bisect_left(slots_by_shard[source], (gap / 2,))
            if candidates := [
                entry
                for entry in slots_by_shard[source][max(0, idx - 1) : idx + 1]
                if entry[0] < gap
            ]:
                size, slot = min(candidates, key=lambda entry: abs(gap - 2 * entry[0]))
                slots_by_shard[source].remove((size, slot))
                loads[source] -= size
                assign_slot(slot, target)
                return True
        return False

    non_empty_slots = [slot for slot, size in enumerate(sizes) if size]
    for slot in sorted(
        non_empty_slots, key=lambda slot: (previous[slot] >= num_shards, -sizes[slot])
    ):
        assign_slot(
            slot,
            previous[slot] if previous[slot] < num_shards else loads.index(min(loads)),
        )
    while try_move_slot():
        pass
    return new_assignments


def _array_literal(values: Sequence[int], element_type: str) -> Column:
    """Build an array literal from a single string, because ``lit`` makes one JVM call per element."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")
