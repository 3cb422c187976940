"""Best-fit bin packing of token pieces into training sequences, using the minimum bin slack heuristic.

See Gupta and Ho (1999) and Fleszar and Hindi, "New heuristics for one-dimensional bin-packing" (2002). Each
sequence starts with the longest remaining piece. A subset-sum search over the available lengths finds the
combination that leaves the least unused capacity, and those pieces are removed from the pool.

Pieces of equal length are interchangeable, so the search only needs a histogram of lengths, and each combination is
reused while enough pieces remain. The plan's size therefore depends on the capacity rather than the corpus size,
and any two pieces can still share a sequence. Spark ranks the pieces within each length and joins them to the plan
to assign their positions.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    sort_array,
    struct,
)

from ordermill.llm.frames import add_group_row_number, materialize_in_blocks

PLAN_SCHEMA = pa.schema(
    dict.fromkeys(
        (
            "size",
            "first_rank",
            "end_rank",
            "per_sequence",
            "first_sequence",
            "first_offset",
        ),
        pa.int64(),
    )
)


class PackingPattern(NamedTuple):
    """Piece counts by length for one sequence, and the number of sequences that use this pattern."""

    pieces: dict[int, int]
    sequences: int


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset`` for its ``length`` tokens.

    Sequences are numbered from 0 and filled contiguously from offset 0, up to ``capacity``. Rows of equal length,
    including duplicates, get distinct positions in read order. Rows with a null or non-positive length get nulls in
    both columns. Raises ``ValueError`` if any length exceeds ``capacity``.
    """
    length = greatest(col("length").cast("long"), lit(0)).alias("length")
    rows = pieces.drop("sequence_id", "offset").select(length, struct("*").alias("row"))
    blocks = materialize_in_blocks(rows)
    histogram = (
        blocks.filter(col("length") > 0)
        .groupBy(least("length", lit(capacity + 1)))
        .count()
    )
    length_counts = dict(histogram.collect())
    if capacity + 1 in length_counts:
        raise ValueError(
            f"{length_counts[capacity + 1]} pieces are longer than the capacity of {capacity}."
        )

    plan_rows = [
        dict(zip(PLAN_SCHEMA.names, row))
        for row in _iter_placements(minimum_slack_patterns(length_counts, capacity))
    ]
    plan = pieces.sparkSession.createDataFrame(
        pa.Table.from_pylist(plan_rows, PLAN_SCHEMA)
    )
    # The plan has one row per (pattern, length) pair, so the broadcast size is bounded by the capacity alone.
    ranked = add_group_row_number(blocks, "length", [], "rank")
    join_cond = (ranked["length"] == plan["size"]) & col("rank").between(
        plan["first_rank"], plan["end_rank"] - 1
    )
    return ranked.join(broadcast(plan), join_cond, "left").select(
        "row.*",
        expr("first_sequence + (rank - first_rank) div per_sequence").alias(
            "sequence_id"
        ),
        expr("first_offset + (rank - first_rank) % per_sequence * size").alias(
            "offset"
        ),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated binary ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    grouped = (
        packed.filter(isnotnull("sequence_id"))
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
    )
    return grouped.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def minimum_slack_patterns(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[PackingPattern]:
    """Yield packing patterns that together cover all pieces in ``length_counts``.

    A pattern is repeated until too few pieces of one of its lengths remain, which at least halves that length's count
    and brings it below ``capacity``. There are therefore at most ``capacity * (1 + log2(capacity))`` patterns.
    """
    remaining = dict(sorted(length_counts.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        piece_counts = solve_subset_sum(
            {**remaining, longest: remaining[longest] - 1}, capacity - longest
        )
        piece_counts[longest] += 1
        num_sequences = min(
            remaining[length] // count for length, count in piece_counts.items()
        )
        for length, count in piece_counts.items():
            remaining[length] -= count * num_sequences
            if not remaining[length]:
                del remaining[length]
        yield PackingPattern(
            dict(sorted(piece_counts.items(), reverse=True)), num_sequences
        )


def solve_subset_sum(length_counts: Mapping[int, int], capacity: int) -> Counter:
    """Return the piece counts by length that maximize the total length without exceeding ``capacity``.

    Bit ``n`` of ``reachable`` is set if a total of ``n`` is possible. Lengths are tried in the given order, in batches
    of 1, 2, 4 and so on, until the capacity is filled exactly. Passing the longest first saves short pieces for last.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, count in length_counts.items():
        count = min(count, capacity // length)
        batch_size = 1
        while count:
            batch_size = min(batch_size, count)
            steps.append((length, batch_size, reachable))
            reachable |= (reachable << length * batch_size) & capacity_mask
            count = count - batch_size
            batch_size = 2 * batch_size
        if reachable >> capacity:
            break

    selected = Counter()
    total = reachable.bit_length() - 1
    for length, batch_size, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += batch_size
            total -= length * batch_size
    return selected


def _iter_placements(patterns: Iterator[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield one ``PLAN_SCHEMA`` row per pattern and length, mapping a range of piece ranks to sequences and offsets."""
    next_rank, first_sequence = Counter(), 0
    for piece_counts, num_sequences in patterns:
        offset = 0
        for length, count in piece_counts.items():
            yield length, next_rank[length], next_rank[
                length
            ] + count * num_sequences, count, first_sequence, offset
            next_rank[length] += count * num_sequences
            offset += length * count
        first_sequence += num_sequences
