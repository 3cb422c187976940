"""Suffix-array deduplication: find and remove every substring that occurs more than once in the corpus.

A *window* is a substring of ``min_bytes`` bytes within one document. The corpus is split into shards, and each
shard's suffix array and LCP array identify the duplicate windows within it. The shards' sorted, distinct windows are
then merged by binary search to find duplicates across shards.

Merging every pair of shards would be quadratic, so the merge is partitioned by *anchor*: the minimum hash of a
window's fixed-length substrings (its minimizer). Equal windows have equal anchors. A *stretch* of consecutive windows
shares one anchor, so its bytes are shuffled once, or not at all if no other stretch has that anchor. A *hot* anchor
(flagged ``crowded``) has too many stretches for one task. Those stretches are deduplicated and reprocessed as a
smaller corpus, with longer anchors that split the hot key. Hashes are only used for partitioning: every match is
confirmed by comparing bytes.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    get,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from ordermill.llm import arrays
from ordermill.llm.frames import (
    KEY_TYPE,
    document_key,
    materialize_and_clean_shuffle,
    join_findings,
)
from ordermill.llm.suffix_arrays import (
    MAX_SHARD_BYTES,
    SortedRun,
    build_lcp_array,
    merge_runs,
    build_suffix_array,
)
from ordermill.llm.workers import returns_memory
from ordermill.operators.keys import lookup, union_all, filter_to_duplicate_keys

# A window's offset within its stretch must fit in one byte.
STRETCH_WINDOWS = 256
# Each additional pass shortens the stretches by this factor, down to single windows.
REFINEMENT_FACTOR = 16
# ``place`` identifies a text by its document key and its byte offset within that document.
WINDOW_RUN_SCHEMA = (
    f"place struct<key: {KEY_TYPE}, origin: bigint>, start long, windows long"
)
REPORT_DETAIL_FIELDS = {
    "context": pa.binary(),
    "anchor": pa.int64(),
    "sorted_windows": pa.binary(),
}


class SizeConfig(NamedTuple):
    """Window size in bytes, and limits on bytes per shard, windows per stretch and stretches per merge."""

    window: int
    shard: int
    stretch: int
    merge: int


class DocumentChunk(NamedTuple):
    """A slice of the document in ``row`` from byte ``start``. Chunks overlap so each window lies in exactly one."""

    row: int
    start: int
    data: bytes


def repeated_spans(
    docs: DataFrame,
    min_bytes: int = 400,
    shard_bytes: int = 2**18,
    merge_size: int = 512,
) -> DataFrame:
    """Add ``repeated_spans``: the sorted, maximal byte ranges ``(start, end)`` covered by duplicate windows.

    Texts are compared as UTF-8 bytes. A window is a duplicate if the same bytes start at any other position in any
    document, including overlapping positions. Every occurrence is flagged, including the first. Null, empty and short
    texts have no spans. Each row is a separate document regardless of its id, so duplicate rows match each other.
    A text may be longer than a shard.

    ``shard_bytes`` limits the suffix array size and ``merge_size`` the stretches per merge. Neither affects the result.
    """
    if not 1 <= min_bytes <= shard_bytes // 2 or shard_bytes > MAX_SHARD_BYTES:
        raise ValueError(
            f"shard_bytes must lie between twice min_bytes and {MAX_SHARD_BYTES}."
        )
    sizes = SizeConfig(
        min_bytes,
        shard_bytes,
        min(STRETCH_WINDOWS, (2 * min_bytes + 2) // 3),
        merge_size,
    )
    texts = docs.where(octet_length("text") >= min_bytes).select(
        _location_struct(document_key(), lit(0)), "text"
    )
    start = col("place.origin") + col("start")
    match_dfs = []
    while sizes.stretch:
        reports = materialize_and_clean_shuffle(_find_repeated_windows(texts, sizes))
        match_dfs.append(reports.where(isnull("context")))
        hot_stretches = reports.where(isnotnull("context"))
        if hot_stretches.isEmpty():
            break
        match_dfs.append(filter_to_duplicate_keys(hot_stretches, "context"))
        stretches = hot_stretches.select(
            _location_struct(col("place.key"), start), col("context").alias("text")
        )
        texts = stretches.groupBy("text").agg(F.min("place").alias("place"))
        sizes = sizes._replace(
            stretch=max(sizes.stretch // REFINEMENT_FACTOR, int(sizes.stretch > 1))
        )

    matches = union_all(match_dfs).select("place.key", start.alias("start"), "windows")
    return join_findings(
        docs,
        materialize_and_clean_shuffle(_merge_overlapping_spans(matches, min_bytes)),
        "repeated_spans",
    )


def bytes_outside_spans(text: Column | str, spans: Column | str) -> Column:
    """Return the UTF-8 bytes of ``text`` outside the sorted ``spans``. A null text yields empty bytes."""
    return _make_span_removal_udf(b"".join, pa.binary())(text, spans)


def strip_spans(text: Column | str, spans: Column | str) -> Column:
    """Remove the sorted ``spans`` from a text, returning a struct of ``bytes`` and ``text`` from a single UDF.

    ``bytes`` matches the output of ``bytes_outside_spans``, and ``text`` that of ``remove_repeated_spans``.
    """
    return_type = pa.struct([("bytes", pa.binary()), ("text", pa.binary())])
    stripped = _make_span_removal_udf(
        lambda parts: (b"".join(parts), _join_valid_utf8(parts)), return_type
    )(text, spans)
    return stripped.withField(
        "text", when(isnotnull(text), stripped["text"].cast("string"))
    )


def remove_repeated_spans(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Run ``repeated_spans`` and remove the spans from ``text``. Null texts stay null.

    A character that is partly covered by a span is removed entirely, so the text remains valid UTF-8.
    """
    # Mark the UDF nondeterministic, or Spark would evaluate it twice when a caller filters on the result.
    deduped_text = (
        _make_span_removal_udf(_join_valid_utf8, pa.binary())
        .asNondeterministic()("text", "repeated_spans")
        .cast("string")
    )
    return repeated_spans(docs, min_bytes).withColumn(
        "text", when(isnotnull("text"), deduped_text)
    )


def _join_valid_utf8(parts: list[bytes]) -> bytes:
    return (
        "".join(part.decode(errors="ignore") for part in parts).encode()
        if len(parts) > 1
        else parts[0]
    )


def _make_span_removal_udf(
    join_parts: Callable[[list[bytes]], object], return_type: pa.DataType
) -> Callable[..., Column]:
    """Build a ``(text, spans)`` UDF that applies ``join_parts`` to the parts of the text outside the spans."""

    def remove_spans(data: bytes, spans: list[dict]) -> object:
        boundaries = [
            0,
            *(offset for span in spans for offset in (span["start"], span["end"])),
            len(data),
        ]
        return join_parts(
            [data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]
        )

    @returns_memory
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, span_lists in batches:
            spans = iter(span_lists.to_pylist())
            for chunk in arrays.chunk_texts([texts], MAX_SHARD_BYTES):
                yield pa.array(
                    map(remove_spans, arrays.iter_utf8_bytes(chunk), spans), return_type
                )

    return arrow_udf(remove_spans_udf, from_arrow_type(return_type))


def _location_struct(key: Column, origin: Column) -> Column:
    return struct(key.alias("key"), origin.cast("long").alias("origin")).alias("place")


def _find_repeated_windows(texts: DataFrame, sizes: SizeConfig) -> DataFrame:
    """Return runs of duplicate windows, plus the stretches of hot anchors with their bytes in ``context``."""
    texts_with_stretches = lookup(
        texts,
        materialize_and_clean_shuffle(_find_shared_stretches(texts, sizes)),
        "place",
    )
    report_schema = (
        f"{WINDOW_RUN_SCHEMA}, context binary, anchor long, sorted_windows binary"
    )
    reports = texts_with_stretches.mapInArrow(
        partial(_scan_shards, sizes=sizes), report_schema
    )
    keyed_reports = reports.withColumn(
        "anchor", coalesce("anchor", xxhash64("place", "start"))
    )
    by_anchor = keyed_reports.repartition("anchor").sortWithinPartitions("anchor")
    return by_anchor.mapInArrow(
        partial(_merge_shards, window=sizes.window),
        f"{WINDOW_RUN_SCHEMA}, context binary",
    )


def _find_shared_stretches(texts: DataFrame, sizes: SizeConfig) -> DataFrame:
    """For each text, return a sorted array of its stretches that share an anchor with another stretch."""
    stretches = materialize_and_clean_shuffle(
        texts.mapInArrow(
            partial(_find_stretches, sizes=sizes), f"{WINDOW_RUN_SCHEMA}, anchor long"
        )
    )
    shared_anchors = stretches.groupBy("anchor").count().where(col("count") > 1)
    stretch = struct(
        "start", "windows", "anchor", (col("count") > sizes.merge).alias("crowded")
    )
    shared_stretches = lookup(stretches, shared_anchors, "anchor", "inner")
    return shared_stretches.groupBy("place").agg(
        sort_array(collect_set(stretch)).alias("stretches")
    )


def _merge_overlapping_spans(matches: DataFrame, window: int) -> DataFrame:
    """Merge each document's overlapping ranges.

    Starts and ends are sorted independently; there is a gap wherever a start exceeds the previous end.
    """
    byte_range = struct(
        "start", (col("start") + col("windows") + (window - 1)).alias("end")
    )
    ranges_by_doc = matches.groupBy("key").agg(collect_set(byte_range).alias("ranges"))
    boundaries = ranges_by_doc.select(
        "key",
        *(
            sort_array(f"ranges.{field}").alias(f"{field}s")
            for field in ("start", "end")
        ),
    )
    starts = F.filter(
        "starts",
        lambda start, index: coalesce(start > get("ends", index - 1), lit(True)),
    )
    ends = F.filter(
        "ends", lambda end, index: coalesce(get("starts", index + 1) > end, lit(True))
    )
    spans = zip_with(
        starts, ends, lambda start, end: struct(start.alias("start"), end.alias("end"))
    )
    return boundaries.select("key", spans.alias("repeated_spans"))


class Shard:
    """Document chunks concatenated into one byte buffer."""

    def __init__(self, chunks: list[DocumentChunk], places: pa.Array, window: int):
        rows, starts, parts = zip(*chunks)
        self.rows = np.array(rows)
        self.starts = np.array(starts)
        self.places = places
        self.data = b"".join(parts)
        self.text = np.frombuffer(self.data, np.uint8)
        self.offsets = arrays.sizes_to_offsets([len(part) for part in parts])
        self.window_counts = np.diff(self.offsets) - (window - 1)
        self.starts_window = np.ones(len(self.data), bool)
        for end in self.offsets[1:].tolist():
            self.starts_window[end - window + 1 : end] = False

    def located(self, positions: np.ndarray, run_lengths: np.ndarray) -> dict:
        """Map window runs at shard ``positions`` to ``place``, text-relative ``start`` and ``windows`` columns."""
        chunk_indices = np.searchsorted(self.offsets, positions, "right") - 1
        starts = positions - self.offsets[chunk_indices] + self.starts[chunk_indices]
        return {
            "place": self.places.take(self.rows[chunk_indices]),
            "start": starts,
            "windows": run_lengths.astype(np.int64),
        }


def _iter_shards(batch: pa.RecordBatch, sizes: SizeConfig) -> Iterator[Shard]:
    chunks, buffered_bytes = [], 0
    for row, data in enumerate(arrays.iter_utf8_bytes(batch["text"])):
        for start in range(
            0, len(data) - sizes.window + 1, sizes.shard - sizes.window + 1
        ):
            chunk = DocumentChunk(row, start, data[start : start + sizes.shard])
            if buffered_bytes + len(chunk.data) > sizes.shard:
                yield Shard(chunks, batch["place"], sizes.window)
                chunks, buffered_bytes = [], 0
            chunks.append(chunk)
            buffered_bytes += len(chunk.data)
    if chunks:
        yield Shard(chunks, batch["place"], sizes.window)


@returns_memory
def _find_stretches(
    batches: Iterable[pa.RecordBatch], sizes: SizeConfig
) -> Iterator[pa.RecordBatch]:
    anchor_bytes = sizes.window - sizes.stretch + 1
    for batch in batches:
        for shard in _iter_shards(batch, sizes):
            anchors = arrays.rolling_min(
                arrays.ngram_hashes(shard.text, anchor_bytes), sizes.stretch
            )
            boundaries = np.concatenate(
                (np.flatnonzero(arrays.change_mask(anchors)), shard.offsets)
            )
            boundaries = np.union1d(
                boundaries, shard.offsets[:-1] + shard.window_counts
            )
            is_window_start = shard.starts_window[boundaries[:-1]]
            starts = boundaries[:-1][is_window_start]
            ends = boundaries[1:][is_window_start]

            split_counts = -((starts - ends) // sizes.stretch)
            starts = np.repeat(
                starts, split_counts
            ) + sizes.stretch * arrays.concat_ranges(
                np.zeros_like(split_counts), split_counts
            )
            window_counts = np.minimum(
                np.repeat(ends, split_counts) - starts, sizes.stretch
            )
            yield pa.record_batch(
                {
                    **shard.located(starts, window_counts),
                    "anchor": anchors[starts].view(np.int64),
                }
            )


def _build_report_batch(location_columns: dict, **details) -> pa.RecordBatch:
    num_rows = len(location_columns["start"])
    detail_columns = {
        name: pa.array(details.get(name, [None] * num_rows), dtype)
        for name, dtype in REPORT_DETAIL_FIELDS.items()
    }
    return pa.record_batch({**location_columns, **detail_columns})


@returns_memory
def _scan_shards(
    batches: Iterable[pa.RecordBatch], sizes: SizeConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicates within each shard, followed by its candidates for the cross-shard merge."""
    for batch in batches:
        for shard in _iter_shards(batch, sizes):
            suffix_array = build_suffix_array(shard.text)
            group_ids = np.cumsum(
                build_lcp_array(shard.text, suffix_array, sizes.window) < sizes.window,
                dtype=np.int32,
            )
            is_window_start = shard.starts_window.take(suffix_array)
            suffix_array = suffix_array[is_window_start]
            is_first = arrays.change_mask(group_ids[is_window_start])

            duplicate_indices = np.flatnonzero(~is_first)
            duplicate_mask = np.zeros(len(shard.text), bool)
            duplicate_mask[suffix_array[duplicate_indices]] = duplicate_mask[
                suffix_array[duplicate_indices - 1]
            ] = True
            yield _build_report_batch(
                shard.located(*arrays.find_true_runs(duplicate_mask))
            )
            yield _assign_windows_to_stretches(
                shard,
                suffix_array[is_first],
                batch["stretches"].take(shard.rows),
                sizes.window,
            )


def _assign_windows_to_stretches(
    shard: Shard, distinct_windows: np.ndarray, stretches: pa.Array, window: int
) -> pa.RecordBatch:
    """Assign the shard's sorted ``distinct_windows`` to the shared ``stretches``, given as one list per chunk.

    Each stretch is trimmed to its assigned windows; the rest are already flagged and represented by an equal window.
    Stretches of hot anchors get a null ``anchor`` and ``sorted_windows``, which excludes them from the merge.
    """
    chunk_indices = stretches.value_parent_indices().to_numpy()
    starts, window_counts, anchors, is_hot = (
        field.to_numpy(zero_copy_only=False) for field in stretches.flatten().flatten()
    )
    starts = starts - shard.starts[chunk_indices]
    local_ids = np.flatnonzero(
        (starts >= 0) & (starts < shard.window_counts[chunk_indices])
    )
    starts += shard.offsets[chunk_indices]
    stretch_by_position = np.full(len(shard.text), -1, np.int32)
    stretch_by_position[
        arrays.concat_ranges(starts[local_ids], window_counts[local_ids])
    ] = np.repeat(local_ids, window_counts[local_ids])
    positions = distinct_windows[stretch_by_position.take(distinct_windows) >= 0]

    packed_keys = np.sort(
        stretch_by_position[positions].astype(np.int64) << 32
        | np.arange(len(positions))
    )
    stretch_ids = packed_keys >> 32
    positions = positions[packed_keys & 0xFFFFFFFF]
    group_starts = np.flatnonzero(arrays.change_mask(stretch_ids))
    output_ids = stretch_ids[group_starts]
    min_positions = np.minimum.reduceat(positions, group_starts)
    max_positions = np.maximum.reduceat(positions, group_starts)
    offsets = (
        (
            positions
            - np.repeat(min_positions, np.diff(group_starts, append=len(positions)))
        )
        .astype(np.uint8)
        .tobytes()
    )
    runs = [
        offsets[start:end]
        for start, end in pairwise([*group_starts.tolist(), len(offsets)])
    ]
    return _build_report_batch(
        shard.located(min_positions, max_positions - min_positions + 1),
        context=[
            shard.data[start : last + window]
            for start, last in zip(min_positions.tolist(), max_positions.tolist())
        ],
        anchor=pa.array(anchors[output_ids], mask=is_hot[output_ids]),
        sorted_windows=pa.array(runs, pa.binary(), mask=is_hot[output_ids]),
    )


@returns_memory
def _merge_shards(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Merge each anchor's sorted runs and yield the duplicate windows. Rows without a sorted run pass through."""
    row_stride = STRETCH_WINDOWS + 1

    def build_sorted_run(row: int, sorted_offsets: bytes, context: bytes) -> SortedRun:
        positions = np.frombuffer(sorted_offsets, np.uint8).astype(np.intp)
        strings = np.ndarray(
            len(context) - window + 1, f"S{window}", context, strides=(1,)
        )
        return SortedRun(strings[positions], positions + row * row_stride)

    for batch in arrays.rebatch_by_group(batches, "anchor"):
        yield batch.filter(batch["sorted_windows"].is_null()).select(
            ["place", "start", "windows", "context"]
        )
        runs = batch.filter(batch["sorted_windows"].is_valid())
        sorted_windows, contexts = (
            runs["sorted_windows"].to_pylist(),
            runs["context"].to_pylist(),
        )
        duplicate_mask = np.zeros(len(runs) * row_stride, bool)
        for start, end in pairwise(
            [
                *np.flatnonzero(arrays.change_mask(runs["anchor"].to_numpy())).tolist(),
                len(runs),
            ]
        ):
            merge_runs(
                [
                    build_sorted_run(row, sorted_windows[row], contexts[row])
                    for row in range(start, end)
                ],
                duplicate_mask,
            )

        match_starts, window_counts = arrays.find_true_runs(duplicate_mask)
        rows, offsets = np.divmod(match_starts, row_stride)
        location_columns = {
            "place": runs["place"].take(rows),
            "start": runs["start"].to_numpy()[rows] + offsets,
        }
        yield pa.record_batch(
            {
                **location_columns,
                "windows": window_counts,
                "context": pa.nulls(len(rows), pa.binary()),
            }
        )
