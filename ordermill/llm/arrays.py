"""Numpy and Arrow steps that run inside tasks."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2**64 divided by the golden ratio: an odd multiplier that carries low bits into high ones.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where parts of these sizes start when laid end to end, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integers of all the ranges, one range after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Marks the rows that differ from the row before, and the first."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and sizes of the maximal runs of true."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2] - edges[::2]


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that weigh at most ``limit``; a heavier item stands alone."""
    offsets = sizes_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def ngram_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive values, built by doubling the width."""
    hashes = values.astype(np.uint64)
    covered = 1
    multiplier = HASH_MULTIPLIER
    while covered < width:
        step = min(covered, width - covered)
        wider = hashes[:-step] * np.uint64(multiplier)
        wider += hashes[step:]
        hashes = wider
        covered = covered + step
        multiplier = (multiplier * multiplier + 2) % 2**64
    hashes *= np.uint64(multiplier)
    return hashes


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def chunk_texts(batches: Iterable[pa.Array], max_bytes: int) -> Iterator[pa.Array]:
    """The same texts in arrays of at most ``max_bytes``; a longer text stands alone."""
    for texts in batches:
        for portion in slices_by_weight(
            pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes
        ):
            yield texts[portion]


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """The bytes of each text, one at a time. Null is empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Cut batches that are sorted by ``keys`` anew, so that no group lies in two of them."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        held = batch if held is None else pa.concat_batches([held, batch])
        last_group = np.flatnonzero(
            change_mask(*(held[key].to_numpy() for key in keys))
        )[-1]
        if last_group:
            yield held.slice(0, last_group)
            held = held.slice(last_group)
    if held is not None:
        yield held
