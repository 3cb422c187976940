"""Suffix array and longest-common-prefix (LCP) construction per shard, and merging of sorted runs across shards."""

from typing import NamedTuple

import numpy as np

from ordermill.llm.arrays import change_mask

# Two ranks and a position must fit in one 64-bit sort key.
MAX_SHARD_BYTES = 2**21 - 1
KASAI_LANE_BYTES = 16


class SortedRun(NamedTuple):
    """Distinct, equal-length byte strings in ascending order, with the source position of each."""

    strings: np.ndarray
    places: np.ndarray


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start offsets of a byte array's suffixes in lexicographic order.

    Uses prefix doubling; see Larsson and Sadakane, "Faster suffix sorting" (2007). Suffixes with the same first
    ``depth`` bytes form a group. Each pass sorts the unresolved groups by the rank of the suffix ``depth`` bytes
    ahead, which doubles the depth. Singleton groups are skipped in later passes.
    """
    size = len(text)
    position_bits = size.bit_length()
    keys, depth = _pack_prefix_keys(text, 63 - position_bits)
    suffix_array = np.empty(size, np.int32)
    ranks = np.zeros(size + 1, np.int32)
    suffixes = np.arange(size)
    slots = np.arange(size, dtype=np.int32)
    while len(slots):
        keys <<= position_bits
        keys |= suffixes
        keys.sort()
        suffixes = keys & ((1 << position_bits) - 1)
        keys >>= position_bits
        is_group_start = change_mask(keys)
        new_ranks = np.maximum.accumulate((slots + 1) * is_group_start)
        suffix_array[slots] = suffixes
        ranks[suffixes] = new_ranks

        unresolved = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        slots = slots.take(unresolved)
        suffixes = suffixes.take(unresolved)
        keys = new_ranks.take(unresolved).astype(np.int64)
        keys <<= position_bits
        keys |= ranks.take(suffixes + depth, mode="clip")
        depth *= 2
    return suffix_array


def _pack_prefix_keys(text: np.ndarray, key_bits: int) -> tuple[np.ndarray, int]:
    """Pack each suffix's leading bytes into a key using a compacted alphabet. Return the keys and bytes per key."""
    codes = np.cumsum(np.bincount(text, minlength=256) > 0)
    code_bits = max(1, int(codes[-1]).bit_length())
    depth = key_bits // code_bits
    symbols = np.append(codes.astype(np.uint16).take(text), np.zeros(depth, np.uint16))
    keys = np.zeros(len(text), np.int64)
    for offset in range(depth):
        keys <<= code_bits
        keys |= symbols[offset : offset + len(text)]
    return keys, depth


def build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in ``suffix_array``, capped at ``limit`` bytes.

    See Kasai et al., "Linear-time longest-common-prefix computation" (2001): in text order, the LCP drops by at most
    one per suffix, so each comparison resumes from there. The computation is vectorized across lanes of the text.
    """
    size = len(text)
    num_lanes = -(-size // KASAI_LANE_BYTES)
    padded = np.append(text, np.zeros(KASAI_LANE_BYTES + limit + 16, np.uint8))
    words = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    predecessors = np.full(num_lanes * KASAI_LANE_BYTES, size, np.int32)
    predecessors[suffix_array[1:]] = suffix_array[:-1]

    lcp = np.empty((KASAI_LANE_BYTES, num_lanes), np.int32)
    lengths = np.zeros(num_lanes, np.int64)
    for step, prev_starts in enumerate(
        predecessors.reshape(num_lanes, KASAI_LANE_BYTES).T
    ):
        starts = np.arange(step, num_lanes * KASAI_LANE_BYTES, KASAI_LANE_BYTES)
        prev_starts = prev_starts.astype(np.int64)
        max_lengths = np.clip(size - np.maximum(starts, prev_starts), 0, limit)
        matched_bytes = _count_matching_bytes(
            words, starts + lengths, prev_starts + lengths
        )
        lengths += matched_bytes
        active = np.flatnonzero((matched_bytes == 8) & (lengths < max_lengths))
        if len(active):
            lengths[active] = _extend_matches(
                words,
                starts[active],
                prev_starts[active],
                lengths[active],
                max_lengths[active],
            )
        lcp[step] = np.minimum(lengths, max_lengths, out=lengths)
        lengths -= lengths > 0
    return lcp.T.ravel().take(suffix_array)


def _count_matching_bytes(
    words: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the matching leading bytes, up to eight, at each pair of positions."""
    difference = words[left] ^ words[right]
    return np.bitwise_count(~difference & (difference - np.uint64(1))) >> 3


def _extend_matches(
    words: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    lengths: np.ndarray,
    max_lengths: np.ndarray,
) -> np.ndarray:
    """Extend matches in growing strides until a mismatch or ``max_lengths``, which the result may overshoot."""
    active, stride = np.arange(len(lengths)), 16
    while len(active):
        offsets = np.minimum(
            lengths[active, None] + np.arange(0, stride, 8), max_lengths[active, None]
        )
        matched_bytes = _count_matching_bytes(
            words, left[active, None] + offsets, right[active, None] + offsets
        )
        first_mismatch = (matched_bytes < 8).argmax(axis=1)
        tail_bytes = matched_bytes[np.arange(len(active)), first_mismatch]
        lengths[active] += np.where(
            tail_bytes == 8, stride, 8 * first_mismatch + tail_bytes
        )
        active = active[(tail_bytes == 8) & (lengths[active] < max_lengths[active])]
        stride = min(4 * stride, 512)
    return lengths


def merge_runs(runs: list[SortedRun], duplicate_mask: np.ndarray) -> None:
    """Merge runs pairwise, setting ``duplicate_mask`` at the positions of strings found in more than one run."""
    while len(runs) > 2:
        merged = [
            _merge_two_runs(left, right, duplicate_mask)
            for left, right in zip(runs[::2], runs[1::2])
        ]
        runs = merged + runs[2 * len(merged) :]
    if len(runs) == 2:
        _find_insertion_points(*runs, duplicate_mask)


def _find_insertion_points(
    left: SortedRun, right: SortedRun, duplicate_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search ``left`` for the strings of ``right``, flagging matches in ``duplicate_mask``.

    Returns the insertion points and the indices of the strings that are not in ``left``.
    """
    insertion_points = left.strings.searchsorted(right.strings)
    is_match = left.strings.searchsorted(right.strings, "right") > insertion_points
    duplicate_mask[left.places[insertion_points[is_match]]] = True
    duplicate_mask[right.places[is_match]] = True
    return insertion_points, np.flatnonzero(~is_match)


def _merge_two_runs(
    left: SortedRun, right: SortedRun, duplicate_mask: np.ndarray
) -> SortedRun:
    insertion_points, unmatched = _find_insertion_points(left, right, duplicate_mask)
    if not len(unmatched):
        return left
    return SortedRun(
        *(
            np.insert(existing, insertion_points[unmatched], incoming[unmatched])
            for existing, incoming in zip(left, right)
        )
    )
