"""SentencePiece encoding and decoding using a vectorised Viterbi search.

Texts are split into words at boundaries that no piece spans, and the words are deduplicated per batch. Words of
equal length are processed together, one character per step. At each step, the hashes of the substrings ending there
are looked up in the sorted piece keys, and a vectorised argmax stores each word's best last piece as its backpointer.

A unigram model's scores are log probabilities, so the highest-scoring path is the encoding. A BPE model's scores are
merge ranks, whose sum is meaningless, so the search rejects any transition between pieces that BPE would not leave
adjacent. Exactly one path remains, and both model types produce the same ids as the ``sentencepiece`` library.
"""

import re
from collections.abc import Iterator, Mapping
from functools import lru_cache
from itertools import pairwise
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from ordermill.llm import arrays

SPACE_MARKER = "▁"
NO_MERGE_RANK = np.iinfo(np.int32).max
UNKNOWN_PENALTY = 10.0
LONG_WORD_CHARS = 24
# Words longer than this are too rare to benefit from batching.
UNBATCHED_WORD_CHARS = 128
TEXT_BYTES_PER_BATCH = 2**23
CHARS_PER_BATCH = 2**17
PROBE_BITS = 20


class Lattice:
    """A piece vocabulary indexed for Viterbi search. ``scores`` maps each piece to its score.

    Pieces are indexed in hash key order. The ``unknown`` index represents an out-of-vocabulary character.
    """

    def __init__(self, scores: Mapping[str, float], merging: bool):
        ranks = dict(
            zip(
                scores,
                np.unique([-score for score in scores.values()], return_inverse=True)[
                    1
                ].tolist(),
            )
        )
        histories = (
            {piece: _merge_history(piece, ranks) for piece in scores}
            if merging
            else None
        )
        reachable = [
            piece for piece in scores if not merging or histories[piece][-1][0] == piece
        ]
        keyed_pieces = sorted((_piece_key(piece), piece) for piece in reachable)
        self.pieces = [piece for _, piece in keyed_pieces]
        self.unknown = len(self.pieces)
        self.keys = np.array([key for key, _ in keyed_pieces] + [2**64 - 1], np.uint64)
        self.sizes = np.array([*map(len, self.pieces), 1])
        self.scores = np.array(
            [*map(scores.get, self.pieces), min(scores.values()) - UNKNOWN_PENALTY]
        )
        self.powers = np.array(
            [
                pow(arrays.HASH_MULTIPLIER, size, 2**64)
                for size in range(self.sizes.max() + 1)
            ],
            np.uint64,
        )
        self.neighbours = {pair for piece in self.pieces for pair in pairwise(piece)}
        # Most substrings are not in the vocabulary, so prefilter on the leading hash bits to skip the binary search.
        self.plausible = np.zeros(2**PROBE_BITS, bool)
        self.plausible[self.keys >> (64 - PROBE_BITS)] = True

        self.merging, self.rank_of = merging, ranks
        self.numbers = piece_to_idx = {
            piece: index for index, piece in enumerate(self.pieces)
        }
        if merging:
            states = [state for piece in self.pieces for state in histories[piece]]
            self.ranks = np.array([*map(ranks.get, self.pieces), NO_MERGE_RANK])
            self.first_state = arrays.sizes_to_offsets(
                [len(histories[piece]) for piece in self.pieces]
            )
            self.left_edge = np.array(
                [piece_to_idx.get(left, self.unknown) for left, _, _ in states]
                + [self.unknown]
            )
            self.right_edge = np.array(
                [piece_to_idx.get(right, self.unknown) for _, right, _ in states]
                + [self.unknown]
            )
            self.next_rank = np.array([rank for _, _, rank in states] + [NO_MERGE_RANK])

    def best_paths(self, words: np.ndarray) -> np.ndarray:
        """Return the best-path piece ending at each character, or -1. ``words`` has one row of code points per word."""
        num_words, length = words.shape
        if length > UNBATCHED_WORD_CHARS:
            return np.array(
                [self._lone_path("".join(map(chr, word))) for word in words.tolist()]
            )
        prefix_hashes = np.zeros((length + 1, num_words), np.uint64)
        best_scores = np.zeros((length + 1, num_words))
        backpointers = np.full((length + 1, num_words), self.unknown)
        all_rows = np.arange(num_words)
        for end, characters in enumerate(words.T, 1):
            prefix_hashes[end] = (
                prefix_hashes[end - 1] + characters + np.uint64(1)
            ) * self.powers[1]
            min_start = max(0, end - len(self.powers) + 1)
            pieces = self._probe(
                prefix_hashes[end]
                - prefix_hashes[min_start:end]
                * self.powers[end - min_start : 0 : -1, None]
            )
            is_candidate = pieces != self.unknown
            is_candidate[-1] = True
            starts, rows = np.nonzero(is_candidate)
            candidates = pieces[starts, rows]
            candidate_scores = (
                best_scores[min_start + starts, rows] + self.scores[candidates]
            )
            if self.merging:
                candidate_scores[
                    self._would_merge(
                        backpointers[min_start + starts, rows], candidates
                    )
                ] = -np.inf
            path_scores = np.full(pieces.shape, -np.inf)
            path_scores[starts, rows] = candidate_scores
            best_scores[end] = path_scores.max(axis=0)
            backpointers[end] = pieces[path_scores.argmax(axis=0), all_rows]

        paths = np.full((num_words, length), -1)
        rows, ends = all_rows, np.full(num_words, length)
        while len(rows):
            paths[rows, ends - 1] = pieces = backpointers[ends, rows]
            ends = ends - self.sizes[pieces]
            rows, ends = rows[ends > 0], ends[ends > 0]
        return paths

    def _lone_path(self, word: str) -> np.ndarray:
        """Run a scalar Viterbi search for a single word, where NumPy's per-step overhead would dominate."""

        @lru_cache(2**16)
        def is_invalid_transition(prev_piece: int, next_piece: int) -> bool:
            if not self.merging or self.unknown in (prev_piece, next_piece):
                return False
            left = self.pieces[prev_piece]
            right = self.pieces[next_piece]
            return _merge_history(left + right, self.rank_of)[-1][:2] != (left, right)

        scores = self.scores
        best_scores = [0.0]
        backpointers = [self.unknown]
        for end in range(1, len(word) + 1):
            best_scores.append(-np.inf)
            backpointers.append(self.unknown)
            for start in range(max(0, end - len(self.powers) + 1), end):
                piece = self.numbers.get(
                    word[start:end], self.unknown if start == end - 1 else None
                )
                if piece is not None and not is_invalid_transition(
                    backpointers[start], piece
                ):
                    if (
                        candidate_score := best_scores[start] + scores.item(piece)
                    ) > best_scores[end]:
                        best_scores[end], backpointers[end] = candidate_score, piece

        path, end = np.full(len(word), -1), len(word)
        while end:
            path[end - 1] = backpointers[end]
            end -= self.sizes.item(backpointers[end])
        return path

    def _probe(self, keys: np.ndarray) -> np.ndarray:
        pieces = np.full(keys.size, self.unknown)
        candidate_idx = np.flatnonzero(
            self.plausible.take((keys >> (64 - PROBE_BITS)).view(np.int64))
        )
        candidate_keys = keys.take(candidate_idx)
        positions = self.keys.searchsorted(candidate_keys)
        pieces[candidate_idx] = np.where(
            self.keys.take(positions) == candidate_keys, positions, self.unknown
        )
        return pieces.reshape(keys.shape)

    def _would_merge(
        self, prev_pieces: np.ndarray, next_pieces: np.ndarray
    ) -> np.ndarray:
        """Replay the BPE merges of each adjacent pair and return whether a cross-boundary merge would apply first."""
        pairs, inverse = np.unique(prev_pieces << 32 | next_pieces, return_inverse=True)
        has_cross_merge = np.zeros(len(pairs), bool)
        active_pairs = np.arange(len(pairs))
        left = self.first_state[pairs >> 32]
        right = self.first_state[pairs % 2**32]
        while len(active_pairs):
            left_symbol = self.right_edge[left]
            right_symbol = self.left_edge[right]
            cross_rank = self.ranks[
                self._probe(
                    self.keys[left_symbol] * self.powers[self.sizes[right_symbol]]
                    + self.keys[right_symbol]
                )
            ]
            cross_rank[np.maximum(left_symbol, right_symbol) == self.unknown] = (
                NO_MERGE_RANK
            )
            left_rank = self.next_rank[left]
            right_rank = self.next_rank[right]
            # Break rank ties in favour of the leftmost merge.
            crosses = (cross_rank < left_rank) & (cross_rank <= right_rank)
            has_cross_merge[active_pairs[crosses]] = True
            pending = ~crosses & (np.minimum(left_rank, right_rank) < NO_MERGE_RANK)
            left_first = left_rank <= right_rank
            active_pairs = active_pairs[pending]
            left = (left + left_first)[pending]
            right = (right + ~left_first)[pending]
        return has_cross_merge[inverse]


def _piece_key(piece: str) -> int:
    key = 0
    for character in piece:
        key = (key + ord(character) + 1) * arrays.HASH_MULTIPLIER % 2**64
    return key


def _merge_history(piece: str, ranks: Mapping[str, int]) -> list[tuple[str, str, int]]:
    """Return the first symbol, last symbol and next merge rank at each step of applying BPE to a string."""
    symbols, history = list(piece), []
    while True:
        merges = (
            (ranks.get(left + right, NO_MERGE_RANK), pos)
            for pos, (left, right) in enumerate(pairwise(symbols))
        )
        rank, pos = min(merges, default=(NO_MERGE_RANK, 0))
        history.append((symbols[0], symbols[-1], rank))
        if rank == NO_MERGE_RANK:
            return history
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]


class PieceModel:
    """A tokenizer for a SentencePiece model file. The library is only used to load the vocabulary and normalise text.

    The file is read at construction and serialised to the executors with this object.
    """

    def __init__(self, path: str | PathLike):
        self.serialized = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=self.serialized)
        vocab = [
            processor.id_to_piece(token_id)
            for token_id in range(processor.get_piece_size())
        ]
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        piece_to_id = {
            piece: token_id
            for token_id, piece in enumerate(vocab)
            if not any(check(token_id) for check in special_checks)
        }
        if any(
            re.search(f"[^{SPACE_MARKER}]{SPACE_MARKER}", piece)
            for piece in piece_to_id
        ):
            raise ValueError(f"{path} has pieces that reach across words.")
        scores = {
            piece: processor.get_score(token_id)
            for piece, token_id in piece_to_id.items()
        }
        self.lattice = Lattice(
            scores, merging=all(score.is_integer() for score in scores.values())
        )
        self.ids = np.array(
            [*map(piece_to_id.get, self.lattice.pieces), processor.unk_id()], np.int32
        )
        self.byte_ids = np.array(
            [token_id for token_id in range(len(vocab)) if processor.is_byte(token_id)],
            np.int32,
        )

        surfaces = [
            piece.replace(SPACE_MARKER, " ").encode() if piece in piece_to_id else b""
            for piece in vocab
        ]
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        for byte, token_id in enumerate(self.byte_ids):
            surfaces[token_id] = bytes([byte])
        # Decoding strips the leading space added by normalisation, so the first piece needs a separate surface form.
        dummy_prefix = processor.normalize("a").removesuffix("a")
        first_surfaces = [
            surface[len(dummy_prefix) :] if piece.startswith(SPACE_MARKER) else surface
            for piece, surface in zip(vocab, surfaces)
        ]
        self.surfaces = pa.array(surfaces + first_surfaces, pa.binary())
        self.is_text = np.array([*map(bool, surfaces), False])

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids, without BOS or EOS tokens. Null returns null, and empty text an empty array.

        Out-of-vocabulary characters use byte fallback, or the unknown id if the model has no byte pieces. Score ties
        are broken in favour of the path with the longer last piece.
        """
        return arrow_udf(self._encode_batches, "array<int>")(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids. The output of ``encode`` decodes to the normalised text. Null returns null.

        Control ids, null elements and out-of-range ids are skipped. Invalid UTF-8 bytes are replaced with U+FFFD.
        """
        return arrow_udf(self._decode_batch, "string")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of ``ids`` and their ``decoded`` text. Uses one Python worker; separate calls use two."""

        def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in self._encode_batches(batches):
                yield pa.StructArray.from_arrays(
                    [ids, self._decode_batch(ids)], ["ids", "decoded"]
                )

        return arrow_udf(encode_and_decode, "ids array<int>, decoded string")(text)

    def _encode_batches(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=self.serialized)
        for texts in arrays.chunk_texts(batches, TEXT_BYTES_PER_BATCH):
            normalized = pa.array(
                map(processor.normalize, arrays.iter_utf8_bytes(texts)), pa.binary()
            ).cast(pa.string())
            ids = self._encode_texts(normalized)
            yield pc.if_else(texts.is_valid(), ids, None) if texts.null_count else ids

    def _decode_batch(self, id_lists: pa.Array) -> pa.Array:
        sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        chunks = (
            id_lists[chunk_slice]
            for chunk_slice in arrays.slices_by_weight(sizes, CHARS_PER_BATCH)
        )
        return pa.array(
            (text for chunk in chunks for text in self._decode_lists(chunk)),
            pa.string(),
        )

    def _encode_texts(self, normalized: pa.Array) -> pa.Array:
        # Normalised text contains no spaces, so a space is safe to use as the word delimiter.
        delimited = pc.replace_substring(normalized, SPACE_MARKER, f" {SPACE_MARKER}")
        words = pc.split_pattern(
            pc.replace_substring(delimited, f"{SPACE_MARKER} ", SPACE_MARKER), " "
        )
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._encode_words(dict_encoded.dictionary.to_pylist()).take(
            dict_encoded.indices
        )
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    def _encode_words(self, words: list[str]) -> pa.Array:
        joined = "".join(words)
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        word_offsets = arrays.sizes_to_offsets([len(word) for word in words])
        # Split long words between characters that are never adjacent in any piece.
        split_offsets = [
            word_offsets[index] + pos
            for index in np.flatnonzero(np.diff(word_offsets) > LONG_WORD_CHARS)
            for pos, pair in enumerate(pairwise(words[index]), 1)
            if pair not in self.lattice.neighbours
        ]
        boundaries = np.union1d(word_offsets, np.array(split_offsets, np.int64))
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)

        pieces = np.empty(len(code_points), np.int32)
        for length in np.unique(lengths).tolist():
            bucket_starts = starts[lengths == length]
            batch_size = max(1, CHARS_PER_BATCH // length)
            for offset in range(0, len(bucket_starts), batch_size):
                positions = bucket_starts[
                    offset : offset + batch_size, None
                ] + np.arange(length)
                pieces[positions] = self.lattice.best_paths(code_points[positions])

        is_unknown = pieces == self.lattice.unknown
        token_counts = (pieces >= 0).astype(np.int8)
        if len(self.byte_ids):
            # The thresholds are the first code points that need two, three and four bytes in UTF-8.
            token_counts[is_unknown] += np.searchsorted(
                (0x80, 0x800, 0x10000), code_points[is_unknown], "right"
            )
        else:
            token_counts[1:][is_unknown[1:] & is_unknown[:-1]] = 0
        ids = np.repeat(self.ids[pieces], token_counts)
        if len(self.byte_ids):
            fallback_bytes = (
                code_points[is_unknown].tobytes().decode("utf-32-le").encode()
            )
            ids[np.repeat(is_unknown, token_counts)] = self.byte_ids[
                np.frombuffer(fallback_bytes, np.uint8)
            ]
        return pa.ListArray.from_arrays(
            arrays.sizes_to_offsets(token_counts)[word_offsets].astype(np.int32), ids
        )

    def _decode_lists(self, id_lists: pa.Array) -> Iterator[str | None]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_text = self.is_text[np.clip(ids, -1, len(self.is_text) - 1)]
        offsets = arrays.sizes_to_offsets(is_text)[
            arrays.sizes_to_offsets(
                pc.list_value_length(id_lists).fill_null(0).to_numpy()
            )
        ]
        surface_idx = ids[is_text]
        surface_idx[offsets[:-1][np.diff(offsets) > 0]] += len(self.surfaces) // 2
        surfaces = pa.ListArray.from_arrays(
            offsets.astype(np.int32),
            self.surfaces.take(surface_idx),
            mask=id_lists.is_null(),
        )
        for text_bytes in pc.binary_join(surfaces, b"").to_pylist():
            yield None if text_bytes is None else text_bytes.decode(errors="replace")
