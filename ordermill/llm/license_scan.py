"""License detection: select candidates with winnowed fingerprints, then score each with a banded alignment.

Texts and templates are tokenized into words, ignoring case and punctuation. Each template's word trigrams are
hashed, and the minimum hash in every window becomes a fingerprint. An inverted index maps fingerprints to templates
and offsets, so a text trigram found in the index implies a start position for the template. A local alignment (Smith
and Waterman, 1981) in a band around that diagonal then finds the matching span and its template coverage.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from ordermill.llm import arrays
from ordermill.llm.license_templates import COMMON_TEMPLATES, Template

NGRAM_WORDS = 3
WINDOW_NGRAMS = 2
MATCH, MISMATCH, GAP = 2, -1, -1
LEAST_BAND, BAND_SHARE = 4, 0.15
TEXT_BYTES_PER_BATCH = 2**19
CELLS_PER_BATCH = 2**16
PROBE_BITS = 18

# Each alignment is bit-packed into one integer that sorts by score. The lower fields hold the number of required
# words matched, the total number of words matched, and the start column, so no traceback is needed.
FIELD_BITS = 15
SCORE, REQUIRED, MATCHED = (1 << FIELD_BITS * field for field in (3, 2, 1))
MAX_TEMPLATE_WORDS = 20_000

MATCH_FIELDS = {
    "license": pa.string(),
    "template": pa.int32(),
    "start": pa.int64(),
    "end": pa.int64(),
    "coverage": pa.float64(),
}


def license_matches(
    text: Column | str,
    templates: Sequence[Template] = COMMON_TEMPLATES,
    min_coverage: float = 0.75,
) -> Column:
    """Return all license matches in a text, in order, as an array of ``license, template, start, end, coverage``.

    ``template`` is an index into ``templates``. ``coverage`` is the fraction of its words that appear, in order, in
    the zero-based character range ``[start, end)``. A match must reach ``min_coverage`` and contain all required
    words. Four consecutive words of a template guarantee that it becomes a candidate. Overlapping matches are
    resolved by best alignment score, then highest coverage, then lowest template index. Null and empty texts have
    no matches. Words are runs of ASCII letters and digits.
    """
    index = TemplateIndex(templates)

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays.chunk_texts(batches, TEXT_BYTES_PER_BATCH):
            yield pa.array(
                index.scan(texts.to_pylist(), min_coverage),
                pa.list_(pa.struct(MATCH_FIELDS)),
            )

    return arrow_udf(
        scan,
        "array<struct<license string, template int, start long, end long, coverage double>>",
    )(text)


class WordTokens(NamedTuple):
    """Word hashes and character spans for one or more concatenated texts."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def _tokenize_words(text: str) -> WordTokens:
    lowercase_table = bytes(
        ord(char.lower()) if char.isalnum() else 0 for char in map(chr, range(128))
    )
    data = np.frombuffer(
        text.encode("ascii", "replace").translate(lowercase_table + bytes(128))
        + bytes(8),
        np.uint8,
    )
    starts, lengths = arrays.find_true_runs(data > 0)
    u64 = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = np.zeros(len(starts), np.uint64)
    active, offset = np.arange(len(starts)), 0
    while len(active):
        remaining = lengths[active] - offset
        mixed = hashes[active] + (
            u64[starts[active] + offset]
            << (64 - 8 * np.minimum(remaining, 8)).astype(np.uint64)
        )
        hashes[active] = (mixed ^ (mixed >> 32)) * np.uint64(arrays.HASH_MULTIPLIER)
        active, offset = active[remaining > 8], offset + 8
    return WordTokens(hashes, starts, starts + lengths)


class TemplateIndex:
    """Tokenized templates and an inverted index of their winnowed fingerprints, sorted by fingerprint."""

    def __init__(self, templates: Sequence[Template]):
        self.licenses = [template.license for template in templates]
        self.words, self.required = [], []
        postings = []
        for template_id, template in enumerate(templates):
            words = _tokenize_words(template.text)
            if not NGRAM_WORDS <= len(words.hashes) <= MAX_TEMPLATE_WORDS:
                raise ValueError(
                    f"Template {template_id} must have from {NGRAM_WORDS} to {MAX_TEMPLATE_WORDS} words."
                )
            brace_positions = [
                match.start() for match in re.finditer("[{}]", template.text)
            ]
            self.words.append(words.hashes)
            self.required.append(np.searchsorted(brace_positions, words.starts) % 2)
            ngrams = arrays.ngram_hashes(words.hashes, NGRAM_WORDS)
            selected = np.isin(
                ngrams, arrays.rolling_min(ngrams, min(WINDOW_NGRAMS, len(ngrams)))
            )
            postings += [
                (int(ngrams[offset]), template_id, offset)
                for offset in np.flatnonzero(selected).tolist()
            ]

        table = np.array(sorted(postings), np.uint64).reshape(-1, 3)
        self.fingerprints = table[:, 0].copy()
        self.templates, self.offsets = table[:, 1:].astype(np.int64).T
        self.plausible = np.zeros(2**PROBE_BITS, bool)
        self.plausible[self.fingerprints >> (64 - PROBE_BITS)] = True

    def scan(
        self, texts: Sequence[str | None], min_coverage: float
    ) -> list[list[tuple]]:
        """Return the non-overlapping license matches for each text."""
        text_offsets = arrays.sizes_to_offsets([len(text or "") + 1 for text in texts])
        words = _tokenize_words(" ".join(text or "" for text in texts))
        word_offsets = np.searchsorted(words.starts, text_offsets)
        candidates = self._candidates(words.hashes, word_offsets)

        alignments = []
        for template_id in np.unique(candidates[:, 0]).tolist():
            size = len(self.words[template_id])
            # Keep the band narrower than the template, or it would also cover an adjacent notice.
            band = min(size - 1, max(LEAST_BAND, int(BAND_SHARE * size)))
            group = candidates[candidates[:, 0] == template_id]
            for batch in np.array_split(
                group,
                min(len(group), 1 + len(group) * (size + 2 * band) // CELLS_PER_BATCH),
            ):
                _, rows, diagonals = batch.T
                indices = diagonals[:, None] + np.arange(-band, size + band)
                in_bounds = (indices >= word_offsets[rows, None]) & (
                    indices < word_offsets[rows + 1, None]
                )
                best, end_cols = self._align(
                    template_id,
                    words.hashes.take(indices, mode="clip") * in_bounds,
                    band,
                )
                coverage = best % REQUIRED // MATCHED / size
                has_required_words = (
                    best % SCORE // REQUIRED == self.required[template_id].sum()
                )
                for i in np.flatnonzero(
                    has_required_words & (coverage >= min_coverage)
                ).tolist():
                    start = words.starts[indices[i, best[i] % MATCHED]]
                    end = words.ends[indices[i, end_cols[i]]]
                    alignments.append(
                        (
                            -(best[i] // SCORE),
                            -coverage[i],
                            template_id,
                            start,
                            end,
                            rows[i],
                        )
                    )

        matches: list[list[tuple]] = [[] for _ in texts]
        for _, neg_coverage, template_id, start, end, row in sorted(alignments):
            row_matches = matches[row]
            start = int(start - text_offsets[row])
            end = int(end - text_offsets[row])
            pos = bisect_left(row_matches, end, key=lambda match: match[2])
            if not pos or row_matches[pos - 1][3] <= start:
                row_matches.insert(
                    pos,
                    (
                        self.licenses[template_id],
                        template_id,
                        start,
                        end,
                        float(-neg_coverage),
                    ),
                )
        return matches

    def _candidates(self, hashes: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
        """Return the distinct (template index, text index, start word) rows implied by fingerprint matches."""
        ngrams = arrays.ngram_hashes(hashes, NGRAM_WORDS)
        positions = np.flatnonzero(
            self.plausible.take((ngrams >> (64 - PROBE_BITS)).view(np.int64))
        )
        rows = np.searchsorted(word_offsets, positions, "right") - 1
        starts, ends = (
            np.searchsorted(self.fingerprints, ngrams[positions], side)
            for side in ("left", "right")
        )
        counts = (ends - starts) * (positions + NGRAM_WORDS <= word_offsets[rows + 1])
        postings = arrays.concat_ranges(starts, counts)
        diagonals = np.repeat(positions, counts) - self.offsets[postings]
        return np.unique(
            np.column_stack(
                (self.templates[postings], np.repeat(rows, counts), diagonals)
            ),
            axis=0,
        )

    def _align(
        self, template_id: int, word_windows: np.ndarray, band: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the template's best local alignment, and its end column, for each row of ``word_windows``.

        Each step processes one template word. Cell ``c`` of step ``s`` aligns that word with column ``s + c``.
        """
        num_rows = len(word_windows)
        lanes = np.arange(2 * band + 1)
        cells = np.zeros((num_rows, len(lanes)), np.int64)
        best = np.zeros(num_rows, np.int64)
        end_cols = np.zeros(num_rows, np.int64)
        gap_penalties = GAP * SCORE * lanes
        for step, (word, required) in enumerate(
            zip(self.words[template_id], self.required[template_id].tolist())
        ):
            previous = np.where(cells >= SCORE, cells, step + lanes)
            is_match = word_windows[:, step : step + len(lanes)] == word
            scores = previous + np.where(
                is_match,
                MATCH * SCORE + required * REQUIRED + MATCHED,
                MISMATCH * SCORE,
            )
            step_best = scores.max(axis=1)
            end_cols = np.where(
                step_best > best, step + scores.argmax(axis=1), end_cols
            )
            best = np.maximum(best, step_best)
            np.maximum(scores[:, :-1], cells[:, 1:] + GAP * SCORE, out=scores[:, :-1])
            cells = (
                np.maximum.accumulate(scores - gap_penalties, axis=1) + gap_penalties
            )
        return best, end_cols
