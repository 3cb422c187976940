"""Deduplicate lines and runs of lines by winnowing, keeping the first occurrence. Uses only DataFrame functions.

See Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting" (2003). Every
``ngram_size`` consecutive line hashes form an n-gram, and the minimum n-gram hash in each window is a fingerprint.
Two identical runs that span a full window are guaranteed to select the same fingerprint.

Each occurrence of a fingerprint is joined only to its first occurrence, avoiding an all-pairs join. The match is
then extended in both directions using the neighbouring line hashes stored on the row. Matches of successive
fingerprints overlap, so together they cover the whole run. Extensions missing from the first occurrence are matched
among the later occurrences.

Duplicates of one or two lines are too short to span a window. A second pass finds them with a window size of one:
every line is its own fingerprint and is joined to its first occurrence in the same way.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_position,
    array_repeat,
    btrim,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    posexplode,
    reverse,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from ordermill.llm.frames import (
    document_key,
    materialize_and_clean_shuffle,
    join_findings,
)
from ordermill.operators.keys import lookup

WHITESPACE_CHARS = " \t\r\f\v"
# Minimum run length for winnowing when single lines are handled in a separate pass.
LONG_RUN_LINES = 3


def repeated_lines(
    docs: DataFrame, min_lines: int = 1, ngram_size: int = 2
) -> DataFrame:
    """Add ``repeated_lines``: the sorted, zero-based numbers of the lines that belong to a duplicate run.

    A run of at least ``min_lines`` lines is a duplicate if it also starts in a document with a lower id or earlier
    in the same document. By default, this flags every occurrence of a line except the first. Lines are split on line
    feeds, trimmed, and compared by hash (64 bits within runs, 128 bits for single lines). Blank lines neither break
    a run nor belong to it. ``ngram_size`` does not affect the result.

    Null and empty texts have no lines. Null ids sort last, and different texts with the same id are ordered by hash.
    Rows with the same id and text are treated as one document and all get the same result.
    """
    min_run = LONG_RUN_LINES if min_lines == 1 else min_lines
    if not 1 <= ngram_size <= min_run:
        raise ValueError(
            f"gram_lines must lie between 1 and min_lines, or {LONG_RUN_LINES} if min_lines is 1."
        )
    context = min_run - ngram_size
    positions = materialize_and_clean_shuffle(
        _fingerprint_positions(docs, ngram_size, context)
    )
    matches = materialize_and_clean_shuffle(
        _join_first_occurrence(positions, ["fingerprint"], ["before", "after"]).select(
            *positions.columns,
            _common_prefix_length("before", "earliest.before").alias("backward"),
            _common_prefix_length("after", "earliest.after").alias("forward"),
        )
    )
    backward = col("backward")
    forward = col("forward")
    extended = matches.select(
        "key",
        (col("line") - backward).alias("first"),
        (backward + forward).alias("lines"),
    )
    runs = extended.filter(col("lines") >= min_run).unionByName(
        _find_secondary_matches(matches, min_run, context)
    )
    if min_lines == 1:
        runs = runs.unionByName(_find_duplicate_lines(docs))

    covered_lines = flatten(
        collect_set(sequence("first", col("first") + col("lines") - 1))
    )
    duplicates = runs.groupBy("key").agg(
        sort_array(array_distinct(covered_lines)).alias("repeated_lines")
    )
    line_numbers = _take_elements(_non_blank_lines()["number"], col("repeated_lines"))
    joined = join_findings(docs, duplicates, "repeated_lines")
    return joined.withColumn(
        "repeated_lines",
        when(size("repeated_lines") > 0, line_numbers).otherwise(F.array()),
    )


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 1, ngram_size: int = 2
) -> DataFrame:
    """Apply ``repeated_lines`` and remove the flagged lines from ``text``. Texts without duplicates are unchanged."""
    lines = split("text", "\n")
    deduped = array_join(
        _take_elements(
            lines, array_except(_index_range(size(lines)), "repeated_lines")
        ),
        "\n",
    )
    flagged = repeated_lines(docs, min_lines, ngram_size)
    return flagged.withColumn(
        "text", when(size("repeated_lines") > 0, deduped).otherwise(col("text"))
    )


def _bind_once(value: Column, func) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it for every element of an array."""
    return transform(F.array(value), lambda bound_value: func(bound_value))[0]


def _index_range(count: Column) -> Column:
    return transform(array_repeat(lit(0), count), lambda _, index: index)


def _take_elements(array: Column, indices: Column) -> Column:
    return _bind_once(
        array, lambda values: transform(indices, lambda index: get(values, index))
    )


def _non_blank_lines() -> Column:
    """Return the ``number`` and trimmed ``content`` of each non-blank line."""

    def to_line_struct(line: Column, number: Column) -> Column:
        return struct(
            number.alias("number"), btrim(line, lit(WHITESPACE_CHARS)).alias("content")
        )

    return F.filter(
        transform(split("text", "\n"), to_line_struct),
        lambda line: line["content"] != "",
    )


def _fingerprint_positions(docs: DataFrame, ngram_size: int, context: int) -> DataFrame:
    """Return each fingerprint with its index among the non-blank lines and the line hashes ``before`` and ``after``.

    ``before`` is in reverse order, and ``after`` starts with the n-gram's own lines. Each includes up to ``context``
    lines outside the n-gram.
    """

    def winnow(hashes: Column, ngrams: Column) -> Column:
        def argmin_at(start: Column) -> Column:
            window = F.slice(ngrams, start + 1, context + 1)
            return (start + array_position(window, array_min(window)) - 1).cast("int")

        def to_struct(line: Column) -> Column:
            lookback = least(line, lit(context))
            return struct(
                get(ngrams, line).alias("fingerprint"),
                line.alias("line"),
                reverse(F.slice(hashes, line - lookback + 1, lookback)).alias("before"),
                F.slice(hashes, line + 1, ngram_size + context).alias("after"),
            )

        return transform(
            array_distinct(transform(_index_range(size(ngrams) - context), argmin_at)),
            to_struct,
        )

    def compute_fingerprints(hashes: Column) -> Column:
        starts = _index_range(size(hashes) - ngram_size + 1)
        ngrams = transform(
            starts, lambda start: xxhash64(F.slice(hashes, start + 1, ngram_size))
        )
        return _bind_once(ngrams, lambda bound_ngrams: winnow(hashes, bound_ngrams))

    line_hashes = transform(_non_blank_lines(), lambda line: xxhash64(line["content"]))
    keyed_docs = docs.select(document_key().alias("key"), "text")
    return keyed_docs.select(
        "key", inline(_bind_once(line_hashes, compute_fingerprints))
    )


def _join_first_occurrence(
    positions: DataFrame, join_keys: list[str], payload_cols: list[str]
) -> DataFrame:
    """Join each position to the ``earliest`` one with the same ``join_keys``, keeping only later occurrences."""
    groups = positions.groupBy(*join_keys).agg(
        F.min(struct("key", "line", *payload_cols)).alias("earliest"),
        F.count("*").alias("occurrences"),
    )
    joined = lookup(
        positions, groups.filter(col("occurrences") > 1), join_keys, "inner"
    )
    return joined.filter(
        (col("key") != col("earliest.key")) | (col("line") != col("earliest.line"))
    )


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    """Return the length of the common prefix of two array columns."""
    is_equal = zip_with(left_col, right_col, lambda left, right: left.eqNullSafe(right))
    return (array_position(array_append(is_equal, False), False) - 1).cast("int")


def _find_secondary_matches(
    matches: DataFrame, min_lines: int, context: int
) -> DataFrame:
    """Find duplicate runs of ``min_lines`` lines around a fingerprint that do not match its first occurrence."""
    lookback = col("back")
    lookahead = min_lines - col("back")
    extensions = (
        matches.withColumn("back", explode(sequence(lit(0), lit(context))))
        .filter((lookback <= size("before")) & (lookahead <= size("after")))
        .filter((lookback > col("backward")) | (lookahead > col("forward")))
        .select(
            "key",
            (col("line") - lookback).alias("line"),
            concat(
                reverse(F.slice("before", 1, lookback)), F.slice("after", 1, lookahead)
            ).alias("hashes"),
        )
    )
    duplicates = _join_first_occurrence(extensions, ["hashes"], [])
    return duplicates.select(
        "key", col("line").alias("first"), lit(min_lines).alias("lines")
    )


def _find_duplicate_lines(docs: DataFrame) -> DataFrame:
    """Return each duplicate line as a one-line run. Uses a wider hash because no adjacent lines confirm the match."""
    digests = transform(
        _non_blank_lines(),
        lambda line: unhex(substring(sha2(line["content"], 256), 1, 32)),
    )
    keyed_docs = docs.select(document_key().alias("key"), "text")
    positions = materialize_and_clean_shuffle(
        keyed_docs.select("key", posexplode(digests).alias("line", "fingerprint"))
    )
    duplicates = _join_first_occurrence(positions, ["fingerprint"], [])
    return duplicates.select("key", col("line").alias("first"), lit(1).alias("lines"))
