"""Tests for column expressions, using Python's decimal, datetime and csv modules as references."""

import csv
import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, transform

from ordermill.functions import csv_text, exact, times
from ordermill.functions.text import folded
from ordermill.session import session_settings
from tests.comparing import collect_rows
from tests.marketplaces import EDGE_CASE_TEXTS, to_csv


def evaluate(spark, column_fn, values, data_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(column_fn(col("value"))).collect()]


def divide_half_up(dividend: int, divisor: int, precision: str) -> float:
    return float(
        (Decimal(dividend) / divisor).quantize(Decimal(precision), ROUND_HALF_UP)
    )


def test_means_and_percentages_round_half_away_from_zero(spark):
    pairs = [
        (total, count)
        for total in (*range(-210, 210), 10**14 + 1)
        for count in (1, 2, 3, 8, 20, 160, 20_000)
    ]
    result_df = spark.createDataFrame(pairs, "total long, count long").select(
        exact.mean_of_cents("total", "count"),
        exact.rounded_mean("total", "count", 1),
        exact.rounded_percent("total", "count"),
    )
    assert collect_rows(result_df) == [
        (
            divide_half_up(total, count * 100, "0.01"),
            divide_half_up(total, count, "0.1"),
            divide_half_up(total * 100, count, "0.01"),
        )
        for total, count in pairs
    ]


def test_converts_amounts_to_exact_cents(spark):
    cents = [*range(-300, 3000), 10**14 + 7]
    assert (
        evaluate(spark, exact.to_cents, [amount / 100 for amount in cents], "double")
        == cents
    )


def test_time_functions_ignore_dst_transition(spark):
    df = spark.createDataFrame(
        [(datetime(2023, 9, 30, 23, 30), datetime(2023, 10, 1, 0, 30))],
        "before timestamp_ntz, after timestamp_ntz",
    )
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Asuncion"}):
        columns = (
            times.seconds_between("before", "after"),
            times.month_start("after"),
            times.week_start("after"),
        )
        assert collect_rows(df.select(*columns)) == [
            (3600, datetime(2023, 10, 1), date(2023, 9, 25))
        ]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_csv_round_trip_preserves_text(spark, quoting, ending):
    # Synthetic fields designed to stress the parser.
    rng = random.Random(2)
    fields = [
        *EDGE_CASE_TEXTS,
        "",
        '",\n' * 20_000,
        *("".join(rng.choices('a",\r\n\\ ', k=6)) for _ in range(200)),
    ]
    records = [[first, second] for first, second in zip(fields, reversed(fields))]
    text = csv_text.BYTE_ORDER_MARK + to_csv(
        records[0], records[1:], quoting=quoting, lineterminator=ending
    )

    def parse(value):
        raw_records = transform(csv_text.split_records(value), csv_text.split_fields)
        return transform(
            raw_records, lambda record: transform(record, csv_text.unquote)
        )

    assert (
        evaluate(spark, parse, [text, text.removesuffix(ending), text + ending])
        == [records] * 3
    )


def test_parses_numbers_strictly(spark):
    texts = [
        "-007",
        "2147483648",
        "1.50",
        " 1",
        "1\n",
        "+1",
        "1.",
        "1e3",
        "\N{ARABIC-INDIC DIGIT ONE}",
    ]
    assert evaluate(spark, csv_text.strict_int, texts) == [-7, *[None] * 8]
    assert evaluate(spark, csv_text.strict_double, texts) == [
        -7.0,
        2147483648.0,
        1.5,
        *[None] * 6,
    ]


def test_normalizes_case_accents_and_whitespace(spark):
    spellings = [
        "São Tomé",
        " SA\N{COMBINING TILDE}O\t\nTOMÉ ",
        "sao\N{NO-BREAK SPACE}tome",
        None,
    ]
    assert evaluate(spark, folded, spellings) == [
        "sao tome",
        "sao tome",
        "sao\N{NO-BREAK SPACE}tome",
        None,
    ]
