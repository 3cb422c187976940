"""Tests for the CSV export reader, using synthetic review text and malformed files."""

import csv
import gzip

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from ordermill.session import session_settings
from ordermill.sources.csv_export import load_export, locate_exports, read_export
from ordermill.sources.schemas import RAW_SCHEMAS
from tests.comparing import assert_same_rows, collect_rows
from tests.marketplaces import EDGE_CASE_TEXTS, to_csv, write_export

SCHEMA = {"id": "string", "score": "int", "text": "string"}
HEADER = list(SCHEMA)
EDGE_CASE_ROWS = [
    (f"{n:03}", n, text) for n, text in enumerate(EDGE_CASE_TEXTS * 3)
] + [(None, None, None)] * 2
SINGLE_LINE_ROWS = [
    row for row in EDGE_CASE_ROWS if not {"\r", "\n"} & set(row[2] or "")
]


@pytest.fixture
def read(spark, tmp_path):
    def read_parts(*texts: str, **options) -> list[tuple]:
        for index, text in enumerate(texts):
            (tmp_path / f"part{index}.csv").write_bytes(text.encode())
        return collect_rows(read_export(spark, str(tmp_path), SCHEMA, **options))

    return read_parts


@pytest.mark.parametrize(
    "rows",
    [EDGE_CASE_ROWS, SINGLE_LINE_ROWS, []],
    ids=["line breaks", "single lines", "no rows"],
)
@pytest.mark.parametrize(
    ("mark", "ending", "quoting"),
    [("", "\n", csv.QUOTE_MINIMAL), ("\N{BYTE ORDER MARK}", "\r\n", csv.QUOTE_ALL)],
)
def test_round_trip_preserves_text(read, rows, mark, ending, quoting):
    text = mark + to_csv(HEADER, rows, lineterminator=ending, quoting=quoting)
    assert_same_rows(read(text, text.removesuffix(ending)), rows * 2)


def test_reads_quoted_field_spanning_partitions(spark, read):
    rows = [*EDGE_CASE_ROWS, ("long", 1, 'line, "quoted"\r\n' * 200), *EDGE_CASE_ROWS]
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        assert_same_rows(read(to_csv(HEADER, rows)), rows)


def test_read_is_unaffected_by_later_partition_size_change(spark, tmp_path):
    (tmp_path / "reviews.csv").write_bytes(to_csv(HEADER, EDGE_CASE_ROWS).encode())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        reviews_df = read_export(spark, str(tmp_path), SCHEMA)
    assert_same_rows(collect_rows(reviews_df), EDGE_CASE_ROWS)


def test_reads_gzip_file(spark, tmp_path):
    (tmp_path / "reviews.csv.gz").write_bytes(
        gzip.compress(to_csv(HEADER, EDGE_CASE_ROWS).encode())
    )
    assert_same_rows(
        collect_rows(read_export(spark, str(tmp_path / "reviews.csv.gz"), SCHEMA)),
        EDGE_CASE_ROWS,
    )


def test_columns_match_by_name(read):
    assert read('text,channel,score,id\n\n"",web,4,a\n') == [("a", 4, None, "web")]


@pytest.mark.parametrize("line_breaks", [False, True])
def test_preserves_extra_columns_with_arbitrary_names(spark, tmp_path, line_breaks):
    (tmp_path / "part.csv").write_text(
        'a.b,ID,id,,score,"`x`, y",text,a.b\n1,2,3,4,5,6,7,8\n'
    )
    [row] = read_export(spark, str(tmp_path), SCHEMA, line_breaks).collect()
    extra_columns = {"a.b": "1", "ID_": "2", "_": "4", "`x`, y": "6", "a.b_": "8"}
    assert row.asDict() == {"id": "3", "score": 5, "text": "7", **extra_columns}


@pytest.mark.parametrize(
    ("mark", "ending"), [("", "\n"), ("\N{BYTE ORDER MARK}", "\r\n")]
)
def test_reads_single_line_records_directly_from_csv(
    spark, read, tmp_path, mark, ending
):
    text = mark + to_csv(
        HEADER, SINGLE_LINE_ROWS, lineterminator=ending, quoting=csv.QUOTE_ALL
    )
    assert_same_rows(read(text, text, line_breaks=False), SINGLE_LINE_ROWS * 2)
    assert all(
        path.endswith(".csv")
        for path in read_export(spark, str(tmp_path), SCHEMA, False).inputFiles()
    )


def test_multiline_fallback_applies_only_to_affected_file(spark, tmp_path):
    single_line_rows = [(f"s{n}", "01", "town", "SP") for n in range(50)]
    multiline_rows = [("s", "02", "two\r\nlines", "RJ")]
    for name, rows in {
        "plain.csv": single_line_rows,
        "with a break.csv": multiline_rows,
    }.items():
        (tmp_path / name).write_bytes(
            to_csv(list(RAW_SCHEMAS["raw_sellers"]), rows).encode()
        )
    rows, input_files = load_export(
        spark,
        str(tmp_path),
        "raw_sellers",
        lambda df: (collect_rows(df), df.inputFiles()),
    )
    assert_same_rows(rows, single_line_rows + multiline_rows)
    staged_df = spark.read.schema("value string").parquet(
        *(path for path in input_files if path.endswith(".parquet"))
    )
    assert staged_df.dropna().count() == 3


def test_integer_columns_accept_decimal_notation(read):
    assert read("id,score,text\na,40.0,\n") == [("a", 40, None)]
    with pytest.raises((PySparkException, Py4JJavaError), match="fraction.*score"):
        read("id,score,text\na,2.5,\n")
    assert read("id,score,text\na,2.5,\n", fractions=True) == [("a", 2.5, None)]


@pytest.mark.parametrize("stray", ['a,1,5" wide', 'a,1,"wide'])
def test_two_stray_quotes_raise_with_file_name_before_merging_lines(read, stray):
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="stray quote .*part0.csv"
    ):
        read("\n".join(["id,score,text", stray, *["b,2,plain"] * 50, stray]))


@pytest.mark.parametrize("text", ["", "id,text\na,b\n", "id,score,score,text\n"])
def test_missing_or_duplicate_column_raises_with_column_name(read, text):
    with pytest.raises(ValueError, match="score"):
        read(text)


@pytest.mark.parametrize(
    ("first_record", "line_breaks"), [("a,1,plain", False), ('a,1,"two\nlines"', True)]
)
@pytest.mark.parametrize(
    "other_file",
    [
        "id,score,text\nb,many,x\n",
        "id,score,text\nb,1\n",
        'id,score,text\nb,1,"open\n',
        "text,score,id\nx,1,b\n",
    ],
)
def test_malformed_file_raises(read, first_record, line_breaks, other_file):
    with pytest.raises((PySparkException, Py4JJavaError)):
        read(
            "id,score,text\n" + f"{first_record}\n" * 5,
            other_file,
            line_breaks=line_breaks,
        )


def test_unclosed_quote_raises_with_file_name(read):
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="never closed in .*part0.csv"
    ):
        read('id,score,text\na,1,"open\nb,2,plain\n')


def test_locates_export_by_download_name_unless_ambiguous(spark, tmp_path):
    export_dir = write_export(tmp_path, {})
    (tmp_path / "raw_orders.csv").rename(tmp_path / "shop_orders_dataset.csv")
    assert locate_exports(spark, export_dir)["raw_orders"].endswith(
        "/shop_orders_dataset.csv"
    )
    (tmp_path / "old_orders_dataset.csv").touch()
    with pytest.raises(FileNotFoundError, match="raw_orders.csv"):
        locate_exports(spark, export_dir)


def test_locates_export_by_custom_file_name(spark, tmp_path):
    export_dir = write_export(tmp_path, {})
    (tmp_path / "shops.csv").write_text("")
    assert (
        locate_exports(spark, export_dir, {"raw_sellers": "shops.csv"})["raw_sellers"]
        == f"{export_dir}/shops.csv"
    )
    with pytest.raises(FileNotFoundError, match="stores.csv"):
        locate_exports(spark, export_dir, {"raw_sellers": "stores.csv"})
