"""Tests for validating and parsing received CSV files, using synthetic contents and errors."""

from ordermill.sources.received_files import (
    check_export_files,
    infer_export_types,
    scan_review_files,
)
from ordermill.sources.schemas import RAW_SCHEMAS
from tests.comparing import collect_rows
from tests.marketplaces import EDGE_CASE_TEXTS, to_csv, make_received_file


def test_header_validation_returns_first_matching_status(spark, marketplace):
    header = ",".join(RAW_SCHEMAS["raw_sellers"])
    cases = [
        ("depots", None, "unknown_table", None, None),
        ("raw_sellers", "\N{BYTE ORDER MARK}\r\n\n", "empty", None, None),
        (
            "raw_sellers",
            header.replace("seller_id", "id"),
            "missing_columns",
            "seller_id",
            "id",
        ),
        ("raw_sellers", f"b,{header},a,b\n", "extra_columns", None, "a,b"),
        ("raw_sellers", f"{header},seller_id", "reordered", None, None),
        (
            "raw_sellers",
            "\n" + header.replace("seller_id", '"seller_id"') + "\r\n1,2",
            "ok",
            None,
            None,
        ),
    ]
    data_dir = marketplace(
        export_files=[
            make_received_file(file_id, *case[:2]) for file_id, case in enumerate(cases)
        ]
    )
    assert [
        row[2:] for row in sorted(collect_rows(check_export_files(spark, data_dir)))
    ] == [case[2:] for case in cases]


def test_reads_all_records_of_large_review_file_in_order(spark, marketplace):
    messages = EDGE_CASE_TEXTS * 5000
    text = to_csv(
        ["review_comment_message", "review_score"],
        [(message, 3) for message in messages],
    )
    reviews_df = scan_review_files(
        spark,
        marketplace(export_files=[make_received_file(1, "raw_order_reviews", text)]),
    )
    assert sorted(
        collect_rows(reviews_df.select("record_no", "review_comment_message"))
    ) == list(enumerate(messages, 1))


def test_inferred_type_is_compatible_with_all_values(spark, marketplace):
    columns = {
        "count": (["0", "-12", ""], "bigint"),
        "amount": (["1", "0.50", "2.0"], "double"),
        "zip": (["20000", "01037", "30000"], "string"),
        "moment": (["2024-02-29", "2024-03-01 23:59:59", ""], "timestamp"),
        "impossible": (["2023-02-29", "2024-03-01", ""], "string"),
        "blank": (["", "", ""], "string"),
    }
    text = to_csv(list(columns), zip(*(values for values, _ in columns.values())))
    inferred_df = infer_export_types(
        spark, marketplace(export_files=[make_received_file(1, "depots", text)])
    )
    assert dict(collect_rows(inferred_df.select("column_name", "inferred_type"))) == {
        name: data_type for name, (_, data_type) in columns.items()
    }
