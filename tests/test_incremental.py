"""Tests that incremental loads give the same result regardless of batching, ordering, replays or interruptions."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col

from ordermill.models.staging import stg_orders
from ordermill.plans.payment_files import PaymentIngestion
from ordermill.reports.dashboards import dash_kpis
from ordermill.sources.tables import read_table
from tests.comparing import assert_same_rows, collect_rows
from tests.marketplaces import item, order, make_received_file, update

JANUARY, FEBRUARY, MARCH, APRIL = (datetime(2024, month, 1) for month in range(1, 5))


def test_each_payment_record_is_loaded_or_quarantined_once(
    spark, marketplace, tmp_path
):
    # The files and their errors are synthetic.
    header = (
        "order_id,payment_sequential,payment_type,payment_installments,payment_value\n"
    )
    files = [
        make_received_file(
            1,
            "raw_order_payments",
            header
            + 'a,1,"voucher, gift",,9.5\n\nb,1\n,x,boleto,1,1\nc,1,boleto,1, 2\n',
        ),
        make_received_file(2, "raw_order_payments", "order_id,payment_value\r\nd,3"),
    ]
    files_df = read_table(spark, marketplace(export_files=files), "export_files")
    ingestion = PaymentIngestion(spark, str(tmp_path))
    for batch_df in (files_df.filter(col("file_id") == 1), files_df, files_df):
        ingestion.load(batch_df)
    assert collect_rows(ingestion.payments()) == [
        (1, 1, "a", 1, "voucher, gift", None, 9.5)
    ]
    assert_same_rows(
        collect_rows(ingestion.quarantine()),
        [
            (1, 2, "bad_field_count", "b,1"),
            (1, 3, "missing_order_id", ",x,boleto,1,1"),
            (1, 4, "bad_number", "c,1,boleto,1, 2"),
            (2, 1, "bad_header", "d,3"),
        ],
    )
