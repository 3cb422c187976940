"""Test the CLI as a scheduler would invoke it."""

import pytest

from ordermill.cli import BAD_INPUT, CHECKS_FAILED, OK, execute, parse_arguments
from ordermill.registry import QUERIES
from tests.comparing import collect_rows
from tests.marketplaces import (
    make_clean_tables,
    item,
    order,
    update,
    write_export,
    write_table,
)


@pytest.fixture
def ordermill(spark, forget_catalog):
    """Return a CLI runner that clears the catalog before each command to simulate a new process."""

    def run(*args) -> int:
        forget_catalog()
        return execute(spark, parse_arguments(list(map(str, args))))

    return run


def test_pipeline_stages_run_as_separate_commands(spark, ordermill, tmp_path, capsys):
    export_dir = write_export(tmp_path / "export", make_clean_tables())
    warehouse_args = ("--warehouse", tmp_path / "warehouse")
    assert ordermill("build", "marts", *warehouse_args) == BAD_INPUT
    assert ordermill("load", "--export", export_dir, *warehouse_args) == OK
    assert ordermill("build", "marts", *warehouse_args) == OK
    assert ordermill("check", "declared", *warehouse_args) == OK
    assert ordermill("check", "raw", *warehouse_args) == CHECKS_FAILED
    assert (
        ordermill(
            "query", "run_summary", *warehouse_args, "--output", tmp_path / "summary"
        )
        == OK
    )
    assert collect_rows(spark.read.parquet(str(tmp_path / "summary"))) == [
        (3, 42.75, 2, 2)
    ]

    assert ordermill("refresh", "--export", export_dir, *warehouse_args) == OK
    assert "42.75" in capsys.readouterr().out
    assert ordermill("superseded", *warehouse_args) == OK
    assert len(capsys.readouterr().out.splitlines()) == 14


def test_logs_missing_input_file_name(ordermill, tmp_path, caplog):
    assert (
        ordermill(
            "refresh", "--export", tmp_path, "--warehouse", tmp_path / "warehouse"
        )
        == BAD_INPUT
    )
    assert ordermill("query", "stg_sellers", "--tables", tmp_path) == BAD_INPUT
    assert "raw_orders.csv" in caplog.text and "raw_sellers.parquet" in caplog.text


def test_prints_large_amounts_without_scientific_notation(
    ordermill, marketplace, capsys
):
    tables_dir = marketplace(raw_order_items=[item("a", 26816095.89)])
    assert ordermill("query", "stg_order_items", "--tables", tables_dir) == OK
    assert "26816095.89" in capsys.readouterr().out


def test_update_and_stream_commands_process_new_data(
    ordermill, marketplace, tmp_path, capsys
):
    tables_dir = marketplace(
        **make_clean_tables(), raw_order_updates=[update(1, 1, "a", status="canceled")]
    )
    assert (
        ordermill(
            "update",
            "orders",
            "--tables",
            tables_dir,
            "--location",
            tmp_path / "orders",
        )
        == OK
    )
    assert "canceled" in capsys.readouterr().out

    write_table(
        tmp_path / "raw_orders" / "first.parquet",
        "raw_orders",
        [order("a", "2024-07-14")],
    )
    assert (
        ordermill(
            "stream",
            "daily_orders",
            "--landing",
            tmp_path,
            "--location",
            tmp_path / "live",
        )
        == OK
    )
    assert "2024-07-14" in capsys.readouterr().out


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        parse_arguments(["query", "--help"])
    described = {
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if len(line.split()) > 3
    }
    assert described >= set(QUERIES)
