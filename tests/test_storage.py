"""Tests for stored tables, scratch space and parallel job execution."""

from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from ordermill.session import run_in_parallel
from ordermill.sources import files, scratch
from ordermill.sources.stored_table import StoredTable
from ordermill.sources.tables import MissingRelations
from tests.comparing import assert_same_rows, collect_rows

SCHEMA = "key string, value int"


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(list(pairs), SCHEMA).coalesce(1)


def test_read_before_first_write_is_empty_with_schema_and_raises_without(
    spark, tmp_path
):
    empty_df = StoredTable(spark, tmp_path, SCHEMA).read()
    assert empty_df.columns == ["key", "value"] and empty_df.isEmpty()
    with pytest.raises(MissingRelations):
        StoredTable(spark, tmp_path).read()


def test_reader_keeps_snapshot_when_table_is_replaced(spark, tmp_path, rows):
    table = StoredTable(spark, tmp_path)
    first_version = table.replace(rows(("a", 1)))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("key", "value + 1 AS value"))
    assert collect_rows(snapshot_df) == [("a", 1)] and collect_rows(table.read()) == [
        ("a", 2)
    ]
    assert table.superseded() == [first_version]


def test_failed_write_leaves_table_unchanged(spark, tmp_path, rows):
    table = StoredTable(spark, tmp_path, SCHEMA)
    table.replace(rows(("a", 1)))
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.replace(
            spark.range(80).selectExpr(
                "'b' AS key", "if(id < 79, 0, raise_error('disk full')) AS value"
            )
        )
    assert collect_rows(table.read()) == [("a", 1)]
    table.add(rows(("c", 3)))
    assert_same_rows(collect_rows(table.read()), [("a", 1), ("c", 3)])


def test_add_upserts_by_key_across_compactions(spark, tmp_path, rows):
    table = StoredTable(spark, tmp_path, SCHEMA, ["key"], compact_after=3)
    expected = {}
    for value, keys in enumerate(
        [("a", "b", None), ("a",), (None, "c"), (), ("b", "c"), ("c",)]
    ):
        changes = dict.fromkeys(keys, value)
        table.add(rows(*changes.items()))
        expected |= changes
        assert_same_rows(collect_rows(table.read()), list(expected.items()))
    assert len(table.superseded()) == 4


def test_small_upserts_do_not_rewrite_large_base_version(spark, tmp_path, rows):
    table = StoredTable(spark, tmp_path, SCHEMA, ["key"], compact_after=2)
    base_version = table.replace(
        spark.range(20_000).selectExpr(
            "if(id = 0, 'a', md5(string(id))) AS key", "0 AS value"
        )
    )
    for value, key in enumerate("abacb", 1):
        table.add(rows((key, value)))
    assert (
        base_version not in table.superseded()
        and len(table.versions()) - len(table.superseded()) == 2
    )
    assert_same_rows(
        collect_rows(table.read().filter("length(key) = 1")),
        [("a", 3), ("b", 5), ("c", 4)],
    )


def test_release_deletes_only_scratch_files(spark, rows, tmp_path):
    rows(("a", 1)).write.parquet(str(tmp_path / "own"))
    dfs = scratch.materialize(rows(("b", 2))), spark.read.parquet(str(tmp_path / "own"))
    scratch.release(*dfs)
    assert [files.exists(spark, df.inputFiles()[0]) for df in dfs] == [False, True]


def test_temporary_steps_deletes_only_files_materialized_inside_block(spark, rows):
    outer_df = scratch.materialize(rows(("a", 1)))
    with scratch.temporary_steps():
        temp_file = scratch.materialize(outer_df).inputFiles()[0]
        assert files.exists(spark, temp_file)
    assert not files.exists(spark, temp_file)
    assert collect_rows(scratch.materialize(outer_df)) == [("a", 1)]


def mock_cluster_session(conf: dict) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    assert scratch.scratch_root(
        mock_cluster_session({"spark.checkpoint.dir": "hdfs:///work/"})
    ).startswith("hdfs:///work/o")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_root(mock_cluster_session({}))


def test_release_scratch_preserves_other_files_in_shared_directory(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "_shared_folder", lambda _: str(tmp_path))
    (tmp_path / "another job").touch()
    assert collect_rows(scratch.materialize(rows(("a", 1)))) == [("a", 1)]
    assert len(list(tmp_path.iterdir())) == 2
    scratch.release_scratch(spark)
    assert [path.name for path in tmp_path.iterdir()] == ["another job"]


def test_run_in_parallel_skips_pending_jobs_after_failure(spark):
    started_jobs = []

    def run_job(number: int) -> float:
        started_jobs.append(number)
        return 1 / number

    assert run_in_parallel(spark, run_job, [1, 2, 4]) == [1, 0.5, 0.25]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, run_job, [5, 0, 6], parallel_jobs=1)
    assert started_jobs[3:] == [5, 0]
