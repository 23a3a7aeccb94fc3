"""Tests for StoredTable writes and commits, and for resolving output and checkpoint directories."""

from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import raise_error

from lanescope.sources import files
from lanescope.sources.stored_table import StoredTable
from lanescope.sources.workspace import resolve_output_dir, ensure_checkpoint_dir
from tests.support import assert_same_rows, make_df

SCHEMA = "t int, k string"


def test_overwrite_append_and_replace_partitions(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), partition_by=["t"])
    table.overwrite(make_df(spark, SCHEMA, [(1, "gone")]))
    table.overwrite(
        make_df(
            spark, SCHEMA, [(1, "01"), (2, "02"), (21, "21"), (3, "03"), (None, "04")]
        )
    )
    table.append(make_df(spark, SCHEMA, [(1, "05"), (3, "06")]))
    snapshot_df = table.read()
    table.replace_partitions(make_df(spark, SCHEMA, [(1, "07")]), [(1,), (2,)])
    assert_same_rows(
        table.read(), [(1, "07"), (21, "21"), (3, "03"), (3, "06"), (None, "04")]
    )
    assert snapshot_df.count() == 7
    assert_same_rows(
        spark.read.parquet(*table.unused_folders()).select("k"),
        [("gone",), ("01",), ("02",), ("05",)],
    )
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(str(tmp_path))


def test_failed_write_leaves_data_and_commit_metadata_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.overwrite(make_df(spark, SCHEMA, [(1, "kept")]), batch_id=1)
    failing_df = table.read().withColumn(
        "k", raise_error("executor lost").cast("string")
    )
    with pytest.raises(Exception, match="executor lost"):
        table.overwrite(failing_df, batch_id=2)
    reopened_table = StoredTable(spark, str(tmp_path))
    assert reopened_table.note("batch_id") == 1
    assert_same_rows(reopened_table.read(), [(1, "kept")])


def test_reader_sees_new_commits_from_another_writer(spark, tmp_path):
    reader = StoredTable(spark, str(tmp_path))
    writer = StoredTable(spark, str(tmp_path))
    for years in ([1], [2, 3]):
        for year in years:
            writer.overwrite(make_df(spark, SCHEMA, [(year, "01")]))
        assert_same_rows(reader.read(), [(years[-1], "01")])


def test_empty_table_preserves_schema(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), partition_by=["t"])
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    table.overwrite(make_df(spark, SCHEMA, []))
    assert (
        table.read().dtypes == [("t", "int"), ("k", "string")]
        and table.read().count() == 0
    )


def test_commit_file_is_never_overwritten(spark, tmp_path):
    files.create_text(spark, str(tmp_path), "1.json", "première")
    with pytest.raises(FileExistsError):
        files.create_text(spark, str(tmp_path), "1.json", "second")
    assert files.list_names(spark, str(tmp_path)) == ["1.json"]
    assert files.read_text(spark, f"{tmp_path}/1.json") == "première"


def test_default_output_dir_is_unique_and_under_checkpoint_dir(spark):
    first_dir = resolve_output_dir(spark, None)
    second_dir = resolve_output_dir(spark, None)
    assert first_dir != second_dir and first_dir.startswith(
        ensure_checkpoint_dir(spark)
    )


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
