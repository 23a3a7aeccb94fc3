"""Test streaming jobs with small micro-batches, late files, and failures between writing and committing a batch."""

import pytest
from pyspark.errors import StreamingQueryException

from lanescope import Screening
from lanescope.catalog import get_all_jobs
from lanescope.sources.stored_table import StoredTable
from lanescope.streaming.alerts import watch_for_new_lanes
from lanescope.streaming.feed import track_bursts
from lanescope.streaming.revised_exposure import track_revised_exposure
from lanescope.streaming.runner import read_stream
from tests.made_up import make_edge_case_tables
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    collect_sorted_rows,
    run_spec_query,
    stop_at_commit,
    write_tables,
)

SOURCE_TABLE_BY_JOB = {
    "stream_trade_subset": "trade_flows",
    "stream_importer_summary": "trade_flows",
    "stream_revision_intake": "flow_revisions",
    "stream_revised_exposure": "flow_revisions",
    "stream_daily_revisions": "flow_revisions",
    "stream_revision_bursts": "flow_revisions",
    "stream_new_lane_alerts": "flow_revisions",
}


@pytest.fixture(autouse=True)
def frequent_compaction(monkeypatch):
    """Compact the log every second batch, so that both appends and compactions are interrupted and replayed."""
    monkeypatch.setattr("lanescope.streaming.runner.BATCHES_PER_COMPACTION", 2)


@pytest.mark.parametrize("name", SOURCE_TABLE_BY_JOB)
def test_restart_and_batch_replay_are_idempotent(spark, tmp_path, name):
    tables = make_edge_case_tables()
    source = SOURCE_TABLE_BY_JOB[name]
    data_dir = write_tables(tmp_path / "data", {**tables, source: tables[source][::3]})
    output = tmp_path / "out"
    assert_same_rows(
        get_all_jobs()[name](spark, data_dir, str(output)),
        run_spec_query(data_dir, name),
    )

    # Delete the commit marker to simulate a crash right after the batch wrote its output.
    (commits_dir,) = output.glob("_checkpoints/*/commits")
    (commits_dir / "0").unlink()
    (commits_dir / ".0.crc").unlink(missing_ok=True)
    append_parquet_file(data_dir, source, tables[source][1::3])
    append_parquet_file(data_dir, source, tables[source][2::3])
    assert_same_rows(
        get_all_jobs()[name](spark, data_dir, str(output)),
        run_spec_query(data_dir, name),
    )


@pytest.mark.parametrize("name", ["stream_revision_intake", "stream_revised_exposure"])
def test_recovers_from_failure_between_table_commits(spark, tmp_path, name):
    tables = make_edge_case_tables()
    job = get_all_jobs()[name]
    data_dir = write_tables(
        tmp_path / "data", {**tables, "flow_revisions": tables["flow_revisions"][:300]}
    )
    output = str(tmp_path / "out")
    job(spark, data_dir, output)
    append_parquet_file(data_dir, "flow_revisions", tables["flow_revisions"][300:])
    with stop_at_commit(2), pytest.raises(StreamingQueryException, match="Stopped"):
        job(spark, data_dir, output)
    assert_same_rows(job(spark, data_dir, output), run_spec_query(data_dir, name))


@pytest.mark.parametrize("name", ["stream_daily_revisions", "stream_revision_bursts"])
def test_batch_rewrites_only_affected_partition(spark, tmp_path, name):
    tables = make_edge_case_tables()
    output = str(tmp_path / "out")
    data_dir = write_tables(tmp_path / "data", tables)
    initial_files = set(get_all_jobs()[name](spark, data_dir, output).inputFiles())
    timestamp = tables["flow_revisions"][0][1]
    append_parquet_file(
        data_dir,
        "flow_revisions",
        [(10_000, timestamp, timestamp, "delete", 2024, 1, 2, "61", None, None)],
    )
    result_df = get_all_jobs()[name](spark, data_dir, output)
    assert_same_rows(result_df, run_spec_query(data_dir, name))
    assert (
        len(initial_files) > 1 and len(initial_files - set(result_df.inputFiles())) == 1
    )


def test_compacted_ledger_has_one_row_per_key(spark, tmp_path):
    tables = make_edge_case_tables()
    output = str(tmp_path / "out")
    data_dir = write_tables(tmp_path / "data", tables, files=2)
    revisions_df = read_stream(spark, data_dir, "flow_revisions", files_per_batch=1)
    result_df = track_revised_exposure(
        revisions_df, Screening.of(spark, data_dir), output
    ).catch_up()
    assert_same_rows(result_df, run_spec_query(data_dir, "stream_revised_exposure"))
    keys = collect_sorted_rows(
        StoredTable(spark, f"{output}/ledger").read().select("t", "i", "j", "k")
    )
    assert len(keys) == len(set(keys)) > 0


def test_watermark_bounds_deduplication_state_for_in_order_input(spark, tmp_path):
    revisions = sorted(
        make_edge_case_tables()["flow_revisions"], key=lambda revision: revision[2]
    )
    data_dir = str(tmp_path / "data")
    output = str(tmp_path / "out")
    for batch in (revisions[:700], revisions[700:] + revisions[:50]):
        append_parquet_file(data_dir, "flow_revisions", batch)
        revisions_df = read_stream(spark, data_dir, "flow_revisions").withWatermark(
            "received_at", "1 hour"
        )
        stream = track_bursts(revisions_df, output)
        query = stream.start(availableNow=True)
        query.awaitTermination()
    assert_same_rows(
        stream.result(), run_spec_query(data_dir, "stream_revision_bursts")
    )
    state_row_counts = {
        op.operatorName: op.numRowsTotal for op in query.lastProgress.stateOperators
    }
    assert state_row_counts["dedupe"] < 20


def test_out_of_order_files_do_not_duplicate_lane_alerts(spark, awkward_dir, tmp_path):
    revisions_df = read_stream(spark, awkward_dir, "flow_revisions", files_per_batch=1)
    stream = watch_for_new_lanes(
        revisions_df, Screening.of(spark, awkward_dir), str(tmp_path)
    )
    original_conf = dict(spark.conf.getAll)
    query = stream.start(availableNow=True)
    query.awaitTermination()
    assert len(query.recentProgress) == 3 and dict(spark.conf.getAll) == original_conf

    expected = run_spec_query(awkward_dir, "stream_new_lane_alerts")
    assert_same_rows(stream.result().select(*expected.column_names), expected)
    alerts_df = StoredTable(spark, f"{tmp_path}/alerts").read()
    key_cols = ["exporter_iso3", "importer_iso3", "k"]
    assert collect_sorted_rows(
        alerts_df.filter("NOT is_correction").select(*key_cols)
    ) == collect_sorted_rows(expected.select(key_cols))
