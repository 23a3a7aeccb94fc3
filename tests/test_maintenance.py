"""Tests for stored tables under reruns, incremental batches and interrupted runs."""

from decimal import Decimal

import pytest

from lanescope import Screening
from lanescope.catalog import get_all_jobs
from lanescope.maintenance.adoption import adopt_new_release
from lanescope.maintenance.loading import (
    clean_trade_flows,
    load_lookup_files,
    load_trade_files,
)
from lanescope.maintenance.stored_exposure import (
    backfill,
    finished_years,
    materialize_years,
)
from lanescope.plans.guards import EmptyStageError
from lanescope.sources.deliveries import LOOKUP_FILES
from lanescope.sources.schemas import SCHEMAS
from lanescope.sources.stored_table import StoredTable
from tests.made_up import make_edge_case_tables
from tests.support import (
    Stopped,
    append_parquet_file,
    assert_same_rows,
    collect_sorted_rows,
    run_spec_query,
    stop_at_commit,
    write_tables,
)


@pytest.mark.parametrize(
    "name",
    [
        "clean_trade_flows",
        "quarantine_trade_lines",
        "reload_delivered_slices",
        "backfill_exposure_years",
    ],
)
def test_rerun_is_idempotent(spark, awkward_dir, tmp_path, name):
    get_all_jobs()[name](spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        get_all_jobs()[name](spark, awkward_dir, str(tmp_path)),
        run_spec_query(awkward_dir, name),
    )


@pytest.mark.parametrize(
    "name", ["merge_flow_revisions", "flow_version_history", "refresh_exposure"]
)
def test_handles_out_of_order_and_duplicate_revisions(
    spark, awkward_dir, tmp_path, many_partitions, name
):
    tables = make_edge_case_tables()
    newest_first = sorted(
        tables["flow_revisions"], key=lambda revision: revision[1], reverse=True
    )
    output_dir = str(tmp_path / "out")
    batches = [newest_first[:500], newest_first[400:]]
    for batch_index, batch in enumerate([*batches, batches[-1]]):
        data_dir = write_tables(
            tmp_path / str(batch_index), {**tables, "flow_revisions": batch}
        )
        result = get_all_jobs()[name](spark, data_dir, output_dir)
        assert_same_rows(
            result, run_spec_query(awkward_dir if batch_index else data_dir, name)
        )


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("merge_flow_revisions", "merged_flows"),
        ("reload_delivered_slices", "flow_store"),
    ],
)
def test_interrupted_update_leaves_table_unchanged_and_rerun_completes_it(
    spark, awkward_dir, tmp_path, name, table
):
    job = get_all_jobs()[name]
    output_dir = str(tmp_path / "out")
    no_updates_dir = write_tables(
        tmp_path / "quiet",
        {**make_edge_case_tables(), "flow_revisions": [], "trade_lines": []},
    )
    assert_same_rows(
        job(spark, no_updates_dir, output_dir), run_spec_query(no_updates_dir, name)
    )
    stored_table = StoredTable(spark, f"{output_dir}/{table}")
    rows_before = collect_sorted_rows(stored_table.read())
    with stop_at_commit(1), pytest.raises(Stopped):
        job(spark, awkward_dir, output_dir)
    assert collect_sorted_rows(stored_table.read()) == rows_before
    assert_same_rows(
        job(spark, awkward_dir, output_dir), run_spec_query(awkward_dir, name)
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("merge_flow_revisions", "merged_flows"),
        ("flow_version_history", "flow_history"),
        ("reload_delivered_slices", "flow_store"),
    ],
)
def test_single_exporter_batch_rewrites_only_its_partition(
    spark, awkward_dir, tmp_path, name, table
):
    tables = make_edge_case_tables()
    output_dir = str(tmp_path / "out")
    get_all_jobs()[name](spark, awkward_dir, output_dir, buckets=5)
    stored_table = StoredTable(spark, f"{output_dir}/{table}")
    files_before = set(stored_table.read().inputFiles())
    ((bucket,),) = (
        stored_table.read().filter("i = 4").select("bucket").distinct().collect()
    )

    published_at = max(revision[1] for revision in tables["flow_revisions"])
    batch = {
        "flow_revisions": [
            (
                10_000,
                published_at,
                published_at,
                "upsert",
                2024,
                4,
                2,
                "424242",
                Decimal(1),
                None,
            )
        ],
        "trade_lines": [
            ("new.csv", 1, "t,i,j,k,v,q"),
            ("new.csv", 2, "2024,4,2,424242,1,"),
        ],
    }
    get_all_jobs()[name](
        spark, write_tables(tmp_path / "batch", {**tables, **batch}), output_dir
    )
    changed_partitions = {
        tuple(path.split("/")[-3:-1])
        for path in files_before ^ set(stored_table.read().inputFiles())
    }
    assert (
        changed_partitions == {("t=2024", f"bucket={bucket}")}
        and sum("/t=2024/" in path for path in files_before) > 1
    )
    assert stored_table.read().filter("k = '424242'").count() == 1


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("clean_trade_flows", "clean_flows"),
        ("quarantine_trade_lines", "quarantined_lines"),
        ("load_lookup_files", "countries"),
    ],
)
def test_plain_parquet_reader_sees_no_duplicates_after_rerun(
    spark, awkward_dir, tmp_path, name, table
):
    rows_per_run = []
    for _ in range(2):
        get_all_jobs()[name](spark, awkward_dir, str(tmp_path))
        rows_per_run.append(
            collect_sorted_rows(spark.read.parquet(f"{tmp_path}/{table}"))
        )
    assert rows_per_run[0] == rows_per_run[1] != []


def test_release_is_published_only_if_guards_pass_and_adoption_can_be_retried(
    spark, awkward_dir, tmp_path
):
    tables = make_edge_case_tables()
    output_dir = tmp_path / "out"
    lines_without_goods = [
        line
        for line in tables["lookup_lines"]
        if line[0] != "good_codes.csv" or line[1] == 1
    ]
    with pytest.raises(EmptyStageError):
        adopt_new_release(
            spark,
            write_tables(
                tmp_path / "bad", {**tables, "lookup_lines": lines_without_goods}
            ),
            str(output_dir),
        )
    assert {folder.name for folder in output_dir.iterdir()} == {
        "quarantined_lines",
        "unresolved_countries",
    }

    adopt_new_release(spark, awkward_dir, str(output_dir))
    assert len(list(output_dir.glob("[!_]*"))) == 12
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/quarantined_lines"),
        run_spec_query(awkward_dir, "quarantine_trade_lines"),
    )
    changes_df = spark.read.parquet(f"{output_dir}/changes")
    assert_same_rows(changes_df, run_spec_query(awkward_dir, "adopt_new_release"))
    final_step_rows = changes_df.filter(
        "step_no = 4 AND total_value_usd != 0"
    ).collect()
    summary_df = spark.read.csv(
        f"{output_dir}/summary", header=True, escape='"'
    ).select("importer_iso3", "total_value_usd")
    assert_same_rows(
        summary_df,
        [(row.importer_iso3, f"{row.total_value_usd:,}") for row in final_step_rows],
    )


def test_only_new_files_are_loaded(spark, tmp_path):
    lines = make_edge_case_tables()["trade_lines"]
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "out")
    append_parquet_file(
        data_dir, "trade_lines", [line for line in lines if line[0] == "plain.csv"]
    )
    load_trade_files(spark, data_dir, output_dir)
    append_parquet_file(
        data_dir, "trade_lines", [line for line in lines if line[0] != "plain.csv"]
    )
    for _ in range(2):
        assert_same_rows(
            load_trade_files(spark, data_dir, output_dir),
            run_spec_query(data_dir, "load_trade_files"),
        )


def test_lookup_files_are_loaded_as_typed_tables(spark, awkward_dir, tmp_path):
    load_lookup_files(spark, awkward_dir, str(tmp_path))
    tables = {name: spark.read.parquet(f"{tmp_path}/{name}") for name in LOOKUP_FILES}
    for name, df in tables.items():
        assert df.drop("line_no").schema == SCHEMAS[name]
    assert (5, 'Delta "League"', "NA", "DDD", 6) in collect_sorted_rows(
        tables["countries"]
    )
    assert {('Coffee, "green"', "0901"), ("Gold", "7108 ")} <= set(
        collect_sorted_rows(tables["good_codes"].drop("line_no"))
    )


def test_clean_flows_are_partitioned_by_year(spark, awkward_dir, tmp_path):
    files_df = (
        clean_trade_flows(spark, awkward_dir, str(tmp_path))
        .filter("t = 2023")
        .selectExpr("input_file_name()")
    )
    paths = {path for path, in files_df.collect()}
    assert paths and all("/t=2023/" in path for path in paths)


def test_backfill_resumes_unfinished_years_and_can_recompute_one_year(
    spark, awkward_dir, tmp_path
):
    table = StoredTable(spark, str(tmp_path), partition_by=["t"])
    screening = Screening.of(spark, awkward_dir)
    with stop_at_commit(2), pytest.raises(Stopped):
        backfill(table, screening, years_per_pass=4)
    assert finished_years(table) == list(range(2016, 2020))
    assert backfill(table, screening) == list(range(2020, 2026))
    expected = collect_sorted_rows(
        run_spec_query(awkward_dir, "backfill_exposure_years")
    )
    assert collect_sorted_rows(table.read()) == expected

    files_before = set(table.read().inputFiles())
    materialize_years(
        table, Screening.of(spark, awkward_dir, marker="nothing is flagged"), [2023]
    )
    assert collect_sorted_rows(table.read()) == [
        row for row in expected if row[0] != 2023
    ]
    assert set(table.read().inputFiles()) == {
        path for path in files_before if "/t=2023/" not in path
    }
    assert backfill(table, screening) == []
