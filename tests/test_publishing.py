"""End-to-end tests from CSV inputs to CSV reports, on a dataset small enough to verify by hand."""

import csv
import logging
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from lanescope import cli
from lanescope.operators.countries import build_country_code_lookup
from lanescope.plans.guards import EmptyStageError, check_stages
from lanescope.plans.publishing import (
    export_importer_extracts,
    publish_from_paths,
    report_bundle,
)
from lanescope.plans.reports import bloc_summary, exposure_by_origin, trade_subset
from lanescope.sources.tables import read_input_table
from lanescope.sources.text_lines import read_lines
from tests.made_up import make_edge_case_tables
from tests.support import assert_same_rows, run_spec_query, write_tables

# Synthetic inputs. The importers use real ISO3 codes only so that the default bloc membership applies.
INPUT_CSVS = {
    "countries": """country_code,country_name,country_iso2,country_iso3
1,Alpha,NA,AAA
2,Beta,BB,BEL
3,"Beta, old",BB,BEL
4,Gamma,,NOR
5,Delta,DD,DDD
""",
    "risk_list": """Country,Good,Child_Labor,Forced_Labor,Forced_Child_Labor
Alpha,Garments,,X,
ALPHA!,Garments,,X,
NA,Gloves,,,X
Alpha,Gold,,X,
Alpha,Coffee,,X,
Alpha,Textiles,,X,
Alpha,Unmapped,,X,
Alpha,Toys,X,,
Gamma,Gold,,X,
Nowhere,Gold,,X,""".replace(
        "\n", "\r\n"
    ),
    "good_codes": """\N{BYTE ORDER MARK}Good,HTS_code_US
garments,61
Gloves,6116.91
Gold,7108
Coffee,0901
Textiles,50-63
Toys,9503
""",
    "trade_flows": """t,i,j,k,v,q,note
2024,1,2,610910,10.000,      2.000,plain match
2024,1,3,610910,5.000,0.500,second code of the importer
2024,1,2,611691,1.000,         NA,two goods and no weight
2024,1,2,090111,7.000,3.500,missed without its leading zero
2024,1,2,071080,2.000,9.000,taken for gold without its leading zero
2024,1,4,710812,20.000,0.001,EFTA importer
2024,4,2,710812,3.000,0.002,EFTA exporter
2024,1,5,610910,4.000,1.000,not a member
2023,1,2,610910,99.000,99.000,other year
2024,1,9,610910,99.000,99.000,unknown importer
2024,1,2,950300,99.000,99.000,child labor only
2024,1,2,520100,99.000,99.000,inside a range
""",
}

EXPECTED_REPORTS = {
    "subset",
    "by_origin",
    "summary",
    "eu_bloc",
    "eea_bloc",
    "eu_bloc_summary",
    "eea_bloc_summary",
    "eu_bloc_top_products",
    "eea_bloc_top_products",
}


@pytest.fixture
def locations(tmp_path):
    for name, text in INPUT_CSVS.items():
        (tmp_path / f"{name}.csv").write_bytes(text.encode())
    return {name: str(tmp_path / f"{name}.csv") for name in INPUT_CSVS}


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.fixture
def report_command(command, locations, tmp_path):
    input_args = [
        f"--{name.replace('_', '-')}={path}" for name, path in locations.items()
    ]
    return lambda *options: command(
        "report", *input_args, "--output", tmp_path / "out", *options
    )


def read_data_lines(report_dir: Path) -> list[str]:
    return [
        line
        for part in sorted(report_dir.glob("part-*"))
        for line in part.read_text().splitlines()[1:]
    ]


@pytest.mark.parametrize("validate", [False, True])
def test_reports_match_hand_computed_values(
    spark, locations, tmp_path, caplog, validate
):
    out = tmp_path / "out"
    with caplog.at_level(logging.WARNING, "lanescope"):
        publish_from_paths(spark, locations, str(out), validate=validate)
    assert "'Nowhere'" in caplog.text
    assert {report_dir.name for report_dir in out.iterdir()} == EXPECTED_REPORTS
    assert read_data_lines(out / "by_origin") == [
        'BEL,AAA,Garments,61,"16,000",2,False',
        'BEL,AAA,Coffee,0901,"7,000",4,False',
        'BEL,NOR,Gold,7108,"3,000",0,True',
        'BEL,AAA,Gloves,611691,"1,000",0,False',
        'NOR,AAA,Gold,7108,"20,000",0,False',
    ]
    assert read_data_lines(out / "summary") == [
        'BEL,"27,000",6,Garments,"16,000"',
        'NOR,"20,000",0,Gold,"20,000"',
    ]
    assert read_data_lines(out / "eu_bloc_summary") == [
        'EU,"27,000",6,Garments,"16,000",2'
    ]
    assert read_data_lines(out / "eea_bloc_summary") == [
        'EEA,"47,000",6,Gold,"23,000",0'
    ]
    subset = read_data_lines(out / "subset")
    assert len(subset) == 12 and sum("Garments" in line for line in subset) == 8
    assert subset[0] == '2024,1,2,090111,"7,000",4,AAA,BEL,exporter,AAA,Coffee,0901'
    assert subset[9] == '2024,1,2,611691,"1,000",,AAA,BEL,exporter,AAA,Gloves,611691'


@pytest.mark.parametrize("validate", [False, True])
@pytest.mark.parametrize(
    "line", ["1,Alpha,NA,AAA", "7,Alpha,QQ,QQQ\n1,Other,ZZ,ZZZ", "9,Nine,NN,"]
)
def test_country_csv_keeps_last_duplicate_and_skips_incomplete_rows(
    spark, locations, tmp_path, validate, line
):
    Path(locations["countries"]).write_text(
        INPUT_CSVS["countries"].replace("\n", f"\n{line}\n", 1)
    )
    out = tmp_path / "out"
    publish_from_paths(spark, locations, str(out), validate=validate)
    assert read_data_lines(out / "summary") == [
        'BEL,"27,000",6,Garments,"16,000"',
        'NOR,"20,000",0,Gold,"20,000"',
    ]
    assert len(read_data_lines(out / "subset")) == 12


def test_parquet_country_table_is_deduplicated_by_code(spark, tmp_path):
    rows = [(1, "Alpha", "AA", iso3) for iso3 in ("AAA", "ZZZ", "AAA", None)]
    rows += [(2, "Beta", "", ""), (None, "", "", "XXX")]
    path = write_tables(tmp_path, {"countries": rows}) + "/countries.parquet"
    assert_same_rows(
        build_country_code_lookup(read_input_table(spark, path, "countries")),
        [(1, "ZZZ")],
    )


@pytest.mark.parametrize(
    "record",
    ['2024,1,2,"610910 see\nnote",10.000,2.000,', '2024,1,2,610910,10,2,"see\nnote"'],
)
def test_quoted_newline_requires_multi_line_option(spark, tmp_path, record):
    path = tmp_path / "flows.csv"
    path.write_text(f"t,i,j,k,v,q,note\n{record}\n")
    flows_df = read_input_table(spark, str(path), "trade_flows", multi_line=True)
    assert_same_rows(
        flows_df.selectExpr("t", "left(k, 6)", "v", "q"), [(2024, "610910", 10, 2)]
    )
    with pytest.raises(SparkRuntimeException, match="multi_line"):
        read_input_table(spark, str(path), "trade_flows").filter("t = 2024").select(
            "v"
        ).collect()


def test_legacy_flag_reproduces_legacy_results(report_command, tmp_path, capsys):
    assert report_command("--legacy") == 0
    assert read_data_lines(tmp_path / "out/eu_bloc_summary") == [
        'EU,"42,000",12,Gold,"25,000",9'
    ]
    assert read_data_lines(tmp_path / "out/eea_bloc_summary") == [
        'EEA,"42,000",12,Gold,"25,000",9'
    ]
    assert "42,000" in capsys.readouterr().out


def test_rerun_overwrites_reports_and_preserves_other_files(report_command, tmp_path):
    assert report_command("--year", 2023) == 0
    assert read_data_lines(tmp_path / "out/eu_bloc_top_products") == [
        'Garments,"99,000",99'
    ]
    (tmp_path / "out/notes.txt").write_text("kept")
    assert (
        report_command(
            "--expand-ranges", "--top", 2, "--flags", "child_labor", "forced_labor"
        )
        == 0
    )
    assert read_data_lines(tmp_path / "out/eu_bloc_top_products") == [
        'Textiles,"115,000",102',
        'Toys,"99,000",99',
    ]
    assert (tmp_path / "out/notes.txt").read_text() == "kept"


def test_cli_reports_empty_stage_error(report_command, tmp_path, capsys):
    assert report_command("--year", 1999) == 1
    assert "subset" in capsys.readouterr().err and not (tmp_path / "out").exists()


def test_report_dir_with_unrelated_files_is_not_overwritten(
    report_command, tmp_path, capsys
):
    (tmp_path / "out/summary").mkdir(parents=True)
    (tmp_path / "out/summary/thesis.txt").write_text("kept")
    assert report_command() == 1
    assert (
        "thesis.txt" in capsys.readouterr().err
        and (tmp_path / "out/summary/thesis.txt").read_text() == "kept"
    )


def test_cli_lists_and_runs_jobs_by_name(spark, command, awkward_dir, tmp_path, capsys):
    assert command("list") == 0 and "importer_summary" in capsys.readouterr().out
    assert command("run", "risk_rules", awkward_dir, "--year", 2023) == 2
    assert (
        command(
            "run",
            "importer_summary",
            awkward_dir,
            "--year",
            2024,
            "--save",
            tmp_path / "saved",
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "saved")),
        run_spec_query(awkward_dir, "importer_summary"),
    )


@pytest.mark.parametrize(
    ("stage", "replaced", "single_job"),
    [
        (
            "origins",
            {"risk_list": [("Nowhere", "Gold", None, "X", None)]},
            trade_subset,
        ),
        ("mapped_goods", {"good_codes": []}, exposure_by_origin),
        ("subset", {"trade_flows": []}, trade_subset),
        ("scoped_matches", {"bloc_members": [("EU", "YYY")]}, exposure_by_origin),
    ],
)
def test_empty_stage_fails_job_before_writing_output(
    spark, tmp_path, stage, replaced, single_job
):
    data_dir = write_tables(tmp_path / "data", {**make_edge_case_tables(), **replaced})
    for run in (
        lambda: report_bundle(spark, data_dir, str(tmp_path / "out")),
        lambda: single_job(spark, data_dir),
    ):
        with pytest.raises(EmptyStageError) as exc_info:
            run()
        assert exc_info.value.stage == stage
    assert not (tmp_path / "out").exists()
    assert (stage, 0, False) in check_stages(spark, data_dir).collect()


def test_bloc_without_exposure_gets_headers_and_zero_summary_row(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {**make_edge_case_tables(), "bloc_members": [("EFTA", "GGG")]}
    )
    assert ("EU", 0, 0, "", 0, 0) in bloc_summary(spark, data_dir).collect()
    assert_same_rows(
        report_bundle(spark, data_dir), run_spec_query(data_dir, "report_bundle")
    )


def test_extracts_are_sorted_and_overwrite_previous_run(
    spark, sample_dir, awkward_dir, tmp_path, many_partitions
):
    export_importer_extracts(spark, sample_dir, str(tmp_path))
    export_importer_extracts(spark, awkward_dir, str(tmp_path))
    subset = run_spec_query(awkward_dir, "trade_subset").sort_by("row_no").to_pylist()
    partition_dirs = {
        path.name.split("=")[1]: path for path in (tmp_path / "extracts").glob("*=*")
    }
    assert partition_dirs.keys() == {"BBB", "EEE", "GGG"}
    columns = ["importer_iso3", "exporter_iso3", "good", "hs_code", "j", "k"]
    for importer, partition_dir in partition_dirs.items():
        actual = []
        for part in sorted(partition_dir.glob("part-*")):
            with part.open(newline="", encoding="utf-8") as csv_file:
                actual += [
                    [row[name] for name in columns] for row in csv.DictReader(csv_file)
                ]
        assert actual == [
            [str(row[name]) for name in columns]
            for row in subset
            if row["importer_iso3"] == importer
        ]


def test_line_numbers_are_contiguous_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "1000")
    lines = {
        name: [f"{name} {number}\r" if number % 7 else "" for number in range(900)]
        for name in ("a", "b")
    }
    for name, texts in lines.items():
        (tmp_path / name).write_bytes("\n".join(texts).encode())
    lines_df = read_lines(spark, str(tmp_path)).selectExpr(
        "right(file_name, 1)", "line_no", "line_text"
    )
    assert_same_rows(
        lines_df,
        [
            (name, *line)
            for name, texts in lines.items()
            for line in enumerate(texts, 1)
        ],
    )


def test_integer_product_codes_are_zero_padded(spark, tmp_path):
    path = str(tmp_path / "flows.parquet")
    columns = {
        "t": [2024] * 3,
        "i": [1] * 3,
        "j": [2] * 3,
        "k": [71080, 61091000, None],
        "v": [1.001] * 3,
    }
    pq.write_table(pa.table({**columns, "q": [float("nan"), 0.5, None]}), path)
    expected = [
        (k, Decimal("1.001"), q)
        for k, q in (("071080", None), ("61091000", Decimal("0.5")), (None, None))
    ]
    assert_same_rows(
        read_input_table(spark, path, "trade_flows").select("k", "v", "q"), expected
    )
