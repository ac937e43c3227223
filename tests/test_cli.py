"""Test the CLI end to end, from argument parsing to published tables."""

import shutil

import pytest

from tests.support import rows, write_data_dir
from tests.test_emissions import TABLES as WORKED_EXAMPLE
from yearloom.cli import main
from yearloom.plans.emissions.metrics import TOTAL
from yearloom.sources.outputs import OutputFolder
from yearloom.sources.tables import read_table

CASES_CSV = """\
"country","iso2","iso3","year","new_sp_m014","newrel_f65"
"Avel",NA,"AAA",1995,10,NA
"Avel",NA,"AAA",2020,1,2
"Borin, Upper","BB","BBB",1996,NA,4
"""


def run(spark, output_dir, *args):
    assert main([*map(str, args), "--output", str(output_dir)]) == 0
    return OutputFolder(spark, str(output_dir)).current()


@pytest.fixture
def returns_file(tmp_path):
    csv_path = tmp_path / "returns.csv"
    csv_path.write_text(CASES_CSV)
    return csv_path


def test_case_dashboard_accepts_csv_input(spark, returns_file, tmp_path, capsys):
    filter_args = "--sexes", "f", "--years", 1990, 2000
    snapshot = run(
        spark,
        tmp_path,
        "case-dashboard",
        "--csv",
        "--input",
        returns_file,
        *filter_args,
    )
    assert "1 rows, 5 columns" in capsys.readouterr().out
    assert rows(snapshot.read("series")) == [
        ("Avel", 1995, "m", 10, 13),
        ("Avel", 2020, "f", 2, 13),
        ("Avel", 2020, "m", 1, 13),
        ("Borin, Upper", 1996, "f", 4, 4),
    ]
    assert rows(snapshot.read("chart")) == [("Borin, Upper", 1996, "f", 4, 0, 4)]
    assert rows(snapshot.read("menus"), "value") == [
        ("Avel",),
        ("Borin, Upper",),
        ("f",),
        ("m",),
    ]


def test_tidy_cases_accepts_csv_input(spark, returns_file, tmp_path):
    snapshot = run(spark, tmp_path, "tidy-cases", "--csv", "--input", returns_file)
    assert rows(snapshot.read("tidy_cases"))[0] == ("Avel", 1995, 10, "sp", "m", "014")


def test_tidy_cases_accepts_exponents_and_newlines_but_rejects_fractions(
    spark, tmp_path, capsys
):
    csv_path = tmp_path / "returns.csv"
    command = ["tidy-cases", "--csv", "--multiline", "--input"]
    csv_path.write_text(
        'country,iso2,iso3,year,new_sp_m014\n"Upper\nBorin",,,1995,1e+05\n'
    )
    tidy_df = run(spark, tmp_path, *command, csv_path).read("tidy_cases")
    assert rows(tidy_df) == [("Upper\nBorin", 1995, 100_000, "sp", "m", "014")]
    csv_path.write_text("country,iso2,iso3,year,new_sp_m014\nAvel,,,1995,2.7\n")
    assert main([*command, str(csv_path), "--output", str(tmp_path)]) == 1
    assert "new_sp_m014 holds 2.7" in capsys.readouterr().err


@pytest.mark.parametrize(
    "command, published",
    [
        ("case-ingest", {"returns", "quarantine"}),
        ("case-totals --batches 1", {"totals", "files", "quarantine"}),
        ("indicator-panel", {"panel"}),
        (
            "emissions-dashboard --year 2020 --metric co2_per_capita",
            {"panel", "dashboard", "menus", "period"},
        ),
        (
            "case-view --sexes f --years 1990 2000",
            {"series", "menus", "chart", "preview"},
        ),
        ("match-cases", {"matched", "quarantine"}),
        ("exercise-catalog", {"exercises"}),
        ("pivot-series", {"pivot", "series"}),
        ("export-panel", {"panel_csv"}),
        ("merge-releases --batches 1 --compact", {"revised_panel"}),
        ("course-site", {"pages", "site"}),
        ("report week_topic_lists", {"week_topic_lists"}),
    ],
)
def test_commands_publish_expected_tables(
    spark, awkward_dir, tmp_path, command, published
):
    assert (
        set(run(spark, tmp_path, *command.split(), "--input", awkward_dir).parts)
        == published
    )


def test_import_csv_builds_data_directory(spark, tmp_path):
    csv_by_table = {
        "indicator_wide": f"economy,series,YR2020,YR2021\nAAA,{TOTAL.series},1e3,NA\n",
        "economies": "id,name,is_aggregate\nAAA,Avel,False\n",
    }
    for name, text in csv_by_table.items():
        (tmp_path / name).write_text(text)
        run(spark, tmp_path / "data", "import-csv", name, "--input", tmp_path / name)
    snapshot = run(
        spark, tmp_path / "output", "indicator-panel", "--input", tmp_path / "data"
    )
    assert rows(snapshot.read("panel")) == [("AAA", "Avel", "", "", 2020, 1000.0, None)]


def test_import_csv_requires_renaming_mismatched_columns(spark, tmp_path, capsys):
    (tmp_path / "in.csv").write_text("id,name,aggregate,region\nWLD,World,True,007\n")
    command = ["import-csv", "economies", "--input", str(tmp_path / "in.csv")]
    assert main([*command, "--output", str(tmp_path)]) == 1
    assert "lacks the columns ['is_aggregate']" in capsys.readouterr().err
    rename_args = "--rename aggregate is_aggregate --rename region region_code"
    run(spark, tmp_path, *command, *rename_args.split())
    imported_df = read_table(spark, str(tmp_path), "economies")
    assert rows(imported_df) == [("WLD", "World", True, "007", None)]


def test_lookup_import_deduplicates_rows_and_rejects_key_conflicts(
    spark, tmp_path, capsys
):
    command = ["import-csv", "region_labels", "--input", str(tmp_path / "in.csv")]
    (tmp_path / "in.csv").write_text("code,label\nR1,North\nR1,South\n")
    assert main([*command, "--output", str(tmp_path)]) == 1
    assert "shared_key: 2" in capsys.readouterr().err
    (tmp_path / "in.csv").write_text("code,label\nR1,North\nR1,North\n")
    run(spark, tmp_path, *command)
    assert rows(read_table(spark, str(tmp_path), "region_labels")) == [("R1", "North")]


def test_panel_load_reads_refreshed_extract(spark, tmp_path, capsys):
    data_dir = write_data_dir(tmp_path / "data", WORKED_EXAMPLE)
    import_dir = tmp_path / "stored"
    csv_path = tmp_path / "download.csv"
    csv_path.write_text(
        f"economy,series,YR2030\nAAA,{TOTAL.series},7\nNEW,{TOTAL.series},1\n"
    )
    run(spark, import_dir, "refresh", "indicator_wide", csv_path, "--input", data_dir)
    assert "1 of 2 economies are unlisted" in capsys.readouterr().out
    snapshot = run(
        spark,
        tmp_path,
        "indicator-panel",
        "--input",
        data_dir,
        "--imported",
        import_dir,
    )
    assert rows(snapshot.read("panel"), "iso3", "year") == [
        ("AAA", 2030),
        ("NEW", 2030),
    ]


def test_corrupt_files_and_malformed_lines_can_be_skipped(spark, tmp_path, capsys):
    input_dir = write_data_dir(tmp_path / "files", {"sound": ("id int", [(1,)])})
    (tmp_path / "files" / "empty.parquet").touch()
    assert (
        main(["load-files", "id int", "--input", input_dir, "--output", str(tmp_path)])
        == 1
    )
    assert "empty.parquet" in capsys.readouterr().err
    snapshot = run(
        spark, tmp_path, "load-files", "id int", "--skip-damaged", "--input", input_dir
    )
    assert rows(snapshot.read("rows")) == [(1,)]

    json_path = tmp_path / "lines.json"
    json_path.write_text('{"code": "R1", "colour": "red"}\n{"code"\n')
    snapshot = run(
        spark,
        tmp_path,
        "import-json",
        "region_labels",
        "--export",
        "--input",
        json_path,
    )
    assert rows(spark.read.text(snapshot.path("export"))) == [
        ('{"code":"R1","colour":"red"}',)
    ]


def test_exported_returns_can_be_imported(spark, returns_file, tmp_path):
    snapshot = run(spark, tmp_path / "output", "import-cases", "--input", returns_file)
    assert rows(snapshot.read("returns"))[0] == ("Avel", None, "AAA", 1995, 10, None)


def test_panel_load_reads_imported_economies(spark, tmp_path):
    data_dir = write_data_dir(tmp_path / "data", WORKED_EXAMPLE)
    import_dir = tmp_path / "economies"
    csv_path = tmp_path / "download.csv"
    csv_path.write_text("code,name,aggregate,region\nAAA,New Avel,False,R1\n")
    run(
        spark,
        import_dir,
        "import-economies",
        "--input",
        csv_path,
        "--header",
        "id",
        "code",
    )
    snapshot = run(
        spark,
        tmp_path,
        "indicator-panel",
        "--input",
        data_dir,
        "--economies",
        import_dir,
    )
    assert rows(snapshot.read("panel"))[0] == (
        "AAA",
        "New Avel",
        "North",
        "",
        2020,
        10.0,
        1.0,
    )


def test_emissions_dashboard_applies_sidebar_filters(spark, tmp_path):
    data_dir = write_data_dir(tmp_path / "data", WORKED_EXAMPLE)

    def run_dashboard(filter_args):
        snapshot = run(
            spark,
            tmp_path,
            "emissions-dashboard",
            "--input",
            data_dir,
            *filter_args.split(),
        )
        return rows(
            snapshot.read("dashboard").filter("year = 2020"), "section", "iso3", "value"
        )

    common_rows = [("kpi", "ALL", 20.0), ("map", "BBB", 20.0), ("top", "BBB", 20.0)]
    filter_args = "--year 2020 --regions North --income-groups Low"
    assert run_dashboard(filter_args) == [*common_rows, ("trend", "BBB", 20.0)]
    assert run_dashboard(f"{filter_args} --countries Avel") == [
        *common_rows,
        ("trend", "AAA", 10.0),
    ]
    assert run_dashboard(f"{filter_args} --countries") == common_rows


def test_stream_reads_files_from_table_directory(spark, awkward_dir, tmp_path):
    feed_dir = tmp_path / "input" / "indicator_feed.parquet"
    shutil.copytree(
        awkward_dir, feed_dir.parent, ignore=shutil.ignore_patterns(feed_dir.name)
    )
    feed_dir.mkdir()
    shutil.copy(
        f"{awkward_dir}/indicator_feed.parquet", feed_dir / "delivery-1.parquet"
    )
    snapshot = run(
        spark,
        tmp_path / "output",
        "stream",
        "region-totals",
        "--input",
        feed_dir.parent,
    )
    assert ("Northreach", 2020, 22.0, 1) in rows(snapshot.read("region_totals"))


def test_failed_load_reports_one_line_error(spark, tmp_path, capsys):
    exit_code = main(
        ["indicator-panel", "--input", str(tmp_path), "--output", str(tmp_path)]
    )
    assert exit_code == 1
    assert "failed: could not load the indicators" in capsys.readouterr().err
