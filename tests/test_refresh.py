"""Tests for refreshing stored inputs and reusing derived outputs. All downloads are synthetic."""

import logging
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.awkward import MT, PC, make_case_record
from tests.support import (
    assert_same_table,
    final_plan,
    rows,
    rows_scanned,
    shuffled_columns,
    write_data_dir,
)
from tests.test_emissions import PANEL
from tests.test_emissions import TABLES as WORKED_EXAMPLE
from yearloom.plans.cases import jobs as case_jobs
from yearloom.plans.cases.dashboard import CaseFilter
from yearloom.plans.emissions import refresh
from yearloom.plans.emissions.downloads import import_economies
from yearloom.plans.emissions.jobs import PanelLoadError, load_panel
from yearloom.sources import schemas
from yearloom.sources.constraints import ConstraintViolationError, validate_rows
from yearloom.sources.filesystem import Folder
from yearloom.sources.labels import NO_LABELS
from yearloom.sources.layouts import read_bucket_layout
from yearloom.sources.outputs import OutputFolder
from yearloom.sources.tables import READ_ERRORS

HEADER = "id,name,aggregate\n"
ECONOMIES_CSV = f"{HEADER}AAA,Avel,False\nWLD,World,True\n"


def read_panel_rows(spark, output_dir):
    panel = OutputFolder(spark, output_dir).current().read("panel")
    return rows(panel, "iso3", "country", "year", "co2_total")


def test_validate_rows_deduplicates_and_reports_each_invalid_row_once(table):
    records = [
        *[(1, "a", None)] * 3,
        *[(1, None, 1)] * 2,
        *[(2, "a", value) for value in (1, 1, 2, -3)],
        (3, "a", -1),
    ]
    input_df = table("`a.id` int, part string, n int", records).repartition(4)
    result = validate_rows(input_df, {"negative": col("n") < 0}, key=["a.id", "part"])
    assert (result.n_rows, result.n_merged) == (6, 4)
    assert result.faults == {"negative": 2, "null_key": 1, "shared_key": 2}
    assert rows(result.bad_rows) == [
        (1, None, 1, "null_key"),
        (2, "a", -3, "negative"),
        (2, "a", 1, "shared_key"),
        (2, "a", 2, "shared_key"),
        (3, "a", -1, "negative"),
    ]
    assert (
        validate_rows(input_df.limit(0), key=["part"]).admit("nothing").collect() == []
    )


def test_refresh_economies_never_duplicates_panel_rows(
    spark, table, csv_folder, output_dir, caplog, many_tasks
):
    records = [("AAA", MT, 1.0), ("BBB", MT, 2.0), ("WLD", MT, 3.0), ("NIL", MT, None)]
    extract = table(schemas.indicator_schema(["yr2020"]), records)
    snapshot = refresh.refresh_economies(
        spark, csv_folder(*[ECONOMIES_CSV] * 2), extract, output_dir
    )
    panel = [("AAA", "Avel", 2020, 1.0), ("BBB", None, 2020, 2.0)]
    assert read_panel_rows(spark, output_dir) == panel
    assert (snapshot.notes["n_economies"], snapshot.notes["n_unlisted"]) == (2, 1)
    assert "Exchange" not in final_plan(
        refresh.build_edition_panel(snapshot, NO_LABELS)
    )

    conflicting_dir = csv_folder(
        ECONOMIES_CSV, f"{HEADER}AAA,Other,False\n,Nameless,\n,Nameless,\n"
    )
    with pytest.raises(ConstraintViolationError, match="null_key: 1, shared_key: 2"):
        refresh.refresh_economies(spark, conflicting_dir, None, output_dir)
    snapshot = OutputFolder(spark, output_dir).current()
    assert rows(snapshot.read("quarantine"), "name", "reason") == [
        ("Avel", "shared_key"),
        ("Nameless", "null_key"),
        ("Other", "shared_key"),
    ]
    assert (
        read_panel_rows(spark, output_dir) == panel
        and snapshot.read("economies").count() == 2
    )

    assert "unlisted" not in caplog.text
    with shuffled_columns(spark) as shuffles:
        snapshot = refresh.refresh_economies(
            spark, csv_folder(HEADER), None, output_dir
        )
    assert not any("co2_total" in columns for columns in shuffles)
    assert "All 3 economies are unlisted" in caplog.text and not snapshot.has(
        "quarantine"
    )
    assert rows(snapshot.read("changes"), "iso3", "change") == [("WLD", "added")]
    assert rows(refresh.summarize_by_year(snapshot)) == [(2020, 3, 3, 6.0)]


def test_import_economies_and_load_panel_validate_input(
    spark, csv_folder, tmp_path, caplog
):
    data_dir = write_data_dir(tmp_path / "data", WORKED_EXAMPLE)
    import_dir = str(tmp_path / "imported")
    output_dir = str(tmp_path / "panel")
    assert (
        import_economies(
            spark, csv_folder(ECONOMIES_CSV, ECONOMIES_CSV), import_dir
        ).count()
        == 2
    )
    with pytest.raises(ConstraintViolationError):
        import_economies(
            spark, csv_folder(f"{ECONOMIES_CSV}AAA,Other,False\n"), import_dir
        )
    assert OutputFolder(spark, import_dir).current().read("economies").count() == 2

    import_economies(spark, csv_folder(HEADER), import_dir)
    with caplog.at_level(logging.WARNING):
        panel = load_panel(spark, data_dir, output_dir, economies_dir=import_dir)
    n_economies = panel.select("iso3").distinct().count()
    assert f"All {n_economies} economies are unlisted" in caplog.text
    assert OutputFolder(spark, output_dir).current().notes["n_unlisted"] == n_economies


def test_unvalidated_economies_never_duplicate_panel_rows(spark, tmp_path):
    def load_with(*extra_rows):
        schema, base_rows = WORKED_EXAMPLE["economies"]
        tables = {
            **WORKED_EXAMPLE,
            "economies": (schema, [*base_rows, *base_rows, *extra_rows]),
        }
        return load_panel(
            spark, write_data_dir(tmp_path / "data", tables), str(tmp_path)
        )

    assert rows(load_with((None, "Nameless"), (None, "Another"))) == PANEL
    with pytest.raises(PanelLoadError, match="different rows have the iso3 AAA"):
        load_with(("AAA", "Other", False))
    assert rows(OutputFolder(spark, str(tmp_path)).current().read("panel")) == PANEL


def test_bucket_count_scales_with_extract_partitions(
    spark, table, csv_folder, output_dir
):
    extract = table(schemas.indicator_schema(["yr2020"]), [("AAA", MT, 1.0)])
    cores = spark.sparkContext.defaultParallelism
    bucket_counts = []
    for n_partitions in 1, 2 * cores + 1:
        input_df = extract.repartition(n_partitions)
        snapshot = refresh.refresh_economies(
            spark, csv_folder(ECONOMIES_CSV), input_df, output_dir
        )
        paths = map(snapshot.path, ["histories", "economies", "panel"])
        bucket_counts += {read_bucket_layout(spark, path).count for path in paths}
    assert (
        bucket_counts == [cores, 2 * cores + 1] and snapshot.read("changes").isEmpty()
    )


def test_new_extract_replaces_previous_unless_invalid_or_interrupted(
    spark, table, csv_folder, output_dir, monkeypatch
):
    def refresh_from_csv(text, economies=None):
        return refresh.refresh_extract(spark, csv_folder(text), economies, output_dir)

    economies = table(
        schemas.TABLE_SCHEMAS["economies"],
        [("NA", "Namib", False), ("WLD", "World", True)],
    )
    refresh_from_csv(
        f"economy,series,YR2019,YR2020,YR2021\nNA,{MT},1,2,3\nOLD,{MT},,,5\n", economies
    )
    new_csv = f"YR2022,YR2021,YR2020,series,economy\n4e0,3.5,2,{MT},NA\nNA,n/a,,{PC},NA\n9,,,{MT},WLD"
    snapshot = refresh_from_csv(new_csv)
    assert (
        snapshot.read("indicator_wide").columns
        == "economy series yr2022 yr2021 yr2020".split()
    )
    assert rows(
        snapshot.read("changes"), "iso3", "year", "change", "old_total", "co2_total"
    ) == [
        ("NA", 2019, "removed", 1.0, None),
        ("NA", 2021, "revised", 3.0, 3.5),
        ("NA", 2022, "added", None, 4.0),
        ("OLD", 2021, "removed", 5.0, None),
    ]
    panel = read_panel_rows(spark, output_dir)
    assert panel == [
        ("NA", "Namib", *pair) for pair in [(2020, 2.0), (2021, 3.5), (2022, 4.0)]
    ]

    with pytest.raises(ConstraintViolationError, match="bad_shape: 1, bad_number: 2"):
        refresh_from_csv("economy,series,YR2020\nA,s,1\nB,s,withheld\nC,s,7d\nD,s\n")
    quarantine = OutputFolder(spark, output_dir).current().read("quarantine")
    assert rows(quarantine, "economy", col("fields")[2], "reason") == [
        ("B", "withheld", "bad_number"),
        ("C", "7d", "bad_number"),
        ("D", None, "bad_shape"),
    ]
    for header in "economy,YR2020", "economy,series,note", "economy,series,YR2020,2020":
        with pytest.raises(ValueError):
            refresh_from_csv(header)

    def fail_on_manifest_write(folder, name, text, publish=Folder.publish_text):
        if "manifest" in name:
            raise InterruptedError
        publish(folder, name, text)

    monkeypatch.setattr(Folder, "publish_text", fail_on_manifest_write)
    with pytest.raises(InterruptedError):
        refresh_from_csv("economy,series,YR2020\n")
    assert read_panel_rows(spark, output_dir) == panel


def test_changes_match_full_panel_diff_but_scan_one_row_per_economy(
    spark, table, csv_folder, output_dir, monkeypatch
):
    def write_extract(years, *records):
        lines = [("economy", "series", *(f"YR{year}" for year in years)), *records]
        width = len(lines[0])
        return csv_folder(
            "\n".join(",".join([*line, *[""] * width][:width]) for line in lines)
        )

    def capture_diff(*panels, compare=refresh.panel_changes):
        diffs.append(compare(*panels))
        return diffs[-1]

    constant_rows = [
        (code, MT, *["1"] * 40) for code in ("AAA", "BBB", "WLD", '""', "")
    ]
    inf_rows = [("NAN", PC, "1", "inf"), ("NAN", PC, "3", "-inf")]
    first = write_extract(
        range(1980, 2020), *constant_rows, *inf_rows, ("OLD", PC, "5"), ("VOID", MT)
    )
    second = write_extract(
        range(1981, 2021),
        *constant_rows,
        *constant_rows,
        *inf_rows,
        ("AAA", PC, "2"),
        ("OLD", PC),
    )
    economies = table(
        schemas.TABLE_SCHEMAS["economies"], [("AAA", "A", None), ("WLD", "World", True)]
    )
    reclassified_dir = csv_folder("id,name,aggregate\nBBB,B,True\nWLD,World,False\n")
    diffs = []
    with monkeypatch.context() as patch:
        patch.setattr(refresh, "panel_changes", capture_diff)
        snapshots = [
            refresh.refresh_extract(spark, first, economies, output_dir),
            refresh.refresh_extract(spark, second, None, output_dir),
            refresh.refresh_economies(spark, reclassified_dir, None, output_dir),
            refresh.refresh_extract(spark, write_extract([]), None, output_dir),
        ]
    for old, new, actual in zip(snapshots[:-1], snapshots[1:], diffs, strict=True):
        expected = refresh.panel_changes(old.read("panel"), new.read("panel"))
        changed_df = expected.filter("change != 'same'")
        assert_same_table(new.read("changes").toArrow(), changed_df.toArrow())
        assert len(actual.collect()) == expected.count() > 120
        assert 0 < rows_scanned(actual) < 20


def test_changes_use_stored_panel_as_baseline_after_standalone_import(
    spark, table, csv_folder, output_dir
):
    extract = table(
        schemas.indicator_schema(["yr2020"]), [("AAA", MT, 1.0), ("WLD", MT, 3.0)]
    )
    refresh.refresh_economies(spark, csv_folder(ECONOMIES_CSV), extract, output_dir)
    import_economies(spark, csv_folder(HEADER), output_dir)
    snapshot = refresh.refresh_economies(spark, csv_folder(HEADER), None, output_dir)
    assert rows(snapshot.read("changes"), "iso3", "change") == [("WLD", "added")]


def test_only_differences_above_relative_tolerance_are_revisions(table):
    pairs = {
        "same": [
            (0.0, 0.0),
            (1e12, 1e12 + 1),
            (float("inf"), float("inf")),
            (None, None),
        ],
        "revised": [
            (0.0, 1e-300),
            (1.0, 1.00000001),
            (None, 0.0),
            (1.0, None),
            (1.0, 1e999),
        ],
    }
    cases = [
        (change, i, pair)
        for change, group in pairs.items()
        for i, pair in enumerate(group)
    ]
    schema = "iso3 string, year int, co2_total double, co2_per_capita double"
    old, new = (
        table(schema, [(c, i, 5.0, pair[side]) for c, i, pair in cases])
        for side in (0, 1)
    )
    assert refresh.panel_changes(old, new).filter("change = iso3").count() == len(cases)


def test_case_series_is_rebuilt_only_when_input_files_change(
    spark, tmp_path, monkeypatch
):
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "output")

    def write_case_file(name, cases):
        records = [
            make_case_record("Avel", "AAA", 2000, new_sp_f014=cases, new_sp_m014=1)
        ]
        folder = write_data_dir(
            f"{data_dir}/cases_wide.parquet", {name: (schema, records)}
        )
        return Path(folder, f"{name}.parquet")

    def query_view(sex="f"):
        view = case_jobs.serve_view(
            spark, data_dir, output_dir, CaseFilter(sexes=[sex])
        )
        return view.rebuilt, view.series.first().agg_sum

    schema = schemas.case_schema(["new_sp_f014", "new_sp_m014"])
    first_path = write_case_file("first", 10)
    assert query_view() == (True, 10)
    with monkeypatch.context() as patch:
        patch.delattr(case_jobs, "read_returns")
        assert query_view("m") == (False, 1)

    write_case_file("second", 5).write_bytes(b"not Parquet")
    for _ in range(2):
        with pytest.raises(READ_ERRORS):
            query_view()
    assert OutputFolder(spark, output_dir).current().read("series").count() == 2
    write_case_file("second", 5)
    assert query_view() == (True, 15)
    write_case_file("second", 6)
    assert query_view() == (True, 16)
    first_path.unlink()
    assert query_view() == (True, 6)
