"""Test the case dashboard on a worked example and the case jobs across reruns and interruptions."""

import pytest
from pyspark.sql.functions import collect_set

from tests.support import assert_same_table, rows, run_sql
from yearloom.plans.cases import dashboard, jobs, queries, queries_sql, returns
from yearloom.plans.cases.dashboard import CaseFilter
from yearloom.sources.outputs import Draft, OutputFolder
from yearloom.sources.tables import read_table

CASES_WIDE_SCHEMA = (
    "land string, a2 string, a3 string, period int, "
    "new_sp_m014 bigint, new_sp_f014 bigint, newrel_f65 double, new_bad bigint"
)
CASES_WIDE_ROWS = [
    ("Avel", "AA", "AAA", 1994, 100, 50),
    ("Avel", "AA", "AAA", 1995, 10, 5, 1.0),
    ("Borin", None, "BBB", 1995, 40, None, 20.0, 7),
    ("Cesta", "CC", "CCC", 2015, 0, 30, float("nan")),
    ("Dovra", "DD", "DDD", 2016, 20),
    ("Elvia", "EE", "EEE", 2000, 20),
    ("Fenn", "FF", "FFF", 2000),
]
TOP_SERIES = [
    ("Avel", 1994, "f", 50, 166),
    ("Avel", 1994, "m", 100, 166),
    ("Avel", 1995, "f", 6, 166),
    ("Avel", 1995, "m", 10, 166),
    ("Borin", 1995, "f", 20, 67),
    ("Borin", 1995, "m", 40, 67),
    ("Cesta", 2015, "f", 30, 30),
    ("Cesta", 2015, "m", 0, 30),
    ("Dovra", 2016, "m", 20, 20),
]


@pytest.fixture
def wide(table):
    return returns.conform_returns(table(CASES_WIDE_SCHEMA, CASES_WIDE_ROWS))


@pytest.fixture
def lines(spark, awkward_dir):
    return read_table(spark, awkward_dir, "case_csv_lines")


def test_count_column_names_parse_identically_in_python_and_spark(table):
    expected = [
        (" new_ep_f65\t", "ep", "f", "65"),
        ("new_oth", "oth", None, None),
        ("new_sp_f65_late_again", "sp", "f", "65"),
        ("new_sp_m014", "sp", "m", "014"),
        ("newrel_u", "rel", "u", ""),
        ("total", None, None, None),
    ]
    assert [returns.CountColumn.parse(name) for name, *_ in expected] == expected
    names_df = table("name string", [row[:1] for row in expected])
    assert rows(names_df.withColumns(returns.parse_count_name("name"))) == expected


def test_tidy_maps_columns_by_position_and_preserves_all_cases(wide):
    tidy_rows = rows(returns.tidy(wide))
    assert (len(tidy_rows), sum(row[2] for row in tidy_rows)) == (12, 303)
    assert ("Borin", 1995, 20, "rel", "f", "65") in tidy_rows
    assert ("Borin", 1995, 7, "bad", None, None) in tidy_rows


def test_top_series_counts_cases_with_null_sex_and_breaks_ties_by_name(wide):
    assert rows(dashboard.top_series(returns.sums_by_sex(wide))) == TOP_SERIES


@pytest.mark.parametrize(
    "choices, expected",
    [
        (CaseFilter(), TOP_SERIES[2:8]),
        (
            CaseFilter(["Avel", "Elvia"], ["m"], 1990, 2000),
            [TOP_SERIES[1], TOP_SERIES[3]],
        ),
        (CaseFilter(countries=[]), []),
        (CaseFilter(sexes=[]), []),
        (CaseFilter(first_year=2015, last_year=1995), []),
    ],
)
def test_filters_do_not_change_top_countries_or_totals(wide, choices, expected):
    assert (
        rows(choices.apply(dashboard.top_series(returns.sums_by_sex(wide)))) == expected
    )


def test_ingest_rerun_writes_each_record_to_exactly_one_output(
    spark, awkward_dir, lines, tmp_path
):
    for _ in range(2):
        audit_df = jobs.ingest_deliveries(lines, str(tmp_path))
    status_counts = dict(rows(audit_df.groupBy("status").count()))
    assert status_counts == {"ok": 11, "bad_number": 11, "bad_shape": 6}
    snapshot = OutputFolder(spark, str(tmp_path)).current()
    assert (
        snapshot.read("returns").dtypes
        == returns.read_returns(spark, awkward_dir).dtypes
    )
    assert (snapshot.read("returns").count(), snapshot.read("quarantine").count()) == (
        11,
        17,
    )
    assert (1, 11, " ", "bad_shape") in rows(snapshot.read("quarantine"))


def test_dashboard_job_stores_unfiltered_series(spark, lines, tmp_path):
    assert jobs.publish_dashboard(
        lines, str(tmp_path), CaseFilter(countries=[])
    ).isEmpty()
    series_df = OutputFolder(spark, str(tmp_path)).current().read("series")
    assert ("Avelund", 1995, "m", 12, 17) in rows(series_df)


def test_filters_affect_only_published_chart_and_preview(table, tmp_path):
    wide_df = table(
        "country string, iso2 string, iso3 string, year int, new_sp_m014 long, newrel_f65 long",
        [
            ("Avel", "", "", 1990, 1),
            ("Avel", "", "", 2000, 2, 3),
            ("Avel", "", "", 2001, 4),
        ],
    )
    menu_rows = [
        ("country", "Avel", None, None, None, None, None),
        ("sex", None, None, "f", None, None, None),
        ("sex", None, None, "m", None, None, None),
        ("year_max", None, 2001, None, None, None, None),
        ("year_min", None, 1990, None, None, None, None),
    ]
    view_rows = rows(jobs.publish_view(wide_df, str(tmp_path)))
    assert [row for row in view_rows if row in menu_rows] == menu_rows
    assert [row for row in view_rows if row not in menu_rows] == [
        ("chart", "Avel", 2000, "f", 3, 0, 3),
        ("chart", "Avel", 2000, "m", 2, 3, 5),
        ("chart", "Avel", 2001, "f", 0, 0, 0),
        ("chart", "Avel", 2001, "m", 4, 0, 4),
        ("preview", "Avel", 2000, "f", 3, None, None),
        ("preview", "Avel", 2000, "m", 2, None, None),
        ("preview", "Avel", 2001, "m", 4, None, None),
    ]
    assert (
        rows(jobs.publish_view(wide_df, str(tmp_path), CaseFilter(sexes=[])))
        == menu_rows
    )


def test_files_are_loaded_exactly_once_across_interruptions_and_reruns(
    spark, awkward_dir, lines, tmp_path, monkeypatch
):
    history_df = returns.read_returns(spark, awkward_dir)
    totals = jobs.CaseTotals(spark, str(tmp_path))
    totals.start_from(history_df)
    totals.add_files(lines.filter("file_id = 1"))
    totals_before = rows(totals.read())
    original_replace = Draft.replace

    def fail_after_writing_totals(draft, name, *args, **kwargs):
        result = original_replace(draft, name, *args, **kwargs)
        if name == "totals":
            raise InterruptedError
        return result

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Draft, "replace", fail_after_writing_totals)
        totals.add_files(lines)
    assert rows(totals.read()) == totals_before

    final_df = jobs.load_incrementally(history_df, lines, str(tmp_path), batches=2)
    assert_same_table(
        final_df.toArrow(), run_sql(awkward_dir, queries_sql.CASE_INCREMENTAL_LOAD_SQL)
    )
    snapshot = OutputFolder(spark, str(tmp_path)).current()
    assert rows(snapshot.read("files"), "file_id") == [(1,), (2,), (3,), (4,)]
    assert snapshot.read("quarantine").count() == 17


@pytest.mark.parametrize("folder", ["generated_dir", "awkward_dir"])
def test_approx_reporting_country_counts_are_within_tolerance(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    tidy_df = returns.tidy(returns.read_returns(spark, data_dir))
    expected, seen = [], set()
    for year, countries in rows(tidy_df.groupBy("year").agg(collect_set("country"))):
        seen.update(countries)
        expected.append(
            (year, *(pytest.approx(len(c), rel=0.03) for c in (countries, seen)))
        )
    assert rows(queries.approx_reporting_countries(spark, data_dir)) == expected
