"""Test the emissions panel and dashboard on sample data, including job reruns and failures."""

import csv
import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tests.support import sort_nulls_last, local_path, rows, run_sql, write_data_dir
from yearloom.plans.emissions import dashboard, jobs, queries
from yearloom.plans.emissions.dashboard import Scope
from yearloom.plans.emissions.extract import IndicatorExtract
from yearloom.plans.emissions.metrics import PER_CAPITA, TOTAL, default_year, get_metric
from yearloom.plans.emissions.queries_sql import PANEL_CTE as PANEL_SQL
from yearloom.sources import schemas
from yearloom.sources.outputs import OutputFolder

INDICATOR_WIDE_SCHEMA = schemas.indicator_schema(["YR2020", "YR2021", "YR2024"])
INDICATOR_WIDE_ROWS = [
    ("AAA", TOTAL.series, 10.0, 11.0, 14.0),
    ("AAA", TOTAL.series, None, 13.0),
    ("AAA", PER_CAPITA.series, 1.0, 1.5, 2.0),
    ("BBB", TOTAL.series, 20.0),
    ("BBB", PER_CAPITA.series, 4.0, 5.0),
    ("CCC", TOTAL.series, None, 30.0),
    ("WLD", TOTAL.series, 100.0, 100.0, 100.0),
    ("ZZZ", TOTAL.series, None, 3.0),
]
ECONOMIES = [
    ("AAA", "Avel", False, "R1", "HI"),
    ("BBB", "Borin", False, "R1", "LO"),
    ("CCC", "Cesta", False, "R9", ""),
    ("WLD", "World", True, "", ""),
]
TABLES = {
    "indicator_wide": (INDICATOR_WIDE_SCHEMA, INDICATOR_WIDE_ROWS),
    "economies": (schemas.TABLE_SCHEMAS["economies"], ECONOMIES),
    "region_labels": (schemas.LABELS_SCHEMA, [("R1", "North")]),
    "income_labels": (schemas.LABELS_SCHEMA, [("HI", "High"), ("LO", "Low")]),
}
PANEL_SCHEMA = (
    "iso3 string, country string, region string, income_group string, year int, "
    "co2_total double, co2_per_capita double"
)
PANEL = [
    ("AAA", "Avel", "North", "High", 2020, 10.0, 1.0),
    ("AAA", "Avel", "North", "High", 2021, 12.0, 1.5),
    ("AAA", "Avel", "North", "High", 2024, 14.0, 2.0),
    ("BBB", "Borin", "North", "Low", 2020, 20.0, 4.0),
    ("BBB", "Borin", "North", "Low", 2021, None, 5.0),
    ("CCC", "Cesta", "R9", "", 2021, 30.0, None),
    ("ZZZ", None, None, None, 2021, 3.0, None),
]


@pytest.fixture
def data_dir(spark, tmp_path):
    return write_data_dir(tmp_path / "input tables", TABLES)


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "job output")


@pytest.fixture
def panel(table):
    return table(PANEL_SCHEMA, PANEL)


def test_panel_averages_duplicates_and_drops_only_aggregates(
    spark, data_dir, output_dir, panel
):
    loaded_df = jobs.load_panel(spark, data_dir, output_dir)
    assert (rows(loaded_df), loaded_df.dtypes) == (PANEL, panel.dtypes)
    parquet_df = spark.read.parquet(
        OutputFolder(spark, output_dir).current().path("panel")
    )
    assert (rows(parquet_df), parquet_df.dtypes) == (PANEL, panel.dtypes)


def test_panel_schema_is_stable_with_incomplete_sources(spark, data_dir, panel):
    no_income_schema = schemas.TABLE_SCHEMAS["economies"].removesuffix(
        ", income_code string"
    )
    total_series_rows = [row for row in INDICATOR_WIDE_ROWS if row[1] == TOTAL.series]
    incomplete_tables = {
        "economies": (no_income_schema, [row[:-1] for row in ECONOMIES]),
        "indicator_wide": (INDICATOR_WIDE_SCHEMA, total_series_rows),
    }
    result_df = IndicatorExtract.read(
        spark, write_data_dir(data_dir, incomplete_tables)
    ).panel()
    assert result_df.dtypes == panel.dtypes
    assert rows(
        result_df.filter("year = 2021"), "iso3", "income_group", "co2_per_capita"
    ) == [
        ("AAA", "", None),
        ("CCC", "", None),
        ("ZZZ", None, None),
    ]


def test_unlabelled_reports_require_is_aggregate_column(spark, data_dir):
    write_data_dir(
        data_dir, {"economies": ("id string, name string, aggregate boolean", [])}
    )
    with pytest.raises(ValueError, match="is_aggregate"):
        queries.country_leaderboard(spark, data_dir)


@pytest.mark.parametrize(
    "name, schema",
    [
        ("indicator_wide", "economy string, series string, note string"),
        ("indicator_wide", "economy string, yr2020 double"),
        ("economies", "code string, name string, is_aggregate boolean"),
        ("economies", "id string, is_aggregate boolean"),
        ("economies", "id string, name string, aggregate boolean"),
    ],
)
def test_failed_load_preserves_previous_panel(
    spark, data_dir, output_dir, name, schema
):
    jobs.load_panel(spark, data_dir, output_dir)
    write_data_dir(data_dir, {name: (schema, [])})
    with pytest.raises(jobs.PanelLoadError, match="could not load"):
        jobs.load_panel(spark, data_dir, output_dir)
    assert rows(OutputFolder(spark, output_dir).current().read("panel")) == PANEL


def test_dashboard_job_reuses_panel_until_input_changes(spark, data_dir, output_dir):
    def publish(**options):
        sections_df = jobs.publish_dashboard(spark, data_dir, output_dir, **options)
        kpis = rows(sections_df.filter("section = 'kpi'"), "year", "value")
        return kpis, OutputFolder(spark, output_dir).current()

    jobs.load_panel(spark, data_dir, output_dir, by_year=True, reuse=True)
    panel_path = OutputFolder(spark, output_dir).current().path("panel")
    kpis, snapshot = publish(year=2020, metric=PER_CAPITA)
    assert (kpis, snapshot.path("panel")) == ([(2020, 2.5)], panel_path)
    partitions = sorted(
        path.name for path in local_path(snapshot.path("dashboard")).glob("section=*")
    )
    assert partitions == ["section=kpi", "section=map", "section=top", "section=trend"]

    write_data_dir(
        data_dir, {"indicator_wide": (INDICATOR_WIDE_SCHEMA, INDICATOR_WIDE_ROWS[:1])}
    )
    kpis, snapshot = publish()
    assert kpis == [(2021, 11.0)]
    assert snapshot.path("panel") != panel_path


def test_new_filters_overwrite_dashboard_and_filter_options(
    spark, data_dir, output_dir
):
    jobs.publish_dashboard(spark, data_dir, output_dir)
    panel_path = OutputFolder(spark, output_dir).current().path("panel")
    jobs.publish_dashboard(
        spark, data_dir, output_dir, 2024, TOTAL, Scope((), ["Low"]), []
    )
    snapshot = OutputFolder(spark, output_dir).current()
    assert snapshot.path("panel") == panel_path
    assert rows(snapshot.read("dashboard")) == [("kpi", "ALL", None, 2024, None, 0)]
    assert rows(snapshot.read("period"), "min_year", "max_year") == [(2020, 2024)]
    assert rows(snapshot.read("menus"), "dimension", "value") == [
        ("country", "Borin"),
        ("income_group", "High"),
        ("income_group", "Low"),
        ("region", "North"),
        ("region", "R9"),
    ]


def test_label_change_invalidates_stored_panel(spark, data_dir, output_dir):
    jobs.load_panel(spark, data_dir, output_dir, reuse=True)
    write_data_dir(
        data_dir, {"region_labels": (schemas.LABELS_SCHEMA, [("R1", "Far North")])}
    )
    reloaded_df = jobs.load_panel(spark, data_dir, output_dir, reuse=True)
    assert rows(reloaded_df, "iso3", "region")[0] == ("AAA", "Far North")


def test_default_year_lags_latest_year_only_after_2020():
    assert [default_year(year) for year in (None, 2020, 2021, 2024)] == [
        None,
        2020,
        2018,
        2021,
    ]


def test_latest_year_skips_many_trailing_null_columns(spark, data_dir):
    schema = schemas.indicator_schema([f"yr{year}" for year in range(2000, 2012)])
    wide_rows = [
        ("AAA", PER_CAPITA.series, 1.0, 1.0),
        ("WLD", TOTAL.series, *[1.0] * 12),
    ]
    write_data_dir(data_dir, {"indicator_wide": (schema, wide_rows)})
    assert IndicatorExtract.read(spark, data_dir).latest_year() == 2001


def test_get_metric_accepts_name_or_label():
    assert get_metric("co2_total") is get_metric(TOTAL.label) is TOTAL
    with pytest.raises(ValueError, match="unknown metric"):
        get_metric("methane")


def test_scope_restricts_only_country_filter_options(panel):
    assert rows(dashboard.get_filter_options(panel, Scope(income_groups=["Low"]))) == [
        ("country", "Borin", 1),
        ("income_group", "High", 1),
        ("income_group", "Low", 2),
        ("region", "North", 1),
        ("region", "R9", 2),
    ]


def test_kpis_use_sum_and_unweighted_mean(panel):
    assert rows(dashboard.compute_kpis(panel, 2021)) == [
        ("Global", "co2_per_capita", "Global Stats (2021)", 3.25, "3.25", 2),
        ("Global", "co2_total", "Global Stats (2021)", 45.0, "45", 3),
    ]


def test_empty_scope_returns_null_kpi_row(panel):
    kpis_df = dashboard.compute_kpis(panel, 2021, Scope(["Nowhere"]), [TOTAL])
    assert rows(kpis_df) == [
        ("Filtered", "co2_total", "Filtered Stats (2021)", None, None, 0)
    ]


def test_filtered_scopes_are_identified_by_unique_titles(spark, data_dir):
    scopes = [Scope(["North"], title="North"), Scope(["R9"])]
    kpis_df = queries.scope_kpis(spark, data_dir, scopes, metrics=[TOTAL])
    assert rows(kpis_df, "scope", "value") == [("Filtered", 30.0), ("North", 12.0)]
    comparison = set(
        rows(queries.default_comparison(spark, data_dir, scopes), "scope", "iso3")
    )
    assert comparison == {("North", "AAA"), ("North", "BBB"), ("Filtered", "CCC")}
    for report in queries.scope_kpis, queries.default_comparison:
        with pytest.raises(ValueError, match="titles"):
            report(spark, data_dir, [Scope(["North"]), Scope(["R9"])])


def test_leaderboard_filters_by_scope_and_metric(spark, data_dir):
    result_df = queries.country_leaderboard(
        spark, data_dir, Scope([], ["High"]), 2020, [PER_CAPITA]
    )
    assert rows(result_df) == [("co2_per_capita", 1, "AAA", "Avel", 1.0, 1)]


def test_nulls_are_included_in_comparison_but_not_leaderboard(panel):
    comparison = [
        row.iso3 for row in dashboard.get_default_countries(panel, 2021).collect()
    ]
    ranked = [
        iso3
        for _, iso3 in rows(dashboard.build_leaderboard(panel, 2021), "rank", "iso3")
    ]
    assert (comparison, ranked) == (["CCC", "AAA", "ZZZ", "BBB"], ["CCC", "AAA", "ZZZ"])


def test_trends_preserve_nulls_and_are_empty_without_countries(panel):
    assert rows(dashboard.get_trends(panel, ["Borin"]), "year", "value") == [
        (2020, 20.0),
        (2021, None),
    ]
    assert dashboard.get_trends(panel, []).isEmpty()


def test_trends_include_all_economies_with_duplicate_name(spark, data_dir):
    codes = [f"E{number}" for number in range(300)]
    tables = {
        "economies": (
            schemas.TABLE_SCHEMAS["economies"],
            [(code, "Same") for code in codes] + ECONOMIES,
        ),
        "indicator_wide": (
            INDICATOR_WIDE_SCHEMA,
            [(code, TOTAL.series, 1.0) for code in codes] + INDICATOR_WIDE_ROWS,
        ),
    }
    trends_df = queries.country_trends(
        spark, write_data_dir(data_dir, tables), ["Same"]
    )
    assert rows(trends_df, "iso3") == sorted((code,) for code in codes)


def test_csv_export_preserves_order_and_distinguishes_null_from_empty_string(
    spark, many_tasks, awkward_dir, output_dir
):
    exported_df = jobs.export_panel(
        IndicatorExtract.read(spark, awkward_dir).panel(), output_dir
    )
    csv_dir = local_path(OutputFolder(spark, output_dir).current().path("panel_csv"))
    contents = [file.read_text("utf-8") for file in sorted(csv_dir.glob("*.csv"))]
    records = [
        row
        for text in contents
        for row in csv.DictReader(text.splitlines(keepends=True))
    ]
    assert len(contents) > 1
    assert [(int(row["position"]), row["country"]) for row in records] == [
        (position, country or "")
        for position, country in rows(exported_df, "position", "country")
    ]
    assert ',EEE,"", ,,2021,' in "".join(contents)
    assert ",ZZZ,,,,2021," in "".join(contents)


def test_extract_outage_drill_reports_missing_source(spark, data_dir):
    absent, present = rows(queries.extract_outage_drill(spark, data_dir))
    assert present == ("present", True, len(INDICATOR_WIDE_ROWS), 5, None)
    assert absent[:4] == ("absent", False, 0, 5)
    assert absent[4]


@pytest.mark.parametrize("folder", ["generated_dir", "awkward_dir"])
def test_approx_map_breaks_are_within_percentile_tolerance(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    query = f"""WITH {PANEL_SQL} SELECT year, metric, list(value ORDER BY value) AS sorted
                 FROM measures WHERE value IS NOT NULL GROUP BY ALL"""
    exact = {
        (r["year"], r["metric"]): r["sorted"]
        for r in run_sql(data_dir, query).to_pylist()
    }
    breaks = rows(queries.approx_map_breaks(spark, data_dir))
    assert Counter(row[:2] for row in breaks) == dict.fromkeys(exact, 6)
    for year, metric, percent, value, n_values in breaks:
        values = exact[year, metric]
        first = bisect_left(values, value) + 1
        last = bisect_right(values, value)
        tolerance = 0.005 * len(values) + 1
        assert n_values == len(values)
        assert (
            first <= last
            and first - tolerance <= len(values) * percent / 100 <= last + tolerance
        )


@pytest.mark.parametrize("folder", ["generated_dir", "awkward_dir"])
def test_stratified_sample_keeps_full_history_for_ten_percent_per_region(
    request, spark, folder
):
    data_dir = request.getfixturevalue(folder)
    query = f"""WITH {PANEL_SQL}
        SELECT coalesce(region_code, ''), iso3, year, co2_total, co2_per_capita
        FROM panel LEFT JOIN economies ON id = iso3"""
    population = sort_nulls_last(
        row.values() for row in run_sql(data_dir, query).to_pylist()
    )
    sample = rows(queries.panel_stratified_sample(spark, data_dir))
    sampled_keys = {row[:2] for row in sample}
    all_keys = {row[:2] for row in population}
    sizes = Counter(stratum for stratum, _ in all_keys)
    assert Counter(s for s, _ in sampled_keys) == {
        s: math.ceil(n / 10) for s, n in sizes.items()
    }
    assert sample == [
        pytest.approx(row) for row in population if row[:2] in sampled_keys
    ]


@pytest.mark.parametrize("n_rollup_rows, latest", [(1, 2023), (1_500, 2023), (1, 2019)])
def test_latest_year_ignores_aggregates_and_empty_columns(table, n_rollup_rows, latest):
    schema = schemas.indicator_schema([f"YR{year}" for year in range(2019, 2025)])
    aggregate_row = {"economy": "WLD", "series": TOTAL.series, "YR2024": 1.0}
    unmatched_row = {
        "economy": "AAA",
        "series": TOTAL.series,
        f"YR{latest}": 0.0,
        "YR2024": math.nan,
    }
    economies_df = table(
        "iso3 string, is_aggregate boolean, country string, region string, income_group string",
        [("WLD", True)],
    )
    wide_df = table(schema, [*[aggregate_row] * n_rollup_rows, unmatched_row])
    assert IndicatorExtract(wide_df, economies_df).latest_year() == latest
