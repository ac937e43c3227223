"""Tests for the physical plan properties that keep reports efficient at scale."""

import re

import pytest

from tests.support import final_plan, rows
from yearloom.plans.cases import queries as cases
from yearloom.plans.cases import returns
from yearloom.plans.courses import queries as courses
from yearloom.plans.emissions import lookups, views
from yearloom.plans.emissions import queries as emissions
from yearloom.plans.emissions.extract import IndicatorExtract
from yearloom.plans.releases import queries as releases
from yearloom.plans.samples import queries as samples
from yearloom.sources import schemas


def test_tidy_does_not_shuffle(spark, awkward_dir):
    assert "Exchange" not in final_plan(
        returns.tidy(returns.read_returns(spark, awkward_dir))
    )


def test_ranking_and_series_share_one_scan(spark, awkward_dir):
    plan = final_plan(cases.top_country_series(spark, awkward_dir))
    assert plan.count("FileScan") == 1
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    "report",
    [
        emissions.emission_changes,
        emissions.panel_gap_fill,
        emissions.emission_trend_fit,
    ],
)
def test_time_series_reports_shuffle_each_input_once(spark, awkward_dir, report):
    plan = final_plan(report(spark, awkward_dir))
    assert plan.count("Exchange") == plan.count("FileScan") == 2


def test_coverage_scans_extract_once(spark, awkward_dir):
    assert (
        final_plan(emissions.reporting_coverage(spark, awkward_dir)).count("FileScan")
        == 2
    )


def test_saved_trends_shuffle_only_selected_histories_and_explode_years_last(
    spark, table, awkward_dir, monkeypatch
):
    captured, materialize = [], views.materialize
    monkeypatch.setattr(
        views, "materialize", lambda df: captured.append(df) or materialize(df)
    )
    views_df = table(
        schemas.TABLE_SCHEMAS["emission_views"],
        [(1, None, None, "co2_total", 2021, None)],
    )
    plan = final_plan(
        views.trends(views_df, IndicatorExtract.read(spark, awkward_dir), size=1)
    )
    selected_df, histories_df = captured
    assert not re.search(r"yr\d{4}", final_plan(selected_df) + final_plan(histories_df))
    assert "year" not in histories_df.columns
    assert set(rows(histories_df, "country")) == set(rows(selected_df, "country"))
    assert plan.index("Generate posexplode") < plan.index("Exchange")


def test_saved_leaderboards_read_only_requested_year_columns(spark, table, awkward_dir):
    views_df = table(
        schemas.TABLE_SCHEMAS["emission_views"],
        [(1, None, None, "co2_total", 2021, None)],
    )
    plan = final_plan(
        views.build_leaderboards(views_df, IndicatorExtract.read(spark, awkward_dir))
    )
    assert set(re.findall(r"yr\d{4}", plan)) == {"yr2021"}


def test_map_snapshot_prunes_year_columns_and_pushes_down_series_filter(
    spark, awkward_dir
):
    plan = final_plan(emissions.map_snapshot(spark, awkward_dir))
    assert "ReadSchema: struct<economy:string,series:string,yr2021:double>" in plan
    assert "PushedFilters: [In(series" in plan


def test_country_trends_use_broadcast_join_without_sorting(spark, awkward_dir):
    plan = final_plan(emissions.country_trends(spark, awkward_dir))
    assert "BroadcastHashJoin" in plan and "Sort" not in plan


def test_stored_panel_scan_prunes_partitions_by_year(spark, awkward_dir):
    plan = final_plan(lookups.stored_opening_year_rows(spark, awkward_dir))
    assert re.search(r"PartitionFilters: \[[^]]*year#\d+ = 2021", plan)


@pytest.mark.parametrize(
    "report",
    [
        emissions.regional_leaderboards,
        cases.approx_heavy_countries,
        courses.course_week_problems,
    ],
)
def test_group_limits_apply_before_shuffle(spark, awkward_dir, report):
    assert re.search(
        r"WindowGroupLimit .* Partial", final_plan(report(spark, awkward_dir))
    )


@pytest.mark.parametrize(
    "report",
    [
        cases.view_case_series,
        emissions.view_kpis,
        emissions.view_leaderboards,
        releases.release_periods,
        samples.csv_scan,
    ],
)
def test_no_cartesian_joins_nested_loop_joins_or_python_udfs(
    spark, awkward_dir, report
):
    plan = final_plan(report(spark, awkward_dir))
    assert not re.search("Cartesian|NestedLoop|Python|Pandas|InArrow", plan)
