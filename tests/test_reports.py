"""Tests for built-in reports against their reference SQL on generated, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.support import assert_same_table, run_sql
from yearloom.catalog import discover_reports

REPORTS = discover_reports()

# Reports with no SQL equivalent. Other modules test them against brute force or held-out data.
WITHOUT_SQL = {
    "approx_map_breaks",
    "approx_reporting_countries",
    "course_pages_render",
    "earnings_regression",
    "emission_nowcast",
    "emission_trajectory_clusters",
    "emission_year_effects",
    "extract_outage_drill",
    "income_group_classifier",
    "panel_stratified_sample",
    "purchase_classifier",
    "shopper_segments",
    "similar_economies",
}
FIXED_ROW_COUNTS = {"earnings_regression": 4, "extract_outage_drill": 2}


def get_reference_sql(name):
    return getattr(
        import_module(f"{REPORTS[name].__module__}_sql"), f"{name.upper()}_SQL"
    )


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, since a single small query leaves most cores idle."""
    selected = [item for item in request.session.items if item.module is request.module]
    cases = [item.callspec.params for item in selected]

    def run_report(name, data_dir):
        return REPORTS[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["folder"]): pool.submit(
            run_report, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["generated_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", [name for name in REPORTS if name not in WITHOUT_SQL])
def test_report_matches_reference_sql(request, results, name, folder):
    expected = run_sql(request.getfixturevalue(folder), get_reference_sql(name))
    assert_same_table(results.pop((name, folder)).result(), expected)


@pytest.mark.parametrize("folder", ["empty_dir"])
@pytest.mark.parametrize("name", sorted(WITHOUT_SQL))
def test_report_without_sql_handles_empty_tables(results, name, folder):
    assert results.pop((name, folder)).result().num_rows == FIXED_ROW_COUNTS.get(
        name, 0
    )
