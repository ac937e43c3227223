"""Tests that compare reports on a small dataset with hand-calculated results.

The dataset's panel is shown below as total / per capita. The default year is 2021::

    iso3  name   region  income  2019    2020    2021    2024
    AAA   Avel   North   High    0 / -   10 / 1  12 / 2  18 / 3
    BBB   Borin  North   Low     -       20 / 4  - / 5   -
    CCC   Avel   R9      ''      -2 / -  -       12 / -  -
    ZZZ   null   null    null    3 / -   3 / -   3 / -   -
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from tests.support import rows, write_data_dir
from yearloom.catalog import discover_reports
from yearloom.plans.emissions.metrics import PER_CAPITA, POPULATION, TOTAL
from yearloom.sources import schemas

MT = TOTAL.series
PC = PER_CAPITA.series
NAN = float("nan")
T, P = TOTAL.name, PER_CAPITA.name
JANUARY = datetime(2025, 1, 5)
JULY = datetime(2025, 7, 1)

INDICATORS = [
    ("AAA", MT, 0.0, 10.0, 11.0, 18.0),
    ("AAA", MT, None, NAN, 13.0),
    ("AAA", PC, None, 1.0, 2.0, 3.0),
    ("AAA", POPULATION.series, None, 50.0, 0.0),
    ("BBB", MT, None, 20.0),
    ("BBB", PC, None, 4.0, 5.0),
    ("BBB", PC, None, 4.0),
    ("CCC", MT, -2.0, None, 12.0),
    ("DDD", MT, NAN),
    ("DDD", PC),
    ("WLD", MT, 99.0, 99.0, 99.0, 99.0, 99.0),
    ("ZZZ", MT, 3.0, 3.0, 3.0),
    (None, MT, 7.0),
]
# The count columns are new_sp_m014, new_sp_f014, new_sp_m65, newrel_f65 and new_oth.
CASE_ROWS = [
    ("Avel", None, "AAA", 2020, 3, 1, None, None, 2),
    ("Avel", None, "AAA", 2021, None, None, 4),
    ("Avel", None, "AAA", 2015, 1),
    ("Avel", None, "AAA", 2015, 1),
    ("Borin", None, "BBB", 1995, None, 5),
    ("Dorn", None, "DDD", 1994, 5),
    ("Esk", None, "EEE", 2000, 2, -2),
    ("Fenn", None, "FFF", 2000, 0),
    ("Silent", None, "CCC", 2000),
    (None, None, "WLD", 2000, 50),
    ("Avel", None, "AAA", None, 9),
]
TABLES = {
    "economies": [
        ("AAA", "Avel", False, "R1", "HI"),
        ("BBB", "Borin", None, "R2", "LO"),
        ("CCC", "Avel", False, "R9", ""),
        ("DDD", "Dorn", False, "R1", "??"),
        ("EEE", "Esk", False, "R1"),
        ("FFF", "Fenn", False, "R1"),
        ("WLD", "World", True, "R1"),
    ],
    "region_labels": [("R1", "North"), ("R2", "North")],
    "income_labels": [("HI", "High"), ("LO", "Low")],
    "emission_views": [
        (1,),
        (2, ["North", "North", None], [], P, 2020, []),
        (3, ["R9", "North"], ["Low", ""], T, None, ["Borin", "Borin", None, "borin"]),
        (4, [None]),
        (5, None, None, "methane"),
        (6, [], ["Low"]),
        (7, None, None, None, 1900),
    ],
    "case_views": [
        (1,),
        (2, ["Avel", "Avel", None, "Fenn"], ["m"], 2020, 2021),
        (3, []),
        (4, None, []),
        (5, None, None, 2015, 1995),
    ],
    "indicator_feed": [
        (1, "AAA", MT, "YR2020", 11.0, JANUARY, JANUARY),
        (2, "AAA", MT, "2020", 50.0, JANUARY, JULY),
        (2, "AAA", MT, "2020", 50.0, JANUARY, JULY),
        (3, "BBB", MT, "YR2020", 900.0, JANUARY, JANUARY),
        (4, "BBB", MT, "YR2020", NAN, JULY, JULY),
        (5, "AAA", MT, "YR2019", 8.0, JULY, datetime(2026, 6, 30)),
        (6, "AAA", MT, "YR2021", 59.0, JULY, datetime(2026, 7, 1)),
        (7, "BBB", PC, "YR2021", 1.0, JULY, datetime(2026, 7, 1)),
        (8, "AAA", MT, "yr2024", 1.0, JANUARY, JANUARY),
    ],
    "course_weeks": [
        (9, 1, 2, "Maps + Sets in Depth"),
        (4, 1, 2, "a  b c"),
        (11, 1, None, "x"),
    ],
    "course_sessions": [(1, 2, 3)],
}

EXPECTED = {
    "view_kpis": [
        (1, 2021, 27.0, 3),
        (2, 2020, 2.5, 2),
        (3, 2021, 12.0, 1),
        (4, 2021, None, 0),
        (6, 2021, None, 0),
        (7, 1900, None, 0),
    ],
    "view_leaderboards": [
        (1, 1, "AAA", "Avel", 12.0),
        (1, 2, "CCC", "Avel", 12.0),
        (1, 3, "ZZZ", None, 3.0),
        (2, 1, "BBB", "Borin", 4.0),
        (2, 2, "AAA", "Avel", 1.0),
        (3, 1, "CCC", "Avel", 12.0),
    ],
    "view_trends": [
        (1, "AAA", 2019, 0.0),
        (1, "AAA", 2020, 10.0),
        (1, "AAA", 2021, 12.0),
        (1, "AAA", 2024, 18.0),
        (1, "BBB", 2020, 20.0),
        (1, "BBB", 2021, None),
        (1, "CCC", 2019, -2.0),
        (1, "CCC", 2021, 12.0),
        (3, "BBB", 2020, 20.0),
        (3, "BBB", 2021, None),
        (6, "BBB", 2020, 20.0),
        (6, "BBB", 2021, None),
    ],
    "view_case_series": [
        (1, "Avel", 2015, "m", 2, 12),
        (1, "Borin", 1995, "f", 5, 5),
        (1, "Esk", 2000, "f", -2, 0),
        (1, "Esk", 2000, "m", 2, 0),
        (2, "Avel", 2020, "m", 3, 12),
        (2, "Avel", 2021, "m", 4, 12),
    ],
    "scope_kpi_cube": [
        ("all", 2019, "", "", 1.0, None, 3, 0),
        ("all", 2020, "", "", 33.0, 2.5, 3, 2),
        ("all", 2021, "", "", 27.0, 3.5, 3, 2),
        ("all", 2024, "", "", 18.0, 3.0, 1, 1),
        ("both", 2019, "North", "High", 0.0, None, 1, 0),
        ("both", 2020, "North", "High", 10.0, 1.0, 1, 1),
        ("both", 2020, "North", "Low", 20.0, 4.0, 1, 1),
        ("both", 2021, "North", "High", 12.0, 2.0, 1, 1),
        ("both", 2021, "North", "Low", None, 5.0, 0, 1),
        ("both", 2024, "North", "High", 18.0, 3.0, 1, 1),
        ("income", 2019, "", "High", 0.0, None, 1, 0),
        ("income", 2020, "", "High", 10.0, 1.0, 1, 1),
        ("income", 2020, "", "Low", 20.0, 4.0, 1, 1),
        ("income", 2021, "", "High", 12.0, 2.0, 1, 1),
        ("income", 2021, "", "Low", None, 5.0, 0, 1),
        ("income", 2024, "", "High", 18.0, 3.0, 1, 1),
        ("region", 2019, "North", "", 0.0, None, 1, 0),
        ("region", 2019, "R9", "", -2.0, None, 1, 0),
        ("region", 2020, "North", "", 30.0, 2.5, 2, 2),
        ("region", 2021, "North", "", 12.0, 3.5, 1, 2),
        ("region", 2021, "R9", "", 12.0, None, 1, 0),
        ("region", 2024, "North", "", 18.0, 3.0, 1, 1),
    ],
    "regional_leaderboards": [
        ("North", 2019, T, 1, "AAA", "Avel", 0.0),
        ("North", 2020, P, 1, "BBB", "Borin", 4.0),
        ("North", 2020, P, 2, "AAA", "Avel", 1.0),
        ("North", 2020, T, 1, "BBB", "Borin", 20.0),
        ("North", 2020, T, 2, "AAA", "Avel", 10.0),
        ("North", 2021, P, 1, "BBB", "Borin", 5.0),
        ("North", 2021, P, 2, "AAA", "Avel", 2.0),
        ("North", 2021, T, 1, "AAA", "Avel", 12.0),
        ("North", 2024, P, 1, "AAA", "Avel", 3.0),
        ("North", 2024, T, 1, "AAA", "Avel", 18.0),
        ("R9", 2019, T, 1, "CCC", "Avel", -2.0),
        ("R9", 2021, T, 1, "CCC", "Avel", 12.0),
    ],
    "regional_top_case_series": [
        ("North", "AAA", 2015, "m", 2, 12),
        ("North", "BBB", 1995, "f", 5, 5),
        ("North", "EEE", 2000, "f", -2, 0),
        ("North", "EEE", 2000, "m", 2, 0),
    ],
    "weighted_per_capita": [
        ("North", 2020, 2, 15.0, 2.0, 2.5),
        ("North", 2021, 1, 6.0, 2.0, 2.0),
        ("North", 2024, 1, 6.0, 3.0, 3.0),
    ],
    "reporting_coverage": [
        (2019, P, 0, 0, 0, 0.0),
        (2019, T, 3, 3, 0, 0.75),
        (2020, P, 2, 2, 0, 0.5),
        (2020, T, 3, 1, 1, 0.75),
        (2021, P, 2, 0, 1, 0.5),
        (2021, T, 3, 0, 2, 0.75),
        (2024, P, 1, 0, 1, 0.25),
        (2024, T, 1, 0, 1, 0.25),
        (2025, P, 0, 0, 0, 0.0),
        (2025, T, 0, 0, 0, 0.0),
    ],
    "emission_changes": [
        ("AAA", 2019, 0.0, None, None, 0.0, 1),
        ("AAA", 2020, 10.0, 0.0, None, 5.0, 2),
        ("AAA", 2021, 12.0, 10.0, 1.2, 22 / 3, 3),
        ("AAA", 2024, 18.0, None, None, 40 / 3, 3),
        ("BBB", 2020, 20.0, None, None, 20.0, 1),
        ("CCC", 2019, -2.0, None, None, -2.0, 1),
        ("CCC", 2021, 12.0, None, None, 5.0, 2),
        ("ZZZ", 2019, 3.0, None, None, 3.0, 1),
        ("ZZZ", 2020, 3.0, 3.0, 1.0, 3.0, 2),
        ("ZZZ", 2021, 3.0, 3.0, 1.0, 3.0, 3),
    ],
    "cumulative_emissions": [
        ("AAA", 2019, 0.0, 0.0, 0.0),
        ("AAA", 2020, 10.0, 10.0, 10 / 34),
        ("AAA", 2021, 12.0, 22.0, 22 / 61),
        ("AAA", 2024, 18.0, 40.0, 40 / 79),
        ("BBB", 2020, 20.0, 20.0, 20 / 34),
        ("CCC", 2019, -2.0, -2.0, -2.0),
        ("CCC", 2021, 12.0, 10.0, 10 / 61),
        ("ZZZ", 2019, 3.0, 3.0, 3.0),
        ("ZZZ", 2020, 3.0, 6.0, 6 / 34),
        ("ZZZ", 2021, 3.0, 9.0, 9 / 61),
    ],
    "emission_rank_moves": [
        ("AAA", 2019, 0.0, 2, None, None),
        ("AAA", 2020, 10.0, 2, 2, 0),
        ("AAA", 2021, 12.0, 1, 2, 1),
        ("AAA", 2024, 18.0, 1, None, None),
        ("BBB", 2020, 20.0, 1, None, None),
        ("CCC", 2019, -2.0, 3, None, None),
        ("CCC", 2021, 12.0, 2, None, None),
        ("ZZZ", 2019, 3.0, 1, None, None),
        ("ZZZ", 2020, 3.0, 3, 1, -2),
        ("ZZZ", 2021, 3.0, 3, 3, 0),
    ],
    # For AAA, the centred sums of squares are 14 and 168, and the sum of products is 44.
    "emission_trend_fit": [
        ("AAA", 4, 2024, 44 / 14, 10 + 3 * 44 / 14, 44**2 / (14 * 168)),
        ("ZZZ", 3, 2021, 0.0, 3.0, None),
    ],
    "latest_reported_values": [
        ("AAA", P, 2021, 2.0, 0),
        ("AAA", T, 2021, 12.0, 0),
        ("BBB", P, 2021, 5.0, 0),
        ("BBB", T, 2020, 20.0, 1),
        ("CCC", T, 2021, 12.0, 0),
        ("ZZZ", T, 2021, 3.0, 0),
    ],
    "indicator_as_of": [
        (date(2025, 7, 1), "AAA", MT, 2020, 1, 11.0),
        (date(2025, 7, 1), "BBB", MT, 2020, 3, 900.0),
        (date(2026, 1, 1), "AAA", MT, 2020, 2, 50.0),
        (date(2026, 7, 1), "AAA", MT, 2019, 5, 8.0),
        (date(2026, 7, 1), "AAA", MT, 2020, 2, 50.0),
    ],
    "suspect_revisions": [
        ("AAA", MT, 2020, JANUARY, 2, 50.0, 10.0),
        ("BBB", PC, 2021, JULY, 7, 1.0, 5.0),
    ],
    "indicator_load_audit": [
        ("AAA", "conflict"),
        ("AAA", "repeated"),
        ("BBB", "repeated"),
        ("CCC", "one_series"),
        ("CCC", "unknown_region"),
        ("DDD", "no_values"),
        ("DDD", "unknown_income"),
        ("WLD", "one_series"),
        ("WLD", "rollup"),
        ("ZZZ", "one_series"),
        ("ZZZ", "unlisted"),
    ],
    "cases_with_emissions": [
        ("AAA", "Avel", 2015, 2, None, None),
        ("AAA", "Avel", 2019, None, 0.0, None),
        ("AAA", "Avel", 2020, 6, 10.0, 1.0),
        ("AAA", "Avel", 2021, 4, 12.0, 2.0),
        ("AAA", "Avel", 2024, None, 18.0, 3.0),
        ("BBB", "Borin", 1995, 5, None, None),
        ("BBB", "Borin", 2020, None, 20.0, 4.0),
        ("BBB", "Borin", 2021, None, None, 5.0),
        ("CCC", "Avel", 2019, None, -2.0, None),
        ("CCC", "Avel", 2021, None, 12.0, None),
        ("DDD", "Dorn", 1994, 5, None, None),
        ("EEE", "Esk", 2000, 0, None, None),
        ("FFF", "Fenn", 2000, 0, None, None),
        ("ZZZ", None, 2019, None, 3.0, None),
        ("ZZZ", None, 2020, None, 3.0, None),
        ("ZZZ", None, 2021, None, 3.0, None),
    ],
    "case_rates": [("AAA", "Avel", 2020, 6, 50.0, 12.0)],
    "case_age_profile": [
        ("Avel", "sp", "014", 5, 1, 0.6),
        ("Avel", "sp", "65", 4, None, 0.4),
        ("Borin", "sp", "014", None, 5, 1.0),
        ("Dorn", "sp", "014", 5, None, 1.0),
        ("Esk", "sp", "014", 2, -2, None),
        ("Fenn", "sp", "014", 0, None, None),
    ],
    "case_column_profile": [
        ("new_oth", "oth", None, None, 1, 0, 0, 0, 2, 2),
        ("new_sp_f014", "sp", "f", "014", 3, 0, 1, 0, 4, 5),
        ("new_sp_m014", "sp", "m", "014", 8, 1, 0, 2, 71, 50),
        ("new_sp_m65", "sp", "m", "65", 1, 0, 0, 0, 4, 4),
        ("newrel_f65", "rel", "f", "65", 0, 0, 0, 0, None, None),
    ],
    "case_country_ranking": [
        ("Avel", 1, 12, 12 / 22, 2015, 2021, 3),
        ("Borin", 2, 5, 5 / 22, 1995, 1995, 1),
        ("Dorn", 3, 5, 5 / 22, 1994, 1994, 1),
        ("Esk", 4, 0, 0.0, 2000, 2000, 1),
        ("Fenn", 5, 0, 0.0, 2000, 2000, 1),
    ],
    "course_tabs": [
        ("sessions", 2, 0, "overview", "Overview"),
        ("sessions", 2, 1, "session-3", "Session 3"),
        ("weeks", 1, 0, "overview", "Overview"),
        ("weeks", 1, 1, "2", "2 a  b"),
        ("weeks", 1, 2, "2", "2 Maps + Sets"),
        ("weeks", 1, 3, None, None),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run all reports concurrently, since a single small query leaves most cores idle."""
    year_columns = [f"yr{year}" for year in (2019, 2020, 2021, 2024, 2025)]
    count_columns = [
        "new_sp_m014",
        "new_sp_f014",
        "new_sp_m65",
        "newrel_f65",
        "new_oth",
    ]
    tables = {
        "indicator_wide": (schemas.indicator_schema(year_columns), INDICATORS),
        "cases_wide": (schemas.case_schema(count_columns), CASE_ROWS),
        **{
            name: (schemas.TABLE_SCHEMAS[name], records)
            for name, records in TABLES.items()
        },
    }
    data_dir = write_data_dir(tmp_path_factory.mktemp("worked-example"), tables)
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            name: pool.submit(
                lambda report: rows(report(spark, data_dir)), discover_reports()[name]
            )
            for name in EXPECTED
        }


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(results, name):
    def approx_if_float(value):
        return pytest.approx(value, abs=1e-9) if isinstance(value, float) else value

    assert results[name].result() == [
        tuple(map(approx_if_float, row)) for row in EXPECTED[name]
    ]
