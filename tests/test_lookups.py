"""Tests for every lookup report on a small dataset, against hand-computed expected rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward import MT, NAN, PC
from tests.support import sort_nulls_last, rows, write_data_dir
from tests.test_emissions import (
    ECONOMIES,
    PANEL,
    TABLES,
    INDICATOR_WIDE_ROWS,
    INDICATOR_WIDE_SCHEMA,
)
from yearloom.catalog import discover_reports
from yearloom.plans.emissions.dashboard import Scope
from yearloom.sources import schemas

BOYS, WOMEN, OTHER = COUNTS = "new_sp_m014", "newrel_f65", "new_oth"
CASE_ROWS = [
    ("Avel", 1995, 10, 0, None),
    ("Avel", 2016, None, 3, 7),
    ("Borin", 2015, 5, None, None),
    ("Cesta", 1994, None, 5, None),
    ("Dorn", 1995, None, None, 2),
    ("Esk", 1995, 2, None, None),
    (None, 1995, 99, None, None),
]
SERIES = [
    ("Avel", 1995, "f", 0),
    ("Avel", 1995, "m", 10),
    ("Borin", 2015, "m", 5),
    ("Esk", 1995, "m", 2),
    ("Avel", 2016, "f", 3),
    ("Cesta", 1994, "f", 5),
]
WEEKS = [
    (1, 7, 8, "Maps + Sets in depth", "", ["a", "b", "c"], [["P", "Easy", "u"], ["Q"]]),
    (2, 7, 8, "Pasted", " ", ["d"], [["R"]]),
    (3, 9, 10, "Last  one here", None, None, []),
]
SESSIONS = [
    (1, 7, 1, "Joins", None, None, None, [{"title": "T"}], None, ["read", "solve"]),
    (2, 7, 2, "Rest", None, None, None, [], [], []),
]

# The default year is 2021, three years before the panel's latest year.
FIRST_YEAR_ROWS = [
    ("AAA", "Avel", "North", "High", 2021, 12.0, 1.5),
    ("BBB", "Borin", "North", "Low", 2021, None, 5.0),
    ("CCC", "Cesta", "R9", "", 2021, 30.0, None),
    ("ZZZ", None, None, None, 2021, 3.0, None),
]
ECONOMIES_WITH_REGION = [
    ("AAA", "Avel", False, "North", "High"),
    ("BBB", "Borin", False, "North", "Low"),
    ("CCC", "Cesta", False, "R9", ""),
]
COUNTRY_SERIES = [
    ("AAA", MT, 2, "Avel"),
    ("AAA", PC, 1, "Avel"),
    ("BBB", MT, 1, "Borin"),
    ("BBB", PC, 1, "Borin"),
    ("CCC", MT, 1, "Cesta"),
    ("CCC", PC, 1, "Cesta"),
    ("ZZZ", MT, 1, None),
    ("ZZZ", "other", 1, None),
]


def expected_yearly_totals(boys, women, other):
    """Return the expected yearly sums of the three count columns, using the given labels."""
    return [
        *((year, *boys, cases) for year, cases in [(1995, 12), (2015, 5)]),
        *((year, *women, cases) for year, cases in [(1994, 5), (1995, 0), (2016, 3)]),
        *((year, *other, cases) for year, cases in [(1995, 2), (2016, 7)]),
    ]


EXPECTED = {
    "counts_by_return": CASE_ROWS,
    "return_totals": [
        ("Avel", None, "ISO", 1995, 10, 0, 10),
        ("Avel", None, "ISO", 2016, None, 3, 10),
        ("Borin", None, "ISO", 2015, 5, None, 5),
        ("Cesta", None, "ISO", 1994, None, 5, 5),
        ("Dorn", None, "ISO", 1995, None, None, 2),
        ("Esk", None, "ISO", 1995, 2, None, 2),
        (None, None, "ISO", 1995, 99, None, 99),
    ],
    "return_cells": [
        (*row[:2], *cell) for row in CASE_ROWS for cell in zip(COUNTS, row[2:])
    ],
    "complete_cells": [
        ("Avel", 1995, BOYS, 10),
        ("Avel", 1995, WOMEN, 0),
        ("Avel", 2016, WOMEN, 3),
        ("Avel", 2016, OTHER, 7),
        ("Borin", 2015, BOYS, 5),
        ("Cesta", 1994, WOMEN, 5),
        ("Dorn", 1995, OTHER, 2),
        ("Esk", 1995, BOYS, 2),
    ],
    "cases_by_column": expected_yearly_totals(
        ["new_sp_m014"], ["new_rel_f65"], ["new_oth"]
    ),
    "cases_by_type_and_group": expected_yearly_totals(
        ["sp", "m014"], ["rel", "f65"], ["oth", None]
    ),
    "cases_by_sex_and_age": expected_yearly_totals(
        ["m", "014"], ["f", "65"], [None, None]
    ),
    "country_totals": [
        ("Avel", 20),
        ("Borin", 5),
        ("Cesta", 5),
        ("Dorn", 2),
        ("Esk", 2),
    ],
    "leading_countries": [("Avel", 20), ("Borin", 5), ("Cesta", 5), ("Dorn", 2)],
    "leading_country_years": [
        ("Avel", 1995, 10, 20),
        ("Avel", 2016, 10, 20),
        ("Borin", 2015, 5, 5),
        ("Cesta", 1994, 5, 5),
        ("Dorn", 1995, 2, 2),
    ],
    "all_country_series": SERIES,
    "series_of_sexes": SERIES,
    "series_under_filter": SERIES[:4],
    "totals_between_years": [
        ("Avel", 1995, 10),
        ("Borin", 2015, 5),
        ("Dorn", 1995, 2),
        ("Esk", 1995, 2),
    ],
    "co2_series": [
        (*row, None, None, None)[:5] for row in [*INDICATOR_WIDE_ROWS, ("CCC", PC)]
    ],
    "named_series": [*COUNTRY_SERIES, ("WLD", MT, 1, "World")],
    "series_without_rollups": [row[:3] for row in COUNTRY_SERIES],
    "economy_list": ECONOMIES,
    "economy_names": [row[:3] for row in ECONOMIES],
    "coded_economies": ECONOMIES,
    "labelled_economies": [*ECONOMIES_WITH_REGION, ("WLD", "World", True, "", "")],
    "economies_with_region": ECONOMIES_WITH_REGION,
    "label_usage": [
        ("income", "HI", "High", 1),
        ("income", "LO", "Low", 1),
        ("region", "R1", "North", 2),
    ],
    "panel_shape": [(7, 7, False)],
    "panel_years": [(2020, 2024)],
    "panel_countries": [("Avel", 1), ("Borin", 2), ("Cesta", 3)],
    "panel_in_scope": PANEL[:5],
    "sorted_panel": [(position, *row) for position, row in enumerate(PANEL, start=1)],
    "panel_preview": [
        (position, *row) for position, row in enumerate(PANEL[:5], start=1)
    ],
    "formatted_panel": [
        ("AAA", 2020, "10", "1.00"),
        ("AAA", 2021, "12", "1.50"),
        ("AAA", 2024, "14", "2.00"),
        ("BBB", 2020, "20", "4.00"),
        ("BBB", 2021, None, "5.00"),
        ("CCC", 2021, "30", None),
        ("ZZZ", 2021, "3", None),
    ],
    "chosen_measure": [
        (iso3, name, year, value) for iso3, name, _, _, year, _, value in PANEL
    ],
    "reported_measure": [
        ("AAA", "Avel", 2020, 10.0),
        ("AAA", "Avel", 2021, 12.0),
        ("AAA", "Avel", 2024, 14.0),
        ("BBB", "Borin", 2020, 20.0),
        ("CCC", "Cesta", 2021, 30.0),
        ("ZZZ", None, 2021, 3.0),
    ],
    "opening_year_rows": FIRST_YEAR_ROWS,
    "stored_opening_year_rows": FIRST_YEAR_ROWS,
    "world_total": [(45.0,)],
    "world_mean": [(3.25,)],
    "compared_by_default": [
        ("CCC", "Cesta", 2021, 30.0),
        ("AAA", "Avel", 2021, 12.0),
        ("ZZZ", None, 2021, 3.0),
        ("BBB", "Borin", 2021, None),
    ],
    "largest_emitters": [
        (1, "CCC", "Cesta", 30),
        (2, "AAA", "Avel", 12),
        (3, "ZZZ", None, 3),
    ],
    "ranking_bars": [(1, "Avel", 12.0), (2, "Cesta", 30.0)],
    "all_entries": [
        ("weeks", 7, 8, "Maps + Sets in depth"),
        ("weeks", 7, 8, "Pasted"),
        ("weeks", 9, 10, "Last  one here"),
        ("sessions", 7, 1, "Joins"),
        ("sessions", 7, 2, "Rest"),
    ],
    "weeks_behind_tabs": [
        (7, 8, 1, "Maps + Sets in depth"),
        (9, 10, 3, "Last  one here"),
    ],
    "unwritten_weeks": [(7, 9, "Week 9 Placeholder"), (7, 10, "Week 10 Placeholder")],
    "week_headings": [
        (1, "Week 8. Maps + Sets in depth"),
        (2, "Week 8. Pasted"),
        (3, "Week 10. Last  one here"),
    ],
    "short_titles": [(1, "Maps + Sets"), (2, "Pasted"), (3, "Last  one")],
    "week_descriptions": [
        (2, " "),
        *((n, "This week has not been planned yet.") for n in (1, 3)),
    ],
    "week_sizes": [(1, 3, 2), (2, 1, 1), (3, 0, 0)],
    "course_sizes": [(7, 3), (9, 0)],
    "leading_topics": [(1, "a, b"), (2, "d"), (3, "")],
    "numbered_topics": [(1, "1. a; 2. b; 3. c"), (2, "1. d"), (3, "")],
    "week_topics": [(1, 1, "a"), (1, 2, "b"), (1, 3, "c"), (2, 1, "d")],
    "opening_problems": [
        (1, "P", "Easy", "u"),
        (2, "R", None, None),
        (3, None, None, None),
    ],
    "mock_steps": [(1, 1, "read"), (1, 2, "solve"), (2, 0, None)],
    "session_link_counts": [(1, "1 link"), (2, "0 links")],
}
REPORT_FILTERS = {"panel_in_scope": [Scope(regions=["North"])]}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run all reports concurrently, since a single small query leaves most cores idle."""
    case_records = [(country, None, "ISO", *values) for country, *values in CASE_ROWS]
    tables = {
        **TABLES,
        "indicator_wide": (
            INDICATOR_WIDE_SCHEMA,
            [*INDICATOR_WIDE_ROWS, ("CCC", PC, NAN), ("ZZZ", "other", 1.0)],
        ),
        "cases_wide": (schemas.case_schema(COUNTS), case_records),
        "course_weeks": (schemas.TABLE_SCHEMAS["course_weeks"], WEEKS),
        "course_sessions": (schemas.TABLE_SCHEMAS["course_sessions"], SESSIONS),
    }
    data_dir = write_data_dir(tmp_path_factory.mktemp("lookups"), tables)

    def run_report(name):
        return rows(
            discover_reports()[name](spark, data_dir, *REPORT_FILTERS.get(name, []))
        )

    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {name: pool.submit(run_report, name) for name in EXPECTED}


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, report in discover_reports().items()
        if report.__module__.endswith("lookups")
    ],
)
def test_lookup_returns_expected_rows(results, name):
    assert results[name].result() == sort_nulls_last(EXPECTED[name])
