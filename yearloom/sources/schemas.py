"""Input table schemas, declared as Spark DDL strings."""

from __future__ import annotations

from collections.abc import Sequence

from yearloom.functions.columns import quote_identifier

# A case report has one count per diagnosis, sex and age band, plus three extra counts.
_DIAGNOSES = ("new_sp", "new_sn", "new_ep", "newrel")
_SEXES = ("m", "f")
_AGE_BANDS = ("014", "1524", "2534", "3544", "4554", "5564", "65")
_EXTRA_COUNTS = ("new_oth", "newrel_u", "new_sp_f65_late")

CASE_KEYS = ("country", "iso2", "iso3", "year")
CASE_COUNTS = (
    *(f"{dx}_{sex}{age}" for dx in _DIAGNOSES for sex in _SEXES for age in _AGE_BANDS),
    *_EXTRA_COUNTS,
)

INDICATOR_KEYS = ("economy", "series")

LABELS_SCHEMA = "code string, label string"

_PRACTICE_ITEMS = (
    "array<struct<subject: string, concept: string, title: string, url: string>>"
)

TABLE_SCHEMAS = {
    "case_csv_lines": "file_id bigint, line_no int, received_at timestamp_ntz, line_text string",
    "case_views": (
        "view_id bigint, countries array<string>, sexes array<string>, year_from int, year_to int"
    ),
    "indicator_feed": (
        "obs_id bigint, economy string, series string, period_code string, obs_value double, "
        "released_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "economies": (
        "id string, name string, is_aggregate boolean, region_code string, income_code string"
    ),
    "region_labels": LABELS_SCHEMA,
    "income_labels": LABELS_SCHEMA,
    "emission_views": (
        "view_id bigint, regions array<string>, income_groups array<string>, metric string, "
        "year int, countries array<string>"
    ),
    "course_weeks": (
        "entry_id bigint, course_id bigint, week_no int, title string, description string, "
        "topics array<string>, problems array<array<string>>"
    ),
    "course_sessions": (
        "entry_id bigint, course_id bigint, session_no int, title string, description string, "
        f"sql_summary string, python_summary string, sql_items {_PRACTICE_ITEMS}, "
        f"python_items {_PRACTICE_ITEMS}, mock_format array<string>"
    ),
    "sample_files": "file_id bigint, dataset string, csv_text string",
}

# A load must fail if any of these columns is missing. A missing is_aggregate flag would be read
# as null, so every regional and world aggregate would be counted as a country.
REQUIRED_COLUMNS = {
    "indicator_wide": INDICATOR_KEYS,
    "economies": ("id", "name", "is_aggregate"),
}

# Join keys of the lookup tables. Duplicate keys would cause join fan-out.
UNIQUE_KEYS = {
    "economies": ("id",),
    "region_labels": ("code",),
    "income_labels": ("code",),
}


class MissingColumnsError(ValueError):
    """Raised when a source is missing required ``columns``."""

    def __init__(self, source: str, columns: Sequence[str]):
        super().__init__(f"{source} lacks the columns {list(columns)}")
        self.columns = list(columns)


def require_columns(table_name: str, columns: Sequence[str]) -> None:
    """Raise :class:`MissingColumnsError` if any of the table's ``REQUIRED_COLUMNS`` is missing."""
    if missing := [
        name for name in REQUIRED_COLUMNS.get(table_name, ()) if name not in columns
    ]:
        raise MissingColumnsError(table_name, missing)


def case_numbers_schema(count_columns: Sequence[str]) -> str:
    """Return the schema of a case report's numeric fields: the year and the given counts."""
    return ", ".join(
        ["year int", *(f"{quote_identifier(name)} bigint" for name in count_columns)]
    )


def case_schema(count_columns: Sequence[str] = CASE_COUNTS) -> str:
    """Return the schema of wide-format case reports with the given count columns."""
    return f"country string, iso2 string, iso3 string, {case_numbers_schema(count_columns)}"


def indicator_schema(year_columns: Sequence[str]) -> str:
    """Return the schema of a wide-format indicator extract with the given year columns."""
    key_fields = [f"{key} string" for key in INDICATOR_KEYS]
    return ", ".join(
        [*key_fields, *(f"{quote_identifier(name)} double" for name in year_columns)]
    )


def get_table_schema(table_name: str, columns: Sequence[str]) -> str:
    """Return a table's schema, deriving it from the source ``columns`` for wide tables."""
    require_columns(table_name, columns)
    if table_name == "cases_wide":
        return case_schema(columns[len(CASE_KEYS) :])
    if table_name == "indicator_wide":
        return indicator_schema(
            [name for name in columns if name not in INDICATOR_KEYS]
        )
    return TABLE_SCHEMAS[table_name]
