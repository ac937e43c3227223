"""DuckDB reference SQL for testing the case lookups. Expects views named after the tables."""

from yearloom.plans.cases.queries_sql import SERIES_CTES, TIDY_CTE

COUNTS_BY_RETURN_SQL = "SELECT * EXCLUDE (iso2, iso3) FROM cases_wide"

RETURN_TOTALS_SQL = """
SELECT country, iso2, iso3, year,
       list_sum([*COLUMNS('^new.*_m[0-9]')])::BIGINT AS male_cases,
       list_sum([*COLUMNS('^new.*_f[0-9]')])::BIGINT AS female_cases,
       list_sum([*COLUMNS('^new')])::BIGINT AS cases
FROM cases_wide"""

RETURN_CELLS_SQL = """
SELECT country, year, key, cases FROM cases_wide
UNPIVOT INCLUDE NULLS (cases FOR key IN (COLUMNS(* EXCLUDE (country, iso2, iso3, year))))"""

COMPLETE_CELLS_SQL = (
    f"WITH {TIDY_CTE} SELECT country, year, column_name AS key, cases FROM tidy"
)

CASES_BY_COLUMN_SQL = f"""
WITH {TIDY_CTE}
SELECT year, replace(column_name, 'newrel', 'new_rel') AS key, sum(cases)::BIGINT AS cases
FROM tidy GROUP BY ALL"""

CASES_BY_TYPE_AND_GROUP_SQL = f"""
WITH {TIDY_CTE}
SELECT year, type, sex || age AS sex_and_age, sum(cases)::BIGINT AS cases FROM tidy GROUP BY ALL"""

CASES_BY_SEX_AND_AGE_SQL = f"""
WITH {TIDY_CTE} SELECT year, sex, age, sum(cases)::BIGINT AS cases FROM tidy GROUP BY ALL"""

COUNTRY_TOTALS_SQL = f"""
WITH {TIDY_CTE} SELECT country, sum(cases)::BIGINT AS cases FROM tidy GROUP BY ALL"""

LEADING_COUNTRIES_SQL = f"WITH {TIDY_CTE}, {SERIES_CTES} FROM leaders"

LEADING_COUNTRY_YEARS_SQL = f"""
WITH {TIDY_CTE}, {SERIES_CTES}
SELECT country, year, sum(tidy.cases)::BIGINT AS cases, leaders.cases AS all_time_cases
FROM tidy JOIN leaders USING (country) GROUP BY ALL"""

ALL_COUNTRY_SERIES_SQL = f"""
WITH {TIDY_CTE}
SELECT country, year, sex, sum(cases)::BIGINT AS agg_sum
FROM tidy WHERE sex IS NOT NULL GROUP BY ALL"""

SERIES_OF_SEXES_SQL = f"FROM ({ALL_COUNTRY_SERIES_SQL}) WHERE sex IN ('f', 'm')"

SERIES_UNDER_FILTER_SQL = (
    f"FROM ({SERIES_OF_SEXES_SQL}) WHERE year BETWEEN 1995 AND 2015"
)

TOTALS_BETWEEN_YEARS_SQL = f"""
WITH {TIDY_CTE}
SELECT country, year, sum(cases)::BIGINT AS cases
FROM tidy WHERE year BETWEEN 1995 AND 2015 GROUP BY ALL"""
