"""DuckDB reference SQL for testing the case reports. Expects views named after the tables."""

from yearloom.plans.emissions.queries_sql import LABELLED_ECONOMIES_CTE
from yearloom.sources.schemas import CASE_COUNTS


def build_counts_sql(wide_table: str) -> str:
    """Build a query that unpivots a wide table's non-null counts and parses their column names."""
    return f"""
    SELECT country, iso3, year, cases, column_name, parts[2] AS type,
           substr(parts[3], 1, 1) AS sex, substr(parts[3], 2) AS age
    FROM (
        SELECT *, string_split(trim(replace(column_name, 'newrel', 'new_rel')), '_') AS parts
        FROM {wide_table}
        UNPIVOT (cases FOR column_name IN (COLUMNS(* EXCLUDE (country, iso2, iso3, year)))))"""


def build_tidy_cte(wide_table: str) -> str:
    """Build the ``tidy`` CTE: unpivoted counts with a non-null country and year."""
    return f"tidy AS ({build_counts_sql(wide_table)} WHERE country IS NOT NULL AND year IS NOT NULL)"


TIDY_CTE = build_tidy_cte("cases_wide")

SERIES_CTES = """
leaders AS (
    SELECT country, sum(cases)::BIGINT AS cases FROM tidy
    GROUP BY country ORDER BY cases DESC, country LIMIT 4),
series AS (
    SELECT country, year, sex, sum(tidy.cases)::BIGINT AS agg_sum, leaders.cases
    FROM tidy JOIN leaders USING (country) WHERE sex IS NOT NULL GROUP BY ALL),
opening AS (FROM series WHERE year BETWEEN 1995 AND 2015)"""

_FIELD = r'("([^"]|"")*"|[^",\r\n]*)'
_TYPED_COUNTS = ", ".join(
    f"f[{position}]::DOUBLE::BIGINT AS {name}"
    for position, name in enumerate(CASE_COUNTS, start=5)
)

_DELIVERED_CTES = rf"""
fields AS (
    SELECT file_id, line_no, regexp_full_match(line_text, '{_FIELD}(,{_FIELD})*') AS well_formed,
           [CASE WHEN v NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN v END
            FOR v IN [CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END
                      FOR raw IN regexp_extract_all(',' || line_text, ',{_FIELD}', 1)]] AS f
    FROM case_csv_lines WHERE line_no <> 1 AND line_text <> ''),
records AS MATERIALIZED (
    SELECT file_id, line_no,
           CASE WHEN NOT well_formed OR len(fields.f) <> 63 THEN 'bad_shape'
                WHEN len([v FOR v IN fields.f[4:]
                          IF NOT regexp_full_match(v, '-?[0-9]{{1,9}}(\.0)?')]) > 0
                THEN 'bad_number' ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN fields.f END AS f
    FROM fields),
delivered AS (
    SELECT f[1] AS country, f[2] AS iso2, f[3] AS iso3, f[4]::DOUBLE::INT AS year, {_TYPED_COUNTS}
    FROM records WHERE status = 'ok')"""

CASE_DASHBOARD_JOB_SQL = (
    f"WITH {_DELIVERED_CTES}, {build_tidy_cte('delivered')}, {SERIES_CTES} FROM opening"
)

CASE_CSV_INGEST_SQL = f"""
WITH {_DELIVERED_CTES}
SELECT file_id, line_no, status, f[1] AS country, f[2] AS iso2, f[3] AS iso3,
       f[4]::DOUBLE::INT AS year, list_count(f[5:])::INT AS n_counts,
       CASE WHEN status = 'ok' THEN coalesce(list_sum(f[5:]::DOUBLE[]), 0)::BIGINT END
           AS total_cases
FROM records"""

CASE_INCREMENTAL_LOAD_SQL = f"""
WITH {_DELIVERED_CTES}, everything AS (FROM cases_wide UNION ALL FROM delivered), {build_tidy_cte("everything")}
SELECT country, year, sex, sum(cases)::BIGINT AS agg_sum
FROM tidy WHERE sex IS NOT NULL GROUP BY ALL"""

TIDY_CASES_SQL = (
    f"WITH {TIDY_CTE} SELECT country, year, cases, type, sex, age FROM tidy"
)

TOP_COUNTRY_SERIES_SQL = f"WITH {TIDY_CTE}, {SERIES_CTES} FROM series"

FILTERED_CASE_SERIES_SQL = f"WITH {TIDY_CTE}, {SERIES_CTES} FROM opening"

CASE_FILTER_OPTIONS_SQL = f"""
WITH {TIDY_CTE}, {SERIES_CTES}
SELECT dimension, value, row_number() OVER (PARTITION BY dimension ORDER BY value)::INT AS position,
       (SELECT min(year) FROM series) AS min_year, (SELECT max(year) FROM series) AS max_year
FROM (SELECT 'country' AS dimension, country AS value FROM series
      UNION SELECT 'sex', sex FROM series)"""

STACKED_SERIES_SQL = f"""
WITH {TIDY_CTE}, {SERIES_CTES},
grid AS (
    SELECT country, year, sex, coalesce(agg_sum, 0) AS agg_sum
    FROM (SELECT DISTINCT country, year FROM opening)
    JOIN (SELECT DISTINCT country, sex FROM opening) USING (country)
    LEFT JOIN opening USING (country, year, sex))
SELECT *, (sum(agg_sum) OVER stack - agg_sum)::BIGINT AS band_low,
       (sum(agg_sum) OVER stack)::BIGINT AS band_high
FROM grid WINDOW stack AS (PARTITION BY country, year ORDER BY sex)"""

CASE_SERIES_PREVIEW_SQL = f"""
WITH {TIDY_CTE}, {SERIES_CTES}
SELECT row_number() OVER (ORDER BY country, year, sex)::INT AS position, *
FROM opening ORDER BY position LIMIT 20"""

CASE_DASHBOARD_PUBLISH_SQL = f"""
WITH {TIDY_CTE}, {SERIES_CTES}
SELECT section, country, year, sex, agg_sum, band_low, band_high
FROM (SELECT DISTINCT 'country' AS section, country FROM series
      UNION ALL BY NAME SELECT DISTINCT 'sex' AS section, sex FROM series
      UNION ALL BY NAME SELECT 'year_min' AS section, min(year) AS year FROM series GROUP BY 1
      UNION ALL BY NAME SELECT 'year_max' AS section, max(year) AS year FROM series GROUP BY 1
      UNION ALL BY NAME SELECT 'chart' AS section, * FROM ({STACKED_SERIES_SQL})
      UNION ALL BY NAME SELECT 'preview' AS section, * FROM ({CASE_SERIES_PREVIEW_SQL}))"""

VIEW_CASE_SERIES_SQL = f"""
WITH {TIDY_CTE}, {SERIES_CTES}
SELECT view_id, series.*
FROM case_views JOIN series ON year BETWEEN coalesce(year_from, 1995) AND coalesce(year_to, 2015)
WHERE (countries IS NULL OR list_contains(countries, country))
  AND (sexes IS NULL OR list_contains(sexes, sex))"""

REGIONAL_TOP_CASE_SERIES_SQL = f"""
WITH {LABELLED_ECONOMIES_CTE},
counts AS ({build_counts_sql("cases_wide")} WHERE iso3 IS NOT NULL AND year IS NOT NULL),
leaders AS (
    SELECT region, iso3, sum(cases)::BIGINT AS total FROM counts JOIN labelled USING (iso3)
    WHERE region <> '' AND is_aggregate IS NOT TRUE GROUP BY region, iso3
    QUALIFY row_number() OVER (PARTITION BY region ORDER BY total DESC, iso3) <= 4)
SELECT region, iso3, year, sex, sum(cases)::BIGINT AS agg_sum, total AS cases
FROM counts JOIN leaders USING (iso3)
WHERE sex IS NOT NULL AND year BETWEEN 1995 AND 2015 GROUP BY region, iso3, year, sex, total"""

CASE_COUNTRY_RANKING_SQL = f"""
WITH {TIDY_CTE}
SELECT country, row_number() OVER (ORDER BY sum(cases) DESC, country) AS rank,
       sum(cases)::BIGINT AS cases, sum(cases) / nullif(sum(sum(cases)) OVER (), 0) AS share,
       min(year) AS first_year, max(year) AS last_year, count(DISTINCT year) AS n_years
FROM tidy GROUP BY country"""

CASE_RATES_SQL = f"""
WITH populations AS (
    SELECT economy AS iso3, period[3:]::INT AS year, avg(cell) AS population_k
    FROM indicator_wide UNPIVOT (cell FOR period IN (COLUMNS(* EXCLUDE (economy, series))))
    WHERE series = 'XP.HEAD.CT.TH' AND NOT isnan(cell) GROUP BY ALL)
SELECT iso3, name AS country, year, sum(cases)::BIGINT AS cases, population_k,
       100000 * sum(cases) / (1000 * population_k) AS per_100k
FROM ({build_counts_sql("cases_wide")}) JOIN populations USING (iso3, year)
LEFT JOIN economies ON id = iso3
WHERE population_k > 0 AND is_aggregate IS NOT TRUE GROUP BY iso3, name, year, population_k"""

CASE_AGE_PROFILE_SQL = f"""
WITH {TIDY_CTE}
SELECT country, type, age,
       (sum(cases) FILTER (sex = 'm'))::BIGINT AS male_cases,
       (sum(cases) FILTER (sex = 'f'))::BIGINT AS female_cases,
       sum(cases) / nullif(sum(sum(cases)) OVER (PARTITION BY country, type), 0) AS age_share
FROM tidy WHERE sex IN ('m', 'f') GROUP BY country, type, age"""

CASE_COLUMN_PROFILE_SQL = f"""
WITH names AS (
    SELECT column_name, string_split(replace(column_name, 'newrel', 'new_rel'), '_') AS parts
    FROM (DESCRIBE cases_wide) WHERE column_name NOT IN ('country', 'iso2', 'iso3', 'year'))
SELECT column_name, parts[2] AS type, substr(parts[3], 1, 1) AS sex, substr(parts[3], 2) AS age,
       count(cases) AS n_filled, count(*) FILTER (cases = 0) AS n_zero,
       count(*) FILTER (cases < 0) AS n_negative,
       count(cases) FILTER (country IS NULL OR year IS NULL) AS n_lost,
       sum(cases)::BIGINT AS total, max(cases) AS largest
FROM names LEFT JOIN ({build_counts_sql("cases_wide")}) USING (column_name) GROUP BY column_name, parts"""

_OUTER_SPACE = r"'^[\pZ\t-\r\x1C-\x1F\x85]+|[\pZ\t-\r\x1C-\x1F\x85]+$'"

COUNTRY_SPELLINGS_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY stripped) AS n_spellings
FROM (
    SELECT country, regexp_replace(country, {_OUTER_SPACE}, '', 'g') AS stripped, count(*) AS n_rows
    FROM cases_wide WHERE country IS NOT NULL GROUP BY country)"""

CASE_ECONOMY_MATCHING_SQL = f"""
WITH candidates AS (
    SELECT id, name, nfc_normalize(lower(regexp_replace(name, {_OUTER_SPACE}, '', 'g'))) AS key
    FROM economies WHERE is_aggregate IS NOT TRUE),
pairs AS (
    SELECT country, iso3, count(*) AS n_returns,
           coalesce(sum(list_sum([{", ".join(CASE_COUNTS)}])), 0)::BIGINT AS cases,
           nullif(nfc_normalize(lower(regexp_replace(country, {_OUTER_SPACE}, '', 'g'))), '') AS key
    FROM cases_wide GROUP BY country, iso3),
verdicts AS (
    SELECT *,
           CASE WHEN iso3 IN (SELECT id FROM candidates) THEN 'code' WHEN len(named) = 1 THEN 'name'
                WHEN len(named) > 1 THEN 'ambiguous' ELSE 'unmatched' END AS status
    FROM pairs LEFT JOIN (SELECT key, list(id) AS named FROM candidates GROUP BY key) USING (key))
SELECT country, iso3, status, id AS economy, name AS economy_name, n_returns, cases
FROM verdicts
LEFT JOIN candidates ON id = CASE status WHEN 'code' THEN iso3 WHEN 'name' THEN named[1] END"""

APPROX_HEAVY_COUNTRIES_SQL = f"""
WITH {TIDY_CTE}
SELECT year, country, sum(cases)::BIGINT AS est_cases,
       (sum(sum(cases)) OVER (PARTITION BY year))::BIGINT AS year_cases
FROM tidy WHERE cases > 0 GROUP BY year, country QUALIFY est_cases * 100 >= year_cases"""
