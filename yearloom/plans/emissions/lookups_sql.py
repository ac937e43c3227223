"""DuckDB SQL equivalents of the emissions lookups, for tests. View names match the table names."""

from yearloom.plans.emissions.queries_sql import (
    COUNTRY_LEADERBOARD_SQL,
    LABELLED_ECONOMIES_CTE,
    PANEL_CTE,
    PANEL_SORTED_EXPORT_SQL,
)

CO2_SERIES_SQL = """
SELECT economy, series, CASE WHEN NOT isnan(COLUMNS('^yr.*')) THEN COLUMNS('^yr.*') END
FROM indicator_wide WHERE series IN ('EN.GHG.CO2.MT.CE.AR5', 'EN.GHG.CO2.PC.CE.AR5')"""

NAMED_SERIES_SQL = """
SELECT economy AS iso3, series, count(*) AS n_rows, name AS country
FROM indicator_wide LEFT JOIN economies ON id = economy GROUP BY ALL"""

SERIES_WITHOUT_ROLLUPS_SQL = """
SELECT economy AS iso3, series, count(*) AS n_rows FROM indicator_wide
WHERE NOT EXISTS (FROM economies WHERE id = economy AND is_aggregate) GROUP BY ALL"""

ECONOMY_LIST_SQL = "FROM economies"

ECONOMY_NAMES_SQL = "SELECT id, name, is_aggregate FROM economies"

CODED_ECONOMIES_SQL = """
SELECT id AS iso3, name AS country, is_aggregate, region_code AS region, income_code AS income_group
FROM economies"""

LABELLED_ECONOMIES_SQL = f"WITH {LABELLED_ECONOMIES_CTE} FROM labelled"

ECONOMIES_WITH_REGION_SQL = (
    f"WITH {LABELLED_ECONOMIES_CTE} FROM labelled WHERE region <> ''"
)

LABEL_USAGE_SQL = """
SELECT 'region' AS kind, code, label, count(id) AS n_economies
FROM region_labels LEFT JOIN economies ON region_code = code GROUP BY ALL
UNION ALL
SELECT 'income', code, label, count(id)
FROM income_labels LEFT JOIN economies ON income_code = code GROUP BY ALL"""

PANEL_SHAPE_SQL = f"""
WITH {PANEL_CTE} SELECT count(*) AS n_rows, 7 AS n_columns, count(*) = 0 AS is_empty FROM panel"""

PANEL_YEARS_SQL = (
    f"WITH {PANEL_CTE} SELECT min(year) AS min_year, max(year) AS max_year FROM panel"
)

PANEL_COUNTRIES_SQL = f"""
WITH {PANEL_CTE}
SELECT country, row_number() OVER (ORDER BY country) AS position
FROM panel WHERE country IS NOT NULL GROUP BY country"""

PANEL_IN_SCOPE_SQL = (
    f"WITH {PANEL_CTE} FROM panel WHERE region IN ('Northreach', 'Vestmerrow')"
)

SORTED_PANEL_SQL = PANEL_SORTED_EXPORT_SQL

PANEL_PREVIEW_SQL = f"""
SELECT * REPLACE (position::INT AS position) FROM ({SORTED_PANEL_SQL}) WHERE position <= 5"""

FORMATTED_PANEL_SQL = rf"""
WITH {PANEL_CTE}
SELECT iso3, year,
       reverse(regexp_replace(
           regexp_replace(reverse(printf('%.0f', co2_total)), '([0-9]{{3}})', '\1,', 'g'),
           ',(-?)$', '\1')) AS co2_total,
       printf('%.2f', co2_per_capita) AS co2_per_capita
FROM panel"""

CHOSEN_MEASURE_SQL = (
    f"WITH {PANEL_CTE} SELECT iso3, country, year, co2_per_capita AS value FROM panel"
)

REPORTED_MEASURE_SQL = f"""
WITH {PANEL_CTE} SELECT iso3, country, year, co2_total AS value FROM panel WHERE value IS NOT NULL"""

OPENING_YEAR_ROWS_SQL = f"WITH {PANEL_CTE} FROM panel WHERE year = (FROM opening)"

STORED_OPENING_YEAR_ROWS_SQL = OPENING_YEAR_ROWS_SQL

WORLD_TOTAL_SQL = f"SELECT sum(co2_total) AS co2_total FROM ({OPENING_YEAR_ROWS_SQL})"

WORLD_MEAN_SQL = (
    f"SELECT avg(co2_per_capita) AS co2_per_capita FROM ({OPENING_YEAR_ROWS_SQL})"
)

COMPARED_BY_DEFAULT_SQL = f"""
SELECT iso3, country, year, co2_total AS value FROM ({OPENING_YEAR_ROWS_SQL})
ORDER BY value DESC NULLS LAST, iso3 LIMIT 5"""

LARGEST_EMITTERS_SQL = f"""
SELECT rank, iso3, country, value FROM ({COUNTRY_LEADERBOARD_SQL}) WHERE metric = 'co2_total'"""

RANKING_BARS_SQL = f"""
SELECT position, country, sum(value) AS value FROM ({COUNTRY_LEADERBOARD_SQL})
WHERE metric = 'co2_total' AND country IS NOT NULL GROUP BY ALL"""
