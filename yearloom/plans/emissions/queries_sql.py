"""DuckDB reference queries for testing the emissions reports. View names match the table names."""

LABELLED_ECONOMIES_CTE = """
labelled AS (
    SELECT id AS iso3, name AS country, is_aggregate,
           CASE WHEN r.code IS NULL THEN region_code ELSE r.label END AS region,
           CASE WHEN i.code IS NULL THEN income_code ELSE i.label END AS income_group
    FROM economies
    LEFT JOIN region_labels r ON r.code = region_code
    LEFT JOIN income_labels i ON i.code = income_code)"""

CELLS_CTE = """
cells AS (
    SELECT economy, series, name[3:]::INT AS year, CASE WHEN NOT isnan(cell) THEN cell END AS value
    FROM indicator_wide
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (economy, series))))
    WHERE series IN ('EN.GHG.CO2.MT.CE.AR5', 'EN.GHG.CO2.PC.CE.AR5'))"""

PANEL_CTE = f"""{LABELLED_ECONOMIES_CTE}, {CELLS_CTE},
panel AS MATERIALIZED (
    SELECT economy AS iso3, country, region, income_group, year,
           avg(value) FILTER (series = 'EN.GHG.CO2.MT.CE.AR5') AS co2_total,
           avg(value) FILTER (series = 'EN.GHG.CO2.PC.CE.AR5') AS co2_per_capita
    FROM cells LEFT JOIN labelled ON labelled.iso3 = economy
    WHERE economy IS NOT NULL AND value IS NOT NULL AND is_aggregate IS NOT TRUE GROUP BY ALL),
totals AS (SELECT iso3, year, co2_total FROM panel WHERE co2_total IS NOT NULL),
measures AS (FROM panel UNPIVOT INCLUDE NULLS (value FOR metric IN (co2_total, co2_per_capita))),
opening AS (SELECT CASE WHEN max(year) > 2020 THEN max(year) - 3 ELSE max(year) END AS year
            FROM panel)"""

_VIEWS_CTE = f"""{PANEL_CTE},
views AS (
    SELECT * REPLACE (coalesce(metric, 'co2_total') AS metric,
                      coalesce(year, (FROM opening)) AS year)
    FROM emission_views WHERE metric IS NULL OR metric IN ('co2_total', 'co2_per_capita')),
scoped AS (
    SELECT view_id, iso3, country, value,
           row_number() OVER (PARTITION BY view_id ORDER BY value DESC NULLS LAST, iso3) AS rank
    FROM views JOIN measures USING (year, metric)
    WHERE (coalesce(len(regions), 0) = 0 OR list_contains(regions, region))
      AND (coalesce(len(income_groups), 0) = 0 OR list_contains(income_groups, income_group)))"""

INDICATOR_PANEL_SQL = f"WITH {PANEL_CTE} FROM panel"

INDICATOR_UNPIVOT_SQL = f"WITH {CELLS_CTE} FROM cells"

EMISSIONS_DASHBOARD_JOB_SQL = f"""
WITH {PANEL_CTE},
shown AS (
    SELECT iso3, country, year, co2_total AS value,
           row_number() OVER (ORDER BY co2_total DESC NULLS LAST, iso3) AS place
    FROM panel JOIN opening USING (year))
SELECT 'map' AS section, iso3, country, year, value FROM shown WHERE value IS NOT NULL
UNION ALL
SELECT 'top', iso3, country, year, value FROM shown WHERE value IS NOT NULL AND place <= 10
UNION ALL
SELECT 'kpi', 'ALL', NULL, year, sum(value) FROM shown WHERE value IS NOT NULL GROUP BY year
UNION ALL
SELECT 'trend', iso3, country, year, co2_total FROM panel
WHERE country IN (SELECT country FROM shown WHERE place <= 5)"""

EMISSIONS_SIDEBAR_JOB_SQL = f"""
WITH {PANEL_CTE},
shown AS (
    SELECT iso3, country, year, co2_per_capita AS value, NULL::BIGINT AS reporting FROM panel
    WHERE year = 2015 AND co2_per_capita IS NOT NULL AND region IN ('Northreach', 'Sunder Coast')
      AND income_group IN ('High tier', 'Upper middle tier'))
SELECT 'map' AS section, * FROM shown
UNION ALL (SELECT 'top', * FROM shown ORDER BY value DESC, iso3 LIMIT 10)
UNION ALL SELECT 'kpi', 'ALL', NULL, 2015, avg(value), count(*) FROM shown
UNION ALL SELECT 'trend', iso3, country, year, co2_per_capita, NULL FROM panel
          WHERE country IN ('Borinthe', 'Elvarra', 'Hathorin')"""

PANEL_SORTED_EXPORT_SQL = f"""
WITH {PANEL_CTE}
SELECT row_number() OVER (ORDER BY country NULLS LAST, year, iso3) AS position, * FROM panel"""

FILTER_OPTIONS_SQL = f"""
WITH {PANEL_CTE}
SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY value) AS position
FROM (SELECT 'region' AS dimension, region AS value FROM panel WHERE region <> ''
      UNION SELECT 'income_group', income_group FROM panel WHERE income_group <> ''
      UNION SELECT 'country', country FROM panel
            WHERE country IS NOT NULL AND region IN ('Northreach', 'Vestmerrow'))"""

DEFAULT_PERIOD_SQL = f"""
WITH {PANEL_CTE}
SELECT count(*) AS n_rows, min(year) AS min_year, max(year) AS max_year,
       (FROM opening) AS default_year
FROM panel"""

SCOPE_KPIS_SQL = f"""
WITH {PANEL_CTE},
asked AS (
    SELECT scope, unnest(['co2_total', 'co2_per_capita']) AS metric, year
    FROM (SELECT unnest(['Global', 'Filtered']) AS scope, year FROM opening)),
scoped AS (
    SELECT 'Global' AS scope, * FROM measures
    UNION ALL
    SELECT 'Filtered', * FROM measures
    WHERE region IN ('Northreach', 'Vestmerrow') AND income_group = 'High tier'),
figures AS (
    SELECT scope, metric, year, count(value) AS reporting,
           CASE metric WHEN 'co2_total' THEN sum(value) ELSE avg(value) END AS value
    FROM asked LEFT JOIN scoped USING (scope, metric, year) GROUP BY scope, metric, year)
SELECT scope, metric, scope || ' Stats (' || year || ')' AS heading, value,
       CASE metric WHEN 'co2_total' THEN format('{{:,}}', round_even(value, 0)::BIGINT)
                   ELSE format('{{:.2f}}', value) END AS display,
       reporting
FROM figures"""

MAP_SNAPSHOT_SQL = f"""
WITH {PANEL_CTE}
SELECT iso3, country, co2_per_capita AS value FROM panel JOIN opening USING (year)
WHERE income_group IN ('High tier', 'Upper middle tier') AND co2_per_capita IS NOT NULL"""

COUNTRY_LEADERBOARD_SQL = f"""
WITH {PANEL_CTE},
board AS (
    SELECT metric, row_number() OVER (PARTITION BY metric ORDER BY value DESC, iso3)::INT AS rank,
           iso3, country, value
    FROM measures JOIN opening USING (year) WHERE value IS NOT NULL QUALIFY rank <= 10),
bars AS (
    SELECT metric, country,
           row_number() OVER (PARTITION BY metric ORDER BY sum(value), country)::INT AS position
    FROM board WHERE country IS NOT NULL GROUP BY metric, country)
SELECT board.*, position FROM board LEFT JOIN bars USING (metric, country)"""

COUNTRY_TRENDS_SQL = f"""
WITH {PANEL_CTE}
SELECT iso3, country, year, co2_total AS value FROM panel
WHERE country IN ('Avelund', 'Dovrék', 'Fenn d''Oru', 'Mirk Station', 'borinthe')"""

DEFAULT_COMPARISON_SQL = f"""
WITH {PANEL_CTE},
picked AS (
    SELECT DISTINCT scope, country
    FROM (SELECT 'Global' AS scope, * FROM panel
          UNION ALL SELECT 'Filtered', * FROM panel WHERE region = 'Polar Stations')
    JOIN opening USING (year)
    QUALIFY row_number() OVER (PARTITION BY scope ORDER BY co2_total DESC NULLS LAST, iso3) <= 5)
SELECT scope, iso3, country, year, co2_total AS value FROM picked JOIN panel USING (country)"""

VIEW_KPIS_SQL = f"""
WITH {_VIEWS_CTE}
SELECT view_id, year, CASE metric WHEN 'co2_total' THEN sum(value) ELSE avg(value) END AS value,
       count(value) AS reporting
FROM views LEFT JOIN scoped USING (view_id) GROUP BY view_id, year, metric"""

VIEW_LEADERBOARDS_SQL = f"""
WITH {_VIEWS_CTE}
SELECT view_id, rank::INT AS rank, iso3, country, value
FROM scoped WHERE rank <= 10 AND value IS NOT NULL"""

VIEW_TRENDS_SQL = f"""
WITH {_VIEWS_CTE},
chosen AS (
    SELECT view_id, metric, unnest(countries) AS country FROM views
    UNION
    SELECT view_id, metric, country FROM views JOIN scoped USING (view_id)
    WHERE countries IS NULL AND rank <= 5)
SELECT view_id, iso3, year, value FROM chosen JOIN measures USING (metric, country)"""

SCOPE_KPI_CUBE_SQL = f"""
WITH {PANEL_CTE},
levels AS (
    SELECT 'all' AS level, * REPLACE ('' AS region, '' AS income_group) FROM panel
    UNION ALL SELECT 'region', * REPLACE ('' AS income_group) FROM panel WHERE region <> ''
    UNION ALL SELECT 'income', * REPLACE ('' AS region) FROM panel WHERE income_group <> ''
    UNION ALL SELECT 'both', * FROM panel WHERE region <> '' AND income_group <> '')
SELECT level, year, region, income_group, sum(co2_total) AS total_sum,
       avg(co2_per_capita) AS per_capita_mean, count(co2_total) AS n_total,
       count(co2_per_capita) AS n_per_capita
FROM levels GROUP BY ALL"""

REGIONAL_LEADERBOARDS_SQL = f"""
WITH {PANEL_CTE}
SELECT region, year, metric,
       row_number() OVER (PARTITION BY region, year, metric ORDER BY value DESC, iso3)::INT AS rank,
       iso3, country, value
FROM measures WHERE region <> '' AND value IS NOT NULL QUALIFY rank <= 10"""

WEIGHTED_PER_CAPITA_SQL = f"""
WITH {PANEL_CTE}
SELECT region, year, count(*) AS n_economies, sum(co2_total / co2_per_capita) AS population_m,
       sum(co2_total) / population_m AS weighted_mean, avg(co2_per_capita) AS plain_mean
FROM panel WHERE region <> '' AND co2_total > 0 AND co2_per_capita > 0 GROUP BY region, year"""

REPORTING_COVERAGE_SQL = f"""
WITH {PANEL_CTE},
calendar AS (
    SELECT column_name[3:]::INT AS year, unnest(['co2_total', 'co2_per_capita']) AS metric
    FROM (DESCRIBE indicator_wide) WHERE column_name NOT IN ('economy', 'series')),
reports AS (
    SELECT *, min(year) OVER own AS first_year, max(year) OVER own AS last_year
    FROM measures WHERE value IS NOT NULL WINDOW own AS (PARTITION BY iso3, metric))
SELECT year, metric, count(value) AS reporting, count(*) FILTER (year = first_year) AS n_first,
       count(*) FILTER (year = last_year) AS n_last,
       count(value) / nullif((SELECT count(DISTINCT iso3) FROM panel), 0) AS coverage
FROM calendar LEFT JOIN reports USING (year, metric) GROUP BY year, metric"""

CASES_WITH_EMISSIONS_SQL = f"""
WITH {PANEL_CTE},
case_sums AS (
    SELECT iso3, year, sum(cases)::BIGINT AS cases
    FROM cases_wide UNPIVOT (cases FOR name IN (COLUMNS(* EXCLUDE (country, iso2, iso3, year))))
    WHERE iso3 IS NOT NULL AND year IS NOT NULL GROUP BY ALL)
SELECT iso3, name AS country, year, cases, co2_total, co2_per_capita
FROM (FROM case_sums FULL JOIN panel USING (iso3, year)) LEFT JOIN economies ON id = iso3
WHERE is_aggregate IS NOT TRUE"""

EMISSION_CHANGES_SQL = f"""
WITH {PANEL_CTE}
SELECT now.iso3, now.year, now.co2_total,
       max(past.co2_total) FILTER (past.year = now.year - 1) AS previous_total,
       now.co2_total / nullif(previous_total, 0) AS ratio,
       avg(past.co2_total) AS mean_5y, count(*)::INT AS n_5y
FROM totals now JOIN totals past
  ON past.iso3 = now.iso3 AND past.year BETWEEN now.year - 4 AND now.year
GROUP BY now.iso3, now.year, now.co2_total"""

CUMULATIVE_EMISSIONS_SQL = f"""
WITH {PANEL_CTE}
SELECT *, sum(co2_total) OVER (PARTITION BY iso3 ORDER BY year) AS cumulative,
       cumulative / nullif(sum(co2_total) OVER (ORDER BY year), 0) AS cumulative_share
FROM totals"""

EMISSION_RANK_MOVES_SQL = f"""
WITH {PANEL_CTE},
ranks AS (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY co2_total DESC, iso3) AS rank
    FROM totals)
SELECT now.*, past.rank AS previous_rank, past.rank - now.rank AS places_gained
FROM ranks now LEFT JOIN ranks past ON past.iso3 = now.iso3 AND past.year = now.year - 1"""

PANEL_GAP_FILL_SQL = f"""
WITH {PANEL_CTE},
calendar AS (
    SELECT iso3, unnest(generate_series(min(year), max(year)))::INT AS year
    FROM totals GROUP BY iso3)
SELECT c.iso3, c.year,
       CASE WHEN a.year = c.year THEN a.co2_total
            ELSE a.co2_total + (b.co2_total - a.co2_total) * (c.year - a.year) / (b.year - a.year)
       END AS value,
       a.year <> c.year AS is_filled
FROM calendar c
ASOF JOIN totals a ON a.iso3 = c.iso3 AND a.year <= c.year
ASOF JOIN totals b ON b.iso3 = c.iso3 AND b.year >= c.year"""

EMISSION_TREND_FIT_SQL = f"""
WITH {PANEL_CTE}
SELECT iso3, count(*) AS n_years, max(year) AS last_year, regr_slope(co2_total, year) AS slope,
       regr_intercept(co2_total, year) + slope * last_year AS fitted_last,
       CASE WHEN min(co2_total) < max(co2_total) THEN regr_r2(co2_total, year) END AS r2
FROM totals GROUP BY iso3 HAVING count(*) >= 3"""

LATEST_REPORTED_VALUES_SQL = f"""
WITH {PANEL_CTE}
SELECT iso3, metric, year AS value_year, value, (FROM opening) - year AS years_old
FROM measures WHERE value IS NOT NULL AND year <= (FROM opening)
QUALIFY year = max(year) OVER (PARTITION BY iso3, metric)"""

INDICATOR_LOAD_AUDIT_SQL = f"""
WITH {CELLS_CTE},
used AS (
    SELECT economy, series, economies.* FROM indicator_wide LEFT JOIN economies ON id = economy
    WHERE series IN ('EN.GHG.CO2.MT.CE.AR5', 'EN.GHG.CO2.PC.CE.AR5'))
FROM (
    SELECT economy, 'unlisted' AS issue FROM used WHERE id IS NULL
    UNION SELECT economy, 'rollup' FROM used WHERE is_aggregate
    UNION SELECT economy, 'one_series' FROM used GROUP BY economy HAVING count(DISTINCT series) = 1
    UNION SELECT economy, 'no_values' FROM cells GROUP BY economy HAVING count(value) = 0
    UNION SELECT economy, 'repeated' FROM used GROUP BY economy, series HAVING count(*) > 1
    UNION SELECT economy, 'conflict' FROM cells
          GROUP BY economy, series, year HAVING count(DISTINCT value) > 1
    UNION SELECT economy, 'unknown_region' FROM used
          WHERE region_code <> '' AND region_code NOT IN (SELECT code FROM region_labels)
    UNION SELECT economy, 'unknown_income' FROM used
          WHERE income_code <> '' AND income_code NOT IN (SELECT code FROM income_labels))
WHERE economy IS NOT NULL"""

LABEL_OUTAGE_DRILL_SQL = f"""
WITH {LABELLED_ECONOMIES_CTE}
SELECT 'complete' AS scenario, iso3 AS id, region, income_group FROM labelled
UNION ALL
SELECT 'income_missing', id, region_code, income_code FROM economies"""

STORED_COUNTRY_TRENDS_SQL = COUNTRY_TRENDS_SQL

SAVED_COUNTRY_TRENDS_SQL = f"""
WITH {PANEL_CTE}
SELECT iso3, country, year, co2_total AS value FROM panel
WHERE country IN (SELECT unnest(countries) FROM emission_views)"""

ALL_SERIES_PIVOT_SQL = """
WITH means AS (
    SELECT economy, name[3:]::INT AS year, series, avg(cell) AS value
    FROM indicator_wide UNPIVOT (cell FOR name IN (COLUMNS(* EXCLUDE (economy, series))))
    WHERE economy IS NOT NULL AND series IS NOT NULL AND NOT isnan(cell) GROUP BY ALL)
SELECT economy, year, series, (dense_rank() OVER (ORDER BY series))::INT AS column_no,
       (count(*) OVER (PARTITION BY economy, year))::INT AS n_filled, value
FROM means"""
