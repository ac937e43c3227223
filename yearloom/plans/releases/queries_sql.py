"""DuckDB reference SQL for testing the release reports. Expects views named after the tables."""

from yearloom.plans.emissions.queries_sql import PANEL_CTE

_DATED_CTE = """
dated AS (
    SELECT *, CASE WHEN NOT isnan(obs_value) THEN obs_value END AS value,
           CASE WHEN regexp_full_match(replace(period_code, 'YR', ''), '[0-9]{4}')
                THEN replace(period_code, 'YR', '')::INT END AS year
    FROM indicator_feed)"""

RELEASES_CTE = f"""{_DATED_CTE},
releases AS (FROM dated WHERE economy IS NOT NULL AND series IS NOT NULL AND year IS NOT NULL),
winners AS (
    FROM releases QUALIFY row_number() OVER (
        PARTITION BY economy, series, year ORDER BY released_at DESC, obs_id DESC) = 1)"""

RELEASE_MEANS_SQL = """
SELECT economy, period_code,
       avg(obs_value) FILTER (series = 'EN.GHG.CO2.MT.CE.AR5') AS co2_total,
       avg(obs_value) FILTER (series = 'EN.GHG.CO2.PC.CE.AR5') AS co2_per_capita
FROM indicator_feed
WHERE economy IS NOT NULL AND period_code IS NOT NULL AND NOT isnan(obs_value)
  AND series IN ('EN.GHG.CO2.MT.CE.AR5', 'EN.GHG.CO2.PC.CE.AR5')
GROUP BY ALL"""

RELEASE_PERIODS_SQL = f"""
WITH {_DATED_CTE}
SELECT obs_id, period_code, year, EXISTS (FROM dated WHERE period_code LIKE 'YR%') AS any_prefixed
FROM dated"""

FEED_USES_YEAR_PREFIX_SQL = """
SELECT EXISTS (FROM indicator_feed WHERE period_code LIKE 'YR%') AS any_prefixed"""

INDICATOR_AS_OF_SQL = f"""
WITH {RELEASES_CTE}
SELECT as_of, economy, series, year, obs_id, value
FROM (SELECT *, unnest(['2025-07-01', '2026-01-01', '2026-07-01']::DATE[]) AS as_of FROM releases)
WHERE received_at < as_of
QUALIFY value IS NOT NULL AND row_number() OVER (
    PARTITION BY as_of, economy, series, year ORDER BY released_at DESC, obs_id DESC) = 1"""

REVISION_HISTORY_SQL = f"""
WITH {RELEASES_CTE},
instants AS (
    FROM releases QUALIFY row_number() OVER (
        PARTITION BY economy, series, year, released_at ORDER BY obs_id DESC) = 1),
starts AS (
    FROM instants WINDOW history AS (PARTITION BY economy, series, year ORDER BY released_at)
    QUALIFY row_number() OVER history = 1 OR value IS DISTINCT FROM lag(value) OVER history)
SELECT economy, series, year, released_at AS valid_from,
       lead(released_at) OVER (PARTITION BY economy, series, year ORDER BY released_at) AS valid_to,
       value
FROM starts"""

SUSPECT_REVISIONS_SQL = f"""
WITH {PANEL_CTE}, {RELEASES_CTE}
SELECT economy, series, winners.year, released_at, obs_id, value,
       CASE series WHEN 'EN.GHG.CO2.MT.CE.AR5' THEN co2_total
                   WHEN 'EN.GHG.CO2.PC.CE.AR5' THEN co2_per_capita END AS panel_value
FROM winners JOIN panel ON iso3 = economy AND panel.year = winners.year
WHERE panel_value > 0 AND (value >= 5 * panel_value OR 5 * value <= panel_value)"""

PANEL_UPSERT_SQL = f"""
WITH {PANEL_CTE}, {RELEASES_CTE},
updates AS (
    SELECT economy AS iso3, year, series, obs_id, value FROM winners
    WHERE economy NOT IN (SELECT id FROM economies WHERE is_aggregate)),
merged AS (
    SELECT iso3, year,
           CASE WHEN t.obs_id IS NULL THEN co2_total ELSE t.value END AS co2_total,
           CASE WHEN p.obs_id IS NULL THEN co2_per_capita ELSE p.value END AS co2_per_capita,
           t.obs_id IS NOT NULL OR p.obs_id IS NOT NULL AS revised
    FROM panel
    FULL JOIN (FROM updates WHERE series = 'EN.GHG.CO2.MT.CE.AR5') t USING (iso3, year)
    FULL JOIN (FROM updates WHERE series = 'EN.GHG.CO2.PC.CE.AR5') p USING (iso3, year))
FROM merged WHERE co2_total IS NOT NULL OR co2_per_capita IS NOT NULL"""
