"""DuckDB reference queries that tests use to verify the final output of each streaming job."""

from yearloom.plans.cases.queries_sql import TOP_COUNTRY_SERIES_SQL
from yearloom.plans.emissions.queries_sql import LABELLED_ECONOMIES_CTE
from yearloom.plans.releases.queries_sql import RELEASES_CTE

STREAM_TOP_COUNTRY_SERIES_SQL = TOP_COUNTRY_SERIES_SQL

STREAM_INDICATOR_LATEST_SQL = f"""
WITH {RELEASES_CTE}
SELECT economy, series, year, obs_id, released_at, value, n_releases
FROM winners
JOIN (SELECT economy, series, year, count(DISTINCT obs_id) AS n_releases FROM releases GROUP BY ALL)
USING (economy, series, year)"""

STREAM_REGION_TOTALS_SQL = f"""
WITH {RELEASES_CTE}, {LABELLED_ECONOMIES_CTE}
SELECT coalesce(region, '') AS region, year, sum(value) AS co2_total, count(*) AS reporting
FROM winners LEFT JOIN labelled ON iso3 = economy
WHERE series = 'EN.GHG.CO2.MT.CE.AR5' AND value IS NOT NULL AND is_aggregate IS NOT TRUE
GROUP BY ALL"""

STREAM_RELEASE_ACTIVITY_SQL = """
SELECT released_at::DATE AS release_day, count(*) AS n_releases,
       count(*) FILTER (obs_value IS NULL OR isnan(obs_value)) AS n_withdrawn,
       count(*) FILTER (received_at > released_at + INTERVAL 24 HOUR) AS n_late,
       max(received_at) AS last_received_at
FROM (SELECT DISTINCT ON (obs_id) * FROM indicator_feed) GROUP BY ALL"""
