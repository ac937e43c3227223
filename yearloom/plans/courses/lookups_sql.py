"""DuckDB reference SQL for testing the course lookups. Expects views named after the tables."""

from yearloom.plans.courses.queries_sql import COURSE_PLACEHOLDER_WEEKS_SQL

ALL_ENTRIES_SQL = """
SELECT 'weeks' AS page, course_id, week_no AS number, title FROM course_weeks
UNION ALL SELECT 'sessions', course_id, session_no, title FROM course_sessions"""

WEEKS_BEHIND_TABS_SQL = """
SELECT course_id, week_no, entry_id, title FROM course_weeks WHERE week_no IS NOT NULL
QUALIFY entry_id = min(entry_id) OVER (PARTITION BY course_id, week_no)"""

UNWRITTEN_WEEKS_SQL = f"""
SELECT course_id, week_no, title FROM ({COURSE_PLACEHOLDER_WEEKS_SQL}) WHERE is_placeholder"""

WEEK_HEADINGS_SQL = """
SELECT entry_id, 'Week ' || week_no || '. ' || title AS heading FROM course_weeks"""

SHORT_TITLES_SQL = """
SELECT entry_id, regexp_extract(title, '^[^ ]*( [^ ]*){0,2}') AS short_title FROM course_weeks"""

WEEK_DESCRIPTIONS_SQL = """
SELECT entry_id,
       CASE WHEN description <> '' THEN description ELSE 'This week has not been planned yet.' END
           AS description
FROM course_weeks"""

WEEK_SIZES_SQL = """
SELECT entry_id, coalesce(len(topics), 0)::INT AS n_topics,
       coalesce(len(problems), 0)::INT AS n_problems
FROM course_weeks"""

COURSE_SIZES_SQL = """
SELECT course_id, coalesce(sum(len(problems)), 0)::BIGINT AS n_problems
FROM course_weeks GROUP BY course_id"""

LEADING_TOPICS_SQL = """
SELECT entry_id, concat(topics[1], CASE WHEN len(topics) > 1 THEN ', ' END, topics[2]) AS topics
FROM course_weeks"""

NUMBERED_TOPICS_SQL = """
SELECT entry_id,
       coalesce(list_aggregate([i || '. ' || topic FOR topic, i IN topics], 'string_agg', '; '), '')
           AS topics
FROM course_weeks"""

WEEK_TOPICS_SQL = """
SELECT entry_id, generate_subscripts(topics, 1)::INT AS position, unnest(topics) AS topic
FROM course_weeks"""

OPENING_PROBLEMS_SQL = """
SELECT entry_id, problems[1][1] AS name, problems[1][2] AS difficulty, problems[1][3] AS url
FROM course_weeks"""

MOCK_STEPS_SQL = """
SELECT entry_id, generate_subscripts(mock_format, 1)::INT AS step_no,
       unnest(mock_format) AS step_text
FROM course_sessions
UNION ALL
SELECT entry_id, 0, NULL FROM course_sessions WHERE coalesce(len(mock_format), 0) = 0"""

SESSION_LINK_COUNTS_SQL = """
SELECT entry_id, n || CASE n WHEN 1 THEN ' link' ELSE ' links' END AS links
FROM (SELECT entry_id, coalesce(len(sql_items), 0) + coalesce(len(python_items), 0) AS n
      FROM course_sessions)"""
