"""DuckDB reference SQL for testing the course reports. Expects views named after the tables."""

COURSE_OVERVIEW_SQL = """
SELECT entry_id, course_id, 'Week ' || week_no || '. ' || title AS heading,
       coalesce(len(problems), 0)::INT AS n_problems,
       concat(n_problems, ' problems · ', topics[1], CASE WHEN len(topics) > 1 THEN ', ' END,
              topics[2]) AS summary,
       (sum(n_problems) OVER (PARTITION BY course_id))::BIGINT AS course_problems
FROM course_weeks"""

COURSE_TABS_SQL = """
WITH entries AS (
    SELECT 'weeks' AS page, course_id, entry_id, week_no::VARCHAR AS tab_id,
           week_no || ' ' || array_to_string(string_split(title, ' ')[1:3], ' ') AS label
    FROM course_weeks
    UNION ALL
    SELECT 'sessions', course_id, entry_id, 'session-' || session_no, 'Session ' || session_no
    FROM course_sessions)
SELECT page, course_id,
       row_number() OVER (PARTITION BY page, course_id ORDER BY entry_id)::INT AS position,
       tab_id, label
FROM entries
UNION ALL
SELECT DISTINCT page, course_id, 0, 'overview', 'Overview' FROM entries"""

COURSE_WEEK_PROBLEMS_SQL = """
WITH shown AS (
    FROM course_weeks WHERE week_no IS NOT NULL
    QUALIFY entry_id = min(entry_id) OVER (PARTITION BY course_id, week_no))
SELECT course_id, week_no, position::INT AS position,
       problem[1] AS name, problem[2] AS difficulty, problem[3] AS url
FROM (SELECT *, generate_subscripts(problems, 1) AS position, unnest(problems) AS problem
      FROM shown)"""

COURSE_PLACEHOLDER_WEEKS_SQL = """
SELECT course_id, entry_id, week_no, title,
       coalesce(list_aggregate(topics, 'string_agg', '|'), '') AS topics_text,
       problems[1][1] AS first_problem, false AS is_placeholder
FROM course_weeks
UNION ALL
SELECT course_id, NULL, n::INT, 'Week ' || n || ' Placeholder', 'Topic A|Topic B|Topic C',
       'Add problem link', true
FROM (SELECT course_id, max(week_no) AS last_week, unnest(range(1, 11)) AS n
      FROM course_weeks GROUP BY course_id)
WHERE last_week IS NULL OR n > last_week"""

WEEK_TOPIC_LISTS_SQL = """
SELECT entry_id, course_id, week_no,
       coalesce(list_aggregate(['<li>' || topic || '</li>' FOR topic IN topics], 'string_agg', ''),
                '') AS topics_html
FROM course_weeks"""

SESSION_PRACTICE_ITEMS_SQL = """
WITH items AS (
    SELECT entry_id, course_id, session_no, 'sql' AS track,
           generate_subscripts(sql_items, 1) AS place, unnest(sql_items) AS item
    FROM course_sessions
    UNION ALL
    SELECT entry_id, course_id, session_no, 'python',
           generate_subscripts(python_items, 1), unnest(python_items)
    FROM course_sessions)
SELECT entry_id, course_id, session_no,
       row_number() OVER (PARTITION BY entry_id ORDER BY track DESC, place)::INT AS position,
       track, item.subject, CASE WHEN item.concept <> '' THEN item.concept ELSE '—' END AS concept,
       item.title, item.url
FROM items"""

SESSION_PRACTICE_BLOCKS_SQL = """
SELECT entry_id, course_id, track, coalesce(length, 0)::INT AS n_links,
       CASE n_links WHEN 1 THEN '1 link' ELSE n_links || ' links' END AS count_label,
       n_links = 0 AS is_empty
FROM (SELECT entry_id, course_id, unnest(['sql', 'python']) AS track,
             unnest([len(sql_items), len(python_items)]) AS length
      FROM course_sessions)"""

SESSION_DETAILS_SQL = """
WITH shown AS (
    SELECT course_id, 'session-' || session_no AS tab_id, entry_id, title,
           mock_format IS NOT NULL AS has_mock, mock_format
    FROM course_sessions WHERE session_no IS NOT NULL
    QUALIFY entry_id = min(entry_id) OVER (PARTITION BY course_id, session_no))
SELECT * EXCLUDE (mock_format), generate_subscripts(mock_format, 1)::INT AS step_no,
       unnest(mock_format) AS step_text
FROM shown
UNION ALL
SELECT * EXCLUDE (mock_format), 0, NULL FROM shown WHERE coalesce(len(mock_format), 0) = 0"""

SESSION_JSON_EXPORT_SQL = """
SELECT entry_id, course_id, session_no, title, description, len(sql_items)::INT AS n_sql,
       len(python_items)::INT AS n_python, len(mock_format)::INT AS n_mock,
       sql_items[1].url AS first_sql_url, python_items[-1].concept AS last_python_concept
FROM course_sessions"""

EXERCISE_CATALOG_SQL = """
WITH items AS (
    SELECT 'sql' AS kind, course_id, entry_id, unnest(sql_items) AS item FROM course_sessions
    UNION ALL SELECT 'python', course_id, entry_id, unnest(python_items) FROM course_sessions),
links AS (
    FROM (SELECT 'week' AS kind, course_id, 'w' || entry_id AS entry,
                 p[1] AS title, p[2] AS difficulty, p[3] AS url
          FROM (SELECT course_id, entry_id, unnest(problems) AS p FROM course_weeks)
          UNION ALL SELECT kind, course_id, 's' || entry_id, item.title, NULL, item.url FROM items)
    WHERE url NOT IN ('', '#')),
titles AS (
    SELECT url, title FROM links WHERE title <> '' GROUP BY url, title
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY count(*) DESC, title) = 1),
difficulties AS (
    SELECT url, difficulty FROM links WHERE difficulty <> '' GROUP BY url, difficulty
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY count(*) DESC, difficulty) = 1),
counted AS (
    SELECT url, count(*) FILTER (kind = 'week') AS n_week, count(*) FILTER (kind = 'sql') AS n_sql,
           count(*) FILTER (kind = 'python') AS n_python, count(DISTINCT course_id) AS n_courses,
           count(DISTINCT course_id) FILTER (n_entries > 1) AS n_revisiting
    FROM (SELECT *, count(DISTINCT entry) OVER (PARTITION BY url, course_id) AS n_entries
          FROM links)
    GROUP BY url)
SELECT url, title, difficulty, n_week, n_sql, n_python, n_courses, n_revisiting
FROM counted LEFT JOIN titles USING (url) LEFT JOIN difficulties USING (url)"""
