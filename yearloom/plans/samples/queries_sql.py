"""DuckDB reference SQL for testing the sample reports. Expects views named after the tables."""

_FIELD_PATTERN = r'("([^"]|"")*"|[^",\r\n]*)'

_CELLS_CTE = rf"""
texts AS (SELECT file_id, regexp_replace(csv_text, '^\x{{FEFF}}', '') AS body FROM sample_files),
lines AS (
    SELECT file_id, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line
    FROM (SELECT file_id, regexp_split_to_array(body, '\r?\n') AS lines FROM texts)),
parsed AS MATERIALIZED (
    SELECT file_id, line_no,
           [CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END
            FOR raw IN regexp_extract_all(',' || line, ',{_FIELD_PATTERN}', 1)] AS fields
    FROM lines WHERE line <> '' AND regexp_full_match(line, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*')),
fields AS MATERIALIZED (
    SELECT file_id, line_no, len(fields) AS width,
           generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS field
    FROM parsed),
headers AS (SELECT file_id, width, column_no, field AS column_name FROM fields WHERE line_no = 1),
cells AS (
    SELECT file_id, line_no, column_no, column_name,
           CASE WHEN field NOT IN (
               '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>',
               '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
                THEN field END AS text_value,
           CASE WHEN regexp_full_match(field, '-?([0-9]+\.?[0-9]*|\.[0-9]+)')
                THEN field::DOUBLE END AS number_value
    FROM fields JOIN headers USING (file_id, width, column_no) WHERE line_no > 1)"""

CSV_SCAN_SQL = f"WITH {_CELLS_CTE} FROM cells"

CSV_SCHEMA_INFERENCE_SQL = f"""
WITH {_CELLS_CTE}
SELECT file_id, column_no, column_name,
       CASE WHEN count(number_value) < count(text_value) THEN 'string'
            WHEN bool_and(regexp_full_match(text_value, '-?[0-9]{{1,18}}')) THEN 'bigint'
            ELSE 'double' END AS inferred_type,
       count(text_value) AS n_values, count(line_no) - count(text_value) AS n_missing
FROM headers LEFT JOIN cells USING (file_id, column_no, column_name) GROUP BY ALL"""
