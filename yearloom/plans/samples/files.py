"""Parse the raw text of whole CSV files into records and cells, and infer column types.

Each file has one record per line and a header on line 1. Lines that are empty, malformed or have a
different field count from the header are skipped, but still count towards ``line_no``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    col,
    count,
    explode,
    expr,
    get,
    regexp_replace,
    split,
)

from yearloom.functions import csv
from yearloom.functions.text import replace_literal
from yearloom.operators.reshape import explode_children

LINES_PER_BLOCK = 500

_BYTE_ORDER_MARK = r"\A\x{FEFF}"


def parse_lines(files: DataFrame, lines_per_block: int = LINES_PER_BLOCK) -> DataFrame:
    """Parse all valid lines, including headers, into file_id, line_no, header and fields.

    Files are split into blocks of lines and repartitioned before parsing, so a single large file
    is processed in parallel across all tasks.
    """
    text = replace_literal(
        regexp_replace("csv_text", _BYTE_ORDER_MARK, ""), "\r\n", "\n"
    )
    lines = files.select("file_id", split(text, "\n").alias("lines"))
    block_offsets = f"sequence(0, array_size(lines) - 1, {lines_per_block})"
    blocks = lines.withColumn("header", csv.split_record(get("lines", 0))).selectExpr(
        "file_id",
        "header",
        f"""inline(transform({block_offsets}, skipped -> struct(
                skipped AS skipped, slice(lines, skipped + 1, {lines_per_block}) AS block)))""",
    )
    repartitioned = blocks.repartition(_task_count(files), "file_id", "skipped")
    numbered = explode_children(
        repartitioned, ["file_id", "header", "skipped"], "block", "place", "line"
    )
    # Exploding keeps the parsed fields as a column; a plain filter on them would parse twice.
    fields = explode(array(csv.split_record(col("line")))).alias("fields")
    parsed = numbered.select(
        "file_id", expr("skipped + place AS line_no"), "header", fields
    )
    return parsed.filter("array_size(fields) = array_size(header)")


def _task_count(files: DataFrame) -> int:
    default_parallelism = files.sparkSession.sparkContext.defaultParallelism
    return max(default_parallelism, files.rdd.getNumPartitions())


def records(files: DataFrame) -> DataFrame:
    """Return the output of :func:`parse_lines` without the header rows."""
    return parse_lines(files).filter("line_no > 1")


def field(name: str) -> Column:
    """Return a record's field by header name, or null if its file has no such column."""
    return get("fields", (array_position("header", name) - 1).cast("int"))


def cells(files: DataFrame) -> DataFrame:
    """Return one row per field of every record, with its text and, if parseable, numeric value.

    The missing-value markers that other tools export are converted to null.
    """
    text_cells = _explode_cells(records(files))
    return text_cells.withColumn("number_value", csv.to_number(col("text_value")))


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer each file's column types from all values, and count present and missing values.

    Uses the same missing-value markers as :func:`cells`.
    """
    # Include header cells as null values, so that a header-only file still reports its columns.
    values = _explode_cells(parse_lines(files)).withColumn(
        "value", expr("IF(line_no > 1, text_value, NULL)")
    )
    return values.groupBy("file_id", "column_no", "column_name").agg(
        csv.inferred_type(col("value")).alias("inferred_type"),
        count("value").alias("n_values"),
        expr("count_if(line_no > 1 AND value IS NULL) AS n_missing"),
    )


def _explode_cells(lines: DataFrame) -> DataFrame:
    line_key = ["file_id", "line_no"]
    exploded = explode_children(
        lines, line_key, arrays_zip("header", "fields"), "column_no", "cell"
    )
    text = csv.missing_to_null(col("cell.fields"), csv.EXPORTED_NULL_MARKERS)
    return exploded.select(
        *line_key,
        "column_no",
        expr("cell.header AS column_name"),
        text.alias("text_value"),
    )
