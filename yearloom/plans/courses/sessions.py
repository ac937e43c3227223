"""Practice sessions, each with a list of links per track and optional mock exam steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, isnotnull

from yearloom.functions.arrays import array_length
from yearloom.functions.text import count_label, default_if_blank, label
from yearloom.operators.ranking import first_row_per_key
from yearloom.operators.reshape import explode_children, unpivot
from yearloom.sources.tables import read_table

# Tracks in display order. Each track's links are in the '<track>_items' column.
TRACKS = ("sql", "python")

# Placeholder shown when a link has no concept.
NO_CONCEPT = "—"


def read_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``course_sessions`` table from ``data_dir``."""
    return read_table(spark, data_dir, "course_sessions")


def tab_id() -> Column:
    """Return a session's tab ID, such as 'session-3'."""
    return label("session-", col("session_no"))


def tab_label() -> Column:
    """Return a session's tab label, such as 'Session 3'."""
    return label("Session ", col("session_no"))


def link_count_label(n_links: Column) -> Column:
    """Format a practice block's link count, such as '1 link' or '3 links'."""
    return count_label(n_links, "link", "links")


def practice_items(sessions: DataFrame) -> DataFrame:
    """Return one row per link, with its track and display position within the session."""
    first_track, second_track = TRACKS
    item_arrays = (expr(f"coalesce({track}_items, array())") for track in TRACKS)
    session_keys = ["entry_id", "course_id", "session_no"]
    with_count = sessions.withColumn(
        "in_first_track", array_length(f"{first_track}_items")
    )
    items = explode_children(
        with_count,
        [*session_keys, "in_first_track"],
        concat(*item_arrays),
        "position",
        "item",
    )
    return items.select(
        *session_keys,
        "position",
        expr(
            f"IF(position <= in_first_track, '{first_track}', '{second_track}') AS track"
        ),
        "item.subject",
        default_if_blank("item.concept", NO_CONCEPT).alias("concept"),
        "item.title",
        "item.url",
    )


def practice_blocks(sessions: DataFrame) -> DataFrame:
    """Return one practice block header per session and track."""
    with_counts = sessions.withColumns(
        {track: array_length(f"{track}_items") for track in TRACKS}
    )
    blocks = unpivot(
        with_counts, ["entry_id", "course_id"], TRACKS, "n_links", track=TRACKS
    )
    n_links = col("n_links")
    return blocks.withColumns(
        {"count_label": link_count_label(n_links), "is_empty": n_links == 0}
    )


def build_session_details(sessions: DataFrame) -> DataFrame:
    """Deduplicate sessions and explode their mock exam steps, keeping sessions with no steps."""
    deduplicated = first_row_per_key(
        sessions, ["course_id", "session_no"], "entry_id"
    ).withColumns({"tab_id": tab_id(), "has_mock": isnotnull("mock_format")})
    tab_columns = ["course_id", "tab_id", "entry_id", "title", "has_mock"]
    return explode_children(
        deduplicated,
        tab_columns,
        "mock_format",
        "step_no",
        "step_text",
        keep_childless=True,
    )


def summarize_sessions(sessions: DataFrame) -> DataFrame:
    """Return each session's text fields, array sizes, first SQL URL and last Python concept."""
    return sessions.selectExpr(
        "entry_id",
        "course_id",
        "session_no",
        "title",
        "description",
        "array_size(sql_items) AS n_sql",
        "array_size(python_items) AS n_python",
        "array_size(mock_format) AS n_mock",
        "try_element_at(sql_items, 1).url AS first_sql_url",
        "try_element_at(python_items, -1).concept AS last_python_concept",
    )
