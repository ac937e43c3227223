"""Single-step queries on course plans, for editors to preview page content."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import get, transform

from yearloom.functions.arrays import (
    array_length,
    join_first_n,
    join_non_null,
    array_to_columns,
)
from yearloom.functions.text import default_if_blank, first_words, label
from yearloom.operators.reshape import union_with_tag, explode_children
from yearloom.plans.courses import sessions, weeks
from yearloom.plans.courses.sessions import read_sessions
from yearloom.plans.courses.weeks import read_weeks


def all_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the weeks and sessions of all courses, keeping duplicate entries."""
    weeks_df = read_weeks(spark, data_dir).withColumnRenamed("week_no", "number")
    sessions_df = read_sessions(spark, data_dir).withColumnRenamed(
        "session_no", "number"
    )
    common_cols = ["course_id", "number", "title"]
    return union_with_tag(
        "page",
        [("weeks", weeks_df[common_cols]), ("sessions", sessions_df[common_cols])],
    )


def weeks_behind_tabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entry retained for each course and week number after deduplication."""
    deduplicated_df = weeks.deduplicate_weeks(read_weeks(spark, data_dir))
    return deduplicated_df.select("course_id", "week_no", "entry_id", "title")


def unwritten_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing weeks of each incomplete course, with their placeholder titles."""
    return weeks.build_placeholder_weeks(read_weeks(spark, data_dir)).select(
        "course_id", "week_no", "title"
    )


def week_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's heading."""
    return read_weeks(spark, data_dir).select(
        "entry_id", weeks.heading().alias("heading")
    )


def short_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each week's title to the word limit for its tab."""
    short_title = first_words("title", weeks.TAB_WORDS).alias("short_title")
    return read_weeks(spark, data_dir).select("entry_id", short_title)


def week_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's description, falling back to the placeholder when blank."""
    description = default_if_blank("description", weeks.PLACEHOLDER_DESCRIPTION).alias(
        "description"
    )
    return read_weeks(spark, data_dir).select("entry_id", description)


def week_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the topics and problems in each week."""
    sizes = (array_length(name).alias(f"n_{name}") for name in ("topics", "problems"))
    return read_weeks(spark, data_dir).select("entry_id", *sizes)


def course_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the problems in each course across all its weeks."""
    total = F.sum(array_length("problems")).alias("n_problems")
    return read_weeks(spark, data_dir).groupBy("course_id").agg(total)


def leading_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topics shown on each week's overview card."""
    card_topics = join_first_n("topics", weeks.CARD_TOPICS, ", ").alias("topics")
    return read_weeks(spark, data_dir).select("entry_id", card_topics)


def numbered_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each week's topics into one string, numbered by array position."""
    topic_labels = transform(
        "topics", lambda topic, index: label(index + 1, ". ", topic)
    )
    topics_text = join_non_null(topic_labels, "; ").alias("topics")
    return read_weeks(spark, data_dir).select("entry_id", topics_text)


def week_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each week's topics into one row per topic, with its array position."""
    weeks_df = read_weeks(spark, data_dir)
    return explode_children(weeks_df, ["entry_id"], "topics", "position", "topic")


def opening_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's first problem, or nulls if the week has none."""
    fields = array_to_columns(get("problems", 0), *weeks.PROBLEM_FIELDS)
    return read_weeks(spark, data_dir).select("entry_id", *fields)


def mock_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each session entry's mock exam steps. Entries with none get one row with step 0."""
    sessions_df = read_sessions(spark, data_dir)
    return explode_children(
        sessions_df,
        ["entry_id"],
        "mock_format",
        "step_no",
        "step_text",
        keep_childless=True,
    )


def session_link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's link count across both tracks as a display label."""
    link_count = sum(array_length(f"{track}_items") for track in sessions.TRACKS)
    count_label = sessions.link_count_label(link_count).alias("links")
    return read_sessions(spark, data_dir).select("entry_id", count_label)
