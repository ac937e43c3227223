"""Predefined course reports over a data folder. Jobs write to a new folder in shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yearloom.operators.partitioning import spread
from yearloom.plans.courses import jobs, sessions, tabs, weeks
from yearloom.plans.courses.sessions import read_sessions
from yearloom.plans.courses.weeks import read_weeks
from yearloom.sources.scratch import new_folder


def course_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's overview card with the course's total problem count."""
    return weeks.overview_cards(read_weeks(spark, data_dir))


def course_tabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered tabs of each course's weeks and sessions pages."""
    return tabs.tab_bars(read_weeks(spark, data_dir), read_sessions(spark, data_dir))


def course_week_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per problem in each course week."""
    return weeks.problem_tables(read_weeks(spark, data_dir))


def course_placeholder_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all courses padded to ten weeks and return their outlines."""
    output_dir = new_folder(spark, "padded-weeks")
    return weeks.build_course_outline(
        jobs.publish_padded_weeks(read_weeks(spark, data_dir), output_dir)
    )


def week_topic_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each week's topics as HTML list items."""
    return weeks.topic_lists(read_weeks(spark, data_dir))


def session_practice_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the practice links of all sessions to one flat table."""
    output_dir = new_folder(spark, "practice-items")
    return jobs.publish_practice_items(read_sessions(spark, data_dir), output_dir)


def session_practice_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headers of each session's two practice blocks."""
    return sessions.practice_blocks(read_sessions(spark, data_dir))


def session_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session record and mock exam steps for each session tab."""
    return sessions.build_session_details(read_sessions(spark, data_dir))


def exercise_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a catalog of linked exercises with their most common titles and usage counts."""
    tables = read_weeks(spark, data_dir), read_sessions(spark, data_dir)
    return jobs.publish_exercise_catalog(*tables, new_folder(spark, "exercise-catalog"))


def session_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sessions as nested JSON, then read them back and summarize them."""
    output_dir = new_folder(spark, "session-export")
    return sessions.summarize_sessions(
        jobs.export_sessions(read_sessions(spark, data_dir), output_dir)
    )


def course_pages_render(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every course's pages as static HTML, and list the parts of each file."""
    tables = (
        spread(read(spark, data_dir), "entry_id")
        for read in (read_weeks, read_sessions)
    )
    return jobs.publish_site(*tables, new_folder(spark, "course-site"))
