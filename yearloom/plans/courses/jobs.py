"""Jobs that write course tables and publish course pages."""

from __future__ import annotations

from pyspark.sql import DataFrame

from yearloom.plans.courses import exercises, pages
from yearloom.plans.courses.sessions import practice_items
from yearloom.plans.courses.weeks import pad_courses
from yearloom.sources import json_files, schemas
from yearloom.sources.documents import write_documents
from yearloom.sources.filesystem import Folder
from yearloom.sources.outputs import OutputFolder, store_table


def publish_site(
    weeks_df: DataFrame, sessions_df: DataFrame, output_dir: str
) -> DataFrame:
    """Publish HTML files to the ``site`` folder and their fragments to the ``pages`` table.

    Incomplete courses are padded with placeholder weeks.
    """
    spark = weeks_df.sparkSession
    with OutputFolder(spark, output_dir).publish() as staging:
        rendered_df = staging.replace(
            "pages", pages.render_pages(pad_courses(weeks_df), sessions_df)
        )
        site_dir = staging.folder("site")
        Folder(spark, site_dir).create_text(pages.STYLESHEET_NAME, pages.STYLESHEET)
        write_documents(rendered_df, site_dir, "path", "html", order="part")
    return rendered_df


def publish_padded_weeks(weeks_df: DataFrame, output_dir: str) -> DataFrame:
    """Publish and return ``course_weeks``, padding incomplete courses with placeholder weeks."""
    return store_table(pad_courses(weeks_df), output_dir, "course_weeks")


def publish_practice_items(sessions_df: DataFrame, output_dir: str) -> DataFrame:
    """Publish and return the flattened ``practice_items`` table."""
    return store_table(practice_items(sessions_df), output_dir, "practice_items")


def publish_exercise_catalog(
    weeks_df: DataFrame, sessions_df: DataFrame, output_dir: str
) -> DataFrame:
    """Publish the ``exercises`` table, with one row per URL linked from any course."""
    return store_table(
        exercises.catalog(weeks_df, sessions_df), output_dir, "exercises"
    )


def export_sessions(sessions_df: DataFrame, output_dir: str) -> DataFrame:
    """Publish ``sessions_json`` as JSON Lines, then read it back and return the result."""
    spark = sessions_df.sparkSession
    with OutputFolder(spark, output_dir).publish() as staging:
        json_dir = staging.folder("sessions_json")
        json_files.write_records(sessions_df, json_dir)
    return json_files.read_records(
        spark, json_dir, schemas.TABLE_SCHEMAS["course_sessions"]
    )
