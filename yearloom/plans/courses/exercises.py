"""Exercises linked from weeks and sessions, keyed by exact URL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    grouping,
    lit,
    struct,
    when,
)

from yearloom.functions.arrays import array_to_columns
from yearloom.functions.text import is_non_blank
from yearloom.plans.courses.sessions import TRACKS, practice_items

# URL used for links that have no target yet.
PLACEHOLDER_URL = "#"

_WEEK = "week"
_LISTS = (_WEEK, *TRACKS)


def links(weeks_df: DataFrame, sessions_df: DataFrame) -> DataFrame:
    """Return one row per link, keeping duplicates and dropping blank or placeholder URLs.

    ``list`` holds the link's source: 'week' or a session track. Only week links have a difficulty.
    """
    key_cols = ["course_id", "entry_id"]
    problems_df = weeks_df.select(
        *key_cols, explode("problems").alias("problem")
    ).select(
        *key_cols,
        lit(_WEEK).alias("list"),
        *array_to_columns("problem", "title", "difficulty", "url"),
    )
    items_df = practice_items(sessions_df).select(
        *key_cols, col("track").alias("list"), "title", "url"
    )
    links_df = problems_df.unionByName(items_df, allowMissingColumns=True)
    return links_df.filter(is_non_blank("url") & (col("url") != PLACEHOLDER_URL))


def catalog(weeks_df: DataFrame, sessions_df: DataFrame) -> DataFrame:
    """Return one row per URL with its most frequent title and difficulty, and usage counts.

    ``n_week``, ``n_sql`` and ``n_python`` count links by source, ``n_courses`` counts the courses
    that link to the URL, and ``n_revisiting`` counts those that do so from multiple entries.

    Grouping sets count each URL by course, title and difficulty in one pass. Both aggregations
    combine map-side and collect no sets, so they scale even if a URL appears in every course.
    """
    dimensions = ["course_id", "title", "difficulty"]
    counts_df = (
        links(weeks_df, sessions_df)
        .groupingSets(
            [["url", dimension] for dimension in dimensions], "url", *dimensions
        )
        .agg(
            (grouping("course_id") == 0).alias("is_course"),
            count("*").alias("n_links"),
            *(
                count_if(col("list") == source).alias(f"n_{source}")
                for source in _LISTS
            ),
            _in_multiple_entries().alias("revisits"),
        )
    )
    is_course = col("is_course")
    return counts_df.groupBy("url").agg(
        _most_frequent("title"),
        _most_frequent("difficulty"),
        *(
            F.sum(when(is_course, col(f"n_{source}"))).alias(f"n_{source}")
            for source in _LISTS
        ),
        count("course_id").alias("n_courses"),
        count(when(col("revisits"), col("course_id"))).alias("n_revisiting"),
    )


def _in_multiple_entries() -> Column:
    """Build an aggregate that checks whether a group's links span multiple entries.

    A week and a session may share an ID, so the entry type is compared as well.
    """
    is_week = col("list") == _WEEK
    return (F.min("entry_id") != F.max("entry_id")) | (F.min(is_week) != F.max(is_week))


def _most_frequent(col_name: str) -> Column:
    """Build an aggregate that selects the non-blank value with the highest ``n_links``.

    Ties resolve to the smallest value.
    """
    sort_key = struct(-col("n_links"), col_name)
    return F.min(when(is_non_blank(col_name), sort_key))[col_name].alias(col_name)
