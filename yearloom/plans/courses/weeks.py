"""Weekly plans, each with a list of topics and a list of (name, difficulty, url) problems."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, isnull, lit

from yearloom.functions.arrays import (
    array_length,
    join_first_n,
    join_non_null,
    array_to_columns,
)
from yearloom.functions.columns import literal_array
from yearloom.functions.html import render_list_items
from yearloom.functions.text import first_words, label
from yearloom.operators.joins import with_group_aggregate
from yearloom.operators.ranking import first_row_per_key
from yearloom.operators.reshape import explode_children
from yearloom.sources.tables import read_table

PROBLEM_FIELDS = ("name", "difficulty", "url")

# Maximum number of topics on an overview card and of title words in a tab label.
CARD_TOPICS = 2
TAB_WORDS = 3

# Target course length and default content for placeholder weeks.
COURSE_WEEKS = 10
PLACEHOLDER_TOPICS = ("Topic A", "Topic B", "Topic C")
PLACEHOLDER_PROBLEM = ("Add problem link", "Placeholder", "#")
PLACEHOLDER_DESCRIPTION = "This week has not been planned yet."


def read_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``course_weeks`` table from ``data_dir``."""
    return read_table(spark, data_dir, "course_weeks")


def heading() -> Column:
    """Return a week's heading, such as 'Week 3. Joins'."""
    return label("Week ", col("week_no"), ". ", col("title"))


def summary() -> Column:
    """Return a one-line summary of a week's problem count and first two topics."""
    return label(
        array_length("problems"),
        " problems · ",
        join_first_n("topics", CARD_TOPICS, ", "),
    )


def tab_label() -> Column:
    """Return the week number followed by the first three words of the title."""
    return label(col("week_no"), " ", first_words("title", TAB_WORDS))


def overview_cards(weeks: DataFrame) -> DataFrame:
    """Return one card per week, with problem counts for the week and the whole course."""
    cards = weeks.select(
        "entry_id",
        "course_id",
        heading().alias("heading"),
        array_length("problems").alias("n_problems"),
        summary().alias("summary"),
    )
    total = F.sum("n_problems")
    return with_group_aggregate(
        cards, ["course_id"], "entry_id", "course_problems", total
    )


def deduplicate_weeks(weeks: DataFrame) -> DataFrame:
    """Keep the row with the lowest ``entry_id`` per course and week, which its tab displays."""
    return first_row_per_key(weeks, ["course_id", "week_no"], "entry_id")


def problem_tables(weeks: DataFrame) -> DataFrame:
    """Explode each course week's problems into rows with position, name, difficulty and url."""
    week_keys = ["course_id", "week_no"]
    problems = explode_children(
        deduplicate_weeks(weeks), week_keys, "problems", "position", "problem"
    )
    return problems.select(
        *week_keys, "position", *array_to_columns("problem", *PROBLEM_FIELDS)
    )


def topic_lists(weeks: DataFrame) -> DataFrame:
    """Render each week's topics as HTML list items. Topic text is not escaped."""
    topics = render_list_items("topics").alias("topics_html")
    return weeks.select("entry_id", "course_id", "week_no", topics)


def build_placeholder_weeks(weeks: DataFrame, length: int = COURSE_WEEKS) -> DataFrame:
    """Generate placeholders after each course's last week, up to week ``length``.

    Gaps before the last week are not filled.
    """
    last_weeks = weeks.groupBy("course_id").agg(
        expr("coalesce(max(week_no), 0) AS last_week")
    )
    candidate_weeks = last_weeks.withColumn(
        "week_no", expr(f"explode(sequence(1, {length}))")
    )
    return candidate_weeks.filter("week_no > last_week").select(
        "course_id",
        "week_no",
        label("Week ", col("week_no"), " Placeholder").alias("title"),
        lit(PLACEHOLDER_DESCRIPTION).alias("description"),
        literal_array(PLACEHOLDER_TOPICS, "string").alias("topics"),
        literal_array([PLACEHOLDER_PROBLEM], "array<string>").alias("problems"),
    )


def pad_courses(weeks: DataFrame, length: int = COURSE_WEEKS) -> DataFrame:
    """Append the rows from :func:`build_placeholder_weeks`, with a null ``entry_id``."""
    return weeks.unionByName(
        build_placeholder_weeks(weeks, length), allowMissingColumns=True
    )


def build_course_outline(weeks: DataFrame) -> DataFrame:
    """Return one flat row per week of a padded course, with its topics and first problem."""
    return weeks.select(
        "course_id",
        "entry_id",
        "week_no",
        "title",
        join_non_null("topics", "|").alias("topics_text"),
        *array_to_columns(get("problems", 0), "first_problem"),
        isnull("entry_id").alias("is_placeholder"),
    )
