"""Render the static HTML pages of all courses as DataFrame rows.

A course's weeks and its sessions each get an overview and a page per entry::

    course-7/weeks/index.html
    course-7/weeks/entry-51.html
    course-7/weeks/placeholder-10.html

The overview contains a tab and a card for every entry. Entry pages link only to the overview and
the previous and next entries, so site size grows linearly with the number of entries. Overviews are
rendered in parts that are concatenated on write. All text from the data is HTML-escaped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    get,
    inline,
    isnotnull,
    lit,
    struct,
    transform,
    when,
)

from yearloom.functions.arrays import array_length
from yearloom.functions.html import (
    render_each,
    escape,
    render_external_link,
    render_list_items,
    concat_markup,
)
from yearloom.functions.text import default_if_blank, label
from yearloom.operators.ordering import number_rows_per_group
from yearloom.plans.courses import sessions as session_plans
from yearloom.plans.courses import weeks as week_plans
from yearloom.plans.courses.tabs import OVERVIEW_LABEL

OVERVIEW_FILE = "index.html"
STYLESHEET_NAME = "style.css"
STYLESHEET = """\
body { font: 1rem/1.5 system-ui, sans-serif; margin: 2rem auto; max-width: 56rem; }
nav a { border: 1px solid #bbb; display: inline-block; margin: .15rem; padding: .2rem .6rem; }
article { border-top: 1px solid #ddd; }
table { border-collapse: collapse; width: 100%; }
td, th { border-bottom: 1px solid #ddd; padding: .3rem; text-align: left; }
"""

_TRACK_TITLES = {"sql": "SQL", "python": "Python"}
_COURSE_PAGE_KEY = ["course_id", "page"]
_NAV_END = "</nav>\n<main>"
_PAGE_FOOTER = "</main></body></html>\n"


def render_pages(weeks: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return one row per file part, with course_id, page, entry_id, path, part and html.

    Concatenating a path's parts in order gives the file. Each entry produces three rows: its page,
    overview tab and overview card. Weeks with a null ``entry_id`` are placeholders and sort last.
    """
    entries = _week_entries(weeks).unionByName(
        _session_entries(sessions), allowMissingColumns=True
    )
    order = [asc_nulls_last("entry_id"), "week_no"]
    numbered = number_rows_per_group(
        entries, _COURSE_PAGE_KEY, order, "position", size="n_entries"
    )
    position = col("position")
    n_entries = col("n_entries")
    entry_page = concat_markup(
        _page_header(col("tab")),
        _link(col("previous"), "Previous"),
        _link(col("next"), "Next"),
        _NAV_END,
        col("body"),
        _PAGE_FOOTER,
    )
    tab = concat_markup(
        when(position == 1, _page_header(OVERVIEW_LABEL)),
        _link(col("file"), col("tab")),
    )
    card = concat_markup(
        when(position == 1, f"{_NAV_END}<h1>{OVERVIEW_LABEL}</h1>"),
        col("card"),
        when(position == n_entries, _PAGE_FOOTER),
    )
    parts = array(
        _page_part(col("file"), lit(1), entry_page),
        _page_part(OVERVIEW_FILE, position, tab),
        _page_part(OVERVIEW_FILE, n_entries + position, card),
    )
    return _with_neighbours(numbered).select(
        *_COURSE_PAGE_KEY, "entry_id", inline(parts)
    )


def _with_neighbours(numbered: DataFrame) -> DataFrame:
    """Add the file names of the ``previous`` and ``next`` entries.

    Uses self-joins because a window would move all of a course's entries into one partition.
    """
    join_keys = [*_COURSE_PAGE_KEY, "position"]
    previous_files = numbered.selectExpr(
        *_COURSE_PAGE_KEY, "position + 1 AS position", "file AS previous"
    )
    next_files = numbered.selectExpr(
        *_COURSE_PAGE_KEY, "position - 1 AS position", "file AS next"
    )
    return numbered.join(previous_files, join_keys, "left").join(
        next_files, join_keys, "left"
    )


def _page_part(file: Column | str, part_number: Column, html: Column) -> Column:
    path = label("course-", col("course_id"), "/", col("page"), "/", file)
    return struct(
        path.alias("path"), part_number.cast("bigint").alias("part"), html.alias("html")
    )


def _link(file: Column | str, text: Column | str) -> Column:
    """Render a link to a file in the same course, or null if ``file`` is null."""
    return label('<a href="', file, '">', text, "</a>")


def _page_header(title: Column | str) -> Column:
    return concat_markup(
        '<!DOCTYPE html>\n<html><head><meta charset="utf-8"><title>',
        label("Course ", col("course_id"), ": ", title),
        f'</title><link rel="stylesheet" href="../../{STYLESHEET_NAME}"></head>\n<body><nav>',
        _link(OVERVIEW_FILE, OVERVIEW_LABEL),
    )


def _entry_file() -> Column:
    return label("entry-", col("entry_id"), ".html")


def _render_entries(
    df: DataFrame,
    page: str,
    tab: Column,
    heading: Column,
    summary: Column,
    content: Column,
) -> DataFrame:
    """Render three HTML fragments per entry: the tab label, overview card and page body."""
    title = escape(coalesce(heading, "title", lit("Untitled")))
    card_title = _link(col("file"), title)
    return df.select(
        *(
            name
            for name in ("course_id", "entry_id", "week_no", "file")
            if name in df.columns
        ),
        lit(page).alias("page"),
        coalesce(escape(tab), title).alias("tab"),
        concat_markup(
            "<article><h2>", card_title, "</h2>", summary, "</article>\n"
        ).alias("card"),
        concat_markup(
            "<h1>", title, "</h1><p>", escape("description"), "</p>", content
        ).alias("body"),
    )


def _week_entries(weeks: DataFrame) -> DataFrame:
    def render_problem_row(problem: Column) -> Column:
        name, difficulty, url = (get(problem, index) for index in range(3))
        return _row(render_external_link(name, url), escape(difficulty))

    content = concat_markup(
        "<h2>Topics</h2><ul>",
        render_list_items(transform("topics", lambda topic: escape(topic))),
        "</ul><h2>Problems</h2>",
        _table(["Problem", "Difficulty"], render_each("problems", render_problem_row)),
    )
    summary = concat_markup("<p>", escape(week_plans.summary()), "</p>")
    placeholder_file = label("placeholder-", col("week_no"), ".html")
    with_file = weeks.withColumn("file", coalesce(_entry_file(), placeholder_file))
    return _render_entries(
        with_file,
        "weeks",
        week_plans.tab_label(),
        week_plans.heading(),
        summary,
        content,
    )


def _session_entries(sessions: DataFrame) -> DataFrame:
    summary = concat_markup(
        *(
            label(f"<p><b>{title}:</b> ", escape(f"{track}_summary"), "</p>")
            for track, title in _TRACK_TITLES.items()
        )
    )
    steps = render_list_items(transform("mock_format", lambda step: escape(step)))
    mock_exam = when(
        isnotnull("mock_format"),
        concat_markup("<h2>Mock exam</h2><ol>", steps, "</ol>"),
    )
    content = concat_markup(
        summary, mock_exam, *map(_practice_block, session_plans.TRACKS)
    )
    tab = session_plans.tab_label()
    with_file = sessions.withColumn("file", _entry_file())
    return _render_entries(
        with_file, "sessions", tab, label(tab, ". ", col("title")), summary, content
    )


def _practice_block(track: str) -> Column:
    def render_item_row(item: Column) -> Column:
        concept = default_if_blank(item["concept"], session_plans.NO_CONCEPT)
        link = render_external_link(item["title"], item["url"])
        return _row(escape(item["subject"]), escape(concept), link)

    n_links = array_length(f"{track}_items")
    table = _table(
        ["Subject", "Concept", "Link"], render_each(f"{track}_items", render_item_row)
    )
    return concat_markup(
        f"<h2>{_TRACK_TITLES[track]} practice (",
        session_plans.link_count_label(n_links),
        ")</h2>",
        when(n_links > 0, table).otherwise("<p>Nothing to practise in this track.</p>"),
    )


def _table(headers: list[str], rows: Column) -> Column:
    header_cells = "".join(f"<th>{header}</th>" for header in headers)
    return concat_markup(f"<table><tr>{header_cells}</tr>\n", rows, "</table>")


def _row(*cells: Column) -> Column:
    return concat_markup(
        "<tr>", *(concat_markup("<td>", cell, "</td>") for cell in cells), "</tr>\n"
    )
