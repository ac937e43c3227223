"""Tab bars for a course's weeks and sessions pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from yearloom.operators.ordering import number_rows_per_group
from yearloom.operators.reshape import union_with_tag
from yearloom.plans.courses import sessions as session_plans
from yearloom.plans.courses import weeks as week_plans

OVERVIEW_ID = "overview"
OVERVIEW_LABEL = "Overview"


def tab_bars(weeks: DataFrame, sessions: DataFrame) -> DataFrame:
    """Build the tabs per page and course: the overview at position 0, then entries in ID order."""
    entry_keys = ["course_id", "entry_id"]
    week_tabs = weeks.select(
        *entry_keys,
        expr("string(week_no) AS tab_id"),
        week_plans.tab_label().alias("label"),
    )
    session_tabs = sessions.select(
        *entry_keys,
        session_plans.tab_id().alias("tab_id"),
        session_plans.tab_label().alias("label"),
    )
    entries = union_with_tag("page", [("weeks", week_tabs), ("sessions", session_tabs)])
    group_keys = ["page", "course_id"]
    numbered = number_rows_per_group(entries, group_keys, ["entry_id"], "position")
    # Emit the overview tab with each group's first entry to avoid a second pass over the courses.
    entry_tab = "struct(int(position) AS position, tab_id, label)"
    overview_tab = (
        f"struct(0 AS position, '{OVERVIEW_ID}' AS tab_id, '{OVERVIEW_LABEL}' AS label)"
    )
    return numbered.selectExpr(
        *group_keys,
        f"inline(IF(position = 1, array({overview_tab}, {entry_tab}), array({entry_tab})))",
    )
