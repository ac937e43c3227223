"""Data quality checks for records the panel build silently drops, averages or leaves unlabelled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from yearloom.operators.joins import broadcast_if_small
from yearloom.operators.reshape import unpivot
from yearloom.plans.emissions.extract import (
    filter_by_metrics,
    nan_to_null_sql,
    get_year_columns,
)
from yearloom.plans.emissions.metrics import METRICS
from yearloom.sources.tables import LoadResult

# Maps each issue name to a SQL predicate on the per-economy summary.
_ISSUE_CONDITIONS = {
    "unlisted": "id IS NULL",
    "rollup": "is_aggregate",
    "one_series": f"n_series < {len(METRICS)}",
    "no_values": "NOT has_values",
    "repeated": "is_repeated",
    "conflict": "has_conflict",
    "unknown_region": "region_code <> '' AND known_region IS NULL",
    "unknown_income": "income_code <> '' AND known_income IS NULL",
}


def summarize_load(result: LoadResult) -> DataFrame:
    """Return one row with a load's success flag, row and column counts, and error message."""
    return result.table.agg(
        lit(result.error is None).alias("loaded"),
        count("*").alias("n_rows"),
        lit(len(result.table.columns)).alias("n_columns"),
        lit(result.error).cast("string").alias("error_text"),
    )


def find_load_issues(
    wide: DataFrame,
    economies: DataFrame,
    region_labels: DataFrame,
    income_labels: DataFrame,
) -> DataFrame:
    """Return one row per economy and data quality issue found in the extract."""
    year_exprs = map(nan_to_null_sql, get_year_columns(wide).values())
    # One flag per year: true if the values conflict, null if there are no values.
    conflict_sql = ", ".join(f"min({expr}) <> max({expr})" for expr in year_exprs)
    per_series = (
        filter_by_metrics(wide)
        .filter("economy IS NOT NULL")
        .groupBy("economy", "series")
        .agg(
            count("*").alias("n_rows"),
            F.expr(f"array_max(array({conflict_sql})) AS differs"),
        )
    )
    per_economy = per_series.groupBy("economy").agg(
        F.expr("count(*) AS n_series"),
        F.expr("count(differs) > 0 AS has_values"),
        F.expr("max(n_rows) > 1 AS is_repeated"),
        F.expr("bool_or(differs) AS has_conflict"),
    )
    regions = region_labels.selectExpr("code AS region_code", "true AS known_region")
    incomes = income_labels.selectExpr("code AS income_code", "true AS known_income")
    economy_lookup = economies.join(
        broadcast_if_small(regions), "region_code", "left"
    ).join(broadcast_if_small(incomes), "income_code", "left")
    issue_flags = per_economy.join(
        economy_lookup, F.expr("economy = id"), "left"
    ).selectExpr(
        "economy",
        *(
            f"{condition} AS `{issue}`"
            for issue, condition in _ISSUE_CONDITIONS.items()
        ),
    )
    issues = unpivot(
        issue_flags,
        ["economy"],
        list(_ISSUE_CONDITIONS),
        "applies",
        issue=list(_ISSUE_CONDITIONS),
    )
    return issues.filter("applies").drop("applies")
