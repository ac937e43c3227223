"""Yearly aggregations across the economies in a panel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    collect_list,
    count,
    explode,
    expr,
    inline,
    percentile_approx,
    try_divide,
)

from yearloom.functions.columns import literal_array
from yearloom.functions.text import is_non_blank
from yearloom.operators.joins import join_excluding_flagged
from yearloom.operators.ranking import (
    prefilter_top_k,
    top_k_rows_per_group,
    ranking_order,
)
from yearloom.plans.emissions.dashboard import LEADERBOARD_SIZE
from yearloom.plans.emissions.metrics import METRICS, unpivot_metrics
from yearloom.sources.tables import literal_table

BREAK_PERCENTS = (10, 25, 50, 75, 90, 99)

# Accuracy for percentile_approx: the rank error is at most the value count divided by this.
_BREAK_ACCURACY = 1_000


def kpi_cube(panel: DataFrame) -> DataFrame:
    """Compute yearly KPIs at the 'all', 'region', 'income' and 'both' levels.

    The panel is pre-aggregated at the finest grain to avoid expanding it fourfold. Dimensions that
    a level does not group by are empty strings. Rows with a missing label count only at levels
    that do not group by that dimension.
    """
    pre_aggregated = panel.groupBy("year", "region", "income_group").agg(
        F.sum("co2_total").alias("total_sum"),
        F.sum("co2_per_capita").alias("per_capita_sum"),
        count("co2_total").alias("n_total"),
        count("co2_per_capita").alias("n_per_capita"),
    )
    levels = [[], ["region"], ["income_group"], ["region", "income_group"]]
    cube = pre_aggregated.groupingSets(
        [["year", *level] for level in levels], "year", "region", "income_group"
    ).agg(
        expr("grouping(region) = 0 AS by_region"),
        expr("grouping(income_group) = 0 AS by_income"),
        *(F.sum(name).alias(name) for name in pre_aggregated.columns[3:]),
    )
    labelled = cube.filter("NOT by_region OR region <> ''").filter(
        "NOT by_income OR income_group <> ''"
    )
    return labelled.selectExpr(
        """CASE WHEN by_region AND by_income THEN 'both' WHEN by_region THEN 'region'
                WHEN by_income THEN 'income' ELSE 'all' END AS level""",
        "year",
        "coalesce(region, '') AS region",
        "coalesce(income_group, '') AS income_group",
        "total_sum",
        "try_divide(per_capita_sum, n_per_capita) AS per_capita_mean",
        "n_total",
        "n_per_capita",
    )


def regional_leaderboards(panel: DataFrame, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the top ``k`` emitters per non-blank region, year and metric, with their ``rank``."""
    long_df = unpivot_metrics(
        panel.filter(is_non_blank("region")), ["region", "year", "iso3", "country"]
    )
    group_keys = ["region", "year", "metric"]
    candidates = prefilter_top_k(long_df, group_keys, "value", "iso3", k)
    ranked = top_k_rows_per_group(
        candidates, group_keys, ranking_order("value", "iso3"), k, "rank"
    )
    return ranked.select(*group_keys, "rank", "iso3", "country", "value")


def weighted_per_capita(panel: DataFrame) -> DataFrame:
    """Compute regional per-capita emissions weighted by implied population (total / per capita)."""
    valid_df = panel.filter(is_non_blank("region")).filter(
        "co2_total > 0 AND co2_per_capita > 0"
    )
    population = F.sum(try_divide("co2_total", "co2_per_capita"))
    return valid_df.groupBy("region", "year").agg(
        count("*").alias("n_economies"),
        population.alias("population_m"),
        try_divide(F.sum("co2_total"), population).alias("weighted_mean"),
        avg("co2_per_capita").alias("plain_mean"),
    )


def reporting_coverage(panel: DataFrame, years: Sequence[int]) -> DataFrame:
    """Count reporting economies, first reports and last reports for each of ``years`` by metric."""
    long_df = unpivot_metrics(panel, ["iso3", "year"])
    # collect_list is bounded because the panel has one row per economy and year.
    spans = long_df.groupBy("iso3", "metric").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        collect_list("year").alias("years"),
    )
    # Flag one span per economy to count distinct economies in the same pass.
    flagged = spans.withColumn(
        "is_marked", expr("metric = min(metric) OVER (PARTITION BY iso3)")
    )
    counts = (
        flagged.withColumn("year", explode("years"))
        .groupBy("year", "metric")
        .agg(
            expr("count(*) AS reporting"),
            expr("count_if(year = first_year) AS n_first"),
            expr("count_if(year = last_year) AS n_last"),
            expr("count_if(year = first_year AND is_marked) AS n_marked"),
        )
    )
    calendar = literal_table(
        panel.sparkSession,
        ({"year": year, "metric": metric.name} for year in years for metric in METRICS),
        "year int, metric string",
    )
    dense_counts = calendar.join(counts, ["year", "metric"], "left").fillna(0)
    coverage = expr("try_divide(reporting, sum(n_marked) OVER ())")
    return dense_counts.withColumn("coverage", coverage).drop("n_marked")


def compute_map_breaks(
    panel: DataFrame, percents: Sequence[int] = BREAK_PERCENTS
) -> DataFrame:
    """Compute approximate percentiles per metric and year as class breaks for the map's colours."""
    fractions = [percent / 100 for percent in percents]
    quantiles = (
        unpivot_metrics(panel, ["year"])
        .groupBy("year", "metric")
        .agg(
            percentile_approx("value", fractions, _BREAK_ACCURACY).alias("value"),
            count("*").alias("n_values"),
        )
        .withColumn("percent", literal_array(percents, "int"))
    )
    return quantiles.select(
        "year", "metric", inline(arrays_zip("percent", "value")), "n_values"
    )


def join_case_totals(
    panel: DataFrame, cases: DataFrame, economies: DataFrame
) -> DataFrame:
    """Full outer join yearly case totals to the panel on ``iso3`` and ``year``."""
    enriched_cases = join_excluding_flagged(
        cases, economies, "iso3", "is_aggregate"
    ).selectExpr("iso3", "year", "cases", "country AS reporting_country")
    return enriched_cases.join(panel, ["iso3", "year"], "full").selectExpr(
        "iso3",
        "coalesce(country, reporting_country) AS country",
        "year",
        "cases",
        *(metric.name for metric in METRICS),
    )
