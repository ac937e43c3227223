"""Summary reports and data quality checks for the case returns of all countries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, create_map, lit, map_concat, try_divide

from yearloom.functions.numbers import positive_row_sum, row_sum
from yearloom.functions.text import strip_whitespace
from yearloom.operators.joins import with_group_aggregate
from yearloom.operators.ordering import number_rows
from yearloom.operators.ranking import top_k_rows_per_group, ranking_order
from yearloom.operators.reshape import drop_missing, unpivot
from yearloom.operators.summaries import estimate_distinct_by_year
from yearloom.plans.cases.returns import (
    CountColumn,
    drop_missing_keys,
    count_names,
    parse_count_name,
    yearly_totals,
)
from yearloom.sources.scratch import materialize
from yearloom.sources.tables import literal_table


def country_ranking(returns_df: DataFrame) -> DataFrame:
    """Rank countries by all-time cases, with their share of the total and reporting years."""
    country_totals_df = (
        yearly_totals(returns_df)
        .groupBy("country")
        .agg(
            F.sum("cases").alias("cases"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            count("*").alias("n_years"),
        )
    )
    ranked_df = number_rows(
        country_totals_df, ranking_order("cases", "country"), "rank"
    )
    share = try_divide("cases", ranked_df.agg(F.sum("cases")).scalar()).alias("share")
    return ranked_df.select(
        "country", "rank", "cases", share, "first_year", "last_year", "n_years"
    )


def case_rates(returns_df: DataFrame, population_df: DataFrame) -> DataFrame:
    """Compute cases per 100,000 people by economy and year, from a panel with ``population_k``.

    Rates adjust for population; the dashboard's ranking by raw cases favours large countries.
    """
    joined_df = population_df.filter("population_k > 0").join(
        yearly_totals(returns_df, entity="iso3").hint("merge"), ["iso3", "year"]
    )
    return joined_df.selectExpr(
        "iso3",
        "country",
        "year",
        "cases",
        "population_k",
        "cases / population_k * 100 AS per_100k",
    )


def age_profile(returns_df: DataFrame) -> DataFrame:
    """Sum male and female cases by country, type and age band, with each band's share of its type."""
    parsed_cols = [
        c
        for c in map(CountColumn.parse, count_names(returns_df))
        if c.sex in ("m", "f")
    ]

    def sum_counts(**filters: str) -> Column:
        matching_cols = [
            c.name for c in parsed_cols if filters.items() <= c._asdict().items()
        ]
        return F.sum(row_sum(matching_cols))

    # Aggregate before unpivoting, so there is a single shuffle of one row per country.
    bands = {f"{c.type}_{c.age}": (c.type, c.age) for c in parsed_cols}
    case_types, ages = zip(*bands.values())
    by_sex = (
        array(*(sum_counts(type=case_type, age=age, sex=sex) for sex in "mf")).alias(
            name
        )
        for name, (case_type, age) in bands.items()
    )
    by_type = map_concat(
        *(create_map(lit(t), sum_counts(type=t)) for t in sorted(set(case_types)))
    )
    wide_df = (
        drop_missing_keys(returns_df)
        .groupBy("country")
        .agg(by_type.alias("by_type"), *by_sex)
    )
    long_df = unpivot(
        wide_df,
        ["country", "by_type"],
        list(bands),
        "by_sex",
        type=case_types,
        age=ages,
    )
    return long_df.filter("coalesce(by_sex[0], by_sex[1]) IS NOT NULL").selectExpr(
        "country",
        "type",
        "age",
        "by_sex[0] AS male_cases",
        "by_sex[1] AS female_cases",
        "try_divide(coalesce(by_sex[0], 0) + coalesce(by_sex[1], 0), by_type[type]) AS age_share",
    )


def column_profile(returns_df: DataFrame) -> DataFrame:
    """Profile each count column: parsed name, value statistics and counts dropped for null keys."""
    count_cols = count_names(returns_df)
    flagged_df = returns_df.withColumn(
        "is_lost", F.expr("country IS NULL OR year IS NULL")
    )
    long_df = unpivot(
        flagged_df, ["is_lost"], count_cols, "cases", column_no=range(len(count_cols))
    )
    count_exprs = {
        "n_filled": "count(*)",
        "n_zero": "count_if(cases = 0)",
        "n_negative": "count_if(cases < 0)",
        "n_lost": "count_if(is_lost)",
    }
    agg_exprs = {**count_exprs, "total": "sum(cases)", "largest": "max(cases)"}
    stats_df = (
        long_df.filter("cases IS NOT NULL")
        .groupBy("column_no")
        .agg(*(F.expr(expr).alias(name) for name, expr in agg_exprs.items()))
    )
    columns_df = literal_table(
        returns_df.sparkSession,
        (
            {"column_no": index, "column_name": name}
            for index, name in enumerate(count_cols)
        ),
        "column_no int, column_name string",
    ).withColumns(parse_count_name("column_name"))
    return (
        columns_df.join(stats_df, "column_no", "left")
        .fillna(0, list(count_exprs))
        .drop("column_no")
    )


def country_spellings(returns_df: DataFrame) -> DataFrame:
    """Return each country spelling, its trimmed form and the number of spellings sharing it."""
    spellings_df = materialize(
        returns_df.filter("country IS NOT NULL")
        .groupBy("country")
        .agg(strip_whitespace("country").alias("stripped"), count("*").alias("n_rows"))
    )
    return with_group_aggregate(
        spellings_df, ["stripped"], "country", "n_spellings", count("*")
    )


def reporting_countries(returns_df: DataFrame) -> DataFrame:
    """Estimate the yearly and cumulative distinct counts of reporting countries."""
    reported_df = drop_missing(
        drop_missing_keys(returns_df), count_names(returns_df), how="all"
    )
    return estimate_distinct_by_year(reported_df, "country", "n_countries", "n_to_date")


def heavy_hitter_countries(returns_df: DataFrame, k: int = 100) -> DataFrame:
    """Return the countries with at least ``1/k`` of the sum of a year's positive counts.

    Sums by country and year are partially aggregated before the shuffle, and at most ``k``
    countries can reach the threshold, so ``est_cases`` is exact at about the cost of a sketch.
    """
    total_cases = F.sum(positive_row_sum(count_names(returns_df))).alias("est_cases")
    totals_df = (
        drop_missing_keys(returns_df)
        .groupBy("year", "country")
        .agg(total_cases)
        .filter("est_cases > 0")
    )
    candidates_df = top_k_rows_per_group(
        totals_df, ["year"], ranking_order("est_cases", "country"), k
    )
    yearly_df = totals_df.groupBy("year").agg(F.sum("est_cases").alias("year_cases"))
    return candidates_df.join(yearly_df, "year").filter(
        f"est_cases > (year_cases - 1) DIV {k}"
    )
