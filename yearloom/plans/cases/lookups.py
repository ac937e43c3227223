"""Single-step queries on the case returns, for tracing a dashboard metric back to its source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from yearloom.functions.choices import required_filter
from yearloom.functions.numbers import row_sum
from yearloom.operators.ranking import top_groups
from yearloom.operators.reshape import drop_missing, select_by_position, unpivot
from yearloom.plans.cases import returns
from yearloom.plans.cases.dashboard import (
    FIRST_YEAR,
    LAST_YEAR,
    TOP_COUNTRIES,
    CaseFilter,
)
from yearloom.plans.cases.returns import (
    CountColumn,
    read_returns,
    sums_by_sex,
    yearly_totals,
)


def counts_by_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the tidy table's input columns by position: country, year and all counts."""
    return select_by_position(read_returns(spark, data_dir), 0, 3, slice(4, None))


def return_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's key columns with its male, female and total case counts."""
    wide_df = read_returns(spark, data_dir)
    count_cols = returns.count_names(wide_df)
    male_cols, female_cols = (
        [c for c in count_cols if CountColumn.parse(c).sex == sex] for sex in "mf"
    )
    totals = {
        "male_cases": row_sum(male_cols),
        "female_cases": row_sum(female_cols),
        "cases": row_sum(count_cols),
    }
    return wide_df.withColumns(totals).drop(*count_cols)


def return_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the count columns, keeping nulls, with the source column name in ``key``."""
    wide_df = counts_by_return(spark, data_dir)
    key_cols = wide_df.columns[:2]
    count_cols = wide_df.columns[2:]
    return unpivot(wide_df, key_cols, count_cols, "cases", key=count_cols)


def complete_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unpivoted rows with a non-null country, year and count."""
    return drop_missing(return_cells(spark, data_dir))


def _yearly_cases_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        complete_cells(spark, data_dir)
        .groupBy("year", "key")
        .agg(F.sum("cases").alias("cases"))
    )


def cases_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum cases by year and count column, labelled with the normalized column name."""
    totals_df = _yearly_cases_by_key(spark, data_dir)
    return totals_df.withColumn("key", returns.normalize_count_name("key"))


def cases_by_type_and_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum cases by year, type and combined sex/age group."""
    case_type, sex_age = returns.split_count_name("key")
    group_cols = "year", case_type.alias("type"), sex_age.alias("sex_and_age")
    return (
        _yearly_cases_by_key(spark, data_dir)
        .groupBy(*group_cols)
        .agg(F.sum("cases").alias("cases"))
    )


def cases_by_sex_and_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum cases by year, sex and age band, across all types."""
    totals_df = _yearly_cases_by_key(spark, data_dir).withColumns(
        returns.parse_count_name("key")
    )
    return totals_df.groupBy("year", "sex", "age").agg(F.sum("cases").alias("cases"))


def country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time case total for each country."""
    wide_df = returns.drop_missing_keys(read_returns(spark, data_dir))
    total = F.sum(row_sum(returns.count_names(wide_df))).alias("cases")
    return wide_df.groupBy("country").agg(total).filter("cases IS NOT NULL")


def leading_countries(
    spark: SparkSession, data_dir: str, k: int = TOP_COUNTRIES
) -> DataFrame:
    """Return the dashboard's top ``k`` countries with their all-time case totals."""
    return top_groups(country_totals(spark, data_dir), "country", "cases", "cases", k)


def leading_country_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly and all-time case totals for the dashboard's top countries."""
    yearly_df = yearly_totals(read_returns(spark, data_dir))
    top_countries_df = top_groups(
        yearly_df, "country", "cases", "all_time_cases", TOP_COUNTRIES
    )
    return yearly_df.join(broadcast(top_countries_df), "country")


def all_country_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum cases by year and sex for every country."""
    return sums_by_sex(read_returns(spark, data_dir)).filter("sex IS NOT NULL")


def series_of_sexes(
    spark: SparkSession, data_dir: str, sexes: Sequence[str] = ("f", "m")
) -> DataFrame:
    """Filter every country's series to the given sexes. An empty list matches no rows."""
    return all_country_series(spark, data_dir).filter(required_filter("sex", sexes))


def series_under_filter(
    spark: SparkSession,
    data_dir: str,
    case_filter: CaseFilter = CaseFilter(sexes=("f", "m")),
) -> DataFrame:
    """Apply all dashboard filters to every country's series."""
    return case_filter.apply(all_country_series(spark, data_dir))


def totals_between_years(
    spark: SparkSession,
    data_dir: str,
    start_year: int = FIRST_YEAR,
    end_year: int = LAST_YEAR,
) -> DataFrame:
    """Return yearly case totals per country within an inclusive year range."""
    return yearly_totals(read_returns(spark, data_dir)).filter(
        col("year").between(start_year, end_year)
    )
