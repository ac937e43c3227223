"""Read, unpivot and aggregate wide case returns, with one count column per type, sex and age."""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yearloom.functions import text
from yearloom.functions.columns import ColumnOrName, quote_identifier
from yearloom.functions.numbers import to_integer_strict, nan_to_null, row_sum
from yearloom.operators.reshape import unpivot
from yearloom.sources.schemas import CASE_KEYS
from yearloom.sources.tables import read_wide_table

# Relapse columns lack the separator that all other count columns have.
_RELAPSE_SPELLING = ("newrel", "new_rel")


class CountColumn(NamedTuple):
    """A parsed count column name: 'new_sp_m014' has type 'sp', sex 'm' and age '014'."""

    name: str
    type: str | None
    sex: str | None
    age: str | None

    @classmethod
    def parse(cls, name: str) -> CountColumn:
        """Parse a column name. Missing parts are ``None`` and extra parts are ignored."""
        _, case_type, sex_age, *_ = (
            *name.replace(*_RELAPSE_SPELLING).strip().split("_"),
            None,
            None,
        )
        sex, age = (None, None) if sex_age is None else (sex_age[:1], sex_age[1:])
        return cls(name, case_type, sex, age)


def normalize_count_name(name: ColumnOrName) -> Column:
    """Trim a count column name and fix the relapse prefix: 'newrel_f65' becomes 'new_rel_f65'."""
    return text.strip_whitespace(text.replace_literal(name, *_RELAPSE_SPELLING))


def split_count_name(name: ColumnOrName) -> tuple[Column, Column]:
    """Split a count column name into its case type and combined sex/age group."""
    _, case_type, sex_age, _ = text.split_to_columns(normalize_count_name(name), "_", 4)
    return case_type, sex_age


def parse_count_name(name: ColumnOrName) -> dict[str, Column]:
    """Parse column names stored as values in a long table, like :meth:`CountColumn.parse`."""
    case_type, sex_age = split_count_name(name)
    sex, age = text.split_first_char(sex_age)
    return {"type": case_type, "sex": sex, "age": age}


def conform_returns(wide_df: DataFrame) -> DataFrame:
    """Rename the four key columns by position and cast floating-point counts to integers.

    Counts exported from a data frame with missing values arrive as floats, with NaN for null.
    A fractional count raises an error when evaluated instead of being rounded.
    """
    count_dtypes = wide_df.dtypes[len(CASE_KEYS) :]
    renamed_df = wide_df.toDF(*CASE_KEYS, *(name for name, _ in count_dtypes))
    float_cols = [name for name, dtype in count_dtypes if dtype in ("float", "double")]
    return renamed_df.withColumns(
        {
            name: to_integer_strict(nan_to_null(quote_identifier(name)), name)
            for name in float_cols
        }
    )


def read_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the wide case returns from ``data_dir`` and conform their schema."""
    return conform_returns(read_wide_table(spark, data_dir, "cases_wide"))


def count_names(returns_df: DataFrame) -> list[str]:
    """List every column after the keys, so new count columns are picked up automatically."""
    return returns_df.columns[len(CASE_KEYS) :]


def drop_missing_keys(returns_df: DataFrame, entity: str = "country") -> DataFrame:
    """Drop rows where the ``entity`` column or the year is null."""
    return returns_df.filter(f"{entity} IS NOT NULL AND year IS NOT NULL")


def tidy(returns_df: DataFrame) -> DataFrame:
    """Unpivot to one row per non-null count: country, year, cases, type, sex and age.

    Rows are not aggregated or deduplicated, so there is no shuffle.
    """
    count_cols, case_types, sexes, ages = zip(
        *map(CountColumn.parse, count_names(returns_df))
    )
    key_cols = ["country", "year"]
    long_df = unpivot(
        drop_missing_keys(returns_df),
        key_cols,
        count_cols,
        "cases",
        type=case_types,
        sex=sexes,
        age=ages,
    )
    return long_df.filter("cases IS NOT NULL").select(
        *key_cols, "cases", "type", "sex", "age"
    )


def yearly_totals(returns_df: DataFrame, entity: str = "country") -> DataFrame:
    """Sum all counts into ``cases`` by entity and year, omitting groups with only null counts."""
    total = F.sum(row_sum(count_names(returns_df))).alias("cases")
    totals_df = drop_missing_keys(returns_df, entity).groupBy(entity, "year").agg(total)
    return totals_df.filter("cases IS NOT NULL")


def sums_by_sex(returns_df: DataFrame, entity: str = "country") -> DataFrame:
    """Sum counts into ``agg_sum`` by entity, year and sex; sex is null for columns without one.

    Equivalent to grouping the tidy table, but each sex's columns are summed row-wise first, so
    the aggregation processes one row per case return instead of one per count.
    """
    cols_by_sex = defaultdict(list)
    for parsed_col in map(CountColumn.parse, count_names(returns_df)):
        cols_by_sex[parsed_col.sex].append(parsed_col.name)
    sums = {
        f"sum_{i}": F.sum(row_sum(cols)) for i, cols in enumerate(cols_by_sex.values())
    }
    wide_df = (
        drop_missing_keys(returns_df, entity)
        .groupBy(entity, "year")
        .agg(*(total.alias(name) for name, total in sums.items()))
    )
    long_df = unpivot(
        wide_df, [entity, "year"], list(sums), "agg_sum", sex=list(cols_by_sex)
    )
    return long_df.filter("agg_sum IS NOT NULL")


def merge_sums(sums: DataFrame) -> DataFrame:
    """Re-aggregate the unioned results of :func:`sums_by_sex` from multiple batches."""
    return sums.groupBy("country", "year", "sex").agg(F.sum("agg_sum").alias("agg_sum"))
