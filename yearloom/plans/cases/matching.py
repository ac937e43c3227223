"""Match case returns to the economies table by ISO3 code, falling back to country name.

Each distinct (country, iso3) pair is matched once, regardless of how many rows share it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, struct, when

from yearloom.functions.numbers import row_sum
from yearloom.functions.text import normalize_name
from yearloom.operators.joins import salted_join
from yearloom.plans.cases.returns import count_names
from yearloom.sources.scratch import store

BY_CODE = "code"
BY_NAME = "name"
AMBIGUOUS = "ambiguous"
UNMATCHED = "unmatched"

PAIR = ("country", "iso3")
_MATCH_COLUMNS = ("status", "economy", "economy_name")


def match_pairs(returns_df: DataFrame, economies_df: DataFrame) -> DataFrame:
    """Return status, economy and economy_name per distinct (country, iso3), including nulls.

    Aggregate economies are excluded. An exact code match takes precedence over the name. Names
    are compared using ``normalize_name``; a name shared by several economies is marked
    'ambiguous' and left unresolved.
    """
    candidates_df = economies_df.filter("is_aggregate IS NOT TRUE")
    code_lookup_df = candidates_df.selectExpr(
        "id AS iso3", "id AS coded_id", "name AS coded_name"
    )
    name_lookup_df = (
        candidates_df.select("id", "name", normalize_name("name").alias("key"))
        .groupBy("key")
        .agg(count("*").alias("n_named"), F.min(struct("id", "name")).alias("named"))
    )
    pairs_df = store(
        returns_df.select(*PAIR)
        .distinct()
        .withColumn("key", normalize_name("country")),
        "pairs",
    )
    # Salt the joins: even after deduplication, either join key can be skewed, especially by nulls.
    code_joined_df = salted_join(pairs_df, code_lookup_df, ["iso3"], "country", "left")
    joined_df = salted_join(
        code_joined_df, name_lookup_df, ["key"], "struct(country, iso3)", "left"
    )
    has_code_match = isnotnull("coded_id")
    status = (
        when(has_code_match, BY_CODE)
        .when(col("n_named") == 1, BY_NAME)
        .when(col("n_named") > 1, AMBIGUOUS)
        .otherwise(UNMATCHED)
    )

    def get_matched_field(field: str) -> Column:
        by_name = when(col("n_named") == 1, col("named")[field])
        return when(has_code_match, col(f"coded_{field}")).otherwise(by_name)

    return joined_df.select(
        *PAIR,
        status.alias("status"),
        get_matched_field("id").alias("economy"),
        get_matched_field("name").alias("economy_name"),
    )


def account_for(matched_df: DataFrame, quarantined_df: DataFrame) -> DataFrame:
    """Report the match result, row count and case total for each (country, iso3) pair."""
    returns_df = matched_df.unionByName(quarantined_df, allowMissingColumns=True)
    total_cases = F.sum(row_sum(count_names(returns_df.drop(*_MATCH_COLUMNS))))
    return returns_df.groupBy(*PAIR, *_MATCH_COLUMNS).agg(
        count("*").alias("n_returns"), coalesce(total_cases, lit(0)).alias("cases")
    )
