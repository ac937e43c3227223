"""A keyed state table of each economy's contribution to its regional totals.

Each row holds an economy's metadata (``listing``) and its latest release per year (``winners``),
so row size is bounded by the number of years. A batch looks up the affected economies and appends
new versions of their rows. Files are clustered by economy, so a small batch reads only a few pages
and a large one shuffles little beyond the rows it replaces. Only built-in Spark functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, desc

from yearloom.operators.membership import filter_by_keys
from yearloom.operators.ranking import top_k_rows_per_group
from yearloom.sources.layouts import ClusteredLayout
from yearloom.sources.outputs import Draft, MergedTable
from yearloom.sources.tables import empty_table

_LISTING = "struct<region: string, is_aggregate: boolean>"
_WINNERS = "array<struct<year: int, released_at: timestamp_ntz, obs_id: bigint, value: double>>"
_STATE = f"struct<listing: {_LISTING}, winners: {_WINNERS}>"


def _newest(versions: DataFrame) -> DataFrame:
    return top_k_rows_per_group(versions, ["economy"], [desc("edition")], 1)


CONTRIBUTIONS = MergedTable(
    "contributions", _newest, layout=ClusteredLayout(["economy"])
)


def union_updates(releases: DataFrame, economies: DataFrame) -> DataFrame:
    """Union both streams into rows of an ``economy`` and either a ``release`` or a ``listing``."""
    releases_df = releases.selectExpr(
        "economy", "struct(year, released_at, obs_id, value) AS release"
    )
    listings_df = economies.filter("iso3 IS NOT NULL").selectExpr(
        "iso3 AS economy", "struct(region, is_aggregate) AS listing"
    )
    return releases_df.unionByName(listings_df, allowMissingColumns=True)


def apply_updates(batch_df: DataFrame, draft: Draft) -> DataFrame:
    """Upsert a batch from :func:`union_updates` and return the deltas to the regional totals.

    Each delta has a ``region``, ``year``, ``value`` and ``sign`` (1 to add, -1 to retract). An
    economy's region is the empty string until its listing arrives, and a later listing reassigns
    its values. If a batch has several listings for an economy, the region that sorts last is used.
    """
    max_listing = F.max("listing").alias("listing")
    yearly_df = batch_df.groupBy("economy", "release.year").agg(
        F.max("release").alias("best"), max_listing
    )
    updates_df = yearly_df.groupBy("economy").agg(
        collect_list("best").alias("releases"), max_listing
    )
    updates_df = draft.replace("last_batch", updates_df)
    latest_expr = "filter(ranked, (one, i) -> NOT one.year <=> get(ranked, i + 1).year)"
    new_states_df = (
        updates_df.join(stored_states(draft, updates_df), "economy", "left")
        .selectExpr(
            "*",
            "sort_array(concat(releases, coalesce(state.winners, array()))) AS ranked",
        )
        .selectExpr(
            "economy",
            f"{int(draft.number)} AS edition",
            f"CAST(struct(coalesce(listing, state.listing), {latest_expr}) AS {_STATE}) AS state",
            "state AS replaced",
        )
    )
    upserted_df = CONTRIBUTIONS.upsert(draft, new_states_df)
    signed_df = upserted_df.selectExpr(
        "stack(2, 1, state, -1, replaced) AS (sign, state)"
    )
    deltas_df = signed_df.filter("state.listing.is_aggregate IS NOT TRUE").selectExpr(
        "coalesce(state.listing.region, '') AS region", "sign", "inline(state.winners)"
    )
    return deltas_df.filter("value IS NOT NULL").select(
        "region", "year", "value", "sign"
    )


def stored_states(draft: Draft, economies: DataFrame) -> DataFrame:
    """Return the latest stored ``state`` of each given economy, omitting those without one."""
    if not draft.has(CONTRIBUTIONS.name):
        return empty_table(draft.spark, f"economy string, state {_STATE}")
    versions = draft.read(CONTRIBUTIONS.name).drop("replaced")
    return _newest(filter_by_keys(versions, "economy", economies)).drop("edition")
