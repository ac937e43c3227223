"""Streaming jobs. None sets a watermark, so late case reports and releases are never dropped."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, when
from pyspark.sql.streaming import StreamingQuery

from yearloom.functions.choices import required_filter
from yearloom.functions.numbers import split_unit_and_multiple
from yearloom.operators.ranking import top_k_rows_per_group
from yearloom.operators.reshape import union_by_name
from yearloom.plans.cases.dashboard import TOP_COUNTRIES, top_series
from yearloom.plans.cases.jobs import TOTALS
from yearloom.plans.cases.returns import merge_sums, conform_returns, sums_by_sex
from yearloom.plans.emissions.extract import filter_by_metrics
from yearloom.plans.emissions.metrics import TOTAL
from yearloom.plans.releases.feed import (
    RELEASE_ORDER_STRUCT,
    VALUE_KEY,
    get_valid_releases,
)
from yearloom.sources.outputs import Draft, Edition, MergedTable, OutputFolder
from yearloom.sources.scratch import Workspace
from yearloom.streaming.contributions import apply_updates, union_updates
from yearloom.streaming.publishing import publish_batches
from yearloom.streaming.standing import TopKState

LATE_AFTER_HOURS = 24


class StreamJob(ABC):
    """Base class for jobs that incrementally update an output directory's tables from a stream."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._output_dir = output_dir
        self._output = OutputFolder(spark, output_dir)

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job. Without an ``interval``, process available data and stop."""
        return publish_batches(
            self.changes(stream_df), self._output_dir, self.apply, interval
        )

    def run(self, stream_df: DataFrame, interval: str | None = None) -> DataFrame:
        """Call :meth:`start`, await termination and return the result."""
        self.start(stream_df, interval).awaitTermination()
        return self.result(self._output.current())

    @abstractmethod
    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Return the stream of new or updated rows passed to :meth:`apply` in micro-batches."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, draft: Draft) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def result(self, edition: Edition) -> DataFrame:
        """Read the job's output table from the given edition."""


def _cases_by_country(sums: DataFrame) -> DataFrame:
    return sums.groupBy("country").agg(F.sum("agg_sum").alias("agg_sum"))


class TopCountrySeries(StreamJob):
    """Maintains the case dashboard's ``series`` table from a stream of wide-format case reports.

    Any country can enter the top k, so sums are stored for all of them. A batch reads back only
    ``leader_sums`` as long as :class:`TopKState` guarantees that the set of top countries is
    unchanged. Otherwise all countries are re-ranked.
    """

    _COUNTRIES = MergedTable("countries", _cases_by_country)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return conform_returns(stream_df)

    def apply(self, batch_df: DataFrame, draft: Draft) -> None:
        batch_sums_df = TOTALS.upsert(draft, sums_by_sex(batch_df))
        deltas_df = self._COUNTRIES.upsert(draft, _cases_by_country(batch_sums_df))
        saved_state = draft.notes.get("standing")
        state = saved_state and TopKState(**saved_state).after(
            deltas_df, "country", "agg_sum"
        )
        if state and state.holds(TOP_COUNTRIES):
            sums_df = merge_sums(draft.read("leader_sums").unionByName(batch_sums_df))
        else:
            state = TopKState.of(
                self._COUNTRIES.read(draft), "country", "agg_sum", TOP_COUNTRIES
            )
            sums_df = TOTALS.read(draft)
        draft.notes["standing"] = state._asdict()
        top_sums_df = draft.replace(
            "leader_sums", sums_df.filter(required_filter("country", state.leaders))
        )
        draft.replace("series", top_series(top_sums_df))

    def result(self, edition: Edition) -> DataFrame:
        return edition.read("series")


class _ReleaseAggregationJob(StreamJob):
    """Base class for aggregations with Spark-managed state that upsert changes into one table."""

    table_name: str
    key: Sequence[str]

    def apply(self, batch_df: DataFrame, draft: Draft) -> None:
        MergedTable(self.table_name, self._newest).upsert(draft, batch_df)

    def result(self, edition: Edition) -> DataFrame:
        return MergedTable(self.table_name, self._newest).read(edition)

    def _newest(self, states_df: DataFrame) -> DataFrame:
        """Return the latest state per key, which is the one with the highest release count."""
        return top_k_rows_per_group(states_df, self.key, [desc("n_releases")], 1)


class LatestValues(_ReleaseAggregationJob):
    """Maintains the latest release and the release count for each value in the feed."""

    table_name = "latest_values"
    key = VALUE_KEY

    def changes(self, stream_df: DataFrame) -> DataFrame:
        releases_df = get_valid_releases(stream_df).dropDuplicates(["obs_id"])
        states_df = releases_df.groupBy(*VALUE_KEY).agg(
            expr(f"max({RELEASE_ORDER_STRUCT}) AS winner"),
            expr("count(*) AS n_releases"),
        )
        return states_df.select(
            *VALUE_KEY,
            "winner.obs_id",
            "winner.released_at",
            "winner.value",
            "n_releases",
        )


class ReleaseActivity(_ReleaseAggregationJob):
    """Maintains daily counts of the feed's releases, withdrawals and late arrivals."""

    table_name = "release_activity"
    key = ("release_day",)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        releases_df = stream_df.selectExpr(
            "obs_id",
            "received_at",
            "date(released_at) AS release_day",
            "obs_value IS NULL OR isnan(obs_value) AS is_withdrawal",
            f"received_at > released_at + INTERVAL {LATE_AFTER_HOURS} HOURS AS is_late",
        )
        return (
            releases_df.dropDuplicates(["obs_id"])
            .groupBy("release_day")
            .agg(
                count("*").alias("n_releases"),
                count_if("is_withdrawal").alias("n_withdrawn"),
                count_if("is_late").alias("n_late"),
                F.max("received_at").alias("last_received_at"),
            )
        )


class RegionTotals(StreamJob):
    """Maintains ``region_totals``, the CO2 totals by region and year, from the feed.

    The labelled ``economies`` input is also a stream. Regions and latest releases are looked up by
    economy, so a small batch avoids a full scan of either. Each batch retracts superseded values
    from the stored sums and adds the new ones.
    """

    def __init__(self, spark: SparkSession, output_dir: str, economies: DataFrame):
        super().__init__(spark, output_dir)
        self._economies = economies

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return union_updates(
            get_valid_releases(filter_by_metrics(stream_df, [TOTAL])), self._economies
        )

    def apply(self, batch_df: DataFrame, draft: Draft) -> None:
        with Workspace(draft.spark):
            term_dfs = [_signed_terms(apply_updates(batch_df, draft))]
        if draft.has("region_sums"):
            term_dfs.append(draft.read("region_sums"))
        n_reporting = F.sum("reporting").alias("reporting")
        sums_df = (
            union_by_name(term_dfs)
            .groupBy("region", "year", "unit")
            .agg(F.sum("multiple").alias("multiple"), n_reporting)
        )
        stored_df = draft.replace("region_sums", sums_df.filter("reporting > 0"))
        total = expr("sum(unit * multiple)").alias(TOTAL.name)
        draft.replace(
            "region_totals", stored_df.groupBy("region", "year").agg(total, n_reporting)
        )

    def result(self, edition: Edition) -> DataFrame:
        return edition.read("region_totals")


def _signed_terms(deltas_df: DataFrame) -> DataFrame:
    unit, multiple = split_unit_and_multiple(col("value"))
    return deltas_df.select(
        "region",
        "year",
        unit.alias("unit"),
        when(col("sign") > 0, multiple).otherwise(-multiple).alias("multiple"),
        col("sign").alias("reporting"),
    )
