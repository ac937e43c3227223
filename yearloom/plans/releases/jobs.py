"""Jobs that write tables derived from the release feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from yearloom.functions.numbers import any_non_null
from yearloom.operators.joins import exclude_flagged
from yearloom.operators.partitioning import (
    get_shuffle_partitions,
    time_range_predicates,
)
from yearloom.plans.emissions.extract import IndicatorExtract, filter_by_metrics
from yearloom.plans.emissions.metrics import METRICS
from yearloom.plans.releases import feed as releases
from yearloom.sources.layouts import BucketedLayout
from yearloom.sources.outputs import Edition, MergedTable, OutputFolder, store_table

_MEASURES = [metric.name for metric in METRICS]


def _merge_measures(rows: DataFrame) -> DataFrame:
    return rows.groupBy("iso3", "year").agg(
        *(F.max(name).alias(name) for name in _MEASURES)
    )


def _get_panel_table(edition: Edition) -> MergedTable:
    layout = BucketedLayout(["iso3"], edition.notes["panel_buckets"])
    return MergedTable("revised_panel", _merge_measures, layout=layout)


class RevisedPanel:
    """A stored panel table that is updated by upserting releases.

    Each measure is stored with the release that set it, and a withdrawal is kept as a tombstone
    (a release with a null value). A late-arriving older release therefore overwrites neither,
    and merging a batch is idempotent.

    The panel and all batches share the same bucketing, so only the incoming batch is shuffled.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self._output = OutputFolder(spark, output_dir)

    def start_from(self, panel: DataFrame, n_buckets: int | None = None) -> None:
        """Seed the table from the extract unless already seeded. Any release takes precedence."""
        if self._output.current().notes.get("panel_buckets"):
            return
        null_release_fields = (
            "CAST(NULL AS timestamp_ntz) AS released_at, bigint(NULL) AS obs_id"
        )
        measure_exprs = (
            f"struct({null_release_fields}, {name} AS value) AS {name}"
            for name in _MEASURES
        )
        n_buckets = n_buckets or get_shuffle_partitions(panel.sparkSession)
        with self._output.publish(panel_buckets=n_buckets) as draft:
            _get_panel_table(draft).upsert(
                draft, panel.selectExpr("iso3", "year", *measure_exprs)
            )

    def merge(self, feed: DataFrame, economies: DataFrame) -> None:
        """Upsert a batch of the feed, excluding aggregate economies and untracked series."""
        series = col("series")
        release = expr(releases.RELEASE_ORDER_STRUCT)
        latest_exprs = (
            F.max(when(series == m.series, release)).alias(m.name) for m in METRICS
        )
        valid_releases = releases.get_valid_releases(
            filter_by_metrics(feed)
        ).withColumnRenamed("economy", "iso3")
        batch = valid_releases.groupBy("iso3", "year").agg(*latest_exprs)
        with self._output.publish() as draft:
            _get_panel_table(draft).upsert(
                draft, exclude_flagged(batch, economies, "iso3", "is_aggregate")
            )

    def compact(self) -> None:
        """Compact the panel into a single Parquet directory to avoid merge-on-read."""
        with self._output.publish() as draft:
            _get_panel_table(draft).compact(draft)

    def read(self) -> DataFrame:
        """Return rows with any non-null measure; ``revised`` flags rows affected by a release."""
        edition = self._output.current()
        df = (
            _get_panel_table(edition)
            .read(edition)
            .selectExpr(
                "iso3",
                "year",
                *(f"{name}.value AS {name}" for name in _MEASURES),
                " OR ".join(f"{name}.obs_id IS NOT NULL" for name in _MEASURES)
                + " AS revised",
            )
        )
        return df.filter(any_non_null(_MEASURES))


def merge_releases(
    extract: IndicatorExtract,
    feed: DataFrame,
    output_dir: str,
    batches: int = 3,
    compact: bool = True,
) -> DataFrame:
    """Upsert the feed into the stored panel in arrival order, and return the updated panel.

    Disable ``compact`` for frequent small merges, since it rewrites the panel to speed up reads.
    """
    panel = RevisedPanel(feed.sparkSession, output_dir)
    panel.start_from(extract.panel(), BucketedLayout.fitting(extract.wide).count)
    for batch_predicate in time_range_predicates(feed, "received_at", batches):
        panel.merge(feed.filter(batch_predicate), extract.economies)
    if compact:
        panel.compact()
    return panel.read()


def publish_versions(feed: DataFrame, output_dir: str) -> DataFrame:
    """Publish and return the ``versions`` table, which holds the history of every value."""
    return store_table(releases.versions(feed), output_dir, "versions")


def check_periods(feed: DataFrame, output_dir: str) -> DataFrame:
    """Write releases without a valid year to ``quarantine``, and report on all period codes."""
    invalid_releases = releases.with_year(feed).filter("year IS NULL").drop("year")
    store_table(invalid_releases, output_dir, "quarantine")
    return releases.build_period_report(feed)
