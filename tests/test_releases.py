"""Tests for batch and streaming upserts of releases into the stored panel, in any arrival order."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward
from tests.support import (
    arrow_table,
    assert_same_table,
    final_plan,
    rows,
    rows_scanned,
    run_sql,
)
from yearloom.plans.emissions.extract import IndicatorExtract
from yearloom.plans.releases.jobs import RevisedPanel
from yearloom.plans.releases.queries_sql import PANEL_UPSERT_SQL
from yearloom.sources import layouts
from yearloom.sources.filesystem import Folder
from yearloom.sources.outputs import OutputFolder
from yearloom.sources.tables import read_table, table_path
from yearloom.streaming import contributions, jobs, queries_sql
from yearloom.streaming.arrivals import replay, watch_economies, watch_folder

FEED, _ = awkward.TABLES["indicator_feed"]
ECONOMIES_SCHEMA = "iso3 string, region string, is_aggregate boolean"


def test_late_and_duplicate_batches_do_not_undo_updates_or_deletes(
    spark, awkward_dir, tmp_path
):
    extract = IndicatorExtract.read(spark, awkward_dir, labelled=False)
    feed = read_table(spark, awkward_dir, "indicator_feed")
    late_batch = feed.filter("obs_id IN (1, 2, 3, 5, 8)")
    for batch in feed.subtract(late_batch), late_batch, late_batch:
        panel = RevisedPanel(spark, str(tmp_path))
        panel.start_from(extract.panel())
        panel.merge(batch, extract.economies)
    assert_same_table(panel.read().toArrow(), run_sql(awkward_dir, PANEL_UPSERT_SQL))
    assert rows(
        panel.read().filter("iso3 IN ('AAA', 'GGG') AND year IN (2020, 2021)")
    ) == [
        ("AAA", 2020, 22.0, 1.0, True),
        ("AAA", 2021, 12.0, None, True),
    ]
    assert "Exchange" not in final_plan(panel.read())


def write_input_file(folder, name, schema, records):
    folder.mkdir(exist_ok=True)
    pq.write_table(arrow_table(schema, records), folder / f"{name}.parquet")


@pytest.mark.parametrize(
    "job_class, source, sql",
    [
        (
            jobs.TopCountrySeries,
            "cases_wide",
            queries_sql.STREAM_TOP_COUNTRY_SERIES_SQL,
        ),
        (jobs.LatestValues, "indicator_feed", queries_sql.STREAM_INDICATOR_LATEST_SQL),
        (jobs.RegionTotals, "indicator_feed", queries_sql.STREAM_REGION_TOTALS_SQL),
        (
            jobs.ReleaseActivity,
            "indicator_feed",
            queries_sql.STREAM_RELEASE_ACTIVITY_SQL,
        ),
    ],
    ids=["top series", "latest values", "region totals", "release activity"],
)
def test_streams_recover_from_failures_before_and_after_publish(
    spark, awkward_dir, tmp_path, monkeypatch, job_class, source, sql
):
    schema, records = awkward.TABLES[source]
    input_dir = tmp_path / "arrivals"
    original_publish = Folder.publish_text
    extra_args = (
        [watch_economies(spark, awkward_dir)] if job_class is jobs.RegionTotals else []
    )

    def run_job():
        job = job_class(spark, str(tmp_path / "output"), *extra_args)
        return job.run(watch_folder(spark, str(input_dir), schema))

    def fail_before_publish(*_):
        raise InterruptedError

    def fail_after_publish(*args):
        original_publish(*args)
        raise InterruptedError

    write_input_file(input_dir, "first", schema, records[1::2])
    for failing_publish in fail_before_publish, fail_after_publish:
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Folder, "publish_text", failing_publish)
            run_job()
    write_input_file(input_dir, "second", schema, records[::2])
    assert_same_table(run_job().toArrow(), run_sql(awkward_dir, sql))


@pytest.fixture
def region_job(spark, tmp_path):
    """Return a function that runs ``RegionTotals`` to completion.

    The job reads from the ``economies`` and ``arrivals`` directories.
    """

    def run_job():
        economies = watch_folder(spark, str(tmp_path / "economies"), ECONOMIES_SCHEMA)
        job = jobs.RegionTotals(spark, str(tmp_path / "output"), economies)
        query = job.start(watch_folder(spark, str(tmp_path / "arrivals"), FEED))
        query.awaitTermination()
        return (
            job.result(OutputFolder(spark, str(tmp_path / "output")).current()),
            query,
        )

    return run_job


def test_small_batch_does_not_scan_or_rewrite_full_state(
    spark, tmp_path, region_job, monkeypatch
):
    def make_release(obs_id, value):
        return awkward.release(
            obs_id, f"E{obs_id % size}", awkward.MT, "2020", value, "2025-01-01"
        )

    def spy_stored_states(*args):
        states = original_stored_states(*args)
        lookup_stats.append((len(states.collect()), rows_scanned(states)))
        return states

    size = 5_000
    lookup_stats = []
    original_stored_states = contributions.stored_states
    monkeypatch.setattr(contributions, "stored_states", spy_stored_states)
    monkeypatch.setattr(layouts, "ROWS_PER_PAGE", 100)
    economies = [(f"E{n}", "North", False) for n in range(size)]
    write_input_file(tmp_path / "economies", "all", ECONOMIES_SCHEMA, economies)
    write_input_file(
        tmp_path / "arrivals",
        "history",
        FEED,
        [make_release(n, 1.0) for n in range(4 * size)],
    )
    assert rows(region_job()[0]) == [("North", 2020, 5_000.0, 5_000)]

    write_input_file(
        tmp_path / "arrivals", "revision", FEED, [make_release(4 * size, 8.0)]
    )
    totals, query = region_job()
    assert rows(totals) == [("North", 2020, 5_007.0, 5_000)]
    assert sum(progress.numInputRows for progress in query.recentProgress) == 1
    n_found, n_scanned = lookup_stats[-1]
    assert n_found == 1 and n_scanned <= layouts.ROWS_PER_PAGE
    part_paths = (
        OutputFolder(spark, str(tmp_path / "output")).current().paths("contributions")
    )
    assert spark.read.parquet(part_paths[-1]).count() == 1

    write_input_file(
        tmp_path / "economies",
        "changes",
        ECONOMIES_SCHEMA,
        [("E0", None), ("E1", "North", True)],
    )
    assert rows(region_job()[0]) == [
        ("", 2020, 8.0, 1),
        ("North", 2020, 4_998.0, 4_998),
    ]

    write_input_file(
        tmp_path / "arrivals",
        "many",
        FEED,
        [make_release(5 * size + n, 2.0) for n in range(1_500)],
    )
    assert rows(region_job()[0]) == [
        ("", 2020, 2.0, 1),
        ("North", 2020, 6_496.0, 4_998),
    ]


def test_region_total_is_removed_when_last_value_is_retracted(tmp_path, region_job):
    def get_totals_after_release(obs_id, period, value):
        # The region changes on every restart; earlier values must not remain under the old region.
        write_input_file(
            tmp_path / "economies",
            obs_id,
            ECONOMIES_SCHEMA,
            [("AAA", f"Region {obs_id}")],
        )
        record = awkward.release(
            obs_id, "AAA", awkward.MT, period, value, f"2025-01-0{obs_id}"
        )
        write_input_file(tmp_path / "arrivals", obs_id, FEED, [record])
        return rows(region_job()[0], "year", "co2_total")

    assert get_totals_after_release(1, "2020", 1e20) == [(2020, 1e20)]
    assert get_totals_after_release(2, "2021", 5.0) == [(2020, 1e20), (2021, 5.0)]
    assert get_totals_after_release(3, "2020", 0.25) == [(2020, 0.25), (2021, 5.0)]
    assert get_totals_after_release(4, "2021", None) == [(2020, 0.25)]


def test_single_file_is_replayed_as_multiple_micro_batches(
    spark, awkward_dir, tmp_path
):
    schema, _ = awkward.TABLES["indicator_feed"]
    stream = replay(spark, table_path(awkward_dir, "indicator_feed"), schema, batches=3)
    jobs.ReleaseActivity(spark, str(tmp_path)).run(stream)
    assert OutputFolder(spark, str(tmp_path)).current().notes["batch_id"] == 2
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
