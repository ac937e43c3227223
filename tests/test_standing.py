"""Tests for streaming top-K results as rankings change, and for which batches need a full scan."""

from tests.support import rows
from yearloom.plans.cases.dashboard import top_series
from yearloom.plans.cases.returns import sums_by_sex
from yearloom.sources.outputs import MergedTable, OutputFolder
from yearloom.streaming.jobs import TopCountrySeries
from yearloom.streaming.standing import TopKState

CASES_SCHEMA = (
    "country string, iso2 string, iso3 string, year int, new_sp_m014 long, new_oth long"
)

# Per batch: each country's counts with and without a sex, and whether a full re-rank is expected.
BATCHES = [
    ({"B": (90, 0), "C": (80, 0), "D": (70, 0), "E": (50, 10), "A": (10, 0)}, True),
    ({"B": (5, 5), "A": (20, 0), "F": (15, 0)}, False),
    ({}, False),
    ({"A": (None, 30)}, True),
    ({"B": (-95, 0)}, True),
    ({"E": (1, 1), "G": (-3, 0)}, False),
]


def test_reranks_all_countries_only_when_top_k_may_change(
    spark, table, tmp_path, monkeypatch
):
    full_scans, original_read = [], MergedTable.read
    monkeypatch.setattr(
        MergedTable, "read", lambda *args: full_scans.append(1) or original_read(*args)
    )
    job = TopCountrySeries(spark, str(tmp_path))
    all_rows = []
    for counts_by_country, expect_full_scan in BATCHES:
        batch = [
            (country, None, None, 2000, *counts)
            for country, counts in counts_by_country.items()
        ]
        all_rows += batch
        full_scans.clear()
        with OutputFolder(spark, str(tmp_path)).publish() as draft:
            job.apply(table(CASES_SCHEMA, batch), draft)
        assert bool(full_scans) == expect_full_scan
        assert rows(job.result(draft)) == rows(
            top_series(sums_by_sex(table(CASES_SCHEMA, all_rows)))
        )


def test_new_key_can_invalidate_top_k_with_negative_totals(table):
    totals_df = table("key string, n long", [("a", -5), ("b", -9)])
    new_key_df = table("key string, n long", [("c", -1)])
    assert (
        not TopKState.of(totals_df, "key", "n", 1)
        .after(new_key_df, "key", "n")
        .holds(1)
    )
