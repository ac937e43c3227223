"""Case data jobs. Each publishes its tables atomically, so it is safe to interrupt and rerun."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearloom.operators.joins import join_materialized_lookup
from yearloom.operators.partitioning import (
    is_between_times,
    spread,
    time_range_predicates,
)
from yearloom.plans.cases import dashboard, deliveries, matching
from yearloom.plans.cases import files as case_files
from yearloom.plans.cases.dashboard import CaseFilter
from yearloom.plans.cases.returns import merge_sums, read_returns, sums_by_sex, tidy
from yearloom.session import WIDE_ROW_SETTINGS, temporary_default_settings
from yearloom.sources.csv_files import read_raw_header, read_records
from yearloom.sources.outputs import Draft, MergedTable, OutputFolder, store_table
from yearloom.sources.schemas import CASE_COUNTS
from yearloom.sources.scratch import Workspace, materialize, store
from yearloom.sources.tables import fingerprint

TOTALS = MergedTable("totals", merge_sums)

# Each file is recorded in the ledger only once, so the merge is a no-op.
_LEDGER = MergedTable("files", merge=lambda files: files)

_LINE_KEY = ("file_id", "line_no")
_LINES_PER_BLOCK = 1_000


def ingest_deliveries(
    lines: DataFrame, output_dir: str, counts: Sequence[str] = CASE_COUNTS
) -> DataFrame:
    """Publish the ``returns`` and ``quarantine`` tables and return a per-record audit report."""
    records = _materialize_records(spread(lines, *_LINE_KEY), counts)
    with OutputFolder(lines.sparkSession, output_dir).publish() as draft:
        draft.replace("returns", deliveries.valid_returns(records))
        draft.replace("quarantine", deliveries.quarantine(records))
    return deliveries.build_audit_report(records)


def import_files(spark: SparkSession, csv_dir: str, output_dir: str) -> DataFrame:
    """Load a directory of CSV files into the ``returns`` and ``quarantine`` tables.

    Each record is parsed once and written to exactly one table. Returns an audit report for both.
    """
    header = read_raw_header(spark, csv_dir)
    counts = case_files.get_count_columns(header)
    with temporary_default_settings(spark, WIDE_ROW_SETTINGS):
        with Workspace(spark), OutputFolder(spark, output_dir).publish() as draft:
            records = read_records(spark, csv_dir, header)
            validated = store(
                case_files.validate_records(records), "returns", partition_by="status"
            )
            returns = draft.replace(
                "returns", case_files.good_returns(validated, counts)
            )
            quarantined = draft.replace("quarantine", case_files.quarantine(validated))
        # The audit report also reads wide rows, so materialize it while the settings still apply.
        return materialize(case_files.account_for(returns, quarantined))


def assign_economies(
    returns: DataFrame, economies: DataFrame, output_dir: str
) -> DataFrame:
    """Publish returns with their economy to ``matched``, and unmatched ones to ``quarantine``.

    Returns an audit report for both, with one row per distinct country and code.
    """
    match_results = store(matching.match_pairs(returns, economies), "economy-matches")
    matched = match_results.filter("economy IS NOT NULL")
    unmatched = match_results.filter("economy IS NULL").select(*matching.PAIR, "status")
    with OutputFolder(returns.sparkSession, output_dir).publish() as draft:
        return matching.account_for(
            draft.replace(
                "matched", join_materialized_lookup(returns, matched, matching.PAIR)
            ),
            draft.replace(
                "quarantine",
                join_materialized_lookup(returns, unmatched, matching.PAIR),
            ),
        )


def publish_dashboard(
    lines: DataFrame,
    output_dir: str,
    choices: CaseFilter = CaseFilter(),
    counts: Sequence[str] = CASE_COUNTS,
) -> DataFrame:
    """Publish the :func:`publish_view` tables from raw lines, with invalid ones in ``quarantine``.

    Returns the stored series filtered by ``choices``.
    """
    records = _materialize_records(spread(lines, *_LINE_KEY), counts)
    with OutputFolder(lines.sparkSession, output_dir).publish() as draft:
        draft.replace("quarantine", deliveries.quarantine(records))
        _write_view(draft, deliveries.valid_returns(records), choices)
    return choices.apply(draft.read("series"))


def publish_view(
    returns: DataFrame, output_dir: str, choices: CaseFilter = CaseFilter()
) -> DataFrame:
    """Publish the unfiltered top ``series`` and the derived ``menus``, ``chart`` and ``preview``.

    ``choices`` filters only the chart and preview. Returns the three derived tables, read back
    from storage and tagged by section.
    """
    with OutputFolder(returns.sparkSession, output_dir).publish() as draft:
        return _write_view(draft, returns, choices)


class ServedView(NamedTuple):
    """The filtered ``series``, all ``sections``, and whether the series was ``rebuilt``."""

    series: DataFrame
    sections: DataFrame
    rebuilt: bool


def serve_view(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    choices: CaseFilter = CaseFilter(),
) -> ServedView:
    """Publish the :func:`publish_view` tables, rereading the returns only if they have changed.

    The series is published with a fingerprint of its input files (names, sizes and timestamps).
    If a rebuild fails, the previous series remains readable and is still detected as stale.
    """
    # Fingerprint the inputs first, so a file that arrives mid-rebuild triggers another rebuild.
    input_fingerprint = fingerprint(spark, data_dir, ["cases_wide"])
    with OutputFolder(spark, output_dir).publish() as draft:
        is_stale = draft.notes.get("series_inputs") != input_fingerprint
        if is_stale:
            _write_series(draft, read_returns(spark, data_dir), input_fingerprint)
        sections = _write_sections(draft, choices)
        return ServedView(choices.apply(draft.read("series")), sections, is_stale)


def _write_view(draft: Draft, returns: DataFrame, choices: CaseFilter) -> DataFrame:
    _write_series(draft, returns)
    return _write_sections(draft, choices)


def _write_series(
    draft: Draft, returns: DataFrame, input_fingerprint: str | None = None
) -> None:
    series = draft.replace("series", dashboard.top_series(sums_by_sex(returns)))
    draft.replace("menus", dashboard.filter_options(series))
    draft.notes["series_inputs"] = input_fingerprint


def _write_sections(draft: Draft, choices: CaseFilter) -> DataFrame:
    filtered_series = choices.apply(draft.read("series"))
    return dashboard.combine_view_sections(
        draft.read("menus"),
        draft.replace("chart", dashboard.area_bands(filtered_series)),
        draft.replace("preview", dashboard.preview(filtered_series)),
    )


def publish_tidy(returns: DataFrame, output_dir: str) -> DataFrame:
    """Publish the ``tidy_cases`` table and return it."""
    return store_table(tidy(spread(returns)), output_dir, "tidy_cases")


class CaseTotals:
    """Stored totals by country, year and sex, with exactly-once loading of delivered files.

    A batch's totals, invalid records and entries in the ``files`` ledger are committed atomically,
    so an interrupted run never leaves a file partially loaded.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self._output = OutputFolder(spark, output_dir)

    def start_from(self, history: DataFrame) -> None:
        """Initialize the totals from historical wide returns, unless an earlier run already did."""
        if not self._output.current().notes.get("has_history"):
            with self._output.publish(has_history=True) as draft:
                TOTALS.upsert(draft, sums_by_sex(history))

    def add_files(self, lines: DataFrame, batches: int = 1) -> None:
        """Load the files that are not yet in the ledger; ``lines`` must contain complete files.

        A backlog can be split by arrival time into several batches, each committed separately.
        """
        files = _delivered_files(lines)
        snapshot = self._output.current()
        if snapshot.has(_LEDGER.name):
            files = files.join(_LEDGER.read(snapshot), "file_id", "left_anti")
        backlog = materialize(files)
        for batch_predicate in time_range_predicates(backlog, "received_at", batches):
            self._add_batch(backlog.filter(batch_predicate), lines)

    def _add_batch(self, files: DataFrame, lines: DataFrame) -> None:
        start_time, end_time = files.agg(
            F.min("started_at"), F.max("received_at")
        ).first()
        if start_time is None:
            return
        # Filter by arrival time so the scan can skip the text of files outside the batch's range.
        lines_in_range = lines.filter(
            is_between_times("received_at", start_time, end_time)
        )
        with self._output.publish() as draft:
            records = _materialize_records(
                _lines_for_files(_LEDGER.upsert(draft, files), lines_in_range)
            )
            draft.append("quarantine", deliveries.quarantine(records))
            TOTALS.upsert(draft, sums_by_sex(deliveries.valid_returns(records)))

    def read(self) -> DataFrame:
        """Return the current totals, with a null ``sex`` for counts that do not specify one."""
        return TOTALS.read(self._output.current())

    def compact(self) -> DataFrame:
        """Compact the totals into a single Parquet directory and return them."""
        with self._output.publish() as draft:
            return TOTALS.compact(draft)


def load_incrementally(
    history: DataFrame,
    lines: DataFrame,
    output_dir: str,
    batches: int = 3,
    compact: bool = True,
) -> DataFrame:
    """Merge new deliveries into the stored totals and return the totals with a non-null sex.

    Disable ``compact`` for frequent small loads, as it rewrites all totals to speed up reads.
    """
    totals = CaseTotals(lines.sparkSession, output_dir)
    totals.start_from(history)
    totals.add_files(lines, batches)
    return (totals.compact() if compact else totals.read()).filter("sex IS NOT NULL")


def _delivered_files(lines: DataFrame) -> DataFrame:
    """Return each file's line number range and its first and last arrival timestamps."""
    return lines.groupBy("file_id").agg(
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
        F.min("received_at").alias("started_at"),
        F.max("received_at").alias("received_at"),
    )


def _lines_for_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Select the given files' lines, joining on file and block to avoid skew from large files."""
    block_size = _LINES_PER_BLOCK
    blocks = files.selectExpr(
        "file_id",
        f"explode(sequence(first_line DIV {block_size}, last_line DIV {block_size})) AS block",
    )
    keyed_lines = spread(lines, *_LINE_KEY).selectExpr(
        "*", f"line_no DIV {block_size} AS block"
    )
    return keyed_lines.join(blocks, ["file_id", "block"], "left_semi").drop("block")


def _materialize_records(
    lines: DataFrame, counts: Sequence[str] = CASE_COUNTS
) -> DataFrame:
    """Materialize parsed records once for all outputs, as parsing is by far the costliest step."""
    return materialize(deliveries.parse_records(lines, counts))
