"""Refresh a stored panel from new downloads of the extract or the economies table.

An output folder contains the ``indicator_wide`` extract, its yearly means per economy
(``histories``), the ``economies``, the ``panel``, and the panel ``changes`` from the last download.
They are published atomically, so a rejected or interrupted import leaves all of them unchanged.

The histories, economies and panel are co-bucketed. An economies refresh therefore rebuilds the
panel without reading the extract, and neither building nor comparing panels needs a shuffle.
Changes are computed from the histories, which store a panel's measures in one row per economy.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, get, inline, isnull, lit

from yearloom.functions.columns import literal_array
from yearloom.functions.numbers import any_non_null
from yearloom.operators.joins import exclude_flagged
from yearloom.plans.emissions import downloads
from yearloom.plans.emissions.economies import Coverage, label_economies
from yearloom.plans.emissions.extract import (
    ECONOMY_COLUMNS,
    join_economy_attributes,
    unfold_years,
    get_year_columns,
    compute_yearly_means,
)
from yearloom.plans.emissions.metrics import METRICS, TOTAL
from yearloom.session import temporary_default_settings
from yearloom.sources.constraints import QUARANTINE, validate_rows
from yearloom.sources.labels import NO_LABELS, Labels
from yearloom.sources.layouts import (
    BUCKET_SETTINGS,
    BucketedLayout,
    read_bucket_layout,
    read_bucketed,
)
from yearloom.sources.outputs import Draft, Edition, OutputFolder
from yearloom.sources.scratch import Workspace

# Relative tolerance for detecting revisions. Smaller differences are rounding error from averaging.
TOLERANCE = 1e-9

_MEASURES = [metric.name for metric in METRICS]
_OLD_MEASURES = [name.replace("co2", "old") for name in _MEASURES]


def refresh_extract(
    spark: SparkSession,
    download: str,
    economies: DataFrame | None,
    output_dir: str,
    labels: Labels = NO_LABELS,
) -> Edition:
    """Overwrite all rows and years of the extract with a CSV download, and rebuild the panel.

    If ``economies`` is None, the stored table is used. Records with a value that is neither numeric
    nor missing are written to ``quarantine``, and ``ConstraintViolationError`` is raised with the
    reason.
    """
    output = OutputFolder(spark, output_dir)
    with Workspace(spark):
        extract = downloads.ingest_extract(spark, download, output)
        if economies is not None:
            economies = validate_rows(economies, key=["id"]).admit(
                downloads.ECONOMIES_TABLE, output
            )
        with output.publish() as draft:
            _rebuild(
                draft,
                draft.replace(downloads.EXTRACT_TABLE, extract),
                economies,
                labels,
            )
    return draft


def refresh_economies(
    spark: SparkSession,
    download: str,
    extract: DataFrame | None,
    output_dir: str,
    labels: Labels = NO_LABELS,
    headers: Mapping[str, str] | None = None,
) -> Edition:
    """Overwrite the economies table with a CSV download, and rebuild the panel.

    If ``extract`` is None, the stored histories are used. Identical rows are deduplicated. Any
    remaining rows with a null or duplicate id are written to ``quarantine``, and
    ``ConstraintViolationError`` is raised with their count.
    """
    output = OutputFolder(spark, output_dir)
    with Workspace(spark):
        economies = downloads.ingest_economies(spark, download, output, headers)
        with output.publish() as draft:
            if extract is not None:
                draft.parts.pop(downloads.EXTRACT_TABLE, None)
            _rebuild(draft, extract, economies, labels)
    return draft


def _rebuild(
    draft: Draft, extract: DataFrame | None, economies: DataFrame | None, labels: Labels
) -> None:
    """Write any new inputs and the rebuilt panel to the draft."""
    previous_edition, layout = None, None
    if draft.has("histories") or extract is None:
        layout = read_bucket_layout(draft.spark, draft.path("histories"))
        previous_edition = OutputFolder(draft.spark, draft.root).current()
    if extract is not None:
        # Rebucket sparingly, since it shuffles both the economies and the previous panel.
        candidate_layout = BucketedLayout.fitting(extract, "iso3")
        if layout is None or candidate_layout.count > 2 * layout.count:
            layout = candidate_layout
            economies = (
                draft.read(downloads.ECONOMIES_TABLE)
                if economies is None
                else economies
            )
        draft.replace("histories", compute_yearly_means(extract), layout=layout)
        draft.notes["years"] = list(get_year_columns(extract))
    if economies is not None:
        draft.replace(
            downloads.ECONOMIES_TABLE,
            economies,
            layout=BucketedLayout(["id"], layout.count),
        )

    coverage = Coverage()
    draft.replace("panel", build_edition_panel(draft, labels, coverage), layout=layout)
    draft.notes.update(coverage.report(), refused=None)
    draft.parts.pop(QUARANTINE, None)
    if previous_edition is not None:
        changes = _diff_editions(previous_edition, draft)
        with temporary_default_settings(draft.spark, BUCKET_SETTINGS):
            draft.replace("changes", changes.filter("change != 'same'"))


def build_edition_panel(
    edition: Edition, labels: Labels, coverage: Coverage | None = None
) -> DataFrame:
    """Build the panel from an edition's histories and economies using a bucketed join."""
    economies = label_economies(
        _read_bucketed_table(edition, downloads.ECONOMIES_TABLE), labels
    )
    histories = join_economy_attributes(
        _read_bucketed_table(edition, "histories"), economies, coverage
    )
    return unfold_years(histories, ECONOMY_COLUMNS, edition.notes["years"])


def summarize_by_year(edition: Edition) -> DataFrame:
    """Compute ``n_rows``, ``n_unlisted`` and ``world_total`` for each year of the stored panel."""
    economy_ids = _read_bucketed_table(edition, downloads.ECONOMIES_TABLE).select("id")
    joined = _read_bucketed_table(edition, "panel").join(
        economy_ids, expr("iso3 = id"), "left"
    )
    return joined.groupBy("year").agg(
        count("*").alias("n_rows"),
        count_if(isnull("id")).alias("n_unlisted"),
        F.sum(TOTAL.name).alias("world_total"),
    )


def _diff_editions(old: Edition, new: Edition) -> DataFrame:
    """Compare two editions with :func:`panel_changes`, using their histories when possible."""
    economies_version, panel_version = (
        old.parts[name][0].partition("/")[0]
        for name in (downloads.ECONOMIES_TABLE, "panel")
    )
    if economies_version > panel_version:
        # The economies were replaced without a rebuild, so only the panel records the original set.
        return panel_changes(
            _read_bucketed_table(old, "panel"), _read_bucketed_table(new, "panel")
        )
    years = old.notes["years"], new.notes["years"]
    return panel_changes(_read_panel_histories(old), _read_panel_histories(new), years)


def _read_panel_histories(edition: Edition) -> DataFrame:
    """Read the histories, excluding aggregate economies with a bucketed join."""
    economies = label_economies(
        _read_bucketed_table(edition, downloads.ECONOMIES_TABLE), NO_LABELS
    ).hint("merge")
    return exclude_flagged(
        _read_bucketed_table(edition, "histories"), economies, "iso3", "is_aggregate"
    )


def _read_bucketed_table(edition: Edition, name: str) -> DataFrame:
    return read_bucketed(edition.spark, edition.path(name))


def panel_changes(
    old: DataFrame,
    new: DataFrame,
    years: tuple[Sequence[int], Sequence[int]] | None = None,
) -> DataFrame:
    """Return the ``change`` type and old and new measures per economy and year in either panel.

    The type is 'added', 'removed', 'revised' or 'same'. A measure changing to or from null counts
    as a revision. If ``years`` gives the old and new year lists, the inputs are treated as
    histories and joined before being exploded by year.
    """
    join_keys = ["iso3"] if years else ["iso3", "year"]
    before = old.select(*join_keys, *_MEASURES, lit(True)).toDF(
        *join_keys, *_OLD_MEASURES, "was_there"
    )
    after = new.select(*join_keys, *_MEASURES, lit(True).alias("is_there"))
    joined = before.join(after, join_keys, "full")
    if years:
        joined = _explode_history_pairs(joined, *years)
    is_unchanged = " AND ".join(
        f"({a} <=> {b} OR try_divide(abs({a} - {b}), greatest(abs({a}), abs({b}))) <= {TOLERANCE})"
        for a, b in zip(_OLD_MEASURES, _MEASURES)
    )
    change_expr = f"""CASE WHEN was_there IS NOT TRUE THEN 'added'
                      WHEN is_there IS NOT TRUE THEN 'removed'
                      WHEN {is_unchanged} THEN 'same' ELSE 'revised' END AS change"""
    return joined.selectExpr("iso3", "year", change_expr, *_OLD_MEASURES, *_MEASURES)


def _explode_history_pairs(
    history_pairs: DataFrame, old_years: Sequence[int], new_years: Sequence[int]
) -> DataFrame:
    """Explode paired old and new histories into one row per year in which either has a value."""
    old_index, new_index = (
        {year: i for i, year in enumerate(years)} for years in (old_years, new_years)
    )
    offsets = [
        {"year": y, "old": old_index.get(y), "new": new_index.get(y)}
        for y in old_index | new_index
    ]
    exploded_offsets = inline(
        literal_array(offsets, "struct<year: int, old: int, new: int>")
    )
    exploded = history_pairs.select("*", exploded_offsets).select(
        "iso3",
        "year",
        *(get(name, "old").alias(name) for name in _OLD_MEASURES),
        *(get(name, "new").alias(name) for name in _MEASURES),
    )
    presence_flags = {
        "was_there": any_non_null(_OLD_MEASURES),
        "is_there": any_non_null(_MEASURES),
    }
    return exploded.withColumns(presence_flags).filter("was_there OR is_there")
