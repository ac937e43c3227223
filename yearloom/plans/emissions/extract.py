"""Read the wide indicator extract and build the country-year panel from it.

Duplicate rows are averaged before unpivoting. The single shuffle therefore moves one row per
economy instead of one per cell, benefits from map-side aggregation of skewed economies, and leaves
the data partitioned for the join to the economies table and for any per-economy window.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    element_at,
    exists,
    explode,
    get,
    lit,
    map_filter,
    map_values,
    posexplode,
    transform_values,
)

from yearloom.functions.choices import required_filter
from yearloom.functions.columns import literal_array, quote_identifier
from yearloom.functions.numbers import any_non_null, nan_to_null
from yearloom.functions.periods import parse_year_column
from yearloom.operators.joins import exclude_flagged, join_excluding_flagged
from yearloom.operators.membership import BloomFilter, KeySelection, filter_by_keys
from yearloom.operators.pivots import CELLS, collect_cells
from yearloom.operators.reshape import unpivot
from yearloom.plans.emissions.economies import (
    Coverage,
    read_coded_economies,
    read_labelled_economies,
)
from yearloom.plans.emissions.metrics import METRICS, Metric, default_year
from yearloom.session import run_concurrently
from yearloom.sources.schemas import INDICATOR_KEYS
from yearloom.sources.scratch import store
from yearloom.sources.tables import read_indicators

ECONOMY_COLUMNS = ("iso3", "country", "region", "income_group")

# Year columns and rows to check for the latest year before falling back to the full panel.
_RECENT_YEAR_COUNT = 4
_NEWEST_ROWS = 1_000

# Maximum number of economy codes to push down to the scan as a filter.
_MAX_PUSHED_CODES = 100

# Years collected per pivot row. Limits the row size for economies with many series.
_SPAN_YEARS = 16


def get_year_columns(wide_df: DataFrame) -> dict[int, str]:
    """Map each year to its column name, oldest first. Every non-key column must be a year."""
    names = [name for name in wide_df.columns if name not in INDICATOR_KEYS]
    year_columns = dict(sorted((parse_year_column(name), name) for name in names))
    if len(year_columns) < len(names):
        raise ValueError("the indicator extract has several columns for one year")
    return year_columns


def nan_to_null_sql(name: str) -> str:
    """Return SQL that replaces NaN with null. Wide aggregates are much faster to build as SQL."""
    return f"nanvl({quote_identifier(name)}, double(NULL))"


def filter_by_metrics(
    wide_df: DataFrame, metrics: Sequence[Metric] = METRICS
) -> DataFrame:
    """Filter to the series of the given metrics. The predicate is pushed down to the scan."""
    return wide_df.filter(
        required_filter("series", [metric.series for metric in metrics])
    )


def unpivot_extract(wide_df: DataFrame) -> DataFrame:
    """Unpivot the extract to (economy, series, year, value) rows, keeping null values."""
    year_columns = get_year_columns(wide_df)
    long_df = unpivot(
        wide_df,
        INDICATOR_KEYS,
        list(year_columns.values()),
        "value",
        year=list(year_columns),
    )
    return long_df.withColumn("value", nan_to_null("value"))


def pivot_all_series(wide_df: DataFrame) -> DataFrame:
    """Return one row per economy and year with data, holding a map of series to mean value.

    Both shuffles move wide rows. The first averages duplicates, so the second moves only one row
    per economy and series. Collecting sorts all rows in a task, so it runs on multi-year spans,
    which are exploded to single years as the last step.
    """
    year_columns = get_year_columns(wide_df)
    means_sql = ", ".join(
        f"avg({nan_to_null_sql(name)})" for name in year_columns.values()
    )
    valid_df = wide_df.dropna(subset=list(INDICATOR_KEYS))
    means_df = valid_df.groupBy(*INDICATOR_KEYS).agg(
        F.expr(f"array({means_sql}) AS means")
    )
    span_start = explode(
        literal_array(range(1, len(year_columns) + 1, _SPAN_YEARS), "int")
    )
    spans_df = (
        means_df.repartition("economy")
        .withColumn("start", span_start)
        .withColumn(
            "means", F.slice(col("means").cast("array<double>"), "start", _SPAN_YEARS)
        )
        .filter("array_max(means) IS NOT NULL")
    )
    return _explode_spans(
        collect_cells(spans_df, ["economy", "start"], "series", "means"), year_columns
    )


def _explode_spans(spans_df: DataFrame, years: Iterable[int]) -> DataFrame:
    """Explode multi-year spans of means into one row per economy and year with data."""

    def has_value(offset: Column) -> Column:
        return exists(map_values(CELLS), lambda means: get(means, offset).isNotNull())

    offsets = F.filter(literal_array(range(_SPAN_YEARS), "int"), has_value)
    year = element_at(literal_array(years, "int"), F.expr("start + offset"))
    year_cells = transform_values(CELLS, lambda _, means: get(means, "offset"))
    non_null_cells = map_filter(year_cells, lambda _, mean: mean.isNotNull())
    exploded_df = spans_df.withColumn("offset", explode(offsets))
    return exploded_df.select(
        "economy", year.alias("year"), non_null_cells.alias(CELLS)
    )


def compute_yearly_means(
    wide_df: DataFrame, metrics: Sequence[Metric] = METRICS
) -> DataFrame:
    """Return one row per economy, keyed by ``iso3``, with an array of yearly means per metric."""
    year_exprs = list(map(nan_to_null_sql, get_year_columns(wide_df).values()))

    def build_means_sql(metric: Metric) -> str:
        means_sql = ", ".join(
            f"avg(IF(is_{metric.name}, {expr}, NULL))" for expr in year_exprs
        )
        return f"CAST(array({means_sql}) AS array<double>) AS {metric.name}"

    flags = {f"is_{metric.name}": col("series") == metric.series for metric in metrics}
    return (
        filter_by_metrics(wide_df, metrics)
        .filter("economy IS NOT NULL")
        .withColumns(flags)
        .groupBy(col("economy").alias("iso3"))
        .agg(*(F.expr(build_means_sql(metric)) for metric in metrics))
    )


def join_economy_attributes(
    df: DataFrame,
    economies_df: DataFrame,
    coverage: Coverage | None = None,
    *,
    few: bool = False,
) -> DataFrame:
    """Join economy attributes to per-economy rows and drop aggregate economies.

    With ``coverage``, ``df`` must come from :func:`compute_yearly_means`, and only rows with at
    least one value are kept and counted.
    """
    if coverage is None:
        return join_excluding_flagged(
            df, economies_df, "iso3", "is_aggregate", known_small=few
        )
    listed_df = economies_df.withColumn("is_listed", lit(True))
    has_value = " OR ".join(
        f"array_max({name}) IS NOT NULL" for name in df.drop("iso3").columns
    )
    return coverage.watch(
        join_economy_attributes(df.filter(has_value), listed_df, few=few)
    )


def unfold_years(
    histories_df: DataFrame,
    id_columns: Sequence[str],
    years: Sequence[int],
    metrics: Sequence[Metric] = METRICS,
) -> DataFrame:
    """Explode the arrays from :func:`compute_yearly_means` into one row per year with data."""
    metric_names = [metric.name for metric in metrics]
    exploded_years = posexplode(literal_array(years, "int")).alias("offset", "year")
    value_exprs = (f"{name}[offset] AS {name}" for name in metric_names)
    long_df = histories_df.select("*", exploded_years).selectExpr(
        *id_columns, "year", *value_exprs
    )
    return long_df.filter(any_non_null(metric_names))


@dataclass(frozen=True)
class IndicatorExtract:
    """A wide extract and its economies table, limited to the metrics and years a report needs."""

    wide: DataFrame
    economies: DataFrame
    metrics: Sequence[Metric] = METRICS
    has_few_economies: bool = False

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, *, labelled: bool = True
    ) -> IndicatorExtract:
        """Read the extract from ``data_dir``. Classifications stay as codes unless ``labelled``."""
        read_economies = read_labelled_economies if labelled else read_coded_economies
        tasks = (
            partial(reader, spark, data_dir)
            for reader in (read_indicators, read_economies)
        )
        return cls(*run_concurrently(spark, *tasks))

    @cached_property
    def _columns(self) -> dict[int, str]:
        return get_year_columns(self.wide)

    @property
    def years(self) -> list[int]:
        """The years that have a column, oldest first."""
        return list(self._columns)

    def only_metric(self, metric: Metric) -> IndicatorExtract:
        """Return a copy that reads only this metric's series."""
        return replace(self, metrics=(metric,))

    def only_years(self, years: Iterable[int | None]) -> IndicatorExtract:
        """Prune to the given years' columns, which filtering the finished panel cannot do."""
        selected_years = set(years)
        columns = [
            quote_identifier(name)
            for year, name in self._columns.items()
            if year in selected_years
        ]
        return replace(self, wide=self.wide.selectExpr(*INDICATOR_KEYS, *columns))

    def narrowed_to(self, countries: KeySelection) -> IndicatorExtract:
        """Pre-filter economies by country name before any aggregation or shuffle.

        A short list of codes is pushed down to both scans; a longer one uses a Bloom filter. This
        saves work but is approximate: the panel may still contain other countries.
        """
        matched_df = filter_by_keys(
            self.economies.select("iso3", "country"), "country", countries
        )
        codes = [
            row.iso3 for row in matched_df.select("iso3").take(_MAX_PUSHED_CODES + 1)
        ]
        if len(codes) > _MAX_PUSHED_CODES:
            bloom_filter = BloomFilter.of(
                store(matched_df.select("iso3"), "chosen-economies")
            )
            return replace(
                self,
                wide=bloom_filter.narrow(self.wide, "economy"),
                economies=bloom_filter.narrow(self.economies, "iso3"),
            )
        return replace(
            self,
            wide=self.wide.filter(required_filter("economy", codes)),
            economies=self.economies.filter(required_filter("iso3", codes)),
            has_few_economies=True,
        )

    def reporting_economies(self) -> DataFrame:
        """Return the economies that appear in the panel, without computing any means."""
        values_sql = ", ".join([*map(nan_to_null_sql, self._columns.values()), "NULL"])
        non_null_df = self._rows().filter(f"coalesce({values_sql}) IS NOT NULL")
        return self._described(non_null_df.selectExpr("economy AS iso3").distinct())

    def histories(self, coverage: Coverage | None = None) -> DataFrame:
        """Return one row per non-aggregate economy, with an array over :attr:`years` per metric.

        Each element is the mean of the economy's values for that year, or null if there are none.
        """
        return self._described(compute_yearly_means(self.wide, self.metrics), coverage)

    def _rows(self) -> DataFrame:
        return filter_by_metrics(self.wide, self.metrics).filter("economy IS NOT NULL")

    def _described(self, df: DataFrame, coverage: Coverage | None = None) -> DataFrame:
        return join_economy_attributes(
            df, self.economies, coverage, few=self.has_few_economies
        )

    def panel(self, coverage: Coverage | None = None) -> DataFrame:
        """Return :meth:`histories` in long format: one row per economy and year with data."""
        return self.unfold_years(self.histories(coverage), ECONOMY_COLUMNS)

    def unfold_years(
        self, histories_df: DataFrame, id_columns: Sequence[str]
    ) -> DataFrame:
        """Explode the arrays from :meth:`histories` into one row per year with data."""
        return unfold_years(histories_df, id_columns, self.years, self.metrics)

    def latest_year(self) -> int | None:
        """Return the panel's latest year, or ``None`` if it is empty.

        The rows with the most recent data are checked first. If any belongs to a non-aggregate
        economy, the extract is not shuffled. Otherwise, this falls back to the full panel.
        """
        year_exprs = (
            f"IF({nan_to_null_sql(self._columns[year])} IS NULL, NULL, {year})"
            for year in reversed(self.years[-_RECENT_YEAR_COUNT:])
        )
        latest_year_sql = f"coalesce({', '.join([*year_exprs, 'int(NULL)'])}) AS year"
        years_df = self._rows().selectExpr("economy AS iso3", latest_year_sql)
        candidates_df = years_df.orderBy(desc("year")).limit(_NEWEST_ROWS)
        latest = get_latest_year(
            exclude_flagged(candidates_df, self.economies, "iso3", "is_aggregate")
        )
        return get_latest_year(self.panel()) if latest is None else latest

    def default_year(self) -> int | None:
        """Return the default reporting year, or ``None`` if the panel is empty."""
        return default_year(self.latest_year())

    def panel_of_year(self, year: int | None = None) -> tuple[DataFrame, int | None]:
        """Return ``(panel, year)`` for one year, using the default reporting year if omitted."""
        selected_year = self.default_year() if year is None else year
        return self.only_years([selected_year]).panel(), selected_year


def get_latest_year(panel_df: DataFrame) -> int | None:
    """Return the latest year in a panel, or ``None`` if it is empty."""
    latest_row = panel_df.select("year").orderBy(desc("year")).first()
    return latest_row.year if latest_row else None
