"""Panel metric definitions and the default reporting year."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from yearloom.functions.numbers import format_measure
from yearloom.operators.reshape import unpivot


@dataclass(frozen=True)
class Metric:
    """A metric's panel column, source series code and dashboard display settings."""

    name: str
    series: str
    label: str
    is_additive: bool

    def headline(self) -> Column:
        """Return the aggregate expression: a sum if additive, otherwise an unweighted mean."""
        return F.sum(self.name) if self.is_additive else avg(self.name)

    def display(self, value: Column) -> Column:
        """Format a value for display: '12,346' for a sum and '1234.57' for a mean."""
        return format_measure(
            value, 0 if self.is_additive else 2, thousands=self.is_additive
        )


# Series codes and menu labels for total CO2 (megatonnes) and per-capita CO2 (tonnes).
TOTAL = Metric("co2_total", "EN.GHG.CO2.MT.CE.AR5", "Total Emissions (Mt)", True)
PER_CAPITA = Metric(
    "co2_per_capita",
    "EN.GHG.CO2.PC.CE.AR5",
    "Emissions Per Capita (metric tons)",
    False,
)
METRICS = (TOTAL, PER_CAPITA)

# Not part of the panel, but read from the same extract to turn counts into rates.
POPULATION = Metric("population_k", "XP.HEAD.CT.TH", "Population (thousands)", True)

# Reporting lag: if the data extends past LAST_SETTLED_YEAR, its last three years are incomplete.
LAST_SETTLED_YEAR = 2020
REPORTING_LAG = 3


def get_metric(name: str) -> Metric:
    """Look up a metric by column name or menu label."""
    for metric in METRICS:
        if name in (metric.name, metric.label):
            return metric
    raise ValueError(
        f"unknown metric {name!r}; choose from {[m.name for m in METRICS]}"
    )


def default_year(latest_year: int | None) -> int | None:
    """Derive the default reporting year from the latest year. The result may have no data."""
    if latest_year is None or latest_year <= LAST_SETTLED_YEAR:
        return latest_year
    return latest_year - REPORTING_LAG


def unpivot_metrics(
    panel_df: DataFrame, id_columns: Sequence[str], *, keep_missing: bool = False
) -> DataFrame:
    """Unpivot the panel to one row per metric, with ``id_columns``, ``metric`` and ``value``."""
    metric_names = [metric.name for metric in METRICS]
    long_df = unpivot(panel_df, id_columns, metric_names, "value", metric=metric_names)
    return long_df if keep_missing else long_df.filter("value IS NOT NULL")
