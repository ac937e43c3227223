"""Emissions models: nearest neighbours, clustering, world index, nowcast and income classifier."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, array_size, col, expr, get, lit, when

from yearloom.functions.choices import required_filter
from yearloom.functions.columns import literal_array
from yearloom.functions.numbers import clamp, is_finite
from yearloom.operators.clustering import k_means
from yearloom.operators.neighbours import POINTS_PER_LEAF, TREES, nearest_neighbours
from yearloom.operators.regression import (
    fit_logistic_regression,
    period_effects,
    ridge_weights,
)
from yearloom.operators.reshape import explode_children
from yearloom.plans.emissions.extract import IndicatorExtract
from yearloom.plans.emissions.metrics import PER_CAPITA, REPORTING_LAG, TOTAL
from yearloom.sources.scratch import materialize
from yearloom.sources.tables import literal_table

log = logging.getLogger(__name__)

INCOME_CODES = ("I1", "I2", "I3", "I4")

# The nowcast uses a short and a long lookback window and clamps annual log growth to the bound.
# Its weights are regularized towards the average of the two windows, with a prior worth roughly
# a few dozen training examples.
_SHORT_SPAN, _LONG_SPAN = 4, 10
_GROWTH_BOUND = 0.25
_NOWCAST_FEATURES = ("short_growth", "long_growth", "off_trend")
_PRIOR_WEIGHTS = (0.5, 0.5, 0.0)
_PRIOR_STRENGTH = 0.1


def _get_complete_per_capita_histories(
    extract: IndicatorExtract, years: Sequence[int]
) -> DataFrame:
    histories_df = extract.only_metric(PER_CAPITA).only_years(years).histories()
    return histories_df.filter(
        array_size(F.filter(PER_CAPITA.name, is_finite)) == len(years)
    )


def similar_economies(
    extract: IndicatorExtract,
    years: Sequence[int] = range(2010, 2020),
    n_neighbours: int = 5,
    n_trees: int = TREES,
    points_per_leaf: int = POINTS_PER_LEAF,
) -> DataFrame:
    """Find approximate nearest neighbours by per-capita emissions.

    Only economies with data for all ``years`` are included. Increasing ``n_trees`` or
    ``points_per_leaf`` improves recall at a proportional cost.
    """
    complete_df = _get_complete_per_capita_histories(extract, years)
    forest_params = (n_trees, points_per_leaf)
    return nearest_neighbours(
        complete_df, "iso3", PER_CAPITA.name, len(years), n_neighbours, *forest_params
    )


def cluster_trajectories(
    extract: IndicatorExtract,
    years: Sequence[int] = range(2000, 2020),
    n_clusters: int = 5,
) -> DataFrame:
    """Cluster economies by log per-capita emissions, centred on each economy's own mean."""
    positive_df = _get_complete_per_capita_histories(extract, years).filter(
        f"array_min({PER_CAPITA.name}) > 0"
    )
    log_df = positive_df.selectExpr(
        "iso3", f"transform({PER_CAPITA.name}, value -> ln(value)) AS logs"
    )
    centred_df = log_df.selectExpr(
        "iso3",
        """aggregate(logs, 0D, (total, log) -> total + log,
                     total -> transform(logs, log -> log - total / size(logs))) AS shape""",
    )
    return k_means(centred_df, ["iso3"], "shape", len(years), n_clusters)


def year_index(extract: IndicatorExtract) -> DataFrame:
    """Compute an emissions index from within-economy changes, normalized to 1 in the first year."""
    log_totals = expr(f"transform({TOTAL.name}, total -> ln(total))").alias("logs")
    histories_df = extract.only_metric(TOTAL).histories().select(log_totals)
    effects = period_effects(histories_df, "logs", len(extract.years))
    rows = (
        {
            "year": year,
            "year_index": None if effect is None else math.exp(effect),
            "n_economies": n,
        }
        for year, (effect, n) in zip(extract.years, effects)
        if n
    )
    schema = "year int, year_index double, n_economies bigint"
    return literal_table(histories_df.sparkSession, rows, schema)


def nowcast(extract: IndicatorExtract, horizon: int = REPORTING_LAG) -> DataFrame:
    """Predict totals for the latest ``horizon`` years from the preceding years.

    Log growth from the cutoff year (the latest year minus ``horizon``) is modelled on each
    economy's recent trends. One set of weights is fitted for all economies, using every earlier
    year as a forecast origin with outcomes up to the cutoff. Later values appear only as ``actual``.
    """
    totals = extract.only_metric(TOTAL)
    cutoff_year = (totals.latest_year() or 0) - horizon
    train_df = _build_forecast_examples(
        totals.only_years(range(cutoff_year + 1)), horizon
    )
    weights = ridge_weights(
        train_df, _NOWCAST_FEATURES, "growth", _PRIOR_WEIGHTS, _PRIOR_STRENGTH
    )
    # Round to six decimals so floating-point noise in distributed sums does not affect reruns.
    terms = (
        f"({weight:.6f}D) * {name}" for weight, name in zip(weights, _NOWCAST_FEATURES)
    )
    scoring_years = range(cutoff_year - _LONG_SPAN + 1, cutoff_year + horizon + 1)
    scoring_df = _build_forecast_examples(totals.only_years(scoring_years), horizon)
    return scoring_df.filter(f"origin = {cutoff_year}").selectExpr(
        "iso3",
        "origin + ahead AS year",
        "baseline",
        "actual",
        f"baseline * exp({_clamp_growth_sql(' + '.join(terms), years='ahead')}) AS predicted",
    )


def _clamp_growth_sql(growth: str, years: str = "1") -> str:
    return f"least(greatest({growth}, -{_GROWTH_BOUND}D * {years}), {_GROWTH_BOUND}D * {years})"


def _build_forecast_examples(totals: IndicatorExtract, horizon: int) -> DataFrame:
    """Build a row per economy, origin and step ahead, with point-in-time features and outcome."""

    def build_over_clause(start: int, end: int) -> str:
        frame = f"RANGE BETWEEN {start} FOLLOWING AND {end} FOLLOWING"
        return f"OVER (PARTITION BY iso3 ORDER BY year {frame})"

    total_col = TOTAL.name
    short_window = build_over_clause(1 - _SHORT_SPAN, 0)
    long_window = build_over_clause(1 - _LONG_SPAN, 0)
    outcomes_sql = ", ".join(
        f"max({total_col}) {build_over_clause(step, step)}"
        for step in range(1, horizon + 1)
    )
    origins_df = totals.panel().selectExpr(
        "iso3",
        "year AS origin",
        f"{total_col} AS baseline",
        f"regr_slope(ln({total_col}), year) {short_window} AS short_slope",
        f"regr_intercept(ln({total_col}), year) {short_window} AS intercept",
        f"regr_slope(ln({total_col}), year) {long_window} AS long_slope",
        f"array({outcomes_sql}) AS outcomes",
    )
    examples_df = explode_children(
        origins_df.filter("baseline > 0"), ["*"], "outcomes", "ahead", "actual"
    )
    return examples_df.selectExpr(
        "iso3",
        "origin",
        "ahead",
        "baseline",
        "actual",
        f"ahead * {_clamp_growth_sql('coalesce(short_slope, long_slope, 0)')} AS short_growth",
        f"ahead * {_clamp_growth_sql('coalesce(long_slope, 0)')} AS long_growth",
        f"{_clamp_growth_sql('coalesce(intercept + short_slope * origin - ln(baseline), 0)')} AS off_trend",
        f"IF(actual > 0, {_clamp_growth_sql('ln(actual / baseline)', years='ahead')}, NULL) AS growth",
    )


def classify_income(extract: IndicatorExtract) -> DataFrame:
    """Predict each economy's income code from the level and trend of its per-capita emissions.

    The extract must contain codes, not labels. Economies whose code ends in A to E are held out as
    the 'test' split, and those without a valid income code are 'unlabelled'.
    """
    features_df = materialize(_build_income_features(extract))
    codes = literal_array(INCOME_CODES, "string")
    economies_df = features_df.withColumns(
        {
            "features": array_to_vector(col("features")),
            "label": array_position(codes, col("actual")) - 1,
        }
    )
    output_columns = ["iso3", "split", "actual"]
    train_df = economies_df.filter("split = 'train'")
    if train_df.isEmpty():
        log.warning(
            "No classified economies to learn from; all are placed in a middle group"
        )
        return economies_df.select(
            *output_columns, lit(INCOME_CODES[1]).alias("predicted")
        )
    model = fit_logistic_regression(train_df, family="multinomial", regParam=1e-3)
    predicted = get(codes, expr("int(prediction)")).alias("predicted")
    return model.transform(economies_df).select(*output_columns, predicted)


def _build_income_features(extract: IndicatorExtract) -> DataFrame:
    recent_filter = f"FILTER (WHERE year > {max(extract.years, default=0) - 20})"
    feature_exprs = (
        "avg(level)",
        "max_by(level, year)",
        "coalesce(regr_slope(level, year), 0)",
        f"coalesce(regr_slope(level, year) {recent_filter}, 0)",
    )
    actual = when(required_filter("income_group", INCOME_CODES), col("income_group"))
    level = F.log(clamp(PER_CAPITA.name, 0.01, 1_000))
    levels_df = (
        extract.only_metric(PER_CAPITA)
        .panel()
        .withColumns({"actual": actual, "level": level})
    )
    split_sql = """CASE WHEN actual IS NULL THEN 'unlabelled'
                    WHEN right(iso3, 1) BETWEEN 'A' AND 'E' THEN 'test' ELSE 'train' END"""
    return levels_df.groupBy("iso3", "actual").agg(
        expr(f"{split_sql} AS split"),
        expr(f"array({', '.join(feature_exprs)}) AS features"),
    )
