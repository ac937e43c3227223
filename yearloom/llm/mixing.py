"""Resample sources to target sizes using entropy balancing.

Sampling rates must meet each source's target without exceeding ``max_copies`` per document. The
rates that minimise relative entropy to sampling every document once are
``min(max_copies, exp(tilt * size))``, with one Lagrange multiplier ``tilt`` per source. Newton's
method solves the convex dual for the multipliers, and the rates are then rounded to integer copy
counts that keep each source on target. Long documents absorb most of the adjustment, since that
affects the fewest documents.

All per-source state is held in DataFrames, so the number of sources is unbounded, and no step
sends all of a source's documents to one task. Text is read to compute metrics and is never sorted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    exp,
    explode,
    expr,
    floor,
    get,
    inline,
    least,
    lit,
    md5,
    regexp_count,
    shiftrightunsigned,
    to_json,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from yearloom.functions.columns import column, literal_array
from yearloom.llm.corpus import WORD_PATTERN, named_struct, text_or_empty
from yearloom.operators.joins import MAX_BROADCAST_ROWS, salted_join
from yearloom.operators.ordering import number_rows
from yearloom.sources.scratch import store

# Newton's method stops once every source's expected size is within this fraction of its target.
TOLERANCE = 1e-4

_MAX_STEPS = 200
_BANDS = 1 << 14
_DRAW_BITS = 52


def measure_documents(docs: DataFrame, source: str = "source") -> DataFrame:
    """Materialise each row's ``doc_id``, ``source``, ``size`` (words, 0 if null) and ``draw``."""
    metrics = docs.select("doc_id", inline(array(_document_metrics(source))))
    return store(metrics, "document-sizes")


def _document_metrics(source: str) -> Column:
    """Build a struct of ``source``, ``size`` and ``draw``.

    ``draw`` is a row hash scaled to (0, 1), so it is deterministic across reruns and task retries.
    """
    bits = shiftrightunsigned(xxhash64(text_or_empty(), "doc_id"), 64 - _DRAW_BITS)
    return named_struct(
        {
            "source": column(source),
            "size": regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long"),
            "draw": (bits + 0.5) / (1 << _DRAW_BITS),
        }
    )


def source_sizes(metrics: DataFrame) -> DataFrame:
    """Return the total ``source_size`` per ``source``, treating null as its own source."""
    sizes = metrics.groupBy("source").agg(F.sum("size").alias("source_size"))
    return store(sizes, "source-sizes")


def assign_round_robin_weights(
    sources: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Add a ``weight``, assigned round-robin to sources sorted by code point with nulls last."""
    numbered = number_rows(sources, [asc_nulls_last("source")], "weight")
    weight_index = ((col("weight") - 1) % len(weights)).cast("int")
    return numbered.withColumn(
        "weight", get(literal_array(weights, "double"), weight_index)
    )


def allocate_capped_targets(
    sources: DataFrame, epochs: float, max_copies: int
) -> DataFrame:
    """Add a ``target`` per source by allocating ``epochs`` times the total size by ``weight``.

    Targets are capped at ``max_copies`` times ``source_size``, and the excess is iteratively
    redistributed by weight among uncapped sources. A source with a null weight gets a target of 0.
    """
    sources = store(sources, "source-weights")
    weight = coalesce("weight", lit(0.0))
    cap = max_copies * col("source_size")
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        remaining = epochs * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_scale = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn(
                "target", least(cap.cast("double"), weight * scale)
            )
        scale = next_scale


@dataclass(frozen=True)
class SamplingMix:
    """A fitted mix that assigns each document a copy count.

    ``plan`` has one row for each of the ``n_sources`` sources.
    """

    plan: DataFrame
    n_sources: int
    max_copies: int

    def decide(self, metrics: DataFrame) -> DataFrame:
        """Add ``source_size``, ``target``, ``rate`` and integer ``copies`` to document metrics.

        A document with no words gets one copy, unless its source's target is 0. Rows with the same
        id, text and source get the same number of copies.
        """
        rates = _with_sampling_rates(
            _join_plan(metrics, self.plan, self.n_sources), self.max_copies
        )
        should_round_up = """IF(closer < cutoff, priority <= cutoff AND priority != closer,
                          priority < cutoff OR priority = closer)"""
        copies = expr(f"floor(rate) + IF({should_round_up}, 1, 0) AS copies")
        return rates.select(*metrics.columns, "source_size", "target", "rate", copies)

    def apply(self, docs: DataFrame, source: str = "source") -> DataFrame:
        """Resample the documents that the mix was fitted on, returning one row per copy."""
        # Aliasing avoids name collisions and, unlike a struct, keeps bucketing visible to Spark.
        aliases = [f"own_{index}" for index in range(len(docs.columns))]
        renamed = (
            column(name).alias(alias) for name, alias in zip(docs.columns, aliases)
        )
        with_copies = self.decide(
            docs.select(*renamed, inline(array(_document_metrics(source))))
        )
        copy = explode(array_repeat(lit(0), col("copies").cast("int")))
        return with_copies.select(*aliases, copy).select(*aliases).toDF(*docs.columns)


def fit_mix(metrics: DataFrame, targets: DataFrame, max_copies: int) -> SamplingMix:
    """Fit a mix on :func:`measure_documents` output to best match each ``source``'s ``target``.

    Sources without a target are excluded, and those that cannot reach their target are repeated
    ``max_copies`` times. For every other source, the error is either within ``TOLERANCE`` or less
    than the size of one of its documents, including duplicates of that row.
    """
    if max_copies < 1:
        raise ValueError("max_copies must be at least 1")
    histogram = store(metrics.groupBy("source", "size").count(), "size-histogram")
    sources = histogram.groupBy(_source_key()).agg(
        expr("sum(size * count) AS source_size"),
        expr("min(nullif(size, 0)) AS shortest"),
    )
    sources = sources.join(
        targets.select(_source_key(), "target"), "source_key", "left"
    )
    target = coalesce(col("target").cast("double"), lit(0.0))
    sources = store(sources.withColumn("target", target), "mix-sources")
    n_sources = sources.count()
    multipliers = _solve_multipliers(histogram, sources, n_sources, max_copies)
    return SamplingMix(
        _plan_rounding(metrics, multipliers, n_sources, max_copies),
        n_sources,
        max_copies,
    )


def _source_key() -> Column:
    """Build a fixed-width, null-safe join key from ``source``."""
    return unhex(md5(to_json(array("source")))).alias("source_key")


def _join_plan(df: DataFrame, plan: DataFrame, n_sources: int) -> DataFrame:
    """Left join the per-source plan, using a broadcast join if it is small, else a salted join."""
    keyed = df.withColumn("source_key", _source_key())
    if n_sources <= MAX_BROADCAST_ROWS:
        return keyed.join(broadcast(plan), "source_key", "left")
    salt = "draw" if "draw" in df.columns else "size"
    return salted_join(keyed, plan, ["source_key"], salt, "left")


def _store_plan(plan: DataFrame, n_sources: int) -> DataFrame:
    return store(plan.coalesce(1 + n_sources // 10_000), "mix-plan")


def _sampling_rate(max_copies: int) -> Column:
    capped_rate = least(lit(float(max_copies)), exp(col("tilt") * col("size")))
    return when(col("target") > 0, capped_rate).otherwise(0.0)


def _solve_multipliers(
    histogram: DataFrame, sources: DataFrame, n_sources: int, max_copies: int
) -> DataFrame:
    """Solve for all source multipliers with Newton's method, using one aggregation per iteration.

    The dual's gradient is the expected size minus the target, and its curvature is the sum of rate
    times squared size over uncapped documents. The cap makes the gradient non-smooth, so a step
    that would leave the interval bracketing the solution falls back to bisection.
    """
    is_saturated = f"target >= {max_copies} * source_size"
    max_multiplier = f"{math.log(max_copies) + 1e-9}D / coalesce(shortest, 1)"
    state = sources.selectExpr(
        "source_key",
        "source_size",
        "target",
        f"IF({is_saturated}, {max_multiplier}, 0D) AS tilt",
        "least(0D, ln(try_divide(target, source_size)) / shortest) AS low",
        f"{max_multiplier} AS high",
    )
    rate = _sampling_rate(max_copies)
    n_words = col("size") * col("count")
    gradient = (F.sum(rate * n_words) - col("target")).alias("gradient")
    curvature = F.sum(when(rate < max_copies, rate * n_words * col("size"))).alias(
        "curvature"
    )
    for _ in range(_MAX_STEPS):
        joined = _join_plan(histogram, state, n_sources)
        derivatives = joined.groupBy(*state.columns).agg(gradient, curvature)
        bracketed = derivatives.withColumns(
            {
                "low": expr("IF(gradient < 0, tilt, low)"),
                "high": expr("IF(gradient > 0, tilt, high)"),
                "newton": expr("tilt - try_divide(gradient, curvature)"),
                "settled": expr(
                    f"{is_saturated} OR abs(gradient) <= {TOLERANCE}D * target + 0.1D"
                ),
            }
        )
        next_multiplier = "IF(newton > low AND newton < high, newton, (low + high) / 2)"
        next_state = bracketed.withColumn(
            "tilt", expr(f"IF(settled, tilt, {next_multiplier})")
        )
        next_state = _store_plan(
            next_state.select(*state.columns, "settled"), n_sources
        )
        state = next_state.drop("settled")
        if next_state.filter("NOT settled").isEmpty():
            return state.drop("low", "high")
    raise ArithmeticError(f"the mix did not settle in {_MAX_STEPS} Newton steps")


def _with_sampling_rates(df: DataFrame, max_copies: int) -> DataFrame:
    """Add the sampling ``rate`` and the ``priority`` for rounding it up (null for integer rates).

    Uses Pareto order sampling: the probability of a priority below 0.5 equals the fractional part
    of the rate, so a cutoff near 0.5 controls the total while preserving the rates.
    """
    odds = "draw * (1 - rate % 1)"
    priority = f"IF(rate % 1 > 0, {odds} / ({odds} + (1 - draw) * (rate % 1)), NULL)"
    return df.withColumn("rate", _sampling_rate(max_copies)).withColumn(
        "priority", expr(priority)
    )


def _plan_rounding(
    metrics: DataFrame, multipliers: DataFrame, n_sources: int, max_copies: int
) -> DataFrame:
    """Add each source's rounding parameters, ``cutoff`` and ``closer``.

    Rates are rounded up in priority order until the document at ``cutoff`` would overshoot the
    target. ``closer`` is the priority of the document that minimises the remaining error: either
    a later one that is also rounded up, or an earlier one that is swapped for the cutoff document.
    The cutoff is located from totals per priority band, so only one band's documents are sorted.
    """

    def compute_rates(plan: DataFrame) -> DataFrame:
        rates = _with_sampling_rates(_join_plan(metrics, plan, n_sources), max_copies)
        return rates.withColumn("band", floor(col("priority") * _BANDS))

    def extend_plan(plan: DataFrame, source_stats: DataFrame) -> DataFrame:
        return _store_plan(plan.join(source_stats, "source_key", "left"), n_sources)

    def find_first_overshoot(
        df: DataFrame, order_col: str, output_col: str
    ) -> DataFrame:
        """Find where each source's cumulative ``size`` first exceeds its budget, ``room``.

        Also return the remaining budget and the excess at that row.
        """
        cumulative_size = F.sum("size").over(
            Window.partitionBy("source_key").orderBy(order_col)
        )
        with_budget = df.withColumn("room", col("room") - cumulative_size + col("size"))
        return (
            with_budget.filter("size > room")
            .groupBy("source_key")
            .agg(
                F.min(order_col).alias(output_col),
                F.max("room").alias("room"),
                expr("min(size - room) AS excess"),
            )
        )

    def sum_by_priority(df: DataFrame, *group_cols: str) -> DataFrame:
        """Sum ``size`` per priority. Duplicate rows share a priority and round up together."""
        grouped = df.groupBy("source_key", "room", *group_cols, "priority")
        return grouped.agg(F.sum("size").alias("size"))

    bands = compute_rates(multipliers).groupBy("source_key", "target", "band")
    bands = bands.agg(
        F.sum("size").alias("size"), expr("sum(floor(rate) * size) AS certain")
    )
    budget = col("target") - F.sum("certain").over(Window.partitionBy("source_key"))
    bands = bands.withColumn("room", budget).filter("band IS NOT NULL")
    plan = extend_plan(multipliers, find_first_overshoot(bands, "band", "last_band"))

    cutoff_band = sum_by_priority(compute_rates(plan).filter("band = last_band"))
    plan = extend_plan(
        multipliers, find_first_overshoot(cutoff_band, "priority", "cutoff")
    )

    corrections = (
        sum_by_priority(
            compute_rates(plan).filter("priority IS NOT NULL"), "cutoff", "excess"
        )
        .withColumn("miss", expr("abs(size - IF(priority < cutoff, excess, room))"))
        .filter("miss < room")
        .groupBy("source_key")
        .agg(expr("min_by(priority, struct(miss, priority)) AS closer"))
    )
    return extend_plan(
        plan.drop("room", "excess").fillna(math.inf, ["cutoff"]), corrections
    )
