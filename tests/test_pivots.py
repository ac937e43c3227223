"""Tests for dynamic pivots, which infer their columns from the data."""

import math

import pytest

from tests.support import plan_metric, rows
from yearloom.operators.pivots import Pivot, find_pivot_columns, pivot_all_means
from yearloom.plans.emissions.extract import unpivot_extract, pivot_all_series
from yearloom.plans.emissions.jobs import publish_pivot
from yearloom.sources import schemas
from yearloom.sources.scratch import store

EXTRACT_SCHEMA = schemas.indicator_schema(["yr2020", "yr2021"])
FORTY_YEAR_SCHEMA = schemas.indicator_schema(
    [f"yr{year}" for year in range(2020, 1940, -2)]
)


def test_republishing_pivot_adds_new_series_and_drops_removed_series(table, output_dir):
    first = [
        ("A", "x.y", 1.0),
        ("A", "x.y", 2.0),
        ("A", "old", 3.0, 4.0),
        ("A", "void"),
    ]
    wide_df = publish_pivot(table(EXTRACT_SCHEMA, first), output_dir).to_wide()
    assert wide_df.columns == ["economy", "year", "old", "x.y"]
    assert rows(wide_df) == [("A", 2020, 3.0, 1.5), ("A", 2021, 4.0, None)]

    second = [("A", "x.y", 1.0, float("nan")), ("B", "new", 5.0), (None, "lost", 1.0)]
    pivot = publish_pivot(table(EXTRACT_SCHEMA, second), output_dir)
    assert rows(pivot.records) == [("A", 2020, {"x.y": 1.0}), ("B", 2020, {"new": 5.0})]
    assert rows(pivot.columns) == [("new", 1, 1), ("x.y", 1, 2)]


def test_series_are_aggregated_before_years_are_exploded(table):
    histories = [(f"E{n}", series, *[1.0] * 40) for n in range(200) for series in "xyz"]
    records = pivot_all_series(table(FORTY_YEAR_SCHEMA, histories))
    assert len(records.collect()) == 8_000
    assert 0 < plan_metric(records, "ObjectHashAggregate", "numOutputRows") < 2_000


def test_series_pivot_matches_long_format_pivot_on_gaps_duplicates_and_null_keys(table):
    sparse = [("A", f"s{n}", *[None] * n, float(n)) for n in range(40) if n != 20]
    dense = [
        (e, s, *map(float, range(40)))
        for e in ("", "B", None)
        for s in ("", "x", "X", None)
    ]
    edge_cases = [("B", "x", 4.0, math.nan), ("C", "x", math.nan), ("D", "x")]
    wide_df = table(FORTY_YEAR_SCHEMA, [*sparse, *sparse, *dense, *edge_cases])
    expected = pivot_all_means(
        unpivot_extract(wide_df), ["economy", "year"], "series", "value"
    )
    assert pivot_all_series(wide_df).dtypes == expected.dtypes
    assert rows(pivot_all_series(wide_df)) == rows(expected)
    assert rows(pivot_all_series(wide_df.limit(0))) == []
    assert rows(pivot_all_series(wide_df.select("economy", "series"))) == []

    infinities_df = table(EXTRACT_SCHEMA, [("A", "x", math.inf), ("A", "x", -math.inf)])
    (record,) = pivot_all_series(infinities_df).collect()
    assert math.isnan(record.cells["x"])


def test_ambiguous_codes_get_unique_column_names(table):
    codes = ["", " a", "A", "A#3", "KEY", "`", "a"]
    cells = [(1, code, float(value)) for value, code in enumerate(codes)]
    long_df = table(
        "key int, code string, value double", [*cells, (1, None, 9.0), (None, "z", 9.0)]
    )
    records = pivot_all_means(long_df, ["key"], "code", "value")
    wide_df = store(Pivot(records, find_pivot_columns(records)).to_wide(), "test")
    assert wide_df.columns == ["key", "#1", " a", "A#3#3", "A#3#4", "KEY#5", "`", "a#7"]
    assert rows(wide_df) == [(1, *range(len(codes)))]


def test_high_cardinality_pivot_keeps_all_codes(spark):
    long_df = spark.range(30_000).selectExpr(
        "id % 7 key", "lpad(id, 5, '0') code", "id value"
    )
    records = store(pivot_all_means(long_df, ["key"], "code", "value"), "test")
    pivot = Pivot(records, store(find_pivot_columns(records), "test"))
    matched_df = pivot.filled_cells().filter(
        "column_no = value + 1 AND n_filled IN (4285, 4286)"
    )
    assert matched_df.count() == 30_000
    with pytest.raises(ValueError, match="more than 1000 columns"):
        pivot.to_wide()
