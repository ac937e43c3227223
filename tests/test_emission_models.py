"""Test the emissions models against brute-force results and held-out data."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from tests.support import best_clustering_cost, rows, run_sql
from yearloom.operators import regression
from yearloom.plans.emissions import models, queries
from yearloom.plans.emissions.extract import IndicatorExtract
from yearloom.plans.emissions.queries_sql import INDICATOR_PANEL_SQL


@pytest.fixture(scope="module")
def histories(generated_dir):
    """Return the panel in pandas, with one row per economy and one column per metric and year."""
    panel = run_sql(generated_dir, INDICATOR_PANEL_SQL).to_pandas()
    return panel.pivot(
        index="iso3", columns="year", values=["co2_total", "co2_per_capita"]
    )


@pytest.fixture
def extract(spark, generated_dir):
    return IndicatorExtract.read(spark, generated_dir, labelled=False)


def test_similar_economies_match_brute_force_knn(spark, generated_dir, histories):
    decade = histories["co2_per_capita"].loc[:, 2010:2019].dropna()
    expected = []
    for iso3, vector in decade.iterrows():
        distances = np.sqrt(
            np.square(decade.drop(iso3) - vector).sum(axis=1)
        ).nsmallest(5)
        for rank, (peer, distance) in enumerate(distances.items(), start=1):
            expected.append((iso3, rank, peer, pytest.approx(distance)))
    result_df = queries.similar_economies(spark, generated_dir)
    assert rows(result_df, "iso3", "rank", "peer", "distance") == expected


def test_trajectory_clustering_converges_on_centred_log_values(
    spark, generated_dir, histories
):
    values = histories["co2_per_capita"].loc[:, 2000:2019]
    log_values = np.log(values[(values > 0).all(axis=1)])
    features = log_values.sub(log_values.mean(axis=1), axis=0).to_numpy()
    result_df = queries.emission_trajectory_clusters(spark, generated_dir)
    iso3_codes, clusters, distances = zip(*rows(result_df))
    assert list(iso3_codes) == list(log_values.index)
    assert list(dict.fromkeys(clusters)) == [1, 2, 3, 4, 5]
    labels = np.array(clusters) - 1
    centroids = np.array([features[labels == index].mean(axis=0) for index in range(5)])
    assert distances == pytest.approx(
        np.linalg.norm(features - centroids[labels], axis=1)
    )
    nearest = np.linalg.norm(features[:, None] - centroids[None], axis=2).argmin(axis=1)
    assert np.mean(nearest == labels) >= 0.99
    assert np.square(distances).sum() <= 1.05 * best_clustering_cost(features, 5)


def test_year_effects_match_alternating_demeaning(spark, generated_dir, histories):
    totals = histories["co2_total"]
    log_totals = np.log(totals[totals > 0]).dropna(axis=1, how="all")
    effects = log_totals.mean() * 0
    for _ in range(100):
        effects = log_totals.sub((log_totals - effects).mean(axis=1), axis=0).mean()
    years, index, counts = zip(
        *rows(queries.emission_year_effects(spark, generated_dir))
    )
    assert (list(years), list(counts)) == (
        list(log_totals.columns),
        list(log_totals.count()),
    )
    assert index == pytest.approx(np.exp(effects - effects.iloc[0]).tolist(), rel=1e-9)


def test_year_effects_exclude_zero_and_negative_totals(spark, awkward_dir):
    effects_df = queries.emission_year_effects(spark, awkward_dir)
    assert rows(effects_df)[0] == (2015, 1.0, 2)
    assert [n for _, n in rows(effects_df, "year", "n_economies")] == [2, 3, 1, 2, 5, 2]


def test_nowcast_outperforms_forward_fill_baseline(spark, generated_dir, histories):
    result = queries.emission_nowcast(spark, generated_dir).toArrow().to_pandas()
    totals = histories["co2_total"].dropna(axis=1, how="all")
    expected = totals[totals.iloc[:, -4] > 0].iloc[:, -3:]
    assert result.pivot(index="iso3", columns="year", values="actual").equals(expected)
    assert (np.isfinite(result.predicted) & (result.predicted > 0)).all()
    valid = result[result.actual > 0]
    errors = (
        valid[["predicted", "baseline"]].div(valid.actual, axis=0).sub(1).abs().median()
    )
    assert errors.predicted <= 0.7 * errors.baseline


def test_nowcast_has_no_leakage_from_target_years(extract):
    scaled_columns = {f"yr{year}": col(f"yr{year}") * 7 for year in (2022, 2023, 2024)}
    assert extract.latest_year() == 2024
    modified = replace(extract, wide=extract.wide.withColumns(scaled_columns))
    before, after = (
        rows(models.nowcast(source).drop("actual")) for source in (extract, modified)
    )
    assert after == before


def test_nowcast_training_includes_earliest_years(extract):
    modified = replace(
        extract, wide=extract.wide.withColumn("yr1972", col("yr1972") * 1.2)
    )
    before, after = (
        rows(models.nowcast(source), "predicted") for source in (extract, modified)
    )
    assert after != before


def test_nowcast_handles_sparse_history(spark, awkward_dir):
    result = rows(queries.emission_nowcast(spark, awkward_dir))
    assert Counter(row[0] for row in result) == dict.fromkeys(
        ["AAA", "CCC", "DDD", "GGG", "ZZZ"], 3
    )
    assert ("GGG", 2024, 7.0, None, 7.0) in result


def test_income_classifier_outperforms_majority_baseline_without_label_leakage(
    extract, histories
):
    result = rows(models.classify_income(extract))
    assert [row[0] for row in result] == list(
        histories["co2_per_capita"].dropna(how="all").index
    )
    held_out = [
        (actual, predicted) for _, split, actual, predicted in result if split == "test"
    ]
    n_majority = max(Counter(actual for actual, _ in held_out).values())
    n_correct = sum(actual == predicted for actual, predicted in held_out)
    assert (n_correct - n_majority) / len(held_out) >= 0.3

    relabelled = expr("IF(iso3 RLIKE '[A-E]$', 'I1', income_group)")
    modified = replace(
        extract, economies=extract.economies.withColumn("income_group", relabelled)
    )
    assert [row[3] for row in rows(models.classify_income(modified))] == [
        row[3] for row in result
    ]


def test_income_classifier_raises_when_not_converged(extract, monkeypatch):
    monkeypatch.setattr(regression, "MAX_OPTIMISER_STEPS", 15)
    with pytest.raises(ArithmeticError, match="did not converge"):
        models.classify_income(extract)


@pytest.mark.parametrize("only_code", ["I1", "I3"])
def test_income_classifier_handles_single_class_training_data(extract, only_code):
    single_class_df = extract.economies.withColumn("income_group", lit(only_code))
    result_df = models.classify_income(replace(extract, economies=single_class_df))
    assert set(rows(result_df, "predicted")) == {(only_code,)}


def test_income_classifier_labels_every_economy_without_training_rows(
    spark, awkward_dir
):
    result = rows(queries.income_group_classifier(spark, awkward_dir))
    assert [row[1] for row in result] == ["test", "test", "test", "unlabelled"]
    assert {row[3] for row in result} <= set(models.INCOME_CODES)
