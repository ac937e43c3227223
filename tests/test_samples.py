"""Tests for block-wise CSV parsing and the models trained on the parsed files."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from tests.support import best_clustering_cost, rows, run_sql
from yearloom.plans.samples import files, models, queries
from yearloom.plans.samples.queries_sql import CSV_SCAN_SQL
from yearloom.sources import schemas
from yearloom.sources.outputs import OutputFolder
from yearloom.sources.tables import read_table


def read_numeric_dataset(data_dir, dataset):
    """Parse a dataset with DuckDB and return its numeric values as a pandas DataFrame."""
    query = f"""SELECT file_id, line_no, column_name, number_value
                FROM ({CSV_SCAN_SQL}) JOIN sample_files USING (file_id)
                WHERE dataset = '{dataset}'"""
    long_pdf = run_sql(data_dir, query).to_pandas()
    return long_pdf.pivot(
        index=["file_id", "line_no"], columns="column_name", values="number_value"
    )


def roc_auc(scores, labels):
    positive_ranks = scores.rank()[labels == 1]
    n_positives = (labels == 1).sum()
    return (positive_ranks.mean() - (n_positives + 1) / 2) / (labels == 0).sum()


def sample_files(table, dataset, *contents):
    records = [
        (file_id, dataset, text) for file_id, text in enumerate(contents, start=1)
    ]
    return table(schemas.TABLE_SCHEMAS["sample_files"], records)


def test_block_size_does_not_affect_parsed_records(spark, awkward_dir):
    files_df = read_table(spark, awkward_dir, "sample_files")
    assert rows(files.parse_lines(files_df, lines_per_block=2)) == rows(
        files.parse_lines(files_df)
    )


def test_missing_value_markers_are_parsed_as_null(table):
    fields = [
        "n/a",
        '"<NA>"',
        "#N/A N/A",
        "-1.#IND",
        "-nan",
        "null",
        "na",
        " NA",
        "Null",
    ]
    text_df = sample_files(table, "survey", "\n".join(["Land", *fields]))
    actual = [value for _, value in rows(files.cells(text_df), "line_no", "text_value")]
    assert actual == [None] * 6 + ["na", " NA", "Null"]
    numeric_df = sample_files(table, "pay", "\n".join(["Pay", "7", *fields[:6]]))
    assert rows(files.infer_column_types(numeric_df)) == [(1, 1, "Pay", "bigint", 1, 6)]


def test_purchase_model_outperforms_age_baseline_on_test_split(
    spark, generated_dir, tmp_path
):
    scored_df = models.score_visitors(
        read_table(spark, generated_dir, "sample_files"), str(tmp_path)
    )
    predictions = (
        scored_df.toArrow().to_pandas().set_index(["file_id", "line_no"]).sort_index()
    )
    visitors = (
        read_numeric_dataset(generated_dir, "ads")
        .dropna(subset=["Age", "Est. Income"])
        .sort_index()
    )
    assert predictions.index.equals(visitors.index)
    test_set = predictions.join(visitors).query("split == 'test'")
    auc = roc_auc(test_set.probability, test_set.Bought)
    assert auc > max(0.8, roc_auc(test_set.Age, test_set.Bought))
    model_path = OutputFolder(spark, str(tmp_path)).current().path("model")
    assert LogisticRegressionModel.load(model_path).numFeatures == 2


@pytest.mark.parametrize("bought", ["1", "maybe"])
def test_score_visitors_handles_single_class_or_missing_labels(table, tmp_path, bought):
    text = f"Bought,Est. Income,Age\n{bought},0,20\n1.0,-5,30\n0,NA,40\n0,9,50"
    actual = rows(
        models.score_visitors(sample_files(table, "ads", text), str(tmp_path))
    )
    assert [row[1:4] for row in actual[1:]] == [(3, "unlabelled", None), (5, "test", 0)]
    assert all(0 <= row[4] <= 1 for row in actual)


def test_earnings_regression_matches_numpy(spark, generated_dir):
    firms = read_numeric_dataset(generated_dir, "firms")[
        [*models.OUTLAYS, "Earnings"]
    ].dropna()
    design_matrix = firms.assign(intercept=1.0).drop(columns="Earnings")
    coefficients, (rss,), *_ = np.linalg.lstsq(design_matrix, firms.Earnings)
    r2 = 1 - rss / (len(firms) * firms.Earnings.var(ddof=0))
    assert rows(queries.earnings_regression(spark, generated_dir)) == [
        (term, pytest.approx(coefficient), len(firms), pytest.approx(r2))
        for term, coefficient in sorted(zip(design_matrix.columns, coefficients))
    ]


def test_earnings_regression_resolves_columns_by_name_and_skips_incomplete_rows(table):
    contents = (
        "R&D Outlay,Overhead,Promo Outlay,Earnings\n0,0,0,1\n1,0,0,3\n1,1,much,9",
        "Earnings,Promo Outlay,Overhead,R&D Outlay\n4,0,1,0\n5,1,0,0",
        "Earnings,Overhead\n100,100",
    )
    coefficients_df = models.fit_earnings_regression(
        sample_files(table, "firms", *contents)
    )
    expected = {"intercept": 1, "R&D Outlay": 2, "Overhead": 3, "Promo Outlay": 4}
    assert dict(rows(coefficients_df, "term", "coefficient")) == pytest.approx(expected)


def test_shopper_segments_converge_with_low_clustering_cost(spark, generated_dir):
    columns = ["Yearly Income (k$)", "Loyalty Score (1-100)"]
    shoppers = (
        read_numeric_dataset(generated_dir, "shoppers")[columns].dropna().sort_index()
    )
    actual = rows(queries.shopper_segments(spark, generated_dir))
    assert [row[:2] for row in actual] == list(shoppers.index)
    points = shoppers.to_numpy()
    labels = np.array([row[2] for row in actual]) - 1
    centers = np.array([points[labels == index].mean(axis=0) for index in range(5)])
    assert [row[3] for row in actual] == pytest.approx(
        np.linalg.norm(points - centers[labels], axis=1)
    )
    assert (
        np.mean(
            np.linalg.norm(points[:, None] - centers, axis=2).argmin(axis=1) == labels
        )
        >= 0.99
    )
    assert (
        np.square(points - centers[labels]).sum()
        < 0.15 * np.square(points - points.mean(0)).sum()
    )
    assert np.square(points - centers[labels]).sum() <= 1.05 * best_clustering_cost(
        points, 5
    )
