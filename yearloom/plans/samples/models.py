"""Models fitted across all files of a given sample dataset."""

from __future__ import annotations

import logging

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, forall, get, lit, when

from yearloom.functions.csv import to_number
from yearloom.functions.numbers import clamp, is_finite
from yearloom.operators.clustering import k_means
from yearloom.operators.regression import fit_least_squares, fit_logistic_regression
from yearloom.plans.samples.files import field, records
from yearloom.sources.outputs import OutputFolder
from yearloom.sources.scratch import materialize
from yearloom.sources.tables import literal_table

log = logging.getLogger(__name__)

OUTLAYS = ("R&D Outlay", "Overhead", "Promo Outlay")

# Zero-based indices of the two fields used to segment shoppers.
_INCOME_AND_LOYALTY = (3, 4)

# Every fifth line of a file is held out from training.
TEST_EVERY = 5


def _select_dataset_records(
    files: DataFrame, dataset: str, **columns: Column
) -> DataFrame:
    dataset_records = records(files.filter(col("dataset") == dataset))
    return dataset_records.select(
        "file_id", "line_no", *(expr.alias(name) for name, expr in columns.items())
    )


def visitor_features() -> Column:
    """Build the saved purchase model's feature vector from ``age`` and ``income``."""
    # Income is long-tailed, and a single mistyped value must not dominate a feature's scale.
    return array_to_vector(
        array(clamp("age", 0, 120), F.log(clamp("income", 1e3, 1e9)))
    )


def score_visitors(files: DataFrame, output_dir: str) -> DataFrame:
    """Train a purchase classifier on age and income, publish the ``model`` and score visitors."""
    visitors = _select_dataset_records(
        files,
        "ads",
        age=to_number(field("Age")),
        income=to_number(field("Est. Income")),
        actual=when(field("Bought").isin("0", "1"), field("Bought").cast("int")),
    ).dropna(subset=["age", "income"])
    split_expr = f"""CASE WHEN actual IS NULL THEN 'unlabelled'
                     WHEN line_no % {TEST_EVERY} = 0 THEN 'test' ELSE 'train' END"""
    features_df = materialize(visitors).withColumns(
        {"split": F.expr(split_expr), "features": visitor_features()}
    )
    output_columns = ["file_id", "line_no", "split", "actual"]

    train_df = features_df.filter("split = 'train'")
    if train_df.isEmpty():
        log.warning("No labelled visitors to learn from; everyone gets even odds")
        return features_df.select(*output_columns, lit(0.5).alias("probability"))
    model = fit_logistic_regression(
        train_df, labelCol="actual", family="binomial", regParam=1e-4, tol=1e-4
    )
    with OutputFolder(files.sparkSession, output_dir).publish() as draft:
        model.save(draft.folder("model"))
    scored = LogisticRegressionModel.load(draft.path("model")).transform(features_df)
    return scored.select(
        *output_columns, vector_to_array(col("probability"))[1].alias("probability")
    )


def fit_earnings_regression(files: DataFrame) -> DataFrame:
    """Fit a linear regression of firms' earnings on outlays, and return one row per coefficient."""
    outlays = {
        f"outlay_{index}": to_number(field(name)) for index, name in enumerate(OUTLAYS)
    }
    firms = _select_dataset_records(
        files, "firms", earnings=to_number(field("Earnings")), **outlays
    )
    fit = fit_least_squares(firms, list(outlays), "earnings")
    terms = ["intercept", *OUTLAYS]
    rows = (
        {"term": term, "coefficient": weight, "n_records": fit.n_rows, "r2": fit.r2}
        for term, weight in zip(terms, fit.weights or [None] * len(terms))
    )
    schema = "term string, coefficient double, n_records bigint, r2 double"
    return literal_table(files.sparkSession, rows, schema)


def segment_shoppers(files: DataFrame, segments: int = 5) -> DataFrame:
    """Cluster shoppers by income and loyalty, returning ``segment`` and centroid ``distance``."""
    features = array(
        *(to_number(get("fields", index)) for index in _INCOME_AND_LOYALTY)
    )
    shoppers = _select_dataset_records(files, "shoppers", point=features).filter(
        forall("point", is_finite)
    )
    key = ["file_id", "line_no"]
    clustered = k_means(shoppers, key, "point", len(_INCOME_AND_LOYALTY), segments)
    return clustered.withColumnRenamed("cluster", "segment")
