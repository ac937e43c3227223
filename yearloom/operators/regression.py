"""Linear models fitted on the full dataset. Least squares uses fixed-size normal equations."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearloom.sources.scratch import new_folder

# Features count as collinear when their correlation matrix has an eigenvalue below this.
_COLLINEARITY = 1e-12

# Far more iterations than a logistic fit needs to converge. Reaching this limit is an error.
MAX_OPTIMISER_STEPS = 10_000


class LinearFit(NamedTuple):
    """A linear regression fit. ``weights`` starts with the intercept; ``None`` if not unique."""

    n_rows: int
    weights: list[float] | None = None
    r2: float | None = None


class PeriodEffect(NamedTuple):
    """A period's fixed effect, relative to the first observed period, and its observation count."""

    effect: float | None
    n_values: int


def fit_least_squares(df: DataFrame, features: Sequence[str], target: str) -> LinearFit:
    """Fit ordinary least squares with an intercept, skipping rows with missing values.

    Means and covariances are computed in one pass. If collinear or constant features leave no
    unique solution, the result has no weights, whereas MLlib's solver would pick one solution.
    """
    columns = [*features, target]

    def build_array_expr(column_expr) -> str:
        return f"array({', '.join(map(column_expr, columns))})"

    def build_covariance_row(left: str) -> str:
        return build_array_expr(
            lambda right: "covar_pop({}, {})".format(*sorted([left, right]))
        )

    summary = df.dropna(subset=columns).selectExpr(
        "count(*)",
        build_array_expr("avg({})".format),
        build_array_expr("min({0}) = max({0})".format),
        build_array_expr(build_covariance_row),
    )
    n_rows, means, is_constant, moments = summary.first()
    if (
        n_rows <= len(features)
        or any(is_constant[:-1])
        or not np.isfinite(moments).all()
    ):
        return LinearFit(n_rows)

    covariance = np.array(moments)
    scale = np.sqrt(np.diag(covariance)[:-1])
    correlation = covariance[:-1, :-1] / np.outer(scale, scale)
    if np.linalg.eigvalsh(correlation)[0] < _COLLINEARITY:
        return LinearFit(n_rows)
    target_covariance = covariance[:-1, -1]
    slopes = np.linalg.solve(correlation, target_covariance / scale) / scale
    r2 = (
        None
        if is_constant[-1]
        else float(slopes @ target_covariance / covariance[-1, -1])
    )
    return LinearFit(
        n_rows, [float(means[-1] - slopes @ means[:-1]), *slopes.tolist()], r2
    )


def ridge_weights(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    prior: Sequence[float],
    strength: float,
) -> list[float]:
    """Fit ridge regression without an intercept, shrinking towards the ``prior`` weights.

    The penalty is ``strength`` times the squared distance from the prior. The prior determines
    any weights the data leaves unconstrained, and its influence decreases as the row count grows.
    """
    columns = [*features, target]
    products = (
        f"coalesce(sum({left} * {right}), 0D)" for left in features for right in columns
    )
    sums = np.reshape(
        df.dropna(subset=columns).selectExpr(*products).first(), (len(features), -1)
    )
    gram = sums[:, :-1] + strength * np.eye(len(features))
    moments = sums[:, -1]
    return np.linalg.solve(gram, moments + strength * np.array(prior)).tolist()


def fit_logistic_regression(df: DataFrame, **settings) -> LogisticRegressionModel:
    """Fit MLlib logistic regression with the given settings, raising if it does not converge."""
    model = LogisticRegression(maxIter=MAX_OPTIMISER_STEPS, **settings).fit(df)
    if model.summary.totalIterations >= MAX_OPTIMISER_STEPS:
        raise ArithmeticError(
            f"the fit did not converge in {MAX_OPTIMISER_STEPS} steps"
        )
    # A fitted model references its session, which Spark 4.1 cannot serialize once it has used an
    # ``Observation``. Saving and reloading the model drops that reference.
    path = new_folder(df.sparkSession, "logistic-model")
    model.save(path)
    return LogisticRegressionModel.load(path)


def period_effects(
    entities: DataFrame, values: str, n_periods: int
) -> list[PeriodEffect]:
    """Fit ``value = entity effect + period effect`` to arrays with one nullable value per period.

    Demeaning each entity's values eliminates its fixed effect. That leaves one equation per
    period, summed over entities, so a single pass gives the exact solution without iterating.
    The effect is ``None`` for periods not connected to the first through shared entities.
    """

    def aggregate_partition(batches):
        import pyarrow as pa

        terms = np.zeros((n_periods, n_periods + 2))
        for batch in batches:
            flat_values = batch.column(0).flatten().to_numpy(zero_copy_only=False)
            panel = flat_values.reshape(len(batch), n_periods)
            observed = np.isfinite(panel)
            panel = np.where(observed, panel, 0)
            weights = observed / np.maximum(observed.sum(axis=1, keepdims=True), 1)
            centred = observed * (panel - (weights * panel).sum(axis=1, keepdims=True))
            terms += np.column_stack(
                [weights.T @ observed, centred.sum(axis=0), observed.sum(axis=0)]
            )
        yield pa.record_batch({"term": np.arange(terms.size), "value": terms.ravel()})

    partial_sums = entities.select(values).mapInArrow(
        aggregate_partition, "term bigint, value double"
    )
    terms = np.zeros((n_periods, n_periods + 2))
    for term, value in partial_sums.groupBy("term").agg(F.sum("value")).collect():
        terms.flat[term] = value
    overlap = terms[:, :-2]
    centred_sums = terms[:, -2]
    counts = terms[:, -1]

    effects = {}
    if counts.any():
        baseline, *others = _connected_periods(
            overlap > 0, start=np.flatnonzero(counts)[0]
        )
        normal_matrix = (np.diag(counts) - overlap)[np.ix_(others, others)]
        solution = np.linalg.solve(normal_matrix, centred_sums[others])
        effects = {baseline: 0.0, **dict(zip(others, solution.tolist()))}
    return [
        PeriodEffect(effects.get(period), int(counts[period]))
        for period in range(n_periods)
    ]


def _connected_periods(adjacency: np.ndarray, start: int) -> list[int]:
    reachable = adjacency[start]
    while not np.array_equal(expanded := adjacency[reachable].any(axis=0), reachable):
        reachable = expanded
    return np.flatnonzero(reachable).tolist()
