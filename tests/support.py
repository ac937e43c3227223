"""Helpers for building test tables and comparing results with expected values and DuckDB."""

import re
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from yearloom.session import start_session
from yearloom.sources import schemas

TABLE_NAMES = ("cases_wide", "indicator_wide", *schemas.TABLE_SCHEMAS)


def start_test_session():
    """Start a local Spark session tuned for many short queries."""
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Generated code is too short-lived in tests to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    spark = start_session("yearloom-tests", settings)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def temporary_settings(spark, settings):
    """Override Spark session settings and restore them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def arrow_table(schema, records):
    """Build an Arrow table from dicts or tuples. Tuples may omit trailing nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in records
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def write_data_dir(data_dir, tables):
    """Write ``{name: (schema, rows)}`` as Parquet files and return the directory path."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, (schema, records) in tables.items():
        pq.write_table(arrow_table(schema, records), f"{data_dir}/{name}.parquet")
    return str(data_dir)


def local_path(uri):
    """Convert the URI of a published file or directory to a local path."""
    return Path(uri.removeprefix("file:"))


def sort_nulls_last(records):
    """Return the records as tuples sorted field by field, with nulls last."""
    return sorted(
        map(tuple, records), key=lambda row: [(value is None, value) for value in row]
    )


def rows(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    return sort_nulls_last((df.select(*columns) if columns else df).collect())


def final_plan(df):
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.split(r"^\+- == Initial Plan ==", plan, flags=re.MULTILINE)[0]


def plan_metric(df, node_prefix, metric):
    """Sum a metric over plan nodes matching a name prefix. ``df`` must already be collected."""

    def sum_metric(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_metric(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_metric(node.plan())
        value = (
            node.metrics().apply(metric).value()
            if node.nodeName().startswith(node_prefix)
            else 0
        )
        children = node.children()
        return value + sum(
            sum_metric(children.apply(i)) for i in range(children.size())
        )

    return sum_metric(df._jdf.queryExecution().executedPlan())


def rows_scanned(df):
    return plan_metric(df, "Scan parquet", "numOutputRows")


def rows_shuffled(df):
    return plan_metric(df, "Exchange", "shuffleRecordsWritten")


@contextmanager
def shuffled_columns(spark):
    """Yield a list that is populated on exit with the column names of each shuffle in the block."""

    def list_executions():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(executions)

    last_id = max(
        (execution.executionId() for execution in list_executions()), default=-1
    )
    shuffles = []
    yield shuffles
    for execution in list_executions():
        if execution.executionId() > last_id:
            plan = execution.physicalPlanDescription()
            executed_plan = re.split(
                r"^\+- == Initial Plan ==|\n\n", plan, flags=re.MULTILINE
            )[0]
            for node_id in set(re.findall(r"- Exchange \((\d+)\)", executed_plan)):
                exchange_input = re.search(
                    rf"\({node_id}\) Exchange\nInput.*", plan
                ).group()
                shuffles.append(set(re.findall(r"(\w+)#\d+", exchange_input)))


def best_clustering_cost(points, k, n_init=60):
    """Return the lowest sum of squared distances across ``n_init`` standard k-means++ runs."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(n_init):
        centroids = points[rng.integers(len(points), size=1)]
        while len(centroids) < k:
            weights = np.square(points[:, None] - centroids).sum(axis=2).min(axis=1)
            centroids = np.vstack(
                [centroids, rng.choice(points, p=weights / weights.sum())]
            )
        for _ in range(50):
            distances = np.square(points[:, None] - centroids).sum(axis=2)
            labels = distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in TABLE_NAMES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual, expected):
    """Assert Arrow tables match in columns, types and rows, ignoring row order and rounding."""
    fields = [(field.name, field.type) for field in expected.schema]
    assert [(field.name, field.type) for field in actual.schema] == fields
    assert actual.num_rows == expected.num_rows
    float_columns = [name for name, dtype in fields if pa.types.is_floating(dtype)]
    exact_columns = [name for name, _ in fields if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_columns:
        if not actual[name].equals(expected[name]):
            assert actual[name].to_pylist() == expected[name].to_pylist(), name
    for name in float_columns:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=1e-9, atol=1e-9, err_msg=name
        )
