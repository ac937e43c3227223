"""Test joins and validation on inputs with colliding column names and unhashable types."""

import pytest
from pyspark.sql.functions import expr, lit

from tests.support import rows
from yearloom.functions.columns import make_unique_names
from yearloom.operators import joins
from yearloom.operators.membership import semi_join
from yearloom.sources.constraints import (
    QUARANTINE,
    ConstraintViolationError,
    validate_rows,
)
from yearloom.sources.outputs import OutputFolder

PASSTHROUGH_COLUMNS = "_key _ROW _row_ _salt _lookup_salt _hot _shares _word _bits _code _entry copies".split()
PASSTHROUGH_VALUES = ("own",) * len(PASSTHROUGH_COLUMNS)
LABELS_SCHEMA = "code string, label string"


@pytest.fixture
def facts(table):
    df = table("id int, code string", [(1, "A"), (2, "A"), (3, "X")])
    return df.withColumns({name: lit("own") for name in PASSTHROUGH_COLUMNS})


def test_make_unique_names_avoids_case_insensitive_collisions():
    assert make_unique_names(["A", "b_"], "a", "a_", "b", "b") == [
        "a_",
        "a__",
        "b",
        "b__",
    ]


@pytest.mark.parametrize(
    "join",
    [
        lambda facts, labels: semi_join(facts, "code", labels),
        lambda facts, labels: joins.join_materialized_lookup(facts, labels, ["code"]),
        lambda facts, labels: joins.join_materialized_lookup(
            facts, labels, ["code"], max_broadcast_bytes=0
        ),
        lambda facts, labels: joins.salted_join(
            facts, labels, ["code"], "id", lookup_key="label"
        ),
        lambda facts, labels: joins.decode(facts, "code", labels).filter(
            "code = 'Alpha'"
        ),
    ],
    ids=["semi join", "small lookup", "large lookup", "salted join", "decode"],
)
def test_join_preserves_columns_of_any_name_and_type(table, facts, join):
    unhashable_columns = {
        "tags": expr("map('n', id)"),
        "extra": expr("parse_json(string(id))"),
    }
    joined_df = join(
        facts.withColumns(unhashable_columns), table(LABELS_SCHEMA, [("A", "Alpha")])
    )
    result = rows(joined_df, "id", "tags.n", expr("int(extra)"), *PASSTHROUGH_COLUMNS)
    assert result == [(1, 1, 1, *PASSTHROUGH_VALUES), (2, 2, 2, *PASSTHROUGH_VALUES)]


def test_quarantine_preserves_existing_reason_column(spark, facts, output_dir):
    input_df = facts.withColumn("reason", lit("late"))
    output = OutputFolder(spark, output_dir)
    result = validate_rows(input_df, key=["code"])
    assert rows(result.rows) == rows(input_df)
    with pytest.raises(ConstraintViolationError):
        result.admit("the delivery", output)
    quarantine_df = output.current().read(QUARANTINE)
    assert quarantine_df.columns == [*input_df.columns, "reason_"]
    assert rows(quarantine_df) == [
        (row_id, "A", *PASSTHROUGH_VALUES, "late", "shared_key") for row_id in (1, 2)
    ]
