"""Test JSON imports with schema drift. All lines, including the malformed ones, are synthetic."""

import json
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from tests.support import rows, temporary_settings
from yearloom.sources import json_files

SCHEMA = (
    "id int, `a.b` string, done boolean, score double, "
    "items array<struct<title: string, tags: array<array<int>>>>, owner struct<name: string>"
)
VALID_LINES = [
    '{"id": 0}',
    '{"id": 1, "a.b": "é\\n\\"\\\\\\u0000", "done": false, "score": 3, "items": [], "owner": {}}',
    '{"id": 2, "done": null, "items": [null, {}, {"title": null}], "owner": null, "new": null}',
    '{"id": 3, "items": [{"title": "t", "tags": [[1, null], null, []], "hint": {"deep": [1]}}]}',
    '{"id": 4, "ID": "case", "undeclared": [], "": 0.1000000000000000000001, "owner": {"age": 7}}',
    ' {"id": 5, "new": [1, "two", {"three": null}], "items": [{"hint": "a"}, {"hint": "b"}]} \r',
    '{"id": 6, "new": 123456789012345678901234567890, "score": -1.5e-3}',
]
MALFORMED_LINES = [
    '{"id": 7',
    '{"id": 7} trailing',
    '{"id": 7}, {"id": 8}',
    '{"id": 7}]',
    '{"id": 7, "id": 8}',
    "{'id': 7}",
    '[{"id": 7}]',
    "null",
    "",
]
TYPE_MISMATCH_LINES = [
    '{"id": "7"}',
    '{"id": 7.5}',
    '{"id": 3000000000}',
    '{"a.b": 7}',
    '{"done": "true"}',
    '{"items": {}}',
    '{"items": ["text"]}',
    '{"items": [{"tags": [[1, "2"]]}]}',
    '{"owner": []}',
]


def values(lines):
    return sorted(
        (json.loads(line, parse_float=Decimal) for line in lines), key=lambda r: r["id"]
    )


@pytest.fixture(scope="module", params=["true", "false"], ids=["ansi", "lenient"])
def imported(request, spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("lines")
    output_dir = str(tmp_path_factory.mktemp("output"))
    (input_dir / "good.json").write_text("\n".join(VALID_LINES))
    (input_dir / "bad.json").write_text(
        "\n".join(MALFORMED_LINES + TYPE_MISMATCH_LINES)
    )
    with temporary_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        json_files.import_records(
            spark, str(input_dir / "good.json"), "id int", output_dir
        )
        return json_files.import_records(spark, str(input_dir), SCHEMA, output_dir)


def test_each_line_is_imported_or_quarantined(imported):
    assert rows(imported.read("records"), "id") == [
        (row_id,) for row_id in range(len(VALID_LINES))
    ]
    expected = {line: "malformed" for line in MALFORMED_LINES} | {
        line: "bad_type" for line in TYPE_MISMATCH_LINES
    }
    quarantine_df = imported.read("quarantine").filter(col("file").endswith("bad.json"))
    assert rows(quarantine_df, "text", "status") == sorted(expected.items())


def test_declared_fields_are_typed_and_undeclared_fields_are_queryable(imported):
    records_df = imported.read("records")
    assert records_df.dtypes[:2] == [("id", "int"), ("a.b", "string")]
    assert records_df.filter("id = 1").first()[:5] == (1, 'é\n"\\\x00', False, 3.0, [])
    hint_expr = "variant_get(items[0].undeclared, '$.hint.deep[0]', 'int')"
    assert rows(
        records_df.filter("id = 3").selectExpr("items[0].tags", hint_expr, "undeclared")
    ) == [([[1, None], None, []], 1, None)]


def test_export_round_trips_input_values(spark, imported):
    exported_df = spark.read.text(json_files.export_records(spark, imported.root))
    assert values(line for (line,) in exported_df.collect()) == values(VALID_LINES)


def test_export_includes_updated_typed_field_and_undeclared_fields(imported):
    updated_df = imported.read("records").withColumn("done", lit(True))
    exported = json_files.to_json_lines(updated_df, SCHEMA).collect()
    assert values(line for (line,) in exported) == [
        record | {"done": True} for record in values(VALID_LINES)
    ]


def test_drift_report_lists_undeclared_fields_and_types(imported):
    assert rows(imported.read("drift")) == [
        ("", "DECIMAL", 1),
        ("ID", "STRING", 1),
        ("items.hint", "OBJECT", 1),
        ("items.hint", "STRING", 1),
        ("new", "ARRAY", 1),
        ("new", "DECIMAL", 1),
        ("new", "VOID", 1),
        ("owner.age", "BIGINT", 1),
        ("undeclared", "ARRAY", 1),
    ]
