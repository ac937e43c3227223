"""Test importing case reports and economies from CSV, and matching reports to economies.

All test files, including the corrupt ones, are synthetic.
"""

from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql.functions import col, spark_partition_id, substring_index

from tests.support import (
    sort_nulls_last,
    rows,
    rows_scanned,
    temporary_settings,
    write_data_dir,
)
from tests.test_emissions import TABLES as WORKED_EXAMPLE
from yearloom.functions import csv
from yearloom.operators.joins import ROWS_PER_SALT, join_materialized_lookup
from yearloom.plans.cases import files, jobs
from yearloom.plans.emissions.downloads import import_economies
from yearloom.plans.emissions.jobs import load_panel
from yearloom.sources import schemas
from yearloom.sources.outputs import Draft, OutputFolder
from yearloom.sources.tables import READ_ERRORS

HEADER = "Country,ISO2,ISO3,Year,new_sp_m014,late.count"
CASES_SCHEMA = schemas.case_schema(["new_sp_m014", "late.count"])


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_to_whole_number_matches_exact_arithmetic(spark, table, ansi):
    mantissas = ["0", "0.0", ".5", "7.", "007", "1.2", "9.9", "1200", f"1.{'0' * 40}1"]
    mantissas += [str(2**53 + 1), str(2**63 - 1), str(2**63)]
    exponents = ["", "e0", "E1", "e+02", "e-2", "e18", "e-400", "e400"]
    numbers = map("".join, product(["", "-", "+"], mantissas, exponents))
    exact = {text: Fraction(text) for text in numbers}
    expected = {
        text: (
            int(value) if value.denominator == 1 and -(2**63) <= value < 2**63 else None
        )
        for text, value in exact.items()
    }
    expected |= dict.fromkeys(["", " 1", "<5", "1e", "e1", "inf", "1,000", "٣", None])
    input_df = table("text string", [(text,) for text in expected])
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            dict(rows(input_df, "text", csv.to_whole_number(col("text")))) == expected
        )


def test_to_whole_number_is_exact_at_double_precision_limit(table):
    integers = ["0", "1", "-999999", "9999999", "9007199"]
    fractions = ["", ".1", ".000000001", ".999999999", ".254740993", ".99999999999"]
    exponents = ["", "e-9", "e1", "e+08", "E+009", "e10"]
    exact = {
        text: Fraction(text)
        for text in map("".join, product(integers, fractions, exponents))
    }
    input_df = table("text string", [(text,) for text in exact])
    assert dict(rows(input_df, "text", csv.to_whole_number(col("text")))) == {
        text: int(value) if value.denominator == 1 else None
        for text, value in exact.items()
    }


def test_validation_distinguishes_min_bigint_from_invalid_count(table):
    min_bigint = -(2**63)
    raw_rows = [
        ("a", str(min_bigint), "NA"),
        ("b", str(min_bigint), "x"),
        ("c", str(min_bigint - 1), None),
    ]
    records_df = table(
        "file string, fields array<string>, malformed_text string",
        [
            ("1.csv", [country, None, None, "1995", *counts])
            for country, *counts in raw_rows
        ],
    )
    assert rows(files.validate_records(records_df), "country", "status", "counts") == [
        ("a", "ok", [min_bigint, None]),
        ("b", "bad_number", None),
        ("c", "bad_number", None),
    ]


def test_each_record_is_imported_or_quarantined(spark, table, csv_folder, output_dir):
    input_dir = csv_folder(
        f'{HEADER}\n"Upper\nBorin",NA,"",1995,1.2e+02,"#N/A N/A"\nAvel,,AAA,1996,-3.5,n/a\n',
        f'\ufeff{HEADER}\r\n" A ""b"", c",<NA>,BBB,2e3,12.0,-1\r\n\r\nAvel,,,2009/10,1,2\r\nAvel,x',
        HEADER,
    )
    for _ in range(2):
        summary_df = jobs.import_files(spark, input_dir, output_dir)
    assert rows(summary_df) == [
        ("bad_number", "Avel", 1996, 1, None, None),
        ("bad_number", "Avel", None, 1, None, None),
        ("bad_shape", "Avel", None, 1, None, None),
        ("ok", ' A "b", c', 2000, 1, 2, 11),
        ("ok", "Upper\nBorin", 1995, 1, 1, 120),
    ]
    snapshot = OutputFolder(spark, output_dir).current()
    assert snapshot.read("returns").dtypes == table(CASES_SCHEMA, []).dtypes
    assert rows(snapshot.read("returns")) == [
        (' A "b", c', None, "BBB", 2000, 12, -1),
        ("Upper\nBorin", None, None, 1995, 120, None),
    ]
    file_name = substring_index("file", "/", -1)
    assert rows(
        snapshot.read("quarantine"), file_name, "status", "fields", "malformed_text"
    ) == [
        ("1.csv", "bad_number", ["Avel", None, "AAA", "1996", "-3.5", "n/a"], None),
        ("2.csv", "bad_number", ["Avel", None, None, "2009/10", "1", "2"], None),
        ("2.csv", "bad_shape", ["Avel", "x", None, None, None, None], "Avel,x"),
    ]


@pytest.mark.parametrize("copies", [0, 3])
def test_each_output_scans_only_its_own_records(
    spark, csv_folder, output_dir, monkeypatch, copies
):
    def count_scanned(draft, name, records, replace=Draft.replace):
        row_counts[name] = len(records.collect()), rows_scanned(records)
        return replace(draft, name, records)

    row_counts = {}
    lines = "Avel,,,1995,1,2\n,,,,,\nAvel,,,1995,1.5,2\nAvel,x\n"
    monkeypatch.setattr(Draft, "replace", count_scanned)
    jobs.import_files(spark, csv_folder(f"{HEADER}\n{lines * copies}"), output_dir)
    assert row_counts == dict.fromkeys(
        ["returns", "quarantine"], (2 * copies, 2 * copies)
    )
    quarantine_df = OutputFolder(spark, output_dir).current().read("quarantine")
    assert quarantine_df.columns == [
        "file",
        "status",
        *schemas.CASE_KEYS,
        "fields",
        "malformed_text",
    ]


def test_header_mismatch_fails_import(spark, csv_folder, output_dir):
    swapped_header = "Country,ISO2,ISO3,Year,late.count,new_sp_m014"
    input_dir = csv_folder(
        f"{HEADER}\nAvel,,,1995,1,2\n", f"{swapped_header}\nAvel,,,1995,2,1\n"
    )
    with pytest.raises(READ_ERRORS):
        jobs.import_files(spark, input_dir, output_dir)
    assert not OutputFolder(spark, output_dir).current().has("returns")


def test_import_economies_preserves_strings_and_nulls(spark, csv_folder, output_dir):
    input_dir = csv_folder(
        ',aggregate,region,name,id\n0,False,NA,NA,NAM\n1,,""," a\n""b""",B\n2,True,,"",C\n3,,,,D\n'
    )
    assert rows(import_economies(spark, input_dir, output_dir)) == [
        ("B", ' a\n"b"', None, "", ""),
        ("C", "", True, None, ""),
        ("D", None, None, None, ""),
        ("NAM", "NA", False, "NA", ""),
    ]


@pytest.mark.parametrize(
    "text, reason",
    [
        ("id,name\nWLD,World\n", r"lacks the columns \['aggregate'\]"),
        ("aggregate,region\nTrue,R1\n", r"lacks the columns \['id', 'name'\]"),
        ("", "lacks the columns"),
        ("id,name,aggregate\nWLD,World,Ture\n", "neither true nor false: Ture"),
        ("id,name,aggregate\nWLD,Wor", "does not fit the header: WLD,Wor"),
    ],
)
def test_failed_import_preserves_stored_economies(
    spark, csv_folder, output_dir, text, reason
):
    import_economies(
        spark, csv_folder("id,name,aggregate\nAAA,Avel,False\n"), output_dir
    )
    with pytest.raises((schemas.MissingColumnsError, *READ_ERRORS), match=reason):
        import_economies(spark, csv_folder(text), output_dir)
    stored_df = OutputFolder(spark, output_dir).current().read("economies")
    assert rows(stored_df) == [("AAA", "Avel", False, "", "")]


def test_new_import_invalidates_stored_panel(spark, csv_folder, output_dir, tmp_path):
    data_dir = write_data_dir(tmp_path / "data", WORKED_EXAMPLE)
    import_dir = str(tmp_path / "in")
    for name in "Old Avel", "New Avel":
        import_economies(
            spark, csv_folder(f"id,name,aggregate\nAAA,{name},False\n"), import_dir
        )
        panel_df = load_panel(
            spark, data_dir, output_dir, reuse=True, economies_dir=import_dir
        )
        assert rows(panel_df, "iso3", "country")[0] == ("AAA", name)


def test_assign_economies_matches_by_code_then_name(spark, table, output_dir):
    economies = [
        ("DOV", " Dovrék", None),
        ("TW1", "Twin", False),
        ("TW2", "TWIN ", False),
        ("WLD", "World", True),
        ("NIL", " ", False),
    ]
    expected = [
        ("Dovrék", "TW1", "code", "TW1", "Twin"),
        (None, "DOV", "code", "DOV", " Dovrék"),
        ("\x1fDOVRE\u0301K\u00a0", None, "name", "DOV", " Dovrék"),
        ("dovrék", "WLD", "name", "DOV", " Dovrék"),
        ("twin", "tw1", "ambiguous", None, None),
        ("Dovrek", None, "unmatched", None, None),
        ("World", "WLD", "unmatched", None, None),
        (" ", None, "unmatched", None, None),
        (None, None, "unmatched", None, None),
    ]
    reports = [(country, None, iso3, None, 5, -2) for country, iso3, *_ in expected * 2]
    tables = table(CASES_SCHEMA, [*reports, ("Blank",)]), table(
        schemas.TABLE_SCHEMAS["economies"], economies
    )
    for _ in range(2):
        summary_df = jobs.assign_economies(*tables, output_dir)
    blank_row = ("Blank", None, "unmatched", None, None, 1, 0)
    assert rows(summary_df) == sort_nulls_last(
        [blank_row, *((*row, 2, 6) for row in expected)]
    )
    snapshot = OutputFolder(spark, output_dir).current()
    assert snapshot.read("matched").columns[:-3] == tables[0].columns
    assert (snapshot.read("matched").count(), snapshot.read("quarantine").count()) == (
        8,
        11,
    )


def test_non_broadcast_lookup_join_salts_skewed_null_key(spark, table, many_tasks):
    n_rows = 12 * ROWS_PER_SALT
    facts_df = spark.range(n_rows).selectExpr("IF(id = 0, 'a', NULL) AS key", "id")
    lookup_df = table("key string, label string", [("a", "rare"), (None, "hot")])
    joined_df = join_materialized_lookup(
        facts_df, lookup_df, ["key"], max_broadcast_bytes=0
    )
    assert joined_df.columns == ["key", "id", "label"]
    assert rows(joined_df.groupBy("label").count()) == [
        ("hot", n_rows - 1),
        ("rare", 1),
    ]
    partition_sizes = rows(joined_df.groupBy(spark_partition_id()).count(), "count")
    assert max(partition_sizes)[0] < n_rows / 2
