"""Tests for readers, writers and output folder versioning."""

import json
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import functions as F

from tests.support import local_path, rows, temporary_settings, write_data_dir
from yearloom.sources import csv_files, json_files, labels, schemas, scratch, tables
from yearloom.sources.documents import write_documents
from yearloom.sources.filesystem import Folder
from yearloom.sources.outputs import MergedTable, OutputFolder, store_table


def test_rerun_replaces_table_and_retains_previous_version(spark, tmp_path):
    first_df = store_table(spark.range(3), str(tmp_path), "numbers")
    store_table(spark.range(2), str(tmp_path), "numbers")
    output = OutputFolder(spark, str(tmp_path))
    assert (first_df.count(), output.current().read("numbers").count()) == (3, 2)
    assert [local_path(path).name for path in output.superseded()] == ["00000001"]


def test_interrupted_run_leaves_tables_unchanged(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    with output.publish(run=1) as draft:
        draft.replace("a", spark.range(1))
        draft.replace("b", spark.range(1))
    with pytest.raises(InterruptedError), output.publish(run=2) as draft:
        draft.replace("a", spark.range(5))
        draft.append("b", spark.range(5))
        raise InterruptedError
    with output.publish() as draft:
        draft.append("b", spark.range(2))
    snapshot = output.current()
    assert (snapshot.read("a").count(), snapshot.read("b").count()) == (1, 3)
    assert snapshot.notes == {"run": 1}


def test_publish_fails_when_later_concurrent_job_commits_first(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    with pytest.raises(RuntimeError, match="another job"), output.publish(by="slow"):
        with output.publish(by="fast"):
            pass
    assert output.current().notes == {"by": "fast"}


def test_publish_fails_when_earlier_concurrent_job_commits_first(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    earlier_publish = output.publish(by="earlier")
    earlier_publish.__enter__()
    with pytest.raises(RuntimeError, match="another job"), output.publish(by="later"):
        earlier_publish.__exit__(None, None, None)
    assert output.current().notes == {"by": "earlier"}


def test_chained_publish_skips_listing_versions(spark, tmp_path, monkeypatch):
    listings, list_names = [], Folder.names
    monkeypatch.setattr(
        Folder, "names", lambda folder: listings.append(folder) or list_names(folder)
    )
    output = OutputFolder(spark, str(tmp_path))
    draft = None
    for step in range(3):
        with output.publish(draft, **{f"step_{step}": True}) as draft:
            pass
    assert (len(listings), draft.number, len(draft.notes)) == (1, "00000003", 3)
    with output.publish(by="another job"):
        pass
    with pytest.raises(tables.READ_ERRORS, match="exists"), output.publish(draft):
        pass


def test_read_before_first_publish_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="panel"):
        OutputFolder(spark, str(tmp_path / "new")).current().read("panel")


def test_merged_table_compacts_automatically(spark, table, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    sums = MergedTable("sums", sum_by_key, max_parts=3)
    output = OutputFolder(spark, str(tmp_path))
    part_counts = []
    for key in "abab":
        with output.publish() as draft:
            sums.upsert(draft, table("key string, n bigint", [(key, 1)]))
        part_counts.append(len(draft.paths("sums")))
    assert part_counts == [1, 2, 3, 2]
    assert rows(sums.read(output.current())) == [("a", 2), ("b", 2)]
    with output.publish() as draft:
        sums.compact(draft)
    assert rows(spark.read.parquet(output.current().path("sums"))) == [
        ("a", 2),
        ("b", 2),
    ]


def test_small_batches_are_compacted_without_rewriting_large_base(spark, tmp_path):
    keys = MergedTable("keys", lambda df: df.distinct(), max_parts=3)
    output = OutputFolder(spark, str(tmp_path))
    for batch_df in spark.range(50_000), *(
        spark.range(-n, 1, numPartitions=1) for n in (1, 2, 3, 4)
    ):
        with output.publish() as draft:
            keys.upsert(draft, batch_df)
    assert len(draft.parts["keys"]) == 3 and draft.parts["keys"][0] == "00000001/keys"
    assert keys.read(output.current()).count() == 50_004


def fake_cluster_session(conf):
    """Return a fake cluster session that records the checkpoint directories set on it."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf, folders=checkpoint_dirs)


def test_cluster_scratch_folder_uses_configured_checkpoint_dir():
    session = fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert scratch.new_folder(session, "job").startswith("hdfs:///shared/job-")
    assert session.folders == ["hdfs:///shared/"]


def test_cluster_scratch_folder_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(fake_cluster_session({}))


def test_missing_source_raises_unless_empty_if_missing_is_set(spark, tmp_path):
    path = str(tmp_path / "absent")
    with pytest.raises(AnalysisException):
        tables.load(spark, path, "a int")
    empty_df, error = tables.load(
        spark, path, "`a.b` int, c array<string>", empty_if_missing=True
    )
    assert (empty_df.count(), empty_df.dtypes) == (
        0,
        [("a.b", "int"), ("c", "array<string>")],
    )
    assert "absent" in error


@pytest.mark.parametrize("damage", ["missing", "corrupt"])
def test_both_label_lookups_are_empty_when_one_table_is_unreadable(
    spark, tmp_path, damage
):
    data_dir = write_data_dir(
        tmp_path, {"region_labels": (schemas.LABELS_SCHEMA, [("R1", "North")])}
    )
    if damage == "corrupt":
        (tmp_path / "income_labels.parquet").write_text(
            "made up for the test: not Parquet"
        )
    assert labels.read_labels(spark, data_dir) == ({}, {})


def test_large_label_table_is_returned_as_dataframe(spark, tmp_path):
    records = [(f"R{n}", "Region") for n in range(labels.MAX_INLINE_LABELS + 1)]
    inputs = {
        "region_labels": (schemas.LABELS_SCHEMA, records),
        "income_labels": (schemas.LABELS_SCHEMA, [("I",)]),
    }
    regions_df, income_groups = labels.read_labels(
        spark, write_data_dir(tmp_path, inputs)
    )
    assert (regions_df.count(), income_groups) == (len(records), {"I": None})


def test_read_csv_ignores_null_markers_when_inferring_types(spark, tmp_path):
    file = tmp_path / "in.csv"
    file.write_bytes(
        b'"a.b",R&D (k$),age,note\r\n.2,NA,014,"x, ""y"""\r\nN/A,7,65,None'
    )
    df = csv_files.read_csv(spark, str(file), schema="age string")
    assert [dtype for _, dtype in df.dtypes] == ["double", "bigint", "string", "string"]
    assert df.columns == ["a.b", "R&D (k$)", "age", "note"]
    assert rows(df) == [(0.2, None, "014", 'x, "y"'), (None, 7, "65", None)]


def test_read_csv_parses_scientific_notation_without_rounding(spark, tmp_path):
    (tmp_path / "in.csv").write_text("a,b,c\n1e+05,+3,2.5E-1\n12.0, 4,NA\n")
    assert rows(csv_files.read_csv(spark, str(tmp_path))) == [
        (12.0, 4, None),
        (1e5, 3, 0.25),
    ]
    assert rows(csv_files.read_csv(spark, str(tmp_path), "a int"), "a") == [
        (12,),
        (100_000,),
    ]
    with pytest.raises(tables.READ_ERRORS, match="c holds 0.250*, not a whole number"):
        csv_files.read_csv(spark, str(tmp_path), "c bigint").collect()


def test_read_csv_parses_quoted_line_breaks_in_multiline_mode(spark, tmp_path):
    (tmp_path / "in.csv").write_text('name,n\n"two\nlines",1\n')
    assert rows(csv_files.read_csv(spark, str(tmp_path), multiline=True)) == [
        ("two\nlines", 1)
    ]


def test_read_csv_raises_on_extra_fields(spark, tmp_path):
    (tmp_path / "in.csv").write_text("a,b\n1,2,3\n")
    with pytest.raises(tables.READ_ERRORS):
        csv_files.read_csv(spark, str(tmp_path)).collect()


def test_get_common_header_requires_matching_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2", "utf-8-sig")
    (tmp_path / "two.csv").write_text('"a","b"\n1,2')
    assert csv_files.get_common_header(csv_files.read_lines(spark, str(tmp_path))) == [
        "a",
        "b",
    ]
    (tmp_path / "swapped.csv").write_text("b,a\n2,1")
    with pytest.raises(ValueError, match="do not share"):
        csv_files.get_common_header(csv_files.read_lines(spark, str(tmp_path)))


def test_read_lines_assigns_consecutive_line_numbers_across_splits(
    spark, many_tasks, tmp_path
):
    for name, n_lines in ("long.csv", 2_000), ("short.csv", 3):
        (tmp_path / name).write_text("\n".join(map(str, range(1, n_lines + 1))))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines_df = csv_files.read_lines(spark, str(tmp_path))
    assert (
        lines_df.dtypes
        == tables.empty_table(spark, schemas.TABLE_SCHEMAS["case_csv_lines"]).dtypes
    )
    actual = rows(lines_df, "line_no", "line_text")
    assert actual == [(n, str(n)) for n in sorted([1, 2, 3, *range(1, 2_001)])]


def test_json_omits_null_fields_and_round_trips(spark, awkward_dir, tmp_path):
    sessions_df = tables.read_table(spark, awkward_dir, "course_sessions")
    folder = tmp_path / "json"
    json_files.write_records(sessions_df, str(folder))
    lines = [
        line
        for file in folder.glob("*.json")
        for line in file.read_bytes().splitlines()
    ]
    assert {"entry_id": 6, "course_id": 5, "session_no": 7} in map(json.loads, lines)
    loaded_df = json_files.read_records(
        spark, str(folder), schemas.TABLE_SCHEMAS["course_sessions"]
    )
    assert rows(loaded_df) == rows(sessions_df)


def test_write_documents_uses_name_column_as_relative_path(table, tmp_path):
    documents = {"a/one.html": "é", "a/b/two.gz": "plain", "three.html": ""}
    folder = tmp_path / "odd name #1"
    df = table("name string, text string", documents.items())
    write_documents(df.coalesce(1), str(folder), "name", "text", rows_per_task=1)
    files = [path for path in folder.rglob("*") if path.is_file()]
    assert {
        str(path.relative_to(folder)): path.read_text("utf-8") for path in files
    } == documents


def test_write_documents_rejects_path_traversal(table, tmp_path):
    traversal_df = table("name string, text string", [("../outside", "x")])
    with pytest.raises(PythonException, match="leads out"):
        write_documents(traversal_df, str(tmp_path / "site"), "name", "text")
