"""Test splitting CSV files with quoted newlines. All files, valid or malformed, are synthetic."""

import csv
import gzip
import io
import random
import re

import pytest
from pyspark.sql.functions import col, isnull, spark_partition_id

from tests.support import (
    final_plan,
    rows,
    rows_shuffled,
    shuffled_columns,
    temporary_settings,
)
from yearloom.sources.csv_files import read_raw_header, read_records
from yearloom.sources.csv_records import read_record_texts
from yearloom.sources.tables import READ_ERRORS

CSV_FRAGMENTS = [
    "a",
    "é",
    "🙂",
    " ",
    ",",
    '"',
    '""',
    "\n",
    "\r\n",
    "\n\n",
    "\\",
    "#",
    "\x00",
]


def override_split_size(spark, n_bytes):
    settings = {
        "maxPartitionBytes": str(n_bytes),
        "openCostInBytes": "0",
        "maxPartitionNum": "16",
    }
    return temporary_settings(
        spark, {f"spark.sql.files.{k}": v for k, v in settings.items()}
    )


def read(spark, input_dir):
    return read_records(spark, input_dir, read_raw_header(spark, input_dir))


def collect_fields(records_df):
    return sorted([field or "" for field in row.fields] for row in records_df.collect())


def parse_with_python_csv(*texts, width):
    readers = (
        filter(None, csv.reader(io.StringIO(text, newline=""))) for text in texts
    )
    return sorted(
        row + [""] * (width - len(row))
        for reader in readers
        for row in list(reader)[1:]
    )


def make_random_csv(seed, n_records, line_terminator):
    rng = random.Random(seed)
    buffer = io.StringIO(newline="")
    writer = csv.writer(buffer, lineterminator=line_terminator)
    writer.writerow(["id", "two\nlines", "c"])
    for record_id in range(n_records):
        # Occasionally generate a field that spans several input splits.
        sizes = rng.choices([0, 1, 3, 8, 900], [9, 9, 9, 9, 0.1], k=2)
        writer.writerow(
            [
                record_id,
                *("".join(rng.choices(CSV_FRAGMENTS, k=size)) for size in sizes),
            ]
        )
    return buffer.getvalue()


@pytest.mark.parametrize("split_bytes", [301, 2**27])
def test_records_match_python_csv_regardless_of_split_size(
    spark, csv_folder, many_tasks, split_bytes
):
    texts = make_random_csv(0, 1_500, "\r\n"), "\n" + make_random_csv(
        1, 500, "\n"
    ).removesuffix("\n")
    with override_split_size(spark, split_bytes):
        records_df = read(spark, csv_folder(*texts))
    assert collect_fields(records_df) == parse_with_python_csv(*texts, width=3)
    assert records_df.filter("malformed_text IS NOT NULL").isEmpty()
    single_file_df = records_df.filter(col("file").endswith("1.csv"))
    assert single_file_df.select(spark_partition_id()).distinct().count() > 1


def test_stray_quotes_are_literals_as_in_python_csv(spark, csv_folder):
    rng = random.Random(2)
    texts = [
        "a,b\n" + "".join(rng.choices(CSV_FRAGMENTS, k=400)) + "end" for _ in range(12)
    ]
    with override_split_size(spark, 97):
        records_df = read(spark, csv_folder(*texts))
    assert collect_fields(records_df) == parse_with_python_csv(*texts, width=2)


def test_shuffles_only_splits_with_quoted_newlines(spark, csv_folder):
    single_line_csv = "".join(f'{record_id},"x, ""y"""\n' for record_id in range(3_000))
    with override_split_size(spark, 2_000):
        records_df = read(
            spark,
            csv_folder(f'a,b\n{single_line_csv}-1,"two\r\nlines"\n{single_line_csv}'),
        )
    actual = collect_fields(records_df)
    assert len(actual) == 6_001 and actual[0] == ["-1", "two\r\nlines"]
    assert 0 < rows_shuffled(records_df) < 300


@pytest.mark.parametrize("split_bytes", [7, 2**27])
def test_quote_state_detection_does_not_shuffle_lines(spark, csv_folder, split_bytes):
    texts = "a,b\n" + '"\n","\n"\n,\n\n"",\n"x\ny","x\ny"\n' * 9, "a,b\n"
    with override_split_size(spark, split_bytes), shuffled_columns(spark) as shuffles:
        records_df = read(spark, csv_folder(*texts))
    assert collect_fields(records_df) == parse_with_python_csv(*texts, width=2)
    assert shuffles and not any("serial" in columns for columns in shuffles)


@pytest.mark.parametrize("batch_lines", ["1", "7"])
def test_lines_are_sorted_once_and_merged_across_arrow_batches(
    spark, csv_folder, batch_lines
):
    texts = make_random_csv(3, 200, "\r\n") + '0,"open\n\nend', make_random_csv(
        4, 200, "\n"
    )
    with override_split_size(spark, 301):
        records_df = read(spark, csv_folder(*texts))
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_lines}
    ):
        assert collect_fields(records_df) == parse_with_python_csv(*texts, width=3)
        assert re.findall(r"Sort |Window|Aggregate", final_plan(records_df)) == [
            "Sort "
        ]


def test_unclosed_quote_raises_when_max_quoted_bytes_is_exceeded(spark, csv_folder):
    input_dir = csv_folder('a,b\n1,2\n3,"open\n' + "5,6\n" * 500)
    with override_split_size(spark, 200):
        records_df = read(spark, input_dir)
        with pytest.raises(READ_ERRORS, match="1.csv is never closed"):
            read_record_texts(spark, input_dir, max_quoted_bytes=1_000)
    assert rows(records_df, col("fields")[0], isnull("malformed_text")) == [
        ("1", True),
        ("3", False),
    ]


def test_reads_gzip_and_keeps_records_identical_to_header(spark, tmp_path):
    (tmp_path / "returns.csv.gz").write_bytes(
        gzip.compress('﻿a,b\na,b\n"\n",\n'.encode())
    )
    assert rows(read(spark, str(tmp_path)), "fields") == [
        (["\n", None],),
        (["a", "b"],),
    ]
