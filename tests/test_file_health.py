"""Test loading directories that contain corrupt files. All files and corruption are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import rows
from yearloom.sources.file_health import CorruptFilesError, load_files
from yearloom.sources.outputs import OutputFolder

SCHEMA = "id bigint, value double"


@pytest.fixture
def deliver(tmp_path):
    """Return a helper that writes IDs and extra columns as Parquet in the input directory."""

    def write(name, ids, **columns):
        path = tmp_path / "in box" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        arrow_table = pa.table({"id": ids, **(columns or {"value": [0.5] * len(ids)})})
        pq.write_table(
            arrow_table, path, 500, compression="none", write_page_checksum=True
        )
        return path

    return write


@pytest.fixture
def load(spark, tmp_path, output_dir):
    input_dir = str(tmp_path / "in box")
    return lambda **options: load_files(spark, input_dir, SCHEMA, output_dir, **options)


def test_reports_each_corrupt_file_and_fully_loads_valid_files(deliver, load):
    deliver("sound [1]{a}*.parquet", [1, 1])
    deliver(
        "late/wider.parquet", pa.array([2], pa.int32()), note=["extra"], value=[1.5]
    )
    deliver(
        "rowless.parquet", pa.array([], pa.int64()), value=pa.array([], pa.float64())
    )
    deliver("_unfinished/part.parquet", [9])
    deliver("empty.parquet", [9]).write_bytes(b"")
    deliver("narrow.parquet", [9], other=[1])
    deliver("retyped.parquet", [9], value=["text"])
    truncated_file = deliver("cut.parquet", range(2_000))
    valid_bytes = truncated_file.read_bytes()
    truncated_file.write_bytes(valid_bytes[: len(valid_bytes) // 2])
    # Corrupt one ID in the last row group; only the page checksum can detect this.
    corrupt_bytes = valid_bytes.replace(
        (1_900).to_bytes(8, "little"), (7).to_bytes(8, "little")
    )
    deliver("flipped.parquet", [9]).write_bytes(corrupt_bytes)

    result = load(skip_damaged=True)
    assert rows(result.rows) == [(1, 0.5), (1, 0.5), (2, 1.5)]
    assert rows(result.files, "file", "status", "n_rows") == [
        ("cut.parquet", "unreadable", 0),
        ("empty.parquet", "unreadable", 0),
        ("flipped.parquet", "unreadable", 0),
        ("late/wider.parquet", "ok", 1),
        ("narrow.parquet", "missing_column", 0),
        ("retyped.parquet", "unreadable", 0),
        ("rowless.parquet", "ok", 0),
        ("sound [1]{a}*.parquet", "ok", 2),
    ]
    reasons = dict(rows(result.files, "file", "reason"))
    assert (
        reasons["narrow.parquet"] == "it lacks value"
        and "CRC" in reasons["flipped.parquet"]
    )


def test_corrupt_file_fails_load_by_default_and_is_ingested_once_after_repair(
    spark, deliver, load, output_dir
):
    def load_ids_and_scan_count(**options):
        result = load(**options)
        return [row_id for (row_id,) in rows(result.rows, "id")], result.n_examined

    first_file = deliver("first.parquet", [1])
    assert load_ids_and_scan_count() == ([1], 1)
    deliver("second.parquet", [2])
    deliver("third.parquet", [3]).write_bytes(b"PAR1")
    with pytest.raises(CorruptFilesError, match="third.parquet"):
        load()
    assert rows(OutputFolder(spark, output_dir).current().read("rows"), "id") == [(1,)]

    assert load_ids_and_scan_count(skip_damaged=True) == ([1, 2], 2)
    with pytest.raises(CorruptFilesError):
        load()
    deliver("third.parquet", [3])
    assert load_ids_and_scan_count() == ([1, 2, 3], 1)
    assert load_ids_and_scan_count() == ([1, 2, 3], 0)
    assert len(OutputFolder(spark, output_dir).current().paths("rows")) == 3

    first_file.unlink()
    deliver("second.parquet", [20, 21])
    assert load_ids_and_scan_count() == ([3, 20, 21], 1)
