"""A file sink that takes output file names from a column, which Spark's writers do not support."""

from __future__ import annotations

import math
import posixpath
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from yearloom.sources.filesystem import Folder


def write_documents(
    df: DataFrame,
    output_dir: str,
    path_col: str,
    content_col: str,
    order: str | None = None,
    rows_per_task: int = 50_000,
) -> None:
    """Write ``content_col`` of a materialized DataFrame to ``output_dir/<path_col>`` on executors.

    Rows with the same path are streamed to their file sorted by ``order``, so files need not fit in
    memory. Each file is moved into place only once complete, so a retried or speculative task
    overwrites it with identical bytes. The target can be any file system that Arrow supports.
    """
    target = Folder(df.sparkSession, output_dir)
    target.create()
    uri = target.arrow_uri()

    # Nested so that it is pickled by value and executors do not need the package installed.
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystem.from_uri(uri)
        temp_name = f".pending-{uuid.uuid4().hex}"
        last_created_dir = None
        chunks = (
            chunk
            for batch in batches
            for chunk in zip(batch[path_col].to_pylist(), batch[content_col])
        )
        for relative_path, file_chunks in groupby(chunks, itemgetter(0)):
            if ".." in relative_path.split("/"):
                raise ValueError(f"{relative_path!r} leads out of the target folder")
            parent_dir = posixpath.dirname(f"{root}/{relative_path}")
            if parent_dir != last_created_dir:
                filesystem.create_dir(parent_dir)
                last_created_dir = parent_dir
            with filesystem.open_output_stream(
                f"{parent_dir}/{temp_name}", None
            ) as stream:
                for _, content in file_chunks:
                    stream.write(content.as_buffer())
            filesystem.move(f"{parent_dir}/{temp_name}", f"{root}/{relative_path}")
        return iter(())

    # Markup compresses so well that size-based partitioning would give one task millions of documents.
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, math.ceil(df.count() / rows_per_task))
    sort_keys = [path_col, order] if order else [path_col]
    sorted_df = (
        df.select(*sort_keys, content_col)
        .repartition(n_partitions, path_col)
        .sortWithinPartitions(*sort_keys)
    )
    sorted_df.mapInArrow(write_partition, "path string").write.format("noop").mode(
        "append"
    ).save()
