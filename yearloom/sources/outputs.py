"""Versioned job outputs with atomic commits.

Overwriting a Parquet directory deletes the old rows before the new ones exist, and appending to
one duplicates rows when a job is retried. Instead, each run writes a numbered snapshot (an
*edition*) and commits it by writing a manifest that lists the directories of every table::

    output/00000001/panel/year=1970/part-....parquet
    output/00000001/_manifest.json

Readers use the latest manifest and ignore uncommitted editions left by interrupted runs.
Each output directory supports a single writer at a time, and nothing is ever deleted.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from yearloom.functions.columns import quote_identifier
from yearloom.sources.filesystem import Folder
from yearloom.sources.layouts import BucketedLayout, Layout, read_bucketed

_MANIFEST = "_manifest.json"
_CLAIM_MARKER = "_started"


@dataclass
class Edition:
    """A committed snapshot of an output directory: its tables and job metadata (``notes``)."""

    spark: SparkSession
    root: str
    number: str = ""
    parts: dict[str, list[str]] = field(default_factory=dict)
    schemas: dict[str, dict] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    def has(self, name: str) -> bool:
        """Return whether the edition contains the named table or directory."""
        return name in self.parts

    def paths(self, name: str) -> list[str]:
        """Return the directories that make up a table, oldest first."""
        if not self.has(name):
            raise FileNotFoundError(f"no {name!r} has been published in {self.root}")
        return [f"{self.root}/{part}" for part in self.parts[name]]

    def path(self, name: str) -> str:
        """Return the directory of an export, a model or a single-part table."""
        (single_path,) = self.paths(name)
        return single_path

    def read(self, name: str) -> DataFrame:
        """Read all stored rows of a table using the schema it was written with."""
        paths = self.paths(name)
        schema = StructType.fromJson(self.schemas[name])
        stored_df = self.spark.read.schema(schema).parquet(*paths)
        return stored_df.selectExpr(*map(quote_identifier, schema.names))


@dataclass
class Draft(Edition):
    """An uncommitted edition. Unmodified tables carry over from the previous edition."""

    _writes: Counter = field(default_factory=Counter)

    def folder(self, name: str) -> str:
        """Allocate a path for the caller to write the new content of ``name``, in any format."""
        self._writes[name] += 1
        suffix = "" if self._writes[name] == 1 else f"-{self._writes[name]}"
        self.parts[name] = [f"{self.number}/{name}{suffix}"]
        return self.path(name)

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        layout: Layout | None = None,
    ) -> DataFrame:
        """Replace a table's contents and return the table read back from storage."""
        if layout:
            layout.write(df, self.folder(name))
        else:
            df.write.parquet(self.folder(name), partitionBy=partition_by)
        self.schemas[name] = df.schema.jsonValue()
        return self.read(name)

    def append(
        self, name: str, df: DataFrame, layout: Layout | None = None
    ) -> DataFrame:
        """Append rows without rewriting the table and return them read back from storage."""
        existing_parts = self.parts.get(name, [])
        appended_df = self.replace(name, df, layout=layout)
        self.parts[name] = [*existing_parts, *self.parts[name]]
        return appended_df


class OutputFolder:
    """Manages the editions in a job's output directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def current(self) -> Edition:
        """Return the latest committed edition, or an empty edition if there is none."""
        return self._newest_complete(self._numbers())

    @contextmanager
    def publish(self, after: Draft | None = None, /, **notes) -> Iterator[Draft]:
        """Yield a draft edition and commit it only if the block exits without an error.

        The output directory is listed once. To skip the listing, pass the edition that the job
        just committed as ``after``.
        """
        known_numbers = [after.number] if after else self._numbers()
        base = self._newest_complete(known_numbers)
        next_numbers = map(
            "{:08d}".format, count(max(map(int, known_numbers), default=0) + 1)
        )
        number = next(next_numbers)
        self._folder.create_text(f"{number}/{_CLAIM_MARKER}", "")
        draft = Draft(
            self._spark, base.root, number, base.parts, base.schemas, base.notes | notes
        )
        yield draft
        concurrent_numbers = takewhile(self._folder.has, next_numbers)
        if (
            self._newest_complete([*known_numbers, *concurrent_numbers]).number
            != base.number
        ):
            raise RuntimeError(f"another job published to {base.root} in the meantime")
        manifest = {
            "parts": draft.parts,
            "schemas": draft.schemas,
            "notes": draft.notes,
        }
        self._folder.publish_text(f"{number}/{_MANIFEST}", json.dumps(manifest))

    def superseded(self) -> list[str]:
        """Return paths of older editions that the current one no longer references, for cleanup."""
        current = self.current()
        in_use = {
            part.partition("/")[0] for parts in current.parts.values() for part in parts
        }
        unused = [n for n in self._numbers() if n < current.number and n not in in_use]
        return [f"{current.root}/{number}" for number in unused]

    def _newest_complete(self, numbers: list[str]) -> Edition:
        for number in reversed(numbers):
            if self._folder.has(f"{number}/{_MANIFEST}"):
                manifest = json.loads(self._folder.read_text(f"{number}/{_MANIFEST}"))
                return Edition(self._spark, self._folder.path, number, **manifest)
        return Edition(self._spark, self._folder.path)

    def _numbers(self) -> list[str]:
        return sorted(
            name for name in self._folder.names() if len(name) == 8 and name.isdigit()
        )


def store_table(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Atomically replace a single table and return it read back from storage."""
    with OutputFolder(df.sparkSession, output_dir).publish() as draft:
        return draft.replace(name, df)


@dataclass(frozen=True)
class MergedTable:
    """A keyed merge-on-read table whose upsert cost scales with batch size, not table size.

    ``merge`` reduces the rows to one per key and must give the same result regardless of
    batching. Each batch is appended as a new part and merged at read time. Once there are
    ``max_parts`` parts, the newer ones are compacted. If ``layout`` buckets by a subset of the
    keys, the parts are merged without a shuffle.
    """

    name: str
    merge: Callable[[DataFrame], DataFrame]
    max_parts: int = 16
    layout: Layout | None = None

    def read(self, edition: Edition) -> DataFrame:
        """Read the table, merged to one row per key."""
        paths = edition.paths(self.name)
        if isinstance(self.layout, BucketedLayout):
            df = reduce(
                DataFrame.union, (read_bucketed(edition.spark, path) for path in paths)
            )
        else:
            df = edition.read(self.name)
        return df if len(paths) == 1 else self.merge(df)

    def upsert(self, draft: Draft, batch_df: DataFrame) -> DataFrame:
        """Upsert a batch with one row per key and return the batch read back from storage."""
        if len(draft.parts.get(self.name, [])) >= self.max_parts:
            self._compact_newer_parts(draft)
        return draft.append(self.name, batch_df, self.layout)

    def _compact_newer_parts(self, draft: Draft) -> None:
        """Compact the table, skipping leading parts that exceed all later ones in combined size."""
        parts = draft.parts[self.name]
        sizes = list(map(Folder(draft.spark, draft.root).size, parts))
        start = 0
        while start < len(parts) - 2 and sizes[start] > sum(sizes[start + 1 :]):
            start += 1
        draft.parts[self.name] = parts[start:]
        self.compact(draft)
        draft.parts[self.name] = [*parts[:start], *draft.parts[self.name]]

    def compact(self, draft: Draft) -> DataFrame:
        """Compact the table into a single Parquet directory, if needed, and return it."""
        df = self.read(draft)
        is_compacted = len(draft.paths(self.name)) == 1
        return df if is_compacted else draft.replace(self.name, df, layout=self.layout)
