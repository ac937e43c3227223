"""Validate input data against row-level rules and a unique key before downstream processing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when

from yearloom.functions.columns import column, make_unique_names
from yearloom.operators.joins import content_hash, salted_join
from yearloom.sources.outputs import OutputFolder
from yearloom.sources.scratch import store

NULL_KEY = "null_key"
DUPLICATE_KEY = "shared_key"
QUARANTINE = "quarantine"


class ConstraintViolationError(ValueError):
    """Raised when a source violates its constraints. ``faults`` counts invalid rows per reason."""

    def __init__(self, source: str, faults: Mapping[str, int]):
        summary = ", ".join(f"{reason}: {count}" for reason, count in faults.items())
        super().__init__(f"{source} is refused for its bad rows ({summary})")
        self.faults = dict(faults)


@dataclass(frozen=True)
class ValidationResult:
    """The materialized input ``rows``, and the ``bad_rows`` with an added ``reason`` column.

    If the input already has a column with that name, the added column is named ``reason_``.
    """

    rows: DataFrame
    bad_rows: DataFrame
    n_rows: int
    n_merged: int
    faults: Mapping[str, int]

    def admit(self, source: str, output: OutputFolder | None = None) -> DataFrame:
        """Return the rows if all are valid; otherwise raise :class:`ConstraintViolationError`.

        If ``output`` is given, invalid rows are published to its ``quarantine`` table before
        raising. Its other tables are left unchanged.
        """
        if not self.faults:
            return self.rows
        if output is not None:
            with output.publish(
                refused={"source": source, "faults": self.faults}
            ) as draft:
                draft.replace(QUARANTINE, self.bad_rows)
        raise ConstraintViolationError(source, self.faults)


def validate_rows(
    df: DataFrame, rules: Mapping[str, Column] | None = None, key: Sequence[str] = ()
) -> ValidationResult:
    """Materialize the input and count its invalid rows in the same pass.

    ``rules`` maps each reason to a predicate matching invalid rows; the first match sets the reason.
    With a ``key``, identical rows are first deduplicated using null-safe equality. A remaining row
    is also invalid if any key column is null or its key is duplicated (found in one aggregation).
    """
    columns, rules = list(map(column, df.columns)), dict(rules or {})
    count_col, reason_col = make_unique_names(df.columns, "copies", "reason")
    if key:
        rules[NULL_KEY] = reduce(Column.__or__, (column(name).isNull() for name in key))
        counted = df.groupBy(*columns).agg(F.count("*").alias(count_col))
    else:
        counted = df.withColumn(count_col, lit(1))
    reason_exprs = (when(condition, reason) for reason, condition in rules.items())
    flagged = counted.withColumn(reason_col, coalesce(*reason_exprs, lit("")))
    observation = Observation()
    metrics = (
        F.count("*").alias("n_rows"),
        coalesce(F.sum(col(count_col) - 1), lit(0)).alias("n_merged"),
        *(
            count_if(col(reason_col) == reason).alias(f"is_{reason}")
            for reason in rules
        ),
    )
    stored = store(flagged.observe(observation, *metrics), "delivery")
    violation_counts = {reason: observation.get[f"is_{reason}"] for reason in rules}
    is_valid = col(reason_col) == ""
    invalid = stored.filter(~is_valid)
    if key:
        duplicates, violation_counts[DUPLICATE_KEY] = _find_duplicate_key_rows(
            stored.filter(~rules[NULL_KEY]), key, is_valid
        )
        invalid = invalid.union(duplicates.withColumn(reason_col, lit(DUPLICATE_KEY)))
    return ValidationResult(
        stored.select(*columns),
        invalid.select(*columns, reason_col),
        observation.get["n_rows"],
        observation.get["n_merged"],
        {reason: count for reason, count in violation_counts.items() if count},
    )


def _find_duplicate_key_rows(
    df: DataFrame, key: Sequence[str], is_valid: Column
) -> tuple[DataFrame, int]:
    """Return the otherwise valid rows that have a duplicate key, and their count."""
    key_col, hash_col = make_unique_names(df.columns, "_key", "_row")
    keyed = df.withColumns(
        {key_col: struct(*map(column, key)), hash_col: content_hash(df)}
    )
    key_counts = keyed.groupBy(key_col).agg(
        F.count("*").alias("n"), count_if(is_valid).alias("good")
    )
    duplicate_keys = key_counts.filter("n > 1")
    duplicates = salted_join(
        keyed.filter(is_valid), duplicate_keys.select(key_col), [key_col], hash_col
    )
    return (
        duplicates.drop(key_col, hash_col),
        duplicate_keys.agg(F.sum("good")).first()[0] or 0,
    )
