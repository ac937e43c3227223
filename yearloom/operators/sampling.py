"""Deterministic sampling that is independent of row order and partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from yearloom.operators.ordering import number_rows_per_group


def stratified_sample(
    df: DataFrame, stratum_col: str, key: str, interval: int, seed: int = 0
) -> DataFrame:
    """Sample exactly ``ceil(n / interval)`` rows from each stratum of ``n`` rows.

    Rows are ordered by a seeded hash of their unique key, so each is equally likely to be selected.
    """
    hash_order = [xxhash64(lit(seed), key), key]
    numbered = number_rows_per_group(
        df, [stratum_col], hash_order, "_draw", size="_units"
    )
    return numbered.filter(f"(_draw - 1) * {interval} < _units").drop("_draw", "_units")
