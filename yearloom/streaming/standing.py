"""Incremental top-k tracking over running totals, without a full scan for every batch."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from yearloom.functions.choices import required_filter
from yearloom.operators.ranking import top_groups


class TopKState(NamedTuple):
    """Exact totals of the top-k keys (``leaders``) and an upper bound (``ceiling``) on the rest."""

    leaders: dict[str, int]
    ceiling: int

    @classmethod
    def of(cls, df: DataFrame, key_col: str, value_col: str, k: int) -> TopKState:
        """Build the state by ranking all keys. Unseen keys start at 0, so the bound is >= 0."""
        top_rows = top_groups(df, key_col, value_col, "total", k + 1).collect()
        return cls(dict(top_rows[:k]), max([0, *(row.total for row in top_rows[k:])]))

    def after(self, deltas_df: DataFrame, key_col: str, value_col: str) -> TopKState:
        """Return the state after applying a batch of deltas with one row per key.

        The upper bound increases by the largest positive delta outside the top k.
        """
        top_key = when(required_filter(key_col, self.leaders), col(key_col)).alias(
            "leader"
        )
        max_deltas = dict(deltas_df.groupBy(top_key).agg(F.max(value_col)).collect())
        totals = {
            key: total + max_deltas.get(key, 0) for key, total in self.leaders.items()
        }
        return TopKState(totals, self.ceiling + max(0, max_deltas.get(None, 0)))

    def holds(self, k: int) -> bool:
        """Return whether ``leaders`` is guaranteed to be the top ``k``. Ties need re-ranking."""
        return len(self.leaders) == k and min(self.leaders.values()) > self.ceiling
