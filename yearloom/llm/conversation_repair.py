"""Repair conversations with the minimum-cost edits that make user and assistant turns alternate.

A valid conversation is empty, or an optional system turn followed by user/assistant turn pairs.
Roles are identified by their first letter. Faults are detected on hashes, in stages that can
partition a conversation of any size. Only two characters per turn are then collected for a dynamic
programme that checkpoints its costs every sqrt(n) turns. Texts are shuffled once, to apply edits.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    btrim,
    col,
    collect_list,
    count_if,
    expr,
    length,
    lit,
    regexp_count,
    sort_array,
    struct,
    substring,
)

from yearloom.llm.arrays import pack_lists, make_struct_array
from yearloom.llm.conversations import TURN_ORDER, normalize_turns, turn_marks
from yearloom.llm.corpus import with_struct_fields
from yearloom.llm.words import WHITESPACE
from yearloom.operators.ordering import number_rows_per_group
from yearloom.sources.scratch import store

# Edits are encoded by their first letter: Keep, Rerole (reassign the role), Delete and Insert.
COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
TRUNCATION_COST = 1
FAULTS = ("blank", "duplicate", "truncated")

# Valid next roles by state (the last turn's role initial). Rerole and Insert use the first one.
_FOLLOWERS = {"": "us", "s": "u", "u": "a", "a": "u"}
_TURNS_PER_PART = 4_096

# Minimum remaining cost from each state.
Costs = dict[str, float]


@dataclass(frozen=True)
class RepairPlans:
    """Materialised repair ``plans`` for ``turns``, and the turn metadata (``marks``) they use."""

    turns: DataFrame
    marks: DataFrame
    plans: DataFrame

    def report(self) -> DataFrame:
        """Return each conversation's fault counts, repair ``cost`` and edit script (``audit``).

        ``gaps`` counts missing turn numbers and ``illegal`` counts invalid role transitions between
        adjacent turns. Each ``FAULTS`` column counts the turns that have it as their first fault.
        """
        return self.plans.select("conv_id", "gaps", *FAULTS, "illegal", "cost", "audit")

    def repaired_turns(self) -> DataFrame:
        """Apply the repair plans and return the resulting turns, renumbered from 0.

        The columns are ``conv_id``, ``turn``, ``role``, ``text``, ``edit`` and ``original_turn``.
        Inserted turns have empty text. A conversation whose turns are all deleted has no rows.
        """
        # A valid conversation ends with the assistant, so roles alternate backwards from the end.
        role_expr = "IF((n_turns - place) % 2 = 0, 'user', 'assistant')"
        steps = self.plans.selectExpr(
            "conversation",
            "size(steps) AS n_turns",
            "posexplode(steps) AS (place, step)",
        ).selectExpr("*", "step DIV 128 AS position", "char(step % 128) AS edit")
        source_keys = self.marks.select("conversation", "position", _source_turn_key())
        # Force a sort-merge join: Spark underestimates the exploded plans and might broadcast them.
        retained = steps.filter("edit != 'I'").join(
            source_keys.hint("merge"), ["conversation", "position"]
        )
        # At most one of any identical rows is retained, so deduplicate before the shuffle.
        texts = normalize_turns(self.turns).select(_source_turn_key(), "role", "text")
        with_text = texts.dropDuplicates(["origin"]).join(
            retained.hint("merge"), "origin"
        )
        return with_text.unionByName(
            steps.filter("edit = 'I'"), allowMissingColumns=True
        ).selectExpr(
            "conversation.conv_id",
            "bigint(place) AS turn",
            f"IF(edit = 'K', role, {role_expr}) AS role",
            "coalesce(text, '') AS text",
            "edit",
            "origin.turn AS original_turn",
        )


def _source_turn_key() -> Column:
    return struct("conv_id", "turn", "content").alias("origin")


def plan_repairs(turns: DataFrame) -> RepairPlans:
    """Detect each conversation's faults and compute its :func:`min_cost_edits`.

    A turn is *blank* if it has only whitespace, else a *duplicate* if an earlier turn has the same
    role and text, else *truncated* unless it ends in '.', '!' or '?'. Repeated rows therefore count
    as duplicates. See :mod:`yearloom.llm.conversations` for how nulls, ties and extra columns are
    handled.
    """
    turn_metadata = store(_classify_turns(turns), "turn-marks")
    chunks = turn_metadata.groupBy(
        "conversation", expr(f"position DIV {_TURNS_PER_PART} AS part")
    ).agg(
        _concat_ordered("position", "initial").alias("initials"),
        _concat_ordered("position", "fault").alias("faults"),
        *(count_if(col("fault") == fault[0]).alias(fault) for fault in FAULTS),
    )
    conversations = chunks.groupBy("conversation").agg(
        *(_concat_ordered("part", name).alias(name) for name in ("initials", "faults")),
        *(F.sum(fault).alias(fault) for fault in FAULTS),
    )
    gap_count_expr = "try_cast(decimal(0) + max(turn) - min(turn) + 1 - count(DISTINCT turn) AS bigint)"
    gaps = turn_metadata.groupBy("conversation").agg(
        expr(f"IF(count(turn) = 0, 0, {gap_count_expr}) AS gaps")
    )
    transition_pattern = "|".join(
        f"{role}(?={next_role})" for role, next_role in _FOLLOWERS.items() if role
    )
    illegal_count = (
        length("initials") - 1 - regexp_count("initials", lit(transition_pattern))
    )
    summary = conversations.join(gaps.hint("merge"), "conversation").select(
        "conversation.conv_id", "*", illegal_count.cast("long").alias("illegal")
    )
    plans = with_struct_fields(summary, _build_repair_plan("initials", "faults"))
    return RepairPlans(
        turns, turn_metadata, store(plans.drop("initials", "faults"), "repair-plans")
    )


def _classify_turns(turns: DataFrame) -> DataFrame:
    """Return each turn's 1-based ``position``, role ``initial`` and one-letter ``fault`` code."""
    last_character = substring(btrim("text", lit(WHITESPACE)), -1, 1).alias("ending")
    # Sorting scans its input twice, so materialise the metadata to avoid rereading the texts.
    turn_metadata = store(turn_marks(turns, last_character), "turns")
    numbered = number_rows_per_group(turn_metadata, ["conv_id"], TURN_ORDER, "position")
    numbered = numbered.withColumn("conversation", struct("conv_id"))
    first_seen = numbered.groupBy("conversation", "content").agg(
        F.min("position").alias("position")
    )
    first_seen = first_seen.select(
        "conversation", "position", lit(True).alias("is_first")
    )
    return numbered.join(
        first_seen.hint("merge"), ["conversation", "position"], "left"
    ).selectExpr(
        "conversation",
        "conv_id",
        "position",
        "turn",
        "content",
        "IF(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), '?') AS initial",
        """CASE WHEN ending = '' THEN 'b' WHEN is_first IS NULL THEN 'd'
                WHEN ending IN ('.', '!', '?') THEN '-' ELSE 't' END AS fault""",
    )


def _concat_ordered(order: str, text: str) -> Column:
    return array_join(sort_array(collect_list(struct(order, text)))[text], "")


def _build_repair_plan(initials: str, faults: str) -> Column:
    """Build a struct of ``cost``, ``audit`` and ``steps``, with one step per repaired turn.

    A step is encoded as 128 times the turn's source position, plus the ASCII code of its edit.
    """

    def plan_batch(initials: pa.Array, faults: pa.Array) -> pa.Array:
        costs = array("q")
        audits = []
        steps = array("q")
        offsets = [0]
        for conversation in zip(initials.to_pylist(), faults.to_pylist()):
            total_cost, audit = 0, bytearray()
            for edit, edit_cost, n_consumed, _ in min_cost_edits(*conversation):
                total_cost += edit_cost
                audit.append(ord(edit))
                if edit != "D":
                    steps.append(128 * (n_consumed + 1) + ord(edit))
            costs.append(total_cost)
            audits.append(audit.decode())
            offsets.append(len(steps))
        return make_struct_array(
            cost=np.asarray(costs),
            audit=pa.array(audits, pa.string()),
            steps=pack_lists(np.asarray(steps), offsets),
        )

    return arrow_udf(plan_batch, "cost long, audit string, steps array<long>")(
        initials, faults
    )


def min_cost_edits(initials: str, faults: str) -> Iterator[tuple[str, int, int, str]]:
    """Yield a minimum-cost edit script as (edit, cost, turns already consumed, next state) tuples.

    Blank and duplicate turns must be deleted, and retaining a truncated turn costs extra. Ties go
    to the lexicographically smallest script: the forward pass takes the first edit whose cost plus
    the remaining cost equals the minimum. Each block's costs are recomputed from the checkpoint at
    its end when the forward pass reaches it.
    """
    block_size = math.isqrt(len(initials)) + 1
    block_starts = range(0, len(initials), block_size)

    def get_block(start: int) -> list[tuple[str, str]]:
        return list(
            zip(
                initials[start : start + block_size], faults[start : start + block_size]
            )
        )

    checkpoints = [_with_insertions({"": 0, "s": math.inf, "u": math.inf, "a": 0})]
    for start in reversed(block_starts[1:]):
        checkpoints.append(_block_costs(get_block(start), checkpoints[-1])[0])

    state = ""
    for start in block_starts:
        turns = get_block(start)
        costs = _block_costs(turns, checkpoints.pop())
        for position, (turn, current_costs, next_costs) in enumerate(
            zip(turns, costs, costs[1:]), start
        ):
            edit = "I"
            while edit == "I":
                insertion = "I", COSTS["I"], _FOLLOWERS[state][0]
                edit, cost, state = min(
                    (edit, cost, next_state)
                    for edit, cost, next_state in (
                        insertion,
                        *_consuming_edits(state, *turn),
                    )
                    if cost + (current_costs if edit == "I" else next_costs)[next_state]
                    == current_costs[state]
                )
                yield edit, cost, position, state
    while state in ("s", "u"):
        state = _FOLLOWERS[state][0]
        yield "I", COSTS["I"], len(initials), state


def _consuming_edits(
    state: str, initial: str, fault: str
) -> Iterator[tuple[str, int, str]]:
    """Yield (edit, cost, next state) for each edit that can consume the turn."""
    yield "D", COSTS["D"], state
    if fault not in "bd":
        truncation_cost = TRUNCATION_COST * (fault == "t")
        yield "R", COSTS["R"] + truncation_cost, _FOLLOWERS[state][0]
        if initial in _FOLLOWERS[state]:
            yield "K", COSTS["K"] + truncation_cost, initial


def _block_costs(turns: Sequence[tuple[str, str]], checkpoint: Costs) -> list[Costs]:
    """Return the remaining costs before each turn of a block, followed by its end checkpoint."""
    costs = [checkpoint]
    for turn in reversed(turns):
        next_costs = costs[-1]
        consuming_costs = {
            state: min(
                cost + next_costs[next_state]
                for _, cost, next_state in _consuming_edits(state, *turn)
            )
            for state in _FOLLOWERS
        }
        costs.append(_with_insertions(consuming_costs))
    return costs[::-1]


def _with_insertions(costs: Costs) -> Costs:
    """Update ``costs`` in place to allow insertions before the next turn.

    Insertions only transition to 'u' or 'a', so those states are updated first.
    """
    for state in ("u", "a", "s", ""):
        costs[state] = min(costs[state], COSTS["I"] + costs[_FOLLOWERS[state][0]])
    return costs
