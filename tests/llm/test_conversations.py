"""Check the conversation trie and repair against reference implementations on synthetic turns."""

import hashlib
import math
import random
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    sort_array,
)

from tests.llm import plain_conversations as plain
from tests.llm.plain_conversations import (
    EDGE_CASE_TURNS,
    TURNS_SCHEMA,
    make_random_turns,
)
from tests.support import sort_nulls_last, rows, temporary_settings
from yearloom.llm import conversation_repair
from yearloom.llm.conversation_repair import min_cost_edits, plan_repairs
from yearloom.llm.conversation_trie import (
    LAYER_TURNS,
    build_trie,
    locate_exits,
    two_fattest,
)
from yearloom.llm.conversations import ordered_sha256_by_key

TRIE_STATS_COLUMNS = (
    "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens".split()
)
PASSTHROUGH_COLUMNS = "node depth words content opening position conversation fault count origin a.b".split()


def make_branching_turns():
    """Generate conversations that branch off or end along a long common prefix, with duplicates."""
    rng, turns = random.Random(1), []
    for conv_id in range(150):
        texts = ["On the trunk."] * rng.randint(1, 21) + rng.choices(
            "ab", k=rng.randint(0, 3)
        )
        turns += [(conv_id, turn, "user", text) for turn, text in enumerate(texts)]
    return turns


def assert_trie_matches_reference(trie, turns, empty_conv_ids=()):
    messages = {
        c: [t[1:] for t in conv_turns]
        for c, conv_turns in plain.group_by_conversation(turns).items()
    }
    ends = (
        trie.ends()
        .groupBy("node")
        .agg(sort_array(collect_list("conv_id")).alias("ends"))
    )
    actual = (
        trie.nodes()
        .join(ends, "node", "left")
        .select(*TRIE_STATS_COLUMNS, coalesce("ends", array()))
    )
    assert rows(actual) == sort_nulls_last(
        plain.trie_nodes(dict.fromkeys(empty_conv_ids, []) | messages)
    )


@pytest.mark.parametrize(
    "turns, growth, layer_turns",
    [
        (make_branching_turns(), 10, 256),
        (make_branching_turns(), 999, 5),
        (make_random_turns(0, 400, 6), 9, 3),
    ],
)
def test_trie_matches_reference_across_growth_and_layer_settings(
    table, turns, growth, layer_turns
):
    trie = build_trie(
        table(TURNS_SCHEMA, turns).repartition(3),
        growth=growth,
        layer_turns=layer_turns,
    )
    assert_trie_matches_reference(trie, turns)


def test_trie_handles_edge_case_turns_and_extra_columns(table):
    turns = table(TURNS_SCHEMA, EDGE_CASE_TURNS).withColumns(
        {name: lit("own") for name in PASSTHROUGH_COLUMNS}
    )
    conversations = table("conv_id long", [(1,), (77,), (77,), (78,), (None,)])
    assert_trie_matches_reference(
        build_trie(turns, conversations, growth=4, layer_turns=1),
        EDGE_CASE_TURNS,
        [77, 78],
    )


@pytest.mark.parametrize("turnless", [[], [5, 6]])
def test_trie_without_turns_has_at_most_a_root_node(table, turnless):
    trie = build_trie(
        table(TURNS_SCHEMA, []), table("conv_id long", [(c,) for c in turnless])
    )
    assert_trie_matches_reference(trie, [], turnless)


def test_compacts_edges_and_finds_longest_prefix_for_new_conversations(table):
    def make_trie(*sequences):
        turns = [
            (c, t, "user", x)
            for c, sequence in enumerate(sequences)
            for t, x in enumerate(sequence)
        ]
        return build_trie(table(TURNS_SCHEMA, turns))

    edges = make_trie("abcdefgh", "abcdefxy", "abq").edges
    spans = rows(edges.selectExpr("top", "top + size(prefixes) - 1", "is_inner"))
    assert spans == [
        (0, 2, True),
        (2, 3, False),
        (2, 6, True),
        (6, 8, False),
        (6, 8, False),
    ]
    new_paths = make_trie("z", "a", "abcdz", "abcdef", "abcdefxyz", "abqq").paths
    exits = locate_exits(new_paths.select("conv_id", "node", "prefixes"), edges)
    actual = [row[1:] for row in rows(exits, "conv_id", "low", "reached")]
    assert actual == [(0, 0), (0, 1), (2, 4), (6, 6), (6, 8), (2, 3)]


def test_two_fattest_returns_number_with_most_trailing_zeros(table):
    pairs = table("low int, high int", [(a, b) for b in range(1, 70) for a in range(b)])
    for low, high, actual in pairs.select("*", two_fattest("low", "high")).collect():
        assert actual == max(
            range(low + 1, high + 1), key=lambda number: number & -number
        )


def compute_edit_script(initials, faults):
    edits = list(min_cost_edits(initials, faults))
    output_roles = "".join(state for edit, _, _, state in edits if edit != "D")
    return (
        sum(cost for _, cost, _, _ in edits),
        "".join(edit for edit, *_ in edits),
        output_roles,
    )


def test_min_cost_edits_match_brute_force():
    turn_types = list(product("sua?", "-tb"))
    rng = random.Random(0)
    all_short_cases = (
        turns for size in range(4) for turns in product(turn_types, repeat=size)
    )
    random_long_cases = (
        rng.choices(turn_types, k=rng.randint(4, 40)) for _ in range(150)
    )
    for turns in (*all_short_cases, *random_long_cases):
        initials, faults = ("".join(turn[field] for turn in turns) for field in (0, 1))
        assert compute_edit_script(initials, faults) == plain.brute_force_edit_script(
            initials, faults
        )


def test_keeps_only_checkpoints_and_one_block_of_costs_in_memory(monkeypatch):
    class TrackedCosts(dict):
        alive = most = 0

        def __init__(self, costs):
            super().__init__(costs)
            TrackedCosts.alive += 1
            TrackedCosts.most = max(TrackedCosts.most, TrackedCosts.alive)

        def __del__(self):
            TrackedCosts.alive -= 1

    original_with_insertions = conversation_repair._with_insertions
    monkeypatch.setattr(
        conversation_repair,
        "_with_insertions",
        lambda c: TrackedCosts(original_with_insertions(c)),
    )
    assert compute_edit_script("uua" * 3_000, "-" * 9_000)[:2] == (
        6_000,
        "KIKK" * 3_000,
    )
    assert TrackedCosts.most <= 3 * math.isqrt(9_000) + 6


@pytest.mark.parametrize(
    "turns",
    [
        EDGE_CASE_TURNS,
        make_random_turns(2, 300, 9, ["", "cut", *(f"{n}." for n in range(9))]),
        [],
    ],
)
def test_repairs_match_reference(table, turns):
    input_df = table(TURNS_SCHEMA, turns).withColumns(
        {name: lit("own") for name in PASSTHROUGH_COLUMNS}
    )
    repairs = plan_repairs(input_df.repartition(3))
    expected = {
        c: plain.repair(conv_turns)
        for c, conv_turns in plain.group_by_conversation(turns).items()
    }
    assert rows(repairs.report()) == sort_nulls_last(
        (c, *report) for c, (report, _) in expected.items()
    )
    assert rows(
        repairs.repaired_turns(), "conv_id", "turn", "role", "text"
    ) == sort_nulls_last(
        (c, turn, *message)
        for c, (_, conv_turns) in expected.items()
        for turn, message in enumerate(conv_turns)
    )


def test_repair_matches_worked_example(table):
    turns = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 2, "user", "Hello?"),
        (1, 4, "tool", "Hi!"),
        (1, 5, "user", "Bye."),
        (1, 6, "user", "For now."),
        (1, 7, "assistant", "See you"),
    ]
    repairs = plan_repairs(table(TURNS_SCHEMA, turns))
    assert rows(repairs.report()) == [(1, 1, 0, 1, 1, 4, 8, "KKDRKIKK")]
    assert rows(repairs.repaired_turns().drop("conv_id")) == [
        (0, "system", "Be brief.", "K", 0),
        (1, "user", "Hello?", "K", 1),
        (2, "assistant", "Hi!", "R", 4),
        (3, "user", "Bye.", "K", 5),
        (4, "assistant", "", "I", None),
        (5, "user", "For now.", "K", 6),
        (6, "assistant", "See you", "K", 7),
    ]


def test_handles_skewed_conversation_lengths(spark):
    turns = spark.range(30_000).selectExpr(
        "IF(id < 20000, 0, id DIV 2) AS conv_id",
        "id AS turn",
        "IF(id % 2 = 0, 'user', 'assistant') AS role",
        "id % 20000 || '.' AS text",
    )
    repairs = plan_repairs(turns)
    assert set(rows(repairs.report(), "cost", "audit")) == {
        (0, "KK"),
        (0, "K" * 20_000),
    }
    assert (
        repairs.repaired_turns().filter("conv_id = 0 AND turn = original_turn").count()
        == 20_000
    )
    aggregates = count("*"), F.max("depth"), F.max("saved_tokens")
    trie = build_trie(turns, growth=100)
    assert trie.nodes().agg(*aggregates).first() == (29_999, 20_000, 2)
    assert trie.layers.agg(F.max(F.size("prefixes"))).first()[0] == LAYER_TURNS + 1


def test_digests_accumulate_across_arrow_batches(spark, table):
    records = [
        (key, position, f"é{position}")
        for key in (None, 1, 2)
        for position in range(25)
    ]
    input_df = table(
        "key int, place int, text string", [*records, (2, 99, None)]
    ).repartition(4)
    expected = hashlib.sha256(
        ", ".join(f"é{position}" for position in range(25)).encode()
    ).hexdigest()
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        actual = rows(
            ordered_sha256_by_key(input_df, "key", "place", col("text"), ", ")
        )
    assert actual == [(1, expected), (2, expected), (None, expected)]
