"""Pure Python reference implementations of the conversation operators, and synthetic chat turns."""

import heapq
import random
import re
from collections import defaultdict
from itertools import pairwise

from tests.llm.support import words

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
VALID_ROLES_PATTERN = re.compile("(s?(ua)+)?")
VALID_ROLE_PREFIX_PATTERN = re.compile("s?(ua)*u?")

EDGE_CASE_TURNS = [
    (None, 0, "user", "Without an id."),
    (None, None, None, None),
    (-7, None, "assistant", "Before all."),
    (-7, -3, "user", "日本語のテキスト。"),
    (1, 0, "user", "Twice."),
    (1, 0, "user", "Twice."),
    (1, 0, "user", "Tied."),
    (1, 5, "agent", "Kept for its initial!\r\n"),
    (2, 0, "", " \t\n"),
    (3, 0, "system", "Alone."),
    (4, 0, "a:b", "c."),
    (5, 0, "a", "b:c."),
    (2**62, 0, "user", "long " * 300_000),
]


def make_random_turns(
    seed, n_conversations, max_turns, texts=("Yes.", "no way", "Why not?")
):
    """Generate short conversations from few distinct turns, so that many share a prefix."""
    rng = random.Random(seed)
    roles = ("user", "assistant", "user", "assistant", "system")
    return [
        (conv_id, turn, rng.choice(roles), rng.choice(texts))
        for conv_id in range(n_conversations)
        for turn in range(rng.randint(1, max_turns))
    ]


def group_by_conversation(turns):
    """Map each conversation id to its sorted (turn, role, text) tuples."""
    grouped = defaultdict(list)
    for conv_id, turn, role, text in turns:
        grouped[conv_id].append((turn, role or "", text or ""))
    return {
        c: sorted(conv_turns, key=lambda t: (t[0] is not None, t))
        for c, conv_turns in grouped.items()
    }


def trie_nodes(conversations):
    """Return a row per prefix in ``{conv_id: [(role, text), ...]}``, with the ids ending there."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])].update(turns[depth : depth + 1])
    leaf_counts = defaultdict(int)
    saved_tokens = defaultdict(int)
    for node, ids in ids_by_prefix.items():
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not children[node]
            saved_tokens[node[:depth]] += (
                (len(ids) - 1) * len(words(node[-1][1])) if node else 0
            )

    def sort_non_null_ids(ids):
        return sorted(conv_id for conv_id in ids if conv_id is not None)

    return [
        (
            min(sort_non_null_ids(ids), default=None),
            len(node),
            (
                min(sort_non_null_ids(ids_by_prefix[node[:-1]]), default=None)
                if node
                else None
            ),
            len(ids),
            len(children[node]),
            leaf_counts[node],
            saved_tokens[node],
            sort_non_null_ids(
                conv_id for conv_id in ids if len(conversations[conv_id]) == len(node)
            ),
        )
        for node, ids in ids_by_prefix.items()
    ]


def brute_force_edit_script(initials, faults):
    """Return the cost, edits and resulting role initials of the minimum-cost valid edit script.

    Scripts are searched in order of cost, with ties broken lexicographically.
    """
    heap, visited = [(0, "", 0, "")], set()
    while True:
        cost, script, position, output_roles = heapq.heappop(heap)
        if position == len(initials) and VALID_ROLES_PATTERN.fullmatch(output_roles):
            return cost, script, output_roles
        if (
            position,
            output_roles,
        ) in visited or not VALID_ROLE_PREFIX_PATTERN.fullmatch(output_roles):
            continue
        visited.add((position, output_roles))
        transitions = [(2, "I", 0, role) for role in "ua"]
        if position < len(initials):
            transitions.append((3, "D", 1, ""))
            if faults[position] not in "bd":
                penalty = faults[position] == "t"
                transitions += [
                    (penalty, "K", 1, initials[position]),
                    *((2 + penalty, "R", 1, r) for r in "ua"),
                ]
        for edit_cost, edit, step, role in transitions:
            heapq.heappush(
                heap,
                (cost + edit_cost, script + edit, position + step, output_roles + role),
            )


def repair(turns):
    """Return the report and repaired (role, text) pairs for one conversation's ordered turns."""
    messages = [(role, text) for _, role, text in turns]
    faults = ""
    for position, (role, text) in enumerate(messages):
        if not words(text):
            faults += "b"
        elif (role, text) in messages[:position]:
            faults += "d"
        else:
            faults += "-" if words(text)[-1][-1] in ".!?" else "t"
    initials = "".join(role[:1] or "?" for role, _ in messages)
    turn_numbers = {turn for turn, _, _ in turns if turn is not None}
    n_missing_turns = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_invalid_transitions = sum(
        prev + curr not in ("su", "ua", "au") for prev, curr in pairwise(initials)
    )
    cost, script, output_roles = brute_force_edit_script(initials, faults)
    message_iter, repaired = iter(messages), []
    for edit in script:
        role, text = ("", "") if edit == "I" else next(message_iter)
        if edit in "IR":
            role = "user" if output_roles[len(repaired)] == "u" else "assistant"
        if edit != "D":
            repaired.append((role, text))
    return (
        n_missing_turns,
        *map(faults.count, "bdt"),
        n_invalid_transitions,
        cost,
        script,
    ), repaired
