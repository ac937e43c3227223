"""Regex-free pre-tokenization for byte-level BPE.

Pre-tokens are the matches of ``SPLIT_PATTERN``. Each code point is mapped to a character class, and
a small finite automaton reads the classes to find pre-token boundaries. Each class defines a state
transition function, and function composition is associative, so a vectorised prefix scan of
logarithmic depth gives the state at every position.
"""

from __future__ import annotations

from enum import IntEnum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from yearloom.llm.arrays import pack_bytes, unpack_bytes

# Reference regex equivalent to the automaton. Only used in tests.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Suffixes that form a single pre-token with a preceding apostrophe.
_CONTRACTION_SUFFIXES = ("s", "t", "re", "ve", "m", "ll", "d")
# The code points with Unicode's White_Space property.
_WHITE_SPACE = [
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
]

# Character classes. The last four use lookahead: LAST_SPACE and LAST_WHITE are whitespace followed
# by non-whitespace; QUOTE_1 and QUOTE_2 are apostrophes before a one- or two-letter suffix.
LETTER, NUMBER, OTHER, WHITE, LAST_SPACE, LAST_WHITE, QUOTE_1, QUOTE_2 = range(8)
# Offset added to the class of a text's first code point, which starts a pre-token in any state.
FIRST = 8

_State = IntEnum(
    "_State", "DONE LETTERS NUMBERS OTHERS WHITES SPACE ONE_LEFT TWO_LEFT", start=0
)

# The state after the first code point of a pre-token, by character class.
_START_STATES = {
    LETTER: _State.LETTERS,
    NUMBER: _State.NUMBERS,
    OTHER: _State.OTHERS,
    WHITE: _State.WHITES,
    LAST_SPACE: _State.SPACE,
    LAST_WHITE: _State.DONE,
    QUOTE_1: _State.ONE_LEFT,
    QUOTE_2: _State.TWO_LEFT,
}
# Transitions that continue the current pre-token. Any other transition starts a new one.
_CONTINUATION_TRANSITIONS = {
    **{(state, LETTER): _State.LETTERS for state in (_State.SPACE, _State.LETTERS)},
    **{(state, NUMBER): _State.NUMBERS for state in (_State.SPACE, _State.NUMBERS)},
    **{
        (state, class_id): _State.OTHERS
        for state in (_State.SPACE, _State.OTHERS)
        for class_id in (OTHER, QUOTE_1, QUOTE_2)
    },
    (_State.WHITES, WHITE): _State.WHITES,
    (_State.TWO_LEFT, LETTER): _State.ONE_LEFT,
    (_State.ONE_LEFT, LETTER): _State.DONE,
}


class PreTokenizer:
    """A table-driven pre-tokenizer, created by :func:`build_pretokenizer`.

    Transition functions have integer ids. ``function_of`` maps a character class to its function,
    ``composed[f, g]`` is ``f`` followed by ``g``, and ``begins[f, class_id]`` indicates whether a
    code point of that class starts a pre-token after a prefix whose transitions compose to ``f``.
    """

    def __init__(self, class_of, function_of, composed, begins):
        self.class_of = class_of
        self.function_of = function_of
        self.composed, self.begins = composed, begins

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all pre-tokens as byte slices, and the offsets of each text's pre-tokens."""
        data, text_bounds = unpack_bytes(texts)
        byte_offsets = _code_point_offsets(data)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        classes = self._classify(
            code_points, np.searchsorted(byte_offsets, text_bounds)
        )
        prefixes = self._scan(self.function_of.take(classes))
        is_start = np.ones(len(code_points), bool)
        is_start[1:] = self.begins[prefixes[:-1], classes[1:]]
        pretoken_bounds = np.append(byte_offsets[is_start], len(data))
        return pack_bytes(data, pretoken_bounds), np.searchsorted(
            pretoken_bounds, text_bounds
        )

    def _classify(self, code_points: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        classes = self.class_of.take(code_points)
        # Lookahead must not cross into the next text or run past the last one.
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[text_bounds] = True
        is_whitespace = classes == WHITE
        run_ends = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
        )
        classes[run_ends] = np.where(
            code_points[run_ends] == ord(" "), LAST_SPACE, LAST_WHITE
        )
        apostrophes = np.flatnonzero(code_points == ord("'"))
        for suffix in _CONTRACTION_SUFFIXES:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            classes[matches] = QUOTE_1 if len(suffix) == 1 else QUOTE_2
        classes[is_boundary[:-1]] += FIRST
        return classes

    def _scan(self, functions: np.ndarray) -> np.ndarray:
        """Compute an inclusive prefix scan: compose adjacent pairs, recurse, then fill the gaps."""
        if len(functions) < 2:
            return functions
        prefixes = functions.copy()
        prefixes[1::2] = self._scan(self.composed[functions[:-1:2], functions[1::2]])
        prefixes[2::2] = self.composed[prefixes[1:-1:2], functions[2::2]]
        return prefixes


def build_pretokenizer() -> PreTokenizer:
    """Enumerate all reachable transition functions and build the automaton's lookup tables."""
    class_ids = range(2 * FIRST)
    transitions = [
        tuple(
            _CONTINUATION_TRANSITIONS.get(
                (state, class_id), _START_STATES[class_id % FIRST]
            )
            for state in _State
        )
        for class_id in class_ids
    ]

    def compose(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)

    functions = list(dict.fromkeys(transitions))
    while new_functions := {
        compose(f, g) for f in functions for g in transitions
    } - set(functions):
        functions += sorted(new_functions)
    function_ids = {function: index for index, function in enumerate(functions)}
    return PreTokenizer(
        class_of=_code_point_classes(),
        function_of=np.array(
            [function_ids[transition] for transition in transitions], np.uint8
        ),
        composed=np.array(
            [[function_ids[compose(f, g)] for g in functions] for f in functions],
            np.uint8,
        ),
        begins=np.array(
            [
                [
                    (f[_State.DONE], class_id) not in _CONTINUATION_TRANSITIONS
                    for class_id in class_ids
                ]
                for f in functions
            ]
        ),
    )


def _code_point_offsets(data: np.ndarray) -> np.ndarray:
    """Return the byte offset of each code point in UTF-8 data."""
    return np.flatnonzero(data & 0xC0 != 0x80)


def _code_point_classes() -> np.ndarray:
    """Classify every code point using Arrow, whose Unicode tables are newer than Python's."""
    code_points = np.concatenate(
        [np.arange(0xD800), np.arange(0xE000, 0x110000)]
    ).astype("<u4")
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    characters = pack_bytes(data, np.append(_code_point_offsets(data), len(data))).cast(
        pa.string()
    )
    classes = np.full(0x110000, OTHER, np.uint8)
    classes[
        code_points[pc.utf8_is_alpha(characters).to_numpy(zero_copy_only=False)]
    ] = LETTER
    classes[
        code_points[pc.utf8_is_numeric(characters).to_numpy(zero_copy_only=False)]
    ] = NUMBER
    classes[_WHITE_SPACE] = WHITE
    return classes
