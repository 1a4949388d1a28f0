"""A minimal deterministic finite automaton (DFA) for matching multiple regular expressions against bytes.

Patterns are parsed with Python's regex parser, and each character becomes a position in a Glushkov automaton.
Subset construction converts that to a DFA, and Moore's partition refinement merges equivalent states.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from re import _compiler, _parser
from typing import NamedTuple

import numpy as np

IDLE = 0
MAX_STATES = 200_000

_BYTE_TESTS = (_parser.LITERAL, _parser.NOT_LITERAL, _parser.IN, _parser.ANY)
_LANE_BYTES = 128


class Automaton(NamedTuple):
    """A DFA with next state ``transitions[state, byte_class[byte]]`` and matched-pattern bitmask ``accepts[state]``.

    In the ``IDLE`` state no match is in progress. Byte 255, which never occurs in UTF-8, always resets to ``IDLE``.
    """

    byte_class: np.ndarray
    transitions: np.ndarray
    accepts: np.ndarray

    def run(self, content: np.ndarray) -> np.ndarray:
        """Return the DFA state after each byte.

        The input is split into vectorised lanes, each speculatively starting in ``IDLE``. Lanes that actually
        start mid-match are rescanned until their states converge with the speculative ones.
        """
        classes = self.byte_class.take(content)
        table = self.transitions.ravel()
        n_classes = self.transitions.shape[1]
        lanes = np.resize(
            classes, (-(-len(content) // _LANE_BYTES), _LANE_BYTES)
        ).T.copy()
        states_by_step = np.empty(lanes.shape, np.int32)
        state = np.full(lanes.shape[1], IDLE, np.int32)
        for step, column in enumerate(lanes):
            state = states_by_step[step] = table.take(state * n_classes + column)

        states = states_by_step.T.ravel()[: len(content)]
        path, classes, table = map(memoryview, (states, classes, table))
        for pos in ((np.flatnonzero(state != IDLE) + 1) * _LANE_BYTES).tolist():
            while (
                pos < len(path)
                and (actual_state := table[path[pos - 1] * n_classes + classes[pos]])
                != path[pos]
            ):
                path[pos] = actual_state
                pos += 1
        return states


def compile_patterns(patterns: Sequence[bytes]) -> Automaton:
    """Compile up to 63 patterns into a DFA. Anchors, lookarounds, backreferences and empty matches are rejected."""
    if len(patterns) > 63:
        raise ValueError("one automaton takes at most 63 patterns")
    positions = _Positions()
    parsed = [_parser.parse(pattern) for pattern in patterns]
    fragments = [positions.sequence(nodes, nodes.state.flags) for nodes in parsed]
    if any(fragment.may_be_empty for fragment in fragments):
        raise ValueError("a pattern must not match the empty text")

    class_masks = list(dict.fromkeys(positions.on_byte))
    start_positions = sum(fragment.first for fragment in fragments)
    subsets = [0]
    state_ids = {0: IDLE}
    transitions = []
    for subset in subsets:
        reachable = start_positions
        for position in _iter_set_bits(subset):
            reachable |= positions.follow[position]
        for target in (targets := [reachable & mask for mask in class_masks]):
            if target not in state_ids:
                state_ids[target] = len(subsets)
                subsets.append(target)
        transitions.append([state_ids[target] for target in targets])
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"the patterns need over {MAX_STATES:,} states; use + in place of long counted repeats"
            )

    accepts = [
        sum(bool(subset & fragment.last) << i for i, fragment in enumerate(fragments))
        for subset in subsets
    ]
    byte_class = np.array(
        [class_masks.index(mask) for mask in positions.on_byte], np.uint8
    )
    return _minimise(
        Automaton(
            byte_class, np.array(transitions, np.int32), np.array(accepts, np.int64)
        )
    )


def _minimise(automaton: Automaton) -> Automaton:
    """Merge equivalent states using Moore's partition refinement. ``IDLE`` is kept separate as block 0."""
    byte_class, transitions, accepts = automaton
    partition = np.unique(np.append(-1, accepts[1:]), return_inverse=True)[1].astype(
        np.int32
    )
    while True:
        block_ids: dict[bytes, int] = {}
        signatures = np.column_stack([partition, partition[transitions]])
        refined = np.array(
            [block_ids.setdefault(row.tobytes(), len(block_ids)) for row in signatures],
            np.int32,
        )
        if refined.max() == partition.max():
            representatives = np.unique(refined, return_index=True)[1]
            return Automaton(
                byte_class,
                refined[transitions[representatives]],
                accepts[representatives],
            )
        partition = refined


def _iter_set_bits(bits: int) -> Iterator[int]:
    while bits:
        yield (bits & -bits).bit_length() - 1
        bits &= bits - 1


class _Fragment(NamedTuple):
    """A subpattern with its first and last position sets stored as bitmasks."""

    first: int = 0
    last: int = 0
    may_be_empty: bool = True


class _Positions:
    """Glushkov positions for all patterns, with their ``follow`` sets and the positions matching each byte."""

    def __init__(self) -> None:
        self.follow: list[int] = []
        self.on_byte = [0] * 256

    def sequence(self, nodes: _parser.SubPattern, flags: int) -> _Fragment:
        return self._chained(
            [self._node(opcode, value, flags) for opcode, value in nodes]
        )

    def _node(self, opcode: object, value: object, flags: int) -> _Fragment:
        if opcode in _BYTE_TESTS:
            return self._position(
                _compiler.compile(
                    _parser.SubPattern(_parser.State(), [(opcode, value)]), flags
                )
            )
        if opcode is _parser.SUBPATTERN:
            _, added_flags, removed_flags, nodes = value
            return self.sequence(nodes, (flags | added_flags) & ~removed_flags)
        if opcode is _parser.BRANCH:
            first_masks, last_masks, may_be_empty = zip(
                *(self.sequence(nodes, flags) for nodes in value[1])
            )
            return _Fragment(sum(first_masks), sum(last_masks), any(may_be_empty))
        if opcode in (_parser.MAX_REPEAT, _parser.MIN_REPEAT):
            min_count, max_count, nodes = value
            copies = [
                self.sequence(nodes, flags)
                for _ in range(
                    max(min_count, 1) if max_count is _parser.MAXREPEAT else max_count
                )
            ]
            if max_count is _parser.MAXREPEAT:
                self._connect(copies[-1].last, copies[-1].first)
            return self._chained(
                copies[:min_count]
                + [copy._replace(may_be_empty=True) for copy in copies[min_count:]]
            )
        raise ValueError(f"a finite automaton cannot search for {str(opcode).lower()}")

    def _position(self, byte_pattern: re.Pattern[bytes]) -> _Fragment:
        bit = 1 << len(self.follow)
        self.follow.append(0)
        for (byte,) in byte_pattern.findall(bytes(range(255))):
            self.on_byte[byte] |= bit
        return _Fragment(bit, bit, False)

    def _chained(self, fragments: Sequence[_Fragment]) -> _Fragment:
        combined = _Fragment()
        for fragment in fragments:
            self._connect(combined.last, fragment.first)
            combined = _Fragment(
                combined.first | fragment.first * combined.may_be_empty,
                fragment.last | combined.last * fragment.may_be_empty,
                combined.may_be_empty and fragment.may_be_empty,
            )
        return combined

    def _connect(self, last_mask: int, first_mask: int) -> None:
        for position in _iter_set_bits(last_mask):
            self.follow[position] |= first_mask
