"""Compile regular expressions into one minimal deterministic finite automaton (DFA) over bytes."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from re import _parser as syntax

import numpy as np

from ledger_spark.llm.texts import PAD

_LANE_BYTES = 250
# Below this many lanes, a scalar loop is faster than vectorized operations.
_MIN_LANES = 32


def _byte_set(opcode, value, flags: int) -> np.ndarray:
    """Return a mask of the bytes matched by a single-character pattern, always excluding ``PAD``."""
    mask = np.zeros(256, bool)
    negated = opcode in (syntax.NOT_LITERAL, syntax.ANY)
    for item_opcode, argument in value if opcode is syntax.IN else [(opcode, value)]:
        match item_opcode:
            case syntax.LITERAL | syntax.NOT_LITERAL:
                mask[argument] = True
            case syntax.RANGE:
                mask[argument[0] : argument[1] + 1] = True
            case syntax.NEGATE:
                negated = True
            case syntax.ANY:
                mask[ord("\n")] = not flags & re.DOTALL
            case _:
                raise ValueError(f"A rule cannot use {item_opcode}")
    if flags & re.IGNORECASE:
        mask |= mask[list(bytes(range(256)).swapcase())]
    mask ^= negated
    mask[PAD] = False
    return mask


class _NFA:
    """Thompson NFA. Each state either consumes a byte from its set or has epsilon transitions."""

    def __init__(self, backwards: bool):
        self.reads: list[np.ndarray | None] = []
        self.moves: list[list[int]] = []
        self._backwards = backwards

    def state(self, targets: list[int], byte_set: np.ndarray | None = None) -> int:
        self.reads.append(byte_set)
        self.moves.append(targets)
        return len(self.moves) - 1

    def sequence(self, items: Sequence, next_state: int, flags: int) -> int:
        """Build a fragment for the parsed items leading to ``next_state``; return its entry state."""
        for opcode, value in items if self._backwards else reversed(items):
            next_state = self._item(opcode, value, next_state, flags)
        return next_state

    def _item(self, opcode, value, next_state: int, flags: int) -> int:
        if opcode is syntax.BRANCH:
            return self.state(
                [self.sequence(branch, next_state, flags) for branch in value[1]]
            )
        if opcode is syntax.SUBPATTERN:
            _, add_flags, del_flags, items = value
            return self.sequence(items, next_state, (flags | add_flags) & ~del_flags)
        if opcode is not syntax.MAX_REPEAT:
            return self.state([next_state], _byte_set(opcode, value, flags))
        min_repeats, max_repeats, items = value
        entry = self.state([next_state])
        if max_repeats is syntax.MAXREPEAT:
            self.moves[entry].append(self.sequence(items, entry, flags))
        else:
            for _ in range(max_repeats - min_repeats):
                entry = self.state([next_state, self.sequence(items, entry, flags)])
        for _ in range(min_repeats):
            entry = self.sequence(items, entry, flags)
        return entry

    def closure(self, states: Iterable[int]) -> frozenset[int]:
        """Return the epsilon closure of ``states``."""
        visited, stack = set(), list(states)
        while stack:
            if (state := stack.pop()) not in visited:
                visited.add(state)
                if self.reads[state] is None:
                    stack += self.moves[state]
        return frozenset(visited)


def _find_equivalent_states(transitions: np.ndarray, accepts: np.ndarray) -> np.ndarray:
    """Return each state's equivalence class, using Moore's partition refinement."""
    classes = np.unique_inverse(accepts).inverse_indices
    while True:
        signatures = np.column_stack([classes, classes[transitions]])
        refined = np.unique(signatures, axis=0, return_inverse=True)[1]
        if refined.max() == classes.max():
            return classes
        classes = refined


@dataclass(frozen=True)
class Automaton:
    """Byte-level DFA. ``transitions[state, byte]`` is the next state, and bit ``i`` of
    ``accepts[state]`` is set if the state accepts pattern ``i``.
    """

    transitions: np.ndarray
    accepts: np.ndarray
    start: int

    @classmethod
    def compile(
        cls, patterns: Sequence[str], anywhere: bool = False, backwards: bool = False
    ) -> Automaton:
        """Combine up to 63 patterns by subset construction, and minimise the result.

        Patterns may use literals, explicit classes, groups, alternation and greedy quantifiers. With
        ``anywhere`` a match may begin at any byte; ``backwards`` compiles for right-to-left scans.
        """
        nfa = _NFA(backwards)
        final_states = [nfa.state([]) for _ in patterns]
        parsed = [syntax.parse(pattern.encode()) for pattern in patterns]
        entry_states = [
            nfa.sequence(tree, final, tree.state.flags)
            for tree, final in zip(parsed, final_states)
        ]
        initial = nfa.closure(entry_states)
        restart_states = initial if anywhere else frozenset()
        # Group equivalent bytes so that transitions are computed once per class.
        byte_sets = np.array(
            [np.ones(256, bool), *(mask for mask in nfa.reads if mask is not None)]
        )
        _, sample_bytes, byte_classes = np.unique(
            byte_sets, axis=1, return_index=True, return_inverse=True
        )
        subsets = [initial]
        subset_ids = {initial: 0}
        target_ids = []
        for subset in subsets:
            consuming_states = [
                state for state in subset if nfa.reads[state] is not None
            ]
            for byte in sample_bytes:
                next_states = (
                    nfa.moves[source][0]
                    for source in consuming_states
                    if nfa.reads[source][byte]
                )
                if (
                    target := nfa.closure(next_states) | restart_states
                ) not in subset_ids:
                    subset_ids[target] = len(subsets)
                    subsets.append(target)
                target_ids.append(subset_ids[target])
        transitions = np.reshape(target_ids, (len(subsets), len(sample_bytes)))
        accepts = np.array(
            [
                sum(1 << final for final in final_states if final in states)
                for states in subsets
            ]
        )
        state_classes = _find_equivalent_states(transitions, accepts)
        representatives = np.unique(state_classes, return_index=True)[1]
        table = np.ascontiguousarray(
            state_classes[transitions[representatives]][:, byte_classes], np.int32
        )
        return cls(table, accepts[representatives], int(state_classes[0]))

    def scan(self, data: np.ndarray) -> np.ndarray:
        """Return the state after each byte, exactly as a sequential scan would.

        The data is split into lanes that are scanned speculatively in parallel from the start state.
        The actual state is then propagated into each lane until it matches the speculative one.
        """
        table = self.transitions.ravel() << 8
        padded = np.pad(data, (0, -len(data) % _LANE_BYTES), constant_values=PAD)
        lanes = np.ascontiguousarray(padded.reshape(-1, _LANE_BYTES).T)
        states = np.empty(lanes.shape, np.int32)
        current = np.int32(self.start << 8)
        for step, column in enumerate(lanes):
            states[step] = current = table.take(current + column)
        states = states.T.ravel()
        pending = np.arange(_LANE_BYTES, len(data), _LANE_BYTES)
        while len(pending) >= _MIN_LANES:
            propagated = table[states[pending - 1] + data[pending]]
            changed = propagated != states[pending]
            states[pending] = propagated
            pending = pending[changed & (pending + 1 < len(data))] + 1
        table_view, data_view, states_view = map(memoryview, (table, padded, states))
        for start in pending.tolist():
            for pos in range(start, len(data)):
                if (
                    state := table_view[states_view[pos - 1] + data_view[pos]]
                ) == states_view[pos]:
                    break
                states_view[pos] = state
        return states[: len(data)] >> 8


class Matcher:
    """Finds a pattern's longest match at a given offset, stopping early at the dead state."""

    def __init__(self, pattern: str):
        automaton = Automaton.compile([pattern])
        self._start = automaton.start
        self._accepts = automaton.accepts.tolist()
        self._next = automaton.transitions.tolist()
        dead_states = [
            state for state, row in enumerate(self._next) if set(row) == {state}
        ]
        self._dead = dead_states[0]

    def end(self, data: bytes, start: int) -> int:
        """Return the end offset of the longest match at ``start``, or ``start`` if there is none."""
        state, end = self._start, start
        for pos in range(start, len(data)):
            if (state := self._next[state][data[pos]]) == self._dead:
                break
            if self._accepts[state]:
                end = pos + 1
        return end
