"""Probabilistic automaton inference from strings by state merging (Carrasco and Oncina, 1994).

Each state has an emission probability for every character and for end-of-string. Transitions depend
only on the character class: digit, lowercase, uppercase, or an individual punctuation mark. This
limits branching in the random part of a credential while preserving the letters of a fixed prefix.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np

_CLASSES = (digits, ascii_lowercase, ascii_uppercase, *"+/_.-")
ALPHABET = "".join(_CLASSES).encode()

# Symbols are alphabet indices, followed by one for any other byte and one for end-of-string.
_OTHER, _END = len(ALPHABET), len(ALPHABET) + 1
_SYMBOL_OF_BYTE = bytes(
    ALPHABET.index(byte) if byte in ALPHABET else _OTHER for byte in range(256)
)
_CLASS_OF = np.repeat(np.arange(len(_CLASSES) + 2), [*map(len, _CLASSES), 1, 1])
_CLASS_SIZES = np.bincount(_CLASS_OF)

# Additive smoothing pseudocounts: per class within a state, and per character within a class.
_CLASS_PRIOR, _SYMBOL_PRIOR = 0.02, 0.5

# Weight that a fallback state gives to repeating the same character class.
_FALLBACK_PERSISTENCE = 0.8


@dataclass(frozen=True)
class Automaton:
    """Cost (in bits) and transition tables, indexed by state and symbol. The start state is 0."""

    costs: list[list[float]]
    moves: list[list[int]]
    learned_states: int

    def bits(self, value: bytes) -> float:
        """Return the negative log2 probability of ``value``."""
        costs = self.costs
        transitions = self.moves
        state = 0
        total = 0.0
        for symbol in value.translate(_SYMBOL_OF_BYTE):
            total += costs[state][symbol]
            state = transitions[state][symbol]
        return total + costs[state][_END]


class _State:
    def __init__(self) -> None:
        self.counts, self.visits = np.zeros(_END + 1), 0
        self.children: dict[int, _State] = {}


def infer_automaton(values: Iterable[bytes], significance: float = 0.05) -> Automaton:
    """Build the prefix tree of ``values`` and merge statistically indistinguishable states.

    At each step, the most visited fringe state is merged into the most similar compatible core
    state, or promoted to a core state if there is none. A higher ``significance`` merges fewer.
    """
    core_states = [_build_prefix_tree(sorted(values))]
    while fringe := _fringe(core_states):
        parent, char_class, state = max(fringe, key=lambda edge: edge[2].visits)
        candidates = [
            other
            for other in core_states
            if _are_compatible(other, state, significance)
        ]
        if candidates:
            parent.children[char_class] = min(
                candidates, key=lambda other: _max_frequency_difference(other, state)
            )
            _fold(state, parent.children[char_class])
        else:
            core_states.append(state)
    return _to_tables(core_states)


def _build_prefix_tree(values: Iterable[bytes]) -> _State:
    root = _State()
    for value in values:
        state = root
        for symbol in (*value.translate(_SYMBOL_OF_BYTE), _END):
            state.counts[symbol] += 1
            state.visits += 1
            if symbol != _END:
                state = state.children.setdefault(int(_CLASS_OF[symbol]), _State())
    return root


def _fringe(core_states: list[_State]) -> list[tuple[_State, int, _State]]:
    core_set = set(core_states)
    edges = (
        (parent, *edge) for parent in core_states for edge in parent.children.items()
    )
    return [edge for edge in edges if edge[2] not in core_set]


def _are_compatible(core_state: _State, subtree: _State, significance: float) -> bool:
    """Return whether two states and all corresponding successors are within the Hoeffding bound."""
    scale = math.sqrt(math.log(2 / significance) / 2)
    stack = [(core_state, subtree)]
    while stack:
        left, right = stack.pop()
        bound = scale * (left.visits**-0.5 + right.visits**-0.5)
        if bound < 1 and _max_frequency_difference(left, right) > bound:
            return False
        shared = left.children.keys() & right.children.keys()
        stack += [
            (left.children[char_class], right.children[char_class])
            for char_class in shared
        ]
    return True


def _max_frequency_difference(left: _State, right: _State) -> float:
    """Return the largest absolute difference in symbol or class frequency between two states."""
    diffs = left.counts / left.visits - right.counts / right.visits
    return max(np.abs(diffs).max(), np.abs(np.bincount(_CLASS_OF, diffs)).max())


def _fold(subtree: _State, target: _State) -> None:
    stack = [(subtree, target)]
    while stack:
        source, dest = stack.pop()
        dest.counts += source.counts
        dest.visits += source.visits
        for char_class, child in source.children.items():
            if dest.children.setdefault(char_class, child) is not child:
                stack.append((child, dest.children[char_class]))


def _to_tables(states: list[_State]) -> Automaton:
    """Build the tables from smoothed counts. Unseen transitions go to per-class fallback states."""
    state_ids = {state: state_id for state_id, state in enumerate(states)}
    num_classes = len(_CLASS_SIZES)
    transitions = np.tile(
        len(states) + np.arange(num_classes), (len(states) + num_classes, 1)
    )
    probs = []
    for state_id, state in enumerate(states):
        for char_class, child in state.children.items():
            transitions[state_id, char_class] = state_ids[child]
        class_counts = np.bincount(_CLASS_OF, state.counts)
        class_probs = (class_counts + _CLASS_PRIOR) / (
            state.visits + _CLASS_PRIOR * num_classes
        )
        prob_per_count = class_probs / (class_counts + _SYMBOL_PRIOR * _CLASS_SIZES)
        probs.append(prob_per_count[_CLASS_OF] * (state.counts + _SYMBOL_PRIOR))
    fallback = (
        _FALLBACK_PERSISTENCE * np.eye(num_classes)
        + (1 - _FALLBACK_PERSISTENCE) / num_classes
    )
    probs.extend((fallback / _CLASS_SIZES)[:, _CLASS_OF])
    return Automaton(
        (-np.log2(probs)).tolist(), transitions.take(_CLASS_OF, 1).tolist(), len(states)
    )
