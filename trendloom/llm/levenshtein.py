"""Fuzzy-match words against a lexicon by intersecting its trie with a Levenshtein automaton."""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from trendloom.llm.arrays import to_code_points

_DEAD, _START = 0, 1
_UNBUILT = -1

# The transition table is reset once it exceeds 32 MB.
_MAX_TRANSITIONS = 2**23


class _SearchState(NamedTuple):
    """A trie node and the edit count to reach it. `owed` is the symbol needed to complete a pending transposition."""

    node: int
    edits: int
    owed: int = 0


class LevenshteinTrie:
    """Finds the nearest term in a lexicon, where each term has its own maximum edit distance.

    An edit is an insertion, deletion, substitution or adjacent transposition. `look_alikes` maps homoglyphs
    to the letters they match at no cost. Each automaton state is the set of trie nodes reachable from the
    input so far within their edit budgets. States are built lazily (Schulz and Mihov, 2002) and cached,
    after which advancing every word in a batch takes a single table lookup.
    """

    def __init__(
        self, terms: Mapping[str, int], look_alikes: Mapping[str, str] | None = None
    ):
        self.terms = list(terms)
        self._allowed = list(terms.values())
        normalised_terms = [
            term.translate(str.maketrans(dict(look_alikes or {}))) for term in terms
        ]
        symbols = {
            letter: index
            for index, letter in enumerate(
                sorted(set("".join(normalised_terms))), start=1
            )
        }
        self._width = len(symbols) + 1
        symbols |= {
            homoglyph: symbols.get(letter, 0)
            for homoglyph, letter in (look_alikes or {}).items()
        }
        self._symbols = np.zeros(max(map(ord, symbols), default=0) + 2, np.int32)
        self._symbols[[ord(letter) for letter in symbols]] = list(symbols.values())

        self._children: list[dict[int, int]] = [{}]
        self._budgets = [max(self._allowed, default=0)]
        self._term_at: dict[int, int] = {}
        for index, term in enumerate(normalised_terms):
            self._term_at.setdefault(
                self._insert(
                    [symbols[letter] for letter in term], self._allowed[index]
                ),
                index,
            )
        self._forget_states()

    def nearest(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's nearest term index (lowest on ties) and edit distance, or -1 and 0 if unmatched."""
        if self._table.size > _MAX_TRANSITIONS:
            self._forget_states()
        code_points, offsets = to_code_points(words)
        symbols = self._symbols.take(code_points, mode="clip")
        states = np.full(len(words), _START)
        active = np.flatnonzero(np.diff(offsets))
        cursors = offsets[active]
        while len(active):
            states[active] = self._advance(states[active], symbols[cursors])
            still_active = (states[active] != _DEAD) & (
                cursors + 1 < offsets[active + 1]
            )
            active = active[still_active]
            cursors = cursors[still_active] + 1
        return self._accepted[states, 1], self._accepted[states, 0]

    def _insert(self, symbols: list[int], edits: int) -> int:
        node = 0
        for symbol in symbols:
            node = self._children[node].setdefault(symbol, len(self._children))
            if node == len(self._children):
                self._children.append({})
                self._budgets.append(0)
            self._budgets[node] = max(self._budgets[node], edits)
        return node

    def _forget_states(self) -> None:
        self._numbers: dict[frozenset[_SearchState], int] = {}
        self._states: list[frozenset[_SearchState]] = []
        self._table = np.full((2, self._width), _UNBUILT, np.int32)
        self._accepted = np.zeros((2, 2), np.int32)
        start_nodes: dict[int, int] = {}
        self._reach(start_nodes, 0, 0)
        self._number(frozenset())
        self._number(frozenset(_SearchState(*entry) for entry in start_nodes.items()))

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        flat_indices = states * self._width + symbols
        for flat_index in np.unique(
            flat_indices[self._table.take(flat_indices) == _UNBUILT]
        ).tolist():
            state_id, symbol = divmod(flat_index, self._width)
            next_state_id = self._number(self._step(self._states[state_id], symbol))
            self._table[state_id, symbol] = next_state_id
        return self._table.take(flat_indices)

    def _step(
        self, state: frozenset[_SearchState], symbol: int
    ) -> frozenset[_SearchState]:
        reachable: dict[int, int] = {}
        transpositions = []
        for node, edits, pending in state:
            if pending:
                if symbol == pending:
                    self._reach(reachable, node, edits)
                continue
            if symbol in self._children[node]:
                self._reach(reachable, self._children[node][symbol], edits)
            if edits < self._budgets[node]:
                self._reach(reachable, node, edits + 1)
                for expected, child in self._children[node].items():
                    self._reach(reachable, child, edits + 1)
                    if symbol in self._children[child]:
                        transpositions.append(
                            _SearchState(
                                self._children[child][symbol], edits + 1, expected
                            )
                        )
        return frozenset(
            [*transpositions, *(_SearchState(*entry) for entry in reachable.items())]
        )

    def _reach(self, reachable: dict[int, int], node: int, edits: int) -> None:
        """Record the minimum edit count for a node and for the descendants reachable from it by deletions."""
        if edits < reachable.get(node, self._budgets[node] + 1):
            reachable[node] = edits
            if edits < self._budgets[node]:
                for child in self._children[node].values():
                    self._reach(reachable, child, edits + 1)

    def _number(self, state: frozenset[_SearchState]) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
            if state_id == len(self._table):
                self._table = np.vstack(
                    [self._table, np.full_like(self._table, _UNBUILT)]
                )
                self._accepted = np.vstack([self._accepted, self._accepted])
            hits = [
                (edits, self._term_at[node])
                for node, edits, pending in state
                if not pending and node in self._term_at
            ]
            self._accepted[state_id] = min(
                (hit for hit in hits if hit[0] <= self._allowed[hit[1]]),
                default=(0, -1),
            )
        return state_id
