"""An Aho-Corasick automaton over word ids, stored in flat arrays.

Overlapping n-grams produce about ten states per word. At 17 bytes per state, a test set needs a fraction
of the memory of a character trie, and can be shipped to tasks without being rebuilt.
"""

from __future__ import annotations

import numpy as np

UNKNOWN = -1
_ROOT = 0
_LANE_LENGTH = 256


class WordAutomaton:
    """Finds all occurrences of the patterns ``word_ids[starts[i] : starts[i] + lengths[i]]`` in one pass.

    Attributes:
        final_states: The accepting state of each pattern. Identical patterns share a state.
        depths: The trie depth of each state, in words.
    """

    def __init__(
        self, word_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        self._radix = int(word_ids.max(initial=0)) + 1
        self._longest = int(lengths.max(initial=1))
        self.final_states = np.zeros(len(starts), np.int64)
        # States are numbered breadth-first, so the edges, encoded as (parent state, word id), are sorted
        # and the edge at index n leads to state n.
        levels = [np.array([-1])]
        for depth in range(self._longest):
            active = np.flatnonzero(lengths > depth)
            edge_codes = (
                self.final_states[active] * self._radix
                + word_ids[starts[active] + depth]
            )
            edges, edge_indices = np.unique(edge_codes, return_inverse=True)
            self.final_states[active] = sum(map(len, levels)) + edge_indices
            levels.append(edges)
        self._edges = np.concatenate(levels)
        depths = np.arange(len(levels), dtype=np.min_scalar_type(self._longest))
        self.depths = np.repeat(depths, [len(level) for level in levels])
        self._link()

    def find(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the exclusive end index and the accepting state of each match.

        The input is split into lanes for a vectorized scan. Each lane first reads the few words that precede
        it, so it starts in the state that a sequential scan would have reached.
        """
        overlap = self._longest - 1
        padded = np.pad(
            word_ids,
            (overlap, _LANE_LENGTH - len(word_ids) % _LANE_LENGTH),
            constant_values=UNKNOWN,
        )
        lanes = np.lib.stride_tricks.sliding_window_view(
            padded, overlap + _LANE_LENGTH
        )[::_LANE_LENGTH]
        state_history = [np.zeros(len(lanes), np.int32)]
        for column in np.ascontiguousarray(lanes.T):
            state_history.append(self._advance(state_history[-1], column))

        states = self._outputs[np.stack(state_history[1 + overlap :], axis=1).ravel()]
        ends = np.arange(1, len(states) + 1)
        matches = []
        while len(states):
            ends = ends[states != _ROOT]
            states = states[states != _ROOT]
            matches.append((ends, states))
            states = self._outputs[self._failures[states]]
        return tuple(map(np.concatenate, zip(*matches)))

    def _link(self) -> None:
        """Build failure links (longest proper suffix in the trie) and output links (longest matching suffix)."""
        self._failures = np.zeros(len(self._edges), np.int32)
        self._outputs = np.zeros(len(self._edges), np.int32)
        self._outputs[self.final_states] = self.final_states
        for depth in range(2, self._longest + 1):
            states = np.flatnonzero(self.depths == depth)
            parents, word_ids = np.divmod(self._edges[states], self._radix)
            self._failures[states] = self._advance(self._failures[parents], word_ids)
            non_final_states = states[self._outputs[states] == _ROOT]
            self._outputs[non_final_states] = self._outputs[
                self._failures[non_final_states]
            ]

    def _advance(self, states: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Transition each state on its word, following failure links when there is no matching edge."""
        next_states = np.zeros(len(states), np.int32)
        pending = np.flatnonzero((word_ids != UNKNOWN) & (word_ids < self._radix))
        states = states[pending]
        while len(pending):
            edge_codes = states.astype(np.int64) * self._radix + word_ids[pending]
            targets = self._edges.searchsorted(edge_codes, "right") - 1
            has_edge = self._edges[targets] == edge_codes
            next_states[pending[has_edge]] = targets[has_edge]
            needs_fallback = ~has_edge & (states != _ROOT)
            pending = pending[needs_fallback]
            states = self._failures[states[needs_fallback]]
        return next_states
