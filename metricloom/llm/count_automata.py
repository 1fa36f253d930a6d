"""Array-backed weighted acyclic automata over words, used as transducers from a phrase to its count.

Arc ``i`` leads to state ``i``, and its weight is the count of the phrase on the path to that state.
Common prefixes are shared, as in a trie. Suffixes are not, since few states have subtrees with identical counts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from metricloom.llm.batches import get_byte_buffer, prefix_sums
from metricloom.llm.byte_words import SPACE, to_binary_array

START_STATE = -1
_NO_STATE = -2


@dataclass(frozen=True)
class CountAutomaton:
    """Parallel arrays of each arc's zero-based depth, source state, label (a word plus a space) and weight."""

    depths: np.ndarray
    sources: np.ndarray
    labels: pa.Array
    weights: np.ndarray

    @classmethod
    def from_preorder(
        cls, depths: np.ndarray, labels: pa.Array, weights: np.ndarray
    ) -> CountAutomaton:
        """Build an automaton from arcs in preorder. Concatenating the arcs of several automata gives their union."""
        sources = np.full(len(depths), START_STATE)
        parent_arcs = np.array([START_STATE])
        for arcs in _iter_depth_levels(depths):
            sources[arcs], parent_arcs = (
                parent_arcs[np.searchsorted(parent_arcs, arcs) - 1],
                arcs,
            )
        return cls(depths, sources, labels, weights)

    @classmethod
    def of_phrases(
        cls, phrases: pa.Array, weights: np.ndarray | int
    ) -> tuple[CountAutomaton, np.ndarray]:
        """Return an automaton that maps each phrase to the sum of its weights, and each phrase's final state."""
        labels, offsets = split_labels(phrases)
        symbols, alphabet = dictionary_encode_labels(labels)
        lengths = np.diff(offsets)
        paths = np.zeros((len(phrases), lengths.max(initial=1)), np.int32)
        paths[np.arange(paths.shape[1]) < lengths[:, None]] = symbols
        order = argsort_paths(paths)
        paths = paths[order]
        is_new_arc = find_new_arcs(paths) & (paths > 0)
        final_states = np.empty(len(paths), np.int64)
        final_states[order] = np.cumsum(is_new_arc.sum(axis=1)) - 1
        depths = np.nonzero(is_new_arc)[1]
        sums = _scatter_add(final_states, weights, len(depths))
        return (
            cls.from_preorder(depths, alphabet.take(paths[is_new_arc] - 1), sums),
            final_states,
        )

    @classmethod
    def union(cls, automata: Sequence[CountAutomaton]) -> CountAutomaton:
        """Combine automata under one start state. A phrase may have several paths until :meth:`summed` merges them."""
        offsets = prefix_sums(np.array([len(fsa) for fsa in automata]))
        sources = [
            np.where(fsa.depths > 0, fsa.sources + offset, START_STATE)
            for fsa, offset in zip(automata, offsets)
        ]
        return cls(
            np.concatenate([fsa.depths for fsa in automata]),
            np.concatenate(sources),
            pa.concat_arrays([fsa.labels for fsa in automata]),
            np.concatenate([fsa.weights for fsa in automata]),
        )

    def __len__(self) -> int:
        return len(self.depths)

    def summed(self, min_weight: int = 0) -> CountAutomaton:
        """Determinise by merging equal phrases and summing their weights. Arcs are in byte order within each depth.

        Arcs below ``min_weight`` are pruned with their subtrees, except for the first and last arc at each
        depth: if this is one range partition of the sorted phrases, only those two can span other partitions.
        """
        state_map = np.full(len(self) + 1, _NO_STATE)
        state_map[START_STATE] = START_STATE
        retained_arcs, weights, n_retained = [], [], 0
        for arcs in _iter_depth_levels(self.depths):
            arcs = arcs[state_map[self.sources[arcs]] != _NO_STATE]
            symbols, alphabet = dictionary_encode_labels(self.labels.take(arcs))
            keys, states = np.unique(
                state_map[self.sources[arcs]] * (len(alphabet) + 1) + symbols,
                return_inverse=True,
            )
            sums = _scatter_add(states, self.weights[arcs], len(keys))
            keep_mask = sums >= min_weight
            keep_mask[:1] = keep_mask[-1:] = True
            state_map[arcs] = np.where(
                keep_mask, n_retained + np.cumsum(keep_mask) - 1, _NO_STATE
            )[states]
            representatives = np.empty(len(keys), np.int64)
            representatives[states] = arcs
            retained_arcs.append(representatives[keep_mask])
            weights.append(sums[keep_mask])
            n_retained += len(retained_arcs[-1])
        arcs = np.concatenate(retained_arcs)
        return CountAutomaton(
            self.depths[arcs],
            state_map[self.sources[arcs]],
            self.labels.take(arcs),
            np.concatenate(weights),
        )

    def compose(self, counts: CountAutomaton) -> np.ndarray:
        """Look up each state's phrase in the deterministic automaton ``counts``; return its weight, or 0 if absent."""
        symbols, alphabet = dictionary_encode_labels(
            pa.concat_arrays([self.labels, counts.labels])
        )
        stride = len(alphabet) + 1
        transitions = pa.array(counts.sources * stride + symbols[len(self) :])
        matched_states = np.full(len(self) + 1, START_STATE)
        for arcs in _iter_depth_levels(self.depths):
            lookup_keys = matched_states[self.sources[arcs]] * stride + symbols[arcs]
            matched_states[arcs] = (
                pc.index_in(lookup_keys, transitions).fill_null(_NO_STATE).to_numpy()
            )
        return np.append(counts.weights, [0, 0])[matched_states[:-1]]

    def phrases(self) -> pa.Array:
        """Return the phrase of each state, with a trailing space after every word."""
        empty = pa.scalar(b"", self.labels.type)
        labels = pa.concat_arrays([self.labels, pa.array([empty])])
        sources = np.append(self.sources, START_STATE)
        words, states = [], np.arange(len(self))
        for _ in range(int(self.depths.max(initial=0)) + 1):
            words.append(labels.take(states % len(labels)))
            states = sources[states]
        return pc.binary_join_element_wise(*reversed(words), empty)


def split_labels(phrases: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split phrases of space-terminated words into a flat label array and each phrase's offset into it."""
    data, offsets = get_byte_buffer(phrases)
    bounds = np.append(0, np.flatnonzero(data == SPACE) + 1)
    return to_binary_array(data, bounds), np.searchsorted(bounds, offsets)


def dictionary_encode_labels(labels: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return each label's symbol (its one-based dense rank in byte order) and the sorted distinct labels."""
    encoded = labels.dictionary_encode()
    order = pc.array_sort_indices(encoded.dictionary).to_numpy()
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.arange(1, len(order) + 1)
    return ranks[encoded.indices.to_numpy()], encoded.dictionary.take(order)


def argsort_paths(paths: np.ndarray) -> np.ndarray:
    """Return the stable sort order of zero-padded symbol rows, bit-packing as many symbols as fit into each sort key."""
    bits_per_symbol = max(int(paths.max(initial=0)).bit_length(), 1)
    keys = []
    for depth, symbols in enumerate(paths.T):
        if depth % (63 // bits_per_symbol) == 0:
            keys.append(np.zeros(len(paths), np.int64))
        keys[-1] = keys[-1] << bits_per_symbol | symbols
    return np.lexsort(keys[::-1])


def find_new_arcs(paths: np.ndarray) -> np.ndarray:
    """Return a mask of the arcs each sorted path adds: those past its common prefix with the previous path."""
    has_diverged = np.ones(paths.shape, bool)
    has_diverged[1:] = paths[1:] != paths[:-1]
    for depth in range(1, paths.shape[1]):
        has_diverged[:, depth] |= has_diverged[:, depth - 1]
    return has_diverged


def _iter_depth_levels(depths: np.ndarray) -> Iterator[np.ndarray]:
    return (
        np.flatnonzero(depths == depth)
        for depth in range(int(depths.max(initial=0)) + 1)
    )


def _scatter_add(
    indices: np.ndarray, weights: np.ndarray | int, length: int
) -> np.ndarray:
    sums = np.zeros(length, np.int64)
    np.add.at(sums, indices, np.asarray(weights, np.int64))
    return sums
