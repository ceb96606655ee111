"""Fuzzy lexicon matching: find the terms within a small edit distance of a word.

Each word's Levenshtein automaton is intersected with the lexicon's trie, and a branch is pruned as soon as
the automaton has no active state. A word is thus compared with a few shared prefixes rather than every term.

The automaton state is one bitset per edit distance: bit ``i`` is set if the current trie prefix matches
the word's first ``i`` characters. See Wu and Manber, "Fast text searching allowing errors" (CACM 1992).
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hopfare.llm.arrays import lengths_to_offsets, flatten_code_points, concat_ranges

MAX_EDITS = 2
MAX_TERM_LENGTH = 28

_WORD_BATCH_SIZE = 1024


class Lexicon:
    """A trie of terms, each with its own maximum edit distance (insertions, deletions and substitutions)."""

    def __init__(self, allowed_edits: Mapping[str, int]):
        if not all(
            0 < len(t) <= MAX_TERM_LENGTH and 0 <= n <= MAX_EDITS
            for t, n in allowed_edits.items()
        ):
            raise ValueError(
                f"A term has 1 to {MAX_TERM_LENGTH} characters and 0 to {MAX_EDITS} edits"
            )
        self.terms = list(allowed_edits)
        prefix_max_edits = {"": 0}
        for term, edits in allowed_edits.items():
            for end in range(1, len(term) + 1):
                prefix_max_edits[term[:end]] = max(
                    prefix_max_edits.get(term[:end], 0), edits
                )
        # Sort in breadth-first order so that the children of each node are contiguous.
        prefixes = sorted(prefix_max_edits, key=lambda prefix: (len(prefix), prefix))
        node_ids = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
        parents = np.array([node_ids[prefix[:-1]] for prefix in prefixes[1:]], np.int64)
        self._children = np.bincount(parents, minlength=len(prefixes))
        self._first_child = 1 + lengths_to_offsets(self._children)[:-1]
        code_points = [-1] + [ord(prefix[-1]) for prefix in prefixes[1:]]
        self._alphabet, self._letter = np.unique(code_points, return_inverse=True)
        self._reach = np.array([prefix_max_edits[prefix] for prefix in prefixes])
        self._term, self._allowed = np.full((2, len(prefixes)), -1)
        for term_id, (term, edits) in enumerate(allowed_edits.items()):
            self._term[node_ids[term]], self._allowed[node_ids[term]] = term_id, edits
        self._lengths = sorted(
            {len(t) + d for t, n in allowed_edits.items() for d in range(-n, n + 1)}
        )

    def matches(self, words: pa.Array) -> np.ndarray:
        """Return a (3, n_matches) array of word index, edit distance and term index, sorted in that order."""
        candidates = np.flatnonzero(
            np.isin(pc.utf8_length(words).to_numpy(), self._lengths)
        )
        results = [np.empty((3, 0), np.int64)]
        for batch_start in range(0, len(candidates), _WORD_BATCH_SIZE):
            batch = candidates[batch_start : batch_start + _WORD_BATCH_SIZE]
            results += [
                (batch[word_idx], *match)
                for word_idx, *match in self._intersect(words.take(batch))
            ]
        results = np.hstack(results)
        return results[:, np.lexsort(results[::-1])]

    def _intersect(
        self, words: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Traverse the trie breadth-first for all words at once, yielding the matches at each depth."""
        char_masks, accept_masks = self._letter_positions(words)
        word_idx = np.arange(len(words))
        nodes = np.zeros(len(words), np.int64)
        states = np.array(
            [np.full(len(words), (2 << n) - 1, np.uint32) for n in range(MAX_EDITS + 1)]
        )
        while len(word_idx):
            fanout = self._children[nodes]
            word_idx = np.repeat(word_idx, fanout)
            nodes = concat_ranges(self._first_child[nodes], fanout)
            prev_states = np.repeat(states, fanout, axis=1)
            states = (prev_states << 1) & char_masks[word_idx, self._letter[nodes]]
            for edits in range(MAX_EDITS):
                states[edits + 1] |= prev_states[edits] | (
                    (prev_states[edits] | states[edits]) << 1
                )
            active = np.flatnonzero(
                states[self._reach[nodes], np.arange(len(nodes))] != 0
            )
            word_idx = word_idx[active]
            nodes = nodes[active]
            states = states.take(active, axis=1)

            terminals = np.flatnonzero(self._term[nodes] >= 0)
            distances = (
                (states[:, terminals] & accept_masks[word_idx[terminals]]) == 0
            ).sum(axis=0)
            is_match = distances <= self._allowed[nodes[terminals]]
            yield word_idx[terminals[is_match]], distances[is_match], self._term[
                nodes[terminals[is_match]]
            ]

    def _letter_positions(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the position bit masks, indexed by word and letter, and each word's accepting-state mask."""
        code_points, offsets = flatten_code_points(words)
        lengths = np.diff(offsets)
        letter_idx = np.searchsorted(self._alphabet, code_points, side="right") - 1
        state_bits = (self._alphabet[letter_idx] == code_points) << concat_ranges(
            np.ones_like(lengths), lengths
        )
        char_masks = np.zeros(len(words) * len(self._alphabet), np.uint32)
        row_offsets = np.repeat(np.arange(len(words)) * len(self._alphabet), lengths)
        np.add.at(char_masks, row_offsets + letter_idx, state_bits.astype(np.uint32))
        return char_masks.reshape(len(words), -1), (1 << lengths).astype(np.uint32)
