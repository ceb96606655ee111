"""A SentencePiece model as a weighted finite-state transducer from characters to token ids.

Three transducers are compiled into one: the normalizer, which maps a space to the space mark; the Kleene
closure of the piece trie; and byte fallback, which adds an arc for each out-of-vocabulary character.
Composing the result with an input gives a lattice, whose shortest path in the tropical semiring is the
encoding.

In a unigram model, an arc's weight is the negated score of its piece. Byte-pair encoding (BPE) isn't
defined by weights, but its outputs form a regular language: a sequence is the encoding of its text if and
only if every adjacent pair of pieces is the encoding of that pair's text. Each state therefore also tracks
the last piece, and an arc that cannot follow it has infinite weight. See Berglund, Martens and van der
Merwe, "Constructing a BPE tokenization DFA" (2024).
"""

import sys
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from hopfare.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    flatten_code_points,
    find_run_offsets,
)
from hopfare.llm.piece_model import BYTE, NORMAL, SPACE_MARK, PieceModel

_NUM_CODE_POINTS = sys.maxunicode + 1
_FALLBACK_ID = -1
_FALLBACK_PENALTY = 10.0
_PAIR_CACHE_SIZE = 1_000_003


class Lattice(NamedTuple):
    """Arcs between input positions, each labelled with the piece it emits."""

    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray


class MergeRule:
    """Checks whether byte-pair encoding can emit one piece directly after another."""

    def __init__(self, model: PieceModel, ids: dict[str, int]):
        self._size = len(model.pieces)
        scores = {text: model.pieces[piece_id].score for text, piece_id in ids.items()}
        merge_scores = {
            ids[text[:split]] * self._size + ids[text[split:]]: score
            for text, score in scores.items()
            for split in range(1, len(text))
            if text[:split] in ids and text[split:] in ids
        }
        self._pairs = pd.Index(list(merge_scores), np.int64)
        self._pair_scores = np.array([*merge_scores.values(), -np.inf])

        # For each reachable piece, record the merge stages that build it from its characters.
        self.reachable, self._first_stage, stages = (
            {},
            np.zeros(self._size, np.int64),
            [],
        )
        for text, piece_id in ids.items():
            history = _merge_history(text, scores)
            if history[-1][0] == text and all(character in ids for character in text):
                self.reachable[text], self._first_stage[piece_id] = piece_id, len(
                    stages
                )
                stages += [
                    (ids[first], ids[last], score) for first, last, score in history
                ]
        *boundary_ids, self._next_score = np.array(stages).reshape(-1, 3).T.copy()
        self._leftmost, self._rightmost = np.array(boundary_ids, np.int64)
        self._memo = None

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        if self._memo is None:
            self._memo = np.full(_PAIR_CACHE_SIZE, -1)
        pairs = left * self._size + right
        slots = pairs % _PAIR_CACHE_SIZE
        entries = self._memo[slots]
        misses = np.flatnonzero(entries >> 1 != pairs)
        if len(misses):
            entries[misses] = (pairs[misses] << 1) | self._replay(
                left[misses], right[misses]
            )
            self._memo[slots[misses]] = entries[misses]
        return entries & 1 == 1

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges, best and leftmost first, rejecting pairs that merge across the boundary."""
        allowed = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left = self._first_stage[left]
        right = self._first_stage[right]
        while len(pending):
            boundary_pair = self._rightmost[left] * self._size + self._leftmost[right]
            boundary_score = self._pair_scores[self._pairs.get_indexer(boundary_pair)]
            left_score = self._next_score[left]
            right_score = self._next_score[right]
            merges_across = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            allowed[pending[merges_across]] = False
            active = np.flatnonzero(
                ~merges_across & (np.maximum(left_score, right_score) > -np.inf)
            )
            left_first = (left_score >= right_score)[active]
            pending = pending[active]
            left = left[active] + left_first
            right = right[active] + ~left_first
        return allowed


def _merge_history(text: str, scores: dict[str, float]) -> list[tuple[str, str, float]]:
    """Return (first symbol, last symbol, next merge score) before each merge and after the final one."""
    symbols, history = list(text), []
    while True:
        pair_scores = [
            scores.get(left + right, -np.inf) for left, right in pairwise(symbols)
        ]
        best_score = max(pair_scores, default=-np.inf)
        history.append((symbols[0], symbols[-1], best_score))
        if best_score == -np.inf:
            return history
        idx = pair_scores.index(best_score)
        symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]


class Transducer:
    def __init__(self, model: PieceModel):
        ids, byte_ids = (
            {
                piece.text: piece_id
                for piece_id, piece in enumerate(model.pieces)
                if piece.kind == kind
            }
            for kind in (NORMAL, BYTE)
        )
        self._rule = MergeRule(model, ids) if model.merges else None
        weights = [1.0 if model.merges else -piece.score for piece in model.pieces]
        self._weights = np.array([*weights, max(weights) + _FALLBACK_PENALTY])
        self._byte_ids = np.array([byte_ids[f"<0x{byte:02X}>"] for byte in range(256)])

        # Transition ``n`` of the trie leads to state ``n + 1``; state 0 is the root.
        trie, outputs = {}, {}
        for text, piece in (self._rule.reachable if self._rule else ids).items():
            state = 0
            for character in text:
                state = trie.setdefault(
                    state * _NUM_CODE_POINTS + ord(character), len(trie) + 1
                )
            outputs[state] = piece
        self._outputs = np.array(
            [outputs.get(state, _FALLBACK_ID) for state in range(len(trie) + 1)]
        )
        # Compose with the normalizer: duplicate each space-mark transition for the plain space.
        mark = ord(SPACE_MARK)
        trie |= {
            arc - mark + ord(" "): target
            for arc, target in trie.items()
            if arc % _NUM_CODE_POINTS == mark
        }
        self._arcs = pd.Index(list(trie), np.int64)
        self._targets = np.array([*trie.values(), 0])

    def encode(self, inputs: pa.Array) -> pa.ListArray:
        """Return the token ids along the shortest path for each input."""
        characters, offsets = flatten_code_points(inputs)
        starts, pieces = self._shortest_path(
            self._compose(characters, offsets), len(characters) + 1
        )

        is_fallback = pieces == _FALLBACK_ID
        fallback_chars = characters[starts[is_fallback]]
        lengths = np.ones(len(pieces), np.int64)
        lengths[is_fallback] += np.searchsorted(
            [0x80, 0x800, 0x10000], fallback_chars, side="right"
        )
        ids = np.repeat(pieces, lengths).astype(np.int32)
        fallback_bytes = fallback_chars.tobytes().decode("utf-32-le").encode()
        ids[ids == _FALLBACK_ID] = self._byte_ids[
            np.frombuffer(fallback_bytes, np.uint8)
        ]
        return to_list_array(
            ids, lengths_to_offsets(lengths)[np.searchsorted(starts, offsets)]
        )

    def _step(self, states: np.ndarray, characters: np.ndarray) -> np.ndarray:
        """Return the next states, or the root where there is no transition."""
        return self._targets[
            self._arcs.get_indexer(states * _NUM_CODE_POINTS + characters)
        ]

    def _compose(self, characters: np.ndarray, offsets: np.ndarray) -> Lattice:
        """Build the lattice by traversing the trie from all positions at once.

        Every character gets a single-character arc, using byte fallback if it matches no piece.
        """
        can_extend = np.ones(len(characters) + 1, bool)
        can_extend[offsets] = False
        start, length = np.arange(len(characters)), 1
        state = self._step(np.zeros_like(start), characters)
        arcs = [(start, start + 1, self._outputs[state])]
        while len(active := np.flatnonzero((state > 0) & can_extend[start + length])):
            start = start[active]
            state = self._step(state[active], characters[start + length])
            length, piece = length + 1, self._outputs[state]
            accepting = np.flatnonzero(piece != _FALLBACK_ID)
            arcs.append((start[accepting], start[accepting] + length, piece[accepting]))
        return Lattice(*map(np.concatenate, zip(*arcs)))

    def _shortest_path(
        self, lattice: Lattice, num_positions: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and piece of each arc on the shortest path, in order.

        Positions that no arc spans lie on every path, so the segments between these cut points are
        independent. Relaxation is vectorized across segments: all first positions, then all second, and so on.
        """
        opened, closed = (
            np.bincount(pos, minlength=num_positions)
            for pos in (lattice.start + 1, lattice.end)
        )
        cut_points = np.flatnonzero(np.cumsum(opened - closed) == 0)
        segment_start = np.repeat(cut_points[:-1], np.diff(cut_points))[lattice.start]
        depth = lattice.end - segment_start
        order = np.argsort(
            depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable"
        )
        # Each segment's first arcs use position 0 as their source, which has distance 0 and no last piece.
        sources = np.where(lattice.start == segment_start, 0, lattice.start)[order]
        ends = lattice.end[order]
        pieces = lattice.piece[order]

        distance = np.append(0, np.full(num_positions, np.inf))
        last_piece = np.full(num_positions, _FALLBACK_ID)
        predecessor = np.zeros(num_positions, np.int64)
        for low, high in pairwise(find_run_offsets(depth[order]).tolist()):
            start = sources[low:high]
            end = ends[low:high]
            piece = pieces[low:high]
            cost = distance[start] + self._weights[piece]
            if self._rule:
                prev_piece = last_piece[start]
                constrained = np.flatnonzero(
                    (prev_piece != _FALLBACK_ID) & (piece != _FALLBACK_ID)
                )
                cost[
                    constrained[
                        ~self._rule.allows(prev_piece[constrained], piece[constrained])
                    ]
                ] = np.inf
            np.minimum.at(distance, end, cost)
            best = np.flatnonzero(cost == distance[end])
            last_piece[end[best]], predecessor[end[best]] = piece[best], start[best]

        on_path = np.zeros(num_positions, bool)
        position = cut_points
        while len(position):
            on_path[position] = True
            position = predecessor[position]
            position = position[position > 0]
        path = np.flatnonzero(on_path)
        return path[:-1], last_piece[path[1:]]
