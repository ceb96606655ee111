"""Tokenize documents and pack them into training sequences using shortest-pack-first histogram packing.

Packing is planned on the histogram of piece lengths, whose size is bounded by the sequence length
regardless of corpus size. Lengths are assigned in descending order to the packs with the most remaining
capacity, and packs with the same layout are grouped into one pattern. The patterns are then joined back
to the pieces on each piece's rank among those of the same length. See Krell et al., "Efficient sequence
packing without cross-contamination" (2021).

Token ids are serialized in binary columns as little-endian unsigned 32-bit integers.
"""

import heapq
from collections import Counter
from collections.abc import Mapping
from functools import partial
from itertools import batched
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hopfare.llm.arrays import (
    KEEP_CASE,
    WordCache,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    list_lengths,
    map_slices,
    concat_ranges,
    split_words,
)
from hopfare.llm.columns import text_or_empty, row_struct
from hopfare.llm.tables import with_rank

SEQUENCE_TOKENS = 4096

# Punctuation that word tokenizers split from the preceding letters and that never appears in a special token.
WORD_BOUNDARY_CHARS = b'!"#$%&()*+,-.:;=?@'

_ID_BYTES = 4
_WORDS_PER_CALL = 64
_WORD_SEPARATOR = " \x01 "


class Pattern(NamedTuple):
    """A layout shared by ``packs`` packs, run-length encoded in ``runs`` as ``(length, repeats)`` pairs."""

    tokens: int
    runs: tuple[tuple[int, int], ...]
    packs: int

    def extended(self, length: int, packs: int) -> "Pattern":
        *prev_runs, (last_length, repeats) = self.runs
        runs = (
            (*prev_runs, (last_length, repeats + 1))
            if last_length == length
            else (*self.runs, (length, 1))
        )
        return Pattern(self.tokens + length, runs, packs)


def split_into_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize full texts, append ``end_id``, and split only documents longer than ``capacity``.

    Returns one row per piece with ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``. A null
    or empty text produces just the end id. Null ids and duplicate rows are processed normally, other
    columns are ignored, and empty input returns no rows.

    ``tokenizer_file`` is the path of a ``tokenizers`` JSON file on the driver. If the tokenizer discards
    whitespace and splits both on whitespace and before ``WORD_BOUNDARY_CHARS``, ``by_word`` produces the
    same ids several times faster by encoding each distinct word once per task.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    make_splitter = partial(
        _DocumentSplitter,
        Path(tokenizer_file).read_text("utf-8"),
        end_id,
        capacity,
        by_word,
    )
    last_length = f"length(element_at(pieces, -1)) DIV {_ID_BYTES}"
    return (
        documents.select(
            "doc_id",
            map_slices(text_or_empty(), make_splitter, "array<binary>").alias("pieces"),
        )
        .withColumn(
            "doc_tokens", F.expr(f"(size(pieces) - 1L) * {capacity} + {last_length}")
        )
        .select(
            "doc_id", "doc_tokens", F.posexplode_outer("pieces").alias("place", "ids")
        )
        .selectExpr(
            "doc_id",
            f"place * {capacity}L AS start",
            f"length(ids) DIV {_ID_BYTES} AS length",
            "doc_tokens",
            "ids",
        )
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, both contiguous from 0.

    Pieces must have a ``doc_id``, a ``start`` and a ``length`` from 1 to ``capacity``. Other columns are
    passed through, except that existing ``sequence_id`` and ``offset`` columns are replaced. Ties between
    equal lengths are broken by a hash of id and start. ``pieces`` is scanned three times, so materialize
    it first if it is expensive to compute.
    """
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces don't have a length from 1 to {capacity}"
        )
    placements_df = pieces.sparkSession.createDataFrame(
        _places(plan_patterns(histogram, capacity))
    )
    rows_df = pieces.select(row_struct(), "length")
    passthrough_cols = [
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    ]
    return (
        with_rank(rows_df, "length", ["row.doc_id", "row.start"], "rank")
        .join(F.broadcast(placements_df), "length")
        .where("rank >= first_rank AND rank < first_rank + packs * repeats")
        .select(
            *[F.col("row")[name].alias(name) for name in passthrough_cols],
            F.expr("first_sequence + (rank - first_rank) DIV repeats").alias(
                "sequence_id"
            ),
            F.expr("first_offset + (rank - first_rank) % repeats * length").alias(
                "offset"
            ),
        )
    )


def build_sequences(
    packed: DataFrame, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per ``sequence_id`` with its padded ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        F.rpad(
            ids, capacity * _ID_BYTES, F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Compute packing patterns from a length histogram using shortest-pack-first.

    Each length adds at most two patterns, and a pattern holds fewer than ``sqrt(2 * capacity)`` distinct
    lengths, so the size of the plan is bounded by ``capacity`` alone.
    """
    heap: list[Pattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if heap and heap[0].tokens + length <= capacity:
                shortest = heapq.heappop(heap)
                num_placed = min(remaining, shortest.packs)
                heapq.heappush(heap, shortest.extended(length, num_placed))
                if num_placed < shortest.packs:
                    heapq.heappush(
                        heap, shortest._replace(packs=shortest.packs - num_placed)
                    )
            else:
                repeats = min(remaining, capacity // length)
                num_placed = remaining - remaining % repeats
                new_pattern = Pattern(
                    length * repeats, ((length, repeats),), remaining // repeats
                )
                heapq.heappush(heap, new_pattern)
            remaining -= num_placed
    return sorted(heap, reverse=True)


def _places(patterns: list[Pattern]) -> pa.Table:
    """Build a lookup table with the piece rank range, first sequence and first offset of each pattern run."""
    column_names = [
        "length",
        "first_rank",
        "packs",
        "repeats",
        "first_sequence",
        "first_offset",
    ]
    placements = []
    next_rank = Counter()
    sequence_id = 0
    for _, runs, packs in patterns:
        offset = 0
        for length, repeats in runs:
            placements.append(
                (length, next_rank[length], packs, repeats, sequence_id, offset)
            )
            next_rank[length] += packs * repeats
            offset += length * repeats
        sequence_id += packs
    return pa.table(
        list(np.array(placements, np.int64).reshape(-1, len(column_names)).T),
        column_names,
    )


class _DocumentSplitter:
    """Tokenizes texts and splits each into a list of pieces. Runs on the executors."""

    def __init__(self, tokenizer_json: str, end_id: int, capacity: int, by_word: bool):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._capacity = capacity
        self._by_word = by_word
        self._word_ids = WordCache(self._encode_words)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        ids, offsets = (
            self._encode_by_word(texts) if self._by_word else self._encode_whole(texts)
        )
        ids = np.insert(ids, offsets[1:], self._end_id).astype("<u4")
        offsets = offsets + np.arange(len(offsets))
        n_pieces = -(-np.diff(offsets) // self._capacity)
        starts = (
            np.repeat(offsets[:-1], n_pieces)
            + concat_ranges(np.zeros_like(n_pieces), n_pieces) * self._capacity
        )
        return to_list_array(
            to_binary_array(ids, np.append(starts, len(ids)) * _ID_BYTES),
            lengths_to_offsets(n_pieces),
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            np.array(self._tokenize(text), np.int32) for text in texts.to_pylist()
        ]
        return np.concatenate(encoded), lengths_to_offsets(list(map(len, encoded)))

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts, KEEP_CASE, WORD_BOUNDARY_CHARS)
        encoded = self._word_ids(words.vocabulary).take(words.codes)
        return (
            encoded.flatten().to_numpy(),
            lengths_to_offsets(list_lengths(encoded))[words.bounds],
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in batches, appending a separator to each word to delimit its ids."""
        separator_ids = self._tokenize(_WORD_SEPARATOR)
        ids = []
        for batch in batched(words.to_pylist(), _WORDS_PER_CALL):
            batch_ids = self._tokenize(_WORD_SEPARATOR.join(batch) + _WORD_SEPARATOR)
            if len(separator_ids) == 1 and batch_ids.count(separator_ids[0]) == len(
                batch
            ):
                ids += [-1 if id_ == separator_ids[0] else id_ for id_ in batch_ids]
            else:
                ids += [id_ for word in batch for id_ in (*self._tokenize(word), -1)]
        ids = np.array(ids, np.int32)
        word_ends = np.flatnonzero(ids < 0)
        return to_list_array(
            ids[ids >= 0], np.append(0, word_ends - np.arange(len(word_ends)))
        )

    def _tokenize(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids
