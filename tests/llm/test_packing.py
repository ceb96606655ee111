import random
import string
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hopfare.llm.corpus import PACKING_TOKENIZER, resolve_tokenizer_path
from hopfare.llm.jobs import packed_sequences
from hopfare.llm.packing import (
    build_sequences,
    split_into_pieces,
    pack_pieces,
    plan_patterns,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support import assert_rows_equal

PIECE_SCHEMA = "doc_id long, start long, length long"
TOKENIZER_EDGE_CASE_ROWS = [
    (20, "it 's a<|endoftext|>b <|startoftext|> e ́   \x85 \x1c \x01 ΟΔΟΣ ΟΔΟΣ. 3.14")
]


def expected_pieces(rows, tokenizer: str, capacity: int) -> list[tuple]:
    encode = Tokenizer.from_file(resolve_tokenizer_path(tokenizer)).encode
    pieces = []
    for id_, text in rows:
        token_ids = [*encode(text or "", add_special_tokens=False).ids, 2]
        for start in range(0, len(token_ids), capacity):
            chunk = token_ids[start : start + capacity]
            pieces.append(
                (
                    id_,
                    start,
                    len(chunk),
                    len(token_ids),
                    struct.pack(f"<{len(chunk)}I", *chunk),
                )
            )
    return pieces


def validate_and_get_sequence_lengths(packed_rows: list, capacity: int) -> list[int]:
    """Assert there are no overlaps, gaps or overflows, and return the token count of each sequence."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(packed_rows, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return list(sequence_lengths.values())


@settings(deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 30)))
def test_patterns_match_worst_fit_decreasing(histogram):
    pack_sizes = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        pack_sizes.sort()
        if pack_sizes and pack_sizes[0] + length <= 32:
            pack_sizes[0] += length
        else:
            pack_sizes.append(length)
    patterns = plan_patterns(histogram, 32)
    assert sorted(
        pattern.tokens for pattern in patterns for _ in range(pattern.packs)
    ) == sorted(pack_sizes)
    assert len(patterns) <= 2 * len(histogram)


def test_plan_size_is_independent_of_corpus_size():
    assert plan_patterns({3: 10**12, 1: 10**12}, 4) == [(4, ((3, 1), (1, 1)), 10**12)]


@pytest.mark.parametrize("tokenizer", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_pieces_match_full_text_tokenization(spark, tokenizer):
    alphabet = string.punctuation + "srteldmA1é\u0301\u0338' \n" * 3
    random_rows = [
        (n, "".join(random.Random(n).choices(alphabet, k=200))) for n in range(100, 200)
    ]
    rows = EDGE_CASE_ROWS + TOKENIZER_EDGE_CASE_ROWS + random_rows
    by_word = tokenizer == PACKING_TOKENIZER
    pieces_df = split_into_pieces(
        documents(spark, rows), resolve_tokenizer_path(tokenizer), 2, 3, by_word
    )
    assert_rows_equal(pieces_df, expected_pieces(rows, tokenizer, 3))


def test_sequences_preserve_every_piece(spark):
    rows = expected_pieces(
        EDGE_CASE_ROWS + [(99, "a hot length")] * 300, PACKING_TOKENIZER, 512
    )
    pieces_df = spark.createDataFrame(
        rows, f"{PIECE_SCHEMA}, doc_tokens long, ids binary"
    )
    packed_df = pack_pieces(
        pieces_df.withColumns({"offset": F.lit("old"), "rank": F.lit("mine")}), 512
    )
    packed_rows = packed_df.collect()
    assert_rows_equal(
        [piece[:6] for piece in packed_rows], [(*row, "mine") for row in rows]
    )
    sequences = {
        row.sequence_id: row for row in build_sequences(packed_df, 7, 512).collect()
    }
    sequence_lengths = [sum(row.lengths) for row in sequences.values()]
    assert sorted(sequence_lengths) == sorted(
        validate_and_get_sequence_lengths(packed_rows, 512)
    )
    for piece in packed_rows:
        assert (
            sequences[piece.sequence_id].ids[4 * piece.offset :].startswith(piece.ids)
        )
    for row in sequences.values():
        assert row.ids[4 * sum(row.lengths) :] == struct.pack("<I", 7) * (
            512 - sum(row.lengths)
        )


def test_job_packs_every_token_with_little_padding(spark, sample):
    rows = (
        spark.read.parquet(f"{sample}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = expected_pieces(rows, PACKING_TOKENIZER, 4096)
    packed_rows = packed_sequences(spark, sample).collect()
    expected_checksums = [
        (*piece, zlib.crc32(token_ids), doc_tokens)
        for *piece, doc_tokens, token_ids in expected
    ]
    assert_rows_equal([row[:5] for row in packed_rows], expected_checksums)
    sequence_lengths = validate_and_get_sequence_lengths(packed_rows, 4096)
    assert sum(sequence_lengths) > 0.99 * 4096 * len(sequence_lengths)


def test_empty_input_returns_no_rows(spark):
    pieces_df = split_into_pieces(
        documents(spark, []), resolve_tokenizer_path(PACKING_TOKENIZER), 2
    )
    assert pack_pieces(pieces_df).collect() == []


def test_rejects_oversized_or_null_length_pieces(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(spark.createDataFrame([(1, 0, 9), (2, 0, None)], PIECE_SCHEMA), 8)
