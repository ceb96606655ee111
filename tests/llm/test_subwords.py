from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from hopfare.llm.corpus import SUBWORD_MODEL, resolve_tokenizer_path
from hopfare.llm.jobs import subword_ids
from hopfare.llm.piece_model import BYTE, Piece, PieceModel, read_piece_model
from hopfare.llm.subwords import decode_ids, encode_text
from hopfare.llm.transducer import Transducer
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support import assert_rows_equal

BYTE_PIECES = [Piece(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256)]
UNIGRAM_SCORES = {
    "▁": -2.0,
    "a": -3.0,
    "b": -3.1,
    "ab": -4.2,
    "ba": -3.45,
    "▁a": -5.9,
    "aab": -6.07,
}
UNIGRAM_MODEL = PieceModel(
    [*BYTE_PIECES, *[Piece(*item) for item in UNIGRAM_SCORES.items()]],
    False,
    True,
    True,
)
EDGE_CASE_TEXTS = [
    "a ▁ ▁▁  b▁",
    " " * 50,
    "<s></s><unk><0x41>",
    "=" * 99 + "-" * 37,
    "Á 𐀀 \U0010ffff",
]


@pytest.fixture(scope="module")
def model():
    return read_piece_model(resolve_tokenizer_path(SUBWORD_MODEL))


@pytest.fixture(scope="module")
def transducer(model):
    return Transducer(model)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(SUBWORD_MODEL))


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(st.text(min_size=1) | st.text("  ▁aeinrst.-=*\n", min_size=1, max_size=60))
)
def test_shortest_path_encoding_matches_sentencepiece(transducer, library, texts):
    token_ids = transducer.encode(pa.array([" " + text for text in texts], pa.string()))
    assert token_ids.to_pylist() == [library.encode(text) for text in texts]


def test_unigram_model_selects_most_likely_segmentation():
    def compute_best_score(text: str) -> float:
        prefixes = [piece for piece in UNIGRAM_SCORES if text.startswith(piece)]
        return max(
            (
                UNIGRAM_SCORES[piece] + compute_best_score(text[len(piece) :])
                for piece in prefixes
            ),
            default=0,
        )

    texts = ["".join(letters) for letters in product("ab▁", repeat=6)]
    for text, ids in zip(
        texts, Transducer(UNIGRAM_MODEL).encode(pa.array(texts)).to_pylist()
    ):
        assert "".join(UNIGRAM_MODEL.pieces[n].text for n in ids) == text
        assert sum(UNIGRAM_MODEL.pieces[n].score for n in ids) == pytest.approx(
            compute_best_score(text)
        )


def test_model_can_remove_extra_whitespace(spark):
    decoded_col = decode_ids(encode_text(F.col("text"), UNIGRAM_MODEL), UNIGRAM_MODEL)
    assert_rows_equal(
        documents(spark, [(1, "  ab   é b "), (2, "  ")]).select(decoded_col),
        [("ab é b",), ("",)],
    )


@pytest.mark.parametrize(
    "rows", [[], EDGE_CASE_ROWS + list(enumerate(EDGE_CASE_TEXTS))]
)
def test_edge_case_texts_match_sentencepiece_and_round_trip(
    spark, model, library, rows
):
    encoded_df = documents(spark, rows).withColumn(
        "ids", encode_text(F.col("text"), model)
    )
    assert_rows_equal(
        encoded_df.select("doc_id", "ids", decode_ids(F.col("ids"), model)),
        [
            (id_, library.encode(text or ""), (text or "").replace("▁", " "))
            for id_, text in rows
        ],
    )


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, model, library):
    word, space, lead_byte, trail_byte = library.piece_to_id(
        ["▁the", "▁", "<0xE2>", "<0x82>"]
    )
    id_lists = [
        [1, word, word, 2],
        [space, space, word],
        [0, word],
        [lead_byte, trail_byte, word],
        [1, 2],
        [],
    ]
    expected = [(library.decode(ids),) for ids in id_lists] + [("",), ("the ⁇  ⁇ ",)]
    input_df = spark.createDataFrame(
        zip([*id_lists, None, [None, word, -1, 10**6]]), "ids array<int>"
    )
    assert_rows_equal(input_df.select(decode_ids(F.col("ids"), model)), expected)


def test_job_matches_sentencepiece_on_every_document(spark, sample, library):
    texts = dict(
        spark.read.parquet(f"{sample}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = {
        id_: (len(ids := library.encode(text)), ids, True)
        for id_, text in texts.items()
    }
    assert {row[0]: row[1:] for row in subword_ids(spark, sample).collect()} == expected


def test_rejects_model_without_byte_fallback(tmp_path):
    # A minimal synthetic model file containing only the piece "a".
    (tmp_path / "tiny.model").write_bytes(b"\x0a\x03\x0a\x01a")
    with pytest.raises(ValueError, match="no byte fallback"):
        read_piece_model(tmp_path / "tiny.model")
