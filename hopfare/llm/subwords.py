"""SentencePiece encoding and decoding as column functions, using a weighted finite-state transducer.

Pieces never cross word boundaries, so every path through a text's lattice passes through the start of each
word. Each task therefore composes the transducer (:mod:`hopfare.llm.transducer`) with each distinct word
once and concatenates the paths. There is no shuffle; only the compiled model is sent to the tasks.

As column functions, these do not affect row ids, duplicate rows, other columns or empty tables.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from hopfare.llm.arrays import (
    ArrayFunction,
    WordCache,
    to_binary_array,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    flatten_bytes,
    list_lengths,
    map_slices,
    slices,
)
from hopfare.llm.piece_model import BYTE, CONTROL, NORMAL, SPACE_MARK, Piece, PieceModel
from hopfare.llm.transducer import Transducer

_LATTICE_BYTES = 128 << 10
_UNKNOWN_SURFACE = " ⁇ "

# The surrogateescape error handler decodes each invalid UTF-8 byte to one of these surrogates.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)


def encode_text(text: Column, model: PieceModel) -> Column:
    """Encode the full text to token ids, matching the SentencePiece library.

    Null and empty texts produce no ids. Among merges with equal scores, the leftmost is applied first.
    """
    return map_slices(
        _normalize_whitespace(text, model),
        partial(_make_encoder, Transducer(model)),
        "array<int>",
    )


def encode_and_decode(text: Column, model: PieceModel) -> Column:
    """Return a struct of the token ``ids`` and their ``decoded`` text, using one Python worker per task."""
    transducer = Transducer(model)

    def make_round_trip() -> ArrayFunction:
        encode = _make_encoder(transducer)
        decode = _make_decoder(model)
        return lambda texts: to_struct_array(
            ids=(ids := encode(texts)), decoded=decode(ids)
        )

    return map_slices(
        _normalize_whitespace(text, model),
        make_round_trip,
        "ids array<int>, decoded string",
    )


def decode_ids(ids: Column, model: PieceModel) -> Column:
    """Decode token ids to text, inverting the transducer. A null or empty list decodes to an empty string.

    Control ids and null entries are skipped, out-of-vocabulary ids decode as the unknown piece, and each
    invalid UTF-8 byte becomes U+FFFD. The round trip is lossless, except that a literal space mark (U+2581)
    decodes as a space and that a model with ``squeeze_spaces`` drops extra spaces.
    """
    return map_slices(
        F.coalesce(ids.cast("array<int>"), F.array()),
        partial(_make_decoder, model),
        "string",
    )


def _normalize_whitespace(text: Column, model: PieceModel) -> Column:
    """Trim the text, collapse repeated spaces and add the dummy prefix, as configured by the model."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    if model.squeeze_spaces:
        text = F.rtrim(
            F.ltrim(F.regexp_replace(text, " {2,}", " ")), F.lit(" " + SPACE_MARK)
        )
    if model.dummy_prefix:
        text = F.when(text != "", F.concat(F.lit(" "), text)).otherwise("")
    return text


def _make_encoder(transducer: Transducer) -> ArrayFunction:
    def encode_words(words: pa.Array) -> pa.ListArray:
        chunks = list(slices(words, _LATTICE_BYTES)) or [words]
        return pa.concat_arrays([transducer.encode(chunk) for chunk in chunks])

    word_cache = WordCache(encode_words)

    def encode(texts: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(texts)
        # A space starts a word unless the previous byte is a space or could be the end of a space mark,
        # because the two could then merge.
        is_space = data == ord(" ")
        is_mark_end = data == SPACE_MARK.encode()[-1]
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = is_space[1:] & ~(is_space | is_mark_end)[:-1]
        is_word_start[offsets] = True
        starts = np.flatnonzero(is_word_start)
        words = to_binary_array(data, starts, pa.string()).dictionary_encode()
        ids = word_cache(words.dictionary).take(words.indices)
        return to_list_array(
            ids.flatten(),
            lengths_to_offsets(list_lengths(ids))[np.searchsorted(starts, offsets)],
        )

    return encode


def _make_decoder(model: PieceModel) -> ArrayFunction:
    unknown_id = len(model.pieces)
    null_id = len(model.pieces) + 1
    surfaces = pa.array(
        [*map(_get_surface_bytes, model.pieces), _UNKNOWN_SURFACE.encode(), b""]
    )
    has_output = pc.binary_length(surfaces).to_numpy() > 0
    has_prefix = [
        model.dummy_prefix and piece.text.startswith(SPACE_MARK)
        for piece in model.pieces
    ]
    has_prefix = np.array([*has_prefix, False, False])

    def decode(id_lists: pa.ListArray) -> pa.Array:
        flat_ids = id_lists.flatten()
        bounds = lengths_to_offsets(list_lengths(id_lists))
        in_vocab = pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, unknown_id))
        ids = np.append(
            pc.if_else(in_vocab, flat_ids, unknown_id).fill_null(null_id).to_numpy(),
            unknown_id,
        )
        data, offsets = flatten_bytes(surfaces.take(ids))
        non_empty = np.flatnonzero(has_output[ids])
        starts = (
            offsets[bounds[:-1]]
            + has_prefix[ids[non_empty[np.searchsorted(non_empty, bounds[:-1])]]]
        )
        texts = [
            _decode_utf8(data[start:stop].tobytes())
            for start, stop in zip(starts, offsets[bounds[1:]])
        ]
        return pa.array(texts, pa.string())

    return decode


def _get_surface_bytes(piece: Piece) -> bytes:
    if piece.kind == NORMAL:
        return piece.text.replace(SPACE_MARK, " ").encode()
    if piece.kind == BYTE:
        return bytes([int(piece.text.strip("<>"), 16)])
    return b"" if piece.kind == CONTROL else _UNKNOWN_SURFACE.encode()


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
