"""Identify the language of documents with a byte-level bidirectional GRU.

The full text is split into consecutive byte windows. The model (:mod:`hopfare.llm.gru`) classifies every
position, and a document's probabilities are the mean over its positions. Inference requires no shuffle,
and the model sent to each task has a fixed size of about 100 kB.
"""

from collections.abc import Collection
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopfare.llm.arrays import to_struct_array, flatten_bytes, map_slices, concat_ranges
from hopfare.llm.columns import text_or_empty, row_struct
from hopfare.llm.gru import PAD, ByteGRU, train_gru
from hopfare.llm.tables import oversampling_fraction, draw
from hopfare.operators.skew import top_per_key

UNDETERMINED = "und"
MAX_LANGUAGES = 500
WINDOW_BYTES = 64

_LETTER_PATTERN = r"\p{L}"
_WINDOWS_PER_DOCUMENT = 12
_WINDOW_BATCH_SIZE = 512


class LanguageIdentifier(NamedTuple):
    languages: list[str]
    network: ByteGRU | None

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return probabilities averaged over each text's bytes, with shape (text, language)."""
        data, offsets = flatten_bytes(texts)
        lengths = np.diff(offsets)
        window_counts = -(-lengths // WINDOW_BYTES)
        text_idx = np.repeat(np.arange(len(texts)), window_counts)
        starts = (
            offsets[text_idx]
            + concat_ranges(np.zeros_like(window_counts), window_counts) * WINDOW_BYTES
        )
        padded = np.concatenate([data, np.full(WINDOW_BYTES, PAD, np.int16)])
        window_view = np.lib.stride_tricks.sliding_window_view(padded, WINDOW_BYTES)
        prob_sums = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(starts), _WINDOW_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
            windows = window_view[starts[batch]]
            windows[
                np.arange(WINDOW_BYTES)
                >= (offsets[text_idx[batch] + 1] - starts[batch])[:, None]
            ] = PAD
            np.add.at(
                prob_sums,
                text_idx[batch],
                self.network.label(windows).sum(axis=1, dtype=float).T,
            )
        return prob_sums / np.maximum(lengths, 1)[:, None]

    def identify(self, texts: pa.Array) -> pa.StructArray:
        scores = np.zeros((len(texts), 1 + len(self.languages)))
        if self.network:
            has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
                zero_copy_only=False
            )
            scores[:, 1:] = self.probabilities(texts).clip(0, 1) * has_letter[:, None]
        labels = pa.array([UNDETERMINED, *self.languages])
        return to_struct_array(
            lang_pred=labels.take(scores.argmax(axis=1)), score=scores.max(axis=1)
        )


def train_identifier(
    labeled_df: DataFrame,
    documents_per_language: int = 1000,
    units: int = 16,
    steps: int = 200,
) -> LanguageIdentifier:
    """Train a model to predict ``lang`` from ``text``, ignoring rows with a null language or no letters.

    Spark samples at most ``documents_per_language`` distinct texts per language by hash, and twelve windows
    at pseudorandom offsets in each. Only this sample is collected to the driver, where the model is trained
    for ``steps`` batches. The result is deterministic, regardless of row order or partitioning.
    """
    train_df = labeled_df.select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    )
    train_df = train_df.where(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    counts = dict(
        train_df.groupBy("lang")
        .agg(F.approx_count_distinct("text"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not counts:
        return LanguageIdentifier([], None)

    fractions = [
        (lang, oversampling_fraction(documents_per_language, count))
        for lang, count in counts.items()
    ]
    fraction = F.create_map(*map(F.lit, chain.from_iterable(fractions)))[F.col("lang")]
    candidates_df = train_df.where(draw("text") < fraction).select(
        "lang", draw("text").alias("draw"), _sample_windows()
    )
    sample_df = top_per_key(
        candidates_df.distinct(), ["lang"], ["draw"], documents_per_language
    )
    examples: dict[str, list[np.ndarray]] = {}
    for row in sorted(sample_df.collect()):
        windows = np.full((len(row.windows), WINDOW_BYTES), PAD, np.int16)
        windows[:, : len(row.windows[0])] = [
            np.frombuffer(window, np.uint8) for window in row.windows
        ]
        examples.setdefault(row.lang, []).append(windows)
    network = train_gru(list(map(np.vstack, examples.values())), units, steps)
    return LanguageIdentifier(list(examples), network)


def identify_languages(
    documents: DataFrame, identifier: LanguageIdentifier
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its mean-pooled probability ``score`` for each input row.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the identifier is
    untrained. Ties are broken by language name, ascending. Null and duplicate ids pass through unchanged.
    Other columns are ignored, and empty input gives no rows.
    """
    return documents.select("doc_id", _predict_language(identifier)).select(
        "doc_id", "verdict.*"
    )


def filter_by_language(
    documents: DataFrame,
    identifier: LanguageIdentifier,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep the rows predicted as one of ``languages`` with at least ``min_score``, preserving all columns.

    ``languages`` defaults to all languages the identifier was trained on. An untrained identifier cannot
    classify any text, so in that case only texts without letters are dropped.
    """
    if not identifier.languages:
        return documents.where(text_or_empty().rlike(_LETTER_PATTERN))
    allowed_langs = set(identifier.languages if languages is None else languages) - {
        UNDETERMINED
    }
    is_accepted = F.col("verdict.lang_pred").isin(sorted(allowed_langs)) & (
        F.col("verdict.score") >= min_score
    )
    return (
        documents.select(row_struct(), _predict_language(identifier))
        .where(is_accepted)
        .select("row.*")
    )


def _predict_language(identifier: LanguageIdentifier) -> Column:
    return_type = "struct<lang_pred: string, score: double>"
    return map_slices(text_or_empty(), lambda: identifier.identify, return_type).alias(
        "verdict"
    )


def _sample_windows() -> Column:
    text_bytes = F.col("text").cast("binary")
    seed = F.xxhash64("text")
    num_offsets = F.greatest(F.octet_length("text") - WINDOW_BYTES + 1, F.lit(1))
    starts = [
        F.pmod(F.hash(seed, F.lit(i)), num_offsets)
        for i in range(_WINDOWS_PER_DOCUMENT)
    ]
    return F.array(
        *[F.substring(text_bytes, start + 1, WINDOW_BYTES) for start in starts]
    ).alias("windows")
