"""Detect abusive terms with fuzzy matching and weight each hit by its context."""

import re
from collections.abc import Mapping
from string import punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hopfare.llm.arrays import (
    LOWER_CASE,
    WordCache,
    WordBatch,
    to_struct_array,
    flatten_bytes,
    find_run_offsets,
    split_words,
)
from hopfare.llm.lexicon import Lexicon

CONTEXT_BYTES = 160
CONTEXT_WORDS = 4

# Hit strength multipliers for edit distances 0, 1 and 2, and for each type of context.
EDIT_FACTORS = np.array([1.0, 0.8, 0.6])
QUOTED, REPORTED, ADDRESSED = 0.15, 0.5, 1.5

# Words that introduce reported speech or the mention of a word, in English, German, French and Spanish.
_REPORTING_WORDS = frozenset(
    "said says wrote called calling quoted quote word words term slur sagte schrieb nannte zitat wort "
    "dit écrit traité citation mot dijo escribió llamó cita palabra".split()
)
# Second-person words in the same languages.
_SECOND_PERSON_WORDS = frozenset(
    "you your yourself du dich dein bist tu toi vous tú eres usted".split()
)

# Map leetspeak digits to the letters they resemble. Mask characters can replace a letter inside a word,
# so they aren't treated as separators; all other ASCII punctuation is.
_MASK_CHARS = "*@$"
_SEPARATORS = "".join(char for char in punctuation if char not in _MASK_CHARS).encode()
_NORMALIZATION_TABLE = LOWER_CASE.translate(
    bytes.maketrans(b"013457" + _SEPARATORS, b"oieast" + b" " * len(_SEPARATORS))
)
_EDGE_PUNCTUATION = _MASK_CHARS + "“”„‘’«»¡¿…–—\N{NO-BREAK SPACE}"

_OPENING_QUOTE = re.compile(
    r"""(?:(?<![\w.,!?])"(?!\s)|[“„«])[^"“”„«»]*\Z|(?<!\S)['‘][^'‘’]*\Z"""
)
_CLOSING_QUOTE = re.compile(r"""["“”»]|['’](?!\w)""")
_REPLY_LINE = re.compile(r"\n *>[^\n]*\Z")
_WORD = re.compile(r"\w+")
_SENTENCE_END = re.compile(r"[.!?]")


class TermHits(NamedTuple):
    """Term occurrences in a batch of texts, in order, and the word count of each text."""

    text: np.ndarray
    term: np.ndarray
    edits: np.ndarray
    start: np.ndarray
    strength: np.ndarray
    text_words: np.ndarray

    def evidence(self, num_terms: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a score per (text, term) pair: 1 for a single unweighted hit, saturating below 2."""
        pair_keys, pair_idx = np.unique(
            self.text * num_terms + self.term, return_inverse=True
        )
        strength = np.bincount(pair_idx, self.strength)
        return *np.divmod(pair_keys, max(num_terms, 1)), 2 * strength / (1 + strength)


def split_normalized_words(texts: pa.Array) -> WordBatch:
    """Split texts into words normalized for lexicon lookup. The vocabulary may contain duplicates."""
    words = split_words(texts, _NORMALIZATION_TABLE)
    return words._replace(
        vocabulary=pc.utf8_lower(pc.utf8_trim(words.vocabulary, _EDGE_PUNCTUATION))
    )


def context_factor(before: str, after: str) -> float:
    """Return a multiplier that down-weights quoted or reported terms and boosts those aimed at the reader.

    ``after`` starts with the term itself, including any leading punctuation.
    """
    from_term = after.lstrip(_EDGE_PUNCTUATION)
    before += after.removesuffix(from_term)
    line_before = before.rpartition("\n")[2]
    line_after = from_term.partition("\n")[0]
    in_quotes = _CLOSING_QUOTE.search(line_after) and _OPENING_QUOTE.search(line_before)
    words_before = _WORD.findall(_SENTENCE_END.split(line_before)[-1].lower())[
        -CONTEXT_WORDS:
    ]
    words_after = _WORD.findall(_SENTENCE_END.split(line_after)[0].lower())[
        1 : 1 + CONTEXT_WORDS
    ]
    factor = 1.0 if _REPORTING_WORDS.isdisjoint(words_before) else REPORTED
    if in_quotes or _REPLY_LINE.search(before):
        return factor * QUOTED
    return (
        factor
        if _SECOND_PERSON_WORDS.isdisjoint(words_before + words_after)
        else factor * ADDRESSED
    )


class TermMatcher:
    """Match each word to the nearest term by edit distance, skipping the ``innocent`` allowlist."""

    def __init__(self, allowed_edits: Mapping[str, int], innocent: list[str]):
        self._lexicon = Lexicon(allowed_edits)
        self._innocent = pa.array(innocent, pa.string())
        self._readings = WordCache(self._read)

    def __call__(self, texts: pa.Array) -> TermHits:
        words = split_normalized_words(texts)
        term_ids, edits = (
            field.to_numpy() for field in self._readings(words.vocabulary).flatten()
        )
        hits = np.flatnonzero((term_ids >= 0)[words.codes])
        term_ids = term_ids[words.codes[hits]]
        edits = edits[words.codes[hits]]
        data, offsets = flatten_bytes(texts)
        text_idx = np.searchsorted(words.bounds, hits, side="right") - 1
        starts = words.starts[hits] - offsets[text_idx]
        windows = (
            _get_context_windows(data[offsets[i] : offsets[i + 1]], start)
            for i, start in zip(text_idx, starts)
        )
        strength = EDIT_FACTORS[edits] * [context_factor(*window) for window in windows]
        return TermHits(
            text_idx, term_ids, edits, starts, strength, np.diff(words.bounds)
        )

    def _read(self, words: pa.Array) -> pa.StructArray:
        matches = self._lexicon.matches(words)
        nearest = matches[:, find_run_offsets(matches[0])[:-1]]
        is_allowlisted = pc.is_in(words.take(nearest[0]), self._innocent).to_numpy(
            zero_copy_only=False
        )
        word_matches = np.full((2, len(words)), -1, np.int32)
        word_matches[:, nearest[0, ~is_allowlisted]] = nearest[1:, ~is_allowlisted]
        return to_struct_array(term=word_matches[1], edits=word_matches[0])


def _get_context_windows(text: np.ndarray, start: int) -> tuple[str, str]:
    """Return the context before and from ``start``. The start of the text counts as a line start."""
    before = (
        text[max(start - CONTEXT_BYTES, 0) : start].tobytes().decode(errors="ignore")
    )
    after = text[start : start + CONTEXT_BYTES].tobytes().decode(errors="ignore")
    return "\n" + before if start <= CONTEXT_BYTES else before, after
