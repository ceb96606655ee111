"""Blocking keys from the (23, 12) Golay code: 64-bit fingerprints within Hamming distance 3 share a key.

The code is perfect: every 23-bit word is within distance 3 of exactly one of 4096 codewords, its
*nearest* codeword. Its *near* codewords are the one or six within distance 4. It follows that:

* for two words at distance 1, the nearest codeword of each is a near codeword of the other;
* two words at distance 2 share a near codeword: the nearest codeword of the word between them.

A fingerprint is split into three segments. If at most three bits differ, then by the pigeonhole principle
either one segment is equal and the next differs by at most two bits, or each differs by exactly one.
Each case has its own key family, for about 33 keys in total. Two random fingerprints collide with a
probability of roughly one in 50 million. See Berkovich and El-Qawasmeh, "Reversing the error-correction
scheme for a fault-tolerant indexing" (The Computer Journal, 2000).
"""

from itertools import combinations

import numpy as np
import pyarrow as pa

from hopfare.llm.arrays import to_list_array, lengths_to_offsets

MAX_DISTANCE = 3

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_WORD_BITS, _INDEX_BITS, _CHECK_BITS = 23, 12, 11
_NEAR_CODEWORDS = 6

# The bit offset and width of each segment.
_SEGMENTS = [(0, 21), (21, 21), (42, 22)]
_FAMILY_SHIFT = 40


class GolayHash:
    def __init__(self):
        error_positions = (
            bits
            for weight in range(5)
            for bits in combinations(range(_WORD_BITS), weight)
        )
        error_patterns = [sum(1 << bit for bit in bits) for bits in error_positions]
        cosets = [[] for _ in range(1 << _CHECK_BITS)]
        for syndrome, pattern in zip(
            _compute_syndromes(np.array(error_patterns)).tolist(), error_patterns
        ):
            cosets[syndrome].append(pattern)
        self._errors = np.array(
            [coset * (_NEAR_CODEWORDS // len(coset)) for coset in cosets]
        )

    def near_codewords(self, words: np.ndarray) -> np.ndarray:
        """Return six near codeword indices per word, nearest first. If there is only one, it is repeated."""
        return (words[:, None] ^ self._errors[_compute_syndromes(words)]) >> _CHECK_BITS

    def __call__(self, fingerprints: pa.Array) -> pa.ListArray:
        """Return the distinct blocking keys of each fingerprint."""
        segments = [
            (fingerprints.to_numpy() >> offset) & ((1 << width) - 1)
            for offset, width in _SEGMENTS
        ]
        near_codewords = [self.near_codewords(segment) for segment in segments]
        key_families = [
            (segments[i - 1][:, None] << _INDEX_BITS) | near_codewords[i]
            for i in range(3)
        ]
        key_families.append(_one_error_per_segment_keys(segments, near_codewords))
        keys = np.sort(
            np.hstack(
                [family | (i << _FAMILY_SHIFT) for i, family in enumerate(key_families)]
            )
        )
        is_distinct = np.diff(keys, prepend=-1) != 0
        return to_list_array(
            keys[is_distinct], lengths_to_offsets(is_distinct.sum(axis=1))
        )


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return the remainder of each word, as a polynomial over GF(2), modulo the generator polynomial."""
    for bit in reversed(range(_CHECK_BITS, _WORD_BITS)):
        words = words ^ ((words >> bit) & 1) * (
            _GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS)
        )
    return words


def _one_error_per_segment_keys(
    segments: list[np.ndarray], near_codewords: list[np.ndarray]
) -> np.ndarray:
    """Build the keys that match fingerprints differing by exactly one bit in every segment.

    Such fingerprints have opposite parity in each segment. The one whose first segment has even parity
    enumerates all near codewords of that segment, and the other enumerates those of the second and third.
    Both use the nearest codeword for their remaining segments.
    """
    parity = [
        (np.bitwise_count(segment) & 1).astype(np.int64)[:, None]
        for segment in segments
    ]
    i, j = np.divmod(np.arange(_NEAR_CODEWORDS**2), _NEAR_CODEWORDS)
    keys = ((parity[0] ^ parity[1]) << 1) | (parity[0] ^ parity[2])
    for codewords, indices, use_all in zip(
        near_codewords, (i, i, j), (1 - parity[0], parity[0], parity[0])
    ):
        keys = (keys << _INDEX_BITS) | np.where(
            use_all, codewords[:, indices], codewords[:, :1]
        )
    return keys
