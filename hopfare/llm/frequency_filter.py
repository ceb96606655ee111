"""A log-frequency Bloom filter that stores approximate counts of 64-bit keys in just over a byte each.

A count is quantized to the level ``1 + floor(log2(count))``, and the key is inserted once for each level
up to its own. A lookup probes successive levels until the first miss, so a level can be overestimated
but never underestimated. See Talbot and Osborne, "Smoothed Bloom filter language models" (EMNLP 2007).

The filter is sharded. A key's upper 32 bits select the shard, and its lower 32 bits, the *tag*, select a
512-bit block within it. Each level sets a few bits in one word of that block, so that all probes for a
key hit the same cache line.
"""

from itertools import count
from typing import NamedTuple

import numpy as np

from hopfare.llm.arrays import concat_ranges

_BLOCK_WORDS = 8
_BITS_PER_KEY = 5
_MAX_LEVEL = 63
_KEY_BATCH_SIZE = 1 << 15


class FrequencyFilter(NamedTuple):
    words: np.ndarray
    """The 64-bit words of all shards, concatenated."""

    bounds: np.ndarray
    """The start offset of each shard, then the end of the last. A shard without keys may have no words."""

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return the level of each unsigned key, or 0 if it is absent."""
        batches = np.array_split(keys, len(keys) // _KEY_BATCH_SIZE + 1)
        return np.concatenate([self._probe(batch) for batch in batches])

    def _probe(self, keys: np.ndarray) -> np.ndarray:
        shard_ids = get_shard_ids(keys, len(self.bounds) - 1)
        tags = keys & 0xFFFFFFFF
        shard_starts = self.bounds[shard_ids]
        shard_sizes = self.bounds[shard_ids + 1] - shard_starts
        block_offsets = shard_starts + _block_starts(tags, shard_sizes)
        levels = np.zeros(len(keys), np.int8)
        active_idx = np.flatnonzero(shard_sizes)
        for level in count(1):
            word_idx, masks = _compute_bit_masks(tags[active_idx], np.uint64(level))
            active_idx = active_idx[
                self.words[block_offsets[active_idx] + word_idx] & masks == masks
            ]
            if not len(active_idx) or level > _MAX_LEVEL:
                return levels
            levels[active_idx] = level


def get_shard_ids(keys: np.ndarray, shards: int) -> np.ndarray:
    """Return the shard id of each unsigned key. Sorted keys yield sorted shard ids."""
    return (((keys >> 32) * shards) >> 32).view(np.int64)


def build_shard(
    tags: np.ndarray, counts: np.ndarray, bits_per_entry: int
) -> np.ndarray:
    """Build the word array of one shard from distinct tags and their positive counts."""
    levels = np.frexp(counts)[1].astype(np.int64)
    num_words = (
        levels.sum() * bits_per_entry // (64 * _BLOCK_WORDS) + 1
    ) * _BLOCK_WORDS
    tags = np.repeat(tags.astype(np.uint64), levels)
    word_idx, masks = _compute_bit_masks(
        tags, concat_ranges(np.ones_like(levels), levels).view(np.uint64)
    )
    words = np.zeros(num_words, np.uint64)
    np.bitwise_or.at(words, _block_starts(tags, num_words) + word_idx, masks)
    return words


def estimate_counts(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of the count range that each level represents."""
    return np.append(0, 0.75 * 2.0 ** np.arange(1, _MAX_LEVEL + 1) - 0.5)[levels]


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, using its published multipliers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def _block_starts(tags: np.ndarray, shard_sizes: np.ndarray) -> np.ndarray:
    return ((tags.view(np.int64) * (shard_sizes // _BLOCK_WORDS)) >> 32) * _BLOCK_WORDS


def _compute_bit_masks(
    tags: np.ndarray, levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index within the block and the bit mask for each tag at its level."""
    hashes = splitmix64_mix(tags | (levels << np.uint64(32)))
    masks = np.zeros_like(hashes)
    for i in range(_BITS_PER_KEY):
        masks |= np.uint64(1) << ((hashes >> (6 * i)) & 63)
    return (hashes >> 61).view(np.int64), masks
