"""Arrow and NumPy helpers that run on executors, processing a few megabytes of text at a time."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 4 << 20

# Byte translation tables for ``split_words``. Any byte mapped to a space is a word separator.
KEEP_CASE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWER_CASE = KEEP_CASE.lower()

ArrayFunction = Callable[[pa.Array], pa.Array]


def map_slices(
    values: Column, func_factory: Callable[[], ArrayFunction], result_type: str
) -> Column:
    """Apply an array function to a string, binary, integer or numeric array column in bounded slices.

    ``func_factory`` is called once per task and returns the function, so it can load a model or
    initialize a cache.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = None
        for batch in batches:
            func = func or func_factory()
            yield from map(func, slices(batch))
            # Otherwise the Arrow and system allocators would each retain their peak memory usage.
            for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
                pool.release_unused()

    return F.arrow_udf(apply, result_type)(values)


def slices(values: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Return slices of about ``size`` bytes. Values are never split, so a large one can exceed that."""
    if pa.types.is_list(values.type):
        sizes = list_lengths(values) * values.type.value_type.byte_width
    elif pa.types.is_integer(values.type):
        sizes = np.full(len(values), values.type.byte_width)
    else:
        sizes = pc.binary_length(values).fill_null(0).to_numpy()
    return (
        values[start:stop]
        for start, stop in pairwise(find_run_offsets(np.cumsum(sizes) // size))
    )


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the end offset of the last run."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType | None = None
) -> pa.Array:
    """Build an array from the bytes between consecutive ``offsets``, without copying ``data``."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type or pa.binary(), len(offsets) - 1, buffers)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and their offsets. Nulls are treated as empty."""
    utf32_bytes = flatten_bytes(texts)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<i4"), lengths_to_offsets(
        pc.utf8_length(texts).fill_null(0).to_numpy()
    )


class WordBatch(NamedTuple):
    """The dictionary-encoded words of a batch of texts, in order."""

    vocabulary: pa.Array
    """The distinct words."""

    codes: np.ndarray
    """The vocabulary index of each word occurrence."""

    bounds: np.ndarray
    """Offsets into ``codes``: text ``i`` spans ``bounds[i]`` to ``bounds[i + 1]``."""

    starts: np.ndarray
    """The byte offset of each occurrence in the output of :func:`flatten_bytes`."""


def split_words(
    texts: pa.Array, translation: bytes, split_chars: bytes = b""
) -> WordBatch:
    """Apply a byte translation, then split on spaces and before any of ``split_chars`` that follows a-z."""
    data, offsets = flatten_bytes(texts)
    data = np.frombuffer(data.tobytes().translate(translation), np.uint8)
    is_space = data == ord(" ")
    is_boundary = np.append(True, is_space)
    is_boundary[offsets] = True
    if split_chars:
        is_letter = (data >= ord("a")) & (data <= ord("z"))
        ends = 1 + np.flatnonzero(is_letter[:-1] & ~is_letter[1:])
        is_boundary[ends[np.isin(data[ends], list(split_chars))]] = True
    starts = np.flatnonzero(is_boundary[:-1] & ~is_space)
    untrimmed = to_binary_array(data, np.append(starts, len(data)), pa.string())
    encoded = pc.ascii_rtrim(untrimmed, " ").dictionary_encode()
    return WordBatch(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, offsets),
        starts,
    )


class WordCache:
    """Memoize an expensive per-word function for the first ``capacity`` words seen in a task."""

    def __init__(self, func: ArrayFunction, capacity: int = 500_000):
        self._function, self._capacity = func, capacity
        self._words = pa.array([], pa.string())
        self._values = func(self._words)

    def __call__(self, distinct_words: pa.Array) -> pa.Array:
        indices = (
            pc.index_in(distinct_words, self._words).fill_null(-1).to_numpy().copy()
        )
        is_miss = indices < 0
        new_words = distinct_words.filter(is_miss)
        indices[is_miss] = len(self._words) + np.arange(len(new_words))
        values = pa.concat_arrays([self._values, self._function(new_words)])
        if len(self._words) < self._capacity and self._words.nbytes < 4 * SLICE_BYTES:
            self._words, self._values = (
                pa.concat_arrays([self._words, new_words]),
                values,
            )
        return values.take(indices)


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add edges to a union-find forest in which each vertex points to the smallest in its component."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
