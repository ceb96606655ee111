"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Documents with the same fingerprint are first collapsed into one vertex, so exact duplicates add no work
later. The distinct fingerprints are self-joined on their Golay keys (:mod:`hopfare.llm.golay`), which find
every pair within three bits, and candidates are verified by popcount. The join runs within sorted
partitions and emits a spanning forest instead of all pairs. A skewed key is split into tiles, and each
pair of tiles (a cell) is one unit of work.

A null text or a text with no words has fingerprint zero and is matched like any other.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopfare.llm.arrays import (
    lengths_to_offsets,
    map_slices,
    find_run_offsets,
    union_components,
)
from hopfare.llm.columns import row_hash, text_or_empty, row_struct
from hopfare.llm.golay import MAX_DISTANCE, GolayHash
from hopfare.llm.tables import with_components
from hopfare.operators.skew import with_join_hint, first_per_key
from hopfare.runtime import materialize, materialize_counted, rows_per_task

SEED = 42
TILE_ROWS = 1024


def group_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, hex ``fingerprint``, ``component_id`` and ``component_size`` for each input row.

    Fingerprints are linked if they differ in at most ``max_distance`` bits. ``component_id`` is the smallest
    ``doc_id`` in the connected component, and is null only if all its ids are null. Duplicate rows count as
    separate members. The full text is used, other columns are ignored, and empty input returns no rows.
    """
    return _assign_components(documents, shingle_words, max_distance).select(
        "member.doc_id",
        F.col("vertex").alias("fingerprint"),
        F.col("leader.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the smallest ``doc_id``, with all columns.

    Null ids sort last. Ties between rows with the same id are broken by a content hash.
    """
    duplicates = _assign_components(documents, shingle_words, max_distance).where(
        "component_size > 1"
    )
    keep_flags = duplicates.selectExpr("member", "member = leader AS stays").distinct()
    duplicate_keys, num_keys = materialize_counted(keep_flags)
    keyed_df = documents.select(row_struct(), _member_key())
    singletons = keyed_df.join(
        with_join_hint(duplicate_keys, num_keys), "member", "left_anti"
    )
    leaders = keyed_df.join(
        with_join_hint(duplicate_keys.where("stays"), num_keys), "member", "left_semi"
    )
    return singletons.unionByName(
        first_per_key(leaders, ["member"], [row_hash()])
    ).select("row.*")


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Compute the 64-bit SimHash: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    A-Z is lowercased first, and words are split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """
    return map_slices(
        text.cast("binary"),
        lambda: partial(_compute_fingerprints, width=shingle_words),
        "long",
    )


def find_near_duplicate_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return enough ``src``-``dst`` edges to connect all distinct ``bits`` values within ``max_distance``."""
    join_keys = map_slices(F.col("bits"), GolayHash, "array<long>")
    keyed_df = fingerprints.select(F.explode_outer(join_keys).alias("key"), "bits")
    tile_rows = min(TILE_ROWS, rows_per_task(fingerprints.sparkSession))
    tile_counts = keyed_df.groupBy("key").agg(
        F.ceil(F.count("*") / tile_rows).alias("tiles")
    )
    skewed_keys, num_skewed = materialize_counted(tile_counts.where("tiles > 1"))

    num_tiles = F.coalesce("tiles", F.lit(1))
    tile = F.pmod(F.xxhash64("bits"), num_tiles)
    return (
        keyed_df.join(with_join_hint(skewed_keys, num_skewed), "key", "left")
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .select(
            F.xxhash64("key", F.least(tile, "other"), F.greatest(tile, "other")).alias(
                "cell"
            ),
            "bits",
        )
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(
            partial(_verify_cells, max_distance=max_distance), "src long, dst long"
        )
    )


def _member_key() -> Column:
    """Build a row key from the id and text hash that sorts null ids last."""
    content_hash = F.xxhash64(text_or_empty()).alias("content")
    return F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", content_hash).alias(
        "member"
    )


def _to_hex(column: str) -> Column:
    return F.lower(F.lpad(F.hex(column), 16, "0")).alias(column)


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if shingle_words < 1 or not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"shingle_words must be positive and max_distance from 0 to {MAX_DISTANCE}"
        )
    bits = fingerprint(text_or_empty(), shingle_words).alias("bits")
    members = materialize(documents.select(_member_key(), bits))
    vertices, num_vertices = materialize_counted(
        members.groupBy("bits")
        .agg(F.min("member").alias("first"), F.count("*").alias("copies"))
        .withColumn("vertex", _to_hex("bits"))
    )
    edges = find_near_duplicate_links(vertices, max_distance).select(
        _to_hex("src"), _to_hex("dst")
    )
    return members.join(
        with_join_hint(with_components(vertices, edges), num_vertices), "bits"
    )


def _hash_shingles(text: bytes, width: int) -> np.ndarray:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*[words[offset:] for offset in range(min(width, len(words)))])
    )
    return np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)


def _compute_fingerprints(texts: pa.Array, width: int) -> pa.Array:
    hashes = [_hash_shingles(text or b"", width) for text in texts.to_pylist()]
    lengths = np.array(list(map(len, hashes)))
    non_empty = np.flatnonzero(lengths)
    starts = lengths_to_offsets(lengths)[non_empty]
    hash_bytes = np.ascontiguousarray(
        np.concatenate(hashes).view(np.uint8).reshape(-1, 8).T
    )
    bits = np.zeros((len(hashes), 64), bool)
    for bit in range(64):
        set_counts = np.add.reduceat(
            (hash_bytes[bit // 8] >> bit % 8) & 1, starts, dtype=np.int32
        )
        bits[non_empty, bit] = set_counts > lengths[non_empty] // 2
    return pa.array(np.packbits(bits, bitorder="little").view(np.int64))


def _verify_cells(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs within each cell and yield the edges of a spanning forest of the matches.

    Each step compares every row with the one ``lag`` rows after it, vectorized over all cells in the batch.
    """
    for cells, bits in _rebatch_by_cell(batches):
        unique_bits, vertex_ids = np.unique(bits, return_inverse=True)
        roots = np.arange(len(unique_bits))
        unsigned_bits = bits.view(np.uint64)
        cell_offsets = find_run_offsets(cells)
        rows = np.arange(len(cells))
        max_lag = np.repeat(cell_offsets[1:], np.diff(cell_offsets)) - rows - 1
        for lag in count(1):
            rows = rows[max_lag[rows] >= lag]
            if not len(rows):
                break
            matched = rows[
                np.bitwise_count(unsigned_bits[rows] ^ unsigned_bits[rows + lag])
                <= max_distance
            ]
            roots = union_components(
                roots, vertex_ids[matched], vertex_ids[matched + lag]
            )
        non_root = unique_bits[roots] != unique_bits
        yield pa.record_batch(
            {"src": unique_bits[roots][non_root], "dst": unique_bits[non_root]}
        )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch input sorted by cell, buffering each batch's last cell so that no cell spans two batches."""
    buffer = np.empty((2, 0), np.int64)
    for batch in filter(len, batches):
        buffer = np.hstack(
            [buffer, [batch["cell"].to_numpy(), batch["bits"].to_numpy()]]
        )
        complete_cells, buffer = np.hsplit(
            buffer, [np.searchsorted(buffer[0], buffer[0, -1])]
        )
        yield complete_cells
    yield buffer
