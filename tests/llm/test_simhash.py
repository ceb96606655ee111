import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from hopfare.llm.golay import GolayHash
from hopfare.llm.simhash import (
    find_near_duplicate_links,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    find_connected_components,
    documents,
    generate_text,
    min_non_null,
    split,
)
from tests.support import assert_rows_equal

NEAR_DUPLICATE_ROWS = [
    (100 + n, f"{generate_text(n % 3, 300)} {generate_text(n, 2)}") for n in range(90)
]


def fingerprint(text: str | None, width: int = 3) -> int:
    words = split(text)
    shingles = [
        words[n : n + width] for n in range(max(len(words) - width + 1, 1)) if words
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_clusters(
    rows: list[tuple], width: int = 3, max_distance: int = 3
) -> list[tuple]:
    simhashes = [fingerprint(text, width) for _, text in rows]
    clusters = find_connected_components(
        len(rows),
        lambda a, b: (simhashes[a] ^ simhashes[b]).bit_count() <= max_distance,
    )
    return [
        (
            id_,
            f"{simhash:016x}",
            min_non_null(rows[n][0] for n in cluster),
            len(cluster),
        )
        for (id_, _), simhash, cluster in zip(rows, simhashes, clusters)
    ]


def to_signed_int64(values: list[int]) -> pa.Array:
    return pa.array(np.array(values, np.uint64).view(np.int64))


@pytest.mark.parametrize(
    "centre", [0, 2**64 - 1, *[random.Random(n).getrandbits(64) for n in range(6)]]
)
def test_fingerprints_within_hamming_distance_three_share_a_key(centre):
    bit_flips = [bits for count in range(4) for bits in combinations(range(64), count)]
    hamming_ball = to_signed_int64(
        [centre ^ sum(1 << bit for bit in bits) for bits in bit_flips]
    )
    centre_keys, *neighbor_keys = GolayHash()(hamming_ball).to_pylist()
    assert all(map(set(centre_keys).intersection, neighbor_keys))


def test_random_fingerprints_rarely_collide():
    rng = random.Random(1)
    keys = (
        GolayHash()(to_signed_int64([rng.getrandbits(64) for _ in range(20_000)]))
        .flatten()
        .to_numpy()
    )
    assert len(keys) < 35 * 20_000 and len(keys) - len(np.unique(keys)) < 100


@pytest.mark.parametrize(
    "width, distance, rows_per_task", [(3, 3, 10**6), (3, 3, 6), (1, 1, 10**6)]
)
def test_clusters_match_brute_force(spark, task_size, width, distance, rows_per_task):
    task_size(rows_per_task)
    rows = EDGE_CASE_ROWS + NEAR_DUPLICATE_ROWS
    expected = brute_force_clusters(rows, width, distance)
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) + 10
    assert_rows_equal(
        group_near_duplicates(documents(spark, rows), width, distance), expected
    )


def test_links_respect_max_hamming_distance_across_batches(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    one_bit_per_segment = 1 | 1 << 30 | 1 << 63
    four_extra_bits = 0b1111 << 4
    simhashes = to_signed_int64(
        [0, one_bit_per_segment, one_bit_per_segment | four_extra_bits]
    )
    links_df = find_near_duplicate_links(
        spark.createDataFrame(pa.table({"bits": simhashes})), 3
    )
    assert_rows_equal(links_df.distinct(), [(simhashes[1].as_py(), 0)])


def test_dedup_keeps_only_min_id_per_cluster(spark):
    rows = EDGE_CASE_ROWS + NEAR_DUPLICATE_ROWS
    simhashes = [fingerprint(text) for _, text in rows]
    components = find_connected_components(
        len(rows), lambda a, b: (simhashes[a] ^ simhashes[b]).bit_count() <= 3
    )
    clusters = set(map(frozenset, components))
    input_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(input_df)
    assert deduped_df.dtypes == input_df.dtypes
    assert_rows_equal(
        deduped_df.select("doc_id"),
        [(min_non_null(rows[n][0] for n in cluster),) for cluster in clusters],
    )


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="max_distance"):
        group_near_duplicates(documents(spark, []), max_distance=4)
