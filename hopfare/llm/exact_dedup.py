"""Exact text deduplication with a two-pass Bloom filter, using only Spark built-in functions.

The first pass adds every text's hash to a counting Bloom filter and keeps the counters that reach two.
The second pass probes that filter: a row that misses it is guaranteed unique and skips the shuffle. Only
the remaining candidates are shuffled and compared by SHA-256, so false positives affect only run time.

Texts are duplicates if they are identical after lowercasing A-Z; null is treated as empty. Each group keeps
the row with the largest ``doc_id``. Null ids sort lowest, and exactly one row is kept in case of a tie.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopfare.llm.columns import lower_ascii, row_hash, text_or_empty, row_struct
from hopfare.operators.skew import with_join_hint, first_per_key
from hopfare.runtime import materialize, materialize_counted

MAX_FILTER_WORDS = 4_000_000

# Each filter block has four 64-bit lanes of fifteen 4-bit counters. A hash selects one block and one
# counter in each of its lanes. At four rows per block, the false positive rate is about 1%.
_NUM_LANES = 4
_COUNTERS_PER_LANE = 15
_MAX_COUNTER_VALUE = 15
_ROWS_PER_BLOCK = 4
_LOW_BITS = int("1" * _COUNTERS_PER_LANE, 16)


def mark_exact_duplicates(
    documents: DataFrame, max_filter_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Texts of any length are read once and never shuffled. Other columns are ignored, and empty input gives
    no rows. See the module docstring for nulls and ties, and :func:`split_by_filter` for ``max_filter_words``.
    """
    row_key = F.struct(
        "doc_id", F.monotonically_increasing_id().alias("position")
    ).alias("member")
    hashed_df, num_rows = materialize_counted(documents.select(row_key, _text_sha256()))
    unique_df, candidates_df = split_by_filter(hashed_df, num_rows, max_filter_words)
    agg_exprs = [F.max("member").alias("keep"), F.count("*").alias("group_size")]
    groups_df, num_groups = materialize_counted(
        candidates_df.groupBy("text_sha256").agg(*agg_exprs)
    )
    singletons_df = unique_df.withColumns(
        {"keep": F.col("member"), "group_size": F.lit(1).cast("long")}
    )
    return singletons_df.unionByName(
        candidates_df.join(with_join_hint(groups_df, num_groups), "text_sha256")
    ).select(
        "member.doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("member.position") == F.col("keep.position")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    documents: DataFrame, max_filter_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """Deduplicate rows by text, preserving all input columns regardless of their names.

    Only candidate duplicates are shuffled.
    """
    hashed_df = documents.select(row_struct(), _text_sha256())
    unique_df, candidates_df = split_by_filter(
        hashed_df, documents.count(), max_filter_words
    )
    deduped_df = first_per_key(
        candidates_df, ["text_sha256"], [F.desc("row.doc_id"), row_hash()]
    )
    return unique_df.unionByName(deduped_df).select("row.*")


def split_by_filter(
    hashed_df: DataFrame, num_rows: int, max_filter_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``num_rows`` rows into those with a guaranteed unique ``text_sha256`` and candidate duplicates.

    The broadcast filter has one 64-bit word for each block that may contain a duplicate, up to
    ``max_filter_words``. Beyond that limit blocks share words, which only raises the false positive rate.
    """
    if max_filter_words < 1:
        raise ValueError("max_filter_words must be positive")
    block_id = F.pmod(F.xxhash64("text_sha256"), F.lit(num_rows // _ROWS_PER_BLOCK + 1))
    increments = [_counter_increment(lane) for lane in range(_NUM_LANES)]
    dup_flags = [_at_least_two(F.try_sum(increment)) for increment in increments]
    dup_mask = F.when(F.count("*") > _MAX_COUNTER_VALUE, -1).when(
        F.least(*dup_flags) > 0, _interleave_lanes(dup_flags)
    )
    bloom_filter_df = materialize(
        hashed_df.groupBy(block_id.alias("block"))
        .agg(dup_mask.alias("repeats"))
        .where("repeats IS NOT NULL")
        .groupBy((F.col("block") % max_filter_words).alias("word"))
        .agg(F.bit_or("repeats").alias("repeats"))
    )

    probes_df = hashed_df.withColumns(
        {"word": block_id % max_filter_words, "mask": _interleave_lanes(increments)}
    )
    joined_df = probes_df.join(F.broadcast(bloom_filter_df), "word", "left")
    # Use null-safe equality: with plain equality Spark infers a null check that rehashes the text per lane.
    is_candidate = F.col("repeats").bitwiseAND(F.col("mask")).eqNullSafe(F.col("mask"))
    return joined_df.where(~is_candidate).select(*hashed_df.columns), joined_df.where(
        is_candidate
    ).select(*hashed_df.columns)


def _text_sha256() -> Column:
    return F.sha2(lower_ascii(text_or_empty()), 256).alias("text_sha256")


def _counter_increment(lane: int) -> Column:
    """Return a lane value with a 1 in the counter selected by the row's hash."""
    counter_idx = F.pmod(F.hash(F.lit(lane), "text_sha256"), F.lit(_COUNTERS_PER_LANE))
    return F.call_function("shiftleft", F.lit(1).cast("long"), counter_idx * 4)


def _at_least_two(lane_sum: Column) -> Column:
    """Set each counter to 1 if it is at least two (any bit above its lowest is set), and to 0 otherwise."""
    higher_bits = [F.shiftright(lane_sum, shift) for shift in (1, 2, 3)]
    return reduce(lambda a, b: a.bitwiseOR(b), higher_bits).bitwiseAND(_LOW_BITS)


def _interleave_lanes(lanes: list[Column]) -> Column:
    """Pack lanes whose counters are all 0 or 1 into a single word."""
    return sum(F.shiftleft(lane, shift) for shift, lane in enumerate(lanes))
