"""Score documents with an n-gram model whose counts are stored in a log-frequency Bloom filter.

Texts are split on ASCII whitespace, with A-Z lowercased, and end with one boundary token. The boundary
token is also the context of a text's first word. Null texts are treated as empty.

Training counts every n-gram of every document. Tasks pre-aggregate each slice of texts and emit one row
per filter shard (:mod:`hopfare.llm.frequency_filter`), so frequent n-grams don't become hot keys.
The filter grows with the corpus. It is broadcast if it fits the size limit; otherwise each slice
shuffles its distinct lookups to the shards in the same way, which produces identical scores.

Exact word counts provide a unigram baseline alongside the model's score. Frequent words are broadcast,
and the long tail is looked up with a join.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopfare.llm.arrays import (
    LOWER_CASE,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    list_lengths,
    map_slices,
    concat_ranges,
    find_run_offsets,
    slices,
    split_words,
)
from hopfare.llm.columns import text_or_empty
from hopfare.llm.frequency_filter import (
    FrequencyFilter,
    build_shard,
    estimate_counts,
    splitmix64_mix,
    get_shard_ids,
)
from hopfare.runtime import (
    materialize,
    materialize_with_metrics,
    rows_per_task,
    union_all,
)

MAX_BROADCAST_BYTES = 256 << 20
MAX_BROADCAST_WORDS = 500_000
ADDED_COUNT = 0.1

# Maximum interpolation weight of a higher-order estimate, and the context count at which it gets half of that.
FULL_TRUST, HALF_TRUST_COUNT = 0.7, 50

_LONGEST_BROADCAST_WORD = 64
_SHARD_KEYS = 500_000


class Smoothing(NamedTuple):
    """Interpolates n-gram estimates of increasing order, starting from add-0.1 unigrams."""

    order: int
    tokens: int
    distinct_tokens: int

    @property
    def unigram_total(self) -> float:
        return self.tokens + ADDED_COUNT * (self.distinct_tokens + 1)

    def log_probabilities(self, levels: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each text, given filter levels indexed by order and position."""
        positions = _token_positions(offsets)
        counts = np.minimum(estimate_counts(levels[0]), self.tokens)
        probs = (counts + ADDED_COUNT) / self.unigram_total
        for min_position, order_levels in enumerate(levels[1:]):
            context_counts = np.roll(counts, 1) * (positions >= min_position)
            # An n-gram can't be more frequent than its prefix or suffix; this cap corrects some false positives.
            counts = np.minimum(
                estimate_counts(order_levels), np.minimum(context_counts, counts)
            )
            weight_per_count = FULL_TRUST / (context_counts + HALF_TRUST_COUNT)
            probs = (
                weight_per_count * counts
                + (1 - weight_per_count * context_counts) * probs
            )
        return np.add.reduceat(np.log10(probs), offsets[:-1])


class NgramModel(NamedTuple):
    smoothing: Smoothing

    vocabulary: DataFrame
    """Exact ``count`` of each ``word``. The boundary token is the empty string."""

    filter_shards: DataFrame
    """Filter ``bits`` of each non-empty ``shard``."""

    shards: int
    filter_bytes: int


def train_ngram_model(
    documents: DataFrame, order: int = 2, bits_per_entry: int = 10
) -> NgramModel:
    """Train a model by counting all n-grams up to ``order`` in the full texts, including duplicate rows.

    At ten bits per entry the false positive rate is about 2%. A model trained on an empty DataFrame
    assigns probability 1 to every text.
    """
    if order < 1 or bits_per_entry < 1:
        raise ValueError("order and bits_per_entry must be positive")
    texts = documents.select(text_or_empty().alias("text"))
    word_counts = texts.mapInArrow(_count_words, "word string, count long")
    vocabulary, vocab_metrics = materialize_with_metrics(
        word_counts.groupBy("word").agg(F.sum("count").alias("count")),
        tokens=F.sum("count"),
        distinct=F.count("*"),
    )
    smoothing = Smoothing(
        order, vocab_metrics["tokens"] or 0, vocab_metrics["distinct"]
    )
    shards = (
        smoothing.distinct_tokens + smoothing.tokens * (order - 1)
    ) // _SHARD_KEYS + 1

    def build_filter_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        bit_array = build_shard(*_merge_counts(batches), bits_per_entry)
        yield pa.record_batch({"shard": pa.array(key), "bits": [bit_array.tobytes()]})

    count_fn = partial(_count_ngrams, order=order, shards=shards)
    partial_counts = texts.mapInArrow(
        count_fn, "shard long, tags array<int>, counts array<int>"
    )
    filter_shards, filter_metrics = materialize_with_metrics(
        partial_counts.groupBy("shard").applyInArrow(
            build_filter_shard, "shard long, bits binary"
        ),
        size=F.sum(F.length("bits")),
    )
    return NgramModel(
        smoothing, vocabulary, filter_shards, shards, filter_metrics["size"] or 0
    )


def score_documents(
    documents: DataFrame,
    model: NgramModel,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each input row.

    ``score`` is the log10 probability of the full text under the model, and ``base_score`` is the same
    under exact add-0.1 unigrams. ``n_known`` counts the tokens seen in training. A null or empty text
    consists of just the boundary token. Null ids and duplicate rows are scored normally, other columns
    are ignored, and empty input returns no rows.
    """
    smoothing = model.smoothing
    can_broadcast = model.filter_bytes <= max_broadcast_bytes
    broadcasts = [_broadcast_frequent_words(model.vocabulary)]
    if can_broadcast:
        broadcasts.append(_broadcast_filter(model))
        ngrams = partial(_score_with_broadcast_filter, smoothing, broadcasts[1])
        ngrams_type = "double"
        extra_cols = []
    else:
        ngrams = _row_indices_in_slice
        ngrams_type = "long"
        extra_cols = [text_or_empty().alias("text")]
    score_fn = partial(
        _compute_partial_base_scores, frequent=broadcasts[0], ngrams=ngrams
    )
    schema = f"n_tokens long, known long, log_counts double, rare_words array<string>, ngrams {ngrams_type}"
    scores_col = map_slices(text_or_empty(), lambda: score_fn, schema)
    partial_scores = documents.select(
        "doc_id", *extra_cols, scores_col.alias("read")
    ).select("*", "read.*")
    indexed_df = materialize(
        partial_scores.drop("read").withColumn("row", F.monotonically_increasing_id())
    )
    for broadcast in broadcasts:
        broadcast.unpersist()
    gain = F.log10(F.col("count") / ADDED_COUNT + 1)
    rare_word_stats = (
        indexed_df.select("row", F.explode("rare_words").alias("word"))
        .join(model.vocabulary, "word")
        .groupBy("row")
        .agg(F.count("*").alias("rare_known"), F.sum(gain).alias("gain"))
    )
    if can_broadcast:
        scored_df = indexed_df.withColumnRenamed("ngrams", "score")
    else:
        texts = indexed_df.selectExpr("row - ngrams AS slice", "row", "text")
        scored_df = indexed_df.join(_score_by_shuffle(texts, model), "row")
    log_total = F.col("n_tokens") * math.log10(smoothing.unigram_total)
    return scored_df.join(rare_word_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.zeroifnull("rare_known")).alias("n_known"),
        (F.col("log_counts") + F.zeroifnull("gain") - log_total).alias("base_score"),
        "score",
    )


class _Tokens(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Tokens":
        words = split_words(texts, LOWER_CASE)
        codes = np.insert(words.codes, words.bounds[1:], len(words.vocabulary))
        vocabulary = pa.concat_arrays([words.vocabulary, pa.array([""])])
        return cls(vocabulary, codes, words.bounds + np.arange(len(words.bounds)))

    def keys(self, order: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each position, indexed by order and position.

        Each text is preceded by another text's boundary token. N-grams that extend back past it are invalid.
        """
        words = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        keys = [
            np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))[
                self.codes
            ]
        ]
        while len(keys) < order:
            keys.append(splitmix64_mix(np.roll(keys[-1], 1)) + keys[0])
        return np.array(keys)


def _token_positions(offsets: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each token within its text."""
    return concat_ranges(np.zeros_like(offsets[1:]), np.diff(offsets))


def _tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[_Tokens]:
    return (_Tokens.of(texts) for batch in batches for texts in slices(batch["text"]))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for tokens in _tokenize_batches(batches):
        yield pa.record_batch(
            {"word": tokens.vocabulary, "count": np.bincount(tokens.codes)}
        )


def _ngrams_by_shard(tokens: _Tokens, order: int, shards: int) -> pa.RecordBatch:
    """Return one row per ``shard`` with the ``tags`` and ``counts`` of its distinct n-grams."""
    is_valid = _token_positions(tokens.bounds) >= np.arange(-1, order - 1)[:, None]
    keys, counts = np.unique(tokens.keys(order)[is_valid], return_counts=True)
    shard_ids = get_shard_ids(keys, shards)
    offsets = find_run_offsets(shard_ids)
    tags, counts = (
        to_list_array(values.astype(np.int32), offsets) for values in (keys, counts)
    )
    return pa.record_batch(
        {"shard": shard_ids[offsets[:-1]], "tags": tags, "counts": counts}
    )


def _count_ngrams(
    texts: Iterator[pa.RecordBatch], order: int, shards: int
) -> Iterator[pa.RecordBatch]:
    for tokens in _tokenize_batches(texts):
        yield _ngrams_by_shard(tokens, order, shards)


def _merge_counts(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """Sum a shard's partial counts incrementally, keeping one entry per distinct tag in memory."""
    tags, counts = np.empty(0, np.int32), np.empty(0)
    for batch in batches:
        tags, inverse = np.unique(
            np.append(tags, batch["tags"].flatten()), return_inverse=True
        )
        counts = np.bincount(inverse, np.append(counts, batch["counts"].flatten()))
    return tags.view(np.uint32), counts


def _broadcast_filter(model: NgramModel) -> Broadcast:
    shards = [np.empty(0, np.uint64)] * model.shards
    for shard, bits in model.filter_shards.toLocalIterator():
        shards[shard] = np.frombuffer(bits, np.uint64)
    filter_data = np.concatenate(shards), lengths_to_offsets(list(map(len, shards)))
    return model.filter_shards.sparkSession.sparkContext.broadcast(filter_data)


def _broadcast_frequent_words(vocabulary: DataFrame) -> Broadcast:
    """Broadcast the word counts of as many of the highest log2-frequency buckets as fit the row limit."""
    spark = vocabulary.sparkSession
    short_words = vocabulary.where(F.octet_length("word") <= _LONGEST_BROADCAST_WORD)
    bucket_col = F.floor(F.log2("count"))
    row_budget = min(MAX_BROADCAST_WORDS, rows_per_task(spark))
    top_buckets = []
    for bucket, num_words in sorted(
        short_words.groupBy(bucket_col).agg(F.count("*")).collect(), reverse=True
    ):
        row_budget -= num_words
        if row_budget >= 0:
            top_buckets.append(bucket)
    return spark.sparkContext.broadcast(
        short_words.where(bucket_col.isin(top_buckets)).toArrow().combine_chunks()
    )


def _compute_partial_base_scores(
    texts: pa.Array, frequent: Broadcast, ngrams: Callable[[_Tokens], pa.Array]
) -> pa.Array:
    """Sum log counts, treating words missing from ``frequent`` as unknown and listing them for a later join."""
    tokens, lookup = _Tokens.of(texts), frequent.value
    counts = (
        lookup["count"]
        .take(pc.index_in(tokens.vocabulary, lookup["word"]))
        .fill_null(0)
        .to_numpy()
    )
    rare_indices = np.flatnonzero((counts == 0)[tokens.codes])
    rare_offsets = np.searchsorted(rare_indices, tokens.bounds)
    return to_struct_array(
        n_tokens=np.diff(tokens.bounds),
        known=np.diff(tokens.bounds - rare_offsets),
        log_counts=np.add.reduceat(
            np.log10(counts + ADDED_COUNT)[tokens.codes], tokens.bounds[:-1]
        ),
        rare_words=to_list_array(
            tokens.vocabulary.take(tokens.codes[rare_indices]), rare_offsets
        ),
        ngrams=ngrams(tokens),
    )


def _score_with_broadcast_filter(
    smoothing: Smoothing, shared: Broadcast, tokens: _Tokens
) -> pa.Array:
    keys = pa.array(tokens.keys(smoothing.order).ravel()).dictionary_encode()
    levels = FrequencyFilter(*shared.value).levels(keys.dictionary.to_numpy())[
        keys.indices.to_numpy()
    ]
    return pa.array(
        smoothing.log_probabilities(levels.reshape(smoothing.order, -1), tokens.bounds)
    )


def _row_indices_in_slice(tokens: _Tokens) -> pa.Array:
    return pa.array(np.arange(len(tokens.bounds) - 1))


def _score_by_shuffle(texts: DataFrame, model: NgramModel) -> DataFrame:
    """Compute the ``score`` of each ``row`` from its ``text`` without broadcasting the filter.

    Each ``slice`` of a few megabytes deduplicates its n-gram lookups, so even the most frequent n-gram
    costs only four bytes per slice. The texts are then cogrouped with their slice's lookup results,
    which avoids exploding to one row per token.
    """
    smoothing, shards = model.smoothing, model.shards

    def build_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slice_id, batch in _iter_key_runs(batches, "slice"):
            lookups = _ngrams_by_shard(
                _Tokens.of(batch["text"]), smoothing.order, shards
            )
            yield lookups.drop_columns("counts").append_column(
                "slice", pa.repeat(slice_id, len(lookups))
            )

    def score_slice(slice_rows: pa.Table, results: pa.Table) -> pa.Table:
        tokens = _Tokens.of(slice_rows["text"].combine_chunks())
        tags = results["tags"].combine_chunks()
        keys = tokens.keys(smoothing.order).ravel()
        lookup_keys = get_shard_ids(keys, shards) << 32 | keys.astype(np.uint32)
        shard_ids = np.repeat(results["shard"].to_numpy(), list_lengths(tags))
        result_keys = shard_ids << 32 | tags.flatten().to_numpy().view(np.uint32)
        levels = pc.list_flatten(results["levels"]).take(
            pc.index_in(lookup_keys, pa.array(result_keys))
        )
        levels_by_order = levels.fill_null(0).to_numpy().reshape(smoothing.order, -1)
        scores = smoothing.log_probabilities(levels_by_order, tokens.bounds)
        return pa.table({"row": slice_rows["row"], "score": scores})

    lookups_df = texts.drop("row").mapInArrow(
        build_lookups, "shard long, tags array<int>, slice long"
    )
    results_df = (
        union_all([model.filter_shards, lookups_df])
        .repartition("shard")
        .sortWithinPartitions("shard", "slice")
        .mapInArrow(
            _probe_shards, "slice long, shard long, tags array<int>, levels array<byte>"
        )
    )
    cogrouped = texts.groupBy("slice").cogroup(results_df.groupBy("slice"))
    return cogrouped.applyInArrow(score_slice, "row long, score double")


def _probe_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Look up tags one shard at a time. A shard's ``bits`` row, if any, must precede its lookup rows."""
    current_shard = None
    for shard, batch in _iter_key_runs(batches, "shard"):
        if shard != current_shard:
            current_shard = shard
            bit_array = np.frombuffer(batch["bits"][0].as_py() or b"", np.uint64)
        lookups = batch.select(["slice", "shard", "tags"]).drop_null()
        tags = lookups["tags"].flatten().to_numpy().view(np.uint32).astype(np.uint64)
        levels = FrequencyFilter(bit_array, np.array([0, len(bit_array)])).levels(tags)
        yield lookups.append_column(
            "levels",
            to_list_array(levels, lengths_to_offsets(list_lengths(lookups["tags"]))),
        )


def _iter_key_runs(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield ``(value, rows)`` for each run of consecutive rows with the same ``key`` within a batch."""
    for batch in filter(len, batches):
        for start, stop in pairwise(find_run_offsets(batch[key].to_numpy())):
            yield batch[key][start].as_py(), batch[start:stop]
