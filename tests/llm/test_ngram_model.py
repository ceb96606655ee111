import math
import random
from collections import Counter

import numpy as np
import pytest

from hopfare.llm import ngram_model
from hopfare.llm.frequency_filter import FrequencyFilter, build_shard
from hopfare.llm.jobs import ngram_scores
from hopfare.llm.jobs_sql import UNIGRAM_SCORES
from hopfare.llm.ngram_model import (
    FULL_TRUST,
    HALF_TRUST_COUNT,
    score_documents,
    train_ngram_model,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    query_documents,
    documents,
    generate_text,
    split,
)
from tests.support import assert_rows_equal

TRAINING_ROWS = EDGE_CASE_ROWS[::2] + [
    (100 + n, generate_text(n % 20)) for n in range(50)
]
SCORING_ROWS = [*EDGE_CASE_ROWS, (100, generate_text(0)), (101, "never seen " * 3)]


def brute_force_scores(order: int) -> list[tuple]:
    """Compute reference scores from exact n-gram counts, using the same quantisation as the model."""

    def extract_ngrams(text: str | None) -> list[list[tuple]]:
        tokens = ["", *split(text), ""]
        ends = range(2, len(tokens) + 1)
        return [
            [tuple(tokens[end - n : end]) for n in range(1, min(order, end) + 1)]
            for end in ends
        ]

    def get_quantised_count(ngram: tuple) -> float:
        return counts[ngram] and 0.75 * 2 ** counts[ngram].bit_length() - 0.5

    counts = Counter(
        ngram
        for _, text in TRAINING_ROWS
        for ngrams in extract_ngrams(text)
        for ngram in ngrams
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    smoothed_total = sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)
    rows = []
    for id_, text in SCORING_ROWS:
        num_in_vocab = base_score = score = 0
        for unigram, *higher_order_ngrams in extract_ngrams(text):
            prob = (get_quantised_count(unigram) + 0.1) / smoothed_total
            for ngram in higher_order_ngrams:
                if context_count := get_quantised_count(ngram[:-1]):
                    weight = (
                        FULL_TRUST * context_count / (context_count + HALF_TRUST_COUNT)
                    )
                    prob = (
                        weight * get_quantised_count(ngram) / context_count
                        + (1 - weight) * prob
                    )
            num_in_vocab += counts[unigram] > 0
            base_score += math.log10((counts[unigram] + 0.1) / smoothed_total)
            score += math.log10(prob)
        rows.append((id_, len(split(text)) + 1, num_in_vocab, base_score, score))
    return rows


def test_filter_never_undercounts_and_rarely_overcounts():
    keys = (
        np.random.default_rng(0).choice(2**32, 200_000, replace=False).astype(np.uint64)
    )
    counts = np.append(np.random.default_rng(1).zipf(2.5, 99_999), 2**50)
    filter_words = build_shard(keys[:100_000], counts, bits_per_entry=10)
    levels = FrequencyFilter(filter_words, np.array([0, len(filter_words)])).levels(
        keys
    )
    overcount = levels - np.array(
        [count.bit_length() for count in counts.tolist()] + [0] * 100_000
    )
    assert (
        overcount.min() == 0
        and (overcount > 0).mean() < 0.025
        and filter_words.nbytes < 200_000
    )


@pytest.mark.parametrize(
    ("order", "broadcast"), [(1, True), (2, False), (3, True), (3, False)]
)
def test_scores_match_brute_force_with_and_without_broadcast(
    spark, monkeypatch, task_size, order, broadcast
):
    monkeypatch.setattr(ngram_model, "_SHARD_KEYS", 10_000)
    task_size(200)
    model = train_ngram_model(
        documents(spark, TRAINING_ROWS), order, bits_per_entry=400
    )
    scored_df = score_documents(
        documents(spark, SCORING_ROWS), model, model.filter_bytes - (not broadcast)
    )
    results = scored_df.collect(), brute_force_scores(order)
    sorted_results = [
        sorted(rows, key=lambda row: (str(row[0]), row[3])) for rows in results
    ]
    for row, (*id_and_counts, base_score, score) in zip(*sorted_results, strict=True):
        assert list(row[:3]) == id_and_counts
        assert row.base_score == pytest.approx(base_score, rel=1e-9)
        assert row.score == pytest.approx(score, rel=1e-3)


def test_scores_are_independent_of_slice_and_batch_boundaries(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(ngram_model, "_SHARD_KEYS", 1)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    model = train_ngram_model(
        documents(spark, [(n, generate_text(0)) for n in range(3)]), order=3
    )
    assert model.filter_shards.count() < model.shards
    input_df = documents(
        spark, [(None, None), *[(n, generate_text(n % 4)) for n in range(40)]]
    )
    assert_rows_equal(
        score_documents(input_df, model, max_broadcast_bytes=0),
        score_documents(input_df, model),
    )


def test_word_order_affects_model_score_but_not_baseline(spark):
    model = train_ngram_model(
        documents(spark, [(n, generate_text(n % 5)) for n in range(200)])
    )
    shuffled_text = " ".join(random.Random(0).sample(generate_text(0).split(), 60))
    scored_df = score_documents(
        documents(spark, [(1, generate_text(0)), (2, shuffled_text)]), model
    )
    original, shuffled = sorted(scored_df.collect())
    assert original.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < original.base_score < original.score < 0


def test_handles_empty_training_and_scoring_input(spark):
    untrained = train_ngram_model(documents(spark, []))
    assert score_documents(documents(spark, []), untrained).collect() == []
    scored_df = score_documents(documents(spark, [(1, None), (2, "a b")]), untrained)
    assert_rows_equal(scored_df, [(1, 1, 0, 0.0, 0.0), (2, 3, 0, 0.0, 0.0)])


def test_job_matches_sql_and_beats_baseline_on_held_out_documents(spark, sample):
    rows = sorted(ngram_scores(spark, sample).collect())
    expected = query_documents(
        spark.read.parquet(f"{sample}/documents.parquet").collect(), UNIGRAM_SCORES
    )
    assert np.allclose([row[:-1] for row in rows], sorted(expected), rtol=1e-10)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
