import numpy as np
import pyarrow as pa
import pytest

from hopfare.llm.gru import PAD, ByteGRU
from hopfare.llm.jobs import document_languages
from hopfare.llm.language import (
    identify_languages,
    filter_by_language,
    train_identifier,
)
from tests.llm.corpora import EDGE_CASE_ROWS, SYLLABLES, documents, generate_text
from tests.support import assert_rows_equal

LABELLED_ROWS = [
    (n, generate_text(n, 40, language), language)
    for n in range(30)
    for language in SYLLABLES
]
INVALID_TRAINING_ROWS = [(1, None, "dd"), (2, "123", "dd"), (3, generate_text(3), None)]
IDS_WITHOUT_LETTERS = [1, 2, 3, 10]


@pytest.fixture(scope="module")
def identifier(spark):
    return train_identifier(
        documents(spark, LABELLED_ROWS + INVALID_TRAINING_ROWS),
        documents_per_language=20,
        steps=40,
    )


def make_random_gru() -> ByteGRU:
    rng = np.random.default_rng(0)
    untrained = ByteGRU.untrained(3, 4, rng)
    return ByteGRU(
        *[weights + rng.normal(0, 0.5, weights.shape) for weights in untrained]
    )


def test_backpropagation_matches_finite_differences():
    network = make_random_gru()
    classes = np.array([2, 0])
    windows = np.array([[1, 2, 1, 0, 3], [3, 1, 2, PAD, PAD]])

    def compute_loss() -> float:
        return -np.log(
            network.label(windows)[classes, :, [0, 1]][windows != PAD]
        ).mean()

    for weights, gradients in zip(network, network.gradient(windows, classes)):
        for seed in range(5):
            perturbation = np.random.default_rng(seed).normal(0, 1e-7, weights.shape)
            loss_before = compute_loss()
            weights += perturbation
            assert compute_loss() - loss_before == pytest.approx(
                (gradients * perturbation).sum(), rel=1e-3
            )


def test_gru_uses_bidirectional_context_and_masks_padding():
    probs = make_random_gru().label(
        np.array([[1, 2, 3, PAD], [4, 2, 3, PAD], [1, 2, 4, PAD]])
    )
    assert not np.allclose(probs[:, 1, 0], probs[:, 1, 1])
    assert not np.allclose(probs[:, 1, 0], probs[:, 1, 2])
    assert np.allclose(probs[:, :3, :1], make_random_gru().label(np.array([[1, 2, 3]])))
    assert np.allclose(probs.sum(axis=0)[:, 0], [1, 1, 1, 0])


def test_identifies_language_of_unseen_texts(spark, identifier):
    rows = [(n, generate_text(n, 10, list(SYLLABLES)[n % 3])) for n in range(100, 160)]
    predictions_df = identify_languages(documents(spark, rows), identifier).where(
        "score BETWEEN 0.8 AND 1"
    )
    assert_rows_equal(
        predictions_df.drop("score"), [(n, list(SYLLABLES)[n % 3]) for n, _ in rows]
    )


def test_probabilities_are_pooled_over_entire_text(identifier):
    prefix = generate_text(1, 5_000, "aa")
    suffix = generate_text(2, 20_000, "bb")
    [pooled_probs] = identifier.probabilities(pa.array([prefix + suffix]))
    prefix_fraction = len(prefix) / len((prefix + suffix).encode())
    assert pooled_probs == pytest.approx(
        [prefix_fraction, 1 - prefix_fraction, 0], abs=0.02
    )


def test_training_ignores_row_order_ids_and_duplicates(spark, identifier):
    reordered_rows = [
        (None, text, language)
        for _, text, language in LABELLED_ROWS[::-1] + LABELLED_ROWS[:1] * 50
    ]
    retrained = train_identifier(
        documents(spark, reordered_rows), documents_per_language=20, steps=40
    )
    assert retrained.languages == identifier.languages == ["aa", "bb", "cc"]
    assert all(map(np.array_equal, retrained.network, identifier.network))


def test_only_texts_without_letters_are_undetermined(spark, identifier):
    rows = identify_languages(documents(spark, EDGE_CASE_ROWS), identifier).collect()
    assert_rows_equal([row[:1] for row in rows], [row[:1] for row in EDGE_CASE_ROWS])
    undetermined = [row for row in rows if row.lang_pred == "und"]
    assert_rows_equal(undetermined, [(n, "und", 0.0) for n in IDS_WITHOUT_LETTERS])


def test_filter_keeps_requested_languages_and_preserves_schema(spark, identifier):
    mixed_text = " ".join(
        generate_text(1, num_words, language)
        for language, num_words in zip(SYLLABLES, (150, 100, 100))
    )
    input_df = documents(
        spark,
        [
            *[(1, generate_text(1))] * 2,
            (None, generate_text(2, 9, "bb")),
            (3, None),
            (4, mixed_text),
        ],
    )
    assert filter_by_language(input_df, identifier).dtypes == input_df.dtypes
    assert_rows_equal(
        filter_by_language(input_df, identifier).select("doc_id"), [(1,), (1,), (None,)]
    )
    assert_rows_equal(
        filter_by_language(input_df, identifier, ["bb"]).select("doc_id"), [(None,)]
    )


def test_handles_no_valid_training_rows(spark):
    untrained = train_identifier(documents(spark, INVALID_TRAINING_ROWS))
    input_df = documents(spark, EDGE_CASE_ROWS)
    assert_rows_equal(
        identify_languages(input_df, untrained),
        [(id_, "und", 0.0) for id_, _ in EDGE_CASE_ROWS],
    )
    assert filter_by_language(input_df, untrained).count() == len(EDGE_CASE_ROWS) - len(
        IDS_WITHOUT_LETTERS
    )
    assert identify_languages(documents(spark, []), untrained).collect() == []


def test_job_is_accurate_on_held_out_documents(spark, sample):
    labelled_df = spark.read.parquet(f"{sample}/documents.parquet")
    eval_df = (
        document_languages(spark, sample).where("held_out").join(labelled_df, "doc_id")
    )
    count, accuracy = eval_df.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))"
    ).first()
    assert count > 200 and accuracy > 0.97
