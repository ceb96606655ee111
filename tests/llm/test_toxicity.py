"""The insults in these tests are synthetic and do not target anyone."""

from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hopfare.llm.abuse import ADDRESSED, QUOTED, REPORTED, TermMatcher
from hopfare.llm.jobs import toxicity_scores
from hopfare.llm.lexicon import Lexicon
from hopfare.llm.toxicity import (
    DEFAULT_THRESHOLD,
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows_equal

MAX_EDITS_BY_WORD = {"idiot": 1, "worthless": 2, "loser": 1}
MODEL = ToxicityModel(
    dict.fromkeys(MAX_EDITS_BY_WORD, 4.0),
    MAX_EDITS_BY_WORD,
    innocent=["closer"],
    bias=-3.0,
)
WORD_STRATEGY = st.text("abé", max_size=7)


@cache
def edit_distance(a: str, b: str) -> int:
    if not (a and b):
        return len(a + b)
    substitution_cost = edit_distance(a[1:], b[1:]) + (a[0] != b[0])
    return min(
        substitution_cost, edit_distance(a[1:], b) + 1, edit_distance(a, b[1:]) + 1
    )


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int").withColumn(
        "text", F.lit("clashes")
    )


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(WORD_STRATEGY.filter(bool), st.integers(0, 2)),
    st.lists(WORD_STRATEGY | st.text(max_size=40)),
)
def test_lexicon_automata_match_reference_edit_distance(terms, words):
    expected = [
        [word_index, edit_distance(word, term), term_index]
        for word_index, word in enumerate(words)
        for term_index, (term, max_edits) in enumerate(terms.items())
        if edit_distance(word, term) <= max_edits
    ]
    assert Lexicon(terms).matches(pa.array(words, pa.string())).T.tolist() == sorted(
        expected
    )


@pytest.mark.parametrize(
    ("text", "strength"),
    [
        ("What an idiot.", 1),
        ("You idiot!", ADDRESSED),
        ("Thank you. Idiot drivers are everywhere", 1),
        ('The sign read "no idiot may enter" in red.', QUOTED),
        ("Am Tor stand „Idiot“ in Rot.", QUOTED),
        ("Le panneau: « quel idiot » en rouge.", QUOTED),
        ("The title is 'The Idiot' in English.", QUOTED),
        ("Hello\n> you idiot\nPlease stop.", QUOTED),
        ("Someone called me an idiot today.", REPORTED),
        ('Someone wrote "you idiot" on it.', REPORTED * QUOTED),
        ('"Fine", idiot, "fine".', 1),
        ("It's an idiot's plan.", 1),
    ],
)
def test_match_strength_distinguishes_quotation_from_abuse(text, strength):
    assert TermMatcher(MAX_EDITS_BY_WORD, [])(
        pa.array(['an open "', text, '" you'])
    ).strength.tolist() == [strength]


def test_hits_report_matched_term_for_each_misspelling(spark):
    obfuscated_df = documents(
        spark, [(1, "é 1D1OT,id*ot wurthles closer looser### idea")]
    )
    assert score_toxicity(obfuscated_df, MODEL).first().hits == [
        ("idiot", 0, 3, 1),
        ("idiot", 1, 9, 0.8),
        ("worthless", 2, 15, 0.6),
        ("loser", 1, 31, 0.8),
    ]


def test_drop_toxic_keeps_edge_cases_and_drops_long_text_ending_in_abuse(spark):
    quoted_row = (90, 'Someone wrote "you idiot" on it.')
    abusive_rows = [(91, generate_text(1, 50_000) + " you idi0t"), (None, "looser")]
    input_df = documents(spark, [*EDGE_CASE_ROWS, quoted_row, *abusive_rows])
    filtered_df = drop_toxic(input_df, MODEL)
    assert filtered_df.dtypes == input_df.dtypes
    assert_rows_equal(
        filtered_df.select("doc_id", "text"), [*EDGE_CASE_ROWS, quoted_row]
    )


def test_learned_terms_match_unseen_misspellings_but_not_similar_benign_words(spark):
    insults = ["blorfnik", "zunkhead", "grawlix"]
    rows = [
        (
            n,
            (
                f"{generate_text(n)} {insults[n % 3]} {insults[n % 2]}"
                if n % 5 == 0
                else f"{generate_text(n)} bunkhead"
            ),
        )
        for n in range(100, 300)
    ]
    label_rows = [(n, int(n % 5 == 0)) for n, _ in rows] + [
        (None, 1),
        (101, None),
        (100, 0),
        (1, 0),
        (11, 0),
    ]
    model = train_toxicity(
        documents(spark, rows + EDGE_CASE_ROWS), labels(spark, label_rows)
    )
    assert set(model.weights) == set(insults)
    suffixes = ["blorphnik grawl1x zunkhed", "bunkhead bunkhead bunkhead", ""]
    unseen_df = documents(
        spark,
        [(n, f"{generate_text(n)} {suffix}") for n, suffix in enumerate(suffixes)],
    )
    scored_df = score_toxicity(unseen_df, model)
    assert [row.score >= DEFAULT_THRESHOLD for row in sorted(scored_df.collect())] == [
        True,
        False,
        False,
    ]


def test_learns_minority_language_terms_from_imbalanced_corpus(spark):
    # (language, last word, document count): the first insult is 60 times as common as the others.
    groups = [
        ("aa", "blorfnik", 1200),
        ("aa", "", 3000),
        ("bb", "zunkhead", 20),
        ("bb", "grawlix", 20),
        ("bb", "", 400),
    ]
    doc_specs = [
        (language, insult) for language, insult, size in groups for _ in range(size)
    ]
    rows = [
        (n, f"{generate_text(n, 20, language)} {insult}")
        for n, (language, insult) in enumerate(doc_specs)
    ]
    label_rows = [(n, int(bool(insult))) for n, (_, insult) in enumerate(doc_specs)]
    model = train_toxicity(
        documents(spark, rows), labels(spark, label_rows).where("doc_id % 4 > 0")
    )
    held_out_df = score_toxicity(documents(spark, rows[::4]), model)
    flagged_df = held_out_df.where(F.col("score") >= DEFAULT_THRESHOLD).select("doc_id")
    assert_rows_equal(flagged_df, [(n,) for n, toxic in label_rows[::4] if toxic])


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_training_without_labels_gives_constant_low_score(spark, rows):
    model = train_toxicity(documents(spark, rows), labels(spark, []))
    scored_df = score_toxicity(documents(spark, rows), model).withColumn(
        "score", F.round("score", 2)
    )
    assert_rows_equal(scored_df, [(id_, 0.05, []) for id_, _ in rows])


def test_toxicity_job_flags_held_out_toxic_documents(spark, data_dir):
    source = str(data_dir / "sf0.1")
    scored_df = toxicity_scores(spark, source).where("held_out")
    labeled_df = scored_df.join(
        spark.read.parquet(f"{source}/labels.parquet"), "doc_id"
    )
    flag_rate_by_label = dict(labeled_df.groupBy("toxic").avg("predicted").collect())
    assert flag_rate_by_label[1] > 0.85 and flag_rate_by_label[0] < 0.02
