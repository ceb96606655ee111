"""Score documents for toxicity with a learned lexicon that tolerates misspellings.

Words are matched to terms by Levenshtein automata on a trie (:mod:`hopfare.llm.lexicon`), and the context
window around each hit distinguishes quotation from abuse (:mod:`hopfare.llm.abuse`). A logistic regression
model combines the hits. Scoring needs no shuffle and depends only on the text.

The lexicon is learned from labelled documents. Its terms are words that, alone or with their spelling
variants, are significantly overrepresented in toxic documents. Benign words within a term's edit distance
go on an allowlist (``innocent``), and a term with many such neighbors is allowed fewer edits.
"""

import math
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopfare.llm.abuse import TermMatcher, split_normalized_words
from hopfare.llm.arrays import ArrayFunction, to_list_array, to_struct_array, map_slices
from hopfare.llm.columns import text_or_empty
from hopfare.llm.lexicon import MAX_TERM_LENGTH, MAX_EDITS, Lexicon
from hopfare.llm.tables import bounded_sample
from hopfare.operators.skew import with_join_hint
from hopfare.runtime import materialize, materialize_counted, materialize_with_metrics

DEFAULT_THRESHOLD = 0.3

_LETTERS_PER_EDIT = 4
_SHORT_TEXT_WORDS = 50
_PRIOR_LOG_ODDS = -3.0
_FIT_STEPS = 1000

# Weights are L2-regularized towards a prior mean. The first fit uses a weak penalty and a negative mean,
# so only informative terms stay above the minimum weight. The second uses a strong penalty and a mean
# at which a few hits flag a text.
_LOOSE = 0.1
_SELECTING_CENTRE = -1.5
_SMALLEST_WEIGHT = 0.25
_FIRM, _USUAL_WEIGHT = 1.0, 2.0


class ToxicityModel(NamedTuple):
    """Parameters learned by :func:`train_toxicity`. A model can also be built manually, in lowercase."""

    weights: Mapping[str, float]
    """Log-odds contribution of one unadjusted hit of each term."""

    allowed_edits: Mapping[str, int]
    innocent: list[str]
    bias: float

    length_slope: float = 0.0
    """Log odds added per unit of log length beyond a short text, to offset chance matches in long texts."""


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_terms: int = 5000,
) -> ToxicityModel:
    """Learn at most ``max_terms`` terms from a sample of at most ``max_documents`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Null ids and labels are ignored, conflicting labels
    resolve to toxic, and texts are deduplicated. The sampled texts stay on the executors. With no labels,
    the model has no terms and scores every text at about 0.05.
    """
    doc_labels, num_labels = materialize_counted(
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int") == 1).alias("toxic"))
    )
    sample = bounded_sample(doc_labels, "doc_id", max_documents, num_labels)
    examples = materialize(
        documents.select("doc_id", text_or_empty().alias("text"))
        .join(with_join_hint(sample, min(num_labels, max_documents)), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    return _fit_weights(examples, *_learn_lexicon(examples, max_terms))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and the contributing ``hits`` for each input row.

    Each hit has a ``term``, ``edits``, ``start`` (UTF-8 byte offset) and ``strength``. The full text is
    scored; a null or empty text gets no hits and the model's base score. Ids do not affect scoring, so null
    and duplicate ids pass through. Other columns are ignored, and empty input returns no rows.
    """
    return documents.select("doc_id", _predict_toxicity(model).alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns."""
    return documents.where(_predict_toxicity(model)["score"] < threshold)


def _predict_toxicity(model: ToxicityModel) -> Column:
    hits_schema = (
        "array<struct<term: string, edits: int, start: long, strength: double>>"
    )
    return map_slices(
        text_or_empty(),
        partial(_make_scorer, model),
        f"struct<score: double, hits: {hits_schema}>",
    )


def _make_scorer(model: ToxicityModel) -> ArrayFunction:
    matcher = TermMatcher(model.allowed_edits, model.innocent)
    terms = pa.array(list(model.allowed_edits), pa.string())
    weights = np.array([model.weights[term] for term in model.allowed_edits])

    def score(texts: pa.Array) -> pa.StructArray:
        hits = matcher(texts)
        text_idx, term_idx, values = hits.evidence(len(terms))
        base_log_odds = model.bias + model.length_slope * _log_length_ratio(
            hits.text_words
        )
        hit_fields = {
            "edits": hits.edits,
            "start": hits.start,
            "strength": hits.strength,
        }
        return to_struct_array(
            score=_sigmoid(
                base_log_odds
                + np.bincount(text_idx, weights[term_idx] * values, len(texts))
            ),
            hits=_group_by_row(
                to_struct_array(term=terms.take(hits.term), **hit_fields),
                hits.text,
                len(texts),
            ),
        )

    return score


def _learn_lexicon(
    examples: DataFrame, max_terms: int
) -> tuple[dict[str, int], dict[str, int]]:
    """Return the allowed edits per term, best first, and the clean-document count per allowlisted word."""
    words = F.array_distinct(
        map_slices(F.col("text"), lambda: _to_word_lists, "array<string>")
    )
    word_counts, totals = materialize_with_metrics(
        examples.select("toxic", F.explode_outer(words).alias("word"))
        .where(F.length("word").between(1, MAX_TERM_LENGTH + MAX_EDITS))
        .groupBy("word")
        .agg(
            F.count_if("toxic").alias("bad"), F.count_if(~F.col("toxic")).alias("good")
        ),
        words=F.count("*"),
        bad=F.sum("bad"),
        good=F.sum("good"),
    )
    if not totals["bad"]:
        return {}, {}
    llr = _log_likelihood_ratio(totals["bad"] / (totals["bad"] + totals["good"] + 1))
    toxic_words = word_counts.where(
        (F.col("bad") > F.col("good")) & (F.length("word") <= MAX_TERM_LENGTH)
    )
    top_words = (
        toxic_words.select("word", llr)
        .orderBy(F.desc("surprise"), "word")
        .take(max_terms)
    )
    candidates = {
        word: min(len(word) // _LETTERS_PER_EDIT, MAX_EDITS) for word, _ in top_words
    }

    matches_schema = "array<struct<term: string, edits: long>>"
    fuzzy_matches = map_slices(
        F.col("word"), partial(_make_matcher, candidates), matches_schema
    )
    neighbors = materialize(word_counts.select("*", F.inline(fuzzy_matches)))
    # Benign neighbors seen exactly once estimate the rate of unseen ones (Good-Turing).
    num_singletons = F.count_if((F.col("good") == 1) & (F.col("bad") == 0))
    counts_by_distance = neighbors.groupBy("term", "edits").agg(
        F.sum("bad").alias("bad"),
        F.sum("good").alias("good"),
        num_singletons.alias("lone"),
    )
    cumulative_window = Window.partitionBy("term").orderBy("edits")
    selected_terms = (
        counts_by_distance.withColumns(
            {
                name: F.sum(name).over(cumulative_window)
                for name in ("bad", "good", "lone")
            }
        )
        .select("*", llr)
        .groupBy("term")
        .agg(
            F.max(F.when(F.col("bad") > F.col("good"), F.col("surprise"))).alias(
                "surprise"
            ),
            F.min(
                F.when(F.col("lone") * 4 > F.col("bad"), F.col("edits") - 1).otherwise(
                    MAX_EDITS
                )
            ),
        )
        .where(F.col("surprise") >= 0.6 * math.log(totals["words"]))
        .orderBy(F.desc("surprise"), "term")
    )
    allowed_edits = {
        term: min(limit, candidates[term])
        for term, _, limit in selected_terms.take(max_terms)
    }
    allowlist = neighbors.where("good >= bad").join(
        F.broadcast(selected_terms), "term", "left_semi"
    )
    return allowed_edits, dict(allowlist.select("word", "good").distinct().collect())


def _log_likelihood_ratio(base_rate: float) -> Column:
    """Compute the log-likelihood ratio of the toxic (``bad``) and clean (``good``) counts against the base rate."""
    total = F.col("bad") + F.col("good")
    summands = [
        F.when(
            F.col(name) > 0, F.col(name) * F.log(F.col(name) / total / rate)
        ).otherwise(0)
        for name, rate in [("bad", base_rate), ("good", 1 - base_rate)]
    ]
    return sum(summands).alias("surprise")


def _fit_weights(
    examples: DataFrame, allowed_edits: dict[str, int], innocent: dict[str, int]
) -> ToxicityModel:
    """Fit a logistic regression on each example's hits, with non-negative term weights.

    The first fit drops terms that merely co-occur with toxic ones. The second shrinks the remaining
    weights towards a common value, which stabilizes terms with few examples.
    """
    schema = "struct<words: long, hits: array<struct<term: long, value: double>>>"
    # Leave-one-out: no example allowlists its own words, so training sees the same rate of false
    # matches as unseen texts will.
    allowlist = [word for word, doc_count in innocent.items() if doc_count > 1]
    features = map_slices(
        F.col("text"),
        partial(_make_feature_extractor, allowed_edits, allowlist),
        schema,
    )
    rows = examples.select(
        "toxic", F.xxhash64("text").alias("hash"), features.alias("found")
    )
    rows = rows.select("toxic", "hash", "found.*").toArrow().sort_by("hash")
    hits = rows["hits"].combine_chunks()
    row_idx = np.arange(len(rows))
    num_terms = len(allowed_edits)
    term_idx, values = (field.to_numpy() for field in hits.flatten().flatten())
    fit = partial(
        _fit_logistic_regression,
        row=np.concatenate([pc.list_parent_indices(hits).to_numpy(), row_idx, row_idx]),
        feature=np.concatenate(
            [
                term_idx,
                np.full_like(row_idx, num_terms),
                np.full_like(row_idx, num_terms + 1),
            ]
        ),
        value=np.concatenate(
            [values, _log_length_ratio(rows["words"].to_numpy()), np.ones(len(rows))]
        ),
        target=rows["toxic"].to_numpy(),
    )
    is_selected = (
        fit(np.ones(num_terms, bool), _SELECTING_CENTRE, _LOOSE)[:num_terms]
        >= _SMALLEST_WEIGHT
    )
    *weights, length_slope, bias = fit(is_selected, _USUAL_WEIGHT, _FIRM).tolist()
    term_weights = {
        term: weight for term, weight in zip(allowed_edits, weights) if weight
    }
    allowed_edits = {term: allowed_edits[term] for term in term_weights}
    return ToxicityModel(
        term_weights,
        allowed_edits,
        sorted(innocent),
        bias + _PRIOR_LOG_ODDS,
        length_slope,
    )


def _fit_logistic_regression(
    usable: np.ndarray,
    centre: float,
    stiffness: float,
    row: np.ndarray,
    feature: np.ndarray,
    value: np.ndarray,
    target: np.ndarray,
) -> np.ndarray:
    """Fit the ``usable`` term weights, length slope and bias by accelerated projected gradient descent."""
    lower_bounds = np.append(np.zeros(len(usable)), [-np.inf, -np.inf])
    upper_bounds = np.append(np.where(usable, np.inf, 0), [0, np.inf])
    prior_means = np.append(np.full(len(usable), centre), [0, 0])
    penalty = np.append(np.full(len(usable), stiffness), [_LOOSE, _LOOSE])
    magnitude = abs(value)
    curvature = (
        np.bincount(feature, magnitude * np.bincount(row, magnitude)[row], len(penalty))
        / 4
        + penalty
    )
    weights = lookahead = np.zeros(len(penalty))
    for step in range(_FIT_STEPS):
        errors = (
            _sigmoid(_PRIOR_LOG_ODDS + np.bincount(row, lookahead[feature] * value))
            - target
        )
        gradient = np.bincount(feature, errors[row] * value, len(penalty)) + penalty * (
            lookahead - prior_means
        )
        prev_weights = weights
        weights = np.clip(lookahead - gradient / curvature, lower_bounds, upper_bounds)
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights


def _to_word_lists(texts: pa.Array) -> pa.ListArray:
    words = split_normalized_words(texts)
    return to_list_array(words.vocabulary.take(words.codes), words.bounds)


def _make_matcher(allowed_edits: dict[str, int]) -> ArrayFunction:
    lexicon = Lexicon(allowed_edits)
    terms = pa.array(lexicon.terms, pa.string())

    def match(words: pa.Array) -> pa.ListArray:
        word_idx, edits, term_idx = lexicon.matches(words)
        return _group_by_row(
            to_struct_array(term=terms.take(term_idx), edits=edits),
            word_idx,
            len(words),
        )

    return match


def _make_feature_extractor(
    allowed_edits: dict[str, int], innocent: list[str]
) -> ArrayFunction:
    matcher = TermMatcher(allowed_edits, innocent)

    def extract_features(texts: pa.Array) -> pa.StructArray:
        hits = matcher(texts)
        text_idx, term_idx, values = hits.evidence(len(allowed_edits))
        features = _group_by_row(
            to_struct_array(term=term_idx, value=values), text_idx, len(texts)
        )
        return to_struct_array(words=hits.text_words, hits=features)

    return extract_features


def _group_by_row(values: pa.Array, row_idx: np.ndarray, num_rows: int) -> pa.ListArray:
    return to_list_array(values, np.searchsorted(row_idx, np.arange(num_rows + 1)))


def _log_length_ratio(word_counts: np.ndarray) -> np.ndarray:
    return np.log(np.maximum(word_counts / _SHORT_TEXT_WORDS, 1))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
