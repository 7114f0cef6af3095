"""Tests for weakly supervised toxicity classification. All posts and abusive text are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest

from erstwhile.llm.label_model import LabelModel
from erstwhile.llm.texts import Texts
from erstwhile.llm.toxicity import ToxicityClassifier
from erstwhile.llm.voters import Panel, extract_terms
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    as_multiset,
    documents,
    edge_case_documents,
    random_text,
)

LISTED_TOXIC_WORDS = ["idiot", "moron", "stupid", "pathetic", "crap"]
UNLISTED_TOXIC_WORDS = ["grmblx", "zzyrk"]


def make_post(seed, toxic_words):
    return " ".join(
        [
            random_text(seed, 30),
            *random.Random(seed).sample(toxic_words, min(3, len(toxic_words))),
        ]
    )


def scores(model, spark, texts):
    return [row.score for row in model.score(documents(spark, texts)).collect()]


def test_label_model_estimates_accuracies_and_detects_correlated_labeling_functions():
    rng = np.random.default_rng(0)
    true_labels = rng.random(40_000) < 0.3
    vote_probs = np.where(
        true_labels[:, None], [0.8, 0.7, 0.6, 0.7, 0.5], [0.02, 0.05, 0.1, 0.03, 0.3]
    )
    votes = rng.random(vote_probs.shape) < vote_probs
    votes = np.column_stack(
        [votes, votes[:, 4] ^ (rng.random(len(votes)) < 0.03)]
    ).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(
        patterns, counts, np.full(len(counts), np.nan), patterns.mean(axis=1)
    )

    assert model.prior == pytest.approx(0.3, abs=0.02)
    assert model.accuracies() == pytest.approx(
        true_labels @ votes / votes.sum(axis=0), abs=0.03
    )
    assert model.correlations()[4, 5] > 0.85 and abs(model.correlations()[0, 1]) < 0.05
    assert model.posterior(np.array([[0, 0, 0, 0, 1, 1]]))[0] < 0.05


def test_labeling_functions_match_whole_words_case_insensitively():
    panel = Panel.standard()
    votes = panel.votes(Texts.of(["“IDIOT”, shut up", "idiotypic scrap", "CRÉTIN"]))
    matched_names = [
        [name for name, vote in zip(panel.names, row) if vote] for row in votes
    ]
    assert matched_names == [["insults", "dismissal"], [], ["french"]]


def test_classifier_generalizes_beyond_labeling_functions_without_labels(spark):
    texts = [
        (
            f"{make_post(n, LISTED_TOXIC_WORDS)} {UNLISTED_TOXIC_WORDS[0]}"
            if n % 4 == 0
            else make_post(n, [])
        )
        for n in range(401)
    ]
    model = ToxicityClassifier.fit(documents(spark, texts[:-1]))
    clean_score, unlisted_score, toxic_score = scores(
        model,
        spark,
        [make_post(-1, []), make_post(-1, UNLISTED_TOXIC_WORDS[:1]), texts[-1]],
    )
    assert clean_score < 0.1 and toxic_score > 0.5 and unlisted_score > 10 * clean_score
    assert model.voter_accuracies()["insults"] > 0.9

    term_weights = dict(zip(model.vocabulary.terms.tolist(), model.weights[1:]))
    term_counts = Counter(
        term
        for word in texts[-1].split()
        for term in extract_terms(Texts.of([word]))[1]
    )
    logits = model.weights[0] + sum(
        term_weights.get(t, 0) * (1 + np.log(n)) for t, n in term_counts.items()
    )
    assert toxic_score == pytest.approx(1 / (1 + np.exp(logits[0] - logits[1])))


def test_classifier_learns_unlisted_words_from_labels(spark):
    rows = [
        (100 + n, make_post(n, UNLISTED_TOXIC_WORDS if n % 5 == 0 else []))
        for n in range(400)
    ]
    labels = [(100 + n, int(n % 5 == 0)) for n in range(150)]
    labels += [(100, 0), (101, None), (None, 1), (9999, 1)]
    labels = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    labels = labels.selectExpr("*", "'theirs' AS text", "0 AS version", "1 AS ballot")
    model = ToxicityClassifier.fit(
        documents(spark, rows + EDGE_CASE_ROWS), labels, max_examples=300
    )

    held_out = [
        make_post(-n, UNLISTED_TOXIC_WORDS if n % 2 else []) for n in range(1, 41)
    ]
    held_out.append(f"{LONG_TEXT} {' '.join(UNLISTED_TOXIC_WORDS)}")
    assert [score >= 0.5 for score in scores(model, spark, held_out)] == [
        True,
        False,
    ] * 20 + [True]
    edge_case_scores = [
        row.score for row in model.score(edge_case_documents(spark)).collect()
    ]
    assert len(edge_case_scores) == len(EDGE_CASE_ROWS) and all(
        0 < score < 0.5 for score in edge_case_scores
    )


@pytest.mark.parametrize("rows", [0, len(EDGE_CASE_ROWS)])
def test_empty_or_non_toxic_corpus(spark, rows):
    model = ToxicityClassifier.fit(edge_case_documents(spark).limit(rows))
    assert max(scores(model, spark, [None, "", random_text(1, 20)])) < 0.5
    assert as_multiset(model.score(documents(spark, []))) == []
