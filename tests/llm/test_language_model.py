"""Tests for the hidden Markov model against brute-force path sums, and for document scoring."""

import math
from itertools import product

import numpy as np
import pytest

from erstwhile.llm.arrays import lengths_to_offsets
from erstwhile.llm.hmm import HiddenMarkovModel
from erstwhile.llm.language_model import LanguageModel
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    as_multiset,
    documents,
    edge_case_documents,
    random_text,
)

SEQUENCES = [[2, 0, 1], [3], [1, 1, 0, 3, 2], [0, 2, 2]]


def test_likelihoods_and_expected_counts_match_brute_force():
    rng = np.random.default_rng(0)
    start = rng.dirichlet(np.ones(3))
    transition = rng.dirichlet(np.ones(3), 3)
    model = HiddenMarkovModel(start, transition, rng.dirichlet(np.ones(4), 3))
    log_likelihoods = []
    counts = np.zeros(model.counts_shape)
    for symbols in SEQUENCES:
        paths = np.array(list(product(range(3), repeat=len(symbols))))
        path_probs = start[paths[:, 0]] * transition[paths[:, :-1], paths[:, 1:]].prod(
            axis=1
        )
        path_probs *= model.emission[paths, symbols].prod(axis=1)
        log_likelihoods.append(math.log10(path_probs.sum()))
        for path, posterior in zip(paths, path_probs / path_probs.sum()):
            events = [*symbols, *(4 + path[:-1]), -1]
            np.add.at(counts, (events, [*path, *path[1:], path[0]]), posterior)

    batch = lengths_to_offsets([len(symbols) for symbols in SEQUENCES]), np.concatenate(
        SEQUENCES
    )
    assert model.log10_likelihoods(*batch) == pytest.approx(log_likelihoods, rel=1e-12)
    assert model.expected_counts(*batch) == pytest.approx(counts, rel=1e-4)


def assert_base_scores(scored_df, train_texts, rows):
    actual = as_multiset(
        scored_df.select("doc_id", "n_tokens", "n_known", "base_score")
    )
    metrics = plain.unigram_scores(train_texts, [text for _, text in rows])
    expected = as_multiset(
        (doc_id, *result) for (doc_id, _), result in zip(rows, metrics)
    )
    assert actual == [(*row[:3], pytest.approx(row[3], abs=1e-6)) for row in expected]


def test_hmm_outperforms_unigram_baseline_and_penalizes_mixed_text(spark):
    alphabets = ("ab", "cd")
    train_texts = [
        random_text(n, 300, alphabets[n % 2]) + f" once{n}" for n in range(60)
    ]
    model = LanguageModel.fit(documents(spark, train_texts), states=4, common_words=24)
    rows = [
        (n, random_text(-n, 100, alphabets[n % 2]) + " ONCE3 never")
        for n in range(1, 5)
    ]
    word_pairs = zip(*(random_text(9, 50, alphabet).split() for alphabet in alphabets))
    rows.append((5, " ".join(word for pair in word_pairs for word in pair)))

    scored_df = model.score(documents(spark, rows))
    assert_base_scores(scored_df, train_texts, rows)
    *pure_gains, mixed_gain = [
        row.score - row.base_score for row in scored_df.orderBy("doc_id").collect()
    ]
    assert min(pure_gains) > 15 and mixed_gain < 0


def test_fit_and_score_match_reference_on_full_sequences(spark):
    texts = [random_text(1, 700, "ab"), random_text(2, 300, "cd"), "b a b a"]
    model = LanguageModel.fit(
        documents(spark, texts), states=3, iterations=1, common_words=9
    )
    vocab = {
        word.decode(): n for n, word in enumerate(model.symbols.words.to_pylist(), 2)
    }
    unigram = model.symbols.weights / model.symbols.weights.sum()
    initial_hmm = HiddenMarkovModel.initial(unigram, 3)
    sequences = [
        np.array([*(vocab.get(word, 0) for word in text.split()), 1]) for text in texts
    ]
    counts = sum(
        initial_hmm.expected_counts(lengths_to_offsets([len(seq)]), seq)
        for seq in sequences
    )
    hmm = HiddenMarkovModel.from_counts(counts, unigram)
    for name in ("start", "transition", "emission"):
        assert getattr(model.chain, name) == pytest.approx(getattr(hmm, name), rel=1e-4)

    rows = [*model.rare.table.collect(), (b"never", 0, model.rare.unknown.tobytes())]
    rare_weights = {
        w.decode(): (n + 0.1) * 2 ** (-np.array([*levels]) / 8) for w, n, levels in rows
    }
    emissions = {
        w: hmm.emission[:, 0] * weight / sum(rare_weights.values())
        for w, weight in rare_weights.items()
    }
    emissions |= {word: hmm.emission[:, n] for word, n in [*vocab.items(), (None, 1)]}
    text = f"{texts[1]} never {texts[0]}"
    state_probs = hmm.start
    expected = 0
    for word in [*text.split(), None]:
        joint = state_probs * emissions[word]
        state_probs = joint / joint.sum() @ hmm.transition
        expected = expected + math.log10(joint.sum())
    assert model.score(documents(spark, [text])).first().score == pytest.approx(
        expected, rel=1e-6
    )


def test_rare_word_emissions_depend_on_state_and_vocab_ties_use_byte_order(spark):
    contexts = [random_text(n, 150, ("ab", "cd")[n % 2]) for n in range(40)]
    train_texts = [
        *(f"{context} rare{n} {context}" for n, context in enumerate(contexts)),
        "z y z y",
    ]
    model = LanguageModel.fit(documents(spark, train_texts), states=4, common_words=29)
    pure, mixed = (
        " ".join(f"rare{n}" for n in indices)
        for indices in (range(0, 40, 2), range(20))
    )
    pure, mixed = (
        model.score(documents(spark, [pure, mixed])).orderBy("doc_id").collect()
    )
    assert (
        pure.base_score == pytest.approx(mixed.base_score)
        and pure.score > mixed.score + 1
    )
    assert model.symbols.words[-1].as_py() == b"y"


def test_handles_edge_case_rows(spark):
    docs = edge_case_documents(spark)
    model = LanguageModel.fit(docs, iterations=1)
    scored_df = model.score(docs)
    assert_base_scores(scored_df, [text for _, text in EDGE_CASE_ROWS], EDGE_CASE_ROWS)
    assert all(-math.inf < row.score < 0 for row in scored_df.collect())


def test_handles_empty_input(spark):
    model = LanguageModel.fit(documents(spark, []), iterations=1)
    rows = [(1, "two words"), (2, None)]
    assert_base_scores(model.score(documents(spark, rows)), [], rows)
    assert as_multiset(model.score(documents(spark, []))) == []
