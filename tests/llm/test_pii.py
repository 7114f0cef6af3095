"""Tests for the PII patterns, CRF, BiLSTM and tagger. All personal data is synthetic."""

import random
from itertools import product

import numpy as np
import pytest

from erstwhile.llm import crf
from erstwhile.llm.bilstm import Network
from erstwhile.llm.models import load_model, save_model
from erstwhile.llm.pii import SPANS_TYPE, PiiTagger, label_by_patterns, redact
from erstwhile.llm.pii_patterns import match_patterns
from erstwhile.llm.span_windows import CandidateSpan, reconcile_windows
from tests.llm import plain_structure as plain
from tests.llm.corpus import (
    as_multiset,
    documents,
    edge_case_documents,
    random_text,
    with_clashing_columns,
)

OBFUSCATED_PII = [
    ("email", "jo.marsh [at] example [dot] org"),
    ("email", "kim(at)example(dot)com"),
    ("ip", "192[.]0[.]2[.]44"),
    ("card", "4111 1111 1111 1112"),
    ("phone", "(202) 555-0143"),
    ("phone", "202-555-0188"),
]
NON_PII_TEXTS = [
    "2021-11-01",
    "v4.1.2",
    "$1,250.00",
    "18:53:08",
    "www.example.org/docs",
    "1984",
]


@pytest.fixture(scope="module")
def tagger(spark):
    texts = [
        f"{random_text(n, 30)} user{n}@example.com {random_text(-n, 40)}"
        for n in range(300)
    ]
    docs = edge_case_documents(spark).unionByName(
        documents(spark, texts), allowMissingColumns=True
    )
    return PiiTagger.fit(label_by_patterns(docs))


def test_patterns_match_reference_regexes():
    rng = random.Random(0)
    fragments = [
        *"@@..+ -()é",
        "a",
        "b.c",
        "@d.e",
        "1.",
        "0.",
        "255",
        "256",
        "007",
        "4111 1111",
        "+1",
    ]
    matched_kinds = set()
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(20)))
        assert match_patterns(text) == plain.find_pattern_spans(text)
        matched_kinds |= {span.kind for span in match_patterns(text)}
    assert len(matched_kinds) == 4
    assert (
        match_patterns("a" * 10**6 + "@" + "1" * 10**6 + " " + "9" * 5000 + ".1.1.1")
        == []
    )


@pytest.mark.parametrize("seed", range(5))
def test_crf_decoding_and_loss_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(size=(4, 5, 600))
    transitions = rng.normal(size=(5, 5))
    scores -= np.linspace(0, 4, 600)
    scores[:, crf.OUTSIDE_TAG] = 0
    paths = np.array(list(product(range(5), repeat=4)))
    path_scores = scores[np.arange(4), paths].sum(axis=1)
    path_scores += crf.mask_invalid_transitions(transitions)[
        paths[:, :-1], paths[:, 1:]
    ].sum(axis=1)[:, None]
    best_paths = paths[path_scores.argmax(axis=0)].T
    assert (crf.decode(scores, transitions) == best_paths).all()
    expected_loss = (
        np.log(np.exp(path_scores).sum(axis=0)) - path_scores.max(axis=0)
    ).sum()
    assert crf.loss_and_gradients(scores, transitions, best_paths)[0] == pytest.approx(
        expected_loss
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = Network.random(symbols=4, features=2, hidden=3, tags=3).weights
    network = Network(*(param + rng.normal(0, 0.3, param.shape) for param in weights))
    symbols = rng.integers(4, size=(6, 2))
    tags = np.array([[0, 1, 2, 2, 0, 1], [2, 0, 0, 1, 1, 2]]).T
    _, gradients = network.loss_and_gradients(symbols, tags)
    for param, gradient in zip(network.weights, gradients.weights):
        for index in np.ndindex(param.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                param[index] += delta
                losses.append(network.loss_and_gradients(symbols, tags)[0])
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-5
            )


@pytest.mark.parametrize("core", [20, 320])
def test_detects_held_out_pii_regardless_of_window_boundaries(tagger, core):
    cases = list(product(OBFUSCATED_PII, range(50, 90)))
    prefixes = [
        random_text(f"held out {num_words}", num_words) + " " for _, num_words in cases
    ]
    texts = [
        f"{prefix}{value} {random_text(prefix, 9)}"
        for prefix, ((_, value), _) in zip(prefixes, cases)
    ]
    expected = [
        [(kind, len(prefix), len(prefix + value))]
        for prefix, ((kind, value), _) in zip(prefixes, cases)
    ]
    assert not any(map(match_patterns, texts))
    assert np.mean([a == b for a, b in zip(tagger.find(texts, core), expected)]) > 0.95
    clean_texts = [
        f"{random_text(n, 70)} {value} {random_text(-n, 9)}"
        for value in NON_PII_TEXTS
        for n in range(40)
    ]
    assert np.mean([not spans for spans in tagger.find(clean_texts, core)]) > 0.98


def test_merges_spans_across_windows_and_resolves_conflicts_by_total_gain():
    windows = [(0, [CandidateSpan(5, 14, 0, 9)]), (10, [CandidateSpan(6, 24, 0, 9)])]
    assert reconcile_windows([*windows, (20, [CandidateSpan(16, 27, 0, 9)])]) == [
        (5, 27, 0, 27)
    ]
    left = CandidateSpan(2, 9, 0, 6)
    middle = CandidateSpan(8, 22, 1, 10)
    right = CandidateSpan(21, 25, 2, 6)
    assert reconcile_windows([(0, [left]), (10, [middle])]) == [middle]
    assert reconcile_windows([(0, [left]), (10, [middle]), (20, [right])]) == [
        left,
        right,
    ]


def test_preserves_pattern_spans_and_redacts_all_spans(spark, tagger, tmp_path):
    save_model(spark, tagger, str(tmp_path))
    text = "\U0001f600 bace 4111111111111111@example.com difo (202) 555-0143 guha"
    tagged_df = load_model(spark, str(tmp_path)).tag(documents(spark, [text, None]))
    actual = tagged_df.first()
    assert actual.base_spans == [("email", 7, 35), ("card", 7, 23)]
    assert actual.spans == [*actual.base_spans, ("phone", 41, 55)]
    redacted_texts = [row.text for row in redact(tagged_df).collect()]
    assert redacted_texts == ["\U0001f600 bace [EMAIL] difo [PHONE] guha", None]


def test_evaluation_counts_only_exact_span_matches(spark, tagger):
    text = "bace difo (202) 555-0143 guha"
    labels = [[("phone", 10, 24)]] * 2 + [
        [("phone", 11, 24), None],
        None,
        [("email", 0, 4)],
    ]
    rows = [(text, spans) for spans in labels] + [(None, None), ("", [("other", 0, 1)])]
    labelled_df = with_clashing_columns(
        spark.createDataFrame(rows, f"text string, spans {SPANS_TYPE}")
    )
    assert as_multiset(tagger.evaluate(labelled_df)) == [
        ("card", 0, 0, 0, None, None),
        ("email", 1, 0, 0, None, 0.0),
        ("ip", 0, 0, 0, None, None),
        ("phone", 3, 5, 2, 2 / 5, 2 / 3),
    ]
    assert as_multiset(tagger.evaluate(labelled_df.limit(0))) == []


def test_learns_custom_entity_types_from_labelled_spans(spark):
    def make_example(seed):
        prefix = random_text(seed, 8) + " "
        badge = f"ID-{seed * 7919 % 10**5:05d}"
        return f"{prefix}{badge} {random_text(-seed, 30)}", [
            ("badge", len(prefix), len(prefix + badge))
        ]

    invalid_rows = [
        (None, None),
        ("abc", [None, ("badge", None, 2), ("badge", 7, 9), ("other", 0, 1)]),
    ]
    schema = f"text string, spans {SPANS_TYPE}"
    train_df = spark.createDataFrame(
        [*map(make_example, range(200)), *invalid_rows], schema
    )
    model = PiiTagger.fit(
        with_clashing_columns(train_df), ["badge"], max_examples=300, steps=120
    )
    texts, expected = zip(*map(make_example, range(900, 940)))
    assert model.find(texts) == list(expected)


def test_handles_edge_case_rows_and_empty_input(spark, tagger):
    docs = edge_case_documents(spark)
    empty_df = documents(spark, [])
    assert as_multiset(tagger.tag(docs)) == as_multiset(
        (*row, [], []) for row in docs.collect()
    )
    assert (
        as_multiset(PiiTagger.fit(label_by_patterns(empty_df), steps=2).tag(empty_df))
        == []
    )
