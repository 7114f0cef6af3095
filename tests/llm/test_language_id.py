"""Tests for language identification on three synthetic languages."""

from collections import Counter
from itertools import product

import numpy as np
import pytest

from erstwhile.llm import language_id
from erstwhile.llm.language_id import LanguageIdentifier
from erstwhile.llm.texts import Texts
from tests.llm.corpus import (
    SYLLABLES,
    as_multiset,
    documents,
    edge_case_documents,
    random_text,
    with_clashing_columns,
)

SYLLABLES_BY_LANGUAGE = {
    "aa": SYLLABLES,
    "bb": "sch ber ung ei äu ba lo st ck".split(),
    "cc": "да не ко ли ст ра".split(),
}


def labelled(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "text string, lang string")
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (random_text(n, 3 + n % 40, syllables), lang)
        for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
        for n in range(80)
    ]
    rows += [rows[0], (None, "dd"), ("unlabelled", None), ("", "aa")]
    return LanguageIdentifier.fit(labelled(spark, rows), max_examples=210)


def test_identifies_held_out_texts_with_high_confidence(spark, model):
    rows = [
        (random_text(100 + n, 12, syllables), lang)
        for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
        for n in range(50)
    ]
    predictions = model.predict(
        labelled(spark, rows + [(text.upper(), lang) for text, lang in rows])
    )
    predictions = predictions.collect()
    assert model.languages == tuple(SYLLABLES_BY_LANGUAGE)
    assert all(row.lang_pred == row.lang for row in predictions)
    assert 0.85 < np.mean([row.score for row in predictions]) < 1


def test_model_is_sparse_and_calibrated(model):
    assert (model.weights == 0).any()
    assert model.temperature != 1


def test_ngram_counts_are_independent_of_chunk_size(monkeypatch):
    texts = Texts.of([random_text(1, 300), "", random_text(2, 5)])
    expected = language_id.count_ngrams(texts).to_arrow()
    monkeypatch.setattr(language_id, "_CHARACTERS_AT_ONCE", 97)
    assert language_id.count_ngrams(texts).to_arrow() == expected


def test_handles_edge_case_rows(spark, model):
    docs = edge_case_documents(spark)
    predictions = model.predict(docs).collect()
    undetermined = [
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    ]
    assert as_multiset(undetermined) == as_multiset(
        (doc_id, 0.0) for doc_id in (1, 2, 3, 5, None)
    )
    assert {row.lang_pred for row in predictions if len(row.text or "") > 100} == {"aa"}
    confident_mask = [row.score >= 0.5 for row in predictions]
    expected = [
        row for row, is_confident in zip(docs.collect(), confident_mask) if is_confident
    ]
    assert as_multiset(model.keep_identified(docs)) == as_multiset(expected)


def test_unknown_script_gets_uniform_score_and_is_rejected(spark, model):
    docs = documents(spark, ["東京"])
    (prediction,) = model.predict(docs).collect()
    assert (prediction.lang_pred, prediction.score) == ("aa", pytest.approx(1 / 3))
    assert as_multiset(model.keep_identified(docs)) == []


def test_two_language_model_rejects_other_languages_and_shares_weight_rows(spark):
    rows = [
        (random_text(n, 30, SYLLABLES_BY_LANGUAGE[lang]), lang)
        for lang, n in product(("aa", "bb"), range(40))
    ]
    model = LanguageIdentifier.fit(labelled(spark, rows[:43]), weight_rows=128)
    texts = [
        random_text(-1, 20, syllables) for syllables in SYLLABLES_BY_LANGUAGE.values()
    ] + ["東京 大阪", "qqq zzz xxx jjj"]
    assert len(model.weights) <= 128 < (model.features >= 0).sum()
    assert as_multiset(model.keep_identified(documents(spark, texts))) == [
        *enumerate(texts[:2])
    ]
    assert as_multiset(
        model.keep_identified(documents(spark, texts), languages=["bb"])
    ) == [(1, texts[1])]


def test_prediction_matches_reference_implementation(spark, model):
    def hash_ngram(ngram):
        state = 1
        for letter in ngram:
            state = ((state ^ state >> 15) + ord(letter)) * 0x9E3779B1 % 2**32
        return state >> 12

    text = "Schber, 12 BAloäu дане"
    normalized = "".join(c.lower() if c.isalpha() else "\0" for c in f" {text} ")
    ngrams = [
        normalized[i : i + n] for n in (1, 2, 3) for i in range(len(normalized) - n + 1)
    ]
    counts = Counter(hash_ngram(ngram) for ngram in ngrams if ngram.strip("\0"))
    tfidf = {
        term: (1 + np.log(count)) * model.idf[term] for term, count in counts.items()
    }
    weighted_rows = [(model.features[term], weight) for term, weight in tfidf.items()]
    logits = sum(
        model.weights[row] * weight for row, weight in weighted_rows if row >= 0
    )
    exp_logits = np.exp(logits / np.linalg.norm([*tfidf.values()]) / model.temperature)
    prediction = model.predict(documents(spark, [text])).first()
    assert prediction.lang_pred == model.languages[exp_logits.argmax()]
    assert prediction.score == pytest.approx(
        exp_logits.max() / exp_logits.sum(), rel=1e-4
    )


def test_handles_empty_input(spark, model):
    assert as_multiset(model.predict(documents(spark, []))) == []
    empty_model = LanguageIdentifier.fit(labelled(spark, []))
    assert as_multiset(empty_model.predict(documents(spark, ["abc"]))) == [
        (0, "abc", "und", 0.0)
    ]
    assert as_multiset(
        empty_model.keep_identified(documents(spark, ["abc", "123"]))
    ) == [(0, "abc")]
