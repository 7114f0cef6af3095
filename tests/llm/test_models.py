"""Tests that models produce the same results after a save/load round trip."""

import shutil

import pytest
from pyspark.sql import functions as F

from erstwhile.errors import StoreError
from erstwhile.llm.language_id import LanguageIdentifier
from erstwhile.llm.language_model import LanguageModel
from erstwhile.llm.models import load_model, save_model
from erstwhile.llm.neighbours import VectorIndex
from erstwhile.llm.toxicity import ToxicityClassifier
from tests.llm.corpus import as_multiset, documents, random_text


@pytest.fixture
def docs(spark):
    # The insults are synthetic test data.
    texts = [
        random_text(n, 30, "xyzäö") if n % 2 else f"{random_text(n, 30)} stupid idiot"
        for n in range(60)
    ]
    return documents(spark, [*texts, None]).withColumn(
        "lang", (F.col("doc_id") % 2).cast("string")
    )


@pytest.fixture
def reloaded(spark, tmp_path):
    def save_and_load_copy(model):
        save_model(spark, model, f"{tmp_path}/saved")
        return load_model(
            spark, shutil.copytree(f"{tmp_path}/saved", f"{tmp_path}/copy")
        )

    return save_and_load_copy


def test_language_identifier_round_trip(docs, reloaded):
    model = LanguageIdentifier.fit(docs)
    assert as_multiset(reloaded(model).predict(docs)) == as_multiset(
        model.predict(docs)
    )


def test_toxicity_classifier_round_trip(docs, reloaded):
    model = ToxicityClassifier.fit(docs)
    loaded_model = reloaded(model)
    assert as_multiset(loaded_model.score(docs)) == as_multiset(model.score(docs))
    assert loaded_model.voter_accuracies() == model.voter_accuracies()


@pytest.mark.parametrize("training_rows", [0, 40])
def test_language_model_round_trip(docs, reloaded, training_rows):
    model = LanguageModel.fit(
        docs.filter(F.col("doc_id") < training_rows), iterations=1
    )
    loaded_model = reloaded(model)
    assert as_multiset(loaded_model.score(docs)) == [
        pytest.approx(row) for row in as_multiset(model.score(docs))
    ]
    assert all("/copy/" in file for file in loaded_model.rare.table.inputFiles())


def test_vector_index_round_trip(spark, reloaded):
    vectors = spark.range(1, 80).selectExpr(
        "id AS vec_id", "array(sin(id), cos(id)) AS embedding"
    )
    index = VectorIndex.build(vectors, shard_vectors=30, degree=4)
    assert as_multiset(reloaded(index).search(vectors)) == as_multiset(
        index.search(vectors)
    )


def test_save_and_load_reject_incomplete_model_directory(spark, docs, tmp_path):
    (tmp_path / "arrays.npz").write_bytes(b"")
    with pytest.raises(StoreError, match="not empty"):
        save_model(spark, LanguageIdentifier.fit(docs.limit(0)), str(tmp_path))
    with pytest.raises(StoreError, match="no complete model"):
        load_model(spark, str(tmp_path))
