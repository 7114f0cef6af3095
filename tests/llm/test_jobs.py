"""Tests for each job and the corpus pipeline on the sample tables."""

import hashlib
import textwrap
import zlib
from importlib import resources

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

import corpus_pipeline
from erstwhile.llm import bpe, jobs
from erstwhile.llm.license_templates import NOTICES
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    as_multiset,
    documents,
    replace_random_words,
    edge_case_documents,
    random_text,
)


def table(data_dir, name, *columns):
    data = pq.read_table(
        f"{data_dir}/{name}.parquet", columns=list(columns)
    ).to_pydict()
    return list(zip(*data.values()))


def hash_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts(sample_dir):
    return dict(sorted(table(sample_dir, "documents", "doc_id", "text")))


def test_toxicity_scores(spark, sample_dir, texts):
    labels = dict(table(sample_dir, "labels", "doc_id", "toxic"))
    actual = jobs.toxicity_scores(spark, sample_dir).collect()
    assert as_multiset(row[:2] for row in actual) == as_multiset(
        (n, hash_fold(n, 5) == 0) for n in texts
    )
    eval_rows = [row for row in actual if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in eval_rows]) > 0.85


def test_text_likelihoods(spark, sample_dir, texts):
    train_texts = [text for doc_id, text in texts.items() if hash_fold(doc_id, 10)]
    actual = jobs.text_likelihoods(spark, sample_dir).orderBy("doc_id").collect()
    expected = plain.unigram_scores(train_texts, texts.values())
    metrics = [(row.n_tokens, row.n_known, row.base_score) for row in actual]
    assert np.array(metrics) == pytest.approx(np.array(expected), rel=1e-9)
    assert actual[0].train_tokens == sum(
        row.n_tokens for row in actual if not row.held_out
    )
    assert np.mean([row.score > row.base_score for row in actual if row.held_out]) > 0.8


def test_nearest_embeddings(spark, sample_dir):
    ids, vectors = map(
        np.array, zip(*table(sample_dir, "embeddings", "vec_id", "embedding"))
    )
    expected = set()
    for query in np.flatnonzero(ids % 100 == 0):
        nearest = np.linalg.norm(vectors - vectors[query], axis=1).argsort()[1:11]
        expected |= {(ids[query], neighbour) for neighbour in ids[nearest]}
    actual = (
        jobs.nearest_embeddings(spark, sample_dir)
        .select("query_id", "vec_id")
        .collect()
    )
    assert len(actual) == len(expected) and len(expected & set(actual)) >= 0.95 * len(
        expected
    )


def test_benchmark_overlap(spark, sample_dir):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        query = (resources.files("erstwhile.llm") / "benchmark_overlap.sql").read_text()
        expected = conn.sql(query).fetchall()
    assert any(row[-1] for row in expected)
    assert as_multiset(jobs.benchmark_overlap(spark, sample_dir)) == as_multiset(
        expected
    )


def test_document_languages(spark, sample_dir):
    languages = dict(table(sample_dir, "documents", "doc_id", "lang"))
    actual = jobs.document_languages(spark, sample_dir).collect()
    assert as_multiset(row[:2] for row in actual) == as_multiset(
        (n, hash_fold(n, 3) == 1) for n in languages
    )
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in actual if row.held_out]
        )
        > 0.95
    )


@pytest.mark.parametrize(
    "job, fold", [(jobs.toxicity_scores, (0, 5)), (jobs.document_languages, (1, 3))]
)
def test_held_out_labels_do_not_affect_results(spark, sample_dir, tmp_path, job, fold):
    for name, label_col, wrong_label in (
        ("documents", "lang", "xx"),
        ("labels", "toxic", 1),
    ):
        label_expr = F.when(jobs.in_fold(*fold), wrong_label).otherwise(
            F.col(label_col)
        )
        relabelled_df = jobs.read(spark, sample_dir, name).withColumn(
            label_col, label_expr
        )
        relabelled_df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert as_multiset(job(spark, str(tmp_path))) == list(
        map(pytest.approx, as_multiset(job(spark, sample_dir)))
    )


def test_file_licenses(spark, tmp_path):
    rows = [(1, "app/LICENSE", NOTICES["MIT"]), (2, "app/main.py", "pass")]
    files_df = spark.createDataFrame(rows, "doc_id long, path string, text string")
    files_df.write.parquet(f"{tmp_path}/files.parquet")
    actual = jobs.file_licenses(spark, str(tmp_path)).select(
        "doc_id", "license", "inherited"
    )
    assert as_multiset(actual) == [(1, "MIT", False), (2, "MIT", True)]


def test_repeated_passages(spark, sample_dir, texts):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduped),
            len(spans),
            sha256(deduped),
        )
        for (doc_id, text), (deduped, spans) in zip(
            texts.items(), plain.remove_repeated_spans(texts.values(), 400)
        )
    ]
    expected = [
        (*row, n) for row, n in zip(expected, plain.repeated_words(texts.values(), 51))
    ]
    assert as_multiset(jobs.repeated_passages(spark, sample_dir)) == as_multiset(
        expected
    )


def test_near_duplicate_groups(spark, sample_dir, texts):
    groups = plain.simhash_groups(list(texts.items()))
    expected = [
        (doc_id, f"{fingerprint:016x}", group) for doc_id, fingerprint, group in groups
    ]
    assert as_multiset(jobs.near_duplicate_groups(spark, sample_dir)) == as_multiset(
        expected
    )


def test_deduplicated_lines(spark, sample_dir, texts):
    actual = jobs.deduplicated_lines(spark, sample_dir).select("doc_id", "text")
    assert as_multiset(actual) == as_multiset(
        zip(texts, plain.line_dedup(texts.values()))
    )


def test_token_round_trip(spark, sample_dir, texts, tokenize):
    expected = []
    for doc_id, text in texts.items():
        token_ids = tokenize(text)
        digests = sha256(" ".join(map(str, token_ids)).encode()), sha256(text.encode())
        expected.append((doc_id, len(token_ids), *digests))
    assert as_multiset(jobs.token_round_trip(spark, sample_dir)) == as_multiset(
        expected
    )


def write_inputs(spark, data_dir, docs, benchmark_text):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = spark.createDataFrame(
        [(1, benchmark_text)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")


def test_pipeline_applies_every_stage(spark, tmp_path):
    benchmark_text = random_text("item", 20)
    story = random_text("story", 400)
    banner = random_text("banner", 60)
    injected_rows = [
        (20, f"{banner}\n{random_text(20, 50)}"),
        (21, f"{replace_random_words(banner, 1, 1)}\n{random_text(21, 50)}"),
        (22, story),
        (23, textwrap.fill(story, 300)),
        (25, textwrap.fill(f"{story} afterword", 700)),
        (24, f"{random_text(24, 50)} {benchmark_text}"),
    ]
    docs = edge_case_documents(spark).filter("doc_id IS NULL OR doc_id NOT IN (4, 6)")
    docs = docs.unionByName(documents(spark, injected_rows), allowMissingColumns=True)
    docs = docs.withColumns(
        {"lang": F.when(F.col("doc_id") != 20, "aa"), "n_chars": F.lit(0)}
    )
    write_inputs(spark, tmp_path, docs, benchmark_text)
    tokens_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/stages")

    remaining_ids = {row.doc_id for row in docs.collect()}
    dropped_ids = []
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = spark.read.parquet(f"{tmp_path}/stages/{name}")
        assert stage_df.dtypes == docs.dtypes
        dropped_ids.append(
            remaining_ids
            - (remaining_ids := {row.doc_id for row in stage_df.collect()})
        )
    assert dropped_ids == [{1, 2, 3, 5}, set(), {23, 25}, {24}]
    assert as_multiset(
        stage_df.filter("doc_id IN (7, 21)").select("text")
    ) == as_multiset([(random_text("repeated", 120),), (random_text(21, 50),)])
    decoded_df = bpe.decode(tokens_df, bpe.Vocabulary.load())
    assert as_multiset(
        decoded_df.selectExpr("doc_id", "string(decoded)", "n_bytes")
    ) == as_multiset(stage_df.select("doc_id", "text", "n_chars"))


@pytest.mark.parametrize(
    "name, kept",
    [
        ("language_id", [4, 6, 7, 7, 8, 8, None, -9]),
        ("line_dedup", [4, 5, 6, 7, 7, 8, 8, None, -9]),
        ("simhash_near_dedup", [1, 4, 5, 6, 7, 8, 8, None, -9]),
        ("benchmark_decontamination", [doc_id for doc_id, _ in EDGE_CASE_ROWS]),
        ("byte_level_bpe", [doc_id for doc_id, _ in EDGE_CASE_ROWS]),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, sample_dir, name, kept):
    docs = edge_case_documents(spark).withColumn("lang", F.lit(None).cast("string"))
    actual = dict(corpus_pipeline.STAGES)[name](spark, docs, sample_dir).collect()
    assert as_multiset((row.doc_id,) for row in actual) == as_multiset(
        (doc_id,) for doc_id in kept
    )


def test_resume_reuses_only_completed_stages(spark, tmp_path, monkeypatch):
    def run_pipeline(*conditions, resume=True):
        stages = [
            lambda _, docs, __, condition=condition: docs.filter(condition)
            for condition in conditions
        ]
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", list(zip(("first", "second"), stages))
        )
        return corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/stages", resume)

    write_inputs(spark, tmp_path, documents(spark, ["a", "b", "c"]), "item")
    run_pipeline("doc_id > 0")
    assert as_multiset(run_pipeline("false", "doc_id < 2")) == [(1, "b")]
    with pytest.raises(AnalysisException, match="already exists"):
        run_pipeline("true", resume=False)
    (tmp_path / "stages" / "second" / "_SUCCESS").unlink()
    with pytest.raises(AnalysisException, match="second already exists"):
        run_pipeline("true", "true")


def test_pipeline_handles_empty_input(spark, tmp_path):
    write_inputs(
        spark, tmp_path, documents(spark, []).withColumn("lang", F.lit("aa")), "item"
    )
    assert as_multiset(corpus_pipeline.run(spark, str(tmp_path))) == []
