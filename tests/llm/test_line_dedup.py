"""Tests for line deduplication against brute-force pairwise Jaccard similarity."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from erstwhile.llm import line_links
from erstwhile.llm.cluster import stage
from erstwhile.llm.line_dedup import LineSimilarity, dedup_lines, drop_repeated_lines
from erstwhile.llm.line_prefixes import build_prefix_buckets
from erstwhile.llm.texts import Texts
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    as_multiset,
    documents,
    replace_random_words,
    edge_case_documents,
    random_text,
)

LINES_SCHEMA = "node bigint, root bigint, line string"


def assert_similar_lines_share_bucket(spark, lines, similarity):
    """Assert that each pair of similar lines shares a prefix bucket and return the bucket sizes."""
    lines_df = spark.createDataFrame(
        [(n, n, line) for n, line in enumerate(lines)], LINES_SCHEMA
    )
    buckets = defaultdict(set)
    very_rare_buckets = defaultdict(set)
    bucket_sizes = defaultdict(int)
    for row in build_prefix_buckets(lines_df, similarity, stage).collect():
        buckets[row.node].add(row.bucket)
        very_rare_buckets[row.node] |= {row.bucket} if row.very_rare else set()
        bucket_sizes[row.bucket] += 1
    width = similarity.shingle_characters
    shingles = [
        {text[i : i + width] for i in range(len(text) - width + 1)} for text in lines
    ]
    pairs = combinations(sorted(range(len(lines)), key=lambda n: len(shingles[n])), 2)
    threshold = similarity.threshold
    similar_pairs = [
        (a, b)
        for a, b in pairs
        if len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]) >= threshold
    ]
    assert similar_pairs and all(
        very_rare_buckets[a] & buckets[b] for a, b in similar_pairs
    )
    return list(bucket_sizes.values())


@pytest.mark.parametrize("tile_lines", [256, 3])
def test_keeps_one_line_per_connected_component(spark, tile_lines):
    variants = [random_text("ancestor", 60)]
    for seed in range(45):
        variants.append(
            replace_random_words(variants[seed * 7 % len(variants)], seed, 1 + seed % 5)
        )
    texts = [
        "\n".join(
            [random_text(i, 20), line, "", "Share this", f" SHARE THIS{i % 2 * '!'}\r"]
        )
        for i, line in enumerate(reversed(variants))
    ]
    expected = plain.line_dedup(texts)
    assert (
        3 < sum(line in text for line, text in zip(reversed(variants), expected)) < 30
    )
    actual = dedup_lines(documents(spark, texts), LineSimilarity(tile_lines=tile_lines))
    removed_counts = [4 - text.count("\n") for text in expected]
    assert as_multiset(actual) == as_multiset(
        (n, text, 5, removed_counts[n]) for n, text in enumerate(expected)
    )


@pytest.mark.parametrize("max_stray_tiles", [0, 8, 1000])
def test_finds_all_near_duplicates_among_templated_lines(
    spark, monkeypatch, max_stray_tiles
):
    monkeypatch.setattr(line_links, "MAX_STRAY_TILES", max_stray_tiles)
    lines = [
        f"{random_text('template', 40)} {random_text(n, 4 + n % 12)}"
        for n in range(150)
    ]
    lines += [f"{line} {random_text(line, 1)}" for line in lines[::5]]
    expected = plain.line_dedup(lines)
    assert 30 < expected.count("") < 120
    actual = dedup_lines(documents(spark, lines), LineSimilarity(tile_lines=4))
    assert as_multiset(actual.select("doc_id", "text")) == as_multiset(
        enumerate(expected)
    )


def test_dissimilar_templated_lines_produce_few_candidate_pairs(spark):
    alphabet = "abcdefghijklmnopqrstuvwxyz"
    rows = [
        (n, n, f"{random_text('template', 40)} {random_text(n, 14, alphabet)}")
        for n in range(2000)
    ]
    lines_df = spark.createDataFrame(rows, LINES_SCHEMA)
    bucket_sizes_df = (
        build_prefix_buckets(lines_df, LineSimilarity(), stage)
        .groupBy("bucket")
        .count()
    )
    assert sum(size * (size - 1) // 2 for _, size in bucket_sizes_df.collect()) < len(
        rows
    )


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8, 1.0])
def test_similar_lines_share_prefix_bucket(spark, threshold):
    rng = random.Random(threshold)
    lines = ["".join(rng.choices("abc", k=rng.randint(3, 14))) for _ in range(400)]
    assert_similar_lines_share_bucket(
        spark, lines, LineSimilarity(threshold, 3, tile_lines=16)
    )


def test_buckets_stay_small_for_low_cardinality_fields(spark):
    rng = random.Random(0)
    fields = [
        [f"{random_text(f, 3)}={random_text(f'{f} {v}', 4)}" for v in range(5)]
        for f in range(8)
    ]
    lines = [" ".join(map(rng.choice, fields)) for _ in range(700)]
    bucket_sizes = assert_similar_lines_share_bucket(
        spark, lines, LineSimilarity(tile_lines=8)
    )
    assert max(bucket_sizes) < len(lines) / 20


def test_lsh_bands_achieve_expected_recall():
    similarity = LineSimilarity()
    lines = [random_text(seed, 60) for seed in range(1500)]
    pairs = [
        (line, replace_random_words(line, seed, 3)) for seed, line in enumerate(lines)
    ]
    similar_pairs = [pair for pair in pairs if not plain.line_dedup(pair)[1]]
    left, right = (similarity.buckets(Texts.of(side)) for side in zip(*similar_pairs))
    assert len(similar_pairs) > 500
    assert np.mean((left == right).any(axis=1)) > similarity.recall(0.8) - 0.003 > 0.99


def test_very_long_lines_are_compared_without_truncation(spark):
    line = random_text("very long", 250_000)
    texts = [
        line,
        replace_random_words(line, 1, 2000),
        line[: len(line) // 2] + random_text("other", 125_000, "xyzäö"),
    ]
    actual = dedup_lines(documents(spark, texts)).select("doc_id", "text")
    assert as_multiset(actual) == as_multiset(enumerate(plain.line_dedup(texts)))


def test_handles_edge_case_rows(spark):
    actual = dedup_lines(edge_case_documents(spark))
    expected = [
        (n, text, text.count("\n") + 1 if text else 0, 0, "theirs")
        for n, text in EDGE_CASE_ROWS
    ]
    assert as_multiset(
        actual.select("doc_id", "text", "n_lines", "n_lines_removed", "notes")
    ) == as_multiset(expected)


def test_drops_emptied_documents_and_updates_length_column(spark):
    rows = [(2, "é\nb\nb", 5), (None, "b", 1), (3, "b\n\né", 4), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, size int")
    deduped_df = drop_repeated_lines(docs, length_column="size")
    assert deduped_df.dtypes == docs.dtypes
    assert as_multiset(deduped_df) == [(2, "é", 1), (None, "b", 1)]


def test_handles_empty_input(spark):
    assert as_multiset(dedup_lines(documents(spark, []))) == []
