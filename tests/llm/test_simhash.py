"""Test SimHash near-duplicate grouping against brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from erstwhile.llm import simhash
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    as_multiset,
    documents,
    replace_random_words,
    edge_case_documents,
    random_text,
)


def collect_simhash_groups(docs):
    rows = simhash.find_near_duplicates(docs).collect()
    return as_multiset(
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in rows
    )


def test_groups_near_duplicates_transitively(spark):
    texts = [random_text(seed, 300) for seed in range(20)] + [
        random_text("drifting", 2500)
    ]
    for step in range(60):
        texts.append(replace_random_words(texts[-1], step, 1))
    texts += [texts[3].upper(), "four words tie often", "Two words"]
    expected = plain.simhash_groups(list(enumerate(texts)))
    assert (
        len({fingerprint for _, fingerprint, _ in expected})
        > len({group for _, _, group in expected}) + 5
    )
    assert collect_simhash_groups(documents(spark, texts)) == as_multiset(expected)


@pytest.mark.parametrize(
    "distance, cell_size", [(0, 4096), (2, 4096), (2, 40), (3, 100)]
)
def test_finds_all_close_pairs_with_skewed_buckets(spark, distance, cell_size):
    rng = random.Random(0)
    bits = [1 << position for position in range(64)]
    flip_masks = [sum(rng.sample(bits, rng.randint(0, 4))) for _ in range(400)]
    fingerprints = sorted({(0x0123456789ABCDEF ^ mask) - 2**63 for mask in flip_masks})
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    actual = set(
        simhash.find_close_pairs(fingerprints_df, distance, cell_size).collect()
    )
    pairs = combinations(fingerprints, 2)
    assert actual == {
        (a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance
    }


def test_edge_case_rows(spark):
    assert collect_simhash_groups(edge_case_documents(spark)) == as_multiset(
        plain.simhash_groups(EDGE_CASE_ROWS)
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = edge_case_documents(spark)
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert as_multiset(deduplicated_df.select("doc_id")) == as_multiset(
        (n,) for n in (1, 4, 5, 6, 7, 8, 8, None, -9)
    )


def test_empty_table(spark):
    assert collect_simhash_groups(documents(spark, [])) == []
