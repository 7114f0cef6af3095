"""Tests for periodic run detection against a brute-force scan of every period."""

import random

import numpy as np
import pytest

from erstwhile.llm.periodic_runs import collapse_runs, find_runs
from tests.llm import plain_structure as plain
from tests.llm.corpus import (
    LONG_TEXT,
    as_multiset,
    documents,
    edge_case_documents,
    random_text,
)


def nested_repeats(rng, depth):
    """Generate a word list with nested repetitions, often one word too short to count as a run."""
    if not depth:
        return rng.choices("abA", k=rng.randint(1, 3))
    pattern = nested_repeats(rng, depth - 1)[: rng.randint(1, 70)] + nested_repeats(
        rng, 0
    )
    length = rng.choice((3, 4, 4, 5)) * len(pattern) + rng.randint(-1, 2)
    return (
        nested_repeats(rng, 0)
        + (pattern * 7)[:length]
        + nested_repeats(rng, rng.randrange(depth))
    )


def found(result_df):
    return [
        ([tuple(run) for run in row.runs], row.collapsed) for row in result_df.collect()
    ]


@pytest.mark.parametrize("limits", [(6, 4), (20, 5)])
def test_nested_and_overlapping_runs(spark, limits):
    rng = random.Random(0)
    texts = [" ".join(nested_repeats(rng, 1 + i % 3)) for i in range(300)]
    expected = [plain.runs(text, *limits) for text in texts]
    assert len({period for runs, _ in expected for _, _, period in runs}) > 30
    assert found(collapse_runs(documents(spark, texts), *limits)) == expected


@pytest.mark.parametrize(
    "period", [*range(1, 70), 127, 128, 129, 1023, 1024, 2048, 5000]
)
def test_run_requires_four_full_repeats_for_any_period(period):
    pattern = np.append(np.bitwise_count(np.arange(period - 1)) % 2, 2)
    for length in (4 * period - 1, 4 * period):
        word_ids = np.concatenate([[7, 8], np.resize(pattern, length), [9]])
        runs = find_runs(word_ids, length, 0, 4).T.tolist()
        assert runs == [[2, 2 + length, period]] * (length == 4 * period)


def test_runs_respect_document_boundaries_and_can_be_very_long(spark):
    phrase = random_text("loop", 37)
    texts = ["a a a", "a a a", "b\tb\nb  b\rb b c", f"{phrase} " * 6000, "x " * 300_000]
    result_df = collapse_runs(documents(spark, texts).coalesce(1))
    assert found(result_df) == [
        ([], "a a a"),
        ([], "a a a"),
        ([(0, 6, 1)], "b c"),
        ([(0, 222_000, 37)], phrase),
        ([(0, 300_000, 1)], "x"),
    ]
    assert result_df.select("n_words", "n_dropped").collect()[2] == (7, 5)


def test_keep_layout_preserves_whitespace(spark):
    texts = [
        "  Title\n\n" + "go\ton\n" * 9 + "\nThe  end. \n",
        "é " * 7,
        " \n",
        None,
        LONG_TEXT,
    ]
    result_df = collapse_runs(documents(spark, texts).coalesce(1), keep_layout=True)
    expected = ["  Title\n\ngo\ton\n\nThe  end. \n", "é ", " \n", "", LONG_TEXT]
    assert [row.collapsed for row in result_df.collect()] == expected


def test_handles_edge_case_rows(spark):
    docs = edge_case_documents(spark)
    result_df = collapse_runs(docs)
    for row in result_df.collect():
        expected = (
            ([], " ".join(LONG_TEXT.split()))
            if row.doc_id == -9
            else plain.runs(row.text)
        )
        assert (row.runs, row.collapsed) == expected
    passthrough_df = result_df.drop("runs", "n_words", "n_dropped", "collapsed")
    assert as_multiset(passthrough_df) == as_multiset(docs.drop("n_words"))
    assert as_multiset(collapse_runs(documents(spark, []))) == []
    with pytest.raises(ValueError, match="4 periods"):
        collapse_runs(docs, min_repeats=2)
