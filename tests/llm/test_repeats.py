"""Test the run-length index and repeated-span removal against brute-force substring counts."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from erstwhile.llm.repeats import count_repeated_words, remove_repeats
from erstwhile.llm.run_index import RunIndex
from erstwhile.llm.texts import Texts
from tests.llm import plain
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    as_multiset,
    documents,
    replace_random_words,
    random_text,
    with_clashing_columns,
)


def assert_matches_brute_force(docs, rows, min_length, **options):
    result = remove_repeats(docs, min_length, **options)
    actual = result.select(
        "doc_id", "kept", "n_bytes", "n_removed", "removed_spans"
    ).collect()
    expected = []
    for (doc_id, _), (retained, spans) in zip(
        rows, plain.remove_repeated_spans([text for _, text in rows], min_length)
    ):
        removed_bytes = sum(end - start for start, end in spans)
        expected.append(
            (doc_id, retained, len(retained) + removed_bytes, removed_bytes, spans)
        )
    assert as_multiset(
        (*row[:4], [tuple(span) for span in row[4]]) for row in actual
    ) == as_multiset(expected)
    return result


@settings(deadline=None)
@given(
    st.lists(st.text("ab\x00é", max_size=25).map(str.encode), max_size=6),
    st.integers(1, 30),
)
def test_matching_statistics(strings, limit):
    suffixes = {
        (n, offset): text[offset:]
        for n, text in enumerate(strings)
        for offset in range(len(text))
    }
    expected = {}
    for position, suffix in suffixes.items():
        other_suffixes = [
            other
            for other_position, other in suffixes.items()
            if other_position != position
        ]
        longest_match = max(
            (len(os.path.commonprefix([suffix, other])) for other in other_suffixes),
            default=0,
        )
        expected[position] = min(longest_match, limit)
    steps = RunIndex.build(Texts.of(strings)).matching_statistics(limit)
    assert {
        (n, offset): length for step in steps for n, offset, length in zip(*step)
    } == expected


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.text("ab").map(str.encode), st.integers(1, 3)), min_size=1)
)
def test_copy_counts_are_equivalent_to_explicit_duplicates(string_counts):
    def compute_statistics(*index_args):
        steps = RunIndex.build(*index_args).matching_statistics(9)
        return sorted(
            entry
            for step in steps
            for entry in zip(*step)
            if entry[0] < len(string_counts)
        )

    strings, copy_counts = zip(*string_counts)
    duplicates = [string for string, count in string_counts for _ in range(count - 1)]
    assert compute_statistics(Texts.of(strings), copy_counts) == compute_statistics(
        Texts.of([*strings, *duplicates])
    )


def test_duplicate_texts_add_few_runs():
    text = random_text("copied", 200)
    single_copy_runs, multi_copy_runs = (
        len(RunIndex.build(Texts.of([text] * n)).letters) for n in (1, 30)
    )
    assert multi_copy_runs <= single_copy_runs + 4


def test_repeated_spans_at_minimum_length_boundary(spark):
    passages = [random_text(size, 200)[:size] for size in (399, 400, 401, 900)]
    texts = [
        f"{random_text(n, 9 * n)}{n}{passages[n % 4]}{n}{random_text(-n, 80)}"
        for n in range(8)
    ]
    texts += [
        replace_random_words(random_text("family", 600), seed, 4) for seed in range(6)
    ]
    texts += [
        "a" * 400,
        "b" * 401,
        "xyz" * 134,
        "uvw" * 135,
        "é" * 2000,
        random_text("twice", 90) * 2,
    ]
    texts += [passages[0], "0" + random_text("not across the border", 80)]
    assert_matches_brute_force(documents(spark, texts), list(enumerate(texts)), 400)


@pytest.mark.parametrize("size, max_segments", [(1, 2048), (30, 2048), (30, 2)])
def test_finds_all_repeats_with_skewed_anchors(spark, size, max_segments):
    texts = [random_text(seed, 70, "a") for seed in range(25)] + ["unique", "ab" * 16]
    rows = list(enumerate(texts))
    assert_matches_brute_force(
        documents(spark, rows), rows, size, max_segments=max_segments
    )


def test_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (None, LONG_TEXT[32500:33100])]
    result = assert_matches_brute_force(
        with_clashing_columns(documents(spark, rows)), rows, 400
    )
    assert as_multiset(result.select("notes", "document").distinct()) == [
        ("theirs", "theirs")
    ]


def test_empty_table(spark):
    assert as_multiset(remove_repeats(documents(spark, []))) == []


def test_all_texts_below_minimum_length(spark):
    rows = list(enumerate(["x" * 399] * 3))
    assert_matches_brute_force(documents(spark, rows).coalesce(1), rows, 400)


def test_repeated_word_counts_ignore_whitespace_differences(spark):
    long_passage = random_text("long", 51, "ab")
    short_passage = random_text("short", 50)
    texts = [
        f"{long_passage} x {short_passage}",
        f"y\n{long_passage.replace(' ', '  ')} z {short_passage}",
        "la " * 60,
    ]
    rows = [*enumerate(texts, 100), *EDGE_CASE_ROWS]
    counts = plain.repeated_words([text for _, text in rows], 51)
    actual = count_repeated_words(with_clashing_columns(documents(spark, rows)))
    expected = {(doc_id, count) for (doc_id, _), count in zip(rows, counts) if count}
    assert as_multiset(
        actual.select("document.doc_id", "n_repeated_words")
    ) == as_multiset(expected)
    assert (
        counts[:3] == [51, 51, 60]
        and as_multiset(count_repeated_words(documents(spark, []))) == []
    )
