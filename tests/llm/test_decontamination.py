"""Test the prefix-filtered decontamination join against a brute-force n-gram lookup."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from erstwhile.llm.decontamination import (
    BROADCAST_BYTES,
    drop_contaminated,
    find_contamination,
)
from tests.llm import plain
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    as_multiset,
    documents,
    edge_case_documents,
    random_text,
    with_clashing_columns,
)


def make_benchmark_df(spark, items):
    return with_clashing_columns(
        spark.createDataFrame(items, "item_id bigint, text string")
    )


def expected(rows, items, width=10):
    results = plain.contamination([text for _, text in rows], items, width)
    return as_multiset((doc_id, *result) for (doc_id, _), result in zip(rows, results))


@pytest.fixture(params=[BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"])
def find(request):
    return partial(find_contamination, broadcast_bytes=request.param)


def test_matches_reference_on_small_vocabulary(spark, find):
    items = [(i, random_text(i, 2 + i, "a")) for i in range(12)] + [(99, "b")]
    rows = [(i, random_text(-i, 25, "ab" if i % 2 else "a")) for i in range(40)]
    docs_df = documents(spark, rows)
    benchmark_df = make_benchmark_df(spark, items)
    assert as_multiset(find(docs_df, benchmark_df, window_words=6)) == expected(
        rows, items, width=6
    )


def test_scans_corpus_twice(spark, find):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    docs_df = documents(spark, [random_text(seed, 40) for seed in range(30)])
    benchmark_df = docs_df.select(F.col("doc_id").alias("item_id"), "text").filter(
        "item_id < 20"
    )
    results = find(
        docs_df.mapInArrow(count_rows, docs_df.schema), benchmark_df
    ).collect()
    assert sum(len(row.hit_words) for row in results) == 20 * 40
    assert rows_read.value == 2 * 30


def test_windows_do_not_cross_document_boundaries(spark, find):
    words = random_text("item", 10).split()
    rows = list(
        enumerate([" ".join(words[:5]), " ".join(words[5:]), ", ".join(words).upper()])
    )
    benchmark_df = make_benchmark_df(spark, [(1, " ".join(words))])
    result_df = find(documents(spark, rows).coalesce(1), benchmark_df)
    assert as_multiset(result_df) == [
        (0, 5, [], []),
        (1, 5, [], []),
        (2, 10, list(range(10)), ["1"]),
    ]


def test_lower_containment_threshold_matches_edited_passage(spark, find):
    benchmark_df = make_benchmark_df(spark, [(1, "a b c d e f g h i j")])
    docs_df = documents(spark, ["a b c d X f g h i j", "a b X d e f X h i j"])
    result_df = find(docs_df, benchmark_df, min_containment=0.75)
    assert as_multiset(result_df.select("doc_id", "item_ids")) == [(0, ["1"]), (1, [])]


def test_handles_edge_case_rows(spark, find):
    items = [
        (1, None),
        (2, "?!"),
        (3, "X"),
        (3, "X"),
        (None, "12 345"),
        (10, LONG_TEXT[-200:]),
    ]
    items += [(9, LONG_TEXT[-150:]), (4, "größe ÉTÉ")]
    docs_df = edge_case_documents(spark)
    benchmark_df = make_benchmark_df(spark, items)
    assert as_multiset(find(docs_df, benchmark_df)) == expected(
        list(set(EDGE_CASE_ROWS)), items
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert as_multiset(clean_df) == as_multiset(
        row for row in docs_df.collect() if row.doc_id not in (4, 5, 6, -9)
    )


def test_handles_empty_corpus_or_benchmark(spark, find):
    assert (
        as_multiset(find(documents(spark, []), make_benchmark_df(spark, [(1, "a")])))
        == []
    )
    result_df = find(documents(spark, ["a b", None]), make_benchmark_df(spark, []))
    assert as_multiset(result_df) == [(0, 2, [], []), (1, 0, [], [])]
