"""Tests for text helpers, connected components, staging tables and logistic regression."""

import random
import re
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from erstwhile.llm.arrays import rebatch_by_key
from erstwhile.llm.cluster import scratch, stage, staging_area
from erstwhile.llm.components import connected_components
from erstwhile.llm.logistic import Ftrl, fit_temperature, softmax
from erstwhile.llm.texts import ALPHANUMERIC, NON_SPACE, Texts
from tests.llm.plain import components

texts_strategy = st.lists(
    st.binary(max_size=30) | st.text("aB \n-é", max_size=30).map(str.encode)
)


@given(texts_strategy)
def test_word_splitting_matches_regex(texts):
    patterns = {
        NON_SPACE: rb"[^\x20\x09-\x0D]+",
        ALPHANUMERIC: rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
    }
    for alphabet, pattern in patterns.items():
        words = Texts.of(texts).words(alphabet)
        actual = [
            list(words.spellings.rows(*bounds)) for bounds in pairwise(words.offsets)
        ]
        assert actual == [re.findall(pattern, text.lower()) for text in texts]


@given(texts_strategy)
def test_hashes_are_equal_iff_strings_are_equal(texts):
    texts = texts + texts[::-1]
    hashes = Texts.of(texts).hashes().tolist()
    assert len(set(zip(texts, hashes))) == len(set(texts)) == len(set(hashes))


def test_rebatch_by_key_never_splits_groups():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1], [1, 2, 3], [3], [3, 4])
    ]
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert rebatched == [[1, 1, 1, 2], [3, 3, 3], [4]]


@pytest.mark.parametrize("links_per_task", [60, 10_000])
def test_connected_components_of_path_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(1)
    path_nodes = rng.sample(range(-60, 60), 120)
    edges = list(zip(path_nodes, path_nodes[1:])) + [
        (999, leaf) for leaf in range(800, 900)
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(50)]
    edges_df = spark.createDataFrame(
        [*edges, *edges[:9], (5000, 5000), (None, 1)], "a long, b long"
    )
    actual = connected_components(edges_df, links_per_task).collect()
    assert sorted(actual) == sorted(
        (n, root) for n, root in components(edges).items() if n != root
    )


def test_scratch_tables_are_removed(spark):
    with scratch(spark) as save:
        file = Path(urlparse(save(spark.range(3)).inputFiles()[0]).path)
        assert file.exists()
    assert not file.parent.parent.exists()


def test_staging_area_removes_only_tables_without_explicit_path(spark, tmp_path):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    with staging_area(spark):
        files = [
            get_first_input_file(stage(spark.range(3), path))
            for path in (None, f"{tmp_path}/named")
        ]
        assert files[0].exists()
    files.append(get_first_input_file(stage(spark.range(3))))
    assert [file.exists() for file in files] == [False, True, True]
    assert not files[0].parent.parent.exists()


def test_l1_penalty_zeroes_uninformative_feature(spark):
    rows = [
        ([label, 2], [1.0, 1.0], [1.0 - label, float(label)]) for label in (0, 1) * 8
    ]
    schema = "terms array<int>, weights array<float>, target array<float>"
    weights = Ftrl(l1=1.0).fit(
        spark.createDataFrame(rows, schema), features=3, classes=2
    )
    assert softmax(weights[:2]).diagonal().min() > 0.9
    assert not weights[2].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5000, 3))
    targets = rng.multinomial(1, softmax(logits))
    assert fit_temperature(4 * logits, targets) == pytest.approx(4, rel=0.1)
    assert fit_temperature(logits[:0], targets[:0]) == 1
