"""Tests for license matching and inheritance on a synthetic source tree."""

import math
import re
import textwrap
from collections import Counter

import pytest

from erstwhile.llm.license_templates import ALL_RIGHTS_RESERVED, NOTICES
from erstwhile.llm.licenses import UNRECOGNISED, scan_licenses
from tests.llm.corpus import LONG_TEXT, as_multiset, random_text, with_clashing_columns


def make_files_df(spark, files):
    rows = [(i or None, path, text) for i, (path, text) in enumerate(files)]
    schema = "doc_id long, path string, text string"
    return with_clashing_columns(spark.createDataFrame(rows, schema))


def text_with_license_header(notice):
    lines = [
        "Copyright 2020 Example Makers",
        "",
        *textwrap.wrap(" ".join(notice.split()), 70),
    ]
    return "".join(f"  # {line}\n" for line in lines) + f"{random_text(notice, 200)}\n"


def test_identifies_license_headers_and_one_line_notices(spark):
    cases = {
        text_with_license_header(notice): name for name, notice in NOTICES.items()
    } | {
        f"{random_text(1, 90)}\nLicensed under CC BY-SA 4.0.\n{random_text(2, 90)}": "CC-BY-SA-4.0",
        f"{random_text(3, 90)}. Licensed under CC BY 4.0. {random_text(4, 90)}": "CC-BY-4.0",
        f"// SPDX-License-Identifier: MPL-2.0\n{random_text(5, 50)}": "MPL-2.0",
        "All rights reserved.\nReleased under an MIT license": "MIT",
        f"{LONG_TEXT}\nALL RIGHTS RESERVED": ALL_RIGHTS_RESERVED,
        "The rights of the public are under review. MIT. License.": None,
    }
    filler_texts = [f"an {random_text(seed, 30)} of the" for seed in range(40)]
    actual = scan_licenses(
        make_files_df(spark, [(text[-60:], text) for text in [*cases, *filler_texts]])
    )
    licenses = [row.license for row in actual.orderBy("doc_id").collect()]
    assert licenses == [*cases.values(), *[None] * 40]


def test_matching_respects_qualifiers_versions_and_negations(spark):
    cases = {
        "Licensed under CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0",
        "Licensed under CC BY-ND 4.0": "CC-BY-ND-4.0",
        "Licensed under the CC BY-NC-ND 2.0": UNRECOGNISED,
        "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 2.1, February 1999": "LGPL-2.1",
        "GNU GENERAL PUBLIC LICENSE\nVersion 1, February 1989": "GPL-1.0",
        "Distributed under the terms of the GNU General Public License": UNRECOGNISED,
        "MOZILLA PUBLIC LICENSE\nVersion 1.1\n\nAll Rights Reserved.": "MPL-1.1",
        "This work is not licensed under the MIT License. All rights reserved.": UNRECOGNISED,
        "This work is licensed under the MIT License, non-commercial": UNRECOGNISED,
    }
    filler_texts = [random_text(seed, 30) for seed in range(200)]
    actual = scan_licenses(
        make_files_df(spark, [("file", text) for text in [*cases, *filler_texts]])
    )
    assert [row.license for row in actual.orderBy("doc_id").take(len(cases))] == [
        *cases.values()
    ]


def test_matches_single_word_template(spark):
    files_df = make_files_df(
        spark, [("a", "Some words.\nConfidential"), ("b", "Not confidential at all")]
    )
    actual = scan_licenses(files_df, [("Secret", "confidential")]).select(
        "path", "license"
    )
    assert as_multiset(actual) == [("a", "Secret"), ("b", None)]


def test_similarity_equals_tfidf_cosine(spark):
    texts = ["share share alike freely", "share it", "other words"]
    template = "share alike"

    def compute_tfidf(text):
        counts = Counter(re.findall(r"\w+", text))
        doc_freq = {word: sum(word in doc.split() for doc in texts) for word in counts}
        idf = {word: 1 + math.log(4 / (1 + doc_freq[word])) for word in counts}
        return {
            word: (1 + math.log(count)) * idf[word] for word, count in counts.items()
        }

    doc_vector = compute_tfidf(texts[0])
    template_vector = compute_tfidf(template)
    norm_product = math.hypot(*doc_vector.values()) * math.hypot(
        *template_vector.values()
    )
    cosine = (
        sum(doc_vector[word] * template_vector[word] for word in template_vector)
        / norm_product
    )
    files_df = make_files_df(spark, [(text, text) for text in texts])
    actual = scan_licenses(
        files_df, [("Z", template), ("A", template)], min_similarity=0.5
    )
    assert as_multiset(
        actual.dropna(subset="license").select("license", "similarity")
    ) == [("A", pytest.approx(cosine, abs=1e-4))]


def test_files_inherit_license_from_nearest_directory(spark):
    cases = [
        ("a/LICENSE", NOTICES["MIT"], "MIT", "a/LICENSE"),
        ("a/COPYING", "see the other file", UNRECOGNISED, "a/COPYING"),
        ("a/x.py", None, "MIT", "a/LICENSE"),
        ("a/x.py", None, "MIT", "a/LICENSE"),
        ("/a//./deep/er/y.py", "", "MIT", "a/LICENSE"),
        ("a/own.py", text_with_license_header(NOTICES["ISC"]), "ISC", "a/own.py"),
        ("a/b/LICENSE-GPL", NOTICES["GPL-3.0"], "GPL-3.0", "a/b/LICENSE-GPL"),
        ("a/b/licence.md", NOTICES["ISC"], "ISC", "a/b/licence.md"),
        ("a/b/c/license.py", "code", "GPL-3.0", "a/b/LICENSE-GPL"),
        ("a/bb/z.py", "code", "MIT", "a/LICENSE"),
        ("a/odd/LICENSE", None, UNRECOGNISED, "a/odd/LICENSE"),
        ("a/odd/z.py", "code", UNRECOGNISED, "a/odd/LICENSE"),
        ("elsewhere/z.py", "code", None, None),
        ("", "code", None, None),
        (None, "code", None, None),
    ]
    actual = scan_licenses(make_files_df(spark, [row[:2] for row in cases]))
    assert as_multiset(
        actual.select("path", "license", "stated_in", "inherited")
    ) == as_multiset(
        (path, name, source, source and source != path)
        for path, _, name, source in cases
    )


def test_root_license_applies_to_all_files_except_null_paths(spark):
    actual = scan_licenses(
        make_files_df(spark, [("LICENSE", NOTICES["MIT"]), ("a/b", ""), (None, "")])
    )
    licenses = dict(actual.select("path", "license").collect())
    assert licenses == {"LICENSE": "MIT", "a/b": "MIT", None: None}


def test_handles_empty_input(spark):
    assert as_multiset(scan_licenses(make_files_df(spark, []))) == []
