"""License detection from a file's own text, falling back to the nearest enclosing folder's license.

Headers and notices are short relative to the files that contain them, so texts are matched by
passage: each sentence, line, paragraph and comment block, plus the full text. Passages and
templates are sparse TF-IDF vectors, using document frequencies from the scanned corpus.

A single word can change or negate a license while barely affecting cosine similarity. A similar
passage therefore matches a license only if it also agrees with the template on these keywords.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erstwhile.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    run_offsets,
    to_struct_array,
)
from erstwhile.llm.cluster import share, stage
from erstwhile.llm.documents import annotate
from erstwhile.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    NEGATIONS,
    QUALIFIERS,
    VERSIONS,
    get_standard_templates,
)
from erstwhile.llm.texts import ALPHANUMERIC, Texts, Words
from erstwhile.llm.tfidf import (
    TERM_BUCKETS,
    SparseRows,
    compute_document_frequencies,
    build_term_index,
)
from erstwhile.operators.joins import salted_join, splittable_join

MIN_SIMILARITY = 0.8
UNRECOGNISED = "NOASSERTION"

# Matches the names of files that declare the license for their folder.
LICENSE_FILE_PATTERN = (
    r"(?i)^((un)?licen[cs]e|copying)([-_][\w.-]+|\.(txt|md|rst|lesser|lib))?$"
)

_MIN_SHARED_TERMS = 2
_PASSAGES_PER_BATCH = 4096
_COMMENT_CHARS = list(b"#/*;%")
_SENTENCE_TERMINATORS = list(b".!?")


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Detect the license of each file.

    ``files`` has ``doc_id``, a slash-separated ``path`` and ``text``; ``templates`` are (license
    id, template text) pairs. The result has one row per input row, with ``doc_id``, ``path``,
    ``license``, ``similarity``, ``stated_in`` and ``inherited``.

    A file gets the license whose template is most similar to one of its passages. Any grant takes
    precedence over "all rights reserved", and ties are broken alphabetically. A file with no match
    inherits from the nearest enclosing folder that has a license file, choosing by highest
    similarity and then by path. A license file that matches nothing gets ``NOASSERTION``, which is
    inherited in the same way.

    A passage must share at least two words with a template, or one for a single-word template. If
    it differs from every similar template in a qualifier or version, or adds a negation, it yields
    ``NOASSERTION``, which ranks below a grant and above "all rights reserved".

    Long texts are scanned in full, and null or empty texts match nothing. Files with a null path
    are excluded from inheritance in both directions. The result columns are null where no license
    applies. Null ids and duplicate rows are preserved, other columns are ignored, and empty input
    gives empty output.
    """
    files = files.select("doc_id", "path", "text")
    _, idf = compute_document_frequencies(files, _count_words)
    matcher = _TemplateMatcher.of(
        templates or get_standard_templates(), idf, min_similarity
    )
    broadcast = share(files.sparkSession, matcher)
    schema = "license string, similarity double"
    matched_df = annotate(files, lambda texts: broadcast.value.match(texts), schema)

    path_parts = F.filter(F.split("path", "/"), lambda part: ~part.isin("", "."))
    is_license_file = F.try_element_at(path_parts, F.lit(-1)).rlike(
        LICENSE_FILE_PATTERN
    )
    license_id = F.coalesce("license", F.when(is_license_file, UNRECOGNISED))
    own_license = F.struct(
        license_id.alias("license"), "similarity", F.col("path").alias("stated_in")
    )
    folder = F.slice(path_parts, 1, F.greatest(F.size(path_parts) - 1, F.lit(0)))
    staged = {
        "folder": folder,
        "bequeaths": is_license_file,
        "own": F.when(license_id.isNotNull(), own_license),
    }
    staged = stage(matched_df.withColumns(staged).select("doc_id", "path", *staged))

    resolved_df = salted_join(
        staged, _resolve_folder_licenses(staged), ["folder"], "left"
    )
    effective_license = F.coalesce("own", "bequest")
    inherited = F.when(effective_license.isNotNull(), F.col("own").isNull()).alias(
        "inherited"
    )
    fields = [
        effective_license[name].alias(name)
        for name in ("license", "similarity", "stated_in")
    ]
    return resolved_df.select("doc_id", "path", *fields, inherited)


def _resolve_folder_licenses(files: DataFrame) -> DataFrame:
    """Return the license each ``folder`` passes on to its files, in the ``bequest`` column.

    It comes from the nearest ancestor that has a license file, including the folder itself.
    """
    rank = F.struct(-F.zeroifnull("own.similarity"), "own.stated_in", "own.license")
    folder_licenses = files.filter("bequeaths").groupBy(
        F.col("folder").alias("ancestor")
    )
    folder_licenses = folder_licenses.agg(F.min_by("own", rank).alias("bequest"))

    def get_ancestor(depth: Column) -> Column:
        return F.slice("folder", 1, depth)

    ancestors = F.explode(
        F.transform(F.sequence(F.lit(0), F.size("folder")), get_ancestor)
    )
    ancestors_df = (
        files.select("folder").dropna().distinct().withColumn("ancestor", ancestors)
    )
    nearest_license = F.max_by("bequest", F.size("ancestor")).alias("bequest")
    return (
        splittable_join(ancestors_df, folder_licenses, ["ancestor"])
        .groupBy("folder")
        .agg(nearest_license)
    )


@dataclass(frozen=True)
class _TemplateMatcher:
    """Matches texts against license templates by cosine similarity.

    ``vectors`` has one column per template, sorted by license id. ``deciding`` holds the row
    indices of the qualifier, version and negation keywords.
    """

    licenses: list[str]
    idf: np.ndarray
    numbers: np.ndarray
    vectors: np.ndarray
    deciding: tuple[np.ndarray, ...]
    min_similarity: float

    @classmethod
    def of(
        cls,
        templates: Sequence[tuple[str, str]],
        idf: np.ndarray,
        min_similarity: float,
    ) -> _TemplateMatcher:
        licenses, template_texts = zip(*sorted(templates))
        rows = _count_words(Texts.of(template_texts)).tfidf(idf)
        keyword_texts = (" ".join(words) for words in (QUALIFIERS, VERSIONS, NEGATIONS))
        keyword_ids = [_count_words(Texts.of([words])).terms for words in keyword_texts]
        terms = np.unique(np.concatenate([rows.terms, *keyword_ids]))
        term_index = build_term_index(terms)
        vectors = rows.renumbered(term_index).to_dense(len(terms)).T
        keyword_ids = tuple(term_index[ids] for ids in keyword_ids)
        return cls(
            list(licenses), idf, term_index, vectors, keyword_ids, min_similarity
        )

    def match(self, texts: Texts) -> pa.StructArray:
        words = texts.words(ALPHANUMERIC)
        labels = np.array([*self.licenses, UNRECOGNISED])
        terms = _hash_to_buckets(words)
        best_scores = np.zeros((len(texts), len(labels)))
        for offsets in _iter_passage_offsets(texts, words):
            passages = SparseRows.count(
                len(offsets) - 1, [(offsets_to_row_indices(offsets), terms)]
            )
            text_indices = (
                np.searchsorted(words.offsets, offsets[:-1], side="right") - 1
            )
            for passage_indices, vectors in self._similar(passages):
                np.maximum.at(
                    best_scores, text_indices[passage_indices], self._verdicts(vectors)
                )
        precedence = np.select(
            [labels == ALL_RIGHTS_RESERVED, labels == UNRECOGNISED], [0, 2], 4
        )
        label_indices = np.where(best_scores > 0, best_scores + precedence, 0).argmax(
            axis=1
        )
        similarity = best_scores[np.arange(len(texts)), label_indices]
        return to_struct_array(
            license=pa.array(labels[label_indices], pa.string(), mask=similarity == 0),
            similarity=pa.array(similarity, mask=similarity == 0),
        )

    def _similar(self, counts: SparseRows) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices and dense vectors of candidate passages, in batches.

        Most passages have too little weight on template terms to reach the threshold, so they are
        pruned before computing cosine similarity.
        """
        rows = counts.tfidf(self.idf).renumbered(self.numbers)
        sizes = np.diff(rows.offsets)
        upper_bound = np.sqrt(row_sums(rows.weights**2, rows.offsets)).round(4)
        candidates = np.flatnonzero(upper_bound >= self.min_similarity)
        for start in range(0, len(candidates), _PASSAGES_PER_BATCH):
            indices = candidates[start : start + _PASSAGES_PER_BATCH]
            entries = concat_ranges(rows.offsets[indices], sizes[indices])
            batch = SparseRows(
                lengths_to_offsets(sizes[indices]),
                rows.terms[entries],
                rows.weights[entries],
            )
            is_candidate = (
                batch.dot(self._heaviest)[:, 0].round(4) >= self.min_similarity
            )
            if is_candidate.any():
                yield indices[is_candidate], batch.to_dense(len(self.vectors))[
                    is_candidate
                ]

    @cached_property
    def _heaviest(self) -> np.ndarray:
        """Each term's maximum weight across templates, used to upper-bound cosine similarity."""
        return self.vectors.max(axis=1, keepdims=True)

    def _verdicts(self, passages: np.ndarray) -> np.ndarray:
        """Return each passage's cosine similarity to the templates it matches, and 0 for the rest.

        An extra last column holds the ``NOASSERTION`` score: the best similarity of a passage that
        fails the keyword checks for every similar template.
        """
        cosines = (passages @ self.vectors).astype(np.float64).round(4)
        in_passage = (passages > 0).astype(np.float32)
        in_template = (self.vectors > 0).astype(np.float32)
        has_min_overlap = in_passage @ in_template >= np.minimum(
            in_template.sum(axis=0), _MIN_SHARED_TERMS
        )
        cosines *= has_min_overlap & (cosines >= self.min_similarity)

        def has_extra(keywords: np.ndarray) -> np.ndarray:
            return in_passage[:, keywords] @ (1 - in_template[keywords]) > 0

        def has_mismatch(keywords: np.ndarray) -> np.ndarray:
            return has_extra(keywords) | (
                (1 - in_passage[:, keywords]) @ in_template[keywords] > 0
            )

        qualifiers, versions, negations = self.deciding
        version_mismatch = has_mismatch(versions) & in_template[versions].any(axis=0)
        scores = cosines * ~(
            has_mismatch(qualifiers) | version_mismatch | has_extra(negations)
        )
        return np.column_stack([scores, cosines.max(axis=1) * ~scores.any(axis=1)])


def _iter_passage_offsets(texts: Texts, words: Words) -> Iterator[np.ndarray]:
    """Yield word offsets that segment by sentence, line, paragraph, comment block and full text."""
    data = np.append(texts.data, np.uint8(ord("\n")))
    line_starts = np.union1d(np.flatnonzero(texts.data == ord("\n")) + 1, texts.offsets)
    non_blank = np.append(np.flatnonzero((data != ord(" ")) & (data != ord("\t"))), 0)
    is_comment = np.isin(
        data[non_blank[np.searchsorted(non_blank[:-1], line_starts)]], _COMMENT_CHARS
    )
    lines = np.searchsorted(words.starts, line_starts)
    paragraphs = lines[1:][np.diff(lines) == 0]
    sentence_ends = np.flatnonzero(
        np.isin(texts.data, _SENTENCE_TERMINATORS) & (data[1:] <= ord(" "))
    )
    sentences = np.concatenate(
        [np.searchsorted(words.starts, sentence_ends), paragraphs]
    )
    blocks = lines[run_offsets(is_comment)[:-1]]
    previous = None
    for boundaries in (sentences, lines, paragraphs, blocks, words.offsets):
        offsets = np.union1d(boundaries, words.offsets)
        if not np.array_equal(offsets, previous):
            yield offsets
        previous = offsets


def _count_words(texts: Texts) -> SparseRows:
    words = texts.words(ALPHANUMERIC)
    return SparseRows.count(
        len(texts), [(offsets_to_row_indices(words.offsets), _hash_to_buckets(words))]
    )


def _hash_to_buckets(words: Words) -> np.ndarray:
    return words.spellings.hashes() % np.uint64(TERM_BUCKETS)
