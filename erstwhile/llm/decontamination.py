"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

Benchmark items are split into windows of consecutive words, each represented as a set of
positional shingles (word bigrams). Shingles are ordered by corpus frequency, rarest first. A span
of text that contains ``k`` of a window's ``n`` shingles must contain one of its ``n - k + 1``
rarest, so only that prefix is joined to the documents. Candidates are pruned by length and
position filters, and their containment is then verified exactly against the words.

If its measured size is small enough, the benchmark is broadcast and no text is shuffled. A larger
one uses a shuffle join (``window_join``), with the same result. Both plans scan the corpus twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erstwhile.llm.arrays import (
    find,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    iter_row_slices,
    to_list_array,
    to_struct_array,
)
from erstwhile.llm.cluster import (
    MATRIX_ROWS_SCHEMA,
    Batches,
    sum_partial_matrices,
    map_batches,
    to_matrix_rows,
    scratch,
    share,
    stage,
)
from erstwhile.llm.documents import (
    annotate,
    materialize_annotations,
    document_key,
    text_bytes,
    join_annotations,
)
from erstwhile.llm.texts import ALPHANUMERIC, Texts
from erstwhile.llm.window_join import find_matches_by_shuffle_join

WINDOW_WORDS = 10
BROADCAST_BYTES = 2 << 20

_NO_WORD = -1
_TEXT_BYTES_PER_BATCH = 1 << 20
_CANDIDATES_PER_BATCH = 1 << 17
_MATCHES_SCHEMA = "n_words bigint, hit_words array<int>, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_containment: float = 1.0,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_words`` and the matched ``item_ids`` per document.

    ``benchmark`` has columns ``item_id`` and ``text``. Words are runs of ASCII letters, digits and
    characters from other scripts, with A to Z lowercased. An item shorter than a window forms a
    single window. A window matches where at least ``min_containment`` of its shingles appear at
    the same relative positions; the default requires an exact match. ``hit_words`` holds the
    zero-based positions of words inside matches. Both arrays are sorted.

    Null and empty texts have no words in either input, and long texts are not truncated. An item
    with a null id contributes to ``hit_words`` but not to ``item_ids``; duplicate items count once.
    Documents are deduplicated on ``doc_id`` and ``text``, with a null id treated as a regular
    value. Other columns are ignored. Empty ``docs`` yields no rows, and an empty benchmark yields
    no matches. ``broadcast_bytes`` selects the join strategy and does not affect the result.
    """
    matches = _find_matches(
        docs, benchmark, window_words, min_containment, broadcast_bytes
    )
    return matches.select("document.doc_id", "n_words", "hit_words", "item_ids")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_containment: float = 1.0,
) -> DataFrame:
    """Return the rows in which ``find_contamination`` finds no match, keeping all columns."""
    matches = _find_matches(
        docs, benchmark, window_words, min_containment, BROADCAST_BYTES
    )
    contaminated = matches.filter(F.size("hit_words") > 0).select("document")
    annotated, annotation_col = join_annotations(
        docs, materialize_annotations(contaminated)
    )
    return annotated.filter(F.col(annotation_col).isNull()).drop(annotation_col)


@dataclass(frozen=True)
class _BenchmarkWindows:
    """Distinct windows of the benchmark items, with words and shingles encoded as integer ids."""

    vocabulary: pa.Array
    words: np.ndarray
    lengths: np.ndarray
    shingles: np.ndarray
    shingles_of_window: np.ndarray
    item_ids: pa.Array
    item_offsets: np.ndarray
    items_of_window: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> _BenchmarkWindows:
        words = Texts.of(items["text"]).words(ALPHANUMERIC)
        encoded = words.spellings.to_arrow().dictionary_encode()
        item_idx, start, length = words.windows(window_words)
        all_windows = _gather_windows(encoded.indices.to_numpy(), start, window_words)
        all_windows[np.arange(window_words) >= length[:, None]] = _NO_WORD
        windows, window_idx = np.unique(all_windows, axis=0, return_inverse=True)

        lengths = (windows != _NO_WORD).sum(axis=1)
        keys = _shingle_keys(windows[:, :-1], windows[:, 1:])
        is_valid = np.arange(window_words - 1) < np.maximum(lengths - 1, 1)[:, None]
        shingles = np.unique(keys[is_valid])
        return cls(
            vocabulary=encoded.dictionary,
            words=windows,
            lengths=lengths,
            shingles=shingles,
            shingles_of_window=np.where(
                is_valid, np.searchsorted(shingles, keys), -1
            ).astype(np.int32),
            item_ids=items["item_id"].combine_chunks(),
            item_offsets=lengths_to_offsets(np.bincount(window_idx.ravel())),
            items_of_window=item_idx[np.argsort(window_idx.ravel())],
        )

    def read(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize texts into offsets and word ids; out-of-vocabulary words get ``_NO_WORD``."""
        words = texts.words(ALPHANUMERIC)
        word_ids = pc.index_in(words.spellings.to_arrow(), self.vocabulary)
        return words.offsets, word_ids.fill_null(_NO_WORD).to_numpy()

    def occurrences(
        self, offsets: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and id of every benchmark shingle found in the texts."""
        next_words = np.append(words[1:], np.int32(_NO_WORD))
        next_words[offsets[1:] - 1] = _NO_WORD
        known_positions = np.flatnonzero(words != _NO_WORD)
        positions = known_positions[next_words[known_positions] != _NO_WORD]
        keys = _shingle_keys(words[positions], next_words[positions])
        if (self.lengths == 1).any():
            positions = np.concatenate([positions, known_positions])
            keys = np.concatenate(
                [keys, _shingle_keys(words[known_positions], _NO_WORD)]
            )
        shingles = find(self.shingles, keys)
        return positions[shingles >= 0], shingles[shingles >= 0]


@dataclass(frozen=True)
class _PrefixIndex:
    """Inverted index from each shingle to the windows with it in their prefix, and its position."""

    windows: _BenchmarkWindows
    required: np.ndarray
    offsets: np.ndarray
    window: np.ndarray
    position: np.ndarray

    @classmethod
    def of(
        cls, windows: _BenchmarkWindows, frequencies: np.ndarray, min_containment: float
    ) -> _PrefixIndex:
        shingles = windows.shingles_of_window
        sizes = (shingles >= 0).sum(axis=1)
        min_overlap = np.maximum(np.ceil(sizes * min_containment - 1e-9), 1)
        rarest_first = np.argsort(
            np.append(frequencies, np.inf)[shingles], axis=1, kind="stable"
        )
        window_idx, rank = np.nonzero(
            np.arange(shingles.shape[1]) <= (sizes - min_overlap)[:, None]
        )
        position = rarest_first[window_idx, rank]
        prefix_shingles = shingles[window_idx, position]
        order = np.argsort(prefix_shingles)
        offsets = lengths_to_offsets(
            np.bincount(prefix_shingles, minlength=len(windows.shingles))
        )
        return cls(windows, min_overlap, offsets, window_idx[order], position[order])

    def match(self, texts: Texts) -> pa.StructArray:
        windows = self.windows
        offsets, words = windows.read(texts)
        is_hit = np.zeros(len(words), bool)
        matched_pairs = np.zeros((0, 2), np.int64)
        for text_idx, start, window_idx in self._candidates(offsets, words):
            is_match = (
                self._overlap(words, start, window_idx) >= self.required[window_idx]
            )
            is_hit[
                concat_ranges(start[is_match], windows.lengths[window_idx[is_match]])
            ] = True
            pairs = np.column_stack([text_idx, window_idx])[is_match]
            matched_pairs = np.unique(np.concatenate([matched_pairs, pairs]), axis=0)

        text_idx, window_idx = matched_pairs.T
        counts = np.diff(windows.item_offsets)[window_idx]
        item_idx = windows.items_of_window[
            concat_ranges(windows.item_offsets[window_idx], counts)
        ]
        text_idx, item_idx = np.unique(
            np.column_stack([np.repeat(text_idx, counts), item_idx]), axis=0
        ).T
        item_offsets = lengths_to_offsets(np.bincount(text_idx, minlength=len(texts)))
        hits = np.flatnonzero(is_hit)
        hit_offsets = np.searchsorted(hits, offsets)
        return to_struct_array(
            n_words=np.diff(offsets),
            hit_words=to_list_array(
                hit_offsets,
                (hits - offsets[offsets_to_row_indices(hit_offsets)]).astype(np.int32),
            ),
            item_ids=to_list_array(item_offsets, windows.item_ids.take(item_idx)),
        )

    def _candidates(
        self, offsets: np.ndarray, words: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Join on prefix shingles and yield batches of in-bounds (text, start, window) indices."""
        positions, shingles = self.windows.occurrences(offsets, words)
        posting_counts = self.offsets[shingles + 1] - self.offsets[shingles]
        for low, high in iter_row_slices(
            lengths_to_offsets(posting_counts), _CANDIDATES_PER_BATCH
        ):
            postings = concat_ranges(
                self.offsets[shingles[low:high]], posting_counts[low:high]
            )
            position = np.repeat(positions[low:high], posting_counts[low:high])
            text_idx = np.searchsorted(offsets, position, side="right") - 1
            window_idx = self.window[postings]
            start = position - self.position[postings]
            starts_in_bounds = start >= offsets[text_idx]
            ends_in_bounds = (
                offsets[text_idx + 1] - start >= self.windows.lengths[window_idx]
            )
            yield np.stack([text_idx, start, window_idx])[
                :, starts_in_bounds & ends_in_bounds
            ]

    def _overlap(
        self, words: np.ndarray, start: np.ndarray, window_idx: np.ndarray
    ) -> np.ndarray:
        """Count the shingles of each window that match the text when aligned at ``start``."""
        expected_words = self.windows.words[window_idx]
        is_equal = (
            _gather_windows(words, start, expected_words.shape[1]) == expected_words
        ) | (expected_words == _NO_WORD)
        is_valid = self.windows.shingles_of_window[window_idx] >= 0
        return (is_equal[:, :-1] & is_equal[:, 1:] & is_valid).sum(axis=1)


def _find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    min_containment: float,
    broadcast_bytes: int,
) -> DataFrame:
    if window_words < 2 or not 0 < min_containment <= 1:
        raise ValueError(
            "a window needs two words or more, and a containment in (0, 1]"
        )
    docs = docs.select("doc_id", "text")
    items = benchmark.select(F.col("item_id").cast("string"), text_bytes()).distinct()
    item_bytes = F.length("text") + F.coalesce(F.octet_length("item_id"), F.lit(0))
    if (items.agg(F.sum(item_bytes)).first()[0] or 0) < broadcast_bytes:
        windows = _BenchmarkWindows.of(items.toArrow(), window_words)
        return _aggregate_by_document(
            _broadcast_matches(docs, windows, min_containment)
        )
    with scratch(docs.sparkSession) as save:
        return stage(
            _aggregate_by_document(
                find_matches_by_shuffle_join(
                    docs, items, window_words, min_containment, save
                )
            )
        )


def _aggregate_by_document(matches: DataFrame) -> DataFrame:
    def union_arrays(col_name: str) -> Column:
        values = F.array_compact(F.flatten(F.collect_set(col_name)))
        return F.sort_array(F.array_distinct(values)).alias(col_name)

    n_words = F.max("n_words").alias("n_words")
    return matches.groupBy("document").agg(
        n_words, union_arrays("hit_words"), union_arrays("item_ids")
    )


def _broadcast_matches(
    docs: DataFrame, windows: _BenchmarkWindows, min_containment: float
) -> DataFrame:
    frequencies = _count_corpus_frequencies(docs, windows)
    index = share(
        docs.sparkSession, _PrefixIndex.of(windows, frequencies, min_containment)
    )
    matched = annotate(
        docs,
        lambda texts: index.value.match(texts),
        _MATCHES_SCHEMA,
        _TEXT_BYTES_PER_BATCH,
    )
    return matched.select(document_key(), "n_words", "hit_words", "item_ids")


def _count_corpus_frequencies(
    docs: DataFrame, windows: _BenchmarkWindows
) -> np.ndarray:
    """Count the occurrences of each benchmark shingle across all documents."""
    shared_windows = share(docs.sparkSession, windows)
    num_shingles = len(windows.shingles)

    def count_shingles(batches: Batches) -> Batches:
        counts = np.zeros(num_shingles)
        for batch in batches:
            for texts in Texts.of(batch["text"]).blocks(_TEXT_BYTES_PER_BATCH):
                _, shingles = shared_windows.value.occurrences(
                    *shared_windows.value.read(texts)
                )
                counts += np.bincount(shingles, minlength=num_shingles)
        yield to_matrix_rows(counts[:, None])

    partial_counts = map_batches(
        docs.select(text_bytes()), count_shingles, MATRIX_ROWS_SCHEMA
    )
    return sum_partial_matrices(partial_counts, (num_shingles, 1))[:, 0]


def _gather_windows(
    words: np.ndarray, starts: np.ndarray, window_words: int
) -> np.ndarray:
    return words[np.minimum(starts[:, None] + np.arange(window_words), len(words) - 1)]


def _shingle_keys(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Pack each pair of word ids into an int64 key. Single-word items pair with ``_NO_WORD``."""
    return (first.astype(np.int64) << 32) + second
