"""Sparse term counts and corpus-wide document frequencies for TF-IDF."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from erstwhile.llm.arrays import (
    offsets_to_row_indices,
    row_sums,
    run_offsets,
    to_list_array,
    to_struct_array,
)
from erstwhile.llm.cluster import (
    MATRIX_ROWS_SCHEMA,
    Batches,
    sum_partial_matrices,
    map_batches,
    to_matrix_rows,
)
from erstwhile.llm.documents import text_bytes
from erstwhile.llm.texts import Texts

# Terms are hashed into a fixed number of buckets, which bounds the size of every per-term table.
TERM_BITS = 20
TERM_BUCKETS = 1 << TERM_BITS

SPARSE_SCHEMA = "terms array<int>, weights array<float>"


@dataclass(frozen=True)
class SparseRows:
    """A CSR sparse matrix holding each row's term ids, in ascending order, and their weights."""

    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def count(
        cls, num_rows: int, chunks: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> SparseRows:
        """Count term occurrences per row from chunks of (row indices, term ids)."""
        key_dtype = np.uint32 if num_rows <= 1 << (32 - TERM_BITS) else np.uint64
        keys = np.zeros(0, key_dtype)
        counts = np.zeros(0, np.int64)
        for row_indices, term_ids in chunks:
            new_keys = row_indices.astype(key_dtype) << key_dtype(
                TERM_BITS
            ) | term_ids.astype(key_dtype, copy=False)
            new_keys.sort()
            boundaries = run_offsets(new_keys)
            new_keys = new_keys[boundaries[:-1]]
            new_counts = np.diff(boundaries)
            if len(keys):
                new_keys, inverse = np.unique(
                    np.concatenate([keys, new_keys]), return_inverse=True
                )
                new_counts = np.bincount(inverse, np.concatenate([counts, new_counts]))
            keys, counts = new_keys, new_counts
        offsets = np.searchsorted(
            keys >> key_dtype(TERM_BITS), np.arange(num_rows + 1, dtype=key_dtype)
        )
        terms = (keys & key_dtype(TERM_BUCKETS - 1)).astype(np.int64)
        return cls(offsets, terms, counts.astype(np.float32))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def tfidf(self, idf: np.ndarray) -> SparseRows:
        """Convert counts to L2-normalized TF-IDF weights, using sublinear term frequency."""
        weights = (1 + np.log(self.weights)) * idf[self.terms]
        norms = np.sqrt(row_sums(weights * weights, self.offsets)).astype(np.float32)
        return replace(self, weights=weights / np.repeat(norms, np.diff(self.offsets)))

    def renumbered(self, term_index: np.ndarray) -> SparseRows:
        """Remap each term to ``term_index[term]``, dropping terms that map to -1."""
        terms = term_index[self.terms]
        valid_indices = np.flatnonzero(terms >= 0)
        return SparseRows(
            np.searchsorted(valid_indices, self.offsets),
            terms[valid_indices],
            self.weights[valid_indices],
        )

    def dot(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix that has one row per term."""
        products = matrix.take(self.terms, axis=0).T * self.weights
        return np.column_stack(
            [row_sums(product, self.offsets) for product in products]
        )

    def to_dense(self, width: int) -> np.ndarray:
        """Convert to a dense matrix, summing the weights of duplicate term ids within a row."""
        dense = np.zeros(len(self) * width, np.float32)
        np.add.at(
            dense,
            offsets_to_row_indices(self.offsets) * width + self.terms,
            self.weights,
        )
        return dense.reshape(len(self), width)

    def to_arrow(self) -> pa.StructArray:
        """Convert to an Arrow struct array matching ``SPARSE_SCHEMA``."""
        terms = to_list_array(self.offsets, self.terms.astype(np.int32))
        return to_struct_array(
            terms=terms, weights=to_list_array(self.offsets, self.weights)
        )


def build_term_index(terms: np.ndarray) -> np.ndarray:
    """Map each hash bucket to its position in ``terms``, or -1, for ``SparseRows.renumbered``."""
    term_index = np.full(TERM_BUCKETS, -1, np.int32)
    term_index[terms] = np.arange(len(terms))
    return term_index


def compute_document_frequencies(
    docs: DataFrame, count_terms: Callable[[Texts], SparseRows]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each term's document frequency and smoothed IDF over the whole corpus."""

    def count_documents(batches: Batches) -> Batches:
        # The extra last bucket holds the total document count.
        counts = np.zeros(TERM_BUCKETS + 1, np.int64)
        for batch in batches:
            counts[-1] += batch.num_rows
            for texts in Texts.of(batch["text"]).blocks():
                np.add.at(counts, count_terms(texts).terms, 1)
        yield to_matrix_rows(counts[:, None])

    partial_counts = map_batches(
        docs.select(text_bytes()), count_documents, MATRIX_ROWS_SCHEMA
    )
    counts = sum_partial_matrices(partial_counts, (TERM_BUCKETS + 1, 1))[:, 0]
    idf = 1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))
    return counts[:-1], idf.astype(np.float32)
