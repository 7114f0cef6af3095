"""Partition vectors into k-means cells (an IVF index), so that a query probes only nearby cells."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erstwhile.llm.arrays import from_list_array, lengths_to_offsets, to_list_array
from erstwhile.llm.cluster import share

# The fraction of true nearest neighbours that should fall in the cells a query probes.
TARGET_RECALL = 0.99

_MIN_EXAMPLES_PER_CELL = 32
_KMEANS_ITERATIONS = 8
_TRIAL_QUERIES, _TRIAL_NEIGHBOURS = 500, 10
_DISTANCES_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class Cells:
    """An IVF coarse quantizer: the cell ``centroids`` and the default number of ``probes`` per query."""

    centroids: np.ndarray
    probes: int = 1

    @classmethod
    def fit(
        cls, vectors: DataFrame, num_rows: int, max_cells: int, max_examples: int
    ) -> Cells:
        """Fit up to ``max_cells`` centroids on a sample of the ``num_rows`` rows of ``vector``.

        The sample is also used to estimate the number of probes. It is sparser than the full data,
        so the estimate errs on the high side; for data without clusters, all cells are probed.
        """
        if max_cells == 1:
            return cls(np.zeros((1, 0)))
        hash_bucket = F.pmod(F.xxhash64("vector"), F.lit(num_rows))
        sample = vectors.select("vector").filter(hash_bucket < max_examples).distinct()
        sample = (
            sample.orderBy(F.xxhash64("vector")).limit(max_examples).toArrow()["vector"]
        )
        dimension = np.bincount(
            np.diff(from_list_array(sample)[0]), minlength=1
        ).argmax()
        points = _filter_by_dimension(sample, dimension)[1]
        centroids = points[
            : min(max_cells, len(points) // _MIN_EXAMPLES_PER_CELL)
        ].copy()
        if len(centroids) < 2:
            return cls(np.zeros((1, 0)))
        for _ in range(_KMEANS_ITERATIONS):
            assignments = _nearest(points, centroids, 1)[:, 0]
            np.add.at(centroids, assignments, points)
            centroids /= 1 + np.bincount(assignments, minlength=len(centroids))[:, None]
        return cls(centroids, _estimate_num_probes(points, centroids))

    def nearest(self, spark: SparkSession, k: int) -> Column:
        """Return the ``k`` cells nearest to ``vector``, or cell 0 if its dimension does not match."""
        centroids, k = share(spark, self.centroids), min(k, len(self.centroids))

        @F.arrow_udf("array<int>")
        def nearest_cells(vectors: pa.Array) -> pa.Array:
            is_valid, points = _filter_by_dimension(vectors, centroids.value.shape[1])
            lengths = np.where(is_valid, k, 1)
            cells = np.zeros(lengths.sum(), np.int32)
            cells[is_valid.repeat(lengths)] = _nearest(
                points, centroids.value, k
            ).ravel()
            return to_list_array(lengths_to_offsets(lengths), cells)

        return nearest_cells("vector") if len(self.centroids) > 1 else F.lit([0])


def _filter_by_dimension(
    vectors: pa.Array, dimension: int
) -> tuple[np.ndarray, np.ndarray]:
    offsets, values = from_list_array(vectors)
    is_valid = np.diff(offsets) == dimension
    return is_valid, values[is_valid.repeat(np.diff(offsets))].reshape(
        is_valid.sum(), dimension
    )


def _nearest(points: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` nearest ``candidates`` for each point, nearest first."""
    indices = np.empty((len(points), k), np.int64)
    squared_norms = np.square(candidates).sum(axis=1)
    batch_size = _DISTANCES_PER_BATCH // len(candidates) + 1
    for start in range(0, len(points), batch_size):
        distances = (
            squared_norms - 2 * points[start : start + batch_size] @ candidates.T
        )
        top_k = distances.argpartition(k - 1)[:, :k]
        order = np.take_along_axis(distances, top_k, 1).argsort()
        indices[start : start + batch_size] = np.take_along_axis(top_k, order, 1)
    return indices


def _estimate_num_probes(points: np.ndarray, centroids: np.ndarray) -> int:
    queries = points[-_TRIAL_QUERIES:]
    assignments = _nearest(points, centroids, 1)[:, 0]
    neighbours = _nearest(queries, points, _TRIAL_NEIGHBOURS + 1)[:, 1:]
    cell_ranks = _nearest(queries, centroids, len(centroids)).argsort()
    return 1 + int(
        np.quantile(
            np.take_along_axis(cell_ranks, assignments[neighbours], 1), TARGET_RECALL
        )
    )
