"""Approximate nearest neighbour search with one HNSW graph per shard, merging results across shards.

The index scales by adding shards rather than growing them, so neither recall nor per-task memory
depends on table size. Each shard holds vectors from a single IVF cell, and a query is routed only
to the shards of its nearest cells.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erstwhile.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    to_list_array,
)
from erstwhile.llm.cells import Cells
from erstwhile.llm.cluster import num_partitions_for, prepare_workers, stage
from erstwhile.llm.hnsw import NO_NODE, HnswGraph
from erstwhile.operators.hot_keys import constant_array_literal

NUM_NEIGHBOURS = 10
VECTORS_PER_SHARD = 8192
QUERIES_PER_BLOCK = 16384
DEGREE = 16
BUILD_BEAM_WIDTH = 64
SEARCH_BEAM_WIDTH = 128
MAX_EXAMPLES = 32_768

_NODE_SCHEMA = """
    cell int, shard int, dimension int, node int, vec_ids array<bigint>, vector array<double>,
    neighbours array<int>
"""
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"
_RESULT_ARROW_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_QUERIES_PER_BATCH = 256

# Takes a graph and query vectors; returns the query and node indices of the candidate pairs to score.
SearchFunction = Callable[[HnswGraph, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class VectorIndex:
    """A persisted vector index. Each row of ``nodes`` holds a vector and its flat neighbour array.

    The shards of cell ``i`` are numbered from ``first_shards[i]`` to ``first_shards[i + 1] - 1``.
    """

    nodes: DataFrame
    cells: Cells
    first_shards: np.ndarray
    degree: int = DEGREE

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        path: str | None = None,
        shard_vectors: int = VECTORS_PER_SHARD,
        degree: int = DEGREE,
        beam: int = BUILD_BEAM_WIDTH,
        max_examples: int = MAX_EXAMPLES,
    ) -> VectorIndex:
        """Index every valid row of ``vec_id`` and ``embedding``, and write the index to ``path``.

        A row is skipped if its id is null, or its vector is null, empty, all zeros, or has a null
        or non-finite component. Duplicate rows are indexed once, different vectors with the same id
        are all indexed, and other columns are ignored. The cells are fitted on at most
        ``max_examples`` vectors and need 32 each. Within a cell, rows are hash-partitioned into
        shards by id, so identical vectors are spread evenly; within a shard they share one node.
        """
        prepare_workers(vectors.sparkSession)
        valid = _filter_valid_vectors(vectors)
        num_vectors = valid.count()
        # Cell sizes are skewed, so target an average slightly below the shard size.
        cells = Cells.fit(
            valid,
            num_vectors,
            num_partitions_for(4 * num_vectors // 3, shard_vectors),
            max_examples,
        )
        valid = valid.withColumn("cell", cells.nearest(vectors.sparkSession, 1)[0])
        shards_per_cell = _count_partitions_per_cell(valid, cells, shard_vectors)
        first_shards = lengths_to_offsets(shards_per_cell)

        def build_graph(rows: pa.Table) -> pa.Table:
            ids = rows["vec_id"].to_numpy()
            unique_vectors, inverse = np.unique(
                _to_matrix(rows["vector"]), axis=0, return_inverse=True
            )
            order = np.random.default_rng(0).permutation(len(unique_vectors))
            node_idx = np.argsort(order)[inverse.ravel()]
            graph = HnswGraph.build(unique_vectors[order], degree, beam)
            num_nodes, dimension = unique_vectors.shape
            columns = {
                **{
                    name: rows[name][:num_nodes]
                    for name in ("cell", "shard", "dimension")
                },
                "node": np.arange(num_nodes, dtype=np.int32),
                "vec_ids": to_list_array(
                    lengths_to_offsets(np.bincount(node_idx)),
                    ids[np.lexsort((ids, node_idx))],
                ),
                "vector": to_list_array(
                    np.arange(num_nodes + 1) * dimension, graph.vectors.ravel()
                ),
                "neighbours": to_list_array(graph.offsets, graph.neighbours),
            }
            return pa.table(columns)

        shard = _lookup_by_cell(first_shards) + _assign_partition(
            _lookup_by_cell(shards_per_cell)
        )
        sharded = valid.distinct().withColumn("shard", shard)
        sharded = sharded.repartitionById(int(first_shards[-1]), "shard").groupBy(
            "shard", "dimension"
        )
        nodes = stage(sharded.applyInArrow(build_graph, _NODE_SCHEMA), path)
        return cls(nodes, cells, first_shards, degree)

    def search(
        self,
        queries: DataFrame,
        k: int = NUM_NEIGHBOURS,
        beam: int = SEARCH_BEAM_WIDTH,
        block_queries: int = QUERIES_PER_BLOCK,
        probes: int | None = None,
    ) -> DataFrame:
        """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id``, ``score``.

        ``queries`` are validated as in ``build``. ``score`` is the exact Euclidean distance in
        double precision, with ties broken by the smaller id. A query never matches its own id or
        vectors of a different dimension, and returns fewer than ``k`` rows if there are not enough
        matches. Empty inputs produce no rows. ``probes`` is the number of cells to search, and
        defaults to the value tuned by ``build``.
        """

        def search_graph(
            graph: HnswGraph, query_vectors: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            nodes = graph.search(query_vectors, max(beam, k + 1))
            return np.nonzero(nodes != NO_NODE)[0], nodes[nodes != NO_NODE]

        return self._nearest(
            queries, k, search_graph, block_queries, probes or self.cells.probes
        )

    def search_exactly(self, queries: DataFrame, k: int = NUM_NEIGHBOURS) -> DataFrame:
        """Like ``search``, but return exact results using a brute-force scan of all shards."""

        def search_brute_force(
            graph: HnswGraph, query_vectors: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            distances = np.stack(
                [
                    np.square(graph.vectors - query).sum(axis=1)
                    for query in query_vectors
                ]
            )
            kth = min(k, len(graph.vectors) - 1)
            return np.nonzero(distances <= np.partition(distances, kth)[:, [kth]])

        return self._nearest(
            queries, k, search_brute_force, QUERIES_PER_BLOCK, len(self.cells.centroids)
        )

    def recall(
        self, queries: DataFrame, k: int = NUM_NEIGHBOURS, beam: int = SEARCH_BEAM_WIDTH
    ) -> float:
        """Return the fraction of true neighbours that ``search`` finds, or 1 if there are none."""
        ground_truth = self.search_exactly(queries, k).select("query_id", "vec_id")
        joined = ground_truth.join(
            self.search(queries, k, beam), ground_truth.columns, "left"
        )
        num_found, num_expected = joined.agg(F.count("rank"), F.count("*")).first()
        return num_found / num_expected if num_expected else 1.0

    def _nearest(
        self,
        queries: DataFrame,
        k: int,
        search_fn: SearchFunction,
        block_queries: int,
        probes: int,
    ) -> DataFrame:
        """Cogroup blocks of each cell's queries with its shards, and merge the per-shard results."""
        prepare_workers(queries.sparkSession)
        cell = F.explode(self.cells.nearest(queries.sparkSession, probes))
        degree = self.degree
        queries = _filter_valid_vectors(queries).distinct().withColumn("cell", cell)
        num_blocks = _lookup_by_cell(
            _count_partitions_per_cell(queries, self.cells, block_queries)
        )
        shard_range = _lookup_by_cell(self.first_shards), _lookup_by_cell(
            self.first_shards[1:] - 1
        )

        def search_shard(nodes: pa.Table, query_block: pa.Table) -> pa.Table:
            results = []
            if nodes.num_rows:
                nodes = nodes.sort_by("node")
                graph = HnswGraph(
                    _to_matrix(nodes["vector"]),
                    *from_list_array(nodes["neighbours"]),
                    degree,
                )
                for batch in query_block.to_batches(_QUERIES_PER_BATCH):
                    results.append(
                        _search_shard(graph, nodes["vec_ids"], batch, k, search_fn)
                    )
            return pa.Table.from_batches(results, _RESULT_ARROW_SCHEMA)

        keys = ("shard", "dimension", "block")
        nodes = self.nodes.withColumn(
            "block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
        )
        routed_queries = queries.withColumn(
            "shard", F.explode(F.sequence(*shard_range))
        )
        routed_queries = routed_queries.withColumn(
            "block", _assign_partition(num_blocks)
        )
        cogrouped = nodes.groupBy(*keys).cogroup(routed_queries.groupBy(*keys))
        candidates = cogrouped.applyInArrow(search_shard, _RESULT_SCHEMA)
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
        return ranked.filter(F.col("rank") <= k)


def _search_shard(
    graph: HnswGraph,
    vec_ids: pa.ChunkedArray,
    queries: pa.RecordBatch,
    k: int,
    search_fn: SearchFunction,
) -> pa.RecordBatch:
    query_vectors = _to_matrix(queries["vector"])
    query_ids = queries["vec_id"].to_numpy()
    query_idx, node_idx = search_fn(graph, query_vectors)
    scores = np.sqrt(
        np.square(graph.vectors[node_idx] - query_vectors[query_idx]).sum(axis=1)
    )
    offsets, ids = from_list_array(vec_ids)
    # A node's ids are sorted, so take the first k + 1: one of them may be the query's own id.
    id_counts = np.minimum(np.diff(offsets)[node_idx], k + 1)
    query_idx = query_idx.repeat(id_counts)
    scores = scores.repeat(id_counts)
    ids = ids[concat_ranges(offsets[node_idx], id_counts)]
    order = np.lexsort((ids, scores, query_idx))
    order = order[ids[order] != query_ids[query_idx[order]]]
    query_offsets = run_offsets(query_idx[order])
    top_k = order[
        concat_ranges(query_offsets[:-1], np.minimum(np.diff(query_offsets), k))
    ]
    return pa.record_batch(
        [query_ids[query_idx[top_k]], ids[top_k], scores[top_k]],
        schema=_RESULT_ARROW_SCHEMA,
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda component: F.abs(component) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda component: component != 0)
    )
    valid = vectors.filter(is_valid).select(
        F.col("vec_id").cast("long"), vector.alias("vector")
    )
    return valid.withColumn("dimension", F.size("vector"))


def _to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return from_list_array(column)[1].reshape(len(column), -1)


def _count_partitions_per_cell(
    df: DataFrame, cells: Cells, rows_per_partition: int
) -> np.ndarray:
    """Return the number of partitions needed for each cell's rows, with a minimum of one."""
    cell_sizes = dict(df.groupBy("cell").count().collect())
    return np.array(
        [
            num_partitions_for(cell_sizes.get(cell, 0), rows_per_partition)
            for cell in range(len(cells.centroids))
        ]
    )


def _lookup_by_cell(values: np.ndarray) -> Column:
    return constant_array_literal([values.tolist()])[0][F.col("cell")].cast("int")


def _assign_partition(num_partitions: Column) -> Column:
    return F.pmod(F.xxhash64("vec_id"), num_partitions).cast("int")
