"""Connected components using distributed union-find."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erstwhile.llm.cluster import Batches, Stage, map_batches, num_partitions_for, stage
from erstwhile.operators.joins import salted_join

EDGE_SCHEMA = "node bigint, root bigint"
EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK, save: Stage = stage
) -> DataFrame:
    """Map each connected ``node`` to the ``root`` of its component, which is its smallest node.

    ``edges`` has two integer columns. Nulls and self-loops are ignored, and roots get no output row.

    Each round partitions the edges by their larger endpoint, and every task runs union-find on its
    partition and keeps one edge per node. Each edge is then redirected to the smallest known root
    of its current root. These are the small-star and large-star steps of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014), which converge in few rounds even on long chains.
    Edges are never grouped by root, so a giant component does not cause skew.
    """
    endpoints = [F.col(name).cast("long") for name in edges.columns]
    directed_cols = F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias(
        "root"
    )
    edges = save(
        _contract_edges(
            edges.filter(endpoints[0] != endpoints[1]).select(*directed_cols),
            edges_per_task,
        )
    )
    while True:
        num_partitions = num_partitions_for(edges.count(), edges_per_task)
        partitioned = edges.repartitionById(
            num_partitions, F.pmod(F.hash("node"), F.lit(num_partitions))
        )
        edges = save(_contract_edges(partitioned, 2 * edges_per_task))
        if num_partitions == 1 or _is_star_forest(edges):
            return edges
        min_roots = edges.groupBy("node").agg(F.min("root")).toDF("root", "next")
        redirected = salted_join(edges, min_roots, ["root"], "left")
        redirected = redirected.select("node", F.coalesce("next", "root").alias("root"))
        edges = save(_contract_edges(redirected, edges_per_task))


def union_find(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return ``EDGE_SCHEMA`` edges that link each non-root node directly to its component's root."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
    is_non_root = nodes != nodes[parent]
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[parent][is_non_root]}
    )


def _contract_edges(edges: DataFrame, flush_threshold: int) -> DataFrame:
    def run_union_find(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        return union_find(
            *(column.to_numpy() for column in pa.concat_batches(buffer).columns)
        )

    def contract(batches: Batches) -> Batches:
        buffer = []
        for batch in batches:
            if sum(map(len, buffer)) >= flush_threshold:
                yield run_union_find(buffer)
                buffer = []
            buffer.append(batch)
        if buffer:
            yield run_union_find(buffer)

    return map_batches(edges, contract, EDGE_SCHEMA)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a root of its own."""
    endpoints = edges.select("node", F.lit(True).alias("member"))
    endpoints = endpoints.union(edges.select("root", F.lit(False)))
    node_status = endpoints.groupBy("node").agg(
        (F.bool_or("member") & (F.count("*") > 1)).alias("unsettled")
    )
    return node_status.filter("unsettled").isEmpty()
