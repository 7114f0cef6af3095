"""Resolve parent-child chains in a self-referencing table to their roots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from erstwhile.functions.logic import holds
from erstwhile.operators.joins import salted_join, splittable_join
from erstwhile.sources.workspace import materialize

_JUMPS_PER_PASS = 3


def find_chain_roots(
    df: DataFrame, node_col: str, parent_col: str, is_root: Column
) -> DataFrame:
    """Follow ``parent_col`` from each node and return its ``root_id`` and the number of ``hops``.

    Both are null if the chain ends in a null, a missing row or a cycle.

    Uses pointer jumping: each pass quadruples the distance a pointer covers, so the number of
    passes is logarithmic in the longest chain. Only referenced nodes take part in the iteration;
    leaf nodes are resolved by one final join.
    """
    at_root = holds(is_root)
    pointers = df.select(
        F.col(node_col).alias("node"),
        F.when(at_root, F.col(node_col)).otherwise(F.col(parent_col)).alias("target"),
        F.when(at_root, 0).otherwise(1).alias("hops"),
        at_root.alias("rooted"),
    )
    targets = pointers.select(F.col("target").alias("node")).distinct()
    root_pointers = _resolve_root_pointers(pointers.join(targets, "node", "left_semi"))
    resolved = _advance_pointers(
        salted_join(pointers, _to_pointer_lookup(root_pointers), ["target"], "left")
    )
    return resolved.select(
        F.col("node").alias(node_col), F.col("target").alias("root_id"), "hops"
    )


def _resolve_root_pointers(pointers: DataFrame) -> DataFrame:
    """Resolve each pointer to its root, dropping those with none. A root points to itself."""
    prev_resolved_count = 0
    while True:
        observation = Observation()
        metrics = F.count_if("rooted").alias("rooted"), F.count("*").alias("all")
        pointers = materialize(pointers.observe(observation, *metrics))
        # Chains to a root have no gaps, so a pass that resolves no new nodes has converged.
        if observation.get["rooted"] in (prev_resolved_count, observation.get["all"]):
            return pointers.filter("rooted")
        unresolved = pointers.filter(~F.col("rooted"))
        for _ in range(_JUMPS_PER_PASS):
            unresolved = _advance_pointers(
                splittable_join(unresolved, _to_pointer_lookup(pointers), ["target"])
            )
        pointers = pointers.filter("rooted").union(unresolved)
        prev_resolved_count = observation.get["rooted"]


def _to_pointer_lookup(pointers: DataFrame) -> DataFrame:
    next_pointer = F.struct("target", "hops", "rooted").alias("onward")
    return pointers.select(F.col("node").alias("target"), next_pointer)


def _advance_pointers(joined: DataFrame) -> DataFrame:
    hops = (F.col("hops") + F.col("onward.hops")).alias("hops")
    return joined.select("node", "onward.target", hops, "onward.rooted")
