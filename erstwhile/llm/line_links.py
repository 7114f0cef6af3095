"""Connected components of bucketed lines, verified by exact Jaccard similarity in bounded tiles.

An oversized bucket is split into several tiles that have one line in common. If its lines are
near-duplicates, this connects almost all of them, and the few outliers are then compared with the
whole bucket. With many outliers, as is typical of templated lines, that would be an all-pairs
comparison, so those lines are first re-bucketed by their rarest shingles (``line_prefixes``).
Neither strategy loses an edge.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erstwhile.llm.arrays import (
    offsets_to_row_indices,
    run_offsets,
    iter_row_slices,
    rebatch_by_key,
)
from erstwhile.llm.cluster import Batches, Stage, map_batches
from erstwhile.llm.components import EDGE_SCHEMA, connected_components, union_find
from erstwhile.llm.line_buckets import LineSimilarity
from erstwhile.llm.line_prefixes import build_prefix_buckets
from erstwhile.llm.texts import BLOCK_BYTES, Texts
from erstwhile.operators.joins import splittable_join

# Maximum number of outlier tiles to compare against an entire MinHash bucket.
MAX_STRAY_TILES = 8

_MATRIX_CELLS_PER_BATCH = 1 << 21


def find_line_components(
    members: DataFrame, lines: DataFrame, similarity: LineSimilarity, save: Stage
) -> DataFrame:
    """Return the connected components of ``lines`` that share a bucket and are verified similar."""

    def compute_components(
        tiles: DataFrame, known_edges: DataFrame | None
    ) -> DataFrame:
        edges = _verify(tiles, lines, similarity)
        return connected_components(
            edges if known_edges is None else known_edges.union(edges), save=save
        )

    tiled_members, has_oversized = _place(members, similarity.tile_lines, save)
    roots = compute_components(_build_tiles(tiled_members), None)
    if not has_oversized:
        return roots
    oversized_members, unresolved_buckets = _analyze_large_buckets(
        tiled_members.withColumn("very_rare", F.lit(True)), roots, similarity, save
    )
    if unresolved_buckets.filter(F.col("stray_tiles") > MAX_STRAY_TILES).isEmpty():
        return compute_components(
            _build_unlinked_tiles(oversized_members, unresolved_buckets), roots
        )

    to_rebucket = splittable_join(
        oversized_members, unresolved_buckets, ["bucket"], "left_semi"
    )
    to_rebucket = save(
        lines.join(to_rebucket.select("node", "root").distinct(), "node")
    )
    members = save(build_prefix_buckets(to_rebucket, similarity, save))
    tiled_members, has_oversized = _place(members, similarity.tile_lines, save)
    roots = compute_components(_build_tiles(tiled_members), roots)
    if not has_oversized:
        return roots
    return compute_components(
        _build_unlinked_tiles(
            *_analyze_large_buckets(tiled_members, roots, similarity, save)
        ),
        roots,
    )


def _place(members: DataFrame, tile_lines: int, save: Stage) -> tuple[DataFrame, bool]:
    """Add ``tiles`` and ``leader`` to members of oversized buckets; also return whether any exist."""
    num_tiles = F.ceil(F.count("*") / tile_lines).alias("tiles")
    oversized = (
        members.groupBy("bucket")
        .agg(num_tiles, F.min("node").alias("leader"))
        .filter("tiles > 1")
    )
    oversized = save(oversized.hint("rebalance"))
    return (
        splittable_join(members, oversized, ["bucket"], "left"),
        not oversized.isEmpty(),
    )


def _analyze_large_buckets(
    tiled_members: DataFrame, roots: DataFrame, similarity: LineSimilarity, save: Stage
) -> tuple[DataFrame, DataFrame]:
    """Return the members of oversized buckets with their ``root``, and the buckets with outliers.

    Any missing edge has an endpoint outside the bucket's ``main`` component, and an endpoint for
    which the bucket is ``very_rare``. The smaller of these two sets is used as the outliers;
    ``main`` is null when that is the second set.
    """
    members = tiled_members.filter("tiles > 1").join(roots, "node", "left")
    members = save(
        members.withColumn("root", F.coalesce("root", "node")).hint("rebalance")
    )
    counts = F.count("*").alias("size"), F.count_if("very_rare").alias("very_rare")
    num_outside = F.sum("size") - F.max("size")
    num_very_rare = F.sum("very_rare")
    main_root = F.when(
        num_outside <= num_very_rare, F.max(F.struct("size", "root"))["root"]
    ).alias("main")
    num_outlier_tiles = F.ceil(
        F.least(num_outside, num_very_rare) / similarity.tile_lines
    ).alias("stray_tiles")
    bucket_stats = (
        members.groupBy("bucket", "root")
        .agg(*counts)
        .groupBy("bucket")
        .agg(main_root, num_outlier_tiles)
    )
    return members, save(bucket_stats.filter("stray_tiles > 0").hint("rebalance"))


def _assign_tile(tile_count_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(tile_count_col))


def _build_tiles(members: DataFrame) -> DataFrame:
    """Return ``tile`` and ``node`` rows. Identical tiles from different bands are verified once."""
    nodes = F.array_append(F.collect_list("node"), F.col("leader"))
    nodes = F.sort_array(F.array_distinct(F.array_compact(nodes))).alias("nodes")
    tiles = members.groupBy("bucket", "leader", _assign_tile("tiles")).agg(nodes)
    distinct_tiles = (
        tiles.select("nodes").distinct().withColumn("tile", F.xxhash64("nodes"))
    )
    return distinct_tiles.select("tile", F.explode("nodes").alias("node"))


def _build_unlinked_tiles(
    oversized_members: DataFrame, unresolved_buckets: DataFrame
) -> DataFrame:
    """Build tiles that pair the outliers of each oversized bucket with all of its lines."""
    members = splittable_join(oversized_members, unresolved_buckets, ["bucket"])

    def explode_tiles(tile_count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(tile_count_col) - 1))

    all_members = members.select(
        "bucket", explode_tiles("stray_tiles"), _assign_tile("tiles"), "node"
    )
    outliers = members.filter(F.coalesce(F.col("root") != F.col("main"), "very_rare"))
    outliers = outliers.select(
        "bucket", _assign_tile("stray_tiles"), explode_tiles("tiles"), "node"
    )
    tile_grid = all_members.union(outliers).toDF("bucket", "row", "column", "node")
    return tile_grid.select(F.xxhash64("bucket", "row", "column").alias("tile"), "node")


def _verify(
    tiles: DataFrame, lines: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return spanning edges that connect the similar lines within each tile."""

    def verify_tiles(batches: Batches) -> Batches:
        for batch in rebatch_by_key(batches, "tile"):
            texts = Texts.of(batch["line"])
            tile_offsets = run_offsets(batch["tile"].to_numpy())
            for low, high in iter_row_slices(
                texts.offsets[tile_offsets], 4 * BLOCK_BYTES
            ):
                offsets, shingles = similarity.shingles(
                    texts.rows(tile_offsets[low], tile_offsets[high])
                )
                bounds = (tile_offsets[low : high + 1] - tile_offsets[low]).tolist()
                pairs = []
                for start, end in zip(bounds, bounds[1:]):
                    overlaps = _count_shared_shingles(
                        offsets[start : end + 1], shingles
                    )
                    sizes = overlaps.diagonal()
                    jaccard = overlaps / (sizes[:, None] + sizes - overlaps)
                    pairs.append(np.argwhere(jaccard >= similarity.threshold) + start)
                yield union_find(
                    *batch["node"].to_numpy()[
                        np.concatenate(pairs).T + tile_offsets[low]
                    ]
                )

    tiled_lines = splittable_join(tiles, lines.select("node", "line"), ["node"])
    return map_batches(
        tiled_lines.repartition("tile").sortWithinPartitions("tile"),
        verify_tiles,
        EDGE_SCHEMA,
    )


def _count_shared_shingles(offsets: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """Count the distinct shingles shared by each pair of lines in a tile."""
    num_lines = len(offsets) - 1
    shingles = shingles[offsets[0] : offsets[-1]]
    order = shingles.argsort()
    line_idx = offsets_to_row_indices(offsets)[order]
    shingle_offsets = run_offsets(shingles[order])
    overlaps = np.zeros((num_lines, num_lines))
    batch_width = _MATRIX_CELLS_PER_BATCH // num_lines
    for start in range(0, len(shingle_offsets) - 1, batch_width):
        batch_offsets = shingle_offsets[start : start + batch_width + 1]
        incidence = np.zeros((num_lines, len(batch_offsets) - 1), np.float32)
        incidence[
            line_idx[batch_offsets[0] : batch_offsets[-1]],
            offsets_to_row_indices(batch_offsets),
        ] = 1
        overlaps += incidence @ incidence.T
    return overlaps
