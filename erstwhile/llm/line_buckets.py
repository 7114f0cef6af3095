"""MinHash locality-sensitive hashing (LSH) for bucketing near-duplicate lines."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from erstwhile.llm.arrays import (
    from_list_array,
    mix64,
    offsets_to_row_indices,
    rolling_hashes,
    run_offsets,
    to_list_array,
)
from erstwhile.llm.cluster import Batches, map_batches, num_partitions_for
from erstwhile.llm.texts import Texts, to_code_points

_KEYS_PER_SLOT = 1 << 19


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity threshold and MinHash LSH parameters for near-duplicate line detection.

    Lines are lowercased and stripped before comparison. A line shorter than the shingle width is
    padded to a single shingle. ``tile_lines`` limits the work per task without affecting results.
    """

    threshold: float = 0.8
    shingle_characters: int = 7
    bands: int = 16
    band_rows: int = 5
    tile_lines: int = 256

    def recall(self, similarity: float) -> float:
        """Return the probability that two lines with this similarity share a bucket.

        With the default settings, this is 0.998 at the threshold.
        """
        return 1 - (1 - similarity**self.band_rows) ** self.bands

    def shingles(self, lines: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return per-line offsets and 64-bit shingle hashes, including duplicates."""
        width = self.shingle_characters
        normalized = [
            line.strip().lower().ljust(width, "\n") for line in lines.strings()
        ]
        offsets, code_points = to_code_points(normalized)
        hashes = rolling_hashes(code_points, width)
        within_line = np.ones(len(code_points), bool)
        within_line[offsets[1:, None] - np.arange(1, width)] = False
        return (
            offsets - np.arange(len(offsets)) * (width - 1),
            hashes[within_line[: len(hashes)]],
        )

    def buckets(self, lines: Texts) -> np.ndarray:
        """Return the LSH bucket of each line in each band."""
        offsets, hashes = self.shingles(lines)
        shingles = (hashes >> np.uint64(32)).astype(np.uint32)
        shingles ^= shingles >> 15
        multipliers = (
            mix64(np.arange(1, self.bands * self.band_rows + 1)).astype(np.uint32) | 1
        )
        signatures = np.empty((len(multipliers), len(lines)), np.uint32)
        for multiplier, min_hashes in zip(multipliers, signatures):
            shingles *= multiplier
            np.minimum.reduceat(shingles, offsets[:-1], out=min_hashes)
        buckets = mix64(np.arange(1, self.bands + 1))[:, None]
        for min_hashes in signatures.reshape(self.band_rows, self.bands, -1):
            buckets = mix64(buckets ^ min_hashes)
        return buckets.view(np.int64).T

    def distinct_shingles(self, lines: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the line index and hash of each shingle, deduplicated within each line."""
        offsets, hashes = self.shingles(lines)
        line_indices = offsets_to_row_indices(offsets)
        hashes = hashes[np.lexsort((hashes, line_indices))]
        distinct = np.union1d(run_offsets(hashes)[:-1], offsets[:-1])
        return line_indices[distinct], hashes[distinct].view(np.int64)


def find_shared_buckets(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return ``bucket`` and ``node`` pairs for the few buckets that contain more than one line.

    Pairs are packed into arrays and shuffled by ``slot``, a partition key derived from the bucket.
    Within a batch, only the first pair of each bucket goes to that slot. The rest are already known
    to be in a shared bucket, so they are spread evenly across slots to avoid skew.
    """
    num_slots = num_partitions_for(lines.count() * similarity.bands, _KEYS_PER_SLOT)

    def partition_buckets(batches: Batches) -> Batches:
        for batch in batches:
            blocks = Texts.of(batch["line"]).blocks()
            buckets = np.concatenate(
                [similarity.buckets(block) for block in blocks]
            ).ravel()
            order, is_shared, is_first = _group_keys(buckets)
            buckets = buckets[order]
            nodes = batch["node"].to_numpy()[order // similarity.bands]
            slots = (np.where(is_first, buckets, nodes) % num_slots).astype(np.int32)
            order = np.argsort(slots)
            offsets = run_offsets(slots[order])
            columns = {"buckets": buckets, "nodes": nodes, "shared": is_shared}
            columns = {
                name: to_list_array(offsets, values[order])
                for name, values in columns.items()
            }
            yield pa.record_batch({"slot": slots[order[offsets[:-1]]], **columns})

    def filter_shared_buckets(group: pa.Table) -> pa.Table:
        buckets, nodes, shared_in_batch = (
            from_list_array(group[n])[1] for n in ("buckets", "nodes", "shared")
        )
        order, is_shared, _ = _group_keys(buckets)
        shared_indices = order[is_shared | shared_in_batch[order]]
        return pa.table(
            {"bucket": buckets[shared_indices], "node": nodes[shared_indices]}
        )

    schema = (
        "slot int, buckets array<bigint>, nodes array<bigint>, shared array<boolean>"
    )
    partitioned_df = map_batches(
        lines.select("node", "line"), partition_buckets, schema
    )
    return partitioned_df.groupBy("slot").applyInArrow(
        filter_shared_buckets, "bucket bigint, node bigint"
    )


def _group_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort order and, in that order, masks for duplicated keys and first occurrences."""
    order = np.argsort(keys)
    is_boundary = np.zeros(len(keys) + 1, bool)
    is_boundary[run_offsets(keys[order])] = True
    return order, ~(is_boundary[:-1] & is_boundary[1:]), is_boundary[:-1]
