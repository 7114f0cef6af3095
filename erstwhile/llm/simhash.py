"""Near-duplicate detection using SimHash fingerprints and pivot distance tables.

Each distinct fingerprint gets a table of its Hamming distances to fixed reference fingerprints
(pivots). By the triangle inequality, the largest per-pivot difference is a lower bound on the
distance between two fingerprints, so most pairs are pruned before the exact distance check.

Tables are compared within cells (buckets) of bounded size. Close fingerprints always share a cell:
if ``d`` bits differ, at least one of any ``d + 1`` disjoint bit groups matches. Oversized cells are
split again on the bits that still vary, so large near-duplicate clusters lose no pairs.
"""

from __future__ import annotations

from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from erstwhile.llm.arrays import mix64, to_struct_array, rebatch_by_key
from erstwhile.llm.cluster import Batches, Stage, map_batches, scratch, stage
from erstwhile.llm.components import connected_components
from erstwhile.llm.documents import (
    annotate,
    materialize_annotations,
    document_key,
    join_annotations,
)
from erstwhile.llm.texts import Texts
from erstwhile.operators.joins import salted_join, splittable_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
NUM_PIVOTS = 32
CELL_SIZE = 4096

_HASH_SEED = 42
_HASHES_PER_BATCH = (1 << 16) - 1
_CELL_SCHEMA = "cell bigint, fingerprint bigint, distances binary"


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint`` column, replacing any existing column of that name.

    Shingles are ASCII-lowercased word n-grams joined by spaces; a text with fewer than
    ``shingle_words`` words is a single shingle. A bit is set if it is set in more than half of the
    shingles' XXH64 hashes, so ties give 0 and null, empty or blank texts have fingerprint zero.
    """

    def compute_fingerprints(texts: Texts) -> pa.StructArray:
        packed = b"".join(_compute_fingerprint(text, shingle_words) for text in texts)
        return to_struct_array(fingerprint=np.frombuffer(packed, "<i8"))

    return annotate(docs, compute_fingerprints, "fingerprint bigint")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every input row.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, and ``component_id``
    is the smallest ``doc_id`` in the connected component. Null, empty and blank texts share one
    component, and long texts are not truncated. Duplicate rows are preserved. ``component_id`` is
    null only if every id in the component is null. Other columns are ignored, and empty input
    produces empty output.
    """
    groups = _group_near_duplicates(docs, shingle_words, max_distance, cell_size)
    component_id = F.col("first.document.doc_id").alias("component_id")
    return groups.select("document.doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_near_duplicates`` group, with all columns.

    Rows with the same id and text count as one document and are deduplicated to a single row.
    """
    groups = _group_near_duplicates(docs, shingle_words, max_distance, CELL_SIZE)
    is_canonical = F.bool_or(F.col("document") == F.col("first.document")).alias(
        "stays"
    )
    decisions = groups.groupBy("document").agg(
        is_canonical, F.count("*").alias("copies")
    )
    affected = materialize_annotations(
        decisions.filter("NOT stays OR copies > 1").drop("copies")
    )
    annotated, annotation_col = join_annotations(docs, affected)
    unaffected = annotated.filter(F.col(annotation_col).isNull()).drop(annotation_col)
    if affected.filter("stays").isEmpty():
        return unaffected
    return unaffected.union(
        annotated.filter(F.col(annotation_col)["stays"])
        .dropDuplicates([annotation_col])
        .drop(annotation_col)
    )


def find_close_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = CELL_SIZE,
    save: Stage = stage,
) -> DataFrame:
    """Return all (``left``, ``right``) pairs of distinct fingerprints within ``max_distance`` bits.

    The input must be unique on ``fingerprint``. A pair is emitted once for each cell it shares.
    """
    if cell_size < 2**max_distance:
        raise ValueError(f"a cell must hold {2**max_distance} fingerprints at least")
    pending = map_batches(
        fingerprints.select("fingerprint"), _build_pivot_tables, _CELL_SCHEMA
    )
    pending = pending.withColumn("varying", F.lit(-1).cast("long"))
    finalized = []
    while True:
        cells = save(_split_cells(pending, max_distance + 1))
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        cell_stats = cells.groupBy("cell").agg(
            F.count("*").alias("size"), varying_bits.alias("varying")
        )
        oversized = cell_stats.filter(F.col("size") > cell_size).drop("size")
        if not oversized.count():
            return _compare_within_cells(
                reduce(DataFrame.unionByName, finalized, cells), max_distance
            )
        cells = save(splittable_join(cells, oversized, ["cell"], "left"))
        finalized.append(cells.filter(F.col("varying").isNull()).drop("varying"))
        pending = cells.filter(F.col("varying").isNotNull())


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int, cell_size: int
) -> DataFrame:
    """Return each row's ``document``, ``fingerprint`` and canonical document (``first``)."""
    fingerprinted = with_fingerprints(docs.select("doc_id", "text"), shingle_words)
    fingerprinted = stage(fingerprinted.select(document_key(), "fingerprint"))
    sort_key = F.struct(F.col("document.doc_id").isNull().alias("nameless"), "document")
    with scratch(docs.sparkSession) as save:
        distinct = save(
            fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
        )
        edges = find_close_pairs(distinct, max_distance, cell_size, save)
        roots = connected_components(edges, save=save).toDF("fingerprint", "root")
        members = distinct.join(roots, "fingerprint", "left")
        members = members.withColumn("root", F.coalesce("root", "fingerprint"))
        canonical_docs = members.groupBy("root").agg(F.min("first").alias("first"))
        assignments = stage(
            splittable_join(members.drop("first"), canonical_docs, ["root"]).drop(
                "root"
            )
        )
    return salted_join(fingerprinted, assignments, ["fingerprint"])


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _build_pivot_tables(batches: Batches) -> Batches:
    """Compute each fingerprint's distances to the pivots and assign all of them to cell 0."""
    pivots = mix64(np.arange(1, NUM_PIVOTS + 1))
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        table = np.bitwise_count(fingerprints.view(np.uint64)[:, None] ^ pivots)
        distances = Texts(
            table.ravel(), np.arange(len(fingerprints) + 1) * NUM_PIVOTS
        ).to_arrow()
        yield pa.record_batch(
            {
                "cell": np.zeros_like(fingerprints),
                "fingerprint": fingerprints,
                "distances": distances,
            }
        )


def _split_cells(cells: DataFrame, num_groups: int) -> DataFrame:
    """Group each cell's ``varying`` bits round-robin and create a subcell per group and value."""

    def assign_subcells(batches: Batches) -> Batches:
        for batch in batches:
            cell_ids, fingerprints, varying_bits = (
                batch[name].to_numpy().view(np.uint64)
                for name in ("cell", "fingerprint", "varying")
            )
            bits = np.unpackbits(varying_bits.view(np.uint8)).reshape(-1, 64)
            groups = bits.cumsum(axis=1, dtype=np.uint8) % num_groups
            for group in range(num_groups):
                mask = np.packbits(bits & (groups == group)).view(np.uint64)
                subcell_ids = mix64(
                    mix64(cell_ids + mask) ^ (fingerprints & mask)
                ).view(np.int64)
                yield batch.select(["fingerprint", "distances"]).add_column(
                    0, "cell", subcell_ids
                )

    return map_batches(cells, assign_subcells, _CELL_SCHEMA)


def _compare_within_cells(cells: DataFrame, max_distance: int) -> DataFrame:
    def compare_tables(batches: Batches) -> Batches:
        for batch in rebatch_by_key(batches, "cell"):
            cell_ids = batch["cell"].to_numpy()
            fingerprints = batch["fingerprint"].to_numpy()
            table = (
                Texts.of(batch["distances"]).data.view(np.int8).reshape(-1, NUM_PIVOTS)
            )
            # Rows are sorted by distance to the first pivot, so each row only scans ahead while
            # the difference in that distance is within max_distance.
            left = np.arange(len(cell_ids))
            step = 0
            matches = []
            while len(left):
                step += 1
                left = left[left + step < len(cell_ids)]
                in_range = table[left + step, 0] - table[left, 0] <= max_distance
                left = left[in_range & (cell_ids[left + step] == cell_ids[left])]
                lower_bound = np.abs(table[left + step] - table[left]).max(axis=1)
                pairs = fingerprints[
                    left[lower_bound <= max_distance] + np.array([[0], [step]])
                ]
                distance = np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64))
                matches.append(pairs[:, distance <= max_distance])
            pairs = np.sort(np.concatenate(matches, axis=1), axis=0)
            yield pa.record_batch({"left": pairs[0], "right": pairs[1]})

    sorted_cells = cells.repartition("cell").sortWithinPartitions("cell", "distances")
    return map_batches(sorted_cells, compare_tables, "left bigint, right bigint")
