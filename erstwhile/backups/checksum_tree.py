"""Find the rows that differ between two large tables without shuffling the matching rows.

The 64-bit key hashes are recursively split into ranges by their leading bits, forming a checksum
tree. A node's checksum is its row count and the sum of its row hashes, both aggregated map-side.
Only nodes with mismatched checksums are split further, and only the rows in the mismatched leaves
are compared individually.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erstwhile.functions.checksums import row_hash
from erstwhile.functions.logic import to_comparable, all_matching_labels
from erstwhile.operators.joins import MAX_BROADCAST_KEYS
from erstwhile.operators.rows import union_all, union_with_label
from erstwhile.sources.workspace import checkpoint

LEVEL_BITS = 12
LEAF_ROWS = 64

LOST = "lost"
EXTRA = "extra"
ALTERED = "altered"
REPEATED = "repeated"

_HASH_BITS = 64


@dataclass(frozen=True)
class HashRanges:
    """Key hash ranges identified by their leading ``bits``.

    ``nodes`` lists the hash prefixes, which have been counted and are few enough to broadcast.
    ``None`` means the entire hash space.
    """

    key: Sequence[str]
    bits: int = 0
    nodes: DataFrame | None = None

    def node(self, rows: DataFrame) -> Column:
        return F.shiftright(
            row_hash(rows.select(*self.key).schema), _HASH_BITS - self.bits
        )

    def select(self, rows: DataFrame) -> DataFrame:
        """Filter ``rows`` to those whose key hash falls within the ranges."""
        if self.nodes is None:
            return rows
        return rows.join(
            F.broadcast(self.nodes), self.node(rows) == F.col("_node"), "left_semi"
        )


def find_mismatched_ranges(
    expected: DataFrame,
    actual: DataFrame,
    key: Sequence[str],
    level_bits: int = LEVEL_BITS,
    leaf_rows: int = LEAF_ROWS,
) -> HashRanges:
    """Return hash ranges that contain all differences between two tables with the same schema.

    Each tree level scans both tables once. The search stops when the mismatched nodes average at
    most ``leaf_rows`` rows, or before a level with too many mismatched nodes to broadcast.
    """
    signed_rows = union_with_label("_sign", {1: expected, -1: actual})
    sign = F.col("_sign")
    content_hash = row_hash(expected.schema).cast("decimal(20)")
    is_equal = (F.sum(sign) == 0) & (F.sum(sign * content_hash) == 0)
    ranges = HashRanges(key)
    while ranges.bits + level_bits <= _HASH_BITS:
        next_level = HashRanges(key, ranges.bits + level_bits)
        nodes = ranges.select(signed_rows).groupBy(
            next_level.node(signed_rows).alias("_node")
        )
        nodes = nodes.agg(
            is_equal.alias("_is_equal"), F.count_if(sign > 0).alias("_rows")
        )
        nodes = checkpoint(nodes.filter(~F.col("_is_equal")))
        node_count, row_count = nodes.agg(
            F.count("*"), F.zeroifnull(F.sum("_rows"))
        ).first()
        if node_count > MAX_BROADCAST_KEYS:
            break
        ranges = HashRanges(key, next_level.bits, nodes.select("_node"))
        if row_count <= leaf_rows * node_count:
            break
    return ranges


def find_corrupt_rows(
    expected: DataFrame, actual: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return one row per key and ``problem`` in ``actual``, with the ``expected`` row as a struct.

    Keys must be unique in ``expected``. A key is ``lost`` if it is missing from ``actual``,
    ``extra`` if it exists only in ``actual``, ``altered`` if any of its rows there differs, and
    ``repeated`` if it is duplicated there. Key comparison is null-safe. Both inputs are scanned
    multiple times.
    """
    actual = actual.select(*expected.columns)
    ranges = find_mismatched_ranges(expected, actual, key)
    row_struct = F.struct(*expected.columns)
    sides = [
        ranges.select(expected).select(*key, row_struct.alias("expected")),
        ranges.select(actual).select(
            *key, to_comparable(row_struct, expected.schema).alias("_found")
        ),
    ]
    compared = (
        union_all(sides)
        .groupBy(*key)
        .agg(
            F.any_value("expected", True).alias("expected"),
            F.count("_found").alias("_copies"),
            F.array(F.min("_found"), F.max("_found")).alias("_extremes"),
        )
    )
    expected_row = to_comparable(F.col("expected"), expected.schema)
    actual_count = F.col("_copies")
    problems = {
        LOST: actual_count == 0,
        EXTRA: expected_row.isNull(),
        ALTERED: F.exists("_extremes", lambda actual_row: actual_row != expected_row),
        REPEATED: actual_count > 1,
    }
    return compared.select(
        *key, F.explode(all_matching_labels(problems)).alias("problem"), "expected"
    )
