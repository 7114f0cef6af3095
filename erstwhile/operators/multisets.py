"""Multiset diffs between keyless tables, represented as rows with signed counts.

Rows are compared on all columns, using null-safe equality and ignoring map entry order. To cancel
equal rows without shuffling them, each row is identified by two independent hashes, 96 bits in
total. This protects against accidental collisions, but not deliberately crafted ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erstwhile.functions.checksums import row_hash
from erstwhile.functions.logic import any_of
from erstwhile.operators.rows import group_by_value
from erstwhile.operators.sieves import BloomFilter
from erstwhile.sources.workspace import checkpoint

COPIES = "_copies"

_HASH = "_row_hash"
_CHECKSUM = "_row_check"
_REGION = "_row_region"
_MAX_COPIES_PER_CHUNK = 65_536


def multiset_diff(
    old: DataFrame, new: DataFrame, partition_by: Sequence[Column] = ()
) -> DataFrame:
    """Return each row whose count changed from ``old`` to ``new``, with the signed difference.

    Rows are cancelled by hash, and of the remainder only duplicates are shuffled. Both inputs are
    read several times; the result is cheap to re-read. If changes cluster by some expressions,
    such as a date, pass them as ``partition_by`` so that a partition that is identical on both
    sides is pruned as a whole.
    """
    signed = new.withColumn(COPIES, F.lit(1)).unionByName(
        old.withColumn(COPIES, F.lit(-1))
    )
    remaining = checkpoint(_drop_cancelling_rows(signed, partition_by))
    duplicate_hashes = remaining.groupBy(_HASH).count().filter(F.col("count") > 1)
    candidates, unique_rows = BloomFilter.of(duplicate_hashes, F.col(_HASH)).split(
        remaining
    )
    dedup_aggs = [F.any_value(name).alias(name) for name in new.columns]
    net_counts = candidates.groupBy(_HASH, _CHECKSUM).agg(
        *dedup_aggs, F.sum(COPIES).alias(COPIES)
    )
    return (
        checkpoint(net_counts.filter(F.col(COPIES) != 0))
        .unionByName(unique_rows)
        .drop(_HASH, _CHECKSUM)
    )


def net(changes: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Sum the counts and the ``also`` columns of equal rows, dropping rows whose net count is 0."""
    sums = [F.sum(name).alias(name) for name in (COPIES, *also)]
    net_counts = group_by_value(changes, changes.drop(COPIES, *also).columns, *sums)
    return net_counts.filter(F.col(COPIES) != 0)


def apply_multiset_diff(df: DataFrame, changes: DataFrame) -> DataFrame:
    """Add or remove rows of ``df`` according to the signed counts in ``changes``.

    Rows with no removals are not shuffled, and fully removed rows are cancelled by hash as in
    ``multiset_diff``. The remainder is shuffled once, however often the result is read.
    """
    signed = df.withColumn(COPIES, F.lit(1)).union(changes.select(*df.columns, COPIES))
    copies = F.col(COPIES)
    removal_filter = BloomFilter.of(
        signed.filter(copies < 0), row_hash(signed.drop(COPIES).schema)
    )
    candidates, unaffected = removal_filter.split(signed)
    remaining = checkpoint(
        net(_drop_cancelling_rows(candidates).drop(_HASH, _CHECKSUM))
    )
    return repeated(unaffected.union(remaining), copies).drop(COPIES)


def repeated(df: DataFrame, count: Column) -> DataFrame:
    """Replicate each row ``count`` times, exploding in chunks to avoid the array size limit."""
    chunks = F.explode(
        F.sequence(count, F.lit(1), F.lit(-_MAX_COPIES_PER_CHUNK))
    ).alias("_left")
    copy_index = F.explode(
        F.sequence(F.lit(1), F.least("_left", F.lit(_MAX_COPIES_PER_CHUNK)))
    ).alias("_each")
    return (
        df.filter(count > 0)
        .select("*", chunks)
        .select("*", copy_index)
        .drop("_left", "_each")
    )


def _drop_cancelling_rows(
    signed: DataFrame, partition_by: Sequence[Column] = ()
) -> DataFrame:
    """Add row hashes and drop most rows whose counts sum to 0. Only the hashes are shuffled."""
    schema = signed.drop(COPIES).schema
    hashed = signed.withColumns(
        {_HASH: row_hash(schema), _CHECKSUM: row_hash(schema, F.hash)}
    )
    if partition_by:
        hash_halves = [F.shiftright(F.shiftleft(_HASH, bits), 32) for bits in (0, 32)]
        hashed = hashed.withColumn(_REGION, F.xxhash64(*partition_by))
        hashed = _find_unbalanced_groups(
            hashed, _REGION, [F.col(_CHECKSUM), *hash_halves]
        )
    return _find_unbalanced_groups(hashed, _HASH, [F.col(_CHECKSUM)]).drop(_REGION)


def _find_unbalanced_groups(
    df: DataFrame, group_column: str, weights: Sequence[Column]
) -> DataFrame:
    """Return rows of groups with a nonzero plain or weighted net count, plus false positives."""
    copies = F.col(COPIES).cast("long")
    sums = [F.sum(copies), *[F.sum(copies * weight) for weight in weights]]
    group_flags = df.groupBy(group_column).agg(
        any_of(total != 0 for total in sums).alias("_differs")
    )
    return BloomFilter.of(group_flags.filter("_differs"), F.col(group_column)).split(
        df
    )[0]
