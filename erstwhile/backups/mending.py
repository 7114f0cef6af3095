"""Repair a stored copy to match its source, at a cost proportional to the corruption.

A checksum tree narrows both tables to the mismatched hash ranges, and only those rows are
compared. Rows missing from the copy are appended. A history partition or a bucket of current rows
is rewritten only if it contains an extra row; all other files are left untouched.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erstwhile.backups.checksum_tree import find_mismatched_ranges
from erstwhile.columns import IS_CURRENT, VALID_FROM
from erstwhile.errors import SchemaError
from erstwhile.functions.checksums import row_hash
from erstwhile.operators.joins import splittable_join
from erstwhile.operators.multisets import COPIES, multiset_diff, apply_multiset_diff
from erstwhile.operators.rows import union_with_label
from erstwhile.sources.dataset import Dataset
from erstwhile.sources.workspace import run_concurrently, materialize
from erstwhile.table import VersionedTable

_ROW_HASH_COL = "_row_hash"


class RepairedCopy(NamedTuple):
    """The repaired ``table`` and its ``repairs``: row versions with a signed ``copies_added``."""

    table: VersionedTable
    repairs: DataFrame


def repair_copy(source: VersionedTable, replica: VersionedTable) -> RepairedCopy:
    """Make ``replica`` hold exactly the row versions of ``source``, keeping its table definition.

    Neither table has to be consistent: rows are compared as multisets, so duplicates are counted,
    and comparison is null-safe. A modified version produces two repairs, one removing it and one
    adding the correct version. Both tables must have the same columns.
    """
    if source.current.dtypes != replica.current.dtypes:
        raise SchemaError("the two tables have different columns")
    dataset_pairs = (source.current_data, replica.current_data), (
        source.history_data,
        replica.history_data,
    )
    repair_tasks = [
        partial(_repair_dataset, *pair, [*source.key, VALID_FROM])
        for pair in dataset_pairs
    ]
    (current, current_repairs), (history, history_repairs) = run_concurrently(
        replica.spark, repair_tasks
    )
    repairs = union_with_label(
        IS_CURRENT, {True: current_repairs, False: history_repairs}
    )
    return RepairedCopy(
        replace(replica, current_data=current, history_data=history),
        repairs.select(
            *replica.schema.names, IS_CURRENT, F.col(COPIES).alias("copies_added")
        ),
    )


def _repair_dataset(
    wanted: Dataset, found: Dataset, key: Sequence[str]
) -> tuple[Dataset, DataFrame]:
    ranges = find_mismatched_ranges(wanted.rows, found.rows, key)
    changes = materialize(
        multiset_diff(ranges.select(found.rows), ranges.select(wanted.rows))
    )
    if changes.isEmpty():
        return found, changes
    content_hash = row_hash(found.schema).alias(_ROW_HASH_COL)
    extra_row_hashes = changes.filter(F.col(COPIES) < 0).select(content_hash)

    def find_removal_candidates(df: DataFrame) -> DataFrame:
        hashed = ranges.select(df).select("*", content_hash)
        return splittable_join(hashed, extra_row_hashes, [_ROW_HASH_COL], "left_semi")

    unaffected, affected = found.divided(find_removal_candidates)
    return unaffected.append(apply_multiset_diff(affected.rows, changes)), changes
