"""Helpers for interpreting backup records, shared by restores, audits and standby copies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erstwhile.columns import COMMIT, DELETE, OP, TXN_ID, WRITES
from erstwhile.operators.hot_keys import HotKeys
from erstwhile.operators.joins import overlap_join, salted_join
from erstwhile.operators.rows import latest_per_key
from erstwhile.plans.chains import regular_logs
from erstwhile.sources.workspace import checkpoint

# Sort order for deduplication: the last record for each row takes precedence.
RECORD_ORDER = ["seq", "record_id"]
TRANSACTION_KEY = ["dataset_id", TXN_ID]


def is_row_write() -> Column:
    return F.col(OP).isin(*WRITES) & F.col("row_key").isNotNull()


def get_backup_records(
    records: DataFrame, backups: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Join ``records`` to ``backups`` on ``backup_id``.

    Pass ``hot_keys`` if the skewed backup IDs have already been computed.
    """
    return salted_join(records, backups, ["backup_id"], hot=hot_keys)


def get_log_records(records: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the transactional records in regular logs, with their ``dataset_id``."""
    logs = regular_logs(manifest).select("backup_id", "dataset_id")
    return get_backup_records(records.filter(F.col(TXN_ID).isNotNull()), logs)


def find_large_transactions(records: DataFrame) -> HotKeys:
    """Find transactions large enough to need salting in a join."""
    return HotKeys.measure(records.filter(F.col(TXN_ID).isNotNull()), [TXN_ID])


def commits(log_records: DataFrame) -> DataFrame:
    """Return each committed transaction in ``log_records`` with its earliest ``commit_seq``."""
    commit_records = log_records.filter(F.col(OP) == COMMIT)
    return commit_records.groupBy(*TRANSACTION_KEY).agg(
        F.min("seq").alias("commit_seq")
    )


def join_committed_writes(
    seq_ranges: DataFrame, manifest: DataFrame, records: DataFrame, end_col: str
) -> DataFrame:
    """Join each range to its dataset's writes made after ``base_seq`` and committed by ``end_col``."""
    log_records = get_log_records(records, manifest)
    hot_keys = find_large_transactions(records)
    committed = salted_join(
        log_records.filter(is_row_write()),
        commits(log_records),
        TRANSACTION_KEY,
        hot=hot_keys,
    )
    committed = checkpoint(
        committed.select(
            "dataset_id", "row_key", *RECORD_ORDER, OP, "payload", "commit_seq"
        )
    )
    seq, commit_seq, base_seq, end_seq = map(
        F.col, ("seq", "commit_seq", "base_seq", end_col)
    )
    joined = overlap_join(
        committed, seq_ranges, ["dataset_id"], (seq, commit_seq), (base_seq, end_seq)
    )
    return joined.filter((seq > base_seq) & (commit_seq <= end_seq))


def get_latest_rows(
    writes: DataFrame, table_cols: Sequence[str], also: Sequence[str] = ()
) -> DataFrame:
    """Return the latest write per table and row key, excluding deleted rows.

    The first of ``table_cols`` identifies the table; the rest are table attributes. ``also`` lists
    extra columns to keep from the latest record.
    """
    key_cols = [table_cols[0], "row_key"]
    projected = writes.select(
        *key_cols, "payload", *table_cols[1:], *also, OP, *RECORD_ORDER
    )
    latest = latest_per_key(projected, key_cols, RECORD_ORDER)
    return latest.filter(F.col(OP) != DELETE).drop(OP, *RECORD_ORDER)
