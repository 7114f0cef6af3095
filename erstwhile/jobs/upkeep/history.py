"""Jobs that validate, repair and purge history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erstwhile.analysis.scans import scan_cost
from erstwhile.columns import VALID_FROM
from erstwhile.functions.time import shift_timestamp
from erstwhile.jobs.common import (
    WRITE_TIME,
    list_versions,
    format_periods,
    read_for_writing,
)
from erstwhile.jobs.registry import job
from erstwhile.operators import maintenance, reads
from erstwhile.operators.clustering import BLOCK_NO, NUM_BLOCKS
from erstwhile.operators.consistency import repair_history, find_period_violations
from erstwhile.operators.rows import union_with_label
from erstwhile.operators.versioning import (
    disable_versioning,
    enable_versioning,
    enable_versioning_with_report,
)
from erstwhile.sources.table_store import TableStore
from erstwhile.sources.tables import read_versioned
from erstwhile.sources.workspace import checkpoint


@job
def check_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every empty, inverted, misplaced or overlapping period in the employee table."""
    return format_periods(
        find_period_violations(read_versioned(spark, data_dir, "employee"))
    )


@job
def repair_periods(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = WRITE_TIME,
) -> DataFrame:
    """Repair the manually edited employee history so that it passes the consistency check.

    Dropped rows are saved to the ``quarantine`` dataset, and the results of the post-repair check
    to ``violations``. Returns the retained history.
    """
    table = disable_versioning(read_versioned(spark, data_dir, "employee"))
    repair_result = repair_history(table, now)
    table, violations_df = enable_versioning_with_report(
        table.with_history(repair_result.kept)
    )
    TableStore(spark, output_dir).save(
        table, quarantine=repair_result.dropped, violations=violations_df
    )
    return format_periods(repair_result.kept)


@job
def purge_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    everything: bool = False,
) -> DataFrame:
    """Purge the history of deleted people and external logons, or all of it with ``everything``.

    Returns all remaining versions.
    """
    table = disable_versioning(read_versioned(spark, data_dir, "people"))
    condition = None if everything else F.col("is_external_logon_provider")
    table = maintenance.purge_deleted_keys(maintenance.purge_history(table, condition))
    # Skip the consistency check: removing rows cannot make periods overlap.
    return list_versions(
        TableStore(spark, output_dir).save(enable_versioning(table, check=False))
    )


@job
def rolling_window_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    at: datetime = WRITE_TIME,
    window_months: int = 9,
) -> DataFrame:
    """Move the employee rows that have not changed within the window to history.

    The job resumes from the table in ``output_dir`` if one exists, so it can run periodically
    without archiving a row twice. Returns every version with its ``placement``.
    """
    store = TableStore(spark, output_dir)
    source_table = (
        store.load() if store.release else read_for_writing(spark, data_dir, "employee")
    )
    is_stale = F.col(VALID_FROM) < shift_timestamp(at, -window_months, "MONTH")
    archived_table = maintenance.archive_rows(
        disable_versioning(source_table), is_stale, at
    )
    saved_table = store.save(enable_versioning(archived_table, check=False))
    labelled_df = union_with_label(
        "placement",
        {
            "current": saved_table.current,
            "moved": saved_table.history_data.newest(),
            "history": source_table.history,
        },
    )
    return format_periods(labelled_df.select(*saved_table.schema.names, "placement"))


@job
def history_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the employee table by merging adjacent versions with identical values."""
    table = read_versioned(spark, data_dir, "employee")
    compacted_df = checkpoint(maintenance.compact_versions(table))
    TableStore(spark, output_dir).save(table.with_versions(compacted_df))
    return format_periods(compacted_df)


@job
def history_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Save a sample of employees with their full history, for testing a repair."""
    sampled_table = maintenance.sample_keys(
        read_versioned(spark, data_dir, "employee"), fraction, seed
    )
    return list_versions(TableStore(spark, output_dir).save(sampled_table))


@job
def history_reorganize(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    blocks: int = NUM_BLOCKS,
    probe_keys: str = "9,3017",
    probe_at: datetime = datetime(2016, 3, 13, 8),
) -> DataFrame:
    """Recluster the people history so that key lookups and point-in-time reads skip most data.

    The release's ``probe`` note records the cost of scanning for ``probe_keys`` as of ``probe_at``,
    before and after the rewrite. Returns the saved history with each row's ``block_no``.
    """
    store = TableStore(spark, output_dir)
    table = read_versioned(spark, data_dir, "people")
    layouts = {"before": table, "after": store.reorganized(table, blocks)}
    is_probe_key = reads.key_filter(table, [int(key) for key in probe_keys.split(",")])
    scan_costs = {
        name: scan_cost(reads.as_of(layout, probe_at).filter(is_probe_key))._asdict()
        for name, layout in layouts.items()
    }
    saved_table = store.save(layouts["after"], {"probe": scan_costs})
    return format_periods(saved_table.history_data.with_helpers(BLOCK_NO))
