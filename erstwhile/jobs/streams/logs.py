"""Streaming jobs that consume log backups from the backup store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from erstwhile.jobs.common import read_backup_store
from erstwhile.jobs.registry import job
from erstwhile.sources.store import Store
from erstwhile.sources.tables import table_path
from erstwhile.sources.workspace import resolve_output_folder
from erstwhile.streaming.backfill import (
    BATCH_BYTES,
    backfill,
    catch_up,
    drain_inbox,
    stream_in_place,
    with_source_file,
)
from erstwhile.streaming.log_shipping import (
    CommittedChangesSink,
    StandbySink,
    StoredLogsSink,
    join_records_to_logs,
    shipped_logs,
)


@job
def stream_committed_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    deliveries: int = 3,
) -> DataFrame:
    """Publish log records once their transaction has committed, regardless of arrival order."""
    path = resolve_output_folder(spark, output_dir)
    manifest, records_df = read_backup_store(spark, data_dir)

    def create_sink() -> CommittedChangesSink:
        return CommittedChangesSink(Store(spark, path), manifest)

    records_path = table_path(data_dir, "backup_rows")
    return catch_up(
        create_sink, records_path, records_df.schema, inbox, batch_bytes, deliveries
    ).changes()


@job
def stream_log_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    deliveries: int = 3,
) -> DataFrame:
    """Replay each log on arrival onto a standby copy of every dataset, then run recovery.

    Stored records are streamed in place if their files are ordered by log position.
    """
    path = resolve_output_folder(spark, output_dir)
    manifest, records_df = read_backup_store(spark, data_dir)

    def create_sink() -> StandbySink:
        return StandbySink(Store(spark, path), manifest, records_df)

    if not inbox and len(records_df.inputFiles()) > 1:
        sink = StoredLogsSink(Store(spark, path), manifest, records_df)
        records_path = table_path(data_dir, "backup_rows")
        joined_df = join_records_to_logs(manifest, with_source_file(records_df))
        if stream_in_place(
            sink,
            records_path,
            records_df.schema,
            joined_df,
            "to_seq",
            batch_bytes,
            deliveries,
        ):
            sink.finish()
            return sink.recovered()
    logs_df = shipped_logs(manifest, records_df)
    if inbox:
        return drain_inbox(
            create_sink(), inbox, logs_df.schema, batch_bytes
        ).recovered()
    return backfill(logs_df, create_sink, deliveries, "to_seq", batch_bytes).recovered()
