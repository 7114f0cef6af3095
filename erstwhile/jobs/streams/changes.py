"""Streaming jobs that consume the employee change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erstwhile.columns import CHANGE_SEQ, CHANGED_AT, OP, REASON
from erstwhile.jobs.common import empty_employee_table, list_versions
from erstwhile.jobs.registry import command, job
from erstwhile.operators.rows import union_all
from erstwhile.sources.store import Store
from erstwhile.sources.table_store import TableStore
from erstwhile.sources.tables import (
    EMPLOYEE_SPEC,
    read_table,
    read_versioned,
    schema_of,
    table_path,
)
from erstwhile.sources.workspace import resolve_output_folder
from erstwhile.streaming.alarms import ALARMS, MassChangeAlarmSink
from erstwhile.streaming.backfill import (
    BATCH_BYTES,
    backfill,
    catch_up,
    drain_inbox,
    stream_in_place,
    with_source_file,
)
from erstwhile.streaming.capture import RELEASES_PER_BATCH, CaptureSink, read_releases
from erstwhile.streaming.replica import ReplicaSink
from erstwhile.streaming.validation import CHANGE_LOG, QUARANTINE, ValidationSink
from erstwhile.streaming.versioning import VersioningSink, seed_table


@job
def stream_versioning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    deliveries: int = 3,
    reject_disorder: bool = False,
    buckets: int = 8,
) -> DataFrame:
    """Apply the change stream to a stored versioned table, rejecting backdated changes.

    Values are written as is, including nulls. An out-of-order change fails the job, or goes to the
    ``rejects`` dataset if ``reject_disorder`` is set. A batch rewrites only the affected
    ``buckets`` of current rows; the bucket count is fixed on the first run. A stored feed is
    streamed in place if its files are sorted, and otherwise split into ``deliveries`` first.
    """
    initial_table = empty_employee_table(spark).with_spec(buckets=buckets)
    path = seed_table(TableStore(spark, output_dir), initial_table).path
    changes_df = read_table(spark, data_dir, "employee_changes")

    def create_sink() -> VersioningSink:
        store = TableStore(spark, path)
        return VersioningSink(store, as_given=True, reject_disorder=reject_disorder)

    source_args = (
        table_path(data_dir, "employee_changes"),
        changes_df.schema,
        with_source_file(changes_df),
    )
    if inbox:
        drain_inbox(create_sink(), inbox, changes_df.schema, batch_bytes)
    elif not stream_in_place(
        create_sink(), *source_args, CHANGE_SEQ, batch_bytes, deliveries
    ):
        backfill(changes_df, create_sink, deliveries, CHANGE_SEQ, batch_bytes)
    return list_versions(TableStore(spark, path).load())


@command
def capture_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    releases_per_batch: int = RELEASES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Publish each insert, update and delete of the table stored in ``data_dir``, exactly once.

    Changes are appended to the ``changes`` dataset, with each update as a before image and an after
    image. The job resumes from where it last stopped and exits once caught up, unless a trigger
    ``interval`` such as "1 minute" keeps it polling. Returns all published changes.
    """
    sink = CaptureSink(Store(spark, output_dir), data_dir, checkpoint_dir)
    sink.start(
        read_releases(spark, data_dir, releases_per_batch), interval
    ).awaitTermination()
    return sink.changes()


@job
def stream_current_replica(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    deliveries: int = 3,
) -> DataFrame:
    """Maintain a replica of the current employee rows from changes that may arrive out of order."""
    path = resolve_output_folder(spark, output_dir)
    table = read_versioned(spark, data_dir, "employee")
    feed_path = table_path(data_dir, "employee_changes")
    schema = schema_of("employee_changes")

    def create_sink() -> ReplicaSink:
        return ReplicaSink(Store(spark, path), table)

    sink = catch_up(create_sink, feed_path, schema, inbox, batch_bytes, deliveries)
    return sink.copy.rows().withColumnRenamed(CHANGED_AT, "updated_at")


@job
def stream_feed_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    deliveries: int = 3,
    state_partitions: int = 8,
) -> DataFrame:
    """Write each change exactly once to the change log or quarantine, and return its verdict.

    ``state_partitions`` cannot change after the first run; allow one per hundred million changes.
    """
    path = resolve_output_folder(spark, output_dir)
    feed_path = table_path(data_dir, "employee_changes")
    schema = schema_of("employee_changes")

    def create_sink() -> ValidationSink:
        return ValidationSink(
            Store(spark, path), EMPLOYEE_SPEC, schema, state_partitions
        )

    store = catch_up(
        create_sink, feed_path, schema, inbox, batch_bytes, deliveries
    ).store
    processed_df = union_all([store.read(CHANGE_LOG), store.read(QUARANTINE)])
    verdict = F.coalesce(REASON, F.lit("accepted")).alias("verdict")
    return processed_df.select(CHANGE_SEQ, *EMPLOYEE_SPEC.key, OP, verdict)


@job
def stream_mass_change_alarm(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    deliveries: int = 3,
    one_in: int = 25,
) -> DataFrame:
    """Raise an alarm for each minute in which an unusually large fraction of employees changes."""
    path = resolve_output_folder(spark, output_dir)
    feed_path = table_path(data_dir, "employee_changes")
    schema = schema_of("employee_changes")
    min_keys = (
        read_versioned(spark, data_dir, "employee").current.count() + one_in - 1
    ) // one_in

    def create_sink() -> MassChangeAlarmSink:
        return MassChangeAlarmSink(Store(spark, path), EMPLOYEE_SPEC.key, min_keys)

    return catch_up(
        create_sink, feed_path, schema, inbox, batch_bytes, deliveries
    ).store.read(ALARMS)
