"""Ingest a raw change stream exactly once, quarantining rows that violate constraints."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from erstwhile.columns import CHANGE_SEQ, REASON
from erstwhile.operators import feed
from erstwhile.operators.constraints import get_valid_rows, refused
from erstwhile.sources.store import Store
from erstwhile.sources.workspace import checkpoint
from erstwhile.spec import TableSpec
from erstwhile.streaming.sink import StoreSink

CHANGE_LOG = "change_log"
QUARANTINE = "quarantine"

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class ValidationSink(StoreSink):
    """Writes each change exactly once: to ``change_log``, or to ``quarantine`` with a ``reason``.

    Duplicates are dropped however late they arrive, so there is no watermark and the state store
    retains every sequence number. State is kept on disk in RocksDB unless the session overrides it.

    ``state_partitions`` defaults to the session's shuffle partitions. It cannot change after the
    stream first starts, so size it for the feed's eventual volume.
    """

    def __init__(
        self,
        store: Store,
        spec: TableSpec,
        schema: StructType,
        state_partitions: int | None = None,
    ) -> None:
        super().__init__(store)
        self._spec = spec
        self._state_partitions = state_partitions
        if not store.release:
            with_reason = StructType(
                [*schema.fields, StructField(REASON, StringType())]
            )
            store.publish(
                {CHANGE_LOG: self._blank(schema), QUARANTINE: self._blank(with_reason)}
            )

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        spark = self.store.spark
        settings = {
            name: spark.conf.get(name, value)
            for name, value in _ROCKSDB_STATE_SETTINGS.items()
        }
        if self._state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self._state_partitions)
        with _override_settings(spark, settings):
            return super().start(stream, interval)

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.dropDuplicates([CHANGE_SEQ]).withColumn(
            REASON, feed.invalid(self._spec)
        )

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Spark commits state as a batch is read, so materialize it exactly once, even if skipped.
        super().process_batch(checkpoint(batch), batch_id)

    def absorb(self, batch: DataFrame, progress: Mapping[str, Any]) -> None:
        outputs = {
            CHANGE_LOG: self.store.extended(CHANGE_LOG, get_valid_rows(batch)),
            QUARANTINE: self.store.extended(QUARANTINE, refused(batch)),
        }
        self.store.publish(outputs, progress)


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A stream started in the block keeps its own copy."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
