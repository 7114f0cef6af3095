"""Base sink for writing a stream to a store with exactly-once semantics."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from erstwhile.errors import StoreError
from erstwhile.sources.dataset import Dataset
from erstwhile.sources.files import FileSystem
from erstwhile.sources.store import Store

_LAST_BATCH = "last_batch"


class StoreSink(ABC):
    """A streaming job that publishes each micro-batch as one release of a store.

    Each release records its batch ID. When Spark replays a batch after a failure, it is skipped
    if already published and reprocessed otherwise, so no data is lost or duplicated.
    The stream's checkpoint is kept in the store, next to its data, unless ``checkpoint_dir`` is set.
    """

    def __init__(self, store: Store, checkpoint_dir: str | None = None) -> None:
        self.store = store
        self._checkpoint_dir = checkpoint_dir or f"{store.path}/checkpoint"

    @property
    def batches_done(self) -> int:
        return self.store.notes.get(_LAST_BATCH, -1) + 1

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply streaming transformations before ``foreachBatch``. A no-op by default."""
        return stream

    @abstractmethod
    def absorb(self, batch: DataFrame, progress: Mapping[str, Any]) -> None:
        """Process one micro-batch and publish the result, with ``progress`` as its notes."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or keep triggering at ``interval`` if given."""
        spark = self.store.spark
        location = self._checkpoint_dir
        if _LAST_BATCH in self.store.notes and not FileSystem(spark, location).exists(
            location
        ):
            raise StoreError(
                f"{location} is gone, so new batches cannot be told from old ones"
            )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(stream)
            .writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", location)
            .trigger(**trigger)
            .start()
        )

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id >= self.batches_done:
            self.absorb(batch, {_LAST_BATCH: batch_id})

    def _blank(self, schema: StructType | str) -> Dataset:
        """Return an empty dataset, used to make a new store readable before its first batch."""
        struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return Dataset(self.store.spark, struct_type)
