"""Table replicas that accept out-of-order writes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erstwhile.columns import CHANGE_SEQ, CHANGED_AT, DELETE, INSERT, OP, VALID_FROM
from erstwhile.operators.feed import filter_valid_changes
from erstwhile.operators.rows import latest_per_key
from erstwhile.sources.dataset import Dataset
from erstwhile.sources.store import Store
from erstwhile.streaming.sink import StoreSink
from erstwhile.table import VersionedTable

COPY = "copy"


@dataclass(frozen=True)
class KeyedCopy:
    """A store's ``copy`` dataset, with last-write-wins semantics per key, ordered by ``order``.

    An upsert appends only its own rows, and the dataset is compacted into one folder once it has
    ``max_folders``. Deletes are kept as tombstones so that an older upsert cannot restore a row.
    """

    store: Store
    key: Sequence[str]
    order: Sequence[str]
    max_folders: int = 16

    def upserted(self, changes: DataFrame) -> Dataset:
        """Return the dataset with ``changes`` upserted, ready to be published."""
        stored = self.store.dataset(COPY)
        if len(stored.folders) < self.max_folders:
            return stored.append(self._winners(changes.select(*stored.schema.names)))
        return stored.emptied().append(self._winners(stored.append(changes).rows))

    def rows(self) -> DataFrame:
        return self._winners(self.store.read(COPY)).filter(F.col(OP) != DELETE).drop(OP)

    def _winners(self, changes: DataFrame) -> DataFrame:
        return latest_per_key(changes, self.key, self.order)


class ReplicaSink(StoreSink):
    """Maintains a replica of a table's current rows from changes arriving in any order."""

    def __init__(self, store: Store, table: VersionedTable) -> None:
        super().__init__(store)
        self.copy = KeyedCopy(store, table.key, [CHANGED_AT, CHANGE_SEQ])
        if not store.release:
            initial_snapshot = table.current.select(
                *table.key,
                *table.data_columns,
                F.col(VALID_FROM).alias(CHANGED_AT),
                F.lit(None).cast("long").alias(CHANGE_SEQ),
                F.lit(INSERT).alias(OP),
            )
            store.publish({COPY: initial_snapshot})

    def transform(self, stream: DataFrame) -> DataFrame:
        return filter_valid_changes(stream, self.copy.key)

    def absorb(self, batch: DataFrame, progress: Mapping[str, Any]) -> None:
        self.store.publish({COPY: self.copy.upserted(batch)}, progress)
