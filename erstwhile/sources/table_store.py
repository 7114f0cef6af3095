"""Save and load versioned tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erstwhile.columns import VALID_TO
from erstwhile.operators.clustering import BLOCK_NO, NUM_BLOCKS
from erstwhile.operators.rows import union_all
from erstwhile.sources.dataset import Dataset
from erstwhile.sources.files import FileSystem
from erstwhile.sources.layouts import BLOCK, END_PARTITION, Layout
from erstwhile.sources.store import Store
from erstwhile.spec import TableSpec
from erstwhile.table import CURRENT, HISTORY, VersionedTable

# Side output that has the table's key and is bucketed the same way as the current rows.
DELETIONS = "deletions"

# Regex that extracts the partition name from a file path, for each partition grain.
_PARTITION_NAME_PATTERNS = {
    "year": rf"/{END_PARTITION}=(\d+)-[^/]*/[^/]*$",
    "month": rf"/{END_PARTITION}=(\d+-\d+)-[^/]*/[^/]*$",
    BLOCK: rf"/({BLOCK_NO}=\d+)/[^/]*$",
}
_ALL_PARTITIONS = "all"
_CODEC_SUFFIX_PATTERN = r"\.(zstd|snappy|gz|lz4|lz4raw|lzo|br)\.parquet$"


class TableStore(Store):
    """A store for a single versioned table.

    If ``history_path`` is set, history is written there. It must be dedicated to this table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        history_path: str | None = None,
        release: int | None = None,
    ) -> None:
        super().__init__(spark, path, release)
        history_root = history_path and FileSystem(spark, history_path).root
        self._history_path = history_root or self.notes.get("history_path")

    def load(self) -> VersionedTable:
        current = self.dataset(CURRENT)
        history = self.dataset(HISTORY)
        spec = TableSpec.from_dict(self.notes["spec"])
        return VersionedTable(spec, current, history, self.notes["versioned"])

    def save(
        self,
        table: VersionedTable,
        notes: Mapping[str, Any] | None = None,
        **side_outputs: DataFrame | Dataset,
    ) -> VersionedTable:
        """Atomically publish current rows, history and side outputs, and return the stored table.

        The first save writes the full table. Later saves write only data not yet in this store,
        so their cost does not grow with history. Save ``table.copy()`` to compact the folders
        left by many small writes.
        """
        table_metadata = {
            "spec": table.spec.to_dict(),
            "versioned": table.versioned,
            "history_path": self._history_path,
        }
        datasets = {
            CURRENT: table.current_data,
            HISTORY: table.history_data,
            **side_outputs,
        }
        self.publish(
            datasets, {**(notes or {}), **table_metadata}, self._layouts(table.spec)
        )
        return self.load()

    def stage(self, table: VersionedTable) -> VersionedTable:
        """Write a table without publishing it, so it can be validated before saving."""
        datasets = {CURRENT: table.current_data, HISTORY: table.history_data}
        written = self.write_all(datasets, self._layouts(table.spec))
        return replace(
            table, current_data=written[CURRENT], history_data=written[HISTORY]
        )

    def reorganized(
        self, table: VersionedTable, blocks: int = NUM_BLOCKS
    ) -> VersionedTable:
        """Stage the table with its full history reclustered into equal-sized ``blocks``.

        History is normally written in period-end order, which only helps queries on recent times.
        After clustering, each block and row group covers a narrow range of key, period start and
        period end, so queries on early times and key lookups also benefit from data skipping.
        Later writes append as usual.
        """
        layout = replace(self._layouts(table.spec)[HISTORY], grain=None, blocks=blocks)
        return self.stage(
            replace(table, history_data=self.write(HISTORY, table.history, layout))
        )

    def drop(self, name: str) -> None:
        """Drop a dataset. Current and history data cannot be dropped while versioning is on."""
        if name in (CURRENT, HISTORY) and self.notes.get("versioned"):
            self.load().require_versioning(f"drop the {name} table", on=False)
        super().drop(name)

    def storage(self, name: str) -> DataFrame:
        """Return the row count, file count, size in bytes and codec per partition of a dataset.

        Unpartitioned data is reported as partition ``all``, which is included even when empty for
        every dataset except history. Statistics are read from the files without decoding any
        data columns.
        """
        dataset = self.dataset(name)
        dfs = [
            self._file_sizes(dataset, grain)
            for grain in (None, *_PARTITION_NAME_PATTERNS)
        ]
        if name != HISTORY:
            dfs.append(
                self.spark.range(1).select(
                    F.lit(_ALL_PARTITIONS).alias("partition_name")
                )
            )
        codec = F.regexp_extract("file_path", _CODEC_SUFFIX_PATTERN, 1)
        codecs = F.sort_array(
            F.collect_set(F.when(codec == "", "unknown").otherwise(codec))
        )
        stats_df = (
            union_all(dfs)
            .groupBy("partition_name")
            .agg(
                F.sum("count").alias("row_count"),
                F.count("file_path").alias("file_count"),
                F.sum("file_size").alias("stored_bytes"),
                F.array_join(codecs, ",").alias("compression_name"),
            )
        )
        return stats_df.fillna(0)

    def _locations(self) -> list[str]:
        return super()._locations() + (
            [self._history_path] if self._history_path else []
        )

    def _layouts(self, spec: TableSpec) -> dict[str, Layout]:
        history_path = self._history_path or f"{self.path}/{HISTORY}"
        key_options = {"key": spec.key, "key_filters": spec.key_filters}
        current = Layout(
            f"{self.path}/{CURRENT}", spec.key, buckets=spec.buckets, **key_options
        )
        return {
            CURRENT: current,
            DELETIONS: replace(
                current, location=f"{self.path}/{DELETIONS}", key_filters=False
            ),
            HISTORY: Layout(
                history_path, (*spec.key, VALID_TO), spec.history_grain, **key_options
            ),
        }

    def _file_sizes(self, dataset: Dataset, grain: str | None) -> DataFrame:
        paths = [folder.path for folder in dataset.folders if folder.grain == grain]
        partition_name = (
            F.regexp_extract("file_path", _PARTITION_NAME_PATTERNS[grain], 1)
            if grain
            else F.lit(_ALL_PARTITIONS)
        )
        return (
            self.spark.read.schema(dataset.schema)
            .parquet(*paths, recursiveFileLookup=True)
            .groupBy("_metadata.file_path", "_metadata.file_size")
            .count()
            .withColumn("partition_name", partition_name)
        )
