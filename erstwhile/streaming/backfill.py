"""Run a streaming job in bounded batches over an inbox folder or a stored table."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from erstwhile.operators.hot_keys import constant_array_literal
from erstwhile.sources.files import FileSystem, unique_name
from erstwhile.sources.workspace import COMPRESSION
from erstwhile.streaming.sink import StoreSink

BATCH_BYTES = 64 << 30

_DELIVERY = "delivery"
_FILE = "_file"
_UNLIMITED_FILE_AGE = "36500d"
_GLOB_ESCAPE_PATTERN = re.compile(r"(?=[\\*?,\[\]{}])")

Sink = TypeVar("Sink", bound=StoreSink)


def read_inbox(
    spark: SparkSession, inbox: str, schema: StructType, **options: str
) -> DataFrame:
    """Read Parquet files under ``inbox`` recursively as a stream.

    ``options`` are passed to Spark's file source; ``maxBytesPerTrigger`` limits the batch size.
    """
    reader = spark.readStream.schema(schema).options(**options)
    return reader.parquet(inbox, recursiveFileLookup=True)


def drain_inbox(
    sink: Sink, inbox: str, schema: StructType, batch_bytes: int = BATCH_BYTES
) -> Sink:
    """Stream all unprocessed files in ``inbox`` to the sink and return the sink.

    Each batch reads the oldest files up to ``batch_bytes``, but always at least one file.
    """
    stream_df = read_inbox(
        sink.store.spark, inbox, schema, maxBytesPerTrigger=str(batch_bytes)
    )
    sink.start(stream_df).awaitTermination()
    return sink


def backfill(
    df: DataFrame,
    sink_factory: Callable[[], Sink],
    deliveries: int,
    order_col: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> Sink:
    """Stream all rows of ``df`` unchanged to a sink and return the sink.

    Use this for a stored table whose files are too large or too out of order for ``drain_inbox``.
    The rows are written once, split randomly or by ascending ranges of ``order_col`` into
    ``deliveries`` partitions, or more if ``batch_bytes`` requires it. Each partition is moved to
    the job's inbox, then the sink is reopened from its store and run until it has caught up.
    Calling this again after a failure resumes with the remaining partitions.
    """
    sink = sink_factory()
    spark = df.sparkSession
    root = sink.store.path
    fs = FileSystem(spark, root)
    outbox = f"{root}/outbox"
    inbox = f"{root}/inbox"

    def resume_stream() -> Sink:
        resumed_sink = sink_factory()
        resumed_sink.start(read_inbox(spark, inbox, df.schema)).awaitTermination()
        return resumed_sink

    if fs.exists(outbox):
        sink = resume_stream()
    else:
        staging_dir = f"{root}/{unique_name('_outbox-')}"
        deliveries = max(deliveries, _stored_bytes(df) // batch_bytes + 1)
        batched_df = df.withColumn(
            _DELIVERY, _delivery_index(df, deliveries, order_col)
        )
        batched_df.write.partitionBy(_DELIVERY).parquet(
            staging_dir, compression=COMPRESSION
        )
        fs.make_folder(inbox)
        fs.move(staging_dir, outbox)
    for index in sorted(int(name.partition("=")[2]) for name in fs.names(outbox)):
        fs.move(f"{outbox}/{_DELIVERY}={index}", f"{inbox}/{index}")
        sink = resume_stream()
    return sink


def catch_up(
    sink_factory: Callable[[], Sink],
    table_path: str,
    schema: StructType,
    inbox: str | None,
    batch_bytes: int,
    deliveries: int,
) -> Sink:
    """Run an order-independent job over ``inbox`` if given, otherwise over ``table_path``.

    A table with at least ``deliveries`` files (and at least two) is streamed in place.
    """
    sink = sink_factory()
    if inbox:
        return drain_inbox(sink, inbox, schema, batch_bytes)
    df = sink.store.spark.read.schema(schema).parquet(table_path)
    if len(df.inputFiles()) < max(deliveries, 2):
        return backfill(df, sink_factory, deliveries, batch_bytes=batch_bytes)
    return drain_inbox(
        sink, table_path, schema, min(batch_bytes, _stored_bytes(df) // deliveries)
    )


def with_source_file(df: DataFrame) -> DataFrame:
    """Add each row's source file name and size to a table scan, for ``stream_in_place``."""
    return df.withColumn(_FILE, F.struct("_metadata.file_name", "_metadata.file_size"))


def stream_in_place(
    sink: StoreSink,
    table_path: str,
    schema: StructType,
    source_df: DataFrame,
    order_col: str,
    batch_bytes: int = BATCH_BYTES,
    deliveries: int = 1,
) -> bool:
    """Stream a sorted table's files to the sink by ascending ``order_col``, without copying them.

    ``source_df`` holds the table's rows with ``order_col`` and the metadata added by
    ``with_source_file``. Spark's file source orders files by modification time, so it is given one
    batch of files at a time. Files with overlapping ranges go in the same batch. If that yields
    too few batches or one larger than ``batch_bytes``, nothing is processed and ``False`` is
    returned. Calling this again after a failure resumes with the same batch plan.
    """
    spark, root = sink.store.spark, sink.store.path
    fs = FileSystem(spark, root)
    plan_path = f"{root}/_deliveries.json"
    if not fs.exists(plan_path):
        is_eligible = (
            not sink.batches_done and len(source_df.inputFiles()) >= deliveries
        )
        groups = _group_overlapping_files(source_df, order_col) if is_eligible else []
        if len(groups) < deliveries or any(size > batch_bytes for _, size in groups):
            return False
        max_bytes = min(batch_bytes, sum(size for _, size in groups) // deliveries)
        fs.create_text(plan_path, json.dumps(_batch_file_groups(groups, max_bytes)))
    for file_names in json.loads(fs.read_text(plan_path))[sink.batches_done :]:
        glob = (
            "{"
            + ",".join(_GLOB_ESCAPE_PATTERN.sub(r"\\", name) for name in file_names)
            + "}"
        )
        stream_df = read_inbox(
            spark,
            table_path,
            schema,
            pathGlobFilter=glob,
            maxFileAge=_UNLIMITED_FILE_AGE,
        )
        sink.start(stream_df).awaitTermination()
    return True


def _group_overlapping_files(
    source_df: DataFrame, order_col: str
) -> list[tuple[list[str], int]]:
    """Return file names and total size for each group of overlapping ranges, in ascending order."""
    ranges_df = source_df.groupBy(_FILE).agg(
        F.min(order_col).alias("low"), F.max(order_col).alias("high")
    )
    ranges_df = ranges_df.groupBy(f"{_FILE}.file_name").agg(
        F.min("low").alias("low"), F.max("high"), F.sum(f"{_FILE}.file_size")
    )
    groups, group_max = [], None
    for name, low, high, size in sorted(ranges_df.collect(), key=lambda row: row.low):
        file_names, total_bytes = (
            groups.pop() if groups and low <= group_max else ([], 0)
        )
        group_max = max(group_max, high) if file_names else high
        file_names.append(name)
        groups.append((file_names, total_bytes + size))
    return groups


def _batch_file_groups(
    groups: list[tuple[list[str], int]], max_bytes: int
) -> list[list[str]]:
    batches, remaining_bytes = [], 0
    for file_names, size in groups:
        if size > remaining_bytes:
            batches.append([])
            remaining_bytes = max_bytes
        batches[-1] += file_names
        remaining_bytes -= size
    return batches


def _stored_bytes(df: DataFrame) -> int:
    paths = df.inputFiles()
    return FileSystem(df.sparkSession, paths[0]).total_size(paths) if paths else 0


def _delivery_index(df: DataFrame, deliveries: int, order_col: str | None) -> Column:
    if order_col is None:
        return F.floor(F.rand(seed=0) * deliveries)
    quantiles = df.approxQuantile(
        order_col, [n / deliveries for n in range(1, deliveries)], 1e-4
    )
    boundaries = constant_array_literal([[int(quantile) for quantile in quantiles]])[0]
    return F.size(F.filter(boundaries, lambda boundary: boundary < F.col(order_col)))
