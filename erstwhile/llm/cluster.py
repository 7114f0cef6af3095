"""Cluster utilities for the operators: shipping code to executors, staging tables and matrix sums."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erstwhile.llm.arrays import from_list_array, to_list_array
from erstwhile.sources.files import FileSystem, unique_name
from erstwhile.sources.workspace import materialize, get_shared_folder

Stage = Callable[[DataFrame], DataFrame]
Batches = Iterator[pa.RecordBatch]

# Schema of the partial matrices that tasks emit for ``sum_partial_matrices``.
MATRIX_ROWS_SCHEMA = "row int, cells array<double>"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 12 << 20
_PACKAGE_DIR = Path(__file__).parents[1]
_PREPARED_CONTEXTS: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_CLEANUP_USERS: weakref.WeakKeyDictionary[SparkSession, list[str]] = (
    weakref.WeakKeyDictionary()
)
_CLEANUP_LOCK = threading.Lock()
_STAGING_AREA: ContextVar[str | None] = ContextVar("staging_area", default=None)


def prepare_workers(spark: SparkSession) -> None:
    """Cap the Arrow batch size, unless already configured, and ship this package to Python workers.

    The package is shipped once per SparkContext, and not at all if it already runs from an archive.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    if spark.sparkContext in _PREPARED_CONTEXTS or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    fs = FileSystem(spark, get_shared_folder(spark))
    path = f"{fs.root}/{unique_name('erstwhile-')}.zip"
    fs.create(path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _PREPARED_CONTEXTS.add(spark.sparkContext)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a model or lookup table. The caller is responsible for bounding its size."""
    prepare_workers(spark)
    return spark.sparkContext.broadcast(value)


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    prepare_workers(rows.sparkSession)
    return rows.mapInArrow(func, schema)


def stage(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to shared storage, where they survive executor loss, and read them back."""
    if path is None and (staging_dir := _STAGING_AREA.get()):
        path = f"{staging_dir}/{unique_name('stage-')}"
    with _eager_shuffle_cleanup(rows.sparkSession):
        return materialize(rows, path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Stage]:
    """Yield a ``stage`` function whose tables are deleted when the context exits."""
    with FileSystem(spark, get_shared_folder(spark)).temporary_folder() as folder:
        yield lambda rows: stage(rows, f"{folder}/{unique_name('stage-')}")


@contextmanager
def staging_area(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all tables that operators staged on this thread within the context.

    Operator results and fitted models read from those tables, so write or save them before exiting.
    """
    with FileSystem(spark, get_shared_folder(spark)).temporary_folder() as folder:
        token = _STAGING_AREA.set(folder)
        try:
            yield
        finally:
            _STAGING_AREA.reset(token)


def num_partitions_for(num_items: int, items_per_partition: int) -> int:
    """Return the number of partitions needed for ``num_items`` items, with a minimum of one."""
    return max(1, -(-num_items // items_per_partition))


def to_matrix_rows(matrix: np.ndarray) -> pa.RecordBatch:
    """Convert the non-zero rows of a matrix to a record batch with ``MATRIX_ROWS_SCHEMA``."""
    rows = np.flatnonzero(matrix.any(axis=1))
    offsets = np.arange(len(rows) + 1) * matrix.shape[1]
    cells = to_list_array(offsets, matrix[rows].astype(np.float64).ravel())
    return pa.record_batch({"row": rows.astype(np.int32), "cells": cells})


def sum_partial_matrices(partials: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Sum the per-task partial matrices on the cluster and collect only the total to the driver."""
    sums = F.array(*[F.sum(F.col("cells")[i]) for i in range(shape[1])])
    with _eager_shuffle_cleanup(partials.sparkSession):
        total = partials.groupBy("row").agg(sums.alias("cells")).toArrow()
    matrix = np.zeros(shape)
    matrix[total["row"].to_numpy()] = from_list_array(total["cells"])[1].reshape(
        -1, shape[1]
    )
    return matrix


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when their query ends, not at a later garbage collection.

    When threads overlap, the last one to exit restores the original config value.
    """
    with _CLEANUP_LOCK:
        previous_values = _CLEANUP_USERS.setdefault(spark, [])
        previous_values.append(spark.conf.get(_SHUFFLE_CLEANUP_CONF))
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _CLEANUP_LOCK:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_values.pop())
