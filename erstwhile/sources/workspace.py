"""Persist intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from erstwhile.errors import StoreError
from erstwhile.sources.files import unique_name

CHECKPOINT_SETTING = "spark.checkpoint.dir"
COMPRESSION = "zstd"

_MAX_CONCURRENT_ACTIONS = 8

Result = TypeVar("Result")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Where it is unset, a local session falls back on a temporary folder. A cluster does not,
    because its executors could not see one another's files.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise StoreError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="erstwhile-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, path: str | None = None) -> str:
    """Return ``path`` if given, otherwise a new folder path in shared storage."""
    return path or f"{get_shared_folder(spark)}/{unique_name('erstwhile-')}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` so multiple consumers can reuse it without recomputation."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to a new Parquet table and read it back.

    Later writes to the source do not affect the result. Unlike a checkpoint, the table gives the
    optimizer accurate size statistics and supports column pruning.
    """
    path = resolve_output_folder(df.sparkSession, path)
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently in the caller's job group and scheduler pool."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
