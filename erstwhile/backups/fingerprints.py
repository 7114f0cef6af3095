"""Row counts and checksums for validating a copy against its source."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from erstwhile.functions.checksums import checksum, row_crc
from erstwhile.functions.logic import all_matching_labels
from erstwhile.operators.constraints import has_null_key
from erstwhile.sources.workspace import COMPRESSION


class Fingerprint(NamedTuple):
    row_count: int
    checksum: int


def fingerprint(df: DataFrame) -> Fingerprint:
    return Fingerprint(*map(int, _with_crc(df).agg(*_fingerprint_aggregates()).first()))


def write_with_fingerprint(df: DataFrame, path: str) -> Fingerprint:
    """Write ``df`` as compressed Parquet to a new directory and fingerprint it in the same pass."""
    observation = Observation()
    observed_df = (
        _with_crc(df).observe(observation, *_fingerprint_aggregates()).drop("_crc")
    )
    observed_df.write.parquet(path, compression=COMPRESSION)
    return Fingerprint(**{name: int(value) for name, value in observation.get.items()})


def find_fingerprint_errors(df: DataFrame, expected: Fingerprint) -> DataFrame:
    """Return a ``problem`` row for each ``row_count`` or ``checksum`` mismatch; empty if valid."""
    problems = all_matching_labels(
        {
            name: F.col(name) != F.lit(str(value)).cast("decimal(38,0)")
            for name, value in expected._asdict().items()
        }
    )
    actual = _with_crc(df).agg(*_fingerprint_aggregates())
    return actual.select(
        F.explode(problems).alias("problem"), F.lit(1).alias("occurrences")
    )


def key_errors(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count the ``occurrences`` of ``null_key`` and ``repeated_key`` errors; empty if valid."""
    key_counts = df.groupBy(*key).agg(F.count("*").alias("_rows"))
    problem = F.when(has_null_key(key), "null_key").otherwise("repeated_key")
    return (
        key_counts.filter(has_null_key(key) | (F.col("_rows") > 1))
        .groupBy(problem.alias("problem"))
        .agg(
            F.sum(F.when(has_null_key(key), F.col("_rows")).otherwise(1)).alias(
                "occurrences"
            )
        )
    )


def restore_errors(
    df: DataFrame, key: Sequence[str], expected: Fingerprint
) -> DataFrame:
    """Validate a restored table's primary key, row count and checksum, returning only errors."""
    return key_errors(df, key).union(find_fingerprint_errors(df, expected))


def _with_crc(df: DataFrame) -> DataFrame:
    return df.withColumn("_crc", row_crc(df.schema))


def _fingerprint_aggregates() -> list[Column]:
    return [F.count("*").alias("row_count"), checksum(F.col("_crc")).alias("checksum")]
