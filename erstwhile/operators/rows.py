"""DataFrame helpers for keyed rows. Aggregation is done map-side before any shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from erstwhile.functions.logic import to_comparable, has_map


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty."""
    return spark.createDataFrame([], schema).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(label_col: str, dfs: Mapping[Any, DataFrame]) -> DataFrame:
    """Union ``dfs``, prepending a ``label_col`` column with each DataFrame's key in the mapping."""
    return union_all(
        df.select(F.lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def group_by_value(
    df: DataFrame, columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Apply ``groupBy(columns).agg(aggregates)`` to columns of any type, including maps.

    Spark's native grouping by a map can turn its null values into zeros, so maps are grouped by
    their sorted entries and the first original map in each group is kept.
    """
    map_cols = [name for name in columns if has_map(df.schema[name].dataType)]
    entry_exprs = {
        f"_{n}_entries": to_comparable(F.col(n), df.schema[n].dataType)
        for n in map_cols
    }
    grouped = df.withColumns(entry_exprs).groupBy(
        *[n for n in columns if n not in map_cols], *entry_exprs
    )
    agg_df = grouped.agg(
        F.lit(0).alias("_any"), *[F.first(n).alias(n) for n in map_cols], *aggregates
    )
    return agg_df.select(*columns, *agg_df.drop(*columns, *entry_exprs, "_any").columns)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Deduplicate rows with columns of any type, including maps."""
    return group_by_value(df, df.columns) if has_map(df.schema) else df.distinct()


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row for each key according to ``order_by``, with nulls sorted first."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by))
    return df.groupBy(*keys).agg(latest.alias("_latest")).select(*keys, "_latest.*")


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the non-null keys that occur more than once, with their count in ``occurrences``."""
    counts_df = (
        df.select(*keys).dropna().groupBy(*keys).agg(F.count("*").alias("occurrences"))
    )
    return counts_df.filter(F.col("occurrences") > 1)


def collect_examples(df: DataFrame, limit: int = 1) -> list[Row]:
    """Collect up to ``limit`` rows from a DataFrame that is expected to be empty.

    This scans all partitions at once, whereas ``take`` would scan a few at a time.
    """
    return df.limit(limit).agg(F.collect_list(F.struct("*"))).first()[0]


def top_n_ranked(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows with a leading ``place`` rank, computed after the limit."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(row_number.alias("place"), "*")


def generate_rows(spark: SparkSession, num_rows: int, **columns: Column) -> DataFrame:
    """Generate ``num_rows`` rows with a 1-based ``row_no`` and extra ``columns`` such as a UUID."""
    return spark.range(1, num_rows + 1).toDF("row_no").withColumns(columns)
