"""Integer sets stored in DataFrames as run-length encoded bitmaps.

A bitmap is split into 64-bit words. Each row holds the ``bits`` shared by all words from
``first_word`` through ``last_word``; empty words are not stored. A million consecutive integers can
fit in one row, and even a sparse set never has more rows than values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erstwhile.functions.logic import holds
from erstwhile.operators.joins import splittable_join

_WORD_BITS = 6

# Runs never cross a page of 2**14 words, which bounds how much one task sorts or explodes.
_PAGE_BITS = 14


def build_bitmap(df: DataFrame, column: str) -> DataFrame:
    """Build a bitmap of the non-null values in ``column``."""
    return _run_length_encode(
        df.dropna(subset=column).select(_word(column), _bit_mask(column).alias("bits"))
    )


def compact_bitmaps(bitmaps: DataFrame) -> DataFrame:
    """Merge the rows of several bitmaps into a single bitmap of their union."""
    return _run_length_encode(_explode_words(bitmaps))


def with_membership(
    df: DataFrame,
    column: str,
    bitmaps: DataFrame,
    output_column: str,
    min_value: int | None = None,
) -> DataFrame:
    """Add a boolean ``output_column`` indicating whether ``column`` is in any of the bitmaps.

    Pass the column's ``min_value``, if known, to skip reading the runs below it.
    """
    if min_value is not None:
        bitmaps = bitmaps.filter(F.col("last_word") >= min_value >> _WORD_BITS)
    words = _merge_words(_explode_words(bitmaps)).withColumnRenamed("bits", "_bits")
    joined = splittable_join(df.select("*", _word(column)), words, ["_word"], "left")
    is_member = holds(F.col("_bits").bitwiseAND(_bit_mask(column)) != 0)
    return joined.select(*df.columns, is_member.alias(output_column))


def _word(column: str) -> Column:
    return F.shiftright(F.col(column).cast("long"), _WORD_BITS).alias("_word")


def _bit_mask(column: str) -> Column:
    bit_offset = F.pmod(column, F.lit(1 << _WORD_BITS)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_offset)


def _explode_words(bitmaps: DataFrame) -> DataFrame:
    return bitmaps.select(
        F.explode(F.sequence("first_word", "last_word")).alias("_word"), "bits"
    )


def _merge_words(words: DataFrame) -> DataFrame:
    return words.groupBy("_word").agg(F.bit_or("bits").alias("bits"))


def _run_length_encode(words: DataFrame) -> DataFrame:
    """Collapse consecutive words with equal bits into runs, using gaps-and-islands grouping."""
    paged = _merge_words(words).withColumn("_page", F.shiftright("_word", _PAGE_BITS))
    rank = F.row_number().over(Window.partitionBy("_page", "bits").orderBy("_word"))
    return (
        paged.repartition("_page")
        .withColumn("_run", F.col("_word") - rank)
        .groupBy("_page", "bits", "_run")
        .agg(F.min("_word").alias("first_word"), F.max("_word").alias("last_word"))
        .select("first_word", "last_word", "bits")
        .sortWithinPartitions("first_word")
    )
