"""Bloom filter pre-filtering to avoid shuffling rows that cannot match.

The filter is stored as a table of bounded size and broadcast. It has no false negatives. The false
positive rate grows with the number of values, to about 1 in 200 at ten million. False positives
slow down the exact step that follows but never affect correctness.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erstwhile.functions.logic import any_of, holds
from erstwhile.sources.workspace import checkpoint

# The high bits of a hash select a block; the low bits select one bit in each of the block's words.
_BLOCK_BITS = 19
_WORD_COLUMNS = [f"_sieve_word{index}" for index in range(4)]

_BLOCK = "_sieve_block"
_HASH = "_sieve_hash"


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter over 64-bit row hashes."""

    _hashed: Column
    _blocks: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, hash_expr: Column) -> BloomFilter:
        """Build the filter in one scan. ``hash_expr`` must be a non-null long, e.g. ``xxhash64``."""
        word_aggs = [F.bit_or(mask).alias(name) for name, mask in _bits().items()]
        blocks_df = (
            rows.select(hash_expr.alias(_HASH))
            .groupBy(_block().alias(_BLOCK))
            .agg(*word_aggs)
        )
        return cls(hash_expr, checkpoint(blocks_df))

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches.

        Each output re-evaluates ``rows``, so the input must be deterministic.
        """
        hashed_df = rows.withColumn(_HASH, self._hashed).withColumn(_BLOCK, _block())
        probed_df = hashed_df.join(F.broadcast(self._blocks), _BLOCK, "left")
        is_absent = any_of(
            ~holds(F.col(name).bitwiseAND(mask) != 0) for name, mask in _bits().items()
        )
        candidates_df, unmatched_df = (
            probed_df.filter(p).drop(_HASH, _BLOCK, *_WORD_COLUMNS)
            for p in (~is_absent, is_absent)
        )
        return candidates_df, unmatched_df


def _block() -> Column:
    return F.shiftrightunsigned(_HASH, 64 - _BLOCK_BITS)


def _bits() -> dict[str, Column]:
    bit_offsets = (
        F.shiftright(_HASH, 6 * n).bitwiseAND(63).cast("int")
        for n in range(len(_WORD_COLUMNS))
    )
    one = F.lit(1).cast("long")
    return {
        name: F.call_function("shiftleft", one, offset)
        for name, offset in zip(_WORD_COLUMNS, bit_offsets)
    }
