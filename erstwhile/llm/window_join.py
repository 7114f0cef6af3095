"""Prefix-filtered shuffle join, for benchmarks that are too large to broadcast.

Windows, their shingles' corpus frequencies and their prefixes are all distributed DataFrames. The
corpus is scanned twice regardless of benchmark size: once to count shingles, and once to emit the
context around each prefix token for the join. Both scans first apply a fixed-size Bloom filter to
their shingles, so most of the text is never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erstwhile.llm.arrays import (
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    to_list_array,
)
from erstwhile.llm.cluster import Batches, Stage, map_batches, share
from erstwhile.llm.documents import DOCUMENT_KEY_TYPE, document_key, text_bytes
from erstwhile.llm.texts import ALPHANUMERIC, Texts, Words
from erstwhile.operators.joins import splittable_join

# Number of 64-bit cells in the Bloom filter (16 MB in total).
_FILTER_SIZE = 1 << 21
_PROBES_PER_BATCH = 1 << 15

_WINDOW_SCHEMA = "item_id string, words array<binary>, shingles array<bigint>"
_PROBE_SCHEMA = f"""
    document {DOCUMENT_KEY_TYPE}, n_words bigint, shingle bigint, position bigint, first bigint,
    context array<binary>
"""
_PROBE_ARROW_TYPES = {
    "shingle": pa.int64(),
    "position": pa.int64(),
    "first": pa.int64(),
    "context": pa.list_(pa.binary()),
}


def find_matches_by_shuffle_join(
    docs: DataFrame,
    items: DataFrame,
    window_size: int,
    min_containment: float,
    materialize: Stage,
) -> DataFrame:
    """Return rows with a ``document`` and one of ``n_words``, ``hit_words`` or ``item_ids``."""
    item_windows = materialize(_build_windows(items, window_size).distinct())
    prefixes = materialize(
        _build_prefixes(docs, item_windows.drop("item_id").distinct(), min_containment)
    )
    probes = materialize(
        _build_probes(docs, ShingleBloomFilter.of(prefixes), window_size)
    )

    start, length = F.col("start"), F.size("words")
    candidates = splittable_join(probes, prefixes, ["shingle"])
    candidates = candidates.withColumn(
        "start", (F.col("position") - F.col("offset")).cast("int")
    )
    in_bounds = (start >= 0) & (start + length <= F.col("n_words"))
    is_match = F.when(in_bounds, _overlap() >= F.col("required"))
    matches = materialize(
        candidates.filter(is_match).select("document", "start", "words")
    )

    word_counts = probes.filter(F.col("shingle").isNull()).select("document", "n_words")
    hits = matches.select(
        "document", F.sequence(start, start + length - 1).alias("hit_words")
    )
    matched_items = splittable_join(
        matches.drop("start").distinct(), item_windows, ["words"]
    )
    matched_items = matched_items.select(
        "document", F.array("item_id").alias("item_ids")
    )
    match_details = hits.unionByName(matched_items, allowMissingColumns=True)
    return word_counts.unionByName(match_details, allowMissingColumns=True)


@dataclass(frozen=True)
class ShingleBloomFilter:
    """Single-hash Bloom filter of shingles. Allows false positives but no false negatives."""

    cells: np.ndarray

    @classmethod
    def of(cls, df: DataFrame) -> ShingleBloomFilter:
        cell_index = F.shiftright("shingle", 6).bitwiseAND(_FILTER_SIZE - 1)
        bits = F.expr("bit_or(shiftleft(1L, int(shingle & 63)))")
        indices, bit_masks = df.groupBy(cell_index).agg(bits).toArrow().columns
        cells = np.zeros(_FILTER_SIZE, np.int64)
        cells[indices.to_numpy()] = bit_masks.to_numpy()
        return cls(cells)

    def passing(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and hashes of the bigrams and unigrams that pass the filter."""
        unigrams, bigrams = _hash_shingles(words)
        text_indices = offsets_to_row_indices(words.offsets)
        bigram_starts = np.flatnonzero(text_indices[1:] == text_indices[:-1])
        positions = np.concatenate([bigram_starts, np.arange(len(unigrams))])
        shingles = np.concatenate([bigrams[bigram_starts], unigrams])
        cells = self.cells[(shingles >> 6) & (_FILTER_SIZE - 1)]
        hit_indices = np.flatnonzero((cells >> (shingles & 63)) & 1)
        return positions[hit_indices], shingles[hit_indices]


def _hash_shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the unigram hash (for single-word items) and the bigram hash at each position."""
    unigrams = words.spellings.hashes()
    return unigrams.view(np.int64), (mix64(unigrams) + np.roll(unigrams, -1)).view(
        np.int64
    )


def _build_windows(items: DataFrame, window_size: int) -> DataFrame:
    """Return one row per window of each item, with its ``words`` and ``shingles`` in order."""

    def generate_windows(batches: Batches) -> Batches:
        for batch in batches:
            item_ids = batch["item_id"]
            for texts in Texts.of(batch["text"]).blocks():
                words = texts.words(ALPHANUMERIC)
                item_indices, starts, lengths = words.windows(window_size)
                n_words = np.diff(words.offsets)
                shingles = pa.array(
                    np.where(n_words.repeat(n_words) == 1, *_hash_shingles(words))
                )
                columns = {
                    "item_id": item_ids.take(item_indices),
                    "words": _slices(words.spellings.to_arrow(), starts, lengths),
                    "shingles": _slices(shingles, starts, np.maximum(lengths - 1, 1)),
                }
                yield pa.record_batch(columns)
                item_ids = item_ids[len(texts) :]

    return map_batches(items, generate_windows, _WINDOW_SCHEMA)


def _build_prefixes(
    docs: DataFrame, windows: DataFrame, min_containment: float
) -> DataFrame:
    """Return each window's rarest shingles, with their ``offset`` and the ``required`` overlap.

    A shingle that appears in no document counts toward the prefix length but produces no row.
    """
    size = F.size("shingles").alias("size")
    tokens = windows.select(
        "words", size, F.posexplode("shingles").alias("offset", "shingle")
    )
    tokens = splittable_join(
        tokens,
        _count_corpus_shingles(docs, ShingleBloomFilter.of(tokens)),
        ["shingle"],
        "left",
    )
    rarest_first = Window.partitionBy("words").orderBy(
        F.asc_nulls_first("count"), "offset"
    )
    required = F.greatest(F.ceil(F.col("size") * min_containment - 1e-9), F.lit(1))
    ranked = tokens.withColumns(
        {"rank": F.row_number().over(rarest_first), "required": required}
    )
    prefixes = ranked.filter("rank <= size - required + 1 AND count IS NOT NULL")
    return prefixes.select("shingle", "offset", "words", "required")


def _count_corpus_shingles(
    docs: DataFrame, bloom_filter: ShingleBloomFilter
) -> DataFrame:
    """Return the corpus-wide ``count`` of each ``shingle`` that passes the Bloom filter."""
    broadcast_filter = share(docs.sparkSession, bloom_filter)

    def count_shingles(batches: Batches) -> Batches:
        for batch in batches:
            blocks = Texts.of(batch["text"]).blocks()
            shingles = [
                broadcast_filter.value.passing(texts.words(ALPHANUMERIC))[1]
                for texts in blocks
            ]
            counts = pa.chunked_array(shingles).value_counts().flatten()
            yield pa.record_batch(counts, names=["shingle", "count"])

    counts = map_batches(
        docs.select(text_bytes()), count_shingles, "shingle bigint, count bigint"
    )
    return counts.groupBy("shingle").agg(F.sum("count").alias("count"))


def _build_probes(
    docs: DataFrame, bloom_filter: ShingleBloomFilter, window_size: int
) -> DataFrame:
    """Return a null-``shingle`` row per document, plus a row per shingle that passes the filter.

    ``context`` holds the words a window containing the shingle could cover, starting at ``first``.
    """
    broadcast_filter = share(docs.sparkSession, bloom_filter)

    def generate_block_probes(doc_keys: pa.Array, words: Words) -> Batches:
        n_words = np.diff(words.offsets)
        tokens = words.spellings.to_arrow()
        nulls = {
            name: pa.nulls(len(n_words), dtype)
            for name, dtype in _PROBE_ARROW_TYPES.items()
        }
        yield pa.record_batch({"document": doc_keys, "n_words": n_words, **nulls})
        block_positions, shingles = broadcast_filter.value.passing(words)
        for chunk_start in range(0, len(block_positions), _PROBES_PER_BATCH):
            chunk = slice(chunk_start, chunk_start + _PROBES_PER_BATCH)
            doc_indices = (
                np.searchsorted(words.offsets, block_positions[chunk], side="right") - 1
            )
            positions = block_positions[chunk] - words.offsets[doc_indices]
            context_starts = np.maximum(positions - window_size + 2, 0)
            lengths = (
                np.minimum(positions + window_size, n_words[doc_indices])
                - context_starts
            )
            columns = {
                "document": doc_keys.take(doc_indices),
                "n_words": n_words[doc_indices],
            }
            columns |= {
                "shingle": shingles[chunk],
                "position": positions,
                "first": context_starts,
            }
            context = _slices(
                tokens, words.offsets[doc_indices] + context_starts, lengths
            )
            yield pa.record_batch({**columns, "context": context})

    def generate_probes(batches: Batches) -> Batches:
        for batch in batches:
            doc_keys = batch["document"]
            for texts in Texts.of(batch["text"]).blocks():
                yield from generate_block_probes(
                    doc_keys[: len(texts)], texts.words(ALPHANUMERIC)
                )
                doc_keys = doc_keys[len(texts) :]

    return map_batches(
        docs.select(document_key(), text_bytes()), generate_probes, _PROBE_SCHEMA
    )


def _overlap() -> Column:
    """Count the shingles of window ``words`` that match the document when aligned at ``start``."""

    def matches_at(offset: Column) -> Column:
        context_index = (F.col("start") - F.col("first") + offset).cast("int")
        return F.get("context", context_index) == F.get("words", offset)

    last_index = F.size("words") - 1
    offsets = F.sequence(F.lit(0), F.greatest(last_index - 1, F.lit(0)))
    return F.size(
        F.filter(
            offsets, lambda i: matches_at(i) & matches_at(F.least(i + 1, last_index))
        )
    )


def _slices(values: pa.Array, starts: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return to_list_array(
        lengths_to_offsets(lengths), values.take(concat_ranges(starts, lengths))
    )
