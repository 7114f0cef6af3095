"""Detect and collapse periodic runs of words, such as the output of a looping text generator.

Short periods are detected by comparing the word sequence with itself at each lag. Longer periods
are handled by scale, where each scale covers the periods from one power of two up to the next. At
each scale, every n-gram of twice that many words is hashed, and the minimum hash in each sliding
window of n-grams is a minimizer. Within a run, windows and their minimizers repeat once per period.
Two equal minimizers one period apart form a seed, which is extended by comparing words.

Four periods always contain two such windows, so every run has a seed. A text of n words takes about
n log(n)**2 steps regardless of how repetitive it is, and no shuffle is required.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erstwhile.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    run_offsets,
    sliding_window_reduce,
    to_list_array,
    to_struct_array,
)
from erstwhile.llm.documents import annotate
from erstwhile.llm.texts import NON_SPACE, Texts

MIN_WORDS = 6
MIN_REPEATS = 4

_INITIAL_SCALE = 4
_WORD_WITH_LEADING_SPACE = re.compile(rb"\s*\S+")
_RESULT_SCHEMA = """
    runs array<struct<start: bigint, length: bigint, period: bigint>>, n_words bigint,
    n_dropped bigint, collapsed binary
"""

# A (start, end, period) tuple in words. The end is exclusive and the period need not be minimal.
PeriodicSpan = tuple[int, int, int]


def collapse_runs(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    min_repeats: int = MIN_REPEATS,
    keep_layout: bool = False,
) -> DataFrame:
    """Find every run of repeated words and keep only the first period of each.

    Words are split on whitespace, indexed from 0 and compared exactly. A run is a maximal periodic
    span with at least ``min_words`` words and at least ``min_repeats`` repetitions of its smallest
    period. All runs are reported, including overlapping and nested ones.

    Adds ``runs`` (sorted by start, then period), ``n_words``, ``n_dropped`` and ``collapsed``, the
    remaining words joined by single spaces. Existing columns with those names are overwritten, and
    others pass through, including nulls. A null or blank text has no words and collapses to an
    empty string. Texts are never truncated. Rows are processed independently, so ids, ties and
    duplicate rows do not affect the result. Empty input produces empty output.

    With ``keep_layout``, only the whitespace preceding each dropped word is removed. All other
    whitespace is preserved, so a text without runs, even a blank one, is returned byte for byte.
    """
    if min_repeats < MIN_REPEATS:
        raise ValueError(
            f"minimizers are sure to find only runs of {MIN_REPEATS} periods or more"
        )

    def collapse_block(texts: Texts) -> pa.StructArray:
        words = texts.words(NON_SPACE, keep_case=True)
        tokens = words.spellings.to_arrow()
        # Append a unique sentinel to each text so that runs cannot cross text boundaries.
        text_indices = np.arange(len(texts) + 1)
        token_ids = tokens.dictionary_encode().indices.to_numpy()
        token_ids = np.insert(token_ids, words.offsets[1:], -text_indices[1:])
        start, end, period = find_runs(
            token_ids, np.diff(words.offsets).max(), min_words, min_repeats
        )

        first_run_idx = np.searchsorted(start, words.offsets + text_indices)
        text_idx = np.repeat(text_indices[:-1], np.diff(first_run_idx))
        drop_deltas = np.zeros(len(tokens) + 1, np.int32)
        np.add.at(drop_deltas, start + period - text_idx, 1)
        np.add.at(drop_deltas, end - text_idx, -1)
        is_kept = np.cumsum(drop_deltas[:-1]) == 0
        kept_words = to_list_array(
            lengths_to_offsets(is_kept)[words.offsets], tokens.filter(is_kept)
        )
        if keep_layout:
            masks = np.split(is_kept, words.offsets[1:-1])
            collapsed_texts = pa.array(
                map(_filter_words_keeping_layout, texts, masks), pa.binary()
            )
        else:
            collapsed_texts = pc.binary_join(kept_words, pa.scalar(b" "))
        text_start = text_idx + words.offsets[text_idx]
        runs = to_struct_array(
            start=start - text_start, length=end - start, period=period
        )
        return to_struct_array(
            runs=to_list_array(first_run_idx, runs),
            n_words=np.diff(words.offsets),
            n_dropped=np.diff(words.offsets) - kept_words.value_lengths().to_numpy(),
            collapsed=collapsed_texts,
        )

    collapsed_df = annotate(docs, collapse_block, _RESULT_SCHEMA)
    return collapsed_df.withColumn("collapsed", F.col("collapsed").cast("string"))


def find_runs(
    token_ids: np.ndarray, max_length: int, min_words: int, min_repeats: int
) -> np.ndarray:
    """Return the starts, ends and periods of all runs, assuming none exceeds ``max_length``."""
    spans = [
        s
        for lag in range(1, _INITIAL_SCALE)
        for s in _scan_at_lag(token_ids, lag, min_repeats)
    ]
    hashes, scale = mix64(token_ids), 1
    while scale * min_repeats <= max_length:
        hashes = mix64(hashes[:-scale] * np.uint64(GOLDEN_RATIO_64) + hashes[scale:])
        if scale >= _INITIAL_SCALE:
            spans += _extend_seeds(token_ids, *_find_seeds(hashes, scale))
        scale *= 2
    # Multiples of a run's period yield the same span, so deduplicate to the smallest period.
    min_periods = {}
    for start, end, period in sorted(spans, reverse=True):
        if end - start >= max(min_words, min_repeats * period):
            min_periods[start, end] = period
    runs = sorted((start, period, end) for (start, end), period in min_periods.items())
    return np.array(runs, np.int64).reshape(-1, 3).T[[0, 2, 1]]


def _filter_words_keeping_layout(text: bytes, is_kept: np.ndarray) -> bytes:
    if is_kept.all():
        return text
    body = text.rstrip()
    return (
        b"".join(compress(_WORD_WITH_LEADING_SPACE.findall(body), is_kept))
        + text[len(body) :]
    )


def _scan_at_lag(
    token_ids: np.ndarray, lag: int, min_repeats: int
) -> Iterator[PeriodicSpan]:
    matches = np.concatenate([[False], token_ids[lag:] == token_ids[:-lag], [False]])
    edges = np.flatnonzero(matches[1:] != matches[:-1])
    start, end = edges[::2], edges[1::2] + lag
    is_run = end - start >= min_repeats * lag
    return (
        (low, high, lag)
        for low, high in zip(start[is_run].tolist(), end[is_run].tolist())
    )


def _find_seeds(hashes: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Return positions and distances of minimizers that next recur within ``[scale, 2 * scale)``.

    Each n-gram is longer than any period in that range, so it cannot recur within a single period.
    """
    position_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    packed = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    minima = sliding_window_reduce(
        packed, scale, lambda left, right, _: np.minimum(left, right)
    )
    positions = (minima[run_offsets(minima)[:-1]] & position_mask).view(np.int64)
    positions = positions[np.argsort(hashes[positions], kind="stable")]
    distance = np.diff(positions)
    is_seed = (
        (np.diff(hashes[positions]) == 0) & (distance >= scale) & (distance < 2 * scale)
    )
    return positions[:-1][is_seed], distance[is_seed]


def _extend_seeds(
    token_ids: np.ndarray, positions: np.ndarray, periods: np.ndarray
) -> Iterator[PeriodicSpan]:
    """Extend each seed to its maximal periodic span, skipping seeds that are already covered."""
    covered_until = (0, 0)
    for period, pos in sorted(zip(periods.tolist(), positions.tolist())):
        if (period, pos) >= covered_until:
            forward_len = _common_prefix_length(
                token_ids[pos:], token_ids[pos + period :]
            )
            backward_len = _common_prefix_length(
                token_ids[:pos][::-1], token_ids[: pos + period][::-1]
            )
            covered_until = (period, pos + forward_len)
            yield pos - backward_len, pos + period + forward_len, period


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the length of the longest common prefix, in time proportional to that length."""
    limit, chunk_start = min(len(left), len(right)), 0
    while chunk_start < limit:
        chunk_end = min(limit, 2 * chunk_start + 64)
        mismatches = np.flatnonzero(
            left[chunk_start:chunk_end] != right[chunk_start:chunk_end]
        )
        if len(mismatches):
            return chunk_start + int(mismatches[0])
        chunk_start = chunk_end
    return limit
