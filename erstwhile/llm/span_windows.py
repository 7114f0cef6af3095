"""Split texts into overlapping windows of symbols and merge the spans predicted in them.

Window cores cover a text without overlapping, and each window includes a context margin on both
sides of its core. A span is kept only if it overlaps the core, because the adjacent window has
better context for the margin.
"""

from __future__ import annotations

import string
import unicodedata
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from erstwhile.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from erstwhile.llm.crf import OUTSIDE_TAG
from erstwhile.llm.texts import to_code_points

CORE_CHARS = 320
MARGIN_CHARS = 32

# Each of these characters has its own symbol; all others map to their major Unicode category.
# Letters are lowercased, digits are normalized to 0, and texts are padded with newlines.
_CHARACTERS = "\n 0" + string.ascii_lowercase + string.punctuation
_UNICODE_CATEGORIES = "LMNPSZC"
NUM_SYMBOLS = len(_CHARACTERS) + len(_UNICODE_CATEGORIES)
_BLANK_SYMBOL = 0
_TABLE_SIZE = 1 << 16


class CandidateSpan(NamedTuple):
    """A span predicted by a window. ``gain`` is the score of its tags relative to ``OUTSIDE_TAG``."""

    start: int
    end: int
    kind: int
    gain: float


@cache
def _build_symbol_table() -> np.ndarray:
    def to_symbol(character: str) -> int:
        category = unicodedata.category(character)
        normalized = {"Nd": "0", "Zs": " "}.get(category) or {
            "\t": " ",
            "\r": "\n",
        }.get(character)
        index = _CHARACTERS.find(normalized or character.lower())
        return (
            index
            if index >= 0
            else len(_CHARACTERS) + _UNICODE_CATEGORIES.index(category[0])
        )

    return np.array(
        [to_symbol(chr(code_point)) for code_point in range(_TABLE_SIZE)], np.uint8
    )


def encode_symbols(texts: Sequence[str]) -> np.ndarray:
    """Encode the texts as a single concatenated array of symbol ids."""
    return _build_symbol_table().take(to_code_points(texts)[1], mode="clip")


@dataclass(frozen=True)
class Windows:
    """Sliding windows over a batch of texts, each with its ``text`` index and core ``start``."""

    text: np.ndarray
    start: np.ndarray
    text_length: np.ndarray
    core: int
    margin: int
    _symbols: np.ndarray
    _places: np.ndarray

    @classmethod
    def over(cls, texts: Sequence[str], core: int, margin: int) -> Windows:
        lengths = np.array([len(text) for text in texts], np.int64)
        counts = -(-lengths // core)
        pad_char = _CHARACTERS[_BLANK_SYMBOL]
        padded = [
            text.ljust(n * core + margin, pad_char)
            for text, n in zip(texts, counts.tolist())
        ]
        text_indices = offsets_to_row_indices(lengths_to_offsets(counts))
        core_starts = concat_ranges(np.zeros_like(counts), counts) * core
        window_offsets = (
            lengths_to_offsets(counts * core + margin)[text_indices] + core_starts
        )
        symbols = encode_symbols([pad_char * margin, *padded])
        return cls(
            text_indices,
            core_starts,
            lengths[text_indices],
            core,
            margin,
            symbols,
            window_offsets,
        )

    def batches(self, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield up to ``size`` window indices at a time, with symbols shaped (positions, windows)."""
        if count := len(self.text):
            views = sliding_window_view(self._symbols, self.core + 2 * self.margin)
            for indices in np.array_split(np.arange(count), -(-count // size)):
                yield indices, np.ascontiguousarray(views[self._places[indices]].T)

    def candidates(
        self, window_index: int, tags: np.ndarray, scores: np.ndarray
    ) -> list[CandidateSpan]:
        """Return the tagged spans that overlap a window's core, with offsets relative to the text."""
        core_start = int(self.start[window_index])
        window_start = int(self.start[window_index]) - self.margin
        length = int(self.text_length[window_index])
        gains = scores[np.arange(len(tags)), tags] - scores[:, OUTSIDE_TAG]
        boundaries = np.append(
            np.flatnonzero((tags == OUTSIDE_TAG) | (tags % 2 == 1)), len(tags)
        )
        is_span_start = tags % 2 == 1
        is_span_start[0] = tags[0] != OUTSIDE_TAG
        spans = []
        for local_start in np.flatnonzero(is_span_start).tolist():
            local_end = int(
                boundaries[np.searchsorted(boundaries, local_start, side="right")]
            )
            start = max(window_start + local_start, 0)
            end = min(window_start + local_end, length)
            if max(start, core_start) < min(end, core_start + self.core):
                kind = (int(tags[local_start]) - 1) // 2
                spans.append(
                    CandidateSpan(
                        start, end, kind, float(gains[local_start:local_end].sum())
                    )
                )
        return spans


def reconcile_windows(
    windows: Iterable[tuple[int, Sequence[CandidateSpan]]],
) -> list[CandidateSpan]:
    """Merge a text's ordered (core start, candidates) pairs into non-overlapping spans.

    If adjacent windows both predict a span of the same kind across their boundary, the merged span
    takes its start from the first and its end from the second, so spans can have any length.
    Remaining overlaps are resolved by maximizing the total gain over the whole text.
    """
    merged: list[CandidateSpan] = []
    for boundary, candidates in windows:
        if merged and candidates:
            left, right = merged[-1], candidates[0]
            if left.kind == right.kind and right.start < boundary < left.end:
                merged_span = CandidateSpan(
                    left.start, right.end, left.kind, left.gain + right.gain
                )
                merged[-1], candidates = merged_span, candidates[1:]
        merged += candidates
    return _select_non_overlapping(merged)


def _select_non_overlapping(candidates: Sequence[CandidateSpan]) -> list[CandidateSpan]:
    """Select spans by weighted interval scheduling. A span that overlaps no other is always kept."""
    candidates = sorted(candidates, key=lambda candidate: candidate.end)
    ends = [candidate.end for candidate in candidates]
    num_compatible = [bisect_right(ends, candidate.start) for candidate in candidates]
    best_gains = [0.0]
    for candidate, prev_index in zip(candidates, num_compatible):
        best_gains.append(
            max(best_gains[-1], best_gains[prev_index] + max(candidate.gain, 1.0))
        )
    selected, remaining = [], len(candidates)
    while remaining:
        if best_gains[remaining] > best_gains[remaining - 1]:
            selected.append(candidates[remaining - 1])
            remaining = num_compatible[remaining - 1]
        else:
            remaining -= 1
    return selected[::-1]
