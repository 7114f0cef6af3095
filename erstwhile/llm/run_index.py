"""A run-length Burrows-Wheeler transform (BWT) index over a bounded set of strings.

The BWT is run-length encoded, and the suffix array is sampled only at the two ends of each run, as
in Gagie, Navarro and Prezza, "Optimal-Time Text Indexing in BWT-runs Bounded Space" (2018). More
repetitive input produces fewer runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from erstwhile.llm.arrays import lengths_to_offsets, offsets_to_row_indices, run_offsets
from erstwhile.llm.texts import Texts

# The indexed text has a separator after each string and a unique terminator. Bytes sort after both.
_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2
_SYMBOL_BITS = 9
_SYMBOLS_PER_KEY = 63 // _SYMBOL_BITS


@dataclass(frozen=True)
class RunIndex:
    """A run-length encoded BWT, storing each run's symbol, first row and suffix array samples."""

    text: np.ndarray
    letters: np.ndarray
    rows: np.ndarray
    first_suffix: np.ndarray
    last_suffix: np.ndarray
    lengths: np.ndarray
    end_rows: np.ndarray

    @classmethod
    def build(cls, strings: Texts, copies: np.ndarray | int = 1) -> RunIndex:
        """Index each string ``copies`` times. Copies only lengthen runs and need no extra sorting."""
        text = strings.data.astype(np.uint16) + _FIRST_BYTE
        text = np.append(
            np.insert(text, strings.offsets[1:], _SEPARATOR), np.uint16(_END)
        )
        suffix_array, ranks = build_suffix_array(text)
        bwt = text[suffix_array - 1]
        run_bounds = run_offsets(bwt)
        lengths = np.diff(strings.offsets)
        weights = np.append(
            np.broadcast_to(copies, len(lengths)).repeat(lengths + 1), 1
        )
        weighted_rows = lengths_to_offsets(weights.astype(np.int32)[suffix_array])
        return cls(
            text=text,
            letters=bwt[run_bounds[:-1]],
            rows=weighted_rows[run_bounds],
            first_suffix=suffix_array[run_bounds[:-1]],
            last_suffix=suffix_array[run_bounds[1:] - 1],
            lengths=lengths,
            end_rows=weighted_rows[
                ranks[strings.offsets[1:] + np.arange(len(strings))]
            ],
        )

    def matching_statistics(self, max_length: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield ``(string index, position, length)`` for every byte, scanning each string backwards.

        ``length`` is the length of the longest substring starting at this position that also occurs
        elsewhere, capped at ``max_length``. It is the larger of the longest common prefixes (LCPs)
        with the two adjacent suffixes in sorted order. An LF-mapping step inside a run keeps the
        same neighbour and increases its LCP by one. At a run boundary, the new neighbour is the
        sampled end of the adjacent run with the same symbol.
        """
        symbol_order = np.argsort(self.letters, kind="stable")
        prev_run = symbol_order[:-1]
        next_run = symbol_order[1:]
        boundary_lcp = self._common_lengths(
            self.last_suffix[prev_run], self.first_suffix[next_run], max_length
        )
        # Store each run's fields contiguously so that a step needs only one memory access.
        runs = np.zeros((len(symbol_order), 5), np.int32)
        first_row, last_row, lf_shift, run_lcp_above, run_lcp_below = runs.T
        first_row[:], last_row[:] = self.rows[:-1], self.rows[1:] - 1
        lf_shift[symbol_order] = lengths_to_offsets(np.diff(self.rows)[symbol_order])[
            :-1
        ]
        lf_shift -= first_row
        run_lcp_above[next_run], run_lcp_below[prev_run] = boundary_lcp, boundary_lcp
        row_to_run = offsets_to_row_indices(self.rows, np.int32)

        string_idx = np.argsort(-self.lengths, kind="stable")
        lengths = self.lengths[string_idx]
        row = self.end_rows[string_idx].astype(np.int32)
        lcp_above, lcp_below = np.zeros((2, len(string_idx)), np.int32)
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        for step, num_active in enumerate(active_counts.tolist(), 1):
            row = row[:num_active]
            first_row, last_row, lf_shift, run_lcp_above, run_lcp_below = runs.take(
                row_to_run.take(row), axis=0
            ).T
            lcp_above = np.where(
                row > first_row, lcp_above[:num_active] + 1, run_lcp_above
            )
            lcp_below = np.where(
                row < last_row, lcp_below[:num_active] + 1, run_lcp_below
            )
            row = row + lf_shift
            match_length = np.minimum(
                np.maximum(lcp_above, lcp_below), min(step, max_length)
            )
            yield string_idx[:num_active], lengths[:num_active] - step, match_length

    def _common_lengths(
        self, left: np.ndarray, right: np.ndarray, max_length: int
    ) -> np.ndarray:
        """Return the LCP of each pair of suffixes, starting one symbol before each suffix.

        Comparison stops once it reaches ``max_length``, though results may slightly exceed it.
        """
        padded = np.concatenate(
            [self.text[-1:], self.text, np.zeros(4, np.uint16)]
        ).astype("<u2")
        packed_symbols = np.ndarray(len(self.text) + 1, "<u8", padded, strides=(2,))
        lcp = np.full(len(left), max_length)
        pending = np.arange(len(left))
        for offset in range(0, max_length, 4):
            diff_bits = packed_symbols[left + offset] ^ packed_symbols[right + offset]
            trailing_zeros = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1)))
            lcp[pending] = offset + (trailing_zeros >> 4).astype(np.int64)
            equal_idx = np.flatnonzero(diff_bits == 0)
            pending = pending[equal_idx]
            left = left[equal_idx]
            right = right[equal_idx]
        return lcp


def build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and its inverse for a text that ends in a unique terminator.

    Uses a variant of prefix doubling: each round sorts only the suffixes that are still tied, by as
    many ranks as fit in one key. For a typical index size, this triples the compared prefix length.
    """
    size = len(text)
    padded = np.append(text, np.zeros(_SYMBOLS_PER_KEY, text.dtype))
    keys = np.zeros(size, np.int64)
    for offset in range(_SYMBOLS_PER_KEY):
        keys <<= _SYMBOL_BITS
        keys |= padded[offset : offset + size]
    tied_suffixes = np.argsort(keys)
    rows, keys = np.arange(size), keys[tied_suffixes]
    ranks = np.empty(size, np.int32)
    prefix_len = _SYMBOLS_PER_KEY
    ranks_per_key = 63 // size.bit_length()
    while len(tied_suffixes):
        is_boundary = np.ones(len(keys) + 1, bool)
        is_boundary[1:-1] = keys[1:] != keys[:-1]
        group_ranks = np.maximum.accumulate(rows * is_boundary[:-1])
        ranks[tied_suffixes] = group_ranks
        unresolved_idx = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        tied_suffixes = tied_suffixes[unresolved_idx]
        rows = rows[unresolved_idx]
        keys = group_ranks[unresolved_idx]
        for i in range(1, ranks_per_key):
            keys *= size
            keys += ranks.take(tied_suffixes + i * prefix_len, mode="clip")
        order = np.argsort(keys, kind="stable")
        tied_suffixes = tied_suffixes[order]
        keys = keys[order]
        prefix_len = ranks_per_key * prefix_len
    suffix_array = np.empty(size, np.intp)
    suffix_array[ranks] = np.arange(size)
    return suffix_array, ranks
