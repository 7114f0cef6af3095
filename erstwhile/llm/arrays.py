"""NumPy and Arrow helpers for ragged arrays, stored as flat values plus row offsets."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=dtype), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that split ``values`` into runs of equal values."""
    is_boundary = np.ones(len(values) + 1, dtype=bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row in double precision. Empty rows sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]))
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    sums[non_empty_rows] = np.add.reduceat(
        values, offsets[non_empty_rows], axis=0, dtype=np.float64
    )
    return sums


def iter_row_slices(
    offsets: np.ndarray, max_values: int, max_rows: int = 2**62
) -> Iterator[tuple[int, int]]:
    """Yield consecutive row ranges of up to ``max_values`` values; a longer row gets its own."""
    start, num_rows = 0, len(offsets) - 1
    while start < num_rows:
        max_end = (
            int(np.searchsorted(offsets, offsets[start] + max_values, side="right")) - 1
        )
        end = min(max(max_end, start + 1), start + max_rows)
        yield start, end
        start = end


def find(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_values``, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == values, indices, -1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so each output bit depends on every input bit."""
    values = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    return values ^ values >> np.uint64(31)


def sliding_window_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeated doubling, in log(width) passes.

    ``combine`` receives the partial results of two windows and the offset between them. The two
    windows may overlap.
    """
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        values = combine(values[:-shift], values[shift:], shift)
        current_width += shift
    return values


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit polynomial hash per window of ``width`` values. High bits are best mixed."""

    def combine_hashes(left: np.ndarray, right: np.ndarray, shift: int) -> np.ndarray:
        combined = left * np.uint64(pow(GOLDEN_RATIO_64, shift, 2**64))
        combined += right
        return combined

    return sliding_window_reduce(values * _MIX_MULTIPLIERS[0], width, combine_hashes)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and flat values of a list column, treating null lists as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = column.value_lengths().fill_null(0).to_numpy()
    return lengths_to_offsets(lengths), column.flatten().to_numpy(zero_copy_only=False)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Re-split batches sorted by ``key`` so that no key spans two batches.

    The caller must ensure that each key has only a small number of rows.
    """
    carryover = []
    for batch in batches:
        if batch.num_rows:
            batch = pa.concat_batches([*carryover, batch])
            last_key_start = run_offsets(batch[key].to_numpy())[-2]
            if last_key_start:
                yield batch.slice(0, last_key_start)
            carryover = [batch.take(np.arange(last_key_start, batch.num_rows))]
    yield from carryover
