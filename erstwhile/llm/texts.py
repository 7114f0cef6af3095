"""Texts stored as flat byte arrays for vectorized processing within tasks."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from erstwhile.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    iter_row_slices,
)

# Keep blocks small enough for their intermediate arrays to fit in the CPU cache.
BLOCK_BYTES = 1 << 17
BLOCK_ROWS = 1 << 12


def _build_byte_mask(pattern: bytes) -> bytes:
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


# Byte masks for tokenization: split on whitespace, or on any non-alphanumeric ASCII character.
NON_SPACE = _build_byte_mask(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _build_byte_mask(rb"[0-9A-Za-z\x80-\xFF]")


@dataclass(frozen=True)
class Texts:
    """Byte strings stored as one contiguous buffer plus offsets."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, column: pa.Array | pa.ChunkedArray | Sequence[bytes | str | None]
    ) -> Texts:
        """Build from a string or binary column, treating nulls as empty strings."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not isinstance(column, pa.Array):
            column = pa.array(column, pa.large_binary())
        column = column.cast(pa.large_binary())
        if column.null_count:
            column = column.fill_null(b"")
        _, offsets, data = column.buffers()
        if not len(column):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        data = self.data.tobytes()
        offsets = self.offsets.tolist()
        return (data[start:end] for start, end in zip(offsets, offsets[1:]))

    def rows(self, start: int, end: int) -> Texts:
        offsets = self.offsets[start : end + 1]
        return Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def blocks(self, size: int = BLOCK_BYTES) -> Iterator[Texts]:
        """Yield consecutive blocks of about ``size`` bytes, never splitting a text."""
        return (
            self.rows(start, end)
            for start, end in iter_row_slices(self.offsets, size, BLOCK_ROWS)
        )

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def strings(self) -> list[str]:
        """Decode the texts as UTF-8, replacing invalid bytes with U+FFFD."""
        return [text.decode(errors="replace") for text in self]

    def octets(self) -> np.ndarray:
        """Return the eight bytes starting at each position as a little-endian uint64."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each string, or of its first ``prefix`` bytes."""
        lengths = np.diff(self.offsets)
        if prefix is not None:
            lengths = np.minimum(lengths, prefix)
        chunk_counts = (lengths + 7) >> 3
        chunk_offsets = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) << 3
        chunks = self.octets()[
            np.repeat(self.offsets[:-1], chunk_counts) + chunk_offsets
        ]
        remaining_bytes = np.repeat(lengths, chunk_counts) - chunk_offsets
        chunks <<= (np.maximum(8 - remaining_bytes, 0) << 3).astype(np.uint64)
        chunk_hashes = mix64(
            chunks + remaining_bytes.astype(np.uint64) * np.uint64(GOLDEN_RATIO_64)
        )
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(chunk_hashes)])
        return np.diff(prefix_sums[lengths_to_offsets(chunk_counts)])

    def words(self, alphabet: bytes, keep_case: bool = False) -> Words:
        """Tokenize each text into maximal runs of ``alphabet`` bytes, lowercasing ASCII by default."""
        content = self.data.tobytes() if keep_case else self.data.tobytes().lower()
        is_word_byte = np.frombuffer(content.translate(alphabet), bool)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        delimiters = bytes(
            byte for byte, in_alphabet in enumerate(alphabet) if not in_alphabet
        )
        word_bytes = np.frombuffer(content.translate(None, delimiters), np.uint8)
        tokens = Texts(word_bytes, lengths_to_offsets(ends - starts))
        return Words(tokens, starts, np.searchsorted(starts, self.offsets))


@dataclass(frozen=True)
class Words:
    """Tokenized texts: the words, their starting byte positions, and per-text word offsets."""

    spellings: Texts
    starts: np.ndarray
    offsets: np.ndarray

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index and length of each n-gram of ``width`` words.

        A non-empty text with fewer than ``width`` words produces a single shorter n-gram.
        """
        word_counts = np.diff(self.offsets)
        window_counts = np.where(
            word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
        )
        text_indices = offsets_to_row_indices(lengths_to_offsets(window_counts))
        return (
            text_indices,
            concat_ranges(self.offsets[:-1], window_counts),
            np.minimum(word_counts, width)[text_indices],
        )


def to_code_points(strings: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and concatenated Unicode code points of the strings."""
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
    return lengths_to_offsets([len(string) for string in strings]), code_points
