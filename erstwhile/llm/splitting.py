"""Regex pre-tokenization that matches tiktoken exactly.

What a pattern such as ``\\p{L}`` matches depends on the regex engine's Unicode version, and the
``regex`` package rarely uses the same version as tiktoken. Each Unicode property is therefore
tested against every code point in both engines, and the pattern is corrected where they disagree.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import numpy as np
import regex
import tiktoken

from erstwhile.llm.arrays import run_offsets
from erstwhile.llm.texts import to_code_points

_UNICODE_PROPERTY_PATTERN = re.compile(r"\\p\{\w+\}")
_SURROGATES = range(0xD800, 0xE000)


@dataclass(frozen=True)
class RegexSplitter:
    """A regex ``pattern``, its ``corrected`` form, and the lowest code point where they differ."""

    pattern: str
    corrected: str
    first_disputed: int

    @classmethod
    def of(cls, pattern: str) -> RegexSplitter:
        mismatches = {
            name: _find_mismatched_code_points(name)
            for name in _UNICODE_PROPERTY_PATTERN.findall(pattern)
        }
        corrected = _UNICODE_PROPERTY_PATTERN.sub(
            lambda match: _build_corrected_class(match[0], mismatches[match[0]]),
            pattern,
        )
        first_mismatches = (
            int(code_points[0])
            for code_points in mismatches.values()
            if len(code_points)
        )
        return cls(pattern, corrected, min(first_mismatches, default=sys.maxunicode))

    def compiled(self) -> Callable[[str], list[str]]:
        """Return a word-splitting function that uses the slower corrected pattern only if needed."""
        original = regex.compile(self.pattern)
        corrected = regex.compile(self.corrected, regex.V1)
        may_differ = re.compile(
            f"[{_format_char_range(self.first_disputed, sys.maxunicode)}]"
        ).search

        def split(text: str) -> list[str]:
            use_original = text.isascii() or not may_differ(text)
            return (original if use_original else corrected).findall(
                text, concurrent=False
            )

        return split


@cache
def _find_mismatched_code_points(name: str) -> np.ndarray:
    """Return the code points that match the Unicode property in only one of the two engines."""
    code_points = np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
    all_characters = code_points.tobytes().decode("utf-32-le")
    ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        name, pat_str=name, mergeable_ranks=ranks, special_tokens={}
    )
    matches = [
        encoding.decode(encoding.encode_ordinary(all_characters))
    ], regex.findall(name, all_characters)
    return np.setxor1d(*(to_code_points(characters)[1] for characters in matches))


def _build_corrected_class(name: str, code_points: np.ndarray) -> str:
    """Build a character class for the property, with membership inverted for ``code_points``."""
    boundaries = run_offsets(code_points - np.arange(len(code_points)))
    ranges = "".join(
        map(
            _format_char_range,
            code_points[boundaries[:-1]],
            code_points[boundaries[1:] - 1],
        )
    )
    return f"[{name}~~[{ranges}]]" if ranges else name


def _format_char_range(first: int, last: int) -> str:
    return f"\\U{first:08x}-\\U{last:08x}"
