"""Detect PII in standard formats using regular expressions and validation rules.

Each kind is matched left to right without overlaps, and a match that fails validation is discarded
entirely. No pattern backtracks over a long run twice, so matching is linear in the text length.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

KINDS = EMAIL, IP, CARD, PHONE = "email", "ip", "card", "phone"

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_STRIP_SEPARATORS = str.maketrans("", "", "+ ().-")


class Span(NamedTuple):
    """A labelled range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def _is_ip_address(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(match: str) -> bool:
    digits = match.translate(_STRIP_SEPARATORS)[::-1]
    if not 12 <= len(digits) <= 19:
        return False
    luhn_doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[1::2])
    return (sum(map(int, digits[::2])) + sum(luhn_doubled)) % 10 == 0


def _is_phone_number(match: str) -> bool:
    return 9 <= len(match.translate(_STRIP_SEPARATORS)) <= 15


_NUMERIC_PATTERNS = {
    IP: (re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"), _is_ip_address),
    CARD: (re.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card_number),
    PHONE: (re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone_number),
}


def match_patterns(text: str) -> list[Span]:
    """Return PII spans sorted by start, then by ``KINDS`` order. Different kinds may overlap."""
    spans = list(_find_emails(text))
    if any(digit in text for digit in string.digits):
        for kind, (pattern, is_valid) in _NUMERIC_PATTERNS.items():
            spans += [
                Span(kind, *m.span()) for m in pattern.finditer(text) if is_valid(m[0])
            ]
    return sorted(spans, key=lambda span: span.start)


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain, then scan back for the local part, to avoid trying a match at every word."""
    cursor = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_LOCAL_PART_CHARS))
        cursor = domain.start()
        if start < domain.start():
            cursor = domain.end()
            yield Span(EMAIL, start, cursor)
