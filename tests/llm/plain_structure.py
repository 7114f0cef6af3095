"""Naive reference implementations of conversation repair, run detection and PII matching."""

import hashlib
import heapq
import re
from itertools import pairwise

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def repair_conversation(turns):
    """Return the report and repaired turns for one conversation of ``(turn, role, text)`` rows."""
    rows = [
        (turn, *(" " if value is None else value for value in rest))
        for turn, *rest in turns
    ]
    rows.sort(
        key=lambda row: (
            row[0] is not None,
            row[0] or 0,
            row[1].encode(),
            row[2].encode(),
        )
    )
    faults, seen = [], set()
    for _, role, text in rows:
        last_char = "".join(re.findall(WORD_PATTERN, text))[-1:]
        conditions = [not last_char, (role, text) in seen, last_char not in ".!?", True]
        faults.append(["blank", "duplicate", "truncated", None][conditions.index(True)])
        seen.add((role, text))

    # Best-first search over edit scripts. The state is (rows consumed, initial of the last role).
    queue, visited = [(0, "", 0, ())], set()
    while True:
        cost, edit_script, consumed, repaired = heapq.heappop(queue)
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        if (
            not re.fullmatch("s?(ua)*u?", initials)
            or (consumed, initials[-1:]) in visited
        ):
            continue
        visited.add((consumed, initials[-1:]))
        if consumed == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            break
        edits = [(2, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if consumed < len(rows):
            edits.append((3, "D", 1, []))
        if consumed < len(rows) and faults[consumed] in ("truncated", None):
            penalty, (_, role, text) = (
                int(faults[consumed] == "truncated"),
                rows[consumed],
            )
            edits.append((penalty, "K", 1, [(role, text)]))
            edits += [
                (2 + penalty, "R", 1, [(new_role, text)])
                for new_role in ("user", "assistant")
            ]
        for edit_cost, op, advance, added in edits:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    edit_script + op,
                    consumed + advance,
                    (*repaired, *added),
                ),
            )

    turn_numbers = {turn for turn, _, _ in rows if turn is not None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
    )
    fault_counts = map(faults.count, ("blank", "duplicate", "truncated"))
    digest = sha256("\n".join(f"{role}:{text}" for role, text in repaired))
    return (gaps, *fault_counts, invalid_transitions, cost, edit_script, digest), list(
        repaired
    )


def runs(text, min_words=6, min_repeats=4):
    """Return all periodic runs as ``(start, length, period)`` and the text with runs collapsed."""
    words = re.findall(WORD_PATTERN, text or "")
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        match_mask = bytes(map(str.__eq__, words, words[period:]))
        min_matches = max(min_words, min_repeats * period) - period
        for match in re.finditer(b"\x01+", match_mask):
            if len(match[0]) >= min_matches:
                period_by_span.setdefault(
                    (match.start(), len(match[0]) + period), period
                )
    sorted_runs = sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda r: r[::2],
    )
    dropped = {
        n
        for start, length, period in sorted_runs
        for n in range(start + period, start + length)
    }
    return sorted_runs, " ".join(
        word for n, word in enumerate(words) if n not in dropped
    )


def find_pattern_spans(text):
    def is_valid(kind, match):
        digits = [int(digit) for digit in re.findall("[0-9]", match)][::-1]
        luhn = sum(
            sum(divmod(digit * (1 + n % 2), 10)) for n, digit in enumerate(digits)
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in match.split("."))
        if kind == "card":
            return 12 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    spans = [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])
