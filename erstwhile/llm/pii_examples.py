"""Training passage extraction and data augmentation for the PII tagger.

Regex-derived labels cover only the formats that the regexes already match. Passages from the corpus
are therefore augmented with synthetic values in other formats, along with hard negatives: numbers
and names that resemble PII but are not.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from erstwhile.llm.pii_patterns import CARD, EMAIL, IP, PHONE, Span

PASSAGE_CHARS = 80

# Templates for synthetic values. "#" is a digit, "~" a number up to 255, "^" a hexadecimal digit,
# "W" a word and "T" a top-level domain.
PII_FORMATS = {
    EMAIL: (
        "W@W.T",
        "W.W@W.T",
        "W.##@W#.W.T",
        "W_W#@W-W.T",
        "W[at]W.T",
        "W.W [at] W [dot] T",
        "W(at)W(dot)T",
        "W (at) W.T",
        "W.W @ W.T",
    ),
    IP: ("~.~.~.~", "~.~.~.~", "~[.]~[.]~[.]~", "^^^^:^^^:^^^^:^^:^^^^:^^^^:^^^:^^^^"),
    CARD: (
        "################",
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
        "#### ###### #####",
    ),
    PHONE: (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+# ### ### ####",
        "+###########",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "## ## ## ## ##",
        "####/#######",
    ),
}
NON_PII_FORMATS = (
    "#",
    "##",
    "###",
    "####",
    "######",
    "########",
    "#.#",
    "#.#.",
    "#.##.#",
    "v#.#.#",
    "##.#%",
    "$#,###.##",
    "#,###,###",
    "####-##-##",
    "##.##.####",
    "##/##/####",
    "##:##:##",
    "####-####",
    "(####)",
    "+##",
    "## ###",
    "~, ~, ~",
    "#.######",
    "@W",
    "W.T",
    "www.W.T/W",
    "W.W(W)",
    "[W]",
    "(W)",
    "W_W",
    "W#",
    'W = "' + "^" * 40 + '"',
    "^" * 32,
    "^^^^^^^^-^^^^-^^^^-^^^^-" + "^" * 12,
    "www.W.T",
    "W.W.T",
    "https://W.T/W/W",
    "http://www.W.T/W?W=##",
)
_TOP_LEVEL_DOMAINS = ("com", "org", "net", "edu", "io", "de", "fr", "es", "co.uk")
_AFFIXES = (("", "."), ("", ","), ("", "!!"), ("(", ")"), ("<", ">"), ('"', '"'))


class Passage(NamedTuple):
    """A short text and its labelled spans, which may extend past either end of the text."""

    text: str
    spans: Sequence[Span]

    def cut(self, start: int) -> Passage:
        """Return the slice of up to ``PASSAGE_CHARS`` characters beginning at ``start``."""
        end = start + PASSAGE_CHARS
        overlapping = (
            span for span in self.spans if span.start < end and span.end > start
        )
        shifted = [
            Span(kind, low - start, high - start) for kind, low, high in overlapping
        ]
        return Passage(self.text[start:end], shifted)

    def around(self, span: Span, rng: random.Random) -> Passage:
        """Return a randomly positioned slice that contains all of ``span`` if it fits."""
        max_offset = max(0, PASSAGE_CHARS - (span.end - span.start))
        return self.cut(max(0, span.start - rng.randint(0, max_offset)))


def extract_passages(document: Passage, count: int) -> Iterator[Passage]:
    """Deterministically sample up to ``count`` passages around spans and ``count`` at random."""
    rng = random.Random(document.text)
    for span in rng.sample(document.spans, min(count, len(document.spans))):
        yield document.around(span, rng)
    starts = range(0, len(document.text), PASSAGE_CHARS)
    yield from map(document.cut, rng.sample(starts, min(count, len(starts))))


def repeat_random_word(passage: Passage, rng: random.Random) -> Passage:
    """Simulate junk text by repeating a random word from a passage that has no spans."""
    return Passage(f"{rng.choice(passage.text.split(' '))} " * PASSAGE_CHARS, []).cut(0)


def insert_synthetic_value(
    passage: Passage, kind: str | None, rng: random.Random
) -> Passage:
    """Insert a synthetic value of ``kind`` (or a non-PII value if None) at a word boundary."""
    text, spans = passage
    words = re.findall("[A-Za-z]{2,12}", text) or ["mail"]
    generators = {
        "#": lambda: str(rng.randrange(10)),
        "~": lambda: str(rng.randrange(rng.choice((10, 256, 256, 256)))),
        "^": lambda: f"{rng.randrange(16):x}",
        "W": lambda: rng.choice(words) if rng.random() < 0.5 else _random_letters(rng),
        "T": lambda: rng.choice(_TOP_LEVEL_DOMAINS),
    }
    template = rng.choice(PII_FORMATS[kind] if kind else NON_PII_FORMATS)
    value = "".join(
        generators[char]() if char in generators else char for char in template
    )
    boundaries = [0, *(match.end() for match in re.finditer(r"\s", text))]
    boundaries = [
        pos
        for pos in boundaries
        if not any(span.start < pos < span.end for span in spans)
    ]
    if not boundaries:
        return passage
    insert_pos = rng.choice(boundaries)
    prefix, suffix = rng.choice(_AFFIXES) if rng.random() < 0.5 else ("", "")
    tail = "" if rng.random() < 0.1 else rng.choice("     \n") + text[insert_pos:]
    new_text = text[:insert_pos] + prefix + value + suffix + tail
    shift = len(new_text) - len(text)
    new_span = Span(
        kind, insert_pos + len(prefix), insert_pos + len(prefix) + len(value)
    )
    spans_before = [span for span in spans if span.start < insert_pos]
    spans_after = [
        Span(k, low + shift, high + shift)
        for k, low, high in spans
        if low >= insert_pos and tail
    ]
    return Passage(
        new_text, [*spans_before, *([new_span] if kind else []), *spans_after]
    ).around(new_span, rng)


def _random_letters(rng: random.Random) -> str:
    return "".join(
        chr(rng.randint(ord("a"), ord("z"))) for _ in range(rng.randint(2, 9))
    )
