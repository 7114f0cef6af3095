"""Cheap, noisy labeling functions for toxic text: lexicons and regexes that fire or abstain."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow.compute as pc

from erstwhile.llm.arrays import find, offsets_to_row_indices
from erstwhile.llm.texts import ALPHANUMERIC, Texts
from erstwhile.llm.tfidf import TERM_BUCKETS, SparseRows

# Common abusive words, by category and language. Many also have harmless uses.
WORD_LISTS = {
    "insults": """
        buffoon clown coward creep cretin degenerate dimwit dumbass fool freak halfwit idiot idiots
        imbecile jerk loser losers lowlife moron morons nitwit parasite scum scumbag vermin
    """,
    "contempt": """
        brainless despicable disgusting dumb filthy garbage idiotic ignorant moronic pathetic
        repulsive revolting stupid trash ugly useless vile worthless
    """,
    "profanity": """
        arse asshole bastard bitch bullshit crap dickhead fuck fucked fucking piss prick shit wanker
    """,
    "german": "abschaum arschloch blödmann depp dreckskerl dummkopf scheiße trottel vollidiot",
    "french": "abruti connard connasse crétin débile imbécile merde ordure salaud salope",
    "spanish": "asqueroso cabrón estúpido gilipollas idiota imbécil mierda pendejo subnormal",
}

# Regexes (RE2 syntax) for phrases and writing styles that often accompany abuse.
PATTERNS = {
    "personal attack": r"(?i)\byou(?: are|'re) (?:an?|so|such|nothing|the worst)\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|drop dead|nobody (?:likes|wants) you)\b",
    "threat": r"(?i)\b(?:kill|hurt|beat|destroy) (?:you|yourself)\b",
    "masked word": r"[A-Za-z][*#$]{2,}[A-Za-z]",
    "shouting": r"[A-Z]{3}[!?,.]* [A-Z]{2,}[!?,.]* [A-Z]{3}",
    "outburst": r"[!?]{3}",
}

STEM_BYTES = 4

# Latin-1 symbols, general punctuation and emoji, which delimit words like ASCII punctuation.
_UNICODE_PUNCTUATION = re.compile(
    "[\u00a0-\u00bf\u2000-\u2bff\u3000-\u303f\U0001f000-\U0001faff]"
)
_FILTER_MASK = (1 << 18) - 1


@dataclass(frozen=True)
class Lexicon:
    """Labeling function that fires when its terms occur at least ``min_hits`` times in total."""

    name: str
    terms: np.ndarray
    min_hits: int = 1

    @classmethod
    def of_words(cls, name: str, words: str) -> Lexicon:
        _, terms = extract_terms(Texts.of([words]))
        return cls(name, terms[~is_stem(terms)])


@dataclass(frozen=True)
class Pattern:
    """Labeling function that fires when its regex matches anywhere in the text."""

    name: str
    expression: str


@dataclass(frozen=True)
class TermSet:
    """A sorted vocabulary of term hashes."""

    terms: np.ndarray

    @property
    def width(self) -> int:
        """The number of columns in ``count``. Above ``TERM_BUCKETS``, terms share columns."""
        return min(len(self.terms), TERM_BUCKETS)

    def count(self, texts: Texts) -> SparseRows:
        """Count the occurrences of each term in each text."""
        rows, terms = extract_terms(texts)
        candidates = np.flatnonzero(self._filter[terms & _FILTER_MASK])
        term_ids = find(self.terms, terms[candidates])
        rows = rows[candidates[term_ids >= 0]]
        columns = term_ids[term_ids >= 0] % TERM_BUCKETS
        return SparseRows.count(len(texts), [(rows, columns)])

    @cached_property
    def _filter(self) -> np.ndarray:
        return np.bincount(self.terms & _FILTER_MASK, minlength=_FILTER_MASK + 1) > 0


@dataclass(frozen=True)
class Panel:
    """Labeling functions that are evaluated together: lexicons first, then patterns."""

    lexicons: Sequence[Lexicon]
    patterns: Sequence[Pattern]

    @classmethod
    def standard(cls) -> Panel:
        lexicons = [Lexicon.of_words(*entry) for entry in WORD_LISTS.items()]
        return cls(lexicons, [Pattern(*entry) for entry in PATTERNS.items()])

    @property
    def names(self) -> list[str]:
        return [labeler.name for labeler in (*self.lexicons, *self.patterns)]

    def votes(self, texts: Texts) -> np.ndarray:
        """Return a boolean matrix of which labeling functions (columns) fire on each text (row)."""
        term_set, membership = self._word_table
        counts = term_set.count(texts)
        text_array = texts.to_arrow()
        hits = np.zeros((len(texts), len(self.lexicons)))
        np.add.at(
            hits,
            offsets_to_row_indices(counts.offsets),
            membership[counts.terms] * counts.weights[:, None],
        )
        matches = [
            pc.match_substring_regex(text_array, pattern.expression)
            for pattern in self.patterns
        ]
        return np.column_stack(
            [hits >= [lexicon.min_hits for lexicon in self.lexicons], *matches]
        )

    @cached_property
    def _word_table(self) -> tuple[TermSet, np.ndarray]:
        term_lists = [lexicon.terms for lexicon in self.lexicons]
        terms = np.unique(np.concatenate([np.zeros(0, np.int64), *term_lists]))
        membership = np.array([np.isin(terms, term_list) for term_list in term_lists])
        return TermSet(terms), membership.reshape(len(term_lists), len(terms)).T


def extract_terms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and 64-bit hashes for all lowercased words and stems of longer words."""
    words = Texts.of(
        [text if text.isascii() else _normalize_text(text) for text in texts]
    )
    words = words.words(ALPHANUMERIC)
    rows = offsets_to_row_indices(words.offsets)
    has_stem = np.diff(words.spellings.offsets) > STEM_BYTES
    word_hashes = words.spellings.hashes().view(np.int64) & ~1
    stem_hashes = words.spellings.hashes(STEM_BYTES).view(np.int64)[has_stem] | 1
    return np.concatenate([rows, rows[has_stem]]), np.concatenate(
        [word_hashes, stem_hashes]
    )


def is_stem(terms: np.ndarray) -> np.ndarray:
    return terms & 1 == 1


def _normalize_text(text: bytes) -> bytes:
    return _UNICODE_PUNCTUATION.sub(" ", text.decode(errors="replace").lower()).encode()
