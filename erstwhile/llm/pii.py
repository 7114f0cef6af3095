"""Detect and redact personally identifiable information (PII).

Regular expressions match email addresses, IP addresses, card numbers and phone numbers in standard
formats. A character-level BiLSTM-CRF adds what they miss: obfuscated addresses, national phone
numbers, mistyped card numbers, and any other kind it has been trained on. Tagging is a single scan
with no shuffle, and the model is only a few kilobytes.
"""

from __future__ import annotations

import random
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erstwhile.llm import crf
from erstwhile.llm.arrays import to_struct_array
from erstwhile.llm.bilstm import Network
from erstwhile.llm.cluster import Batches, map_batches, prepare_workers, scratch
from erstwhile.llm.documents import annotate, is_sampled, text_bytes
from erstwhile.llm.pii_examples import (
    PASSAGE_CHARS,
    Passage,
    extract_passages,
    repeat_random_word,
    insert_synthetic_value,
)
from erstwhile.llm.pii_patterns import KINDS, Span, match_patterns
from erstwhile.llm.span_windows import (
    CORE_CHARS,
    MARGIN_CHARS,
    NUM_SYMBOLS,
    Windows,
    reconcile_windows,
    encode_symbols,
)
from erstwhile.llm.texts import Texts

MAX_EXAMPLES = 8192
TRAINING_STEPS = 1000
HIDDEN_UNITS = 12

SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"

_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_NUM_FEATURES = 7
_PASSAGES_PER_BATCH = 32
_WINDOWS_PER_BATCH = 1000
_PASSAGES_PER_TEXT = 2
_BLOCK_BYTES = 1 << 20
_COUNT_COLUMNS = ("labelled", "found", "exact")


def label_by_patterns(docs: DataFrame) -> DataFrame:
    """Add a ``spans`` column of regex matches, for use as weak labels on an unlabelled corpus."""

    def label_block(texts: Texts) -> pa.StructArray:
        return to_struct_array(
            spans=pa.array(map(match_patterns, texts.strings()), _SPANS_ARROW_TYPE)
        )

    return annotate(docs, label_block, f"spans {SPANS_TYPE}")


@dataclass(frozen=True)
class PiiTagger:
    """A trained BiLSTM-CRF model and the ``kinds`` of PII span that it tags."""

    kinds: tuple[str, ...]
    network: Network

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        kinds: Sequence[str] = KINDS,
        max_examples: int = MAX_EXAMPLES,
        steps: int = TRAINING_STEPS,
        hidden_units: int = HIDDEN_UNITS,
    ) -> PiiTagger:
        """Train on documents with ``text`` and ``spans`` (kind, start and end in code points).

        Collects at most ``max_examples`` short passages, half of them containing a span, sampled by
        content hash. Training augments them with synthetic values of the built-in kinds, so even
        empty input yields a usable model. Null texts and span lists are treated as empty. Spans
        that are incomplete, empty or not in ``kinds`` are ignored, and the later of two overlapping
        spans takes precedence. Duplicate rows count once, and other columns are ignored.
        """
        kinds = tuple(kinds)
        passages = _sample_passages(labelled_df, kinds, max_examples)
        network = Network.random(
            NUM_SYMBOLS, _NUM_FEATURES, hidden_units, crf.tag_count(len(kinds))
        )
        return cls(
            kinds, network.trained(_generate_training_batches(passages, kinds), steps)
        )

    def find(
        self,
        texts: Sequence[str],
        core_chars: int = CORE_CHARS,
        margin_chars: int = MARGIN_CHARS,
    ) -> list[list[Span]]:
        """Return sorted, non-overlapping spans for each text, using only the model's predictions."""
        windows = Windows.over(texts, core_chars, margin_chars)
        by_text = [[] for _ in texts]
        for window_indices, symbols in windows.batches(_WINDOWS_PER_BATCH):
            scores = self.network.scores(symbols)
            tags = crf.decode(scores, self.network.transitions)
            for i in np.flatnonzero(tags.any(axis=0)):
                window_idx = window_indices[i]
                candidates = windows.candidates(window_idx, tags[:, i], scores[:, :, i])
                by_text[windows.text[window_idx]].append(
                    (windows.start[window_idx], candidates)
                )
        return [
            [Span(self.kinds[c.kind], c.start, c.end) for c in reconcile_windows(preds)]
            for preds in by_text
        ]

    def tag(self, docs: DataFrame) -> DataFrame:
        """Add ``base_spans`` (regex matches) and ``spans`` (regex matches plus model predictions).

        Predictions that overlap a regex match are dropped. Both columns are sorted by start, with
        ties between regex matches broken by ``KINDS`` order. Offsets are in code points, and the
        end is exclusive.

        Existing columns with those names are overwritten, and others pass through, including nulls.
        A null or empty text has no spans, and texts are never truncated. Rows are processed
        independently, so ids and duplicates do not matter. Empty input produces empty output.
        """

        def tag_block(block: Texts) -> pa.StructArray:
            texts = block.strings()
            base_spans = [match_patterns(text) for text in texts]
            spans = map(_merge_spans, base_spans, self.find(texts))
            return to_struct_array(
                base_spans=pa.array(base_spans, _SPANS_ARROW_TYPE),
                spans=pa.array(spans, _SPANS_ARROW_TYPE),
            )

        return annotate(
            docs,
            tag_block,
            f"base_spans {SPANS_TYPE}, spans {SPANS_TYPE}",
            _BLOCK_BYTES,
        )

    def evaluate(self, labelled_df: DataFrame) -> DataFrame:
        """Compute model-only metrics per ``kind`` on documents with ``text`` and ``spans``.

        ``labelled`` counts ground-truth spans, ``found`` counts predictions, and ``exact`` counts
        those that match on kind, start and end. ``precision`` and ``recall`` are null when their
        denominator is zero. Labels are filtered as in ``fit``, but rows are not deduplicated.
        Empty input produces empty output.
        """

        def count_spans(batches: Batches) -> Batches:
            for batch in batches:
                labels, counters = iter(batch["spans"].to_pylist()), [
                    Counter() for _ in _COUNT_COLUMNS
                ]
                for block in Texts.of(batch["text"]).blocks(_BLOCK_BYTES):
                    for predicted, row_labels in zip(
                        self.find(block.strings()), labels
                    ):
                        expected = {Span(**span) for span in row_labels or ()}
                        for counter, spans in zip(
                            counters, (expected, predicted, expected & set(predicted))
                        ):
                            counter.update(span.kind for span in spans)
                columns = [
                    [counter[kind] for kind in self.kinds] for counter in counters
                ]
                yield pa.record_batch(
                    [self.kinds, *columns], names=["kind", *_COUNT_COLUMNS]
                )

        schema = "kind string, " + ", ".join(
            f"{name} bigint" for name in _COUNT_COLUMNS
        )
        counts_df = map_batches(
            _select_valid_labels(labelled_df, self.kinds), count_spans, schema
        )
        totals_df = counts_df.groupBy("kind").agg(
            *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
        )
        denominators = {"precision": "found", "recall": "labelled"}
        return totals_df.withColumns(
            {name: F.try_divide("exact", col) for name, col in denominators.items()}
        )


def redact(tagged_df: DataFrame) -> DataFrame:
    """Replace each of the sorted ``spans`` in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans share one placeholder, which uses the first span's kind. Null text stays null.
    """

    def redact_text(text: str, spans: list[dict] | None) -> str:
        parts, cursor = [], 0
        for span in spans or ():
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
            cursor = max(cursor, span["end"])
        return "".join([*parts, text[cursor:]])

    @F.arrow_udf("string")
    def redact_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(redact_text, Texts.of(texts).strings(), spans.to_pylist()), pa.string()
        )

    prepare_workers(tagged_df.sparkSession)
    redacted_col = F.when(F.col("text").isNotNull(), redact_udf(text_bytes(), "spans"))
    return tagged_df.withColumn("text", redacted_col)


def _merge_spans(base: list[Span], found: list[Span]) -> list[Span]:
    starts = [span.start for span in base]
    max_ends = [0, *accumulate((span.end for span in base), max)]
    non_overlapping = [
        span for span in found if max_ends[bisect_left(starts, span.end)] <= span.start
    ]
    return sorted(base + non_overlapping, key=lambda span: span.start)


def _select_valid_labels(labelled_df: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    valid_spans = F.filter(
        "spans", lambda s: s["kind"].isin(*kinds) & (s["start"] < s["end"])
    )
    spans = F.transform(
        valid_spans, lambda span: F.struct(*[span[name] for name in Span._fields])
    )
    return labelled_df.select(text_bytes(), spans.cast(SPANS_TYPE).alias("spans"))


def _sample_passages(
    labelled_df: DataFrame, kinds: tuple[str, ...], max_examples: int
) -> list[list[Passage]]:
    """Sample negative (no spans) and positive passages, up to half of ``max_examples`` each."""

    def extract_passage_batches(batches: Batches) -> Batches:
        for batch in batches:
            spans = (
                [Span(**span) for span in row_labels or ()]
                for row_labels in batch["spans"].to_pylist()
            )
            documents = map(Passage, Texts.of(batch["text"]).strings(), spans)
            passages = [
                passage
                for doc in documents
                for passage in extract_passages(doc, _PASSAGES_PER_TEXT)
            ]
            texts = pa.array([passage.text for passage in passages], pa.string())
            labels = pa.array(
                [passage.spans for passage in passages], _SPANS_ARROW_TYPE
            )
            yield pa.record_batch({"text": texts, "spans": labels})

    sample_df = labelled_df.filter(
        is_sampled(min(1.0, 2 * max_examples / max(labelled_df.count(), 1)), "pii")
    )
    sample_df = _select_valid_labels(sample_df, kinds)
    with scratch(labelled_df.sparkSession) as save:
        passages_df = save(
            map_batches(
                sample_df, extract_passage_batches, f"text string, spans {SPANS_TYPE}"
            ).distinct()
        )
        strata = (
            passages_df.filter(condition)
            .orderBy(F.xxhash64("text", "spans"))
            .limit(max_examples // 2)
            for condition in (F.size("spans") == 0, F.size("spans") > 0)
        )
        return [
            [
                Passage(row.text, [Span(*span) for span in row.spans])
                for row in stratum_df.collect()
            ]
            for stratum_df in strata
        ]


def _generate_training_batches(
    passages: Sequence[Sequence[Passage]], kinds: tuple[str, ...]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(symbols, tags)`` batches indefinitely, each augmented with new synthetic values."""
    negatives, positives = passages
    rng, negatives = random.Random(0), negatives or [Passage("", [])]
    synthetic_kinds = [*(kind for kind in kinds if kind in KINDS), None, None, None]

    def sample_example() -> Passage:
        if positives and rng.random() < 0.2:
            return rng.choice(positives)
        passage = rng.choice(negatives)
        if rng.random() < 0.05:
            passage = repeat_random_word(passage, rng)
        for _ in range(rng.choice((0, 1, 2, 2, 3))):
            passage = insert_synthetic_value(passage, rng.choice(synthetic_kinds), rng)
        return passage

    while True:
        batch = [sample_example() for _ in range(_PASSAGES_PER_BATCH)]
        tags = np.full((len(batch), PASSAGE_CHARS), crf.OUTSIDE_TAG)
        for row, (text, spans) in zip(tags, batch):
            for kind, start, end in sorted(spans, key=lambda span: span.start):
                begin_tag = 2 * kinds.index(kind) + 1
                row[max(start, 0) :] = crf.OUTSIDE_TAG
                row[max(start, 0) : min(end, len(text))] = begin_tag + 1
                row[max(start, 0) : min(max(start + 1, 0), len(text))] = begin_tag
        symbols = encode_symbols(
            [passage.text.ljust(PASSAGE_CHARS, "\n") for passage in batch]
        )
        yield symbols.reshape(tags.shape).T, tags.T
