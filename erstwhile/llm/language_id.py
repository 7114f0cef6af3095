"""Language identification by logistic regression on TF-IDF character n-grams."""

from __future__ import annotations

import sys
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erstwhile.llm.arrays import (
    find,
    from_list_array,
    offsets_to_row_indices,
    row_sums,
    to_list_array,
    to_struct_array,
)
from erstwhile.llm.cluster import scratch, share
from erstwhile.llm.documents import annotate, is_sampled, unused_column_name
from erstwhile.llm.logistic import Ftrl, fit_temperature, softmax
from erstwhile.llm.texts import Texts, to_code_points
from erstwhile.llm.tfidf import (
    SPARSE_SCHEMA,
    TERM_BITS,
    SparseRows,
    compute_document_frequencies,
    build_term_index,
)

UNDETERMINED = "und"
MIN_SCORE = 0.5
MAX_EXAMPLES = 20_000
MIN_KNOWN_NGRAM_RATIO = 0.5
MAX_WEIGHT_ROWS = 1 << 18
MAX_LANGUAGES = 1000

_MAX_NGRAM_LENGTH = 3
_CALIBRATION_STEP = 10
_MIN_COMMON_FREQUENCY = 0.001
_CHARACTERS_AT_ONCE = 1 << 20
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained language classifier.

    ``features`` maps each hashed n-gram to its row in ``weights``, or -1 if it has none.
    ``familiar`` flags the known n-grams: those that have a weight or are common in the training
    texts.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    familiar: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        weight_rows: int = MAX_WEIGHT_ROWS,
        optimizer: Ftrl = Ftrl(),
    ) -> LanguageIdentifier:
        """Train on ``text`` and ``lang``, ignoring other columns and rows where either is null.

        Document frequencies are computed over all labelled rows. Every observed n-gram is used as
        a feature; if there are more than ``weight_rows``, they share weight rows by hash. Weights
        are fitted on a sample of at most about ``max_examples`` distinct texts, split equally
        across languages. Every tenth example of each language is held out for temperature scaling.
        Empty training data produces a model with no languages.
        """
        labelled_df = docs.select("text", "lang").dropna()
        sizes = dict(
            labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
        )
        if len(sizes) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        frequencies, idf = compute_document_frequencies(labelled_df, count_ngrams)
        term_index = build_term_index(np.flatnonzero(frequencies))
        term_index[term_index >= 0] %= weight_rows
        initial_weights = np.zeros((term_index.max() + 1, len(sizes)), np.float32)
        is_common = frequencies > _MIN_COMMON_FREQUENCY * sum(sizes.values())
        model = cls(tuple(sorted(sizes)), idf, term_index, initial_weights, is_common)
        if not sizes:
            return model

        with scratch(docs.sparkSession) as save:
            sample_df = save(
                _sample_training_data(labelled_df, sizes, max_examples).repartition(
                    "text"
                )
            )
            train_df = save(
                model._vectors(sample_df.filter(~F.col("set_aside"))).drop("text")
            )
            weights = optimizer.fit(train_df, *initial_weights.shape).astype(np.float32)
            nonzero_rows = np.flatnonzero(weights.any(axis=1))
            features = find(nonzero_rows, term_index).astype(np.int32)
            model = cls(
                model.languages,
                idf,
                features,
                weights[nonzero_rows],
                is_common | (features >= 0),
            )
            return model._calibrated(sample_df.filter("set_aside"))

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add or overwrite ``lang_pred`` and its calibrated probability, ``score``.

        Predictions depend only on the full ``text``, so duplicate rows get the same result. Null,
        empty and letterless texts get ``und`` with a score of 0, as do all texts if the model has
        no languages. Ties go to the language that sorts first. Empty input gives empty output.
        """
        model = share(docs.sparkSession, self)
        schema = "lang_pred string, score double"
        return annotate(
            docs,
            lambda texts: model.value._identify(texts, count_ngrams(texts)),
            schema,
        )

    def keep_identified(
        self,
        docs: DataFrame,
        min_score: float = MIN_SCORE,
        languages: Collection[str] | None = None,
        min_known_ratio: float = MIN_KNOWN_NGRAM_RATIO,
    ) -> DataFrame:
        """Filter to rows in one of ``languages`` (by default, any known one), keeping all columns.

        The predicted language must score at least ``min_score``. The score only ranks the known
        languages against each other, so at least ``min_known_ratio`` of the text's n-grams must
        also be known to the model. A model with no languages drops only texts without letters.
        """
        if unknown := set(languages or ()) - set(self.languages):
            raise ValueError(f"the model has not learned {sorted(unknown)}")
        model = share(docs.sparkSession, self)
        flag_col = unused_column_name(docs)
        allowed_languages = [*(self.languages if languages is None else languages)]

        def flag_accepted(texts: Texts) -> pa.StructArray:
            if not model.value.languages:
                return to_struct_array(**{flag_col: _has_letters(texts)})
            counts = count_ngrams(texts)
            language, score = map(
                np.asarray, model.value._identify(texts, counts).flatten()
            )
            known_margin = counts.weights * (
                model.value.familiar[counts.terms] - min_known_ratio
            )
            is_confident = (score >= min_score) & (
                row_sums(known_margin, counts.offsets) >= 0
            )
            return to_struct_array(
                **{flag_col: is_confident & np.isin(language, allowed_languages)}
            )

        return (
            annotate(docs, flag_accepted, f"{flag_col} boolean")
            .filter(flag_col)
            .drop(flag_col)
        )

    def _identify(self, texts: Texts, counts: SparseRows) -> pa.StructArray:
        label_indices = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if self.languages:
            probabilities = softmax(self._logits(counts) / self.temperature)
            has_letters = _has_letters(texts)
            label_indices[has_letters] = probabilities[has_letters].argmax(axis=1)
            score[has_letters] = probabilities[has_letters].max(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED])
        return to_struct_array(lang_pred=labels.take(label_indices), score=score)

    def _inputs(self, counts: SparseRows) -> SparseRows:
        return counts.tfidf(self.idf).renumbered(self.features)

    def _logits(self, counts: SparseRows) -> np.ndarray:
        return self._inputs(counts).dot(self.weights)

    def _vectors(self, docs: DataFrame) -> DataFrame:
        model = share(docs.sparkSession, self)

        def vectorize(texts: Texts) -> pa.StructArray:
            return model.value._inputs(count_ngrams(texts)).to_arrow()

        return annotate(docs, vectorize, SPARSE_SCHEMA)

    def _calibrated(self, holdout_df: DataFrame) -> LanguageIdentifier:
        model = share(holdout_df.sparkSession, self)
        num_classes = len(self.languages)

        def compute_logits(texts: Texts) -> pa.StructArray:
            offsets = np.arange(len(texts) + 1) * num_classes
            logits = model.value._logits(count_ngrams(texts))
            return to_struct_array(logits=to_list_array(offsets, logits.ravel()))

        logits_df = annotate(holdout_df, compute_logits, "logits array<double>").select(
            "logits", "target"
        )
        logits, targets = (
            from_list_array(c)[1].reshape(-1, num_classes)
            for c in logits_df.toArrow().columns
        )
        return replace(self, temperature=fit_temperature(logits, targets))


def count_ngrams(texts: Texts) -> SparseRows:
    """Count lowercased character n-grams of length 1 to 3, treating non-letters as separators."""
    offsets, code_points = to_code_points([f" {text} " for text in texts.strings()])
    rows = offsets_to_row_indices(offsets, np.uint32)

    def iter_hashed_chunks() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start in range(0, len(code_points), _CHARACTERS_AT_ONCE):
            chunk = slice(start, start + _CHARACTERS_AT_ONCE + _MAX_NGRAM_LENGTH - 1)
            yield _hash_ngrams(
                rows[chunk], _build_lowercase_table().take(code_points[chunk])
            )

    return SparseRows.count(len(texts), iter_hashed_chunks())


def _has_letters(texts: Texts) -> np.ndarray:
    return np.array([any(map(str.isalpha, text)) for text in texts.strings()])


def _hash_ngrams(
    rows: np.ndarray, letters: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and hash bucket of each n-gram that has a letter and lies within one text."""
    ngram_rows, buckets = [], []
    hashes = np.ones(len(letters), np.uint32)
    has_letter = np.zeros(len(letters), bool)
    for shift in range(_MAX_NGRAM_LENGTH):
        last_chars = letters[shift : shift + _CHARACTERS_AT_ONCE]
        count = len(last_chars)
        hashes = (hashes[:count] ^ hashes[:count] >> 15) + last_chars
        hashes *= _HASH_MULTIPLIER
        has_letter = has_letter[:count] | (last_chars > 0)
        is_valid = has_letter & (rows[:count] == rows[shift : shift + count])
        ngram_rows.append(rows[:count][is_valid])
        buckets.append(hashes[is_valid] >> (32 - TERM_BITS))
    return np.concatenate(ngram_rows), np.concatenate(buckets)


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to 0."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    letters = np.flatnonzero(np.strings.isalpha(code_points.view("U1")))
    lowercase = np.zeros_like(code_points)
    lowercase[letters] = [ord(chr(letter).lower()[0]) for letter in letters.tolist()]
    return lowercase


def _sample_training_data(
    labelled_df: DataFrame, sizes: Mapping[str, int], max_examples: int
) -> DataFrame:
    """Sample distinct texts, with a one-hot ``target`` and a ``set_aside`` flag for calibration."""
    languages = sorted(sizes)
    size_by_lang = F.map_from_arrays(
        F.lit(languages), F.lit([sizes[lang] for lang in languages])
    )
    lang_size = size_by_lang[F.col("lang")]
    sample_df = labelled_df.filter(
        is_sampled(max_examples / len(sizes) / lang_size, "example")
    ).distinct()
    target = F.array(*[(F.col("lang") == lang).cast("float") for lang in languages])
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.xxhash64("text"))
    )
    is_holdout = row_number % _CALIBRATION_STEP == 0
    return sample_df.select(
        "text", target.alias("target"), is_holdout.alias("set_aside")
    )
