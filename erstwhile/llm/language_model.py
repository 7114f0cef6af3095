"""Text scoring with a hidden Markov model (HMM) language model.

Each text is tokenized into words, with ASCII letters lowercased, followed by an end token. Every
word in the training corpus has its own emission probabilities. Those of the most frequent words
are broadcast with the model, and the rest stay in a distributed table. During Baum-Welch training,
all rare words share one symbol; a final E-step then distributes each state's probability of that
symbol among them. The model is a proper distribution over the same tokens as the unigram baseline.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erstwhile.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    row_sums,
    iter_row_slices,
    to_list_array,
    to_struct_array,
)
from erstwhile.llm.cluster import (
    MATRIX_ROWS_SCHEMA,
    Batches,
    sum_partial_matrices,
    map_batches,
    to_matrix_rows,
    scratch,
    share,
    stage,
)
from erstwhile.llm.documents import annotate, text_bytes
from erstwhile.llm.hmm import HiddenMarkovModel
from erstwhile.llm.texts import NON_SPACE, Texts

NUM_STATES = 8
ITERATIONS = 5
MAX_COMMON_WORDS = 50_000
SMOOTHING = 0.1

_RARE, _END, _FIRST_WORD = 0, 1, 2
_MIN_COMMON_COUNT = 2

# A state's share of a rare word is quantized to one byte, as -log2(share) in steps of 1/8.
_QUANTIZATION_LEVELS_PER_BIT = 8

_ENCODED_SCHEMA = "symbols binary, rare array<binary>"
_SCORE_SCHEMA = """
    doc_id bigint, among_rare double, unknown bigint, n_tokens bigint, unigram double, chain double
"""
_TOKENS_PER_BATCH = 1 << 20
_TEXT_BYTES_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class Symbols:
    """The vocabulary of common ``words``, with each symbol's smoothed count in ``weights``."""

    words: pa.Array
    weights: np.ndarray

    @property
    def dtype(self) -> np.dtype:
        return np.min_scalar_type(len(self.weights)).newbyteorder("<")

    def read(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with its packed ``symbols`` and its out-of-vocabulary ``rare`` words."""
        broadcast = share(docs.sparkSession, self)
        encoded_df = annotate(
            docs,
            lambda texts: broadcast.value._read(texts),
            _ENCODED_SCHEMA,
            _TEXT_BYTES_PER_BATCH,
        )
        return encoded_df.drop("text")

    def unpacked(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Unpack a ``symbols`` column produced by ``read`` into offsets and symbol ids."""
        packed = Texts.of(column)
        return packed.offsets // self.dtype.itemsize, packed.data.view(self.dtype)

    def _read(self, texts: Texts) -> pa.StructArray:
        words = texts.words(NON_SPACE)
        tokens = words.spellings.to_arrow()
        token_ids = pc.index_in(tokens, self.words)
        token_ids = token_ids.fill_null(_RARE - _FIRST_WORD).to_numpy() + _FIRST_WORD
        symbols = np.insert(token_ids.astype(self.dtype), words.offsets[1:], _END)
        offsets = (words.offsets + np.arange(len(texts) + 1)) * self.dtype.itemsize
        is_rare = token_ids == _RARE
        return to_struct_array(
            symbols=Texts(symbols.view(np.uint8), offsets).to_arrow(),
            rare=to_list_array(
                lengths_to_offsets(is_rare)[words.offsets], tokens.filter(is_rare)
            ),
        )


@dataclass(frozen=True)
class RareWords:
    """Per-state distributions over the words that share the rare symbol.

    ``table`` holds each ``word``, its ``count``, and its quantized state shares in ``levels``.
    ``unknown`` holds the levels for unseen words. Within a state, a word's probability given the
    rare symbol is its smoothed count times the state's share, divided by the state's entry in
    ``totals``.
    """

    table: DataFrame
    unknown: np.ndarray
    totals: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A trained model whose HMM, ``chain``, emits ``symbols``; ``rare`` words share one symbol."""

    tokens: int
    distinct_tokens: int
    symbols: Symbols
    chain: HiddenMarkovModel
    rare: RareWords

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        states: int = NUM_STATES,
        iterations: int = ITERATIONS,
        common_words: int = MAX_COMMON_WORDS,
    ) -> LanguageModel:
        """Count tokens and run ``iterations`` rounds of Baum-Welch over the full corpus.

        Only ``text`` is read, and each text is one sequence regardless of length. Null texts are
        treated as empty, and duplicate rows are counted each time. Frequency ties at the
        ``common_words`` cutoff are broken by byte order. Empty input gives a model with no words.
        """
        texts_df = docs.select(text_bytes())
        with scratch(docs.sparkSession) as save:
            counts_df = map_batches(texts_df, _count_words, "word binary, count bigint")
            counts_df = save(
                counts_df.groupBy("word").agg(F.sum("count").alias("count"))
            )
            num_distinct, num_words = counts_df.agg(
                F.count("*"), F.zeroifnull(F.sum("count"))
            ).first()
            num_texts = texts_df.count()

            frequent_df = counts_df.filter(F.col("count") >= _MIN_COMMON_COUNT)
            vocab = (
                frequent_df.orderBy(F.desc("count"), "word")
                .limit(common_words)
                .toArrow()
            )
            weights = (
                np.concatenate([[0, num_texts], vocab["count"].to_numpy()]) + SMOOTHING
            )
            weights[_RARE] += num_words - vocab["count"].to_numpy().sum()
            weights[_RARE] += SMOOTHING * (num_distinct - vocab.num_rows)
            symbols = Symbols(vocab["word"].combine_chunks(), weights)

            # Sequences are processed in lockstep, so sort to batch similar lengths together.
            sequences_df = save(
                symbols.read(texts_df).sortWithinPartitions(F.length("symbols").desc())
            )
            hmm, rare_prior = _baum_welch(sequences_df, symbols, states, iterations)
            rare_words = _fit_rare_words(sequences_df, symbols, hmm, rare_prior)
        return cls(
            num_words + num_texts,
            num_distinct + (num_texts > 0),
            symbols,
            hmm,
            rare_words,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        ``score`` is the exact log10 probability of the full text, regardless of length.
        ``base_score`` is the log10 probability under the additively smoothed unigram model, and
        ``n_known`` counts the tokens seen in training. A null or empty text is scored as just the
        end token. Null and duplicate ids are passed through, other columns are ignored, and empty
        input gives empty output. A model trained on no data returns 0 for ``n_known`` and
        ``base_score``.
        """
        broadcast = share(
            docs.sparkSession, (self.symbols, self.chain, self.rare.totals)
        )

        def score_texts(batches: Batches) -> Batches:
            symbols, hmm, totals = broadcast.value
            for batch in batches:
                offsets, sequence = symbols.unpacked(batch["symbols"])
                unigram = row_sums(np.log10(symbols.weights)[sequence], offsets)
                shares = _dequantize_shares(batch["levels"].flatten(), len(totals))
                rare_emission = (
                    shares * hmm.emission[:, _RARE] * symbols.weights[_RARE] / totals
                ).T
                sequence = sequence.astype(np.int32)
                sequence[sequence == _RARE] = len(symbols.weights) + np.arange(
                    len(shares)
                )
                extended_hmm = replace(
                    hmm, emission=np.hstack([hmm.emission, rare_emission])
                )
                likelihoods = extended_hmm.log10_likelihoods(offsets, sequence)
                scores = {
                    "n_tokens": np.diff(offsets),
                    "unigram": unigram,
                    "chain": likelihoods,
                }
                passthrough = {
                    name: batch[name] for name in ("doc_id", "among_rare", "unknown")
                }
                yield pa.record_batch(passthrough | scores)

        with scratch(docs.sparkSession) as save:
            encoded_df = self.symbols.read(
                docs.select(F.col("doc_id").cast("long"), "text")
            )
            encoded_df = save(
                encoded_df.withColumn("row", F.monotonically_increasing_id())
            )
            joined_df = encoded_df.drop("rare").join(
                save(self._looked_up(encoded_df)), "row", "left"
            )
            scored_df = stage(map_batches(joined_df, score_texts, _SCORE_SCHEMA))
        rare_log_prob = F.coalesce("among_rare", F.lit(0.0))
        log_total = math.log10(self.tokens + SMOOTHING * (self.distinct_tokens + 1))
        return scored_df.select(
            "doc_id",
            "n_tokens",
            (F.col("n_tokens") - F.zeroifnull("unknown") - int(not self.tokens)).alias(
                "n_known"
            ),
            (F.col("unigram") - F.col("n_tokens") * log_total + rare_log_prob).alias(
                "base_score"
            ),
            (F.col("chain") + rare_log_prob).alias("score"),
        )

    def _looked_up(self, encoded_df: DataFrame) -> DataFrame:
        """Join rare words to the rare word table and aggregate by ``row``.

        Returns their ``levels`` in text order, their total log10 unigram probability given the
        rare symbol (``among_rare``), and the number of unseen words (``unknown``).
        """
        words_df = encoded_df.select("row", F.posexplode("rare").alias("place", "word"))
        probability = (F.zeroifnull("count") + SMOOTHING) / float(
            self.symbols.weights[_RARE]
        )
        levels = F.coalesce("levels", F.lit(self.rare.unknown.tobytes())).alias(
            "levels"
        )
        return (
            words_df.join(self.rare.table, "word", "left")
            .groupBy("row")
            .agg(
                F.sort_array(F.collect_list(F.struct("place", levels)))["levels"].alias(
                    "levels"
                ),
                F.sum(F.log10(probability)).alias("among_rare"),
                F.count_if(F.col("count").isNull()).alias("unknown"),
            )
        )


def _count_words(batches: Batches) -> Batches:
    for batch in batches:
        blocks = Texts.of(batch["text"]).blocks()
        words = pa.chunked_array(
            [block.words(NON_SPACE).spellings.to_arrow() for block in blocks]
        )
        yield pa.record_batch(words.value_counts().flatten(), names=["word", "count"])


def _baum_welch(
    sequences_df: DataFrame, symbols: Symbols, states: int, iterations: int
) -> tuple[HiddenMarkovModel, np.ndarray]:
    """Train the HMM and return it with each state's share of the rare symbol."""
    unigram = symbols.weights / symbols.weights.sum()
    hmm = HiddenMarkovModel.initial(unigram, states)
    rare_counts = np.ones(states)
    for _ in range(iterations):
        counts = _expected_counts(sequences_df, symbols, hmm)
        hmm = HiddenMarkovModel.from_counts(counts, unigram)
        rare_counts = counts[_RARE] + 1
    return hmm, rare_counts / rare_counts.sum()


def _iter_symbol_batches(
    symbols: Symbols, column: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield offsets and symbol ids in batches, without splitting any text."""
    offsets, sequence = symbols.unpacked(column)
    for start, end in iter_row_slices(offsets, _TOKENS_PER_BATCH):
        yield offsets[start : end + 1] - offsets[start], sequence[
            offsets[start] : offsets[end]
        ]


def _expected_counts(
    sequences_df: DataFrame, symbols: Symbols, hmm: HiddenMarkovModel
) -> np.ndarray:
    broadcast = share(sequences_df.sparkSession, (symbols, hmm))
    shape = hmm.counts_shape

    def count_states(batches: Batches) -> Batches:
        (symbols, hmm), counts = broadcast.value, np.zeros(shape)
        for batch in batches:
            for symbol_batch in _iter_symbol_batches(symbols, batch["symbols"]):
                counts += hmm.expected_counts(*symbol_batch)
        yield to_matrix_rows(counts)

    counts = sum_partial_matrices(
        map_batches(sequences_df.select("symbols"), count_states, MATRIX_ROWS_SCHEMA),
        shape,
    )
    broadcast.destroy()
    return counts


def _fit_rare_words(
    sequences_df: DataFrame, symbols: Symbols, hmm: HiddenMarkovModel, prior: np.ndarray
) -> RareWords:
    """Estimate each rare word's state shares, smoothed with one pseudocount split by ``prior``."""
    broadcast = share(sequences_df.sparkSession, (symbols, hmm))
    states = len(prior)
    state_cols = [f"state{state}" for state in range(states)]

    def count_states(batches: Batches) -> Batches:
        symbols, hmm = broadcast.value
        for batch in batches:
            words = batch["rare"].flatten().dictionary_encode()
            cursor = 0
            word_ids = words.indices.to_numpy()
            counts = np.zeros((states, len(words.dictionary)))
            for offsets, sequence in _iter_symbol_batches(symbols, batch["symbols"]):
                positions, posteriors, _ = hmm.posteriors(offsets, sequence)
                rare_idx = np.flatnonzero(sequence[positions] == _RARE)
                for state_counts, probs in zip(
                    counts, posteriors[:, rare_idx[positions[rare_idx].argsort()]]
                ):
                    state_counts += np.bincount(
                        word_ids[cursor : cursor + len(rare_idx)],
                        probs,
                        len(state_counts),
                    )
                cursor += len(rare_idx)
            word_counts = {"word": words.dictionary, "count": np.bincount(word_ids)}
            yield pa.record_batch(
                word_counts | dict(zip(state_cols, counts.astype(np.float32)))
            )

    def quantize_shares(batches: Batches) -> Batches:
        for batch in batches:
            counts = from_list_array(batch["states"])[1].reshape(-1, states) + prior
            levels = _levels(counts / counts.sum(axis=1, keepdims=True)).ravel()
            packed = Texts(levels, np.arange(batch.num_rows + 1) * states).to_arrow()
            yield batch.drop_columns("states").append_column("levels", packed)

    def sum_state_totals(batches: Batches) -> Batches:
        for batch in batches:
            counts = batch["count"].to_numpy() + SMOOTHING
            yield to_matrix_rows(
                counts[None, :] @ _dequantize_shares(batch["levels"], states)
            )

    schema = ", ".join(
        ["word binary, count bigint", *(f"{name} float" for name in state_cols)]
    )
    aggregations = F.sum("count").alias("count"), F.array(
        *map(F.sum, state_cols)
    ).alias("states")
    counts_df = (
        map_batches(sequences_df, count_states, schema)
        .groupBy("word")
        .agg(*aggregations)
    )
    levels_df = stage(
        map_batches(
            counts_df, quantize_shares, "word binary, count bigint, levels binary"
        )
    )
    (seen_totals,) = sum_partial_matrices(
        map_batches(levels_df.drop("word"), sum_state_totals, MATRIX_ROWS_SCHEMA),
        (1, states),
    )
    unknown_levels = _levels(prior)
    return RareWords(
        levels_df,
        unknown_levels,
        seen_totals
        + SMOOTHING * _dequantize_shares([unknown_levels.tobytes()], states)[0],
    )


def _levels(shares: np.ndarray) -> np.ndarray:
    return np.minimum(
        np.rint(-_QUANTIZATION_LEVELS_PER_BIT * np.log2(shares)), 255
    ).astype(np.uint8)


def _dequantize_shares(levels: pa.Array | list[bytes], states: int) -> np.ndarray:
    return np.exp2(-np.arange(256) / _QUANTIZATION_LEVELS_PER_BIT)[
        Texts.of(levels).data
    ].reshape(-1, states)
