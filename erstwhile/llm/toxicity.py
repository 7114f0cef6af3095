"""Toxicity scoring with weak supervision.

1. Labeling functions (voters) based on lexicons and patterns vote on every document. If labels are
   available, extra lexicons are mined from them to cover languages and jargon that the standard
   lexicons miss.
2. A generative label model learns the voters' accuracies and correlations from the votes over the
   whole corpus, and converts each document's votes into a toxicity probability.
3. A linear classifier over words and stems is trained on those probabilities. Only the classifier
   is used for scoring, so it also generalizes to words that co-occur with lexicon terms.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erstwhile.llm.arrays import run_offsets, to_struct_array
from erstwhile.llm.cluster import Batches, Stage, map_batches, scratch, share
from erstwhile.llm.documents import annotate, text_bytes
from erstwhile.llm.label_model import LabelModel
from erstwhile.llm.logistic import Ftrl, softmax
from erstwhile.llm.texts import Texts
from erstwhile.llm.tfidf import SPARSE_SCHEMA, SparseRows
from erstwhile.llm.voters import Lexicon, Panel, TermSet, is_stem, extract_terms

MAX_EXAMPLES = 20_000
TRAINING_CONFIG = Ftrl(rate=1.0, l1=0.5, l2=0.01, damping=1.0, epochs=3, min_steps=300)

# Limits the number of vote patterns, which are all collected to the driver to fit the label model.
MAX_VOTERS = 22

# Minimum log-likelihood ratios for a term to become a feature or be added to a mined lexicon.
# Mined terms also need a minimum lift: their frequency in toxic documents relative to clean ones.
_MIN_FEATURE_EVIDENCE = 4.0
_MIN_LEXICON_EVIDENCE = 7.0
_MIN_LEXICON_LIFT = 25.0
_TEXT_BYTES_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class ToxicityClassifier:
    """A trained classifier, along with the voters and label model that produced its labels."""

    panel: Panel
    label_model: LabelModel
    vocabulary: TermSet
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame | None = None,
        panel: Panel | None = None,
        max_examples: int = MAX_EXAMPLES,
    ) -> ToxicityClassifier:
        """Train on ``docs`` and optional ``labels`` (``doc_id``, ``toxic``).

        The label model is fitted on all distinct texts. Lexicon mining and classifier training each
        use a class-balanced sample of at most ``max_examples`` documents. Every discriminative term
        in the training sample is a feature, and the L1 penalty selects which get a nonzero weight.

        Null labels, null ids and labels with no matching document are ignored. Conflicting labels
        resolve to toxic. Other columns are ignored. If the corpus is empty or has no toxicity
        signal, every text will score below 0.5.
        """
        spark = docs.sparkSession
        docs = docs.select("doc_id", "text")
        if labels is None:
            labels = spark.createDataFrame([], "doc_id bigint, toxic int")
        labels = labels.select(
            "doc_id", F.col("toxic").cast("boolean").cast("double")
        ).dropna()
        with scratch(spark) as save:
            labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
            labels = save(labels.join(docs, "doc_id", "left_semi"))
            sampled_labels, _ = _sample_balanced(labels, "doc_id", max_examples)
            labeled_docs = save(
                docs.join(sampled_labels, "doc_id").select("text", "toxic").distinct()
            )
            panel = panel or Panel.standard()
            panel = replace(
                panel, lexicons=[*_mine_lexicons(labeled_docs), *panel.lexicons]
            )

            label_model, posteriors = _generate_weak_labels(docs, labels, panel, save)
            sampled_labels, sampling_rates = _sample_balanced(
                posteriors, "version", max_examples
            )
            sample = save(
                docs.select(_version(), "text")
                .join(sampled_labels, "version")
                .distinct()
            )
            vocabulary = TermSet(
                np.sort(_find_discriminative_terms(sample)["term"].to_numpy())
            )
            model = cls(
                panel, label_model, vocabulary, np.zeros((vocabulary.width + 1, 2))
            )
            weights = TRAINING_CONFIG.fit(
                save(model._examples(sample)), *model.weights.shape
            )
        # Correct the intercept for balanced sampling. The epsilon breaks ties in favor of clean.
        weights[0] += np.array([1e-6, 0]) - np.log(sampling_rates)
        return replace(model, weights=weights)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add the toxicity probability as ``score``, replacing any existing column of that name.

        The score depends only on the full ``text``, so duplicate rows get the same score. Null and
        empty texts score the same as a text with no vocabulary terms. Empty input produces empty
        output.
        """
        model = share(docs.sparkSession, self)

        def compute_scores(texts: Texts) -> pa.StructArray:
            logits = model.value._inputs(texts).dot(model.value.weights)
            return to_struct_array(score=softmax(logits)[:, 1])

        return annotate(docs, compute_scores, "score double")

    def voter_accuracies(self) -> dict[str, float]:
        """Return each voter's estimated probability of being correct when it fires."""
        return dict(zip(self.panel.names, self.label_model.accuracies().tolist()))

    def _inputs(self, texts: Texts) -> SparseRows:
        """Build feature vectors: a constant for the intercept, then log-scaled term counts."""
        counts = self.vocabulary.count(texts)
        terms = np.insert(counts.terms + 1, counts.offsets[:-1], 0)
        weights = np.insert(1 + np.log(counts.weights), counts.offsets[:-1], 1)
        return SparseRows(counts.offsets + np.arange(len(texts) + 1), terms, weights)

    def _examples(self, sample: DataFrame) -> DataFrame:
        model = share(sample.sparkSession, self)
        features = annotate(
            sample, lambda texts: model.value._inputs(texts).to_arrow(), SPARSE_SCHEMA
        )
        return features.select(
            "terms", "weights", F.array(1 - F.col("toxic"), "toxic").alias("target")
        )


def _version() -> Column:
    return F.xxhash64("text").alias("version")


def _sample_balanced(
    df: DataFrame, key: str, max_rows: int
) -> tuple[DataFrame, np.ndarray]:
    """Return a broadcast-hinted sample of up to ``max_rows`` and the (clean, toxic) sampling rates."""
    is_toxic = F.col("toxic") >= 0.5
    class_counts = np.array(df.agg(F.count_if(~is_toxic), F.count_if(is_toxic)).first())
    rates = np.minimum(max_rows / 2 / np.maximum(class_counts, 1), 1)
    rate = F.when(is_toxic, float(rates[1])).otherwise(float(rates[0]))
    scaled_hash = F.pmod(F.xxhash64(key), F.lit(2**40)) / 2**40 / rate
    return (
        F.broadcast(
            df.filter(scaled_hash < 1).orderBy(scaled_hash, key).limit(max_rows)
        ),
        rates,
    )


def _generate_weak_labels(
    docs: DataFrame, labels: DataFrame, panel: Panel, save: Stage
) -> tuple[LabelModel, DataFrame]:
    """Fit the label model and return it with a ``toxic`` probability per text hash (``version``)."""
    if len(panel.names) > MAX_VOTERS:
        raise ValueError(
            f"at most {MAX_VOTERS} voters can be modelled, mined ones included"
        )
    shared_panel = share(docs.sparkSession, panel)
    bit_positions = np.arange(len(panel.names))

    def compute_vote_masks(texts: Texts) -> pa.StructArray:
        return to_struct_array(
            ballot=shared_panel.value.votes(texts) @ (1 << bit_positions)
        )

    doc_votes = annotate(docs, compute_vote_masks, "ballot bigint").select(
        "doc_id", _version(), "ballot"
    )
    doc_votes = doc_votes.join(labels, "doc_id", "left").groupBy("version", "ballot")
    doc_votes = save(doc_votes.agg(F.max("toxic").alias("toxic")))
    patterns = doc_votes.groupBy("ballot", "toxic").count().toArrow().sort_by("ballot")
    vote_masks, known_labels, counts = (
        column.to_numpy() for column in patterns.columns
    )
    votes = (vote_masks[:, None] >> bit_positions & 1).astype(np.int8)
    initial_probs = 1 - 0.5 ** votes[:, : len(panel.lexicons)].sum(axis=1)
    model = LabelModel.fit(votes, counts, known_labels, initial_probs)

    unique_indices = run_offsets(vote_masks)[:-1]
    posterior_table = pa.table(
        {
            "ballot": vote_masks[unique_indices],
            "posterior": model.posterior(votes[unique_indices]),
        }
    )
    scored = doc_votes.join(
        F.broadcast(docs.sparkSession.createDataFrame(posterior_table)), "ballot"
    )
    return model, scored.select(
        "version", F.coalesce("toxic", "posterior").alias("toxic")
    )


def _mine_lexicons(labeled_docs: DataFrame) -> list[Lexicon]:
    """Build lexicons from the words and stems that occur almost exclusively in toxic documents."""
    term_stats = _find_discriminative_terms(labeled_docs)
    terms, evidence, lift = (column.to_numpy() for column in term_stats.columns)
    terms = terms[(evidence >= _MIN_LEXICON_EVIDENCE) & (lift >= _MIN_LEXICON_LIFT)]
    lexicons = []
    for kind, lexicon_terms in (
        ("words", terms[~is_stem(terms)]),
        ("stems", terms[is_stem(terms)]),
    ):
        lexicons.append(Lexicon(f"mined {kind}, twice", lexicon_terms, min_hits=2))
        lexicons += [
            Lexicon(f"mined {kind} {half + 1}", lexicon_terms[half::2])
            for half in range(2)
        ]
    return [lexicon for lexicon in lexicons if len(lexicon.terms)]


def _find_discriminative_terms(sample: DataFrame) -> pa.Table:
    """Return ``term``, ``evidence`` and ``lift`` for the sample's terms that predict ``toxic``."""

    def count_terms_by_class(batches: Batches) -> Batches:
        for batch in batches:
            toxic_probs = batch["toxic"].to_numpy()
            for texts in Texts.of(batch["text"]).blocks(_TEXT_BYTES_PER_BATCH):
                row_indices, terms = extract_terms(texts)
                terms, term_indices = np.unique(terms, return_inverse=True)
                pairs = np.sort(term_indices * len(texts) + row_indices)
                term_indices, row_indices = np.divmod(
                    pairs[run_offsets(pairs)[:-1]], len(texts)
                )
                toxic, clean = (
                    np.bincount(term_indices, class_probs[row_indices]).astype(
                        np.float64
                    )
                    for class_probs in (toxic_probs, 1 - toxic_probs)
                )
                yield pa.record_batch({"term": terms, "toxic": toxic, "clean": clean})
                toxic_probs = toxic_probs[len(texts) :]

    num_docs, total_toxic = sample.agg(F.count("*"), F.sum("toxic")).first()
    prior = ((total_toxic or 0) + 0.5) / (num_docs + 1)
    schema = "term bigint, toxic double, clean double"
    partial_counts = map_batches(
        sample.select(text_bytes(), "toxic"), count_terms_by_class, schema
    )
    toxic = F.sum("toxic") + 1e-9
    clean = F.sum("clean") + 1e-9
    evidence = toxic * F.log(toxic / (toxic + clean) / prior)
    evidence += clean * F.log(clean / (toxic + clean) / (1 - prior))
    lift = toxic / prior / ((clean + 0.25) / (1 - prior))
    term_stats = partial_counts.groupBy("term").agg(
        evidence.alias("evidence"), lift.alias("lift")
    )
    selected_terms = term_stats.filter(
        F.col("evidence") >= _MIN_FEATURE_EVIDENCE
    ).toArrow()
    return selected_terms.sort_by([("evidence", "descending"), ("term", "ascending")])
