"""Predefined jobs that each apply one operator to a whole table and report per-row results.

A data directory holds ``documents.parquet`` (doc_id, text, lang), ``labels.parquet``
(doc_id, toxic), ``benchmark.parquet`` (item_id, text), ``embeddings.parquet`` (vec_id, embedding),
``conversations.parquet`` (conv_id, turn, role, text) or ``files.parquet`` (doc_id, path, text).
Jobs that train a model use a deterministic holdout split, so their output can also be used to
evaluate it. Long outputs are reported as SHA-256 digests to make runs easy to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erstwhile.llm import bpe, repeats
from erstwhile.llm.conversations import CHUNK_ROWS, repair_conversations
from erstwhile.llm.decontamination import WINDOW_WORDS, find_contamination
from erstwhile.llm.documents import document_key
from erstwhile.llm.language_id import LanguageIdentifier
from erstwhile.llm.language_model import LanguageModel
from erstwhile.llm.licenses import MIN_SIMILARITY, scan_licenses
from erstwhile.llm.line_dedup import LineSimilarity, dedup_lines
from erstwhile.llm.neighbours import NUM_NEIGHBOURS, VectorIndex
from erstwhile.llm.periodic_runs import MIN_REPEATS, MIN_WORDS, collapse_runs
from erstwhile.llm.pii import PiiTagger, label_by_patterns, redact
from erstwhile.llm.pii_patterns import KINDS
from erstwhile.llm.simhash import MAX_DISTANCE, SHINGLE_WORDS, find_near_duplicates
from erstwhile.llm.toxicity import ToxicityClassifier

_RUN_FIELDS = ("start", "length", "period")
_SPAN_FIELDS = ("kind", "start", "end")


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Test whether the CRC-32 of the ``doc_id`` string maps to ``fold``; false for a null id."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on 80% of the documents and score all of them."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    model = ToxicityClassifier.fit(
        docs.filter(~held_out), read(spark, data_dir, "labels")
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return model.score(docs).select("doc_id", held_out, "score", predicted)


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on 90% of the documents and score all of them."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(0, 10)
    model = LanguageModel.fit(docs.filter(~held_out))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, query_step: int = 100, k: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Index all embeddings and find the nearest neighbours of ids divisible by ``query_step``."""
    vectors = read(spark, data_dir, "embeddings")
    return VectorIndex.build(vectors).search(
        vectors.filter(F.col("vec_id") % query_step == 0), k
    )


def file_licenses(
    spark: SparkSession, data_dir: str, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Detect the license that each file declares or inherits from an ancestor directory."""
    return scan_licenses(read(spark, data_dir, "files"), min_similarity=min_similarity)


def benchmark_overlap(
    spark: SparkSession, data_dir: str, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Count the words in each document that are part of a matched benchmark passage."""
    docs, benchmark = (
        read(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, window_words).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on two thirds of the documents and classify all of them."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    model = LanguageIdentifier.fit(docs.filter(~held_out))
    return model.predict(docs).select("doc_id", held_out, "lang_pred", "score")


def repeated_passages(
    spark: SparkSession,
    data_dir: str,
    min_bytes: int = repeats.MIN_BYTES,
    min_words: int = repeats.MIN_WORDS,
) -> DataFrame:
    """Remove long duplicated passages from every document and summarize the remaining text.

    A passage of many short words may fall below ``min_bytes`` and be kept. ``n_repeated_words``
    still counts the words in all repeated passages of at least ``min_words`` words.
    """
    docs = read(spark, data_dir, "documents")
    report = repeats.remove_repeats(docs, min_bytes).select(
        document_key(),
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
    with_word_counts = report.join(
        repeats.count_repeated_words(docs, min_words), "document", "left"
    )
    return with_word_counts.drop("document").fillna(0, "n_repeated_words")


def near_duplicate_groups(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near-duplicates."""
    groups = find_near_duplicates(
        read(spark, data_dir, "documents"), shingle_words, max_distance
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def deduplicated_lines(
    spark: SparkSession, data_dir: str, threshold: float = LineSimilarity.threshold
) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line from each document."""
    deduplicated = dedup_lines(
        read(spark, data_dir, "documents"), LineSimilarity(threshold)
    )
    return deduplicated.select("doc_id", "n_lines", "n_lines_removed", "text")


def token_round_trip(
    spark: SparkSession, data_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Encode each document with a byte-level BPE vocabulary, then decode the token ids."""
    docs = read(spark, data_dir, "documents")
    token_ids_str = F.concat_ws(" ", F.col("token_ids").cast("array<string>"))
    return bpe.round_trip(docs, bpe.Vocabulary.load(ranks_file)).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(token_ids_str, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repaired_conversations(
    spark: SparkSession, data_dir: str, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Repair each conversation with the fewest edits so that user and assistant turns alternate."""
    return repair_conversations(
        read(spark, data_dir, "conversations"), chunk_rows
    ).turns()


def periodic_runs(
    spark: SparkSession,
    data_dir: str,
    min_words: int = MIN_WORDS,
    min_repeats: int = MIN_REPEATS,
) -> DataFrame:
    """Find periodic runs (consecutive repetitions) in each document and report the longest."""
    return summarize_runs(read(spark, data_dir, "documents"), min_words, min_repeats)


def unlooped_documents(
    spark: SparkSession,
    data_dir: str,
    min_words: int = MIN_WORDS,
    min_repeats: int = MIN_REPEATS,
) -> DataFrame:
    """Collapse every periodic run to a single period, preserving the document's layout."""
    docs = read(spark, data_dir, "documents")
    text = F.when(F.col("text").isNotNull(), F.col("collapsed")).alias("text")
    collapsed = collapse_runs(docs, min_words, min_repeats, keep_layout=True)
    return collapsed.select("doc_id", "n_words", "n_dropped", text)


def summarize_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Return each document's run count, longest run (the first, if tied) and output digests."""
    runs = F.col("runs")
    longest = F.get(
        runs, F.array_position(runs["length"], F.array_max(runs["length"])) - 1
    )
    lines = F.transform(
        runs, lambda run: F.concat(_concat_fields(run, ",", *_RUN_FIELDS), F.lit("\n"))
    )
    return collapse_runs(docs.select("doc_id", "text"), min_words, min_repeats).select(
        "doc_id",
        F.size(runs).cast("long").alias("n_runs"),
        *[longest[name].alias(name) for name in _RUN_FIELDS],
        F.call_function("div", 1000 * longest["length"], longest["period"]).alias(
            "exponent_milli"
        ),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's pattern-matched PII spans by kind, and list all detected spans."""

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("base_spans", lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    def format_spans(spans_col: str) -> Column:
        return F.array_join(
            F.transform(
                spans_col, lambda span: _concat_fields(span, ":", *_SPAN_FIELDS)
            ),
            ",",
        )

    return _tag_pii(read(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, KINDS),
        F.sha2(format_spans("base_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def redacted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace every detected PII span in each document with a placeholder."""
    return redact(_tag_pii(read(spark, data_dir, "documents"))).select("doc_id", "text")


def tagger_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the PII tagger against pattern-based labels on a 20% holdout set."""
    labelled = label_by_patterns(read(spark, data_dir, "documents"))
    held_out = in_fold(0, 5)
    return PiiTagger.fit(labelled.filter(~held_out)).evaluate(labelled.filter(held_out))


def _tag_pii(docs: DataFrame) -> DataFrame:
    docs = docs.select("doc_id", "text")
    return PiiTagger.fit(label_by_patterns(docs)).tag(docs)


def _concat_fields(record: Column, separator: str, *fields: str) -> Column:
    return F.concat_ws(separator, *[record[name].cast("string") for name in fields])


JOBS = (
    toxicity_scores,
    text_likelihoods,
    nearest_embeddings,
    file_licenses,
    benchmark_overlap,
    document_languages,
    repeated_passages,
    near_duplicate_groups,
    deduplicated_lines,
    token_round_trip,
    repaired_conversations,
    periodic_runs,
    unlooped_documents,
    personal_data_spans,
    redacted_documents,
    tagger_accuracy,
)
