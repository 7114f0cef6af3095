"""Corpus-wide deduplication of exact and near-duplicate lines using MinHash LSH.

1. Identical lines are deduplicated, recording the first occurrence of each distinct line.
2. Each line's MinHash signature over character shingles is split into bands. Lines that match in a
   band share a bucket (``line_buckets``).
3. Candidates in each bucket are verified by the exact Jaccard similarity of their shingle sets, in
   tiles of bounded size. No edge is lost, however large the bucket is (``line_links``).
4. Union-find merges the verified edges into connected components, and the first line of each
   component is kept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erstwhile.llm.arrays import from_list_array, to_struct_array
from erstwhile.llm.cluster import scratch, stage
from erstwhile.llm.documents import document_key, text_bytes, join_annotations
from erstwhile.llm.line_buckets import LineSimilarity, find_shared_buckets
from erstwhile.llm.line_links import find_line_components
from erstwhile.llm.texts import Texts
from erstwhile.operators.joins import MAX_BROADCAST_KEYS

_WHITESPACE = " \t\r\x0b\x0c"


def dedup_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Deduplicate similar lines, keeping the first of each group by ``doc_id``, then by position.

    Returns every row with its ``text`` rewritten and with ``n_lines`` and ``n_lines_removed``
    added, overwriting existing columns of those names. Other columns pass through, including nulls.

    Text is split on line feeds, and lines are compared in full regardless of length. Blank lines
    are always kept. Null or empty text has no lines and is left unchanged. Rows with the same
    ``doc_id`` and ``text`` are treated as one document and get the same result. Null ids sort
    first, and different texts with the same id are ordered by hash. Empty input gives empty output.
    """
    annotated, struct_col = _rewrite_documents(docs, similarity)
    text = F.when(F.col("text").isNotNull(), F.col(struct_col)["text"].cast("string"))
    counts = {
        field: F.col(struct_col)[field] for field in ("n_lines", "n_lines_removed")
    }
    return annotated.withColumns({"text": text, **counts}).drop(struct_col)


def drop_repeated_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    length_column: str | None = None,
) -> DataFrame:
    """Deduplicate like ``dedup_lines``, but add no columns and drop rows that end up blank.

    If ``docs`` has ``length_column``, it is updated to the character count of the new text.
    """
    annotated, struct_col = _rewrite_documents(docs, similarity, blank_too=False)
    rewritten = annotated.withColumn(
        "text", F.col(struct_col)["text"].cast("string")
    ).drop(struct_col)
    if length_column not in docs.columns:
        return rewritten
    length = F.length("text").cast(docs.schema[length_column].dataType)
    return rewritten.withColumn(length_column, length)


def _rewrite_documents(
    docs: DataFrame, similarity: LineSimilarity, blank_too: bool = True
) -> tuple[DataFrame, str]:
    """Add a struct column of new text and line counts; return the DataFrame and the column name."""
    annotated, struct_col = join_annotations(
        docs, _find_first_occurrences(docs, similarity)
    )
    if not blank_too:
        annotated = annotated.filter(F.col(struct_col).isNotNull())
    rewrite_udf = F.arrow_udf(
        _filter_lines, "text binary, n_lines bigint, n_lines_removed bigint"
    )
    return (
        annotated.withColumn(
            struct_col, rewrite_udf(text_bytes(), F.col(struct_col)["kept"])
        ),
        struct_col,
    )


def _filter_lines(texts: pa.Array, kept: pa.Array) -> pa.Array:
    offsets, positions = (array.tolist() for array in from_list_array(kept))
    rewritten, counts = [], []
    for text, start, end in zip(Texts.of(texts), offsets, offsets[1:]):
        lines, kept_positions = text.split(b"\n") if text else [], set(
            positions[start:end]
        )
        kept_lines = [
            line
            for i, line in enumerate(lines)
            if i in kept_positions or not line.strip()
        ]
        rewritten.append(b"\n".join(kept_lines))
        counts.append((len(lines), len(lines) - len(kept_lines)))
    n_lines, n_removed = np.array(counts, np.int64).T
    return to_struct_array(
        text=pa.array(rewritten, pa.binary()),
        n_lines=n_lines,
        n_lines_removed=n_removed,
    )


def _find_first_occurrences(docs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return, per ``document``, the ``kept`` positions of lines that are first in their group."""
    exploded = docs.select(document_key(), F.posexplode(F.split("text", "\n")))
    exploded = exploded.toDF("document", "position", "line").filter(
        F.ltrim("line", F.lit(_WHITESPACE)) != ""
    )
    distinct_lines = exploded.groupBy("line").agg(
        F.min(F.struct("document", "position")).alias("first")
    )
    with scratch(docs.sparkSession) as save:
        # The ids only need to be unique; materializing them keeps them stable from here on.
        lines = save(distinct_lines.withColumn("node", F.monotonically_increasing_id()))
        members = save(find_shared_buckets(lines, similarity))
        candidate_ids = save(members.select("node").distinct())
        if candidate_ids.count() <= MAX_BROADCAST_KEYS:
            candidate_ids = F.broadcast(candidate_ids)
        candidates = save(lines.join(candidate_ids, "node", "left_semi"))
        clustered = candidates.join(
            find_line_components(members, candidates, similarity, save), "node", "left"
        )
        representatives = clustered.groupBy(F.coalesce("root", "node")).agg(
            F.min("first").alias("first")
        )
        singletons = lines.join(candidate_ids, "node", "left_anti")
        return stage(
            _group_by_document(
                representatives.select("first.*").union(singletons.select("first.*"))
            )
        )


def _group_by_document(first_occurrences: DataFrame) -> DataFrame:
    # Flatten the key, because Spark sorts numeric columns much faster than structs.
    key_cols = ["doc_id", "version"]
    flattened = first_occurrences.select("document.*", "position").repartition(
        *key_cols
    )
    kept_positions = flattened.groupBy(*key_cols).agg(
        F.collect_list("position").alias("kept")
    )
    return kept_positions.select(F.struct(*key_cols).alias("document"), "kept")
