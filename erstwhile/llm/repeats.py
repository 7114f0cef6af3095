"""Exact substring deduplication of a corpus using run-length indexes.

A corpus is too large to index in one task, so its windows (all substrings of the minimum length)
are partitioned such that equal windows are co-located. The partition key is the window's anchor:
the minimum hash of its fixed-length substrings (k-mers). Adjacent windows usually share an anchor
and are shuffled together as one segment.

Non-periodic segments with a unique anchor cannot match and are filtered out, and identical segments
are deduplicated and sent once with a count. Segments are grouped by anchor into run-length
Burrows-Wheeler indexes, whose matching statistics identify the long matches. Each match is then
joined back to every occurrence of its segment. A skewed anchor, with too many distinct segments for
one index, is repartitioned using longer k-mers, so no repeat is missed.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from erstwhile.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    rolling_hashes,
    run_offsets,
    iter_row_slices,
    sliding_window_reduce,
    to_list_array,
    to_struct_array,
    rebatch_by_key,
)
from erstwhile.llm.cluster import Batches, Stage, map_batches, scratch, stage
from erstwhile.llm.documents import (
    DOCUMENT_KEY_TYPE,
    annotate,
    document_key,
    text_bytes,
    join_annotations,
)
from erstwhile.llm.run_index import RunIndex
from erstwhile.llm.texts import NON_SPACE, Texts
from erstwhile.operators.joins import splittable_join

MIN_BYTES = 400
MIN_WORDS = 51
MAX_SEGMENTS = 2048

# Maximum windows per segment at each level. At the last level, the anchor hashes the whole window.
_WINDOWS_PER_SEGMENT = (300, 16, 1)
_INDEX_BYTES = 1 << 18
_WINDOWS_PER_BATCH = 1 << 15
_POSITION_MASK = np.uint64(2 * _WINDOWS_PER_BATCH - 1)

# Each word is encoded as three bytes of its hash. Only the first byte has its high bit set.
_BYTES_PER_WORD = 3

_PIECE_KEY = ["document", "origin"]
_VARIANT_KEY = ["anchor", "digest_high", "digest_low"]
_VARIANT_SCHEMA = "anchor bigint, digest_high bigint, digest_low bigint"
_SEGMENT_SCHEMA = f"""
    document {DOCUMENT_KEY_TYPE}, origin bigint, start bigint, size bigint, periodic boolean,
    {_VARIANT_SCHEMA}
"""
_SEGMENT_TEXT_SCHEMA = f"""
    document {DOCUMENT_KEY_TYPE}, origin bigint, text binary, {_VARIANT_SCHEMA}, copies bigint,
    variants bigint
"""
_MATCH_SCHEMA = f"{_VARIANT_SCHEMA}, low bigint, high bigint"
_RESULT_SCHEMA = """
    kept binary, n_bytes bigint, n_removed bigint,
    removed_spans array<struct<start: bigint, end: bigint>>
"""


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, max_segments: int = MAX_SEGMENTS
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that occurs more than once in the corpus.

    Adds ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and the maximal
    ``removed_spans`` (``start`` inclusive, ``end`` exclusive), overwriting columns with those
    names. Other columns pass through, including nulls. ``kept`` is binary because a span may end
    in the middle of a character.

    Texts are read as UTF-8 and never truncated; null is treated as empty. Matches may overlap or
    occur within one document, but never cross a document boundary. All occurrences are removed,
    including those in duplicate rows or rows with a null id. Empty input produces empty output.
    ``max_segments`` limits the size of an index and does not affect the result.
    """
    spans_df = _find_repeated_spans(
        docs.select(document_key(), text_bytes()), min_bytes, max_segments
    )
    annotated_df, annotation_col = join_annotations(docs, spans_df)
    result = F.arrow_udf(_remove_spans, _RESULT_SCHEMA)(
        text_bytes(), F.col(annotation_col)["spans"]
    )
    columns = ("kept", "n_bytes", "n_removed", "removed_spans")
    return annotated_df.withColumns({name: result[name] for name in columns}).drop(
        annotation_col
    )


def count_repeated_words(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Count the words covered by any ``min_words``-word passage that occurs more than once.

    Matching on words makes the result independent of word length and line breaks. It reuses the
    byte-level indexes by encoding each word as 21 bits of its hash.
    Returns ``document`` (see ``document_key``) and ``n_repeated_words`` for texts with repeats.
    Edge cases such as nulls and duplicate rows are handled as in ``remove_repeats``.
    """

    def encode_words(texts: Texts) -> pa.StructArray:
        words = texts.words(NON_SPACE, keep_case=True)
        codes = (
            words.spellings.hashes().view(np.uint8).reshape(-1, 8)[:, :_BYTES_PER_WORD]
            & 0x7F
        )
        codes[:, 0] |= 0x80
        return to_struct_array(
            text=Texts(codes.ravel(), words.offsets * _BYTES_PER_WORD).to_arrow()
        )

    def add_covered_words(acc: Column, span: Column) -> Column:
        start = F.ceil(span["start"] / _BYTES_PER_WORD)
        end = F.floor(span["end"] / _BYTES_PER_WORD)
        count, max_end = acc[0], acc[1]
        increment = F.greatest(end - F.greatest(start, max_end), F.lit(0))
        return F.array(count + increment, F.greatest(max_end, end))

    with scratch(docs.sparkSession) as save:
        encoded_df = save(
            annotate(docs.select(document_key(), "text"), encode_words, "text binary")
        )
        spans_df = _find_repeated_spans(
            encoded_df, min_words * _BYTES_PER_WORD, MAX_SEGMENTS
        )
    word_count = F.aggregate(
        "spans", F.lit([0, 0]).cast("array<bigint>"), add_covered_words
    )[0]
    return spans_df.select("document", word_count.alias("n_repeated_words"))


def _find_repeated_spans(
    texts_df: DataFrame, min_bytes: int, max_segments: int
) -> DataFrame:
    """Return each ``document`` that has repeats, with the sorted ``spans`` that cover them."""
    if min_bytes < 1:
        raise ValueError("a repeat cannot be empty")
    pieces_df = texts_df.select(
        "document", F.lit(0).cast("long").alias("origin"), "text"
    )
    span_dfs = []
    with scratch(texts_df.sparkSession) as save:
        for max_windows in _WINDOWS_PER_SEGMENT:
            segments_df = save(
                _split_into_segments(
                    pieces_df, min_bytes, min(max_windows, 3 * min_bytes // 4 or 1)
                )
            )
            candidates_df, variants_df = _select_candidate_segments(segments_df, save)
            segment_text_df = save(_fetch_segment_text(pieces_df, variants_df))
            is_skewed = (F.col("variants") > max_segments) & F.lit(max_windows > 1)
            # A duplicated segment matches its own copy in any index, so index it now even if skewed.
            partition_key = (
                F.when(is_skewed, F.col("digest_high"))
                .otherwise(F.col("anchor"))
                .alias("route")
            )
            indexable_df = segment_text_df.filter(~is_skewed | (F.col("copies") > 1))
            matches_df = _find_long_matches(
                indexable_df.select(partition_key, *_VARIANT_KEY, "copies", "text"),
                min_bytes,
            )
            span_dfs.append(
                splittable_join(candidates_df, matches_df, _VARIANT_KEY).selectExpr(
                    "document",
                    "origin + start + low AS start",
                    "origin + start + high AS end",
                )
            )
            pieces_df = segment_text_df.filter(is_skewed).select(*_PIECE_KEY, "text")
            if pieces_df.isEmpty():
                break
        sorted_spans = F.sort_array(F.collect_set(F.struct("start", "end"))).alias(
            "spans"
        )
        return stage(
            reduce(DataFrame.union, span_dfs).groupBy("document").agg(sorted_spans)
        )


def _split_into_segments(
    pieces_df: DataFrame, min_bytes: int, max_windows: int
) -> DataFrame:
    """Split pieces of text into segments so that each window belongs to exactly one segment."""

    def split_batches(batches: Batches) -> Batches:
        for batch in batches:
            texts = Texts.of(batch["text"])
            if len(texts.data) < min_bytes:
                continue
            piece_idx, start, num_windows, anchor, is_periodic = _find_anchor_runs(
                texts, min_bytes, max_windows
            )
            data, size = texts.data.data, num_windows + min_bytes - 1
            bounds = zip(start.tolist(), (start + size).tolist())
            digests = b"".join(
                [xxh3_128_digest(data[low:high]) for low, high in bounds]
            )
            digest_high, digest_low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
            columns = {name: batch[name].take(piece_idx) for name in _PIECE_KEY}
            columns |= {
                "start": start - texts.offsets[piece_idx],
                "size": size,
                "periodic": is_periodic,
            }
            columns |= {
                "anchor": anchor,
                "digest_high": digest_high,
                "digest_low": digest_low,
            }
            yield pa.record_batch(columns)

    return map_batches(pieces_df, split_batches, _SEGMENT_SCHEMA)


def _find_anchor_runs(
    texts: Texts, min_bytes: int, max_windows: int
) -> tuple[np.ndarray, ...]:
    """Group consecutive windows that share an anchor into runs of at most ``max_windows``.

    Returns each run's text index, start, window count, anchor and periodic flag. A run is periodic
    if its anchor occurs in it more than once; only periodic runs can match themselves.
    """
    change_points, positions, anchors = _find_minimizers(
        texts.data, min_bytes - max_windows + 1, max_windows
    )
    eligible_idx = np.flatnonzero(np.diff(texts.offsets) >= min_bytes)
    low = texts.offsets[eligible_idx]
    high = texts.offsets[eligible_idx + 1] - min_bytes + 1
    boundaries = np.append(change_points[run_offsets(anchors)[:-1]], len(texts.data))
    first_run = np.searchsorted(boundaries, low, side="right") - 1
    num_runs = np.searchsorted(boundaries, high) - first_run
    run_idx = concat_ranges(first_run, num_runs)
    start = np.maximum(boundaries[run_idx], np.repeat(low, num_runs))
    end = np.minimum(boundaries[run_idx + 1], np.repeat(high, num_runs))

    num_splits = (end - start + max_windows - 1) // max_windows
    start = (
        np.repeat(start, num_splits)
        + concat_ranges(np.zeros_like(num_splits), num_splits) * max_windows
    )
    end = np.minimum(start + max_windows, np.repeat(end, num_splits))
    first_idx, last_idx = (
        np.searchsorted(change_points, pos, side="right") - 1
        for pos in (start, end - 1)
    )
    text_idx = np.repeat(np.repeat(eligible_idx, num_runs), num_splits)
    return (
        text_idx,
        start,
        end - start,
        anchors[first_idx],
        positions[first_idx] != positions[last_idx],
    )


def _find_minimizers(data: np.ndarray, kmer_size: int, num_kmers: int) -> np.ndarray:
    """Return the offsets where the minimizer changes, with each minimizer's position and hash.

    The minimizer is the leftmost minimum of ``num_kmers`` consecutive k-mer hashes.
    """
    results = []
    for start in range(0, len(data) - kmer_size - num_kmers + 2, _WINDOWS_PER_BATCH):
        hashes = rolling_hashes(
            data[start : start + _WINDOWS_PER_BATCH + kmer_size + num_kmers - 2],
            kmer_size,
        )
        packed = hashes & ~_POSITION_MASK
        packed |= np.arange(len(hashes), dtype=np.uint64)
        minima = sliding_window_reduce(
            packed, num_kmers, lambda left, right, _: np.minimum(left, right)
        )
        change_points = run_offsets(minima)[:-1]
        positions = (minima[change_points] & _POSITION_MASK).view(np.int64)
        results.append(
            np.stack(
                [
                    start + change_points,
                    start + positions,
                    hashes[positions].view(np.int64),
                ]
            )
        )
    return np.concatenate(results, axis=1)


def _select_candidate_segments(
    segments_df: DataFrame, save: Stage
) -> tuple[DataFrame, DataFrame]:
    """Return the segments that can match, and their deduplicated variants with a ``copies`` count."""
    can_match = (F.count("*") > 1) | F.bool_or("periodic")
    anchors_df = (
        segments_df.groupBy("anchor")
        .agg(can_match.alias("can_match"))
        .filter("can_match")
    )
    candidates_df = save(
        splittable_join(
            segments_df, anchors_df.select("anchor"), ["anchor"], "left_semi"
        )
    )
    first_occurrence = F.min(F.struct(*_PIECE_KEY, "start", "size")).alias("place")
    variants_df = candidates_df.groupBy(*_VARIANT_KEY).agg(
        F.count("*").alias("copies"), first_occurrence
    )
    variants_df = save(variants_df.select(*_VARIANT_KEY, "copies", "place.*"))
    anchors_df = variants_df.groupBy("anchor").agg(F.count("*").alias("variants"))
    return candidates_df, splittable_join(variants_df, anchors_df, ["anchor"])


def _fetch_segment_text(pieces_df: DataFrame, segments_df: DataFrame) -> DataFrame:
    """Extract each segment's text as a new piece, keeping the segment's metadata columns."""
    metadata_cols = [*_VARIANT_KEY, "copies", "variants"]

    def fetch_segments(batches: Batches) -> Batches:
        for input_batch in batches:
            all_texts = Texts.of(input_batch["text"])
            for low, high in iter_row_slices(all_texts.offsets, _INDEX_BYTES):
                batch = input_batch[low:high]
                texts = all_texts.rows(low, high)
                segments = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
                piece_idx = batch["wanted"].value_parent_indices().to_numpy()
                start = segments["start"].to_numpy()
                size = segments["size"].to_numpy()
                data = texts.data[concat_ranges(texts.offsets[piece_idx] + start, size)]
                columns = {
                    "document": batch["document"].take(piece_idx),
                    "origin": batch["origin"].to_numpy()[piece_idx] + start,
                    "text": Texts(data, lengths_to_offsets(size)).to_arrow(),
                }
                yield pa.record_batch(
                    columns | {name: segments[name] for name in metadata_cols}
                )

    segment_list = F.collect_list(F.struct("start", "size", *metadata_cols)).alias(
        "wanted"
    )
    requests_df = segments_df.groupBy(*_PIECE_KEY).agg(segment_list)
    return map_batches(
        splittable_join(pieces_df, requests_df, _PIECE_KEY),
        fetch_segments,
        _SEGMENT_TEXT_SCHEMA,
    )


def _find_long_matches(segments_df: DataFrame, min_bytes: int) -> DataFrame:
    """Index the segments, batching many ``route`` keys per index, and return their repeated spans."""

    def index_segments(batches: Batches) -> Batches:
        for batch in rebatch_by_key(batches, "route"):
            all_texts, group_offsets = Texts.of(batch["text"]), run_offsets(
                batch["route"].to_numpy()
            )
            copies = np.minimum(batch["copies"].to_numpy(), 2)
            for low, high in iter_row_slices(
                all_texts.offsets[group_offsets], _INDEX_BYTES
            ):
                texts = all_texts.rows(group_offsets[low], group_offsets[high])
                is_match_start = np.zeros(len(texts.data), bool)
                index = RunIndex.build(
                    texts, copies[group_offsets[low] : group_offsets[high]]
                )
                for text_idx, position, length in index.matching_statistics(min_bytes):
                    is_match_start[
                        (texts.offsets[text_idx] + position)[length == min_bytes]
                    ] = True
                starts = np.flatnonzero(is_match_start)
                text_idx = np.searchsorted(texts.offsets, starts, side="right") - 1
                text_idx, start, end = _merge_spans(
                    text_idx, starts, starts + min_bytes
                )
                span_cols = {
                    "low": start - texts.offsets[text_idx],
                    "high": end - texts.offsets[text_idx],
                }
                key_cols = {
                    name: batch[name].take(group_offsets[low] + text_idx)
                    for name in _VARIANT_KEY
                }
                yield pa.record_batch(key_cols | span_cols)

    partitioned_df = segments_df.repartition("route").sortWithinPartitions("route")
    return map_batches(partitioned_df, index_segments, _MATCH_SCHEMA)


def _merge_spans(
    text_idx: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge sorted spans over concatenated texts where they overlap or touch within one text."""
    max_end = np.maximum.accumulate(end)
    is_boundary = np.ones(len(text_idx) + 1, bool)
    is_boundary[1:-1] = (start[1:] > max_end[:-1]) | (text_idx[1:] != text_idx[:-1])
    return text_idx[is_boundary[:-1]], start[is_boundary[:-1]], max_end[is_boundary[1:]]


def _remove_spans(column: pa.Array, spans: pa.Array) -> pa.Array:
    texts = Texts.of(column)
    text_idx = np.repeat(
        np.arange(len(texts)), spans.value_lengths().fill_null(0).to_numpy()
    )
    bounds = (
        field.to_numpy() + texts.offsets[text_idx]
        for field in spans.flatten().flatten()
    )
    text_idx, start, end = _merge_spans(text_idx, *bounds)
    kept_ranges = zip([0, *end.tolist()], [*start.tolist(), len(texts.data)])
    kept_bytes = np.concatenate([texts.data[low:high] for low, high in kept_ranges])
    sizes = np.diff(texts.offsets)
    n_removed = np.bincount(text_idx, end - start, len(texts)).astype(np.int64)
    relative_spans = to_struct_array(
        start=start - texts.offsets[text_idx], end=end - texts.offsets[text_idx]
    )
    return to_struct_array(
        kept=Texts(kept_bytes, lengths_to_offsets(sizes - n_removed)).to_arrow(),
        n_bytes=sizes,
        n_removed=n_removed,
        removed_spans=to_list_array(
            lengths_to_offsets(np.bincount(text_idx, minlength=len(texts))),
            relative_spans,
        ),
    )
