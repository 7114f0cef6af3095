"""Byte-level BPE encoding and decoding. Encoding uses a global shuffle of distinct words.

BPE merges are expensive and words repeat, so each distinct word in the corpus is encoded once:

1. Texts are exploded into words (matches of the split pattern). Each block of texts is
   dictionary-encoded: it stores its distinct words and the word index at every position.
2. The distinct words of all blocks are hash-partitioned into shards. The task that receives a word
   encodes it and emits the token ids for every block that contains it.
3. The results are joined back to their blocks, and the token ids are reassembled by position.

A word is shuffled once per block however often it occurs, so frequent words cause no skew. Words,
positions and ids are shuffled in compressed bundles; one row each would be many times the input size.
"""

from __future__ import annotations

import base64
import heapq
import os
from array import array
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erstwhile.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    row_sums,
    run_offsets,
    iter_row_slices,
    to_list_array,
    rebatch_by_key,
)
from erstwhile.llm.cluster import Batches, map_batches, share, stage
from erstwhile.llm.documents import text_bytes
from erstwhile.llm.splitting import RegexSplitter
from erstwhile.llm.texts import Texts

# Standard byte-level pre-tokenization pattern: contractions, letters, digits, punctuation, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

# Block size in words. Each distinct word adds the memory cost of _DISTINCT_WORD_COST more words.
BLOCK_WORDS = 14_000_000
_DISTINCT_WORD_COST = 16

# With more shards than this, each of a block's bundles would hold only a few words.
MAX_SHARDS = 8192

# A block id is the input partition id followed by this many bits of per-partition sequence number.
_BLOCK_BITS = 32

_WORD_CACHE_SIZE = 1 << 20
_VALUES_PER_BATCH = 1 << 16

# Each row holds either a block's positions or its distinct words for one shard.
_EXPLODED_SCHEMA = """
    block bigint, doc_ids array<bigint>, word_counts array<bigint>, positions array<binary>,
    shards array<binary>, shard int, lengths array<binary>, words binary
"""
_SHARD_RESULT_SCHEMA = (
    "block bigint, shard int, lengths array<binary>, ids array<binary>"
)
_ENCODED_SCHEMA = "doc_id bigint, token_ids array<int>"
_PACKED_TYPE = pa.list_(pa.binary())
_EXPLODED_ARROW_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "word_counts": pa.list_(pa.int64()),
        "positions": _PACKED_TYPE,
        "shards": _PACKED_TYPE,
        "shard": pa.int32(),
        "lengths": _PACKED_TYPE,
        "words": pa.binary(),
    }
)


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: each token's merge rank, which is also its id, and the split pattern."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def load(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a file with one base64 token and rank per line, by default from ``$TOKENIZER_DIR``."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
        )
        lines = (line.split() for line in file.read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def token_bytes(self) -> pa.Array:
        """Return the token bytes indexed by id, with nulls for unused ids and a trailing null."""
        tokens_by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 2)), pa.binary()
        )

    def encode_word(self, word: bytes) -> list[int]:
        """Encode a word by repeatedly merging the lowest-ranked adjacent pair, leftmost first."""
        get_rank, size = self.ranks.get, len(word)
        if (word_rank := get_rank(word)) is not None:
            return [word_rank]
        # ends[i] is the end of the part starting at i, or 0 once it has merged into the previous part.
        ends = [*range(1, size + 1), 0]
        prev_starts = list(range(-1, size))
        merge_heap = [
            (rank, start, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(word[start : start + 2])) is not None
        ]
        heapq.heapify(merge_heap)
        while merge_heap:
            _, start, end = heapq.heappop(merge_heap)
            middle = ends[start]
            if not middle or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
                heapq.heappush(merge_heap, (rank, prev_starts[start], end))
            if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
                heapq.heappush(merge_heap, (rank, start, ends[end]))
        return [get_rank(word[start:end]) for start, end in enumerate(ends) if end]


def encode(
    docs: DataFrame, vocabulary: Vocabulary, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for every row. Special tokens are treated as plain text.

    Null or empty texts produce no tokens, and texts and words are never truncated. Null and
    duplicate document ids are passed through, duplicate rows are preserved, and other columns are
    ignored. Empty input produces empty output.
    """
    return map_batches(
        _encode_blocks(docs, vocabulary, block_words),
        _reassemble_documents,
        _ENCODED_SCHEMA,
    )


def decode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` to bytes in a ``decoded`` column, replacing any column of that name.

    The token lookup table is bounded by the vocabulary size, so it is broadcast to avoid a
    shuffle. A null list, or one containing a null or unknown id, decodes to null.
    """
    token_table = share(rows.sparkSession, vocabulary.token_bytes())

    @F.arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        slices = iter_row_slices(from_list_array(id_lists)[0], _VALUES_PER_BATCH)
        return pa.concat_arrays(
            [
                _concat_token_bytes(id_lists[start:end], token_table.value)
                for start, end in slices
            ]
        )

    return rows.withColumn("decoded", decode_ids("token_ids"))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run ``encode`` and then ``decode``, fused to use one Python worker per task instead of two."""
    token_table = share(docs.sparkSession, vocabulary.token_bytes())

    def reassemble_and_decode(batches: Batches) -> Batches:
        for encoded in _reassemble_documents(batches):
            yield encoded.append_column(
                "decoded", _concat_token_bytes(encoded["token_ids"], token_table.value)
            )

    blocks = _encode_blocks(docs, vocabulary, BLOCK_WORDS)
    return map_batches(
        blocks, reassemble_and_decode, f"{_ENCODED_SCHEMA}, decoded binary"
    )


def _concat_token_bytes(id_lists: pa.Array, token_bytes: pa.Array) -> pa.Array:
    offsets, ids = from_list_array(id_lists)
    unknown_id = len(token_bytes) - 1
    tokens = token_bytes.take(
        np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id).astype(np.int32)
    )
    token_texts = Texts.of(tokens)
    null_mask = row_sums(tokens.is_null().to_numpy(zero_copy_only=False), offsets) > 0
    null_mask |= id_lists.is_null().to_numpy(zero_copy_only=False)
    texts = Texts(token_texts.data, token_texts.offsets[offsets]).to_arrow()
    return texts.take(pa.array(np.arange(len(id_lists)), mask=null_mask))


def _encode_blocks(
    docs: DataFrame, vocabulary: Vocabulary, block_words: int
) -> DataFrame:
    """Return each block's positions row, followed by its token id rows in shard order."""
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes())
    num_partitions = max(
        texts.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism
    )
    shards = min(num_partitions, MAX_SHARDS)
    exploded = stage(_explode_words(texts, vocabulary.pattern, shards, block_words))
    is_shard_row = F.col("shard").isNotNull()
    words = exploded.filter(is_shard_row).select("block", "shard", "lengths", "words")
    shard_results = _encode_distinct_words(
        words.repartitionById(shards, "shard"), vocabulary
    )
    blocks = exploded.filter(~is_shard_row).drop("shard", "lengths", "words")
    combined = blocks.unionByName(shard_results, allowMissingColumns=True)
    combined = combined.repartitionById(
        num_partitions, F.shiftright("block", _BLOCK_BITS).cast("int")
    )
    return combined.sortWithinPartitions("block", F.asc_nulls_first("shard"))


def _explode_words(
    texts: DataFrame, pattern: str, shards: int, block_words: int
) -> DataFrame:
    splitter = RegexSplitter.of(pattern)

    def explode_words(batches: Batches) -> Batches:
        split = splitter.compiled()
        docs = (
            (doc_id, split(text.decode(errors="replace")))
            for batch in batches
            for doc_id, text in zip(
                batch["doc_id"].to_pylist(), Texts.of(batch["text"])
            )
        )
        for block_id in count(TaskContext.get().partitionId() << _BLOCK_BITS):
            rows = [
                {"block": block_id, **row}
                for row in _build_next_block(docs, shards, block_words)
            ]
            if not rows:
                return
            yield pa.RecordBatch.from_pylist(rows, _EXPLODED_ARROW_SCHEMA)

    return map_batches(texts, explode_words, _EXPLODED_SCHEMA)


def _build_next_block(
    docs: Iterator[tuple[int, list[str]]], shards: int, block_words: int
) -> list[dict]:
    """Consume a block of documents and return its positions row, then its distinct words by shard."""
    word_to_index = defaultdict(count().__next__)
    positions = array("I")
    doc_ids = []
    word_counts = []
    for doc_id, words in docs:
        positions.extend(map(word_to_index.__getitem__, words))
        doc_ids.append(doc_id)
        word_counts.append(len(words))
        if len(positions) + _DISTINCT_WORD_COST * len(word_to_index) >= block_words:
            break
    if not doc_ids:
        return []
    distinct_words = pa.array(word_to_index.keys(), pa.string())
    positions = np.frombuffer(positions, np.uint32)
    word_to_index.clear()
    # Give frequent words the smallest indices, which have the shortest varint encoding.
    frequency = np.zeros(len(distinct_words), np.int64)
    np.add.at(frequency, positions, 1)
    frequency_order = np.argsort(-frequency, kind="stable")
    positions = _pack_varints(np.argsort(frequency_order).astype(np.uint32)[positions])
    distinct_words = distinct_words.take(frequency_order)
    shard_ids = (Texts.of(distinct_words).hashes() % np.uint64(shards)).astype(
        np.uint32
    )
    rows = [
        dict(
            doc_ids=doc_ids,
            word_counts=word_counts,
            positions=positions,
            shards=_pack_varints(shard_ids),
        )
    ]

    shard_order = np.argsort(shard_ids, kind="stable")
    sharded_words = Texts.of(distinct_words.take(shard_order))
    shard_offsets = run_offsets(shard_ids[shard_order])
    for start, end in zip(shard_offsets, shard_offsets[1:]):
        bundle = sharded_words.rows(start, end)
        lengths = _pack_varints(np.diff(bundle.offsets))
        compressed_words = zstandard.compress(bundle.data)
        rows.append(
            {
                "shard": int(shard_ids[shard_order[start]]),
                "lengths": lengths,
                "words": compressed_words,
            }
        )
    return rows


def _encode_distinct_words(words: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    broadcast_vocabulary = share(words.sparkSession, vocabulary)

    def encode_words(batches: Batches) -> Batches:
        encode_word = broadcast_vocabulary.value.encode_word

        @lru_cache(_WORD_CACHE_SIZE)
        def encode_cached(word: bytes) -> bytes:
            return array("I", encode_word(word)).tobytes()

        for batch in batches:
            lengths, ids = [], []
            for packed_lengths, compressed_words in zip(
                batch["lengths"], batch["words"]
            ):
                data = np.frombuffer(
                    zstandard.decompress(compressed_words.as_py()), np.uint8
                )
                bundle = Texts(
                    data, lengths_to_offsets(_unpack_varints(packed_lengths.as_py()))
                )
                encoded = Texts.of([encode_cached(word) for word in bundle])
                lengths.append(_pack_varints(np.diff(encoded.offsets) // 4))
                ids.append(_pack_varints(encoded.data.view(np.uint32)))
            result_columns = {
                "lengths": pa.array(lengths, _PACKED_TYPE),
                "ids": pa.array(ids, _PACKED_TYPE),
            }
            yield pa.record_batch(
                {"block": batch["block"], "shard": batch["shard"], **result_columns}
            )

    return map_batches(words, encode_words, _SHARD_RESULT_SCHEMA)


def _reassemble_documents(batches: Batches) -> Batches:
    for batch in rebatch_by_key(batches, "block"):
        block_offsets = run_offsets(batch["block"].to_numpy())
        for start, end in zip(block_offsets, block_offsets[1:]):
            yield from _assemble_token_ids(
                batch[start : start + 1].to_pylist()[0], batch[start + 1 : end]
            )


def _assemble_token_ids(block_row: dict, shard_results: pa.RecordBatch) -> Batches:
    """Expand a block's word positions into token ids. ``shard_results`` must be sorted by shard."""
    lengths, ids = (
        np.concatenate(
            [
                _unpack_varints([]),
                *(_unpack_varints(packed.as_py()) for packed in shard_results[name]),
            ]
        )
        for name in ("lengths", "ids")
    )
    shard_order = np.argsort(_unpack_varints(block_row["shards"]), kind="stable")
    ids_by_word = to_list_array(lengths_to_offsets(lengths), ids.view(np.int32)).take(
        np.argsort(shard_order)
    )
    positions = _unpack_varints(block_row["positions"])
    offsets = lengths_to_offsets(block_row["word_counts"])
    doc_ids = pa.array(block_row["doc_ids"], pa.int64())
    for start, end in iter_row_slices(offsets, _VALUES_PER_BATCH):
        token_offsets, tokens = from_list_array(
            ids_by_word.take(positions[offsets[start] : offsets[end]])
        )
        token_ids = to_list_array(
            token_offsets[offsets[start : end + 1] - offsets[start]], tokens
        )
        yield pa.record_batch({"doc_id": doc_ids[start:end], "token_ids": token_ids})


def _pack_varints(numbers: np.ndarray) -> list[bytes]:
    """Encode varints, compressing each byte plane (first bytes, second bytes, ...) separately."""
    planes = []
    while len(numbers):
        has_more = numbers > 0x7F
        plane = numbers.astype(np.uint8) & 0x7F | has_more.view(np.uint8) << 7
        planes.append(zstandard.compress(plane))
        numbers = numbers[has_more] >> 7
    return planes


def _unpack_varints(planes: list[bytes]) -> np.ndarray:
    numbers = np.zeros(0, np.uint32)
    for compressed in reversed(planes):
        plane = np.frombuffer(zstandard.decompress(compressed), np.uint8)
        high_bits = numbers
        numbers = (plane & 0x7F).astype(np.uint32)
        numbers[plane > 0x7F] |= high_bits << 7
    return numbers
