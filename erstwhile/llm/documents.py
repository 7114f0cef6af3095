"""How the operators read documents and hand results back to them."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from erstwhile.llm.cluster import prepare_workers, stage
from erstwhile.llm.texts import BLOCK_BYTES, Texts
from erstwhile.operators.joins import MAX_BROADCAST_KEYS

# The type of ``document_key``.
DOCUMENT_KEY_TYPE = "struct<doc_id: bigint, version: bigint>"


def text_bytes() -> Column:
    """``text`` as UTF-8; a null text is an empty one."""
    return F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")


def document_key() -> Column:
    """A join key that also tells texts apart whose ``doc_id`` is null or used twice."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64("text").alias("version")).alias("document")


def annotate(
    docs: DataFrame,
    compute: Callable[[Texts], pa.StructArray],
    columns: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``columns``, computed from the texts block by block, replacing any of the same name."""
    prepare_workers(docs.sparkSession)
    schema = StructType.fromDDL(columns)

    @F.arrow_udf(schema)
    def annotation(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(block) for block in Texts.of(texts).blocks(block_bytes)]
        )

    result = annotation(text_bytes())
    return docs.withColumns({name: result[name] for name in schema.names})


def unused_column_name(docs: DataFrame) -> str:
    """A name for a working column that no column of ``docs`` has."""
    name = "notes"
    while name in {column.lower() for column in docs.columns}:
        name += "_"
    return name


def join_annotations(docs: DataFrame, notes: DataFrame) -> tuple[DataFrame, str]:
    """Join ``notes``, at most one row per ``document``, to the documents.

    Returns them with a struct of the notes, null where there are none, and that column's name.
    """
    name = unused_column_name(docs)
    packed = notes.select(F.struct("*").alias(name))
    return docs.join(packed, document_key() == F.col(name)["document"], "left"), name


def materialize_annotations(notes: DataFrame) -> DataFrame:
    """Store notes of a fixed width. If they are few, ``with_notes`` then shuffles no text."""
    notes = stage(notes)
    return F.broadcast(notes) if notes.count() <= MAX_BROADCAST_KEYS else notes


def is_sampled(share: Column | float, seed: str) -> Column:
    """True for about ``share`` of all texts, the same ones on every run."""
    return F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(2**40)) < share * 2**40
