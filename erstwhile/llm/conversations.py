"""Detect and repair structural faults in conversations.

Turns are range-partitioned and sorted, which spreads a conversation of any length across tasks, and
packed into chunks of bounded size. Chunks of a multi-chunk conversation get their boundary
conditions from ``parallel_viterbi``, which sees one letter per turn and no text. Each chunk then
traces its own edits. A conversation that fits in a single chunk is shuffled only by the sort.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from erstwhile.functions.logic import first_matching_label
from erstwhile.llm import turn_grammar as grammar
from erstwhile.llm.arrays import offsets_to_row_indices, run_offsets, to_list_array
from erstwhile.llm.cluster import Batches, Stage, map_batches, scratch, stage
from erstwhile.llm.parallel_viterbi import make_chunk_udf, stitch_chunks
from erstwhile.operators.ordering import OrderedRows, total

CHUNK_ROWS = 128

FAULTS = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

_WHITESPACE = " \t\n\v\f\r"
_SENTENCE_TERMINATORS = ".!?"
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
_STEPS_SCHEMA = "array<struct<edit: string, row: int, role: string, cost: bigint>>"
_REPORTS_PER_BATCH = 1024


@dataclass(frozen=True)
class RepairResult:
    """The result of ``repair_conversations``: one row per chunk, with three derived views."""

    chunks: DataFrame

    def edits(self) -> DataFrame:
        """Return one row per edit, with a zero-based ``step`` within its conversation.

        Each row has the ``edit`` code and its ``cost``, the ``turn`` and ``fault`` of the source
        row (null for an insert), and the resulting ``role`` and ``text``.
        """
        return self._numbered(F.col("steps"), "step")

    def turns(self) -> DataFrame:
        """Return the repaired conversations: ``conv_id``, zero-based ``turn``, ``role`` and ``text``."""
        numbered = self._numbered(_non_deleted_steps(), "place")
        return numbered.select("conv_id", F.col("place").alias("turn"), "role", "text")

    def report(self) -> DataFrame:
        """Return one row per conversation, summarizing its faults and the edits applied.

        ``gaps`` counts the turn numbers missing between the first and the last. ``blank``,
        ``duplicate`` and ``truncated`` count the rows with that fault, and ``illegal`` counts
        invalid role transitions. ``audit`` concatenates the edit codes, ``cost`` is their total
        cost, and ``repaired_sha256`` hashes the repaired turns as ``role:text`` lines.

        The hash must be computed sequentially, so all chunks of a conversation are streamed through
        one task, which accumulates only the audit. ``edits`` and ``turns`` have no such step.
        """
        lines = F.transform(
            _non_deleted_steps(), lambda s: F.concat_ws(":", s["role"], s["text"])
        )
        fault_counts = {
            fault: _array_count(F.col("steps.fault"), fault) for fault in FAULTS
        }
        chunk_reports = self.chunks.withColumns(
            {
                **fault_counts,
                "cost": _array_sum(F.col("steps.cost")),
                "audit": F.array_join("steps.edit", ""),
            }
        )
        report_cols = ["conv_id", *_COUNT_COLUMNS, "audit"]
        digest = F.sha2(F.array_join(lines, "\n"), 256).alias("repaired_sha256")
        single_chunk = chunk_reports.where("is_whole").select(*report_cols, digest)
        schema = to_arrow_schema(single_chunk.schema)

        def merge_reports(batches: Batches) -> Batches:
            rows = (row for batch in batches for row in batch.to_pylist())
            reports = (
                _merge_chunk_reports(*group)
                for group in groupby(rows, itemgetter("conv_id"))
            )
            while report_batch := list(islice(reports, _REPORTS_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(report_batch, schema)

        multi_chunk = chunk_reports.where("NOT is_whole")
        multi_chunk = multi_chunk.select(
            *report_cols, "chunk", lines.cast("array<binary>").alias("lines")
        )
        sorted_chunks = multi_chunk.repartition("conv_id").sortWithinPartitions(
            "conv_id", "chunk"
        )
        return single_chunk.union(
            map_batches(sorted_chunks, merge_reports, single_chunk.schema.toDDL())
        )

    def _numbered(self, steps: Column, index_col: str) -> DataFrame:
        chunks = self.chunks.select(
            "conv_id", "chunk", "is_whole", steps.alias("steps")
        )
        multi_chunk = OrderedRows.of(
            chunks.where("NOT is_whole"), ["conv_id"], ["chunk"]
        )
        multi_chunk = multi_chunk.before(earlier=total(F.size("steps"))).rows
        with_offsets = chunks.where("is_whole").unionByName(
            multi_chunk, allowMissingColumns=True
        )
        rows = with_offsets.select("conv_id", "earlier", F.posexplode("steps"))
        step_index = F.coalesce("earlier", F.lit(0)) + F.col("pos")
        return rows.select("conv_id", step_index.alias(index_col), "col.*")


def repair_conversations(
    turns: DataFrame, chunk_rows: int = CHUNK_ROWS
) -> RepairResult:
    """Find the minimum-cost edits that give each conversation a valid sequence of roles.

    ``turns`` has ``conv_id``, an integer ``turn``, ``role`` and ``text``; other columns are ignored.
    A role is identified by its first letter. A row's fault is the first match among ``blank``,
    ``duplicate`` (its role and text appear earlier in the conversation) and ``truncated`` (its text
    does not end in ``.``, ``!`` or ``?``). Blank and duplicate rows are always deleted. Other rows
    are kept, switched to the other role or deleted, and empty turns are inserted, at the costs
    defined in ``turn_grammar``. Cost ties are broken by the lexicographic order of the edit codes.

    A null role or text is treated as a single space, null turns sort first, and null ids form one
    conversation. Rows with the same turn are ordered by role and then text, so a repeated row is a
    duplicate. Texts and conversations may have any length, and empty input produces empty results.
    ``chunk_rows`` limits the number of rows per chunk and does not affect the result.
    """
    if chunk_rows < 1:
        raise ValueError("a chunk has one row at least")
    with scratch(turns.sparkSession) as save:
        chunks = save(_chunk_turns(turns, chunk_rows))
        single_chunk_context = {
            "entry_state": F.lit(grammar.START),
            "exit_costs": F.lit(grammar.TERMINAL_COST_INDEX),
            "fault": _flag_duplicates(
                lambda i: _first_row_index(F.col("digest")[i]) == i
            ),
        }
        single_chunk = (
            chunks.where("is_whole")
            .withColumns(single_chunk_context)
            .withColumn("codes", _encode_turns())
        )
        multi_chunk = chunks.where("NOT is_whole")
        multi_chunk = multi_chunk.drop("fault").join(
            _compute_chunk_contexts(multi_chunk, save), "chunk"
        )
        return RepairResult(
            stage(
                _with_edit_steps(
                    single_chunk.unionByName(multi_chunk, allowMissingColumns=True)
                )
            )
        )


def _chunk_turns(turns: DataFrame, chunk_rows: int) -> DataFrame:
    """Pack consecutive turns into array columns, with chunk ids that increase within a conversation.

    ``is_whole`` is true if a chunk is known to contain its entire conversation.
    """
    role, text = (F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text"))
    # Using the source partition as the last sort key lets many identical rows span partitions.
    source_partition = F.spark_partition_id().alias("origin")
    rows = turns.select(
        "conv_id", F.col("turn").cast("long"), role, text, source_partition
    )
    rows = rows.repartitionByRange(*rows.columns).sortWithinPartitions(*rows.columns)
    last_char = F.right(F.rtrim("text", F.lit(_WHITESPACE)), F.lit(1))
    dedup_key = F.concat_ws(":", F.octet_length("role"), "role", "text")
    rows = rows.drop("origin").withColumns(
        {
            "digest": F.unhex(F.sha2(dedup_key, 256)),
            "fault": first_matching_label(
                {
                    BLANK: last_char == "",
                    TRUNCATED: ~last_char.isin(*_SENTENCE_TERMINATORS),
                }
            ),
        }
    )
    (_, id_type), *value_fields = rows.dtypes

    def pack_chunks(batches: Batches) -> Batches:
        for batch in batches:
            conv_ids = batch["conv_id"]
            offsets = run_offsets(
                conv_ids.dictionary_encode(null_encoding="encode").indices.to_numpy()
            )
            run_ids = offsets_to_row_indices(offsets)
            starts = np.flatnonzero(
                (np.arange(len(run_ids)) - offsets[run_ids]) % chunk_rows == 0
            )
            is_whole = (
                (np.diff(offsets) <= chunk_rows)
                & (offsets[:-1] > 0)
                & (offsets[1:] < len(run_ids))
            )
            array_cols = {
                n: to_list_array(np.append(starts, len(run_ids)), batch[n])
                for n, _ in value_fields
            }
            scalar_cols = {
                "conv_id": conv_ids.take(starts),
                "is_whole": is_whole[run_ids[starts]],
            }
            yield pa.record_batch(scalar_cols | array_cols)

    array_ddl = ", ".join(f"{name} array<{dtype}>" for name, dtype in value_fields)
    chunks = map_batches(
        rows, pack_chunks, f"conv_id {id_type}, is_whole boolean, {array_ddl}"
    )
    return chunks.withColumn("chunk", F.monotonically_increasing_id())


def _compute_chunk_contexts(chunks: DataFrame, save: Stage) -> DataFrame:
    """Compute the cross-chunk context needed by each chunk of a multi-chunk conversation."""
    rows = chunks.select(
        "conv_id", "chunk", F.posexplode("digest").alias("row", "digest")
    )
    first_occurrences = rows.groupBy("conv_id", "digest").agg(
        F.min(F.struct("chunk", "row")).alias("first")
    )
    first_occurrences = first_occurrences.groupBy("first.chunk").agg(
        F.collect_list("first.row").alias("first_rows")
    )
    last_row = {f"{name}_before": F.element_at(name, -1) for name in ("role", "turn")}
    linked_chunks = (
        OrderedRows.of(chunks.drop("text", "digest"), ["conv_id"], ["chunk"])
        .preceding(predecessor="chunk", **last_row)
        .following(successor="chunk")
        .rows.join(first_occurrences, "chunk", "left")
        .withColumn(
            "fault", _flag_duplicates(lambda i: F.array_contains("first_rows", i))
        )
        .select(
            "chunk",
            "predecessor",
            "successor",
            *last_row,
            "fault",
            _encode_turns().alias("codes"),
        )
    )
    return stitch_chunks(linked_chunks, save)


def _with_edit_steps(chunks: DataFrame) -> DataFrame:
    def enrich_step(step: Column) -> Column:
        def source_value(name: str) -> Column:
            return F.get(name, step["row"])

        return F.struct(
            step["edit"].alias("edit"),
            step["cost"].alias("cost"),
            source_value("turn").alias("turn"),
            source_value("fault").alias("fault"),
            F.coalesce(step["role"], source_value("role")).alias("role"),
            F.coalesce(source_value("text"), F.lit("")).alias("text"),
        )

    def previous_value(name: str, index: Column) -> Column:
        return F.when(index > 0, F.get(name, index - 1)).otherwise(
            F.col(f"{name}_before")
        )

    def count_missing_turns(turn: Column, index: Column) -> Column:
        return F.greatest(turn - previous_value("turn", index) - 1, F.lit(0))

    def is_valid_transition(role: Column, index: Column) -> Column:
        initials = (
            F.left(name, F.lit(1)) for name in (previous_value("role", index), role)
        )
        return F.concat(*initials).isin(*_VALID_ROLE_TRANSITIONS)

    trace_udf = make_chunk_udf(
        lambda *args: grammar.trace_best_path(*args)[0], _STEPS_SCHEMA
    )
    steps = trace_udf("codes", "entry_state", "exit_costs", F.col("successor").isNull())
    return chunks.withColumn("steps", steps).select(
        "conv_id",
        "chunk",
        "is_whole",
        F.transform("steps", enrich_step).alias("steps"),
        _array_sum(F.transform("turn", count_missing_turns)).alias("gaps"),
        _array_count(F.transform("role", is_valid_transition), False).alias("illegal"),
    )


def _first_row_index(digest: Column) -> Column:
    return F.array_position("digest", digest) - 1


def _flag_duplicates(is_first_occurrence: Callable[[Column], Column]) -> Column:
    """Return a chunk's faults, marking non-blank rows that repeat a role and text as duplicates."""

    def resolve_fault(fault: Column, index: Column) -> Column:
        return F.when((fault == BLANK) | is_first_occurrence(index), fault).otherwise(
            DUPLICATE
        )

    return F.transform("fault", resolve_fault)


def _encode_turns() -> Column:
    def encode_turn(role: Column, fault: Column) -> Column:
        initial = F.left(role, F.lit(1))
        role_code = F.when(initial.isin(*grammar.INITIALS), initial).otherwise(
            grammar.OTHER_ROLE
        )
        turn_code = F.when(fault.isNull(), role_code).when(
            fault == TRUNCATED, F.upper(role_code)
        )
        return turn_code.otherwise(grammar.DOOMED)

    return F.array_join(F.zip_with("role", "fault", encode_turn), "")


def _non_deleted_steps() -> Column:
    return F.filter("steps", lambda step: step["edit"] != grammar.DELETE)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, value: acc + value)


def _array_count(values: Column, target: object) -> Column:
    return F.size(F.filter(values, lambda value: value == target)).cast("long")


def _merge_chunk_reports(
    conv_id: object, chunks: Iterable[dict[str, Any]]
) -> dict[str, Any]:
    counts, audits, digest, separator = (
        dict.fromkeys(_COUNT_COLUMNS, 0),
        [],
        hashlib.sha256(),
        b"",
    )
    for chunk in chunks:
        counts = {name: subtotal + chunk[name] for name, subtotal in counts.items()}
        audits.append(chunk["audit"])
        if chunk["lines"]:
            digest.update(separator + b"\n".join(chunk["lines"]))
            separator = b"\n"
    summary = {"audit": "".join(audits), "repaired_sha256": digest.hexdigest()}
    return {"conv_id": conv_id, **counts, **summary}
