"""Build the standard restore chains for all datasets in a manifest at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erstwhile.functions.logic import first_matching_label, holds
from erstwhile.operators.folding import fold_in_order, fold_small_keys
from erstwhile.operators.joins import splittable_join
from erstwhile.operators.ordering import OrderedRows, running_max, running_min
from erstwhile.operators.rows import latest_per_key, union_all
from erstwhile.plans.rules import (
    DIFF,
    FULL,
    GAP,
    LOG,
    OK,
    WRONG_BASE,
    log_status,
    restore_state,
    take_step,
)
from erstwhile.plans.validation import VALIDATION_COLUMNS, with_validation_columns
from erstwhile.sources.workspace import materialize

NO_FULL = "no_full"

_CHAIN_ORDER = ["stage", "to_seq", "backup_id"]


def filter_by_kind(manifest_df: DataFrame, *kinds: str) -> DataFrame:
    return manifest_df.filter(F.col("kind").isin(*kinds))


def regular_logs(manifest_df: DataFrame) -> DataFrame:
    """Return log backups, excluding copy-only logs, whose changes are repeated in the next log."""
    return filter_by_kind(manifest_df, LOG).filter(~F.col("copy_only"))


def newest(backups_df: DataFrame) -> DataFrame:
    """Return the backup with the highest ``to_seq`` for each dataset."""
    return latest_per_key(backups_df, ["dataset_id"], ["to_seq", "backup_id"])


def oldest_per_dataset(backups_df: DataFrame) -> DataFrame:
    """Return the backup with the lowest ``to_seq`` for each dataset."""
    return latest_per_key(
        backups_df, ["dataset_id"], [-F.col("to_seq"), -F.col("backup_id")]
    )


def diffs_based_on(manifest_df: DataFrame, full_backups_df: DataFrame) -> DataFrame:
    """Return diffs whose base is in ``full_backups_df`` and belongs to the same dataset."""
    return _join_diffs_to_bases(manifest_df, full_backups_df, "left_semi")


def diffs_without_base(manifest_df: DataFrame) -> DataFrame:
    """Return diffs that cannot be restored because their base is missing from the manifest."""
    return _join_diffs_to_bases(
        manifest_df, filter_by_kind(manifest_df, FULL), "left_anti"
    )


def evaluate_log_chains(bases_df: DataFrame, logs_df: DataFrame) -> DataFrame:
    """Validate each dataset's full backup and optional diff in ``bases_df``, then its logs in order."""
    stage = F.array_position(F.lit([FULL, DIFF, LOG]), F.col("kind"))
    steps_df = union_all([bases_df, logs_df]).withColumns(
        {"stage": stage, "with_recovery": F.lit(False)}
    )
    ordered_steps = OrderedRows.of(
        steps_df, ["dataset_id"], _CHAIN_ORDER, logs_df.withColumn("stage", stage)
    )
    if ordered_steps.has_hot_keys:
        return _evaluate_long_chains(ordered_steps).select(
            *steps_df.columns, *VALIDATION_COLUMNS
        )
    folded_df = fold_small_keys(
        steps_df, "dataset_id", _CHAIN_ORDER, take_step, restore_state()
    )
    return with_validation_columns(folded_df)


def latest_bases(manifest_df: DataFrame) -> DataFrame:
    """Return each dataset's latest full backup and the latest diff based on it, if any."""
    full_backups_df = newest(filter_by_kind(manifest_df, FULL))
    return full_backups_df.unionByName(
        newest(diffs_based_on(manifest_df, full_backups_df))
    )


def chain_ends(chains_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    """Return the chain's ``restored_seq`` and ``restored_to`` time for each manifest dataset.

    ``problem`` is ``no_full`` if there is no full backup, or ``gap`` if logs exist past the end of
    the chain. For a gap, ``logs_resume_at`` is the lowest ``from_seq`` of those logs.
    """
    applied_order = F.when(F.col("status") == OK, F.struct(*_CHAIN_ORDER))
    restored_seq = F.max_by("to_seq", applied_order)
    # Among the logs rejected at the highest position, select the one with the lowest from_seq.
    gap_sort_key = F.struct(
        "position_after", (-F.col("from_seq")).alias("nearness"), "from_seq"
    )
    last_gap = F.max(F.when(F.col("status") == GAP, gap_sort_key))
    ends_at_gap = last_gap["position_after"] == restored_seq
    return (
        union_all([chains_df, manifest_df.select("dataset_id")])
        .groupBy("dataset_id")
        .agg(
            restored_seq.alias("restored_seq"),
            F.max_by("taken_at", applied_order).alias("restored_to"),
            first_matching_label(
                {NO_FULL: restored_seq.isNull(), GAP: ends_at_gap}
            ).alias("problem"),
            F.when(ends_at_gap, last_gap["from_seq"]).alias("logs_resume_at"),
        )
    )


def _evaluate_long_chains(ordered_steps: OrderedRows) -> DataFrame:
    """Validate chains of any length in parallel using running aggregates.

    Until the first gap, the restore position is the running maximum of ``to_seq``. It then stops
    advancing unless a later log bridges the gap. Only steps from that log onward are folded.
    """
    is_log = F.col("kind") == LOG
    from_seq = F.col("from_seq")
    to_seq = F.col("to_seq")
    base_seq = F.col("_base")["to_seq"]
    gap_position = F.col("_stall")
    max_seq = F.when(base_seq.isNotNull(), F.greatest(base_seq, "_logged"))
    snapshot = F.when(~is_log, F.struct("stage", "to_seq"))
    annotated_df = materialize(
        ordered_steps.before(
            _base=running_max(snapshot), _logged=running_max(F.when(is_log, to_seq))
        )
        .through(_stall=running_min(F.when(is_log & (from_seq > max_seq), max_seq)))
        .through(
            _bridged=running_max(
                holds((from_seq <= gap_position) & (gap_position < to_seq))
            )
        )
        .rows
    )
    position = F.coalesce(gap_position, max_seq)
    status = F.when(~is_log, OK).when(position.isNull(), WRONG_BASE)
    status = status.otherwise(log_status(position, from_seq, to_seq))
    validation_columns = {
        "status": status,
        "base_position": F.when(is_log, base_seq).otherwise(to_seq),
        "position_before": position,
        "position_after": F.when(status == OK, to_seq).otherwise(position),
    }
    dataset_id = F.col("dataset_id")
    state_at_gap = restore_state(
        dataset_id=dataset_id, base_position=base_seq, position_after=gap_position
    )
    folded_df = fold_in_order(
        annotated_df.filter("_bridged"),
        "dataset_id",
        _CHAIN_ORDER,
        take_step,
        state_at_gap,
    )
    return (
        annotated_df.filter("NOT _bridged")
        .withColumns(validation_columns)
        .unionByName(with_validation_columns(folded_df))
    )


def _join_diffs_to_bases(
    manifest_df: DataFrame, full_backups_df: DataFrame, how: str
) -> DataFrame:
    bases_df = full_backups_df.select("dataset_id", F.col("backup_id").alias("base_id"))
    return splittable_join(
        filter_by_kind(manifest_df, DIFF), bases_df, bases_df.columns, how
    )
