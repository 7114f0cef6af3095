"""Validate restore plans in bulk, labelling each step as applicable or rejected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erstwhile.operators.folding import STATE, fold_in_order
from erstwhile.operators.joins import salted_join
from erstwhile.plans.rules import OK, restore_state, take_step

VALIDATION_COLUMNS = ("status", "base_position", "position_before", "position_after")


def with_validation_columns(folded_df: DataFrame) -> DataFrame:
    """Flatten the state produced by ``take_step`` into ``status`` and position columns.

    ``position_after`` is the restore position after a step. For an applied step,
    ``position_before`` is the previous position, and ``base_position`` is the position after the
    full or differential backup.
    """
    return folded_df.select(
        "*", *[f"{STATE}.{name}" for name in VALIDATION_COLUMNS]
    ).drop(STATE)


def validate_plans(plans_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    """Validate plans with columns ``plan_id``, ``step_no``, ``backup_id`` and ``with_recovery``."""
    backups_df = manifest_df.select(
        "backup_id", "dataset_id", "kind", "from_seq", "to_seq", "base_id"
    )
    steps_df = salted_join(plans_df, backups_df, ["backup_id"], "left")
    return with_validation_columns(
        fold_in_order(steps_df, "plan_id", ["step_no"], take_step, restore_state())
    )


def applied_steps(steps_df: DataFrame) -> DataFrame:
    return steps_df.filter(F.col("status") == OK)


def refused_steps(steps_df: DataFrame) -> DataFrame:
    return steps_df.filter(F.col("status") != OK)
