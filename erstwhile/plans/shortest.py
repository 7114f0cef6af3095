"""Find the shortest restore chain to the highest reachable sequence number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erstwhile.operators.folding import STATE, fold_in_order
from erstwhile.operators.joins import splittable_join
from erstwhile.operators.rows import union_all
from erstwhile.plans.chains import diffs_based_on, newest, filter_by_kind
from erstwhile.plans.rules import FULL, LOG, cover_state, extend_cover

_DATASET_KEY = ["dataset_id"]


def find_shortest_chains(usable_backups_df: DataFrame) -> DataFrame:
    """Return the optimal restore chain for each dataset that has a usable full backup.

    ``reachable_seq`` is the highest position any chain reaches, and ``backup_ids`` lists a
    shortest chain to that position in restore order. A higher position is never worse, so the
    algorithm is greedy and avoids pairwise comparison of logs.
    """
    full_backups_df = newest(filter_by_kind(usable_backups_df, FULL)).select(
        "dataset_id",
        F.col("backup_id").alias("full_id"),
        F.col("to_seq").alias("full_seq"),
    )
    logs_df = splittable_join(
        filter_by_kind(usable_backups_df, LOG), full_backups_df, _DATASET_KEY
    )
    log_steps_df = logs_df.select(
        "dataset_id", "from_seq", "to_seq", F.array("backup_id").alias("ids")
    )

    # The base row has a null from_seq, so it sorts before the logs.
    steps_df = union_all(
        [_select_best_bases(usable_backups_df, full_backups_df, logs_df), log_steps_df]
    )
    order_by = ["from_seq", "to_seq"]
    folded_df = fold_in_order(
        steps_df, "dataset_id", order_by, extend_cover, cover_state()
    )
    selected_steps_df = (
        folded_df.filter(F.col(STATE)["extended"])
        .groupBy("dataset_id", F.col(STATE)["logs"].alias("place"))
        .agg(F.max("to_seq").alias("to_seq"), F.max_by("ids", "to_seq").alias("ids"))
    )
    sorted_steps = F.sort_array(F.collect_list(F.struct("place", "ids")))
    return selected_steps_df.groupBy("dataset_id").agg(
        F.max("to_seq").alias("reachable_seq"),
        F.flatten(sorted_steps["ids"]).alias("backup_ids"),
    )


def _select_best_bases(
    usable_backups_df: DataFrame, full_backups_df: DataFrame, logs_df: DataFrame
) -> DataFrame:
    """Select the latest full backup, unless a full/diff pair ends later than it plus one log."""
    full_seq = F.col("full_seq")
    after_one_log_df = (
        logs_df.filter(F.col("from_seq") <= full_seq)
        .groupBy("dataset_id")
        .agg(F.max("to_seq").alias("log_seq"))
    )
    diffs_df = newest(
        diffs_based_on(usable_backups_df, filter_by_kind(usable_backups_df, FULL))
    )
    diff_is_better = F.col("to_seq") > F.greatest(full_seq, "log_seq")
    backup_ids = F.when(diff_is_better, F.array("base_id", "backup_id")).otherwise(
        F.array("full_id")
    )
    base_seq = F.when(diff_is_better, F.col("to_seq")).otherwise(full_seq)
    return (
        full_backups_df.join(after_one_log_df, _DATASET_KEY, "left")
        .join(diffs_df, _DATASET_KEY, "left")
        .select("dataset_id", base_seq.alias("to_seq"), backup_ids.alias("ids"))
    )
