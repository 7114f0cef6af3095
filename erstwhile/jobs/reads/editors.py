"""Jobs that self-join the ``people`` table to look up the editor of each record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erstwhile.analysis.lineage import find_chain_roots
from erstwhile.columns import IS_CURRENT, PERIOD, VALID_FROM
from erstwhile.jobs.common import format_periods
from erstwhile.jobs.registry import job
from erstwhile.operators.temporal_joins import as_of_join, period_join
from erstwhile.sources.tables import read_versioned

_EDITOR_COL = "last_edited_by"


@job
def editor_as_of_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each version to its editor's record as of the time of the edit."""
    versions = read_versioned(spark, data_dir, "people").versions()
    edits = versions.select("person_id", *PERIOD, IS_CURRENT, _EDITOR_COL)
    editors = versions.select(
        F.col("person_id").alias(_EDITOR_COL),
        "full_name",
        "is_permitted_to_logon",
        *PERIOD,
        IS_CURRENT,
    )
    joined = as_of_join(
        edits, editors, [_EDITOR_COL], VALID_FROM, "editor", prefer=F.col(IS_CURRENT)
    )
    return format_periods(
        joined.select(
            *edits.columns,
            F.col("editor").isNotNull().alias("editor_found"),
            F.col("editor.full_name").alias("editor_name"),
            F.col("editor.is_permitted_to_logon").alias("editor_could_logon"),
        )
    )


@job
def editor_period_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join people to their editors on overlapping periods to build the history of the joined view."""
    versions = read_versioned(spark, data_dir, "people").versions()
    people = versions.select(
        "person_id", "full_name", F.col(_EDITOR_COL).alias("editor_id"), *PERIOD
    )
    rename_map = {
        "person_id": "editor_id",
        "full_name": "editor_name",
        "email_address": "editor_email",
    }
    editors = versions.select(*rename_map, *PERIOD).withColumnsRenamed(rename_map)
    joined = period_join(people, editors, ["editor_id"])
    return format_periods(joined.select("person_id", "full_name", *editors.columns))


@job
def editor_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each person's chain of editors back to a system account."""
    people = read_versioned(spark, data_dir, "people").current
    return find_chain_roots(people, "person_id", _EDITOR_COL, F.col("is_system_user"))
