"""Reporting, validation and enforcement of not-null, length and primary key constraints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erstwhile.columns import REASON
from erstwhile.errors import ConstraintError
from erstwhile.functions.logic import any_of, first_matching_label
from erstwhile.operators.joins import salted_join
from erstwhile.operators.rows import find_duplicate_keys, collect_examples
from erstwhile.spec import TableSpec

NO_KEY = "no_key"
NULL_VALUE = "null_value"
TOO_LONG = "too_long"
REPEATED_KEY = "repeated_key"
KEY_EXISTS = "key_exists"
SUPERSEDED = "superseded"


def has_null_key(key: Sequence[str]) -> Column:
    return any_of(F.col(name).isNull() for name in key)


def value_violation_reason(spec: TableSpec) -> Column:
    """Return ``null_value`` or ``too_long`` if the row violates a column constraint, else null."""
    return first_matching_label(
        {
            NULL_VALUE: any_of(F.col(name).isNull() for name in spec.not_null),
            TOO_LONG: any_of(
                F.length(name) > max_len for name, max_len in spec.max_length.items()
            ),
        }
    )


def enforce_constraints(spec: TableSpec, name: str, value: Column) -> Column:
    """Wrap ``value`` so that the job fails if it violates a constraint on column ``name``.

    The check is evaluated as part of the write, so it needs no extra pass over the data, and a
    failed write commits nothing.
    """
    checked = value
    if name in spec.max_length:
        max_len = spec.max_length[name]
        length_error = F.raise_error(
            f"{name} cannot hold more than {max_len} characters"
        )
        checked = F.when(F.length(value) > max_len, length_error).otherwise(checked)
    if name in (*spec.key, *spec.not_null):
        checked = F.coalesce(checked, F.raise_error(f"{name} cannot be null"))
    return checked


def require_primary_key(df: DataFrame, key: Sequence[str]) -> None:
    """Raise ``ConstraintError`` if any key is null or duplicated."""
    key_counts = df.groupBy(*key).agg(F.count("*").alias("occurrences"))
    if violations := collect_examples(
        key_counts.filter((F.col("occurrences") > 1) | has_null_key(key))
    ):
        raise ConstraintError(
            f"the primary key is null or repeated: {violations[0].asDict()}"
        )


def find_constraint_violations(
    df: DataFrame, spec: TableSpec, row_id: str
) -> DataFrame:
    """Return one row per ``row_id``, ``column_name`` and ``violation``.

    ``measured`` is the length of a string that is too long, or the number of rows that share a
    key. A null key is allowed, since it requests a generated key.
    """

    def build_violation(column: str, violation: str, measured: Column) -> Column:
        return F.struct(
            F.lit(column).alias("column_name"),
            F.lit(violation).alias("violation"),
            measured.cast("long").alias("measured"),
        )

    duplicates = salted_join(
        df.select(row_id, *spec.key), find_duplicate_keys(df, spec.key), spec.key
    )
    key_violation = build_violation(
        ",".join(spec.key), REPEATED_KEY, F.col("occurrences")
    )
    violations = duplicates.select(row_id, F.inline(F.array(key_violation)))
    column_checks = [
        F.when(F.col(name).isNull(), build_violation(name, NULL_VALUE, F.lit(None)))
        for name in spec.not_null
    ] + [
        F.when(
            F.length(name) > max_len, build_violation(name, TOO_LONG, F.length(name))
        )
        for name, max_len in spec.max_length.items()
    ]
    if column_checks:
        violations = violations.union(
            df.select(row_id, F.inline(F.array_compact(F.array(*column_checks))))
        )
    return violations


def validate_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add a ``reason`` column, set for rows with a null key or a column constraint violation."""
    null_key_reason = F.when(has_null_key(spec.key), NO_KEY)
    return df.withColumn(
        REASON, F.coalesce(null_key_reason, value_violation_reason(spec))
    )


def reject_where(validated: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Set ``reason`` on rows that match ``condition`` and are not already rejected."""
    return validated.withColumn(REASON, F.coalesce(REASON, F.when(condition, reason)))


def reject_existing_keys(
    validated: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Reject rows whose key is in ``existing``, which must have unique keys."""
    return _reject_keys(validated, existing, key, KEY_EXISTS)


def reject_duplicate_keys(validated: DataFrame, key: Sequence[str]) -> DataFrame:
    """Reject every valid row that shares its key with another valid row."""
    return _reject_keys(
        validated,
        find_duplicate_keys(get_valid_rows(validated), key),
        key,
        REPEATED_KEY,
    )


def reject_superseded(
    validated: DataFrame, key: Sequence[str], order_by: str
) -> DataFrame:
    """Reject all but the latest valid row per key. ``order_by`` must be a unique column."""
    latest = (
        get_valid_rows(validated).groupBy(*key).agg(F.max(order_by).alias("_newest"))
    )
    joined = salted_join(validated, latest, key, "left")
    return reject_where(joined, F.col(order_by) < F.col("_newest"), SUPERSEDED).select(
        *validated.columns
    )


def get_valid_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the ``reason`` column."""
    return validated.filter(F.col(REASON).isNull()).drop(REASON)


def refused(validated: DataFrame) -> DataFrame:
    """Return the rejected rows to quarantine, with all their columns and their ``reason``."""
    return validated.filter(F.col(REASON).isNotNull())


def _reject_keys(
    validated: DataFrame, rejected_keys: DataFrame, key: Sequence[str], reason: str
) -> DataFrame:
    joined = salted_join(
        validated, rejected_keys.select(*key, F.lit(True).alias("_listed")), key, "left"
    )
    return reject_where(joined, F.col("_listed"), reason).select(*validated.columns)
