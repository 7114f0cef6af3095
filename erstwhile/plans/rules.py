"""Backup sequencing rules, expressed as state transitions for ``fold_in_order``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from erstwhile.functions.logic import holds

FULL = "full"
DIFF = "diff"
LOG = "log"

OK = "ok"
CLOSED = "closed"
MISSING = "missing"
WRONG_BASE = "wrong_base"
GAP = "gap"
STALE = "stale"

# The status of the latest step, and the restore state after the last successfully applied step.
_RESTORE_STATE_TYPES = {
    "status": "string",
    "backup_id": "bigint",
    "dataset_id": "bigint",
    "recovered": "boolean",
    "base_position": "bigint",
    "position_before": "bigint",
    "position_after": "bigint",
}

# The number of logs in a chain, the position where its last log applies, and that log's to_seq.
_COVER_STATE_TYPES = {
    "logs": "int",
    "position": "bigint",
    "reach": "bigint",
    "extended": "boolean",
}


def restore_state(**fields: Column | str) -> Column:
    """Build a restore state struct. With no ``fields``, return the initial state."""
    return _build_state_struct(_RESTORE_STATE_TYPES, fields)


def cover_state(**fields: Column | int) -> Column:
    """Build a greedy interval cover state struct. With no ``fields``, return the initial state."""
    return _build_state_struct(_COVER_STATE_TYPES, fields)


def log_status(position: Column, from_seq: Column, to_seq: Column) -> Column:
    """Classify a log as ``ok``, ``gap`` or ``stale`` at a restore position in the same dataset."""
    return (
        F.when(from_seq > position, GAP).when(to_seq <= position, STALE).otherwise(OK)
    )


def take_step(state: Column, step: Column) -> Column:
    """Return the ``restore_state`` after ``step``, a manifest row plus ``with_recovery``.

    A rejected step only updates the status, so a rejected log may still apply later.
    """
    status = _step_status(state, step)
    applied_state = restore_state(
        status=OK,
        backup_id=step["backup_id"],
        dataset_id=step["dataset_id"],
        recovered=step["with_recovery"],
        base_position=F.when(step["kind"] == LOG, state["base_position"]).otherwise(
            step["to_seq"]
        ),
        position_before=state["position_after"],
        position_after=step["to_seq"],
    )
    return F.when(status == OK, applied_state).otherwise(
        state.withField("status", status)
    )


def extend_cover(state: Column, backup: Column) -> Column:
    """Return the next ``cover_state``. Expects the base backup first, then logs by ``from_seq``.

    Among the logs that apply at a position, the one with the highest ``to_seq`` is always optimal.
    ``extended`` flags a log as the best candidate so far for index ``logs`` in the chain.
    """
    from_seq = backup["from_seq"]
    to_seq = backup["to_seq"]
    log_count = state["logs"]
    position = state["position"]
    reachable_seq = state["reach"]

    def build_extended_state(count: Column | int, start_position: Column) -> Column:
        return cover_state(
            logs=count, position=start_position, reach=to_seq, extended=True
        )

    return (
        F.when(reachable_seq.isNull(), build_extended_state(0, to_seq))
        .when(
            (from_seq > reachable_seq) | (to_seq <= reachable_seq),
            state.withField("extended", F.lit(False)),
        )
        .when(
            (log_count > 0) & (from_seq <= position),
            build_extended_state(log_count, position),
        )
        .otherwise(build_extended_state(log_count + 1, reachable_seq))
    )


def _step_status(state: Column, step: Column) -> Column:
    kind = step["kind"]
    position = state["position_after"]

    def check_base(is_valid_base: Column) -> Column:
        return F.when(is_valid_base, OK).otherwise(WRONG_BASE)

    return (
        F.when(state["recovered"], CLOSED)
        .when(~holds(kind.isin(FULL, DIFF, LOG)), MISSING)
        .when(position.isNull(), check_base(kind == FULL))
        .when(kind == DIFF, check_base(step["base_id"] == state["backup_id"]))
        .when((kind == FULL) | (step["dataset_id"] != state["dataset_id"]), WRONG_BASE)
        .otherwise(log_status(position, step["from_seq"], step["to_seq"]))
    )


def _build_state_struct(
    field_types: dict[str, str], fields: dict[str, Column | str | int]
) -> Column:
    fields_ddl = ", ".join(
        f"{name}: {data_type}" for name, data_type in field_types.items()
    )
    return F.struct(*[F.lit(fields.get(name)) for name in field_types]).cast(
        f"struct<{fields_ddl}>"
    )
