"""Run a schedule of backups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from erstwhile.backups.exports import BackupChain
from erstwhile.plans.rules import DIFF, FULL


class ScheduledBackup(NamedTuple):
    name: str
    kind: str
    at: datetime
    copy_only: bool = False


def run_schedule(
    chain: BackupChain,
    schedule: Sequence[ScheduledBackup],
    snapshots: Mapping[datetime, DataFrame],
    changes: DataFrame,
) -> None:
    """Take each scheduled backup missing from the chain, using ``snapshots`` and the change feed."""
    for name, kind, at, copy_only in schedule:
        if kind == FULL:
            chain.take_full(name, snapshots[at], at, copy_only)
        elif kind == DIFF:
            chain.take_diff(name, snapshots[at], at)
        else:
            chain.take_log(name, changes, at, copy_only)
