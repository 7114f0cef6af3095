"""Schema-agnostic chain of full, differential and log backups.

Each backup is a compressed Parquet directory. Its manifest entry is a JSON file written only after
the directory is complete, so an interrupted job can be rerun without redoing finished backups.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from erstwhile.backups.fingerprints import (
    Fingerprint,
    fingerprint,
    find_fingerprint_errors,
    write_with_fingerprint,
)
from erstwhile.errors import BackupError
from erstwhile.functions.time import to_utc
from erstwhile.operators.rows import union_all
from erstwhile.plans.rules import DIFF, FULL, GAP, LOG, MISSING, OK, STALE, WRONG_BASE
from erstwhile.sources.files import FileSystem, unique_name
from erstwhile.sources.workspace import resolve_output_folder

MANIFEST_SCHEMA = """
    name string, backup_id bigint, kind string, copy_only boolean, from_seq bigint, to_seq bigint,
    base_id bigint, taken_at timestamp_ntz, folder string, row_count bigint, checksum decimal(38,0)
"""


@dataclass(frozen=True)
class BackupEntry:
    """Manifest entry for a single backup.

    Backups are numbered from 1, and the number serves as both ``backup_id`` and ``to_seq``.
    A unique sequence number distinguishes an empty log that must be applied after a full backup
    from a log made stale by a differential with the same timestamp. ``attached`` holds the folder,
    row count, checksum and schema of any additional tables stored with the backup.
    """

    name: str
    backup_id: int
    kind: str
    copy_only: bool
    from_seq: int
    to_seq: int
    base_id: int | None
    taken_at: str
    folder: str
    row_count: int
    checksum: int
    schema: str
    notes: Mapping[str, Any] = field(default_factory=dict)
    attached: Mapping[str, Mapping[str, Any]] = field(default_factory=dict)

    def status_after(self, last_applied: BackupEntry | None) -> str:
        """Return ``OK`` if this backup can be applied after ``last_applied``, else the reason."""
        if self.kind == FULL or last_applied is None:
            return OK if self.kind == FULL and last_applied is None else WRONG_BASE
        if self.kind == DIFF:
            return OK if self.base_id == last_applied.backup_id else WRONG_BASE
        if self.from_seq > last_applied.to_seq:
            return GAP
        return OK if self.to_seq > last_applied.to_seq else STALE


@dataclass(frozen=True)
class RestorePlan:
    """The backups to apply, in order, and the rejected ones as ``(name, reason)`` pairs."""

    applied: Sequence[BackupEntry]
    refused: Sequence[tuple[str, str]]


class BaseBackupChain:
    """Base class for a chain of backups stored under ``path``.

    A backup covers the data received before its timestamp. Taking a backup is idempotent: if its
    name is already in the manifest, the existing entry is returned and nothing is written. With
    ``verify``, each backup is read back and validated before it is added to the manifest.
    """

    def __init__(
        self, spark: SparkSession, path: str | None, verify: bool = False
    ) -> None:
        self.spark = spark
        self._verify = verify
        self._files = FileSystem(spark, resolve_output_folder(spark, path))
        self.path = self._files.root
        self._manifest = f"{self.path}/manifest"
        entry_paths = (
            f"{self._manifest}/{name}" for name in self._files.names(self._manifest)
        )
        entries = (
            BackupEntry(**json.loads(self._files.read_text(entry_path)))
            for entry_path in entry_paths
        )
        self.exports = {entry.name: entry for entry in entries}

    def diff_base(self) -> BackupEntry:
        """Return the latest regular full backup, which is the base for the next differential."""
        return self._regular_fulls()[-1]

    def manifest(self) -> DataFrame:
        """Read the stored manifest as a DataFrame."""
        return self.spark.read.schema(MANIFEST_SCHEMA).json(self._manifest)

    def read(self, name: str, attachment: str | None = None) -> DataFrame:
        """Read a backup, or one of its attachments, using the schema recorded in the manifest."""
        entry = self.exports[name]
        return self._read(entry.attached[attachment] if attachment else vars(entry))

    def errors(self, name: str) -> DataFrame:
        """Return mismatches between a backup's files and its manifest entry; empty if valid."""
        entry = self.exports[name]
        return union_all(
            find_fingerprint_errors(
                self._read(metadata),
                Fingerprint(metadata["row_count"], metadata["checksum"]),
            )
            for metadata in (vars(entry), *entry.attached.values())
        )

    def plan(self, names: Sequence[str]) -> RestorePlan:
        """Validate a restore sequence against the manifest. Rejected steps are skipped."""
        applied = []
        rejected = []
        for name in names:
            entry = self.exports.get(name)
            status = (
                entry.status_after(applied[-1] if applied else None)
                if entry
                else MISSING
            )
            if status == OK:
                applied.append(entry)
            else:
                rejected.append((name, status))
        return RestorePlan(applied, rejected)

    def _log_entries(self) -> list[BackupEntry]:
        """Return the backups the next log can follow in a restore: its start and all later ones.

        The first log starts at the first regular full backup. Later full backups and copy-only
        logs do not advance the start of the next log.
        """
        logs = self._regular(LOG)
        start = logs[-1] if logs else self._regular_fulls()[0]
        return [
            entry for entry in self.exports.values() if entry.to_seq >= start.to_seq
        ]

    @staticmethod
    def _snapshots(applied: Sequence[BackupEntry]) -> list[BackupEntry]:
        if snapshots := [entry for entry in applied if entry.kind != LOG]:
            return snapshots
        raise BackupError("a restore must begin with a full")

    def _regular(self, kind: str) -> list[BackupEntry]:
        return [e for e in self.exports.values() if e.kind == kind and not e.copy_only]

    def _regular_fulls(self) -> list[BackupEntry]:
        if full_backups := self._regular(FULL):
            return full_backups
        raise BackupError("the chain must be seeded with a regular full")

    def _export(
        self,
        name: str,
        kind: str,
        rows: DataFrame,
        at: datetime,
        copy_only: bool,
        parent: BackupEntry | None,
        attached: Mapping[str, DataFrame] | None = None,
        **notes: Any,
    ) -> BackupEntry:
        if any(
            to_utc(existing.taken_at) > to_utc(at) for existing in self.exports.values()
        ):
            raise BackupError(f"{name} would be older than an export before it")
        backup_id = len(self.exports) + 1
        attachments = (attached or {}).items()
        entry = BackupEntry(
            name=name,
            backup_id=backup_id,
            kind=kind,
            copy_only=copy_only,
            from_seq=parent.to_seq if parent else backup_id,
            to_seq=backup_id,
            base_id=parent.backup_id if kind == DIFF else None,
            taken_at=to_utc(at).isoformat(),
            notes=notes,
            attached={
                attachment: self._write(f"{name}-{attachment}", df)
                for attachment, df in attachments
            },
            **self._write(name, rows),
        )
        self._files.create_text(
            f"{self._manifest}/{backup_id:010d}.json", json.dumps(asdict(entry))
        )
        self.exports[name] = entry
        return entry

    def _write(self, name: str, rows: DataFrame) -> dict[str, Any]:
        folder = unique_name(f"{name}-")
        path = f"{self.path}/{folder}"
        written_fingerprint = write_with_fingerprint(rows, path)
        if (
            self._verify
            and fingerprint(self.spark.read.parquet(path)) != written_fingerprint
        ):
            raise BackupError(f"{name} does not read back as it was written")
        return {
            "folder": folder,
            "schema": rows.schema.json(),
            **written_fingerprint._asdict(),
        }

    def _read(self, metadata: Mapping[str, Any]) -> DataFrame:
        schema = StructType.fromJson(json.loads(metadata["schema"]))
        return self.spark.read.schema(schema).parquet(
            f"{self.path}/{metadata['folder']}"
        )
