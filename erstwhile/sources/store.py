"""Atomic publishing of multiple Parquet datasets.

Each write goes to a new folder. Once all writes finish, a small JSON manifest (the release) lists
the folders that make up each dataset. Readers use the latest release, so a job that fails midway
exposes no partial output and can safely be rerun.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from erstwhile.errors import StoreError
from erstwhile.sources.dataset import Dataset
from erstwhile.sources.files import FileSystem
from erstwhile.sources.layouts import FOLDER_PREFIX, Folder, Layout
from erstwhile.sources.workspace import run_concurrently, resolve_output_folder

RELEASES = "releases"


class Store:
    """Named datasets and metadata (``notes``) stored under ``path``.

    ``path`` defaults to a new folder in shared storage. A store reads from the ``release`` it was
    opened at (the latest by default) or the last one it published. It supports a single writer at
    a time, and publishing fails if a later release already exists.

    A store is self-contained: once published, its data does not depend on its inputs or on other
    stores. ``superseded`` lists the folders that the release no longer references.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, release: int | None = None
    ) -> None:
        self.spark = spark
        self._files = FileSystem(spark, resolve_output_folder(spark, path))
        self.path = self._files.root
        self.release = 0
        self.datasets: dict[str, Dataset] = {}
        self.notes: dict[str, Any] = {}
        self.superseded: list[str] = []
        if release is None and (
            release_files := self._files.names(f"{self.path}/{RELEASES}")
        ):
            release = int(release_files[-1].removesuffix(".json"))
        if release:
            self._open(release)

    def dataset(self, name: str) -> Dataset:
        if name not in self.datasets:
            raise StoreError(f"{self.path} has published no dataset named {name!r}")
        return self.datasets[name]

    def read(self, name: str) -> DataFrame:
        return self.dataset(name).rows

    def extended(self, name: str, df: DataFrame) -> Dataset:
        """Return dataset ``name`` (new if missing) with ``df`` appended, without publishing it."""
        return (
            self.datasets[name].append(df) if name in self.datasets else Dataset.of(df)
        )

    def write(
        self, name: str, data: DataFrame | Dataset, layout: Layout | None = None
    ) -> Dataset:
        """Write any data not yet in the store, so it can be validated before publishing."""
        return Dataset.of(data).saved(layout or Layout(f"{self.path}/{name}"))

    def write_all(
        self, datasets: Mapping[str, DataFrame | Dataset], layouts: Mapping[str, Layout]
    ) -> dict[str, Dataset]:
        """Run ``write`` for multiple datasets concurrently."""
        writes = [
            partial(self.write, n, data, layouts.get(n)) for n, data in datasets.items()
        ]
        return dict(zip(datasets, run_concurrently(self.spark, writes)))

    def publish(
        self,
        datasets: Mapping[str, DataFrame | Dataset],
        notes: Mapping[str, Any] | None = None,
        layouts: Mapping[str, Layout] | None = None,
    ) -> None:
        """Atomically replace the given datasets and notes, leaving the others unchanged."""
        written = self.write_all(datasets, layouts or {})
        self._release(self.datasets | written, self.notes | dict(notes or {}))

    def drop(self, name: str) -> None:
        """Publish a release without dataset ``name``. Its files remain; see ``unused_folders``."""
        dropped = self.dataset(name)
        remaining = {
            n: dataset for n, dataset in self.datasets.items() if dataset is not dropped
        }
        self._release(remaining, self.notes)

    def unused_folders(self) -> list[str]:
        """Return the folders written by this store that its release does not reference.

        They contain replaced or purged rows and partial output from interrupted jobs. The library
        never deletes them; the storage owner can once no active reader or writer needs them.
        """
        used_paths = _folder_paths(self.datasets)
        used_parents = {path.rpartition("/")[0] for path in used_paths}
        written = []
        for location in self._locations():
            for name in self._files.names(location):
                if (folder := f"{location}/{name}") in used_parents:
                    written += [
                        f"{folder}/{partition}"
                        for partition in self._files.names(folder)
                    ]
                elif name.startswith(FOLDER_PREFIX):
                    written.append(folder)
        return sorted(set(written) - used_paths)

    def _locations(self) -> list[str]:
        return [f"{self.path}/{name}" for name in self._files.names(self.path)]

    def _release_file(self, release: int) -> str:
        return f"{self.path}/{RELEASES}/{release:010d}.json"

    def _open(self, release: int) -> None:
        manifest = json.loads(self._files.read_text(self._release_file(release)))
        self.release, self.notes = release, manifest["notes"]
        self.superseded = [
            self._resolved(path) for path in manifest.get("superseded", [])
        ]
        self.datasets = {
            name: self._decode(entry) for name, entry in manifest["datasets"].items()
        }

    def _release(self, datasets: dict[str, Dataset], notes: dict[str, Any]) -> None:
        entries = {name: self._encode(dataset) for name, dataset in datasets.items()}
        superseded = self._superseded_by(datasets)
        portable_paths = [self._portable(path) for path in superseded]
        manifest = json.dumps(
            {"datasets": entries, "notes": notes, "superseded": portable_paths}
        )
        self._files.create_text(self._release_file(self.release + 1), manifest)
        self.release, self.datasets, self.notes = self.release + 1, datasets, notes
        self.superseded = superseded

    def _superseded_by(self, datasets: Mapping[str, Dataset]) -> list[str]:
        used_paths = _folder_paths(datasets)
        used_parents = {path.rpartition("/")[0] for path in used_paths}
        previous_paths = {
            part.path
            for dataset in self.datasets.values()
            for folder in dataset.folders
            for part in (
                folder.partitions(self.spark)
                if folder.path in used_parents
                else [folder]
            )
        }
        return sorted(previous_paths - used_paths)

    def _encode(self, dataset: Dataset) -> dict[str, Any]:
        folders = [
            asdict(f) | {"path": self._portable(f.path)} for f in dataset.folders
        ]
        return {"schema": dataset.schema.jsonValue(), "folders": folders}

    def _decode(self, entry: Mapping[str, Any]) -> Dataset:
        folders = tuple(
            Folder(**f | {"path": self._resolved(f["path"])}) for f in entry["folders"]
        )
        return Dataset(self.spark, StructType.fromJson(entry["schema"]), folders)

    def _portable(self, path: str) -> str:
        """Make paths inside the store relative, so the store can be copied elsewhere."""
        return (
            "." + path.removeprefix(self.path)
            if path.startswith(f"{self.path}/")
            else path
        )

    def _resolved(self, path: str) -> str:
        return self.path + path[1:] if path.startswith("./") else path


def _folder_paths(datasets: Mapping[str, Dataset]) -> set[str]:
    return {folder.path for dataset in datasets.values() for folder in dataset.folders}
