"""Atomic, versioned commits for plain directories.

Overwriting Parquet in place deletes the old data before the new data is complete. Instead, each write goes to a new
subdirectory and is committed by creating an empty marker file. A failed job leaves no marker, so readers still see the
previous snapshot. Concurrent writers are not supported, and existing files are never modified or deleted.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from tallyhouse.sources.files import create_marker, list_entries


class Version(NamedTuple):
    """A committed write that supersedes versions from ``since`` onward and applies on top of any earlier ones."""

    number: int
    since: int
    path: str


class VersionedFolder:
    """A directory of numbered, atomically committed versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def history(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        versions = []
        for marker in list_entries(self.spark, f"{self.root}/_finished"):
            number, write_type, _ = marker.name.split("-")
            since = {"full": 0, "changes": number}.get(
                write_type, write_type.removeprefix("since")
            )
            versions.append(
                Version(int(number), int(since), f"{self.root}/{marker.name}")
            )
        return versions

    def last_number(self) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        return max((version.number for version in self.history()), default=-1)

    def current(self, as_of: int | None = None) -> list[Version]:
        """Return the active (not superseded) versions, oldest first, as of version ``as_of`` if given."""
        versions = [
            version
            for version in self.history()
            if as_of is None or version.number <= as_of
        ]
        if not versions:
            raise FileNotFoundError(f"Nothing has been written to {self.root} yet.")
        active_versions = [versions.pop()]
        for version in reversed(versions):
            if version.number < active_versions[0].since:
                active_versions.insert(0, version)
        return active_versions

    def superseded(self) -> list[Version]:
        """Return the versions outside the current snapshot, which a retention policy can expire."""
        active_versions = self.current()
        return [version for version in self.history() if version not in active_versions]

    @contextmanager
    def new_version(self, number: int | None = None, since: int = 0) -> Iterator[str]:
        """Yield the output path for a new version, and commit it if the block exits without an error."""
        latest_version = self.last_number()
        number = latest_version + 1 if number is None else number
        if number <= latest_version:
            raise ValueError(
                f"{self.root} is already at version {latest_version}; cannot write version {number}."
            )
        write_type = {number: "changes", 0: "full"}.get(since, f"since{since}")
        name = f"{number:010d}-{write_type}-{uuid.uuid4().hex[:12]}"
        yield f"{self.root}/{name}"
        if self.last_number() != latest_version:
            raise RuntimeError(
                f"Another job wrote to {self.root} in the meantime; this write was not published."
            )
        create_marker(self.spark, f"{self.root}/_finished/{name}")
