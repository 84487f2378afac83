"""Versioned storage for tables and models that isolates readers from in-progress writes.

Each version is a ``version-N`` folder, committed by writing its manifest last, so an interrupted
write leaves the previous version current. A hint file points to a recent version, so finding the
latest takes only a few lookups. Each location supports a single writer at a time.
"""

import re
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tagloom.sources import files

_MANIFEST = "_manifest.json"
_VERSION_HINT_FILE = "_recent.json"
_VERSION_NAME_PATTERN = re.compile(r"version-(\d+)")


@dataclass(frozen=True)
class Version:
    """A committed version's number, path and manifest."""

    number: int
    path: str
    manifest: dict


class Versions:
    """Manage the versions stored at one location.

    If ``retain`` is set, a long-running writer deletes versions it created once its last ``retain``
    commits no longer reference them. Versions from other runs are never deleted.
    """

    def __init__(self, spark: SparkSession, location: str, retain: int | None = None):
        if retain is not None and retain < 2:
            raise ValueError(
                "at least 2 versions must be retained, so that readers can finish"
            )
        self.spark = spark
        self.location = location
        self._retain = retain
        self._own: set[int] = set()
        self._needed: list[set[int]] = []

    def path(self, version: int) -> str:
        """Return the folder path for a version."""
        return files.join(self.location, f"version-{version:08d}")

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        for version in reversed(self._recent_numbers()):
            manifest_path = files.join(self.path(version), _MANIFEST)
            if files.exists(self.spark, manifest_path):
                return Version(
                    version,
                    self.path(version),
                    files.read_json(self.spark, manifest_path),
                )
        return None

    def unused_number(self) -> int:
        """Return the next version number to write, above all committed and uncommitted versions."""
        version = max(self._recent_numbers(), default=0) + 1
        if self._retain:
            self._own.add(version)
        return version

    def commit(
        self, version: int, manifest: dict, depends_on: Collection[int] = ()
    ) -> None:
        """Commit a fully written version. ``depends_on`` lists the versions whose data it needs."""
        files.create_json_atomically(
            self.spark, files.join(self.path(version), _MANIFEST), manifest
        )
        files.write_json(
            self.spark,
            files.join(self.location, _VERSION_HINT_FILE),
            {"number": version},
        )
        if self._retain:
            self._needed = [*self._needed, {version, *depends_on}][-self._retain :]
            for expired in self._own.difference(*self._needed):
                files.remove_owned_folder(self.spark, self.path(expired))
                self._own.remove(expired)

    def _recent_numbers(self) -> list[int]:
        """List version numbers from the hint onward, or all of them if there is no valid hint."""
        version_hint = (
            files.try_read_json(
                self.spark, files.join(self.location, _VERSION_HINT_FILE)
            )
            or {}
        ).get("number")
        if version_hint and files.exists(
            self.spark, files.join(self.path(version_hint), _MANIFEST)
        ):
            versions = [version_hint]
            while files.exists(self.spark, self.path(versions[-1] + 1)):
                versions.append(versions[-1] + 1)
            return versions
        if not files.count_glob_matches(self.spark, self.location, "version-*"):
            return []
        matches = map(
            _VERSION_NAME_PATTERN.fullmatch, files.children(self.spark, self.location)
        )
        return sorted(int(match[1]) for match in matches if match)
