"""Atomic, versioned publishing of DataFrames.

Overwriting a directory in place leaves it empty or partially written if the job fails. Instead,
each write goes to a new version directory and is committed with a marker file. Readers therefore
see either the old or the new data, never the partial output of a failed job.
"""

import json
import re
import uuid
from collections.abc import Callable
from itertools import islice
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from wickline.sources.files import StorageDirectory

_PUBLISHED_MARKER = "_PUBLISHED"
_VERSION_DIR_PATTERN = re.compile(r"(\d+)-since-(\d+)-[0-9a-f]+")


class Version(NamedTuple):
    """A single write: the changes after version ``since``, or a full snapshot if ``since`` is 0."""

    number: int
    since: int
    name: str


class VersionedDirectory:
    """The published versions of one output. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = StorageDirectory(spark, path)

    @property
    def version(self) -> int:
        """The latest published version number, or 0 if nothing has been published."""
        return next((v.number for v in self._listed() if self._is_published(v)), 0)

    def has_changes(self, since: int, as_of: int | None = None) -> bool:
        """Return whether all changes after version ``since`` are available as delta batches."""
        try:
            return bool(self._chain(as_of, since))
        except FileNotFoundError:
            return False

    def obsolete_paths(self, keep: int = 2) -> list[str]:
        """List the directories that the latest ``keep`` versions no longer need.

        Deletion is left to a retention policy, because the library cannot track active readers.
        """
        versions = self._listed()
        retained = list(
            islice(
                dict.fromkeys(v.number for v in versions if self._is_published(v)), keep
            )
        )
        referenced = {version for number in retained for version in self._chain(number)}
        older_versions = (v for v in versions if v.number < min(retained, default=0))
        return [
            self.folder.child(v.name) for v in older_versions if v not in referenced
        ]

    def _listed(self) -> list[Version]:
        """List all versions, newest first, breaking ties by ascending ``since``."""
        matches = filter(None, map(_VERSION_DIR_PATTERN.fullmatch, self.folder.names()))
        versions = (
            Version(int(match[1]), int(match[2]), match[0]) for match in matches
        )
        return sorted(versions, key=lambda version: (-version.number, version.since))

    def _is_published(self, version: Version) -> bool:
        return self.folder.has_file(f"{version.name}/{_PUBLISHED_MARKER}")

    def _chain(self, as_of: int | None = None, since: int = 0) -> list[Version]:
        """Return the shortest chain of writes from version ``since`` to ``as_of``, oldest first."""
        chain, target_number = [], as_of or self.version
        for version in self._listed():
            if (
                version.number == target_number
                and version.since >= since
                and self._is_published(version)
            ):
                chain.insert(0, version)
                target_number = version.since
        if not chain or target_number != since:
            raise FileNotFoundError(
                f"{self.folder.path} lacks the versions after {since}"
            )
        return chain

    def _details(self, version: Version) -> dict[str, Any]:
        return json.loads(self.folder.read_text(f"{version.name}/{_PUBLISHED_MARKER}"))

    def _publish(
        self, write_fn: Callable[[str], None], number: int, since: int, **metadata
    ) -> None:
        dir_name = f"{number:08d}-since-{since}-{uuid.uuid4().hex[:12]}"
        write_fn(self.folder.child(dir_name))
        self.folder.create_text(f"{dir_name}/{_PUBLISHED_MARKER}", json.dumps(metadata))
