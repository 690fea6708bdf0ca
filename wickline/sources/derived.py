"""Stored tables that are incrementally maintained from changes to a source table."""

from abc import ABC, abstractmethod
from typing import NamedTuple

from pyspark.sql import DataFrame

from wickline.sources.stored import StoredTable


class Revision(NamedTuple):
    """A change set for a table: ``rows`` to upsert and ``withdrawn`` keys to delete.

    If ``is_whole`` is true, ``rows`` is a full snapshot that replaces the table.
    """

    rows: DataFrame
    withdrawn: DataFrame | None = None
    is_whole: bool = False


class DerivedTable(ABC):
    """A table that is built once from a source table and then updated incrementally.

    Each write records the source version it reflects. If a job stops between writing the source
    and updating this table, the next :meth:`catch_up` applies exactly the missed changes.
    """

    def __init__(self, table: StoredTable):
        self.table = table

    @abstractmethod
    def build(self, source: DataFrame) -> DataFrame:
        """Compute the full table from all source rows."""

    @abstractmethod
    def revise(self, source: DataFrame, changed_keys: DataFrame) -> Revision:
        """Compute the change set to write, given the current source rows and their changed keys."""

    def read(self) -> DataFrame:
        """Read the stored table."""
        return self.table.read()

    def catch_up(self, source: StoredTable, as_of: int | None = None) -> None:
        """Apply pending changes from ``source``, up to version ``as_of``.

        If the source was replaced or its batches have expired, the table is fully rebuilt.
        """
        applied_version = self.table.reflects
        target_version = as_of or source.version
        if applied_version == target_version:
            return
        if applied_version > target_version:
            raise ValueError(
                f"{self.table.folder.path} is ahead of {source.folder.path}"
            )
        if applied_version and source.has_changes(applied_version, target_version):
            changed_keys = source.changes(applied_version, target_version).select(
                *source.layout.key
            )
            revision = self.revise(source.read(target_version), changed_keys)
        else:
            revision = Revision(self.build(source.read(target_version)), is_whole=True)
        if revision.is_whole:
            self.table.replace(revision.rows, reflects=target_version)
        else:
            self.table.upsert(
                revision.rows, revision.withdrawn, reflects=target_version
            )
