"""Base class for target tables, with crash recovery and safe overwrites derived from the table's own rows."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tripledger.errors import TargetError
from tripledger.sources.journal import JournalEntry, Journal, WriteMetadata
from tripledger.storage import Location

log = logging.getLogger(__name__)


class Target(ABC):
    """A target table written in two phases: stage all new rows, then apply them.

    Spark clears the destination before reading the input, so directly overwriting a table with rows derived
    from it would lose data. Writers call ``read_for_update``, then ``publish``.

    Only one writer at a time is supported. There is no lock, but an optimistic version check before the commit
    detects a concurrent write and fails the job instead of overwriting the other job's load.
    """

    def __init__(self, journal_folder: Location):
        self.spark = journal_folder.spark
        self.journal = Journal(journal_folder)
        self._version_read: int | None = None

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table exists. Raise if the check fails, so it is not mistaken for an initial load."""

    def read(self) -> DataFrame | None:
        """Return all rows, or None if the table does not exist. The result is valid until the next ``publish``.

        Raises ``TargetError`` if the table has an incomplete write.
        """
        self._begin_read()
        return self._read() if self.exists() else None

    def read_existing(self) -> DataFrame:
        """Return all rows, raising ``TargetError`` if the table does not exist."""
        df = self.read()
        if df is None:
            raise TargetError(f"{self} does not exist")
        return df

    def read_for_update(self) -> DataFrame | None:
        """Recover any interrupted write, then ``read``. Only the table's single writer should call this."""
        self.recover()
        return self.read()

    def publish(
        self,
        df: DataFrame,
        label: str = "load",
        metadata: WriteMetadata = WriteMetadata(),
    ) -> None:
        """Stage, commit and apply ``df``. If computing or staging it fails, the table is left unchanged."""
        self._complete(self._commit(df, label, metadata))

    def recover(self) -> None:
        """Complete any write that a previous run committed but did not finish."""
        entry = self.journal.unfinished()
        if entry is not None:
            log.warning(
                "finishing an interrupted write to %s from %s", self, entry.folder
            )
            self._complete(entry)

    def _commit(
        self, df: DataFrame, label: str, metadata: WriteMetadata
    ) -> JournalEntry:
        with self._staging(label, metadata) as entry:
            self._stage(df, entry.staged)
        return entry

    @contextmanager
    def _staging(self, label: str, metadata: WriteMetadata) -> Iterator[JournalEntry]:
        """Yield a new journal entry and commit it if staging succeeds and no concurrent write is detected."""
        expected_version = (
            self.journal.version() if self._version_read is None else self._version_read
        )
        self._version_read = None
        entry = self.journal.begin(label)
        yield entry
        if self.journal.version() != expected_version:
            raise TargetError(
                f"another job has written {self} in the meantime; run this one again"
            )
        entry.commit(metadata)
        return entry

    def _complete(self, entry: JournalEntry) -> None:
        self._apply(entry)
        entry.finish()

    def _begin_read(self) -> None:
        self._version_read = self.journal.version()
        if self.journal.unfinished() is not None:
            raise TargetError(
                f"{self} is half written; wait for its load, or rerun it if it has stopped"
            )

    @abstractmethod
    def _read(self) -> DataFrame:
        """Read all rows of the existing table."""

    @abstractmethod
    def _stage(self, df: DataFrame, folder: Location) -> None:
        """Write ``df`` to a new staging folder."""

    @abstractmethod
    def _apply(self, entry: JournalEntry) -> None:
        """Apply the staged rows to the table. Must be idempotent, even after a crash at any point."""
