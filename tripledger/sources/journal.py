"""A per-target write-ahead journal, used to recover interrupted writes.

Each write gets a numbered folder::

    00000007-<label>/
        staged/      the new rows, written before the target is modified
        notes.json   write metadata, such as the ingested source files
        committed    empty marker file: staging is complete and the write must be applied to the target
        replaced/    the files that the write replaced, for folder targets
        finished     empty marker file: the write has been applied to the target

A write interrupted before ``committed`` has no effect. One interrupted after it is completed by the next
writer. The data in ``staged`` and ``replaced`` may be deleted once a write is finished, but this prevents rollback.
The other files are small and must be retained.
"""

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from tripledger.storage import Location

_ENTRY_NAME_PATTERN = re.compile(r"(?P<number>\d{8})-(?P<label>[\w.-]+)")


class WriteMetadata(NamedTuple):
    """Metadata recorded in the journal for a write."""

    sources: Sequence[str] = ()
    """The ingested source files, as paths relative to their input folder."""
    rows_before: Mapping[str, int] | None = None
    """For an upsert, the previous row count of each rewritten partition."""
    dropped: Sequence[str] = ()
    """The partitions that this write drops."""
    undoes: int | None = None
    """The entry number of the write that this one rolls back."""
    follows: int | None = None
    """For a derived table, the upstream table version that it reflects after this write."""


@dataclass(frozen=True)
class JournalEntry:
    """The journal record of a single write to a target."""

    folder: Location
    number: int
    label: str

    @property
    def staged(self) -> Location:
        """The staging folder for the new rows."""
        return self.folder / "staged"

    @property
    def replaced(self) -> Location:
        """The backup folder for the replaced files."""
        return self.folder / "replaced"

    def notes(self) -> WriteMetadata:
        """Return the metadata recorded at commit time."""
        metadata_file = self.folder / "notes.json"
        return (
            WriteMetadata(**json.loads(metadata_file.read_bytes()))
            if metadata_file.exists()
            else WriteMetadata()
        )

    def commit(self, metadata: WriteMetadata = WriteMetadata()) -> None:
        """Save any metadata and mark staging as complete."""
        if any(metadata):
            (self.folder / "notes.json").write_bytes(
                json.dumps(metadata._asdict()).encode()
            )
        (self.folder / "committed").touch()

    def finish(self) -> None:
        """Mark the write as applied to the target."""
        (self.folder / "finished").touch()

    def is_committed(self) -> bool:
        """Return whether staging completed, even if the staged files have since been moved or deleted."""
        return (self.folder / "committed").exists()

    def is_finished(self) -> bool:
        """Return whether the write has been fully applied to the target."""
        return (self.folder / "finished").exists()


class Journal:
    """The write history of a target. Assumes a single writer at a time."""

    def __init__(self, folder: Location):
        self.folder = folder
        self._notes_read: dict[int, WriteMetadata] = {}

    def entries(self) -> list[JournalEntry]:
        """Return all entries, including uncommitted ones, oldest first."""
        matches = filter(None, map(_ENTRY_NAME_PATTERN.fullmatch, self.folder.names()))
        return [
            JournalEntry(
                self.folder / match.string, int(match["number"]), match["label"]
            )
            for match in matches
        ]

    def begin(self, label: str) -> JournalEntry:
        """Return a new entry with the next sequence number."""
        number = max((entry.number for entry in self.entries()), default=0) + 1
        name = f"{number:08d}-{label}"
        if not _ENTRY_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"a label consists of letters, digits, dots and dashes, unlike {label!r}"
            )
        return JournalEntry(self.folder / name, number, label)

    def version(self) -> int:
        """Return the number of the latest committed entry, or 0 if there is none."""
        latest_entry = self.last_committed()
        return latest_entry.number if latest_entry else 0

    def unfinished(self) -> JournalEntry | None:
        """Return the latest committed entry if it has not been fully applied, otherwise None."""
        latest_entry = self.last_committed()
        return (
            None if latest_entry is None or latest_entry.is_finished() else latest_entry
        )

    def sources_taken(self) -> set[str]:
        """Return the source files of committed writes that were not rolled back. Metadata is cached per entry."""
        for entry in self.entries():
            if entry.number not in self._notes_read and entry.is_committed():
                self._notes_read[entry.number] = entry.notes()
        reverted = {meta.undoes for meta in self._notes_read.values()}
        return {
            name
            for number, meta in self._notes_read.items()
            if number not in reverted
            for name in meta.sources
        }

    def expendable(self, keep: int) -> list[Location]:
        """Return the data folders that can be deleted while retaining the last ``keep`` finished writes."""
        finished = list(filter(JournalEntry.is_finished, self.entries()))
        expired = finished[: max(len(finished) - keep, 0)]
        return [
            folder
            for entry in expired
            for folder in (entry.staged, entry.replaced)
            if folder.exists()
        ]

    def last_committed(self) -> JournalEntry | None:
        """Return the latest committed entry, finished or not, or None if there is none."""
        return next(filter(JournalEntry.is_committed, reversed(self.entries())), None)
