"""Journal retention for jobs that write repeatedly, such as a stream or a series of batch loads."""

from collections import deque

from tripledger.sources.journal import JournalEntry, Journal
from tripledger.storage import Location


class RetentionPolicy:
    """Deletes files that a job wrote and later replaced, once ``keep`` further writes have finished.

    Only files staged by this job are tracked, by file name. Any other replaced files remain in the
    journal, where ``Journal.expendable`` lists them for a cleanup job.
    """

    def __init__(self, keep: int):
        if keep < 0:
            raise ValueError("the number of writes to keep cannot be negative")
        self._keep = keep
        self._own_files: dict[str, list[str]] = {}
        self._snapshots: dict[str, list[str]] = {}
        self._displaced: deque[list[Location]] = deque()

    def after_write(
        self, staged_files: dict[str, list[str]], replaced: Location
    ) -> None:
        """Track a finished write's new and replaced files per subfolder, then delete expired files."""
        previous = {
            subfolder: self._own_files.get(subfolder, ()) for subfolder in staged_files
        }
        self._displaced.append(
            [
                replaced / subfolder / name
                for subfolder, names in previous.items()
                for name in names
            ]
        )
        self._own_files |= staged_files
        while len(self._displaced) > self._keep:
            for expired_file in self._displaced.popleft():
                expired_file.remove_file()

    def after_staging(self, staged: Location) -> None:
        """Track the part files that this job just staged as a full snapshot of a folder."""
        self._snapshots[str(staged)] = staged.file_names("part-*")

    def after_snapshot(self, entry: JournalEntry, journal: Journal) -> None:
        """Track a finished snapshot write and immediately delete this job's earlier uncommitted snapshots."""
        for prior in journal.entries():
            if (
                str(prior.staged) in self._snapshots
                and prior.number < entry.number
                and not prior.is_committed()
            ):
                for name in self._snapshots.pop(str(prior.staged)):
                    (prior.staged / name).remove_file()
        self.after_write(
            {"": self._snapshots.pop(str(entry.staged), [])}, entry.replaced
        )
