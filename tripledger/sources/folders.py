"""Tables stored in a single folder and fully overwritten on each write."""

from pyspark.sql import DataFrame, SparkSession

from tripledger.errors import TargetError
from tripledger.sources.journal import JournalEntry, WriteMetadata
from tripledger.sources.target import Target
from tripledger.storage import Folder, Location


class FolderTarget(Target):
    """A folder-backed table. Its journal, the sibling folder ``<folder>.journal``, retains replaced files."""

    def __init__(self, spark: SparkSession, folder: Folder):
        self.folder = Location(spark, folder)
        super().__init__(Location(spark, f"{self.folder}.journal"))

    def __str__(self) -> str:
        return str(self.folder)

    def exists(self) -> bool:
        """Return whether the folder contains anything other than marker files and hidden files."""
        self._require_folder()
        return self.folder.holds("[^._]*")

    def publish(
        self,
        df: DataFrame,
        label: str = "load",
        metadata: WriteMetadata = WriteMetadata(),
    ) -> None:
        """Recover any unfinished write from an earlier run, then write ``df`` to the table."""
        self.recover()
        super().publish(df, label, metadata)

    def _require_folder(self) -> None:
        if self.folder.is_file():
            raise TargetError(f"{self} is a file, not a folder")

    def _apply(self, entry: JournalEntry) -> None:
        self._swap(self.folder, staged=entry.staged, replaced=entry.replaced)

    def _swap(
        self, destination: Location, *, staged: Location, replaced: Location
    ) -> None:
        if not staged.exists():
            return
        if destination.exists():
            destination.move_to(replaced)
        staged.move_to(destination)


class ParquetFolder(FolderTarget):
    """A Parquet table whose schema is inferred from its files."""

    def _read(self) -> DataFrame:
        return self.spark.read.parquet(self.folder.literal)

    def _stage(self, df: DataFrame, folder: Location) -> None:
        df.write.parquet(str(folder))
