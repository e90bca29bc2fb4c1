"""Scratch workspace that materializes the input tables as the files, folders and database table that jobs expect."""

import uuid
from collections.abc import Sequence
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger import trips
from tripledger.errors import LoadError
from tripledger.operators.conform import fit_rows
from tripledger.operators.csv_lines import FILE_NAME, LINE_NO, LINE_TEXT
from tripledger.queries.tables import Tables
from tripledger.reports.history import as_stored_version
from tripledger.scratch import is_local_mode, create_scratch_folder
from tripledger.sources.constants import create_empty_df
from tripledger.sources.database import ConnectionConfig
from tripledger.sources.folders import ParquetFolder
from tripledger.sources.monthly import Delivery
from tripledger.sources.trip_targets import (
    trip_csv_target,
    trip_lake,
    trip_database_target,
)
from tripledger.storage import Location

DATABASE_URL_SETTING = "spark.tripledger.workspace.jdbcUrl"


class Workspace(Tables):
    """A fresh folder within ``spark.checkpoint.dir``, into which the tables are copied on request."""

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__(spark, data_dir)
        self.folder = create_scratch_folder(spark)
        self.input_folder = self.folder / "input"
        self.target_folder = self.folder / "target"

    def deliver_months(self, only: str | None = None) -> list[str]:
        """Write each month of ``trip_batches`` (or just ``only``) to the input folder and return the months."""
        batches_df = self.trip_batches
        staged_files = self.prepare_files(
            batches_df
            if only is None
            else batches_df.filter(F.col(trips.BATCH_MONTH) == only)
        )
        self.deliver(staged_files)
        return [delivery.month for delivery, _ in staged_files]

    def prepare_files(self, df: DataFrame) -> list[tuple[Delivery, Location]]:
        """Stage the files for ``trip_batches`` or ``trip_reissues`` in one pass, outside the input folder."""
        delivery_columns = [
            name
            for name in (trips.BATCH_MONTH, trips.RECEIVED_AT)
            if name in df.columns
        ]
        labelled_df = df.withColumn(
            "file",
            F.concat_ws(
                "_", *(F.col(name).cast("string") for name in delivery_columns)
            ),
        )
        staging_folder = self.folder / f"outbox-{uuid.uuid4().hex}"
        labelled_df.drop(*delivery_columns).write.partitionBy("file").parquet(
            str(staging_folder)
        )
        staged_files = []
        for partition_value, folder in _list_partitions(staging_folder):
            month, _, received_at = partition_value.partition("_")
            staged_files.append(
                (
                    Delivery(
                        month,
                        datetime.fromisoformat(received_at) if received_at else None,
                    ),
                    folder,
                )
            )
        return staged_files

    def deliver(self, staged_files: Sequence[tuple[Delivery, Location]]) -> None:
        """Move staged files into the input folder."""
        for delivery, staged_path in staged_files:
            staged_path.move_to(self.input_folder / delivery.file_name)

    def start_csv_target(self) -> None:
        """Initialize the target folder with the files in ``stored_csv_lines``, named ``<part index>_<file name>``.

        Lines are range-partitioned evenly across tasks, so a file that spans partitions is split into several parts.
        """
        self.lay_out_lines(self.stored_csv_lines.repartitionByRange(FILE_NAME, LINE_NO))

    def lay_out_lines(self, lines_df: DataFrame) -> None:
        """Write lines to the target folder. Each task writes one part file per source file in its partition."""
        sorted_df = lines_df.withColumn(
            "file", F.url_encode(FILE_NAME)
        ).sortWithinPartitions("file", LINE_NO)
        staging_folder = self.folder / "outbox-lines"
        sorted_df.select(LINE_TEXT, "file").write.partitionBy("file").text(
            str(staging_folder), lineSep="\r\n"
        )
        for file_name, folder in _list_partitions(staging_folder):
            for part_index, part_file in enumerate(folder.names()):
                (folder / part_file).move_to(
                    self.target_folder / f"{part_index}_{file_name}"
                )

    def read_csv_target(self) -> DataFrame:
        """Read the CSV files in the target folder, or return an empty DataFrame if there are none."""
        target_df = trip_csv_target(self.spark, self.target_folder).read()
        return (
            create_empty_df(self.spark, trips.CSV_SCHEMA)
            if target_df is None
            else target_df
        )

    def start_snapshot_target(self) -> ParquetFolder:
        """Initialize the target folder with an unmodified copy of ``stored_trips``."""
        snapshot = ParquetFolder(self.spark, self.target_folder)
        snapshot.publish(self.stored_trips)
        return snapshot

    def start_lake_target(self) -> None:
        """Initialize the target folder with ``stored_trips``, partitioned by pickup month."""
        trip_lake(self.spark, self.target_folder).publish(
            as_stored_version(self.stored_trips)
        )

    def start_database_target(self) -> ConnectionConfig:
        """Create the trip table from the ``stored_trips`` that fit its schema and return the connection config."""
        connection = self.empty_database()
        valid_df = fit_rows(
            self.stored_trips, trips.DECLARED_SCHEMA, keep=trips.AUDIT_COLUMNS
        )
        trip_database_target(self.spark, connection).publish(valid_df)
        return connection

    def read_database_target(self, connection: ConnectionConfig) -> DataFrame:
        """Read the trip table, or return an empty DataFrame if it does not exist."""
        target_df = trip_database_target(self.spark, connection).read()
        return (
            create_empty_df(self.spark, trips.DATABASE_SCHEMA)
            if target_df is None
            else target_df
        )

    def empty_database(self) -> ConnectionConfig:
        """Return the connection config for a database where the trip table does not exist yet.

        Local mode defaults to an embedded Derby database in the workspace. Executors in other processes cannot
        open it, so on a cluster ``spark.tripledger.workspace.jdbcUrl`` must point to a test database, where each
        workspace gets a unique table name.
        """
        journal_folder = self.folder / "database.journal"
        if url := self.spark.conf.get(DATABASE_URL_SETTING, None):
            return ConnectionConfig(
                url,
                f"TAXI_TRIPDATA_{uuid.uuid4().hex[:12]}",
                journal_folder=journal_folder,
            )
        if not is_local_mode(self.spark):
            raise LoadError(
                f"set {DATABASE_URL_SETTING} to a database that all executors can reach"
            )
        scheme, _, path = str(self.folder / "database").partition(":")
        database = path if scheme == "file" else f"memory:{uuid.uuid4().hex}"
        return ConnectionConfig(
            f"jdbc:derby:{database};create=true", journal_folder=journal_folder
        )


def original_file_name() -> Column:
    """Map a ``file_name`` written by ``start_csv_target`` back to its original name in ``stored_csv_lines``."""
    return F.url_decode(
        F.substring(FILE_NAME, F.instr(FILE_NAME, "_") + 1, F.length(FILE_NAME))
    )


def _list_partitions(staging_folder: Location) -> list[tuple[str, Location]]:
    partition_names = (
        name for name in staging_folder.names() if name.startswith("file=")
    )
    return [
        (unquote(name.removeprefix("file=")), staging_folder / name)
        for name in partition_names
    ]
