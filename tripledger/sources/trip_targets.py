"""Factories for the CSV, database and Parquet trip targets."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tripledger import trips
from tripledger.functions.times import format_month
from tripledger.sources.csv_folder import CsvFolder
from tripledger.sources.database import ConnectionConfig, DatabaseTable
from tripledger.sources.partitioned import AppendOnlyFolder, PartitionedFolder
from tripledger.sources.retention import RetentionPolicy
from tripledger.storage import Folder


def trip_csv_target(
    spark: SparkSession,
    folder: Folder,
    *,
    single_file: bool = False,
    retention: RetentionPolicy | None = None
) -> CsvFolder:
    """Return the CSV target, which stores the source trip columns and the key hash."""
    return CsvFolder(
        spark,
        folder,
        trips.CSV_SCHEMA,
        header=trips.SOURCE_HEADER_BY_COLUMN,
        single_file=single_file,
        retention=retention,
    )


def trip_database_target(
    spark: SparkSession, connection: ConnectionConfig
) -> DatabaseTable:
    """Return the database target: trip columns in their declared types, plus the key hash and load timestamp."""
    return DatabaseTable(spark, connection, trips.DATABASE_SCHEMA, trips.PICKUP)


def trip_lake(spark: SparkSession, folder: Folder) -> PartitionedFolder:
    """Return the Parquet target, which stores the trip columns and batch month, partitioned by pickup month.

    Use this target for large histories, since the cost of a load depends on the partitions it affects.
    """
    return month_partitioned_table(spark, folder, trips.LAKE_SCHEMA)


def month_partitioned_table(
    spark: SparkSession,
    folder: Folder,
    schema: StructType,
    time: str = trips.PICKUP,
    *,
    append_only: bool = False
) -> PartitionedFolder:
    """Return a Parquet table partitioned by ``pickup_month``, derived from the ``time`` column."""
    table_cls = AppendOnlyFolder if append_only else PartitionedFolder
    return table_cls(spark, folder, schema, trips.PICKUP_MONTH, format_month(time))
