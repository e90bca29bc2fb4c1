"""Streaming upsert and append loads for incoming trip files."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripledger import trips
from tripledger.functions.times import format_month
from tripledger.operators.compare import added_rows
from tripledger.operators.merge import find_new_rows
from tripledger.sources.monthly import SOURCE_FILE
from tripledger.sources.partitioned import PartitionedFolder
from tripledger.sources.trip_targets import month_partitioned_table, trip_lake
from tripledger.storage import Folder
from tripledger.streaming.runner import FileStreamConfig


def start_upsert(
    spark: SparkSession, stream_config: FileStreamConfig, target_folder: Folder
) -> StreamingQuery:
    """Start a query that upserts incoming files into the partitioned target. Files may arrive out of order.

    Each target row records its batch month. A newer month replaces a key's rows, an older one is ignored,
    and additional files for the same month are appended. Appending is not idempotent, so files already in the
    target's journal are skipped, whether loaded by a batch job, this stream or one with a different checkpoint.
    """
    lake = trip_lake(spark, target_folder).keeping_replaced(stream_config.keep_replaced)

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        lake.recover()
        batch_files = {
            name for (name,) in batch_df.select(SOURCE_FILE).distinct().collect()
        }
        if new_files := sorted(batch_files - lake.journal.sources_taken()):
            new_df = batch_df.filter(F.col(SOURCE_FILE).isin(new_files))
            lake.upsert(
                new_df,
                trips.KEY_COLUMNS,
                label,
                precedence=[trips.BATCH_MONTH],
                sources=new_files,
            )

    return stream_config.start(stream_config.trips(spark), upsert_batch)


def new_trips_table(spark: SparkSession, folder: Folder) -> PartitionedFolder:
    """Return the output table of ``start_append_new``."""
    return month_partitioned_table(spark, folder, trips.FILE_SCHEMA, append_only=True)


def start_append_new(
    spark: SparkSession,
    stream_config: FileStreamConfig,
    existing: DataFrame | PartitionedFolder,
    output_folder: Folder,
) -> StreamingQuery:
    """Start a query that deduplicates incoming rows and appends those whose key is not in ``existing``.

    Duplicates can arrive arbitrarily late, so a watermark could never safely evict deduplication state.
    Rows are deduplicated against the output table instead, which also makes micro-batch replays idempotent.
    Reads of the output and the existing trips are limited to the pickup months in each micro-batch.
    """
    output_table = new_trips_table(spark, output_folder)

    def read_existing_trips(months: Collection[str]) -> DataFrame:
        if isinstance(existing, PartitionedFolder):
            return existing.read_partitions(months)
        return existing.filter(format_month(trips.PICKUP).isin(list(months)))

    def append_batch(batch_df: DataFrame, label: str) -> None:
        output_table.recover()
        months = output_table.count_incoming(batch_df)
        new_df = find_new_rows(
            target=read_existing_trips(months), batch=batch_df, key=trips.KEY_COLUMNS
        )
        output_table.publish(
            added_rows(before=output_table.read_partitions(months), after=new_df), label
        )

    return stream_config.start(
        stream_config.trips(spark).drop(trips.BATCH_MONTH, SOURCE_FILE), append_batch
    )
