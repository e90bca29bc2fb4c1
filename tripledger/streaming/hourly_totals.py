"""Streaming aggregation of trip totals by pickup hour and zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tripledger import trips
from tripledger.functions.amounts import cents, total
from tripledger.functions.times import truncate_to_hour
from tripledger.sources.partitioned import PartitionedFolder
from tripledger.sources.trip_targets import month_partitioned_table
from tripledger.storage import Folder
from tripledger.streaming.runner import FileStreamConfig

_HOUR_COLUMN = "pickup_hour"
_SCHEMA = (
    f"{_HOUR_COLUMN} timestamp_ntz, {trips.PICKUP_LOCATION_ID} bigint, "
    "row_count bigint, reversal_rows bigint, total_amount decimal(20,2)"
)


def hourly_totals_table(spark: SparkSession, folder: Folder) -> PartitionedFolder:
    """Return the output table of ``start_hourly_totals``."""
    return month_partitioned_table(
        spark, folder, StructType.fromDDL(_SCHEMA), time=_HOUR_COLUMN
    )


def start_hourly_totals(
    spark: SparkSession, stream_config: FileStreamConfig, output_folder: Folder
) -> StreamingQuery:
    """Start a query that upserts running row counts, reversal counts and revenue by pickup hour and zone.

    No watermark is used: files span years, and a single future-dated pickup would cause all subsequent rows
    to be dropped as late data. State grows with the number of hours and zones, not trips. The stream emits
    cumulative totals rather than deltas, so publishing a micro-batch is idempotent.
    """
    table = hourly_totals_table(spark, output_folder).keeping_replaced(
        stream_config.keep_replaced
    )
    totals_df = (
        stream_config.trips(spark)
        .filter(F.col(trips.PICKUP).isNotNull())
        .groupBy(
            truncate_to_hour(trips.PICKUP).alias(_HOUR_COLUMN), trips.PICKUP_LOCATION_ID
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("fare_amount") < 0).alias("reversal_rows"),
            total(cents("total_amount")).alias("total_amount"),
        )
    )

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        # Cache the micro-batch so that each action does not reload and update the state store.
        batch_df.persist()
        try:
            table.upsert(batch_df, [_HOUR_COLUMN, trips.PICKUP_LOCATION_ID], label)
        finally:
            batch_df.unpersist()

    return stream_config.start(totals_df, upsert_batch, output_mode="update")
