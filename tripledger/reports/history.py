"""Version history tables built from stored trips, monthly files and republished editions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger import trips
from tripledger.operators.conform import cast_columns


def as_stored_version(stored: DataFrame) -> DataFrame:
    """Cast stored trips to the common schema and add a null ``batch_month``, which sorts before every month."""
    return cast_columns(stored, trips.COMMON_SCHEMA).withColumn(
        trips.BATCH_MONTH, F.lit(None).cast("string")
    )


def trip_history(stored: DataFrame, batches: DataFrame) -> DataFrame:
    """Union all rows of the target and the monthly files.

    The effect of each load can be derived from the versions of each key, so reports on a sequence of loads
    make one pass over this table instead of replaying the loads.
    """
    return as_stored_version(stored).unionByName(
        cast_columns(batches, trips.LAKE_SCHEMA)
    )


def edition_history(batches: DataFrame, reissues: DataFrame) -> DataFrame:
    """Union the republished editions with the original files, whose rows get a null ``received_at``."""
    original_df = cast_columns(batches, trips.EDITION_SCHEMA, keep=[trips.BATCH_MONTH])
    return cast_columns(reissues, trips.EDITION_SNAPSHOT_SCHEMA).unionByName(
        original_df, allowMissingColumns=True
    )
