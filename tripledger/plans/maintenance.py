"""Maintenance jobs that repair or update a stored table in place."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger import trips
from tripledger.errors import TargetError
from tripledger.operators.keyed import group_by
from tripledger.plans.database_load import stored_hash
from tripledger.reports.zones import apply_zone_updates
from tripledger.sources.folders import ParquetFolder
from tripledger.sources.target import Target
from tripledger.storage import Folder


def deduplicate_target(target: Target, *, fingerprints: bool = False) -> None:
    """Remove duplicate trip rows from the database table or its Parquet snapshot.

    Duplicates must match on every trip column, so a fare and its reversal are both kept. Each retained row gets a
    recomputed key hash and the latest creation timestamp in its group; a Parquet snapshot also stores the group size.
    Set ``fingerprints`` if the table has been rekeyed.
    """
    deduped_df = group_by(_read_stored_rows(target), trips.COLUMNS).agg(
        F.max(trips.CREATE_TS).alias(trips.CREATE_TS), F.count("*").alias("copies")
    )
    hash_col = stored_hash(fingerprints).alias(trips.KEY_HASH)
    target.publish(
        deduped_df.select(*trips.COLUMNS, hash_col, trips.CREATE_TS, "copies"),
        label="repair",
    )


def rekey(target: Target) -> None:
    """Replace the 32-bit key hash with a fingerprint in the database table or its Parquet snapshot."""
    target.publish(
        _read_stored_rows(target).withColumn(
            trips.KEY_HASH, stored_hash(fingerprints=True)
        ),
        label="rekey",
    )


def update_zones(
    spark: SparkSession,
    zones_df: DataFrame,
    updates_df: DataFrame,
    output_folder: Folder,
) -> None:
    """Apply updates to the zone lookup table and publish the result."""
    ParquetFolder(spark, output_folder).publish(
        apply_zone_updates(zones_df, updates_df)
    )


def _read_stored_rows(target: Target) -> DataFrame:
    df = target.read_for_update()
    if df is None:
        raise TargetError(f"{target} does not exist")
    return df
