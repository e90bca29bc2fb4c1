"""Jobs that quarantine invalid records for manual review."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger import trips
from tripledger.functions.columns import any_of
from tripledger.operators import merge
from tripledger.operators.conform import build_overflow_conditions
from tripledger.sources.folders import ParquetFolder
from tripledger.sources.trip_targets import trip_csv_target
from tripledger.storage import Folder

log = logging.getLogger(__name__)


class ValidationCounts(NamedTuple):
    """Accepted and quarantined row counts for one batch month."""

    batch_month: str
    accepted_rows: int
    quarantined_rows: int


def failed_checks(df: DataFrame) -> Column:
    """Return a column of comma-separated failed check names, with an empty string for valid rows."""
    overflow_conditions = build_overflow_conditions(df, trips.DECLARED_SCHEMA)
    flag_too_long = overflow_conditions.pop(trips.STORE_AND_FWD_FLAG)
    checks = {
        "null_key": any_of(f"{name} IS NULL" for name in trips.KEY_COLUMNS),
        "bad_number": any_of(overflow_conditions.values()),
        "long_flag": F.expr(flag_too_long),
    }
    return F.concat_ws(",", *(F.when(failed, name) for name, failed in checks.items()))


def validate_batches(
    batches_df: DataFrame, accepted_folder: Folder, quarantine_folder: Folder
) -> list[ValidationCounts]:
    """Write rows valid for the database to the accepted folder and quarantine the rest with failure reasons."""
    checked_df = batches_df.withColumn("reasons", failed_checks(batches_df))
    is_valid = F.col("reasons") == ""
    accepted = _count_per_month(
        write_and_read_back(
            checked_df.filter(is_valid).drop("reasons"), accepted_folder
        )
    )
    quarantined = _count_per_month(
        write_and_read_back(checked_df.filter(~is_valid), quarantine_folder)
    )
    monthly_counts = [
        ValidationCounts(month, accepted.get(month, 0), quarantined.get(month, 0))
        for month in sorted(accepted | quarantined)
    ]
    for counts in monthly_counts:
        log.info("%s", counts)
    return monthly_counts


def upsert_rejecting_duplicates(
    *,
    target: DataFrame | None,
    batch: DataFrame,
    key: Sequence[str],
    quarantine_folder: Folder,
    strict: bool = False,
) -> DataFrame:
    """Upsert rows whose key is unique in the batch and quarantine all rows with duplicate keys.

    With ``strict``, a duplicate key raises ``DuplicateKeyError`` before anything is written.
    """
    merged_df = merge.upsert_unambiguous(target=target, batch=batch, key=key)
    if strict:
        merge.require_unique_keys(batch, key)
    write_and_read_back(merge.find_ambiguous_rows(batch, key), quarantine_folder)
    return merged_df


def quarantine_malformed_lines(
    spark: SparkSession, csv_folder: Folder, quarantine_folder: Folder
) -> int:
    """Copy malformed CSV target lines that a load would drop to a quarantine folder and return their count."""
    return write_and_read_back(
        trip_csv_target(spark, csv_folder).damaged_lines(), quarantine_folder
    ).count()


def write_and_read_back(df: DataFrame, folder: Folder) -> DataFrame:
    """Write the DataFrame to a Parquet folder, overwriting any previous output, and read it back."""
    destination = ParquetFolder(df.sparkSession, folder)
    destination.publish(df)
    return destination.read_existing()


def _count_per_month(df: DataFrame) -> dict[str, int]:
    return dict(df.groupBy(trips.BATCH_MONTH).count().collect())
