"""Previews and profiles of the monthly files before they are loaded."""

from pyspark.sql import DataFrame

from tripledger import trips
from tripledger.operators import estimates
from tripledger.operators.profile import profile_columns
from tripledger.operators.sampling import first_rows_per_group
from tripledger.trips import BATCH_MONTH, KEY_COLUMNS

_MEASURES = ("trip_distance", "fare_amount", "tip_amount", "total_amount")
_PERCENTILES = (1, 25, 50, 75, 99)


def preview(batches: DataFrame, count: int = 50) -> DataFrame:
    """Return the first ``count`` rows of each file in key order, with their ``row_position``."""
    return first_rows_per_group(batches, BATCH_MONTH, count, KEY_COLUMNS).select(
        BATCH_MONTH, "row_position", *trips.COLUMNS
    )


def column_profile(batches: DataFrame) -> DataFrame:
    """Profile each column's nulls, distinct values and range per file, to detect empty columns and outliers."""
    return profile_columns(batches, BATCH_MONTH, trips.COLUMNS)


def quantiles(batches: DataFrame) -> DataFrame:
    """Estimate distance and amount quantiles per file, to detect drift between files."""
    return estimates.estimate_quantiles(batches, BATCH_MONTH, _MEASURES, _PERCENTILES)


def distinct_key_estimates(batches: DataFrame) -> DataFrame:
    """Estimate per-file and cumulative distinct trip counts, to size the target."""
    return estimates.estimate_distinct_keys(
        batches, KEY_COLUMNS, BATCH_MONTH
    ).withColumnRenamed("keys", "month_keys")


def merge_size_estimates(stored: DataFrame, batches: DataFrame) -> DataFrame:
    """Estimate how many of each file's trips are already stored and how many are new."""
    return estimates.estimate_overlap(
        target=stored, batch=batches, key=KEY_COLUMNS, group=BATCH_MONTH
    )
