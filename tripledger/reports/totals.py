"""Reports of counts and monetary totals.

Distinct trips are counted by aggregating first per key and then per group. This needs the same shuffles as
``count(DISTINCT ...)``, but also counts keys that contain a null.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger import trips
from tripledger.functions.amounts import cents, total
from tripledger.operators.keyed import group_by
from tripledger.operators.versions import get_latest_versions
from tripledger.reports.history import trip_history
from tripledger.trips import BATCH_MONTH, KEY_COLUMNS

PICKUP_DATE = "pickup_date"
DAY_AND_ZONE = (PICKUP_DATE, trips.PICKUP_LOCATION_ID)


def control_totals(batches: DataFrame) -> DataFrame:
    """Compute row count, key count, pickup range and revenue per monthly file, to reconcile a load with its source."""
    key_totals_df = group_by(batches, [*KEY_COLUMNS, BATCH_MONTH]).agg(
        F.count("*").alias("rows"), total(cents("total_amount")).alias("amount")
    )
    return key_totals_df.groupBy(BATCH_MONTH).agg(
        F.sum("rows").alias("row_count"),
        F.count("*").alias("key_count"),
        F.min(trips.PICKUP).alias("first_pickup"),
        F.max(trips.PICKUP).alias("last_pickup"),
        total("amount").alias("total_amount"),
    )


def unbalanced_totals(batches: DataFrame) -> DataFrame:
    """Count and sum the discrepancies between row totals and itemized charges, per monthly file and vendor.

    This catches a meter that starts omitting a fee from its totals before revenue is reported.
    """
    discrepancy = F.col("gap")
    discrepancies_df = batches.withColumn(
        "gap", cents("total_amount") - sum(map(cents, trips.CHARGE_COLUMNS))
    )
    return discrepancies_df.groupBy(BATCH_MONTH, trips.VENDOR_ID).agg(
        F.count("*").alias("row_count"),
        F.count_if(discrepancy != 0).alias("unbalanced_rows"),
        total(F.greatest(discrepancy, F.lit(0))).alias("overstated"),
        total(F.greatest(-discrepancy, F.lit(0))).alias("understated"),
    )


def with_pickup_date(df: DataFrame) -> DataFrame:
    """Add a ``pickup_date`` column derived from the pickup timestamp."""
    return df.withColumn(PICKUP_DATE, F.col(trips.PICKUP).cast("date"))


def daily_zone_totals(df: DataFrame) -> DataFrame:
    """Aggregate trip count, row count, revenue and tips per pickup date and zone."""
    measures = ("total_amount", "tip_amount")
    key_totals_df = group_by(df, KEY_COLUMNS).agg(
        F.count("*").alias("rows"),
        *(total(cents(name)).alias(name) for name in measures),
    )
    return (
        with_pickup_date(key_totals_df)
        .groupBy(*DAY_AND_ZONE)
        .agg(
            F.count("*").alias("trips"),
            F.sum("rows").alias("row_count"),
            *(total(name).alias(name) for name in measures),
        )
    )


def net_amounts(stored: DataFrame, batches: DataFrame) -> DataFrame:
    """Count each trip's distinct charges and reversals after all loads, and compute its net amounts."""
    latest_df = get_latest_versions(
        trip_history(stored, batches), KEY_COLUMNS, [BATCH_MONTH]
    ).drop(BATCH_MONTH)
    reversal_count = F.count_if(F.col("fare_amount") < 0)
    return (
        latest_df.distinct()
        .groupBy(*KEY_COLUMNS)
        .agg(
            (F.count("*") - reversal_count).alias("charge_rows"),
            reversal_count.alias("reversal_rows"),
            total(cents("fare_amount")).alias("net_fare"),
            total(cents("total_amount")).alias("net_total"),
        )
    )
