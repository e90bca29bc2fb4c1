"""Reports that join trips to the zone lookup.

Where possible, trips are pre-aggregated to one row per zone or route.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger import trips
from tripledger.functions.amounts import cents, total
from tripledger.functions.times import format_month
from tripledger.operators.hot_keys import join_lookup
from tripledger.operators.keyed import count_by, distinct_keys
from tripledger.operators.merge import upsert_in_order
from tripledger.operators.sizes import estimate_size_bytes
from tripledger.operators.versions import summarize_latest
from tripledger.reports.history import trip_history
from tripledger.sources.zones import PUBLISHED_AT, ZONE_ID, ZONE_TEXT_COLUMNS
from tripledger.trips import (
    BATCH_MONTH,
    DROPOFF_LOCATION_ID,
    KEY_COLUMNS,
    PICKUP_MONTH,
    PICKUP_LOCATION_ID,
)

# A city's lookup is only a few kilobytes. Lookups above this threshold are joined without a broadcast hint.
_MAX_BROADCAST_BYTES = 2**20


def apply_zone_updates(zones: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert each zone's latest update into the lookup and report the ``outcome`` per zone."""
    original_df = zones.select(ZONE_ID, F.struct(*ZONE_TEXT_COLUMNS).alias("original"))
    outcome = (
        F.when(F.isnull(PUBLISHED_AT), "retained")
        .when(F.isnull("original"), "inserted")
        .when(F.col("original") == F.struct(*ZONE_TEXT_COLUMNS), "unchanged")
        .otherwise("updated")
    )
    comparison_df = _upsert_zones(zones, updates).join(original_df, ZONE_ID, "left")
    return comparison_df.select(
        ZONE_ID, *ZONE_TEXT_COLUMNS, PUBLISHED_AT, outcome.alias("outcome")
    )


def with_zones(rows: DataFrame, zones: DataFrame) -> DataFrame:
    """Enrich trips with the pickup and dropoff borough, zone and service zone. Unmatched IDs get nulls."""
    rows = _join_zone_lookup(
        rows,
        zones,
        PICKUP_LOCATION_ID,
        pickup_borough="borough",
        pickup_zone="zone_name",
        pickup_service_zone="service_zone",
    )
    return _join_zone_lookup(
        rows,
        zones,
        DROPOFF_LOCATION_ID,
        dropoff_borough="borough",
        dropoff_zone="zone_name",
        dropoff_service_zone="service_zone",
    )


def unknown_zones(batches: DataFrame, zones: DataFrame) -> DataFrame:
    """Find zone IDs, including null, that appear in the monthly files but not in the lookup."""
    unpivoted_df = batches.unpivot(
        BATCH_MONTH, [PICKUP_LOCATION_ID, DROPOFF_LOCATION_ID], "end", ZONE_ID
    )
    monthly_counts_df = unpivoted_df.groupBy(ZONE_ID, BATCH_MONTH).agg(
        F.count_if(F.col("end") == PICKUP_LOCATION_ID).alias("pickups"),
        F.count_if(F.col("end") == DROPOFF_LOCATION_ID).alias("dropoffs"),
    )
    return (
        monthly_counts_df.join(zones, ZONE_ID, "left_anti")
        .groupBy(ZONE_ID)
        .agg(
            F.sum("pickups").alias("pickup_rows"),
            F.sum("dropoffs").alias("dropoff_rows"),
            F.min(BATCH_MONTH).alias("first_month"),
            F.max(BATCH_MONTH).alias("last_month"),
        )
    )


def borough_flows(stored: DataFrame, batches: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trip count, row count and revenue after all loads, per pickup month and borough pair."""
    trip_totals_df = summarize_latest(
        trip_history(stored, batches),
        KEY_COLUMNS,
        BATCH_MONTH,
        rows=F.count("*"),
        amount=total(cents("total_amount")),
    )
    routes_df = trip_totals_df.groupBy(
        format_month(trips.PICKUP).alias(PICKUP_MONTH),
        PICKUP_LOCATION_ID,
        DROPOFF_LOCATION_ID,
    ).agg(
        F.count("*").alias("trips"),
        F.sum("rows").alias("rows"),
        total("amount").alias("amount"),
    )
    routes_df = _join_zone_lookup(
        routes_df, zones, PICKUP_LOCATION_ID, pickup_borough="borough"
    )
    routes_df = _join_zone_lookup(
        routes_df, zones, DROPOFF_LOCATION_ID, dropoff_borough="borough"
    )
    return routes_df.groupBy(PICKUP_MONTH, "pickup_borough", "dropoff_borough").agg(
        F.sum("trips").alias("trips"),
        F.sum("rows").alias("row_count"),
        total("amount").alias("total_amount"),
    )


def borough_restatement(
    stored: DataFrame, batches: DataFrame, zones: DataFrame, updates: DataFrame
) -> DataFrame:
    """Count pickup zones and trips by their borough before and after the lookup is updated."""
    zone_counts_df = count_by(
        distinct_keys(trip_history(stored, batches), KEY_COLUMNS),
        [PICKUP_LOCATION_ID],
        "trips",
    )
    zone_counts_df = _join_zone_lookup(
        zone_counts_df, zones, PICKUP_LOCATION_ID, old_borough="borough"
    )
    zone_counts_df = _join_zone_lookup(
        zone_counts_df,
        _upsert_zones(zones, updates),
        PICKUP_LOCATION_ID,
        new_borough="borough",
    )
    return zone_counts_df.groupBy("old_borough", "new_borough").agg(
        F.count(PICKUP_LOCATION_ID).alias("zones"), F.sum("trips").alias("trips")
    )


def _upsert_zones(zones: DataFrame, updates: DataFrame) -> DataFrame:
    return upsert_in_order(
        target=zones.select(
            ZONE_ID,
            *ZONE_TEXT_COLUMNS,
            F.lit(None).cast("timestamp_ntz").alias(PUBLISHED_AT)
        ),
        batch=updates.select(ZONE_ID, *ZONE_TEXT_COLUMNS, PUBLISHED_AT).distinct(),
        key=[ZONE_ID],
        version=[PUBLISHED_AT],
    )


def _join_zone_lookup(
    rows: DataFrame, zones: DataFrame, join_key: str, **columns_by_alias: str
) -> DataFrame:
    """Left-join the zone lookup on ``join_key``, adding the requested lookup columns under their aliases."""
    aliased_columns = (
        F.col(name).alias(alias)
        for alias, name in {join_key: ZONE_ID, **columns_by_alias}.items()
    )
    lookup_df = zones.dropna(subset=ZONE_ID).select(*aliased_columns)
    if estimate_size_bytes(lookup_df) > _MAX_BROADCAST_BYTES:
        return join_lookup(rows, lookup_df, [join_key], "left")
    return rows.join(F.broadcast(lookup_df), join_key, "left").select(
        *rows.columns, *columns_by_alias
    )
