"""Queries that maintain the zone lookup and join trips to it."""

from pyspark.sql import DataFrame, SparkSession

from tripledger.plans.maintenance import update_zones
from tripledger.queries import sql
from tripledger.queries.tables import Tables
from tripledger.queries.workspace import Workspace
from tripledger.reports import zones
from tripledger.sources.folders import ParquetFolder
from tripledger.sources.zones import ZONE_TEXT_COLUMNS

_LATEST_UPDATES_SQL = """(
    FROM zone_updates QUALIFY row_number() OVER (PARTITION BY locationid ORDER BY published_at DESC) = 1)"""
_ZONE_JOINS_SQL = """
    LEFT JOIN taxi_zones p ON p.locationid = pulocationid LEFT JOIN taxi_zones d ON d.locationid = dolocationid"""


def zone_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the published updates into the zone lookup and return the written table."""
    workspace = Workspace(spark, data_dir)
    update_zones(
        spark, workspace.taxi_zones, workspace.zone_updates, workspace.target_folder
    )
    return ParquetFolder(spark, workspace.target_folder).read_existing()


ZONE_DIMENSION_UPSERT_SQL = f"""
SELECT u.*, CASE WHEN z.locationid IS NULL THEN 'inserted' WHEN {sql.same("u", "z", ZONE_TEXT_COLUMNS)}
                 THEN 'unchanged' ELSE 'updated' END AS outcome
FROM {_LATEST_UPDATES_SQL} u LEFT JOIN taxi_zones z ON z.locationid = u.locationid
UNION ALL SELECT *, NULL, 'retained' FROM taxi_zones ANTI JOIN zone_updates USING (locationid)
"""


def enrich_with_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each incoming row with the borough, zone and service zone of its pickup and dropoff locations."""
    tables = Tables(spark, data_dir)
    return zones.with_zones(tables.trip_batches, tables.taxi_zones)


ENRICH_WITH_ZONES_SQL = f"""
SELECT b.*, p.borough AS pickup_borough, p.zone_name AS pickup_zone, p.service_zone AS pickup_service_zone,
       d.borough AS dropoff_borough, d.zone_name AS dropoff_zone, d.service_zone AS dropoff_service_zone
FROM trip_batches b {_ZONE_JOINS_SQL}
"""


def unknown_zone_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report zone IDs in the monthly files that are missing from the lookup."""
    tables = Tables(spark, data_dir)
    return zones.unknown_zones(tables.trip_batches, tables.taxi_zones)


UNKNOWN_ZONE_AUDIT_SQL = """
SELECT locationid, count(*) FILTER (is_pickup) AS pickup_rows, count(*) FILTER (NOT is_pickup) AS dropoff_rows,
       min(batch_month) AS first_month, max(batch_month) AS last_month
FROM (SELECT pulocationid AS locationid, true AS is_pickup, batch_month FROM trip_batches
      UNION ALL SELECT dolocationid, false, batch_month FROM trip_batches)
ANTI JOIN taxi_zones USING (locationid) GROUP BY locationid
"""


def borough_flow_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip counts and revenue by pickup month and borough pair, after all months are loaded."""
    tables = Tables(spark, data_dir)
    return zones.borough_flows(
        tables.stored_trips, tables.trip_batches, tables.taxi_zones
    )


BOROUGH_FLOW_SUMMARY_SQL = f"""
SELECT {sql.PICKUP_MONTH} AS pickup_month, p.borough AS pickup_borough, d.borough AS dropoff_borough,
       count(DISTINCT ({sql.KEY})) AS trips, count(*) AS row_count, {sql.sum_cents("total_amount")} AS total_amount
FROM {sql.LOADED} {_ZONE_JOINS_SQL} GROUP BY 1, 2, 3
"""


def restate_by_updated_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips and zones by their pickup borough before and after the zone lookup updates."""
    tables = Tables(spark, data_dir)
    return zones.borough_restatement(
        tables.stored_trips, tables.trip_batches, tables.taxi_zones, tables.zone_updates
    )


RESTATE_BY_UPDATED_ZONES_SQL = f"""
SELECT z.borough AS old_borough, if(u.locationid IS NULL, z.borough, u.borough) AS new_borough,
       count(DISTINCT pulocationid) AS zones, count(*) AS trips
FROM (SELECT DISTINCT {sql.KEY} FROM {sql.HISTORY})
LEFT JOIN taxi_zones z ON z.locationid = pulocationid
LEFT JOIN {_LATEST_UPDATES_SQL} u ON u.locationid = pulocationid
GROUP BY 1, 2
"""
