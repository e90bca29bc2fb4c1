"""Audits of the trip key and its hash."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tripledger import trips
from tripledger.queries import sql
from tripledger.queries.tables import Tables
from tripledger.reports import audits

_ALL_KEYS_SQL = f"(SELECT DISTINCT {sql.KEY} FROM {sql.HISTORY})"


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys within the target or a single file and classify them as repeats, reversals or conflicts."""
    tables = Tables(spark, data_dir)
    return audits.duplicate_keys(tables.stored_trips, tables.trip_batches)


DUPLICATE_KEY_AUDIT_SQL = f"""
SELECT coalesce(batch_month, 'stored') AS source_name, {sql.KEY}, count(*) AS row_count,
       count(DISTINCT ({sql.TRIP_COLUMNS})) AS distinct_rows,
       CASE WHEN distinct_rows = 1 THEN 'repeat'
            WHEN list_has_any(list(-fare_amount) FILTER (fare_amount < 0), list(fare_amount)) THEN 'reversal'
            ELSE 'conflict' END AS kind
FROM {sql.HISTORY} GROUP BY batch_month, {sql.KEY} HAVING count(*) > 1
"""


def hash_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 32-bit hashes shared by different trips and report the cause of each collision."""
    tables = Tables(spark, data_dir)
    return audits.hash_collisions(tables.stored_trips, tables.trip_batches)


HASH_COLLISION_AUDIT_SQL = f"""
SELECT key_hash, count(*) AS key_count, count(DISTINCT {sql.KEY_TEXT}) AS text_count,
       CASE WHEN bool_or(({sql.KEY_TEXT}) IS NULL) THEN 'null_key' WHEN text_count = 1 THEN 'same_text'
            ELSE 'collision' END AS cause
FROM {sql.with_key_hash(_ALL_KEYS_SQL)} GROUP BY key_hash HAVING count(*) > 1
"""


def trips_lost_to_hash_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new trips that would be incorrectly dropped if the hash were the only join key."""
    tables = Tables(spark, data_dir)
    return audits.trips_lost_to_hash_matches(tables.stored_trips, tables.trip_batches)


TRIPS_LOST_TO_HASH_MATCHES_SQL = f"""
FROM (SELECT b.*, (SELECT count(*) FROM stored_trips t WHERE t.key_hash = b.key_hash::VARCHAR) AS stored_rows
      FROM {sql.with_key_hash(sql.anti_join("trip_batches", "stored_trips"))} b)
WHERE stored_rows > 0
"""


def hash_matched_growth_forecast(
    spark: SparkSession, data_dir: str, runs: int = 3
) -> DataFrame:
    """Forecast the rows added to the target after 1 to ``runs`` hash-matched loads of each monthly file."""
    tables = Tables(spark, data_dir)
    return audits.hash_matched_growth(tables.stored_trips, tables.trip_batches, runs)


HASH_MATCHED_GROWTH_FORECAST_SQL = f"""
WITH incoming AS (SELECT batch_month, key_hash, count(*) AS n FROM {sql.with_key_hash("trip_batches", "VARCHAR")} GROUP BY ALL)
SELECT batch_month, run::INT AS run, sum(if(m IS NULL, pow(n, run), m * (pow(n, run) - 1))) AS added_rows
FROM incoming LEFT JOIN (SELECT key_hash, count(*) AS m FROM stored_trips GROUP BY ALL) USING (key_hash),
     range(1, 4) runs(run)
GROUP BY 1, 2
"""


def stored_hash_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows whose hash is missing or no longer matches their key."""
    return audits.stale_hashes(Tables(spark, data_dir).stored_trips)


STORED_HASH_AUDIT_SQL = f"""
SELECT {sql.KEY}, key_hash, expected_hash, if(key_hash IS NULL, 'missing', 'stale') AS problem
FROM {sql.with_key_hash("stored_trips", "VARCHAR", "expected_hash")} WHERE key_hash IS DISTINCT FROM expected_hash
"""


def link_retimed_trips(
    spark: SparkSession, data_dir: str, tolerance_seconds: float = 5
) -> DataFrame:
    """Group keys that represent the same trip resent with clock drift of up to ``tolerance_seconds``."""
    tables = Tables(spark, data_dir)
    return audits.retimed_trips(
        tables.stored_trips, tables.trip_batches, timedelta(seconds=tolerance_seconds)
    )


LINK_RETIMED_TRIPS_SQL = f"""
WITH RECURSIVE whole AS (
    SELECT *, row_number() OVER (ORDER BY {trips.PICKUP}, {trips.DROPOFF_DATETIME}, {sql.KEY}) AS id
    FROM {_ALL_KEYS_SQL} WHERE ({sql.KEY_TEXT}) IS NOT NULL),
links AS (
    SELECT a.id AS one, b.id AS other FROM whole a JOIN whole b USING (vendorid, pulocationid, dolocationid)
    WHERE abs(epoch_us(a.{trips.PICKUP}) - epoch_us(b.{trips.PICKUP})) <= 5000000
      AND abs(epoch_us(a.{trips.DROPOFF_DATETIME}) - epoch_us(b.{trips.DROPOFF_DATETIME})) <= 5000000 AND a.id <> b.id),
reachable AS (FROM links UNION SELECT r.one, l.other FROM reachable r JOIN links l ON r.other = l.one),
grouped AS (SELECT one, min(other) AS first_id, count(*) AS group_size FROM reachable GROUP BY one)
SELECT k.* EXCLUDE (id), f.{trips.PICKUP} AS first_pickup, f.{trips.DROPOFF_DATETIME} AS first_dropoff, group_size
FROM grouped JOIN whole k ON k.id = one JOIN whole f ON f.id = first_id
"""
