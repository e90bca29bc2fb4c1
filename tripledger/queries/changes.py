"""Queries that report the changes introduced by monthly files and their republished editions."""

from pyspark.sql import DataFrame, SparkSession

from tripledger import trips
from tripledger.queries import sql
from tripledger.queries.tables import Tables
from tripledger.reports import changes
from tripledger.reports.totals import net_amounts


def _versions_sql(relation: str, version_columns: str) -> str:
    """Build a subquery that returns the sorted IDs and total amount of the distinct rows per key and version."""
    return f"""(
        SELECT {sql.KEY}, {version_columns}, list(row_id ORDER BY row_id) AS row_ids, {sql.sum_cents("total_amount")} AS total
        FROM (SELECT DISTINCT *, dense_rank() OVER (ORDER BY {sql.TRIP_COLUMNS}) AS row_id FROM {relation})
        GROUP BY {sql.KEY}, {version_columns})"""


_VERSION_WINDOW_SQL = f"(PARTITION BY {sql.KEY} ORDER BY batch_month NULLS FIRST)"


def upsert_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimal set of deletes and inserts needed to update the target without a full rewrite."""
    tables = Tables(spark, data_dir)
    return changes.change_feed(tables.stored_trips, tables.trip_batches)


UPSERT_CHANGE_FEED_SQL = f"""
WITH loaded AS (SELECT {sql.TRIP_COLUMNS} FROM {sql.LOADED}), earlier AS (SELECT {sql.COMMON_COLUMNS} FROM stored_trips)
SELECT *, 'insert' AS change_type, count(*) AS copies FROM (FROM loaded EXCEPT ALL FROM earlier) GROUP BY ALL
UNION ALL SELECT *, 'delete', count(*) FROM (FROM earlier EXCEPT ALL FROM loaded) GROUP BY ALL
"""


def load_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips inserted, updated, resent unchanged and left untouched by each monthly load."""
    tables = Tables(spark, data_dir)
    return changes.load_changes(tables.stored_trips, tables.trip_batches)


LOAD_CHANGE_REPORT_SQL = f"""
WITH steps AS (SELECT *, lag(row_ids) OVER {_VERSION_WINDOW_SQL} AS earlier FROM {_versions_sql(sql.HISTORY, "batch_month")})
SELECT batch_month, count(*) FILTER (earlier IS NULL) AS inserted_keys,
       count(*) FILTER (earlier <> row_ids) AS updated_keys, count(*) FILTER (earlier = row_ids) AS unchanged_keys,
       (SELECT count(DISTINCT ({sql.KEY})) FROM steps e WHERE coalesce(e.batch_month, '') < s.batch_month)
           - count(earlier) AS retained_keys
FROM steps s WHERE batch_month IS NOT NULL GROUP BY batch_month
"""


def changed_columns_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the corrections to each column, including changes to and from null."""
    tables = Tables(spark, data_dir)
    return changes.changed_columns(tables.stored_trips, tables.trip_batches)


CHANGED_COLUMNS_REPORT_SQL = f"""
WITH singles AS (
    SELECT *, dense_rank() OVER {_VERSION_WINDOW_SQL} AS step FROM {sql.HISTORY}
    QUALIFY count(*) OVER (PARTITION BY {sql.KEY}, batch_month) = 1),
steps AS (SELECT a, b FROM singles a JOIN singles b ON {sql.same("a", "b")} AND b.step = a.step + 1)
""" + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS changed, count(*) - count(b.{name}) AS to_null,
               count(*) - count(a.{name}) AS from_null
        FROM steps WHERE a.{name} IS DISTINCT FROM b.{name}"""
    for name in trips.VALUE_COLUMNS
)


def discarded_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips left stale by an insert-only load, with their retained and latest total amounts."""
    tables = Tables(spark, data_dir)
    return changes.discarded_corrections(tables.stored_trips, tables.trip_batches)


DISCARDED_CORRECTIONS_SQL = f"""
WITH versions AS {_versions_sql(sql.HISTORY, "batch_month")}
SELECT {", ".join(f"a.{name}" for name in trips.KEY_COLUMNS)}, a.batch_month AS kept_month, b.batch_month AS latest_month,
       a.total AS kept_total, b.total AS latest_total
FROM {sql.latest_per_key("versions", "batch_month NULLS FIRST")} a JOIN {sql.latest_per_key("versions")} b ON {sql.same("a", "b")}
WHERE a.row_ids <> b.row_ids
"""


def reissue_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each republished monthly file with its previous edition."""
    tables = Tables(spark, data_dir)
    return changes.edition_changes(tables.trip_batches, tables.trip_reissues)


REISSUE_DIFF_SQL = f"""
WITH versions AS {_versions_sql(sql.DELIVERIES, "batch_month, received_at")},
editions AS (
    SELECT *, lag(received_at) OVER (PARTITION BY batch_month ORDER BY received_at) AS predecessor
    FROM (SELECT DISTINCT batch_month, received_at FROM trip_reissues)),
a AS (
    SELECT v.* REPLACE (e.received_at AS received_at) FROM versions v
    JOIN editions e ON v.batch_month = e.batch_month AND v.received_at IS NOT DISTINCT FROM e.predecessor),
b AS (FROM versions WHERE received_at IS NOT NULL)
SELECT coalesce(a.batch_month, b.batch_month) AS batch_month, coalesce(a.received_at, b.received_at) AS received_at,
       count(*) FILTER (a.row_ids IS NULL) AS added_keys, count(*) FILTER (b.row_ids IS NULL) AS withdrawn_keys,
       count(*) FILTER (a.row_ids <> b.row_ids) AS changed_keys, count(*) FILTER (a.row_ids = b.row_ids) AS same_keys
FROM a FULL JOIN b ON {sql.same("a", "b", [*trips.KEY_COLUMNS, "batch_month", "received_at"])} GROUP BY 1, 2
"""


def withdrawn_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loaded rows that are missing from the latest edition of their monthly file."""
    tables = Tables(spark, data_dir)
    return changes.withdrawn_trips(tables.trip_batches, tables.trip_reissues)


WITHDRAWN_TRIPS_SQL = f"""
FROM (SELECT *, (SELECT max(received_at) FROM trip_reissues e WHERE e.batch_month = d.batch_month) AS newest_edition
      FROM {sql.LATEST_DELIVERIES} d)
WHERE received_at IS DISTINCT FROM newest_edition
"""


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving data by counting each monthly file's new and resent rows per pickup month."""
    tables = Tables(spark, data_dir)
    return changes.late_arrivals(tables.stored_trips, tables.trip_batches)


LATE_ARRIVAL_REPORT_SQL = f"""
WITH marked AS (
    SELECT batch_month, {sql.PICKUP_MONTH} AS pickup_month,
           min(coalesce(batch_month, '')) OVER (PARTITION BY {sql.KEY}) < batch_month AS resent
    FROM {sql.HISTORY})
SELECT batch_month, pickup_month,
       CASE WHEN pickup_month = 'unknown' THEN 'unknown' WHEN pickup_month < batch_month THEN 'late'
            WHEN pickup_month = batch_month THEN 'on_time' ELSE 'future' END AS timing,
       count(*) FILTER (NOT resent) AS first_seen_rows, count(*) FILTER (resent) AS resent_rows
FROM marked WHERE batch_month IS NOT NULL GROUP BY batch_month, pickup_month
"""


def net_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net amount per trip after all loads, offsetting fares against reversals."""
    tables = Tables(spark, data_dir)
    return net_amounts(tables.stored_trips, tables.trip_batches)


NET_REVERSALS_SQL = f"""
SELECT {sql.KEY}, count(*) FILTER (fare_amount IS NULL OR fare_amount >= 0) AS charge_rows,
       count(*) FILTER (fare_amount < 0) AS reversal_rows,
       {sql.sum_cents("fare_amount")} AS net_fare, {sql.sum_cents("total_amount")} AS net_total
FROM (SELECT DISTINCT * FROM {sql.LOADED}) GROUP BY {sql.KEY}
"""
