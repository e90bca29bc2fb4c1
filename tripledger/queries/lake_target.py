"""Multi-month loads into Parquet targets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger import trips
from tripledger.operators.hot_keys import join_lookup
from tripledger.operators.keyed import distinct_keys
from tripledger.plans import daily_totals, history_load, lake_load
from tripledger.queries import sql
from tripledger.queries.tables import FIRST_MONTH, LAST_MONTH
from tripledger.queries.workspace import Workspace
from tripledger.sources.constants import create_empty_df, create_report_df
from tripledger.sources.folders import ParquetFolder
from tripledger.sources.trip_targets import trip_lake

# Row counts per key and batch: rows added, and rows removed by replacing the key's previous version.
_REPLACEMENTS_SQL = f"""(
    SELECT batch_month, {sql.PICKUP_MONTH} AS pickup_month, count(*) AS added,
           lag(count(*), 1, 0) OVER (PARTITION BY {sql.KEY} ORDER BY batch_month NULLS FIRST) AS removed
    FROM {sql.HISTORY} GROUP BY batch_month, {sql.KEY})"""


def scheduled_monthly_loads(
    spark: SparkSession,
    data_dir: str,
    first_month: str = FIRST_MONTH,
    last_month: str = LAST_MONTH,
) -> DataFrame:
    """Load each month in the range and return row counts per load. Months without a file are skipped."""
    workspace = Workspace(spark, data_dir)
    workspace.start_lake_target()
    workspace.deliver_months()
    load_results = lake_load.load_period(
        spark, workspace.input_folder, workspace.target_folder, first_month, last_month
    )
    schema = "batch_month string, status string, batch_rows bigint, replaced_rows bigint, target_rows bigint"
    return create_report_df(spark, load_results, schema)


SCHEDULED_MONTHLY_LOADS_SQL = f"""
WITH months AS (
    SELECT strftime(first_day, '%Y-%m') AS batch_month
    FROM generate_series(DATE '{FIRST_MONTH}-01', DATE '{LAST_MONTH}-01', INTERVAL 1 MONTH) days(first_day))
SELECT m.batch_month,
       if(bool_or(r.batch_month = m.batch_month), 'loaded', 'skipped') AS status,
       coalesce(sum(added) FILTER (r.batch_month = m.batch_month), 0)::BIGINT AS batch_rows,
       coalesce(sum(removed) FILTER (r.batch_month = m.batch_month), 0)::BIGINT AS replaced_rows,
       coalesce(sum(added - removed), 0)::BIGINT AS target_rows
FROM months m LEFT JOIN {_REPLACEMENTS_SQL} r ON coalesce(r.batch_month, '') <= m.batch_month
GROUP BY m.batch_month
"""


def partitioned_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return before and after row counts for the pickup month partitions rewritten by each monthly load."""
    workspace = Workspace(spark, data_dir)
    workspace.start_lake_target()
    partition_stats = []
    for month in workspace.deliver_months():
        partition_stats += lake_load.load_month_to_lake(
            spark, workspace.input_folder, workspace.target_folder, month
        )
    schema = "batch_month string, pickup_month string, rows_before bigint, batch_rows bigint, rows_after bigint"
    return create_report_df(spark, partition_stats, schema)


PARTITIONED_INCREMENTAL_LOAD_SQL = f"""
WITH loads AS (
    SELECT batch_month, pickup_month, sum(added) AS batch_rows, sum(added - removed) AS growth,
           sum(growth) OVER (PARTITION BY pickup_month ORDER BY batch_month NULLS FIRST) AS size
    FROM {_REPLACEMENTS_SQL} GROUP BY batch_month, pickup_month)
SELECT batch_month, pickup_month, (size - growth)::BIGINT AS rows_before, batch_rows::BIGINT AS batch_rows,
       size::BIGINT AS rows_after
FROM loads WHERE batch_month IS NOT NULL
"""


def backfill_all_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all monthly files in one run and return the target, with the latest version of each trip."""
    workspace = Workspace(spark, data_dir)
    workspace.start_lake_target()
    workspace.deliver_months()
    lake_load.backfill(spark, workspace.input_folder, workspace.target_folder)
    return trip_lake(spark, workspace.target_folder).read_partitions()


BACKFILL_ALL_MONTHS_SQL = f"FROM {sql.LOADED}"


def undo_last_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all monthly files, roll back the last load and return the target. ``restored`` flags rolled-back keys."""
    workspace = Workspace(spark, data_dir)
    workspace.start_lake_target()
    staged_files = workspace.prepare_files(workspace.trip_batches)
    target_folder = workspace.target_folder
    workspace.deliver(staged_files[:-1])
    lake_load.backfill(spark, workspace.input_folder, target_folder)
    workspace.deliver(staged_files[-1:])
    for last_delivery, _ in staged_files[-1:]:
        lake_load.load_month_to_lake(
            spark, workspace.input_folder, target_folder, last_delivery.month
        )
    rolled_back_df = lake_load.undo_last_load(spark, target_folder)
    target_df = trip_lake(spark, target_folder).read_partitions()
    if rolled_back_df is None:
        return target_df.withColumn("restored", F.lit(False))
    restored_keys_df = distinct_keys(rolled_back_df, trips.KEY_COLUMNS).withColumn(
        "restored", F.lit(True)
    )
    return join_lookup(target_df, restored_keys_df, trips.KEY_COLUMNS, "left").fillna(
        {"restored": False}
    )


_LAST_MONTH_SQL = "(SELECT coalesce(max(batch_month), '') FROM trip_batches)"
UNDO_LAST_LOAD_SQL = f"""
SELECT t.*, EXISTS (FROM trip_batches b WHERE b.batch_month = {_LAST_MONTH_SQL} AND {sql.same("t", "b")}) AS restored
FROM {sql.latest_per_key(f"(FROM {sql.HISTORY} WHERE batch_month IS DISTINCT FROM {_LAST_MONTH_SQL})")} t
"""


def trip_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each monthly file into the SCD Type 2 history and return all trip versions with their validity ranges."""
    workspace = Workspace(spark, data_dir)
    history_load.start_history(workspace.stored_trips, workspace.target_folder)
    for month in workspace.deliver_months():
        history_load.add_month_to_history(
            spark, workspace.input_folder, workspace.target_folder, month
        )
    return history_load.history_table(spark, workspace.target_folder).read_partitions()


TRIP_VERSION_HISTORY_SQL = f"""
WITH distinct_rows AS (SELECT DISTINCT *, dense_rank() OVER (ORDER BY {sql.TRIP_COLUMNS}) AS row_id FROM {sql.HISTORY}),
deliveries AS (SELECT {sql.KEY}, batch_month, list(row_id ORDER BY row_id) AS row_ids FROM distinct_rows GROUP BY ALL),
openers AS (
    FROM deliveries
    QUALIFY row_ids IS DISTINCT FROM lag(row_ids) OVER (PARTITION BY {sql.KEY} ORDER BY batch_month NULLS FIRST)),
versions AS (
    SELECT *, (row_number() OVER of_key)::INT AS version_no, lead(batch_month) OVER of_key AS valid_to
    FROM openers WINDOW of_key AS (PARTITION BY {sql.KEY} ORDER BY batch_month NULLS FIRST))
SELECT r.* EXCLUDE (batch_month, row_id), version_no, v.batch_month AS valid_from, valid_to
FROM distinct_rows r JOIN versions v ON {sql.same("r", "v", [*trips.KEY_COLUMNS, "batch_month"])}
"""


def reissued_month_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge original and reissued monthly files and return the snapshot with each row's source delivery."""
    workspace = Workspace(spark, data_dir)
    workspace.deliver_months()
    workspace.deliver(workspace.prepare_files(workspace.trip_reissues))
    lake_load.merge_editions(spark, workspace.input_folder, workspace.target_folder)
    snapshot_df = ParquetFolder(spark, workspace.target_folder).read()
    return (
        create_empty_df(spark, trips.EDITION_SNAPSHOT_SCHEMA)
        if snapshot_df is None
        else snapshot_df
    )


REISSUED_MONTH_LOAD_SQL = f"FROM {sql.LATEST_DELIVERIES}"


def apply_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge stored trips with all editions, remove trips withdrawn by newer editions and return the snapshot."""
    workspace = Workspace(spark, data_dir)
    workspace.deliver_months()
    workspace.deliver(workspace.prepare_files(workspace.trip_reissues))
    for job in (lake_load.merge_editions, lake_load.apply_withdrawals):
        job(
            spark,
            workspace.input_folder,
            workspace.target_folder,
            workspace.stored_trips,
        )
    return ParquetFolder(spark, workspace.target_folder).read_existing()


_LATEST_FIRST_ORDER_SQL = "batch_month DESC NULLS LAST, received_at DESC NULLS LAST"
APPLY_WITHDRAWALS_SQL = f"""
WITH sources AS (FROM {sql.DELIVERIES} UNION ALL BY NAME SELECT {sql.cast_columns(trips.EDITION_SCHEMA)} FROM stored_trips),
standing AS (
    SELECT *, rank() OVER (PARTITION BY {sql.KEY} ORDER BY {_LATEST_FIRST_ORDER_SQL}) > 1 AS fell_back FROM sources
    QUALIFY received_at IS NOT DISTINCT FROM max(received_at) OVER (PARTITION BY batch_month))
FROM {sql.latest_per_key("standing", _LATEST_FIRST_ORDER_SQL)}
"""


def maintain_zone_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily totals per pickup zone with each monthly load and return the final table."""
    workspace = Workspace(spark, data_dir)
    workspace.start_lake_target()
    target_folder = workspace.target_folder
    totals_folder = workspace.folder / "totals"
    daily_totals.build_daily_totals(spark, target_folder, totals_folder)
    for month in workspace.deliver_months():
        daily_totals.load_month_with_totals(
            spark, workspace.input_folder, target_folder, totals_folder, month
        )
    return daily_totals.daily_totals_table(spark, totals_folder).read_partitions()


MAINTAIN_ZONE_DAILY_TOTALS_SQL = f"""
SELECT {trips.PICKUP}::DATE AS pickup_date, pulocationid, count(DISTINCT ({sql.KEY})) AS trips,
       count(*) AS row_count, {sql.sum_cents("total_amount")} AS total_amount,
       {sql.sum_cents("tip_amount")} AS tip_amount
FROM {sql.LOADED} GROUP BY 1, 2
"""
