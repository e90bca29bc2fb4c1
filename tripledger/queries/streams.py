"""Queries that run the streaming jobs on out-of-order monthly files, with one restart from the checkpoint."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripledger import trips
from tripledger.queries import sql
from tripledger.queries.workspace import Workspace
from tripledger.sources.trip_targets import trip_lake
from tripledger.streaming import hourly_totals, loads, reversals
from tripledger.streaming.runner import FileStreamConfig


def _run_stream_out_of_order(
    workspace: Workspace, start_query: Callable[[FileStreamConfig], StreamingQuery]
) -> None:
    """Deliver the later half of the months and run the query to completion, then repeat with the earlier half."""
    config = FileStreamConfig(workspace.input_folder, workspace.folder / "checkpoint")
    staged_files = workspace.prepare_files(workspace.trip_batches)
    for file_group in filter(
        None,
        (
            staged_files[len(staged_files) // 2 :],
            staged_files[: len(staged_files) // 2],
        ),
    ):
        workspace.deliver(file_group)
        start_query(config).awaitTermination()


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the monthly files as they arrive and return the final target."""
    workspace = Workspace(spark, data_dir)
    workspace.start_lake_target()
    _run_stream_out_of_order(
        workspace,
        lambda config: loads.start_upsert(spark, config, workspace.target_folder),
    )
    return trip_lake(spark, workspace.target_folder).read_partitions()


STREAM_UPSERT_SQL = f"FROM {sql.LOADED}"


def stream_append_new_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the insert-only stream and return its output: deduplicated rows whose key is not in the stored trips."""
    workspace = Workspace(spark, data_dir)
    output_folder = workspace.target_folder
    _run_stream_out_of_order(
        workspace,
        lambda config: loads.start_append_new(
            spark, config, workspace.stored_trips, output_folder
        ),
    )
    return loads.new_trips_table(spark, output_folder).read_partitions()


STREAM_APPEND_NEW_TRIPS_SQL = f"SELECT DISTINCT {sql.TRIP_COLUMNS} FROM {sql.anti_join('trip_batches', 'stored_trips')}"


def stream_hourly_zone_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all files and return the running totals per pickup hour and zone."""
    workspace = Workspace(spark, data_dir)
    output_folder = workspace.target_folder
    _run_stream_out_of_order(
        workspace,
        lambda config: hourly_totals.start_hourly_totals(spark, config, output_folder),
    )
    return hourly_totals.hourly_totals_table(spark, output_folder).read_partitions()


STREAM_HOURLY_ZONE_PICKUPS_SQL = f"""
SELECT date_trunc('hour', {trips.PICKUP}) AS pickup_hour, pulocationid, count(*) AS row_count,
       count(*) FILTER (fare_amount < 0) AS reversal_rows, {sql.sum_cents("total_amount")} AS total_amount
FROM trip_batches WHERE {trips.PICKUP} IS NOT NULL GROUP BY 1, 2
"""


def stream_match_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all files and return each reversal with the month of its matching fare, or null if unmatched."""
    workspace = Workspace(spark, data_dir)
    output_folder = workspace.target_folder
    fares_folder = workspace.folder / "fares"
    _run_stream_out_of_order(
        workspace,
        lambda config: reversals.start_reversal_matching(
            spark, config, output_folder, fares_folder
        ),
    )
    return reversals.reversals_table(spark, output_folder).read_partitions()


STREAM_MATCH_REVERSALS_SQL = f"""
SELECT {", ".join(f"r.{name}" for name in trips.KEY_COLUMNS)}, -r.fare_amount AS reversed_fare,
       min(r.batch_month) AS reversal_month, min(f.batch_month) AS fare_month
FROM trip_batches r LEFT JOIN trip_batches f ON {sql.same("r", "f")} AND f.fare_amount = -r.fare_amount
WHERE r.fare_amount < 0 AND isfinite(r.fare_amount) GROUP BY ALL
"""
