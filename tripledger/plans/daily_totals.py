"""Monthly load that also incrementally maintains a table of daily totals per pickup zone."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripledger import trips
from tripledger.plans.lake_load import read_lake_batch, upsert_deliveries
from tripledger.plans.outcome import LoadReport, LoadStatus
from tripledger.reports.totals import DAY_AND_ZONE, PICKUP_DATE, daily_zone_totals
from tripledger.scratch import materialize
from tripledger.sources.journal import WriteMetadata
from tripledger.sources.partitioned import PartitionedFolder
from tripledger.sources.trip_targets import month_partitioned_table, trip_lake
from tripledger.storage import Folder

_SCHEMA = (
    f"{PICKUP_DATE} date, {trips.PICKUP_LOCATION_ID} bigint, trips bigint, row_count bigint, "
    "total_amount decimal(20,2), tip_amount decimal(20,2)"
)


def daily_totals_table(spark: SparkSession, folder: Folder) -> PartitionedFolder:
    """Return the daily totals table, partitioned by pickup month like the trips table."""
    return month_partitioned_table(
        spark, folder, StructType.fromDDL(_SCHEMA), time=PICKUP_DATE
    )


def build_daily_totals(
    spark: SparkSession, target_folder: Folder, totals_folder: Folder
) -> None:
    """Compute the daily totals per pickup zone from the whole partitioned target."""
    totals_table = daily_totals_table(spark, totals_folder)
    totals_table.recover()
    _recompute_totals(trip_lake(spark, target_folder), totals_table)


def load_month_with_totals(
    spark: SparkSession,
    input_folder: Folder,
    target_folder: Folder,
    totals_folder: Folder,
    month: str,
) -> LoadReport:
    """Upsert a month's file into the partitioned target and refresh the totals for the affected days.

    Trips in the scope of the batch are aggregated before and after the upsert, and the delta is added to the totals,
    so the load is idempotent. The totals record which version of the trips table they reflect. If they are stale, for
    example after a failure between the two writes, the months changed since that version are recomputed first.
    """
    job_description = f"load of {month} into {target_folder} and {totals_folder}"
    batch = read_lake_batch(spark, input_folder, month)
    if batch is None:
        return LoadReport(LoadStatus.SKIPPED).logged(job_description)
    lake = trip_lake(spark, target_folder)
    totals_table = daily_totals_table(spark, totals_folder)
    lake.recover()
    totals_table.recover()
    _refresh_stale_totals(lake, totals_table)
    is_first_load = not lake.exists()
    scope = lake.reach_of(batch, trips.KEY_COLUMNS)
    before_df = materialize(daily_zone_totals(lake.read_reached(scope)))
    month_counts = upsert_deliveries(lake, batch, month, reach=scope).incoming
    after_df = daily_zone_totals(lake.read_reached(scope))
    updated_df = _apply_deltas(
        totals_table.read_partitions(month_counts), plus=after_df, minus=before_df
    )
    totals_table.publish(
        updated_df, month, WriteMetadata(follows=lake.journal.version())
    )
    return LoadReport(
        LoadStatus.LOADED, is_first_load, batch_rows=month_counts.total()
    ).logged(job_description)


def _refresh_stale_totals(
    lake: PartitionedFolder, totals_table: PartitionedFolder
) -> None:
    """Recompute the months whose trips changed after the totals were written, or all months if that is unknown."""
    last_commit = totals_table.journal.last_committed()
    synced_version = (
        last_commit.notes().follows if last_commit and totals_table.exists() else None
    )
    if synced_version != lake.journal.version():
        _recompute_totals(
            lake,
            totals_table,
            None if synced_version is None else lake.changed_since(synced_version),
        )


def _recompute_totals(
    lake: PartitionedFolder,
    totals_table: PartitionedFolder,
    months: Collection[str] | None = None,
) -> None:
    metadata = WriteMetadata(
        dropped=sorted(totals_table.partitions() - lake.partitions()),
        follows=lake.journal.version(),
    )
    totals_table.publish(
        daily_zone_totals(lake.read_partitions(months)), "build", metadata
    )


def _apply_deltas(
    totals_df: DataFrame, *, plus: DataFrame, minus: DataFrame
) -> DataFrame:
    """Add ``plus`` to the totals and subtract ``minus``.

    An upsert never deletes a key, so no (day, zone) group drops to zero trips.
    """
    measures = [name for name in totals_df.columns if name not in DAY_AND_ZONE]
    combined_df = totals_df.unionByName(plus).unionByName(
        minus.withColumns({name: -F.col(name) for name in measures})
    )
    return combined_df.groupBy(*DAY_AND_ZONE).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
