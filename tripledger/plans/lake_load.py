"""Parquet load jobs. Loads into the partitioned target rewrite only the affected pickup month partitions."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger import trips
from tripledger.errors import TargetError
from tripledger.functions.columns import json_literal
from tripledger.operators.conform import cast_columns
from tripledger.operators.hot_keys import join_lookup
from tripledger.operators.keyed import distinct_keys
from tripledger.operators.versions import get_latest_versions
from tripledger.plans.outcome import LoadReport, LoadStatus
from tripledger.scratch import materialize
from tripledger.sources.constants import create_empty_df
from tripledger.sources.folders import ParquetFolder
from tripledger.sources.monthly import (
    MonthlyFiles,
    month_of_source,
    month_range,
    list_source_files,
)
from tripledger.sources.partitioned import (
    INCOMING,
    PartitionedFolder,
    UpsertScope,
    UpsertStats,
)
from tripledger.sources.trip_targets import trip_lake
from tripledger.storage import Folder

log = logging.getLogger(__name__)

FELL_BACK = "fell_back"
_EDITION_ORDER_COLUMNS = (trips.BATCH_MONTH, trips.RECEIVED_AT)


class PartitionLoadStats(NamedTuple):
    """Row counts for one pickup month partition affected by a monthly load."""

    batch_month: str
    pickup_month: str
    rows_before: int
    batch_rows: int
    rows_after: int


class MonthlyLoadStats(NamedTuple):
    """Status and row counts for one monthly load: incoming, replaced, and in the target afterwards."""

    batch_month: str
    status: str
    batch_rows: int
    replaced_rows: int
    target_rows: int


def read_lake_batch(
    spark: SparkSession, input_folder: Folder, month: str
) -> DataFrame | None:
    """Read a monthly file and cast it to the partitioned target's schema. Return None if the file is missing."""
    source_df = MonthlyFiles(spark, input_folder).read(month)
    if source_df is None:
        log.warning("%s has no file for %s", input_folder, month)
        return None
    return cast_columns(source_df, trips.COMMON_SCHEMA).withColumn(
        trips.BATCH_MONTH, F.lit(month)
    )


def upsert_deliveries(
    lake: PartitionedFolder,
    batch_df: DataFrame,
    label: str,
    *,
    overrule: bool = False,
    reach: UpsertScope | None = None,
) -> UpsertStats:
    """Upsert rows from monthly files and record the source files in the journal.

    Each key keeps the rows from its latest batch month, so reloading an old month does not revert later corrections.
    With ``overrule``, incoming rows replace existing rows regardless of batch month.
    """
    precedence = (
        [INCOMING, trips.BATCH_MONTH] if overrule else [trips.BATCH_MONTH, INCOMING]
    )
    return lake.upsert(
        batch_df,
        trips.KEY_COLUMNS,
        label,
        precedence,
        list_source_files(batch_df),
        reach,
    )


def load_month_to_lake(
    spark: SparkSession,
    input_folder: Folder,
    target_folder: Folder,
    month: str,
    *,
    overrule: bool = False,
) -> list[PartitionLoadStats] | None:
    """Upsert a monthly file and return stats per pickup month partition, or None if the file is missing."""
    batch_df = read_lake_batch(spark, input_folder, month)
    if batch_df is None:
        return None
    lake = trip_lake(spark, target_folder)
    incoming, before = upsert_deliveries(lake, batch_df, month, overrule=overrule)
    after = lake.count_stored(incoming)
    return [
        PartitionLoadStats(month, name, before[name], incoming[name], after[name])
        for name in sorted(incoming)
    ]


def load_period(
    spark: SparkSession,
    input_folder: Folder,
    target_folder: Folder,
    first_month: str,
    last_month: str,
    *,
    overrule: bool = False,
) -> list[MonthlyLoadStats]:
    """Upsert each month of a period into the partitioned target, in order.

    Months without a file are skipped. Any other error aborts the run; earlier months remain loaded.
    """
    lake = trip_lake(spark, target_folder)
    lake.recover()
    target_rows = sum(lake.count_stored().values())
    monthly_stats = []
    for month in month_range(first_month, last_month):
        partition_stats = load_month_to_lake(
            spark, input_folder, target_folder, month, overrule=overrule
        )
        status = LoadStatus.SKIPPED if partition_stats is None else LoadStatus.LOADED
        batch_rows = sum(stats.batch_rows for stats in partition_stats or ())
        net_added_rows = sum(
            stats.rows_after - stats.rows_before for stats in partition_stats or ()
        )
        target_rows += net_added_rows
        monthly_stats.append(
            MonthlyLoadStats(
                month,
                status.value,
                batch_rows,
                batch_rows - net_added_rows,
                target_rows,
            )
        )
        log.info("%s", monthly_stats[-1])
    return monthly_stats


def backfill(
    spark: SparkSession, input_folder: Folder, target_folder: Folder
) -> LoadReport:
    """Load all monthly files in a folder into the partitioned target with a single upsert.

    Equivalent to loading the files sequentially, but each pickup month partition is written once instead of once
    per file that has rows for it.
    """
    job = f"backfill from {input_folder} into {target_folder}"
    batches_df = MonthlyFiles(spark, input_folder).read_all(trips.COMMON_SCHEMA)
    if batches_df is None:
        return LoadReport(LoadStatus.SKIPPED).logged(job)
    lake = trip_lake(spark, target_folder)
    lake.recover()
    first_load = not lake.exists()
    upsert_stats = upsert_deliveries(lake, batches_df, "backfill")
    return LoadReport(
        LoadStatus.LOADED, first_load, batch_rows=upsert_stats.incoming.total()
    ).logged(job)


def undo_last_load(spark: SparkSession, target_folder: Folder) -> DataFrame | None:
    """Roll back the partitioned target's last load using only its journal.

    Returns the rows ingested by that load. If the last write was not a load, returns None and changes nothing.
    A stream reprocesses the rolled-back files only if it starts from a new checkpoint.
    """
    rollback = trip_lake(spark, target_folder).undo()
    if rollback is None:
        log.warning("%s has no load to undo", target_folder)
        return None
    log.info("load %s of %s is undone", rollback.label, target_folder)
    months = sorted(set(map(month_of_source, rollback.sources)))
    return rollback.rows.filter(F.col(trips.BATCH_MONTH).isin(months)).drop(
        trips.PICKUP_MONTH
    )


def merge_editions(
    spark: SparkSession,
    input_folder: Folder,
    target_folder: Folder,
    stored: DataFrame | None = None,
) -> LoadReport:
    """Rebuild a Parquet snapshot from all original and republished monthly files in a folder.

    Versions are ordered by batch month, then arrival time, so republishing January in July does not revert a
    correction from the March batch. Any ``stored`` trips predating the first file have the lowest precedence. A trip
    omitted from a later edition keeps its earlier rows until ``apply_withdrawals`` is run.
    """
    job = f"merge of the editions in {input_folder} into {target_folder}"
    versions_df = _union_all_versions(MonthlyFiles(spark, input_folder), stored)
    if versions_df is None:
        return LoadReport(LoadStatus.SKIPPED).logged(job)
    snapshot = ParquetFolder(spark, target_folder)
    report = LoadReport(
        LoadStatus.LOADED,
        first_load=not snapshot.exists(),
        batch_rows=versions_df.count(),
    )
    snapshot.publish(
        get_latest_versions(versions_df, trips.KEY_COLUMNS, _EDITION_ORDER_COLUMNS)
    )
    return report.logged(job)


def apply_withdrawals(
    spark: SparkSession,
    input_folder: Folder,
    target_folder: Folder,
    stored: DataFrame | None = None,
) -> int:
    """Remove trips from a ``merge_editions`` snapshot if their month's latest edition no longer contains them.

    Each trip falls back to the latest edition of the most recent month that still has it, then to the ``stored``
    trips, and is deleted if neither has it. Restored rows are flagged in ``fell_back``. Returns the number of
    withdrawn trips. The job is idempotent: a rerun returns 0 and changes no rows.
    """
    files = MonthlyFiles(spark, input_folder)
    snapshot = ParquetFolder(spark, target_folder)
    snapshot_df = snapshot.read_for_update()
    versions_df = _union_all_versions(files, stored)
    if snapshot_df is None or versions_df is None:
        raise TargetError(
            f"{snapshot} has not been merged from the files in {input_folder}"
        )
    arrivals = {
        file.month: file.received_at.isoformat()
        for file in files.deliveries()
        if file.received_at
    }
    latest_ts = F.try_element_at(
        json_literal(arrivals, "map<string, string>"), F.col(trips.BATCH_MONTH)
    ).cast("timestamp_ntz")
    is_superseded = F.struct(trips.RECEIVED_AT) < F.struct(
        latest_ts.alias(trips.RECEIVED_AT)
    )

    withdrawn_keys = materialize(
        distinct_keys(snapshot_df.filter(is_superseded), trips.KEY_COLUMNS)
    )
    fallback_df = materialize(
        join_lookup(
            versions_df.filter(~is_superseded),
            withdrawn_keys,
            trips.KEY_COLUMNS,
            "left_semi",
        )
    )
    restored_df = get_latest_versions(
        fallback_df, trips.KEY_COLUMNS, _EDITION_ORDER_COLUMNS
    ).withColumn(FELL_BACK, F.lit(True))
    existing_df = (
        snapshot_df
        if FELL_BACK in snapshot_df.columns
        else snapshot_df.withColumn(FELL_BACK, F.lit(False))
    )
    snapshot.publish(
        existing_df.filter(~is_superseded).unionByName(restored_df), label="withdrawals"
    )
    return withdrawn_keys.count()


def _union_all_versions(
    files: MonthlyFiles, stored: DataFrame | None
) -> DataFrame | None:
    editions_df = files.read_all(trips.EDITION_SCHEMA, editions=True)
    if stored is None:
        return editions_df
    editions_df = (
        create_empty_df(files.spark, trips.EDITION_SNAPSHOT_SCHEMA)
        if editions_df is None
        else editions_df
    )
    return editions_df.unionByName(
        cast_columns(stored, trips.EDITION_SCHEMA), allowMissingColumns=True
    )
