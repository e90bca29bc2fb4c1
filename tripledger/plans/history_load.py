"""SCD Type 2 history that keeps every version of a trip, so the target can be queried as of any past load.

A version is the set of distinct rows for a key in one batch, so a fare and its reversal belong to the same version.
It is valid from the month it was loaded until the month that loads different rows. Like the partitioned target,
the history is partitioned by pickup month, and a load rewrites only the months its file affects.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripledger import trips
from tripledger.errors import TargetError
from tripledger.operators.conform import cast_columns
from tripledger.operators.hot_keys import ShufflePartitioning, with_key_aggregates
from tripledger.operators.keyed import group_by
from tripledger.plans.outcome import LoadReport, LoadStatus
from tripledger.sources.journal import WriteMetadata
from tripledger.sources.monthly import (
    MonthlyFiles,
    month_of_source,
    list_source_files,
    valid_month,
)
from tripledger.sources.partitioned import PartitionedFolder
from tripledger.sources.trip_targets import month_partitioned_table
from tripledger.storage import Folder

# Each task sorts its rows several times, so limit it to a row count that fits in memory.
_MAX_ROWS_PER_TASK = 500_000


def history_table(spark: SparkSession, folder: Folder) -> PartitionedFolder:
    """Return the history table: the trip columns plus ``version_no``, ``valid_from`` and ``valid_to``.

    ``version_no`` starts at 1. ``valid_from`` is null for rows seeded from an existing target, and ``valid_to``
    is null for current rows.
    """
    schema = StructType([*trips.COMMON_SCHEMA]).add("version_no", "integer")
    return month_partitioned_table(
        spark, folder, schema.add("valid_from", "string").add("valid_to", "string")
    )


def start_history(target: DataFrame, history_folder: Folder) -> None:
    """Initialize a new history table with the trips of an existing target as version 1."""
    history = history_table(target.sparkSession, history_folder)
    history.recover()
    if history.exists():
        raise TargetError(f"{history} holds a history already")
    null_month = F.lit(None).cast("string")
    initial_version_columns = {
        "version_no": F.lit(1),
        "valid_from": null_month,
        "valid_to": null_month,
    }
    history.publish(
        cast_columns(target, trips.COMMON_SCHEMA)
        .distinct()
        .withColumns(initial_version_columns),
        label="start",
    )


def add_month_to_history(
    spark: SparkSession, input_folder: Folder, history_folder: Folder, month: str
) -> LoadReport:
    """Add a new version for every key whose rows in the month's file differ from its current rows.

    A month without a file is skipped, and rerunning the latest load is idempotent. An earlier month is rejected.
    """
    job_description = (
        f"load of {month} from {input_folder} into the history in {history_folder}"
    )
    source_df = MonthlyFiles(spark, input_folder).read(month)
    if source_df is None:
        return LoadReport(LoadStatus.SKIPPED).logged(job_description)
    history = history_table(spark, history_folder)
    history.recover()
    if month < (
        latest_month := max(
            map(month_of_source, history.journal.sources_taken()), default=month
        )
    ):
        raise TargetError(
            f"{history} has reached {latest_month}, so {month} can no longer be added"
        )
    null_version_columns = {
        field.name: F.lit(None).cast(field.dataType)
        for field in history.schema[len(trips.COLUMNS) :]
    }
    batch = cast_columns(source_df, trips.COMMON_SCHEMA).withColumns(
        null_version_columns
    )
    scope = history.reach_of(batch, trips.KEY_COLUMNS, _MAX_ROWS_PER_TASK)
    report = LoadReport(
        LoadStatus.LOADED,
        first_load=not history.exists(),
        batch_rows=scope.touched.incoming.total(),
    )
    updated_df = _compare_with_batch(
        history.read_reached(scope), batch, month, scope.placement
    )
    history.publish_reached(
        scope, updated_df, month, WriteMetadata(sources=list_source_files(source_df))
    )
    return report.logged(job_description)


def get_snapshot_as_of(history_df: DataFrame, month: str) -> DataFrame:
    """Return the distinct rows the target contained after the given month was loaded."""
    has_started = F.isnull("valid_from") | (F.col("valid_from") <= valid_month(month))
    return history_df.filter(
        has_started & (F.isnull("valid_to") | (F.col("valid_to") > month))
    )


def _compare_with_batch(
    history_df: DataFrame,
    batch: DataFrame,
    month: str,
    partitioning: ShufflePartitioning,
) -> DataFrame:
    """Close the current version and open a new one for each changed key in the batch.

    A key has changed if any distinct row appears only in its current version or only in the batch.
    """
    closed_version = F.when(F.col("valid_to").isNotNull(), F.col("version_no"))
    combined_df = history_df.unionByName(batch).withColumn(
        "ended_version", closed_version
    )
    is_current = F.col("version_no").isNotNull() & F.isnull("valid_to")
    in_batch = F.col("delivered")
    key_aggregates = {
        "came": F.bool_or(in_batch),
        "differs": F.bool_or(is_current != in_batch),
        "last": F.max("version_no"),
    }
    valid_to_sql = f"coalesce(valid_to, if(came AND differs, '{month}', NULL))"
    versions_sql = f"""inline(array_compact(array(
        if(version_no > 0, struct(version_no, valid_from, {valid_to_sql} AS valid_to), NULL),
        if(delivered AND differs,
           struct(coalesce(last, 0) + 1 AS version_no, '{month}' AS valid_from, string(NULL) AS valid_to), NULL))))"""
    return with_key_aggregates(
        combined_df,
        trips.KEY_COLUMNS,
        key_aggregates,
        partitioning,
        _align_matching_rows,
    ).selectExpr(*trips.COLUMNS, versions_sql)


def _align_matching_rows(rows: DataFrame) -> DataFrame:
    """Collapse identical current and batch rows into one. Rows from closed versions stay separate."""
    version_columns = ("version_no", "valid_from")
    grouped = group_by(
        rows, [name for name in rows.columns if name not in version_columns]
    )
    return grouped.agg(
        *(F.max(name).alias(name) for name in version_columns),
        F.bool_or(F.isnull("version_no")).alias("delivered"),
    )
