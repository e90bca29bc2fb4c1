"""Queries that merge all monthly files into the stored trips as a single batch."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger import trips
from tripledger.operators import merge
from tripledger.operators.conform import cast_columns
from tripledger.plans.database_load import MergeRules, merge_with_stamps
from tripledger.plans.quarantine import upsert_rejecting_duplicates
from tripledger.queries import sql
from tripledger.queries.tables import LOAD_TIME, Tables
from tripledger.queries.workspace import Workspace
from tripledger.trips import KEY_COLUMNS

_TARGET_SQL = f"(SELECT {sql.COMMON_COLUMNS}, 'target' AS origin FROM stored_trips)"
_BATCH_SQL = f"(SELECT {sql.COMMON_COLUMNS}, 'batch' AS origin FROM trip_batches)"


def _with_origins(tables: Tables) -> tuple[DataFrame, DataFrame]:
    target_df = cast_columns(tables.stored_trips, trips.COMMON_SCHEMA).withColumn(
        "origin", F.lit("target")
    )
    batch_df = cast_columns(tables.trip_batches, trips.COMMON_SCHEMA).withColumn(
        "origin", F.lit("batch")
    )
    return target_df, batch_df


def scd1_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the batch by key (SCD Type 1), keeping unmatched target rows and tagging each row with its origin."""
    target_df, batch_df = _with_origins(Tables(spark, data_dir))
    return merge.upsert(target=target_df, batch=batch_df, key=KEY_COLUMNS)


SCD1_UPSERT_SQL = f"FROM {sql.upsert(_TARGET_SQL, _BATCH_SQL)}"


def merge_insert_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all target rows plus the batch rows whose key is not in the target."""
    target_df, batch_df = _with_origins(Tables(spark, data_dir))
    return merge.insert_only(target=target_df, batch=batch_df, key=KEY_COLUMNS)


MERGE_INSERT_ONLY_SQL = (
    f"FROM {_TARGET_SQL} UNION ALL FROM {sql.anti_join(_BATCH_SQL, 'stored_trips')}"
)


def merge_pairwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge on the key columns to show the join fan-out from duplicate keys, independent of hash collisions."""
    tables = Tables(spark, data_dir)
    return merge.merge_pairwise(
        target=cast_columns(tables.stored_trips, trips.COMMON_SCHEMA),
        batch=cast_columns(tables.trip_batches, trips.COMMON_SCHEMA),
        key=KEY_COLUMNS,
        class_column="row_class",
    )


MERGE_PAIRWISE_SQL = f"""
SELECT t.* EXCLUDE (origin), if(b.origin IS NULL, 'retained', 'matched') AS row_class
FROM {_TARGET_SQL} t LEFT JOIN {_BATCH_SQL} b ON {sql.same("t", "b")}
UNION ALL SELECT {sql.TRIP_COLUMNS}, 'new' FROM {sql.anti_join(_BATCH_SQL, "stored_trips")}
"""


def upsert_reject_duplicate_keys(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Upsert rows whose key is unique within the batch and write the rest to a quarantine folder."""
    workspace = Workspace(spark, data_dir)
    target_df, batch_df = _with_origins(workspace)
    return upsert_rejecting_duplicates(
        target=target_df,
        batch=batch_df,
        key=KEY_COLUMNS,
        quarantine_folder=workspace.folder / "quarantine",
        strict=strict,
    )


_UNIQUE_KEY_ROWS_SQL = (
    f"(FROM {_BATCH_SQL} QUALIFY count(*) OVER (PARTITION BY {sql.KEY}) = 1)"
)
UPSERT_REJECT_DUPLICATE_KEYS_SQL = (
    f"FROM {sql.upsert(_TARGET_SQL, _UNIQUE_KEY_ROWS_SQL)}"
)


def upsert_keep_stamps(
    spark: SparkSession, data_dir: str, load_time: datetime | None = LOAD_TIME
) -> DataFrame:
    """Upsert, setting audit columns on incoming rows only. Use the current time if ``load_time`` is None."""
    tables = Tables(spark, data_dir)
    return merge_with_stamps(
        target=cast_columns(
            tables.stored_trips, trips.COMMON_SCHEMA, keep=trips.AUDIT_COLUMNS
        ),
        batch=cast_columns(tables.trip_batches, trips.COMMON_SCHEMA),
        rules=MergeRules(load_time=load_time, restamp_all=False),
    )


_STAMPED_SQL = f"(SELECT {sql.COMMON_COLUMNS}, TIMESTAMP '{LOAD_TIME}' AS create_ts FROM trip_batches)"
_STORED_SQL = f"(SELECT {sql.COMMON_COLUMNS}, key_hash, create_ts FROM stored_trips)"
UPSERT_KEEP_STAMPS_SQL = (
    f"FROM {sql.upsert(_STORED_SQL, sql.with_key_hash(_STAMPED_SQL, 'VARCHAR'))}"
)


def align_target_and_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the target and batch on the trip key to compare their amounts."""
    tables = Tables(spark, data_dir)
    amount = F.col("total_amount")
    return merge.align_by_key(
        target=tables.stored_trips.select(*KEY_COLUMNS, amount.alias("stored_total")),
        batch=tables.trip_batches.select(
            *KEY_COLUMNS, trips.BATCH_MONTH, amount.alias("batch_total")
        ),
        key=KEY_COLUMNS,
    )


ALIGN_TARGET_AND_BATCH_SQL = f"""
SELECT {", ".join(f"coalesce(t.{name}, b.{name}) AS {name}" for name in KEY_COLUMNS)},
       CASE WHEN b.batch_month IS NULL THEN 'target' WHEN t.present THEN 'both' ELSE 'batch' END AS side,
       t.total_amount AS stored_total, b.batch_month, b.total_amount AS batch_total
FROM (SELECT *, true AS present FROM stored_trips) t FULL JOIN trip_batches b ON {sql.same("t", "b")}
"""


def rows_retained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target rows whose key is not in any monthly file."""
    tables = Tables(spark, data_dir)
    return merge.retained_rows(
        target=tables.stored_trips, batch=tables.trip_batches, key=KEY_COLUMNS
    )


ROWS_RETAINED_SQL = f"FROM {sql.anti_join('stored_trips', 'trip_batches')}"


def rows_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch rows whose key is not in the target."""
    tables = Tables(spark, data_dir)
    return merge.find_new_rows(
        target=tables.stored_trips, batch=tables.trip_batches, key=KEY_COLUMNS
    )


ROWS_NEW_SQL = f"FROM {sql.anti_join('trip_batches', 'stored_trips')}"


def rows_overwritten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target rows an upsert would replace, with each key's batch row count and first batch month."""
    tables = Tables(spark, data_dir)
    batch_aggs = [
        F.count("*").alias("batch_rows"),
        F.min(trips.BATCH_MONTH).alias("first_batch_month"),
    ]
    return merge.matched_rows(
        target=tables.stored_trips,
        batch=tables.trip_batches,
        key=KEY_COLUMNS,
        aggregates=batch_aggs,
    )


ROWS_OVERWRITTEN_SQL = f"""
SELECT t.*, b.batch_rows, b.first_batch_month
FROM stored_trips t
JOIN (SELECT {sql.KEY}, count(*) AS batch_rows, min(batch_month) AS first_batch_month
      FROM trip_batches GROUP BY ALL) b ON {sql.same("t", "b")}
"""
