"""Queries that prepare, validate, sample and profile the monthly files before loading."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tripledger import trips
from tripledger.functions.keys import key_hash, key_text
from tripledger.operators import sampling
from tripledger.operators.conform import conform_to_schema
from tripledger.plans.quarantine import validate_batches
from tripledger.queries import sql
from tripledger.queries.tables import Tables
from tripledger.queries.workspace import Workspace
from tripledger.reports import deliveries
from tripledger.reports.history import trip_history
from tripledger.reports.totals import control_totals, unbalanced_totals
from tripledger.sources.folders import ParquetFolder
from tripledger.trips import BATCH_MONTH, KEY_COLUMNS


def trip_key_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incoming row's key with the key text and 32-bit hash used by existing targets."""
    keys_df = Tables(spark, data_dir).trip_batches.select(BATCH_MONTH, *KEY_COLUMNS)
    return keys_df.withColumns(
        {"key_text": key_text(KEY_COLUMNS), trips.KEY_HASH: key_hash(KEY_COLUMNS)}
    )


TRIP_KEY_HASH_SQL = f"""
SELECT batch_month, {sql.KEY}, {sql.KEY_TEXT} AS key_text, key_hash FROM {sql.with_key_hash("trip_batches")}
"""


def conform_to_target_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform republished files to the database's column order and types, reporting the values lost per row."""
    reissues_df = Tables(spark, data_dir).trip_reissues
    return conform_to_schema(
        reissues_df, trips.DECLARED_SCHEMA, keep=[BATCH_MONTH, trips.RECEIVED_AT]
    )


CONFORM_TO_TARGET_TYPES_SQL = f"""
SELECT batch_month, received_at, {sql.TRIP_COLUMNS}, lost_values FROM {sql.conformed("trip_reissues")}
"""


def validate_and_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the monthly files and return the quarantined rows with their failed checks."""
    workspace = Workspace(spark, data_dir)
    quarantine_folder = workspace.folder / "quarantine"
    validate_batches(
        workspace.trip_batches, workspace.folder / "accepted", quarantine_folder
    )
    return ParquetFolder(spark, quarantine_folder).read_existing()


_BAD_NUMBER_SQL = " OR ".join(
    [
        *(f"abs({name}::HUGEINT) > 9999999999" for name in sql.INTEGER_COLUMNS),
        *(
            f"isnan({name}::DOUBLE) OR abs({name}::DOUBLE) >= 99999999.995"
            for name in sql.DECIMAL_COLUMNS
        ),
    ]
)
VALIDATE_AND_QUARANTINE_SQL = f"""
SELECT *, concat_ws(',',
    if({" OR ".join(f"{name} IS NULL" for name in KEY_COLUMNS)}, 'null_key', NULL),
    if({_BAD_NUMBER_SQL}, 'bad_number', NULL),
    if(length(store_and_fwd_flag) > 1, 'long_flag', NULL)) AS reasons
FROM trip_batches WHERE reasons <> ''
"""


def sample_rows(
    spark: SparkSession, data_dir: str, fractions: Sequence[float] = (0.0001, 0.05)
) -> DataFrame:
    """Return an independent random sample of the incoming rows for each fraction."""
    return sampling.sample_rows(Tables(spark, data_dir).trip_batches, fractions)


def sample_by_key(
    spark: SparkSession, data_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Sample keys deterministically, keeping all their stored and incoming rows to preserve matches and reversals."""
    tables = Tables(spark, data_dir)
    return sampling.sample_by_key(
        trip_history(tables.stored_trips, tables.trip_batches), KEY_COLUMNS, fraction
    )


def preview_first_rows(
    spark: SparkSession, data_dir: str, count: int = 50
) -> DataFrame:
    """Return the first ``count`` rows of each monthly file in key order."""
    return deliveries.preview(Tables(spark, data_dir).trip_batches, count)


_PREVIEW_ORDER_SQL = ", ".join(
    f"{name} NULLS FIRST" for name in (*KEY_COLUMNS, *trips.VALUE_COLUMNS)
)
PREVIEW_FIRST_ROWS_SQL = f"""
SELECT batch_month,
       row_number() OVER (PARTITION BY batch_month ORDER BY {_PREVIEW_ORDER_SQL})::INT AS row_position,
       {sql.TRIP_COLUMNS}
FROM trip_batches QUALIFY row_position <= 50
"""


def batch_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, distinct key count, pickup time range and total amount of each monthly file."""
    return control_totals(Tables(spark, data_dir).trip_batches)


BATCH_CONTROL_TOTALS_SQL = f"""
SELECT batch_month, count(*) AS row_count, count(DISTINCT ({sql.KEY})) AS key_count,
       min({trips.PICKUP}) AS first_pickup, max({trips.PICKUP}) AS last_pickup,
       {sql.sum_cents("total_amount")} AS total_amount
FROM trip_batches GROUP BY batch_month
"""


def unbalanced_totals_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and amount of discrepancies between totals and itemized charges per monthly file and vendor."""
    return unbalanced_totals(Tables(spark, data_dir).trip_batches)


_TOTAL_DISCREPANCY_SQL = " - ".join(
    f"coalesce({sql.cast_to_declared_type(name)}, 0)"
    for name in ("total_amount", *trips.CHARGE_COLUMNS)
)
UNBALANCED_TOTALS_AUDIT_SQL = f"""
SELECT batch_month, vendorid, count(*) AS row_count, count(*) FILTER (gap <> 0) AS unbalanced_rows,
       sum(if(gap > 0, gap, 0))::DECIMAL(20, 2) AS overstated, sum(if(gap < 0, -gap, 0))::DECIMAL(20, 2) AS understated
FROM (SELECT *, {_TOTAL_DISCREPANCY_SQL} AS gap FROM trip_batches) GROUP BY ALL
"""


def batch_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, distinct count and value range of every column in each monthly file."""
    return deliveries.column_profile(Tables(spark, data_dir).trip_batches)


def _column_profile_sql(name: str) -> str:
    value_expr = (
        f"if(isfinite({name}::DOUBLE), {name}, NULL)"
        if name in sql.INTEGER_COLUMNS + sql.DECIMAL_COLUMNS
        else "NULL"
    )
    return f"""
    SELECT batch_month, '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
           count(DISTINCT {name}) AS distinct_count,
           min({value_expr}::DOUBLE) AS min_value, max({value_expr}::DOUBLE) AS max_value
    FROM trip_batches GROUP BY batch_month"""


BATCH_COLUMN_PROFILE_SQL = " UNION ALL ".join(map(_column_profile_sql, trips.COLUMNS))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct trip count for each monthly file and cumulatively through that month."""
    return deliveries.distinct_key_estimates(Tables(spark, data_dir).trip_batches)


def approx_merge_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many trips in each file already exist in the target and how many are new."""
    tables = Tables(spark, data_dir)
    return deliveries.merge_size_estimates(tables.stored_trips, tables.trip_batches)


def approx_batch_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distance and amount quantiles per monthly file to help detect data drift."""
    return deliveries.quantiles(Tables(spark, data_dir).trip_batches)
