"""Queries that read, validate and load the CSV target."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger import trips
from tripledger.functions.csv_syntax import is_header
from tripledger.operators import csv_lines
from tripledger.operators.csv_lines import FILE_NAME, LINE_NO, LINE_TEXT
from tripledger.plans.file_load import load_month_to_files
from tripledger.plans.merge_mode import MergeMode
from tripledger.plans.quarantine import write_and_read_back
from tripledger.queries import sql
from tripledger.queries.tables import FIRST_MONTH, Tables
from tripledger.queries.workspace import Workspace, original_file_name
from tripledger.reports.audits import reconcile
from tripledger.sources.constants import create_empty_df
from tripledger.sources.trip_targets import trip_csv_target

_BATCH_SQL = sql.with_key_hash(sql.select_month_batch(FIRST_MONTH))


def _read_csv_lines(tables: Tables) -> DataFrame:
    return tables.stored_csv_lines.filter(F.col(FILE_NAME).endswith(".csv"))


def monthly_load_files(
    spark: SparkSession, data_dir: str, month: str = FIRST_MONTH
) -> DataFrame:
    """Upsert a monthly file into the CSV target and return the updated target."""
    workspace = Workspace(spark, data_dir)
    workspace.start_csv_target()
    workspace.deliver_months(only=month)
    load_month_to_files(spark, workspace.input_folder, workspace.target_folder, month)
    return workspace.read_csv_target()


MONTHLY_LOAD_FILES_SQL = (
    f"FROM {sql.csv_round_trip(sql.upsert(sql.CSV_TARGET, _BATCH_SQL))}"
)


def hash_matched_load_files(
    spark: SparkSession, data_dir: str, month: str = FIRST_MONTH
) -> DataFrame:
    """Merge a monthly file on the key hash, preferring stored values, and return the single-file CSV target."""
    workspace = Workspace(spark, data_dir)
    workspace.start_csv_target()
    workspace.deliver_months(only=month)
    load_month_to_files(
        spark,
        workspace.input_folder,
        workspace.target_folder,
        month,
        mode=MergeMode.HASH_MATCHED,
        single_file=True,
    )
    return workspace.read_csv_target()


HASH_MATCHED_LOAD_FILES_SQL = (
    f"FROM {sql.csv_round_trip(sql.merge_on_hash(sql.CSV_TARGET, _BATCH_SQL))}"
)


def first_load_files(
    spark: SparkSession, data_dir: str, month: str = FIRST_MONTH
) -> DataFrame:
    """Run an initial load of a monthly file and return the newly created CSV target."""
    workspace = Workspace(spark, data_dir)
    workspace.deliver_months(only=month)
    load_month_to_files(spark, workspace.input_folder, workspace.target_folder, month)
    return workspace.read_csv_target()


FIRST_LOAD_FILES_SQL = f"FROM {sql.csv_round_trip(_BATCH_SQL)}"


def scan_csv_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all CSV files in the target folder as typed rows with their source file names."""
    workspace = Workspace(spark, data_dir)
    workspace.start_csv_target()
    df = trip_csv_target(spark, workspace.target_folder).read_with_file_names()
    if df is None:
        return create_empty_df(spark, trips.CSV_SCHEMA).withColumn(FILE_NAME, F.lit(""))
    return df.withColumn(FILE_NAME, original_file_name())


SCAN_CSV_TARGET_SQL = f"SELECT {sql.TRIP_COLUMNS}, key_hash, file_name FROM {sql.PARSED_LINES} WHERE well_formed"


def csv_damaged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the malformed CSV target lines that a load would drop."""
    workspace = Workspace(spark, data_dir)
    malformed_df = csv_lines.damaged_lines(_read_csv_lines(workspace), trips.CSV_SCHEMA)
    return write_and_read_back(malformed_df, workspace.folder / "quarantine")


CSV_DAMAGED_LINES_SQL = f"""
SELECT file_name, line_no, line_text,
       CASE WHEN regexp_full_match(line_text, ' *') THEN 'blank'
            WHEN line_text ILIKE 'VendorID,%' THEN 'header'
            WHEN fields IS NULL THEN 'field_count'
            ELSE 'bad_value' END AS reason
FROM {sql.PARSED_LINES} WHERE line_no > 1 AND NOT well_formed
"""


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest type for each field of the CSV target by scanning all data lines."""
    is_data = (F.col(LINE_NO) != 1) & ~is_header(F.col(LINE_TEXT), trips.CSV_SCHEMA)
    lines_df = _read_csv_lines(Tables(spark, data_dir)).filter(is_data)
    return csv_lines.infer_field_types(lines_df, len(trips.CSV_SCHEMA))


_NARROWEST_TYPE_SQL = " ".join(
    f"WHEN count({sql.parse_csv_value('fields[i]', data_type)}) = count(fields[i]) THEN '{data_type}'"
    for data_type in ("int", "bigint", "double", "timestamp")
)
INFER_CSV_SCHEMA_SQL = f"""
SELECT i::INT AS field_position,
       CASE WHEN count(fields[i]) = 0 THEN 'string' {_NARROWEST_TYPE_SQL} ELSE 'string' END AS inferred_type,
       count(fields[i]) AS filled
FROM range(1, 22) positions(i)
LEFT JOIN (FROM {sql.CSV_LINES} WHERE line_no <> 1 AND line_text NOT ILIKE 'VendorID,%') ON true
GROUP BY i
"""


def reconcile_file_and_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips that differ between the CSV target and the database target."""
    tables = Tables(spark, data_dir)
    return reconcile(
        csv_lines.parse_lines(_read_csv_lines(tables), trips.CSV_SCHEMA),
        tables.stored_trips,
    )


RECONCILE_FILE_AND_DATABASE_SQL = f"""
WITH sides AS (
    SELECT {sql.COMMON_COLUMNS}, true AS in_file FROM {sql.CSV_TARGET}
    UNION ALL SELECT {sql.COMMON_COLUMNS}, false FROM stored_trips),
numbered AS (SELECT *, dense_rank() OVER (ORDER BY {sql.TRIP_COLUMNS}) AS row_id FROM sides),
lists AS (
    SELECT {sql.KEY}, list(row_id ORDER BY row_id) FILTER (in_file) AS f,
           list(row_id ORDER BY row_id) FILTER (NOT in_file) AS d
    FROM numbered GROUP BY ALL)
SELECT {sql.KEY},
       CASE WHEN d IS NULL THEN 'only_file' WHEN f IS NULL THEN 'only_database'
            WHEN list_has_all(f, d) AND list_has_all(d, f) THEN 'copies_differ'
            ELSE 'values_differ' END AS status,
       coalesce(len(f), 0) AS file_rows, coalesce(len(d), 0) AS database_rows
FROM lists WHERE f IS DISTINCT FROM d
"""
