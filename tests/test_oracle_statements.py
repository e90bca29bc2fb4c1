"""Tests for the SQL generated for Oracle loads, compared as text because no server is available."""

import math
from unittest import mock

import pytest

from tests.support import create_df, trip
from tripledger import trips
from tripledger.plans.dry_run import dry_run_oracle_load
from tripledger.sources.database import ConnectionConfig, DatabaseTable
from tripledger.sources.dialects import DERBY, ORACLE
from tripledger.sources.statements import StatementBuilder
from tripledger.sources.trip_targets import trip_database_target

STATEMENTS = StatementBuilder(ORACLE, "TAXI_TRIPDATA")


@pytest.mark.parametrize(
    ("table", "schema"), [("trips", "UPPER(session_schema)"), ("taxi.trips", "'TAXI'")]
)
def test_lookup_filters_by_schema_and_table_name(table, schema):
    lookup_sql = StatementBuilder(ORACLE, table).lookup()
    assert lookup_sql.endswith(
        f"all_tables) listed WHERE UPPER(schema_name) = {schema} AND UPPER(table_name) = 'TRIPS'"
    )


def test_create_table_uses_character_length_semantics():
    schema = trips.DATABASE_SCHEMA
    assert STATEMENTS.create(schema[2:7]).split(", ") == [
        'CREATE TABLE TAXI_TRIPDATA ("TPEP_DROPOFF_DATETIME" TIMESTAMP',
        '"PASSENGER_COUNT" NUMBER(10,0)',
        '"TRIP_DISTANCE" NUMBER(10,2)',
        '"RATECODEID" NUMBER(10,2)',
        '"STORE_AND_FWD_FLAG" CHAR(1 CHAR))',
    ]
    assert STATEMENTS.create(schema).endswith(
        '"KEY_HASH" VARCHAR2(256 CHAR), "CREATE_TS" TIMESTAMP)'
    )


def test_parallel_read_partitions_by_rowid_range(spark):
    # The server address and ROWIDs are dummy values.
    table = trip_database_target(
        spark,
        ConnectionConfig("jdbc:oracle:thin:@//nowhere.invalid/taxi", parallelism=3),
    )
    bounds_df = create_df(
        spark, [("AAC", 3), ("AAA", 1), ("AAB", 2)], "first_row string, part int"
    )
    with mock.patch.object(DatabaseTable, "_scan", return_value=bounds_df) as mock_scan:
        table._read_in_parallel()
    (bounds_query,), (table_name, predicates) = (
        call.args for call in mock_scan.call_args_list
    )
    assert (
        "NTILE(3) OVER (ORDER BY ROWID)" in bounds_query
        and table_name == "TAXI_TRIPDATA"
    )
    assert predicates == [
        "ROWID < CHARTOROWID('AAB')",
        "ROWID >= CHARTOROWID('AAB') AND ROWID < CHARTOROWID('AAC')",
        "ROWID >= CHARTOROWID('AAC')",
    ]


def test_table_without_split_points_is_read_as_single_partition():
    assert (
        STATEMENTS.address_ranges([])
        == StatementBuilder(DERBY, "T").time_ranges("PICKUP", [])
        == ["1 = 1"]
    )


def test_dry_run_writes_sql_and_counts_rounded_and_nonconforming_values(
    spark, tmp_path
):
    tips = [1.005, 0.004, 1.01, None, 99_999_999.995, math.nan]
    rows = [
        *(trip(tip_amount=tip) for tip in tips),
        trip(vendorid=10**10, store_and_fwd_flag="NO"),
    ]
    report = dry_run_oracle_load(
        create_df(spark, rows, trips.FILE_SCHEMA), tmp_path / "load.sql"
    ).collect()
    assert len(report) == 22
    assert [tuple(row) for row in report if row.rounded_values or row.unfit_values] == [
        (1, "vendorid", "NUMBER", 10, 0, 0, 1),
        (7, "store_and_fwd_flag", "CHAR", 1, None, 0, 1),
        (14, "tip_amount", "NUMBER", 10, 2, 2, 2),
    ]
    script = (tmp_path / "load.sql").read_text()
    assert (
        STATEMENTS.lookup() in script
        and STATEMENTS.create(trips.DATABASE_SCHEMA) in script
    )
    assert script.count("SELECT * FROM TAXI_TRIPDATA WHERE ROWID") == 8
