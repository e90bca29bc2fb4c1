"""Tests for the database target and its jobs, using a Derby database embedded in the Spark JVM."""

import uuid
from dataclasses import replace
from datetime import datetime

import pytest

from tests.awkward_data import HEADER, DST_GAP_TIME, stored
from tests.support import to_multiset, deliver, create_df, trip
from tripledger import session, trips
from tripledger.errors import LoadError
from tripledger.sources import database
from tripledger.sources.database import ConnectionConfig
from tripledger.sources.trip_targets import trip_database_target

EARLY = datetime(2025, 2, 1)
LATE = datetime(2025, 3, 1)
TIP_COLUMNS = ("tpep_pickup_datetime", "tip_amount")
JANUARY = [trip(0), trip(1), trip(2, fare_amount=1e9), trip(3, store_and_fwd_flag=None)]
FEBRUARY = [trip(1, tip_amount=5.0), trip(4)]
BOTH_MONTHS = [trip(0), trip(3), *FEBRUARY]


@pytest.fixture
def connection():
    return ConnectionConfig(
        f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", parallelism=3
    )


@pytest.fixture
def source(tmp_path):
    deliver(tmp_path / "input", "2025-01", JANUARY)
    deliver(tmp_path / "input", "2025-02", FEBRUARY)
    return tmp_path / "input"


def read_trip_rows(spark, connection, *columns):
    return to_multiset(trip_database_target(spark, connection).read(), *columns)


def read_schema_objects(spark, connection):
    query = (
        "(SELECT columnname, CAST(columndatatype AS VARCHAR(40)) AS kind, tableid FROM sys.syscolumns "
        f"JOIN sys.systables ON tableid = referenceid WHERE tablename = '{connection.table}') definition"
    )
    return {
        name: (data_type, table_id)
        for name, data_type, table_id in spark.read.jdbc(
            connection.url, query
        ).collect()
    }


def test_catalog_lookup_matches_table_name_within_schema(spark, connection):
    for name in ("TAXI_TRIPDATA_OLD", "other.taxi_tripdata", "archive"):
        assert trip_database_target(
            spark, replace(connection, table=name)
        ).create_if_absent()
    table = trip_database_target(spark, connection)
    assert [name for (name,) in table.catalog().collect()] == [
        "ARCHIVE",
        "TAXI_TRIPDATA_OLD",
    ]
    assert table.read() is None
    assert (
        trip_database_target(spark, replace(connection, table="OTHER.Taxi_TripData"))
        .read()
        .count()
        == 0
    )


def test_parallel_read_balances_pickup_ranges_despite_outlier_dates(spark, connection):
    outliers = [
        trip(pickup=pickup)
        for pickup in (
            None,
            datetime(1970, 1, 1),
            datetime(2090, 1, 1),
            datetime(2025, 1, 14),
        )
    ]
    rows = [stored(row) for row in (*map(trip, range(300)), *outliers)]
    table = trip_database_target(spark, connection)
    table.publish(create_df(spark, rows, trips.DATABASE_SCHEMA))
    with_partition_ids = (
        table.read().selectExpr("*", "spark_partition_id() AS task").toArrow()
    )
    assert to_multiset(with_partition_ids.drop_columns("task")) == to_multiset(rows)
    partition_ids = with_partition_ids.sort_by(trips.PICKUP)["task"].to_pylist()
    assert partition_ids == sorted(partition_ids) and all(
        70 < partition_ids.count(i) < 130 for i in range(connection.parallelism)
    )


def test_database_preserves_source_wall_clock_times(spark, connection):
    table = trip_database_target(spark, connection)
    table.publish(
        create_df(spark, [stored(trip(pickup=DST_GAP_TIME))], trips.DATABASE_SCHEMA)
    )
    query = f"(SELECT CAST(tpep_pickup_datetime AS VARCHAR(30)) AS pickup FROM {connection.table}) times"
    assert to_multiset(spark.read.jdbc(connection.url, query)) == to_multiset(
        [("2025-03-09 02:30:00.00025",)]
    )


def test_validates_executor_time_zone(spark, connection, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    trip_database_target(spark, connection)
    monkeypatch.setattr(session, "_JVM_ZONE", "'Asia/Kolkata'")
    with pytest.raises(LoadError, match="Asia/Kolkata"):
        trip_database_target(spark, connection)


def test_requires_persistent_journal_folder(spark, connection, monkeypatch, tmp_path):
    monkeypatch.setattr(database, "configured_folder", lambda spark: None)
    with pytest.raises(LoadError, match="lasting journal"):
        trip_database_target(spark, connection)
    assert not trip_database_target(
        spark, replace(connection, journal_folder=tmp_path)
    ).exists()


def test_connection_config_is_validated_and_repr_hides_secrets(spark):
    # The password is a dummy value.
    assert "hunter2" not in repr(
        ConnectionConfig(
            "jdbc:derby:x;password=hunter2", properties={"password": "hunter2"}
        )
    )
    with pytest.raises(ValueError, match="table name"):
        ConnectionConfig("jdbc:derby:x", table="trips; DROP TABLE trips")
    with pytest.raises(LoadError, match="no built-in dialect for 'sqlite'"):
        trip_database_target(spark, ConnectionConfig("jdbc:sqlite:trips"))
