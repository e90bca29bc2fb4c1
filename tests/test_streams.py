"""Tests that streaming results are independent of arrival order, micro-batch boundaries and failure points."""

import os
from collections.abc import Callable
from typing import NamedTuple

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from tests import awkward_data
from tests.awkward_data import ALL_NULL, reversal, stored
from tests.support import (
    NOON,
    assert_same_table,
    to_multiset,
    deliver,
    read_visible_files,
    run_sql,
    fail_after_calls,
    trip,
    write_parquet,
)
from tripledger import trips
from tripledger.plans.lake_load import backfill
from tripledger.queries import streams
from tripledger.queries.tables import Tables
from tripledger.reports.history import as_stored_version
from tripledger.sources.journal import JournalEntry
from tripledger.sources.trip_targets import trip_lake
from tripledger.storage import Location
from tripledger.streaming import hourly_totals, loads, reversals
from tripledger.streaming.runner import FileStreamConfig

DECEMBER = trip(pickup=NOON.replace(year=2024, month=12))
FUTURE = trip(pickup=NOON.replace(year=2090))

# Listed in arrival order. March arrives in two part files, with an older month in between.
PARTS = [
    (
        "2025-03",
        [trip(0, tip_amount=3.0), reversal(trip(2)), FUTURE, DECEMBER, ALL_NULL],
    ),
    (
        "2025-01",
        [
            trip(0, tip_amount=1.0),
            trip(2),
            trip(3),
            trip(3),
            reversal(trip(4)),
            DECEMBER,
        ],
    ),
    ("2025-03", [reversal(trip(0)), trip(3), reversal(DECEMBER), DECEMBER, ALL_NULL]),
]


class Job(NamedTuple):
    start: Callable
    output: Callable
    sql: str


@pytest.fixture
def data_dir(tmp_path):
    batch_rows = [
        {"batch_month": month, **row} for month, rows in PARTS for row in rows
    ]
    tables = {
        "trip_batches": batch_rows,
        "stored_trips": [stored(trip(0)), stored(trip(1))],
    }
    return awkward_data.write(tmp_path / "data", tables)


@pytest.fixture(params=["upsert", "append", "totals", "reversals"])
def job(request, spark, tmp_path, data_dir):
    output_dir = tmp_path / "output"
    stored_trips_df = Tables(spark, data_dir).stored_trips
    if request.param == "upsert":
        trip_lake(spark, output_dir).publish(as_stored_version(stored_trips_df))
    return {
        "upsert": Job(
            lambda config: loads.start_upsert(spark, config, output_dir),
            trip_lake,
            streams.STREAM_UPSERT_SQL,
        ),
        "append": Job(
            lambda config: loads.start_append_new(
                spark, config, stored_trips_df, output_dir
            ),
            loads.new_trips_table,
            streams.STREAM_APPEND_NEW_TRIPS_SQL,
        ),
        "totals": Job(
            lambda config: hourly_totals.start_hourly_totals(spark, config, output_dir),
            hourly_totals.hourly_totals_table,
            streams.STREAM_HOURLY_ZONE_PICKUPS_SQL,
        ),
        "reversals": Job(
            lambda config: reversals.start_reversal_matching(
                spark, config, output_dir, tmp_path / "fares"
            ),
            reversals.reversals_table,
            streams.STREAM_MATCH_REVERSALS_SQL,
        ),
    }[request.param]


def deliver_part(folder, part_index):
    month, rows = PARTS[part_index]
    part_path = folder / f"yellow_tripdata_{month}.parquet/part-{part_index}.parquet"
    write_parquet(part_path, rows, trips.FILE_SCHEMA)
    return part_path


def test_output_is_exactly_once_after_crash_at_each_write_step(
    spark, tmp_path, data_dir, job
):
    config = FileStreamConfig(
        tmp_path / "input", tmp_path / "checkpoint", max_files_per_batch=1
    )
    deliver_part(tmp_path / "input", 0)
    job.start(config).awaitTermination()
    # A file copied in late may retain an old modification time.
    os.utime(deliver_part(tmp_path / "input", 1), (10**9, 10**9))
    deliver_part(tmp_path / "input", 2)
    for failure_point in (
        (JournalEntry, "commit", 0),
        (Location, "move_to", 1),
        (JournalEntry, "finish", 1),
    ):
        with pytest.raises(StreamingQueryException, match="Stopped"), fail_after_calls(
            *failure_point
        ):
            job.start(config).awaitTermination()
    for restart_config in (
        config,
        FileStreamConfig(tmp_path / "input", tmp_path / "new checkpoint"),
    ):
        job.start(restart_config).awaitTermination()
        assert_same_table(
            job.output(spark, tmp_path / "output").read().toArrow(),
            run_sql(data_dir, job.sql),
        )


def test_file_with_missing_columns_fails_stream_before_any_write(tmp_path, job):
    deliver_part(tmp_path / "input", 0)
    incomplete_schema = StructType(
        [
            field
            for field in trips.FILE_SCHEMA
            if field.name not in ("total_amount", trips.STORE_AND_FWD_FLAG)
        ]
    )
    write_parquet(
        tmp_path / "input/yellow_tripdata_2025-03.parquet/part-9.parquet",
        [trip(0)],
        incomplete_schema,
    )
    files_before = read_visible_files(tmp_path / "output")
    with pytest.raises(
        StreamingQueryException,
        match=f"part-9.parquet: missing columns: {trips.STORE_AND_FWD_FLAG}, total_amount",
    ):
        job.start(
            FileStreamConfig(tmp_path / "input", tmp_path / "checkpoint")
        ).awaitTermination()
    assert read_visible_files(
        tmp_path / "output"
    ) == files_before and not read_visible_files(tmp_path / "fares")


def test_stream_after_backfill_processes_only_new_files(spark, tmp_path):
    source_dir = tmp_path / "in put"
    target_dir = tmp_path / "target"
    deliver(source_dir, "2025-01", [trip(0), trip(0), trip(1)])
    write_parquet(
        source_dir / "yellow_tripdata_2025-02.parquet/first part+é%.parquet",
        [trip(2)],
        trips.FILE_SCHEMA,
    )
    backfill(spark, source_dir, target_dir)
    write_parquet(
        source_dir / "yellow_tripdata_2025-02.parquet/second.parquet",
        [reversal(trip(2))],
        trips.FILE_SCHEMA,
    )
    loads.start_upsert(
        spark, FileStreamConfig(source_dir, tmp_path / "checkpoint"), target_dir
    ).awaitTermination()
    expected = [trip(0), trip(0), trip(1), trip(2), reversal(trip(2))]
    assert to_multiset(
        trip_lake(spark, target_dir).read(), *trips.COLUMNS
    ) == to_multiset(expected)
    assert not any(
        field.metadata for field in spark.read.parquet(str(target_dir)).schema
    )


def test_retention_cleans_up_only_journal_entries_of_current_job(spark, tmp_path):
    source_dir = tmp_path / "input"
    target_dir = tmp_path / "target"
    deliver(source_dir, "2025-01", [trip()])
    backfill(spark, source_dir, target_dir)
    for month in (2, 3, 4, 5):
        deliver(source_dir, f"2025-0{month}", [trip(month)])
    config = FileStreamConfig(
        source_dir, tmp_path / "checkpoint", max_files_per_batch=1, keep_replaced=1
    )
    loads.start_upsert(spark, config, target_dir).awaitTermination()
    retained_entries = {
        int(name[:8])
        for name in read_visible_files(tmp_path / "target.journal")
        if name.endswith(".parquet")
    }
    assert (
        retained_entries == {2, 5} and trip_lake(spark, target_dir).read().count() == 5
    )


def test_new_trips_stream_never_rewrites_existing_files(spark, tmp_path, data_dir):
    config = FileStreamConfig(tmp_path / "input", tmp_path / "checkpoint")
    written_files = {}
    for part_index in range(2):
        deliver_part(tmp_path / "input", part_index)
        loads.start_append_new(
            spark, config, Tables(spark, data_dir).stored_trips, tmp_path / "new"
        ).awaitTermination()
        assert written_files.items() < read_visible_files(tmp_path / "new").items()
        written_files = read_visible_files(tmp_path / "new")


def test_running_stream_processes_new_monthly_files_and_ignores_others(spark, tmp_path):
    deliver(tmp_path / "input", "2025-01_20250301T000000", [trip(8)])
    deliver(tmp_path / "input", "backup", [trip(9)])
    config = FileStreamConfig(
        tmp_path / "input", tmp_path / "checkpoint", interval="100 milliseconds"
    )
    query = loads.start_upsert(spark, config, tmp_path / "target")
    try:
        for month, tip in (("2025-01", 1.0), ("2025-02", 2.0)):
            deliver(tmp_path, month, [trip(tip_amount=tip)]).rename(
                tmp_path / f"input/yellow_tripdata_{month}.parquet"
            )
            query.processAllAvailable()
            assert to_multiset(
                trip_lake(spark, tmp_path / "target").read(),
                "batch_month",
                "tip_amount",
            ) == to_multiset([(month, tip)])
    finally:
        query.stop()
