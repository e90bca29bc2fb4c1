"""Test helpers for building trip records and comparing tables regardless of row order."""

import io
import math
import uuid
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripledger import trips

NOON = datetime(2025, 1, 10, 12)


def trip(number=0, **changes):
    """Build a trip dict from defaults, overridden by ``changes``. Each ``number`` gives a distinct default key."""
    pickup = changes.pop("pickup", NOON + timedelta(hours=number))
    dropoff = changes.pop("dropoff", pickup and pickup + timedelta(minutes=10))
    values = (
        2,
        pickup,
        dropoff,
        1,
        2.5,
        1,
        "N",
        10,
        20,
        1,
        12.5,
        0.5,
        0.5,
        2.0,
        0.0,
        1.0,
        19.0,
        2.5,
        0.0,
        0.0,
    )
    return {**dict(zip(trips.COLUMNS, values, strict=True)), **changes}


def key_of(row):
    """Return a trip's key column values as a tuple."""
    return tuple(row[column] for column in trips.KEY_COLUMNS)


def read_table(data_dir, table_name):
    """Read a Parquet table from ``data_dir`` as a list of dicts."""
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def write_parquet(path, rows, schema):
    """Write dict rows to a single Parquet file using a Spark schema."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)


def deliver(input_dir, month, rows, schema=trips.FILE_SCHEMA):
    """Write a monthly trip file to ``input_dir`` and return its path."""
    path = Path(input_dir) / f"yellow_tripdata_{month}.parquet"
    write_parquet(path, rows, schema)
    return path


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples or dicts, using Arrow so that no Python workers are needed."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def to_multiset(rows, *columns):
    """Convert a DataFrame, Arrow table or list to a multiset of rows, treating NaN values as equal."""
    if hasattr(rows, "toArrow"):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = rows.to_pylist()
    values = (
        [row[column] for column in columns or row] if isinstance(row, dict) else row
        for row in rows
    )
    return Counter(
        tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)
        for row in values
    )


def run_sql(data_dir, sql):
    """Run a DuckDB query against the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same column names, types and rows, ignoring row order."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    unexpected = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    assert (
        not unexpected and not missing
    ), f"surplus: {unexpected.most_common(3)}; missing: {missing.most_common(3)}"


def get_physical_plan(df, mode="simple"):
    """Return the output of ``df.explain`` as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@contextmanager
def task_figures(spark):
    """Collect shuffle metrics for the Spark jobs run inside the block.

    The yielded counter is populated only after the block exits. ``rows_shuffled`` is the total number
    of shuffle records written, and ``most_rows_read`` is the maximum read by any single task.
    """
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    shuffle_metrics = Counter()
    sc.addJobTag(job_tag)
    try:
        yield shuffle_metrics
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        tasks = jvm_sc.statusStore().taskList(stage_id, 0, 10_000)
        for task_metrics in (
            tasks.apply(i).taskMetrics().get() for i in range(tasks.size())
        ):
            shuffle_metrics[
                "rows_shuffled"
            ] += task_metrics.shuffleWriteMetrics().recordsWritten()
            shuffle_metrics["most_rows_read"] = max(
                shuffle_metrics["most_rows_read"],
                task_metrics.shuffleReadMetrics().recordsRead(),
            )


def read_visible_files(directory):
    """Recursively read files as bytes, keyed by relative path. Skip file names starting with ``.`` or ``_``."""
    paths = (
        path
        for path in Path(directory).rglob("*")
        if path.is_file() and path.name[0] not in "._"
    )
    return {str(path.relative_to(directory)): path.read_bytes() for path in paths}


class Stopped(Exception):
    """Raised to simulate a job crash."""


def fail_after_calls(target, method_name, number):
    """Return a patch that lets ``number`` calls through and raises ``Stopped`` instead of making the next one."""
    original_method = getattr(target, method_name)
    call_counter = count()

    def wrapper(*args, **kwargs):
        if next(call_counter) == number:
            raise Stopped
        return original_method(*args, **kwargs)

    return mock.patch.object(target, method_name, wrapper)


@contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
