"""Input table readers and default query parameters."""

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

FIRST_MONTH = "2025-01"
LAST_MONTH = "2025-08"
LOAD_TIME = datetime(2025, 8, 1)


class Tables:
    """Lazily loaded input tables. Each property reads ``<data_dir>/<property name>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._data_dir = data_dir

    @cached_property
    def trip_batches(self) -> DataFrame:
        """The original monthly files: ``batch_month`` and the trip columns."""
        return self._read("trip_batches")

    @cached_property
    def trip_reissues(self) -> DataFrame:
        """Reissued monthly files: ``batch_month``, ``received_at`` and the trip columns with schema drift."""
        return self._read("trip_reissues")

    @cached_property
    def stored_trips(self) -> DataFrame:
        """The database target before any monthly file is loaded."""
        return self._read("stored_trips")

    @cached_property
    def stored_csv_lines(self) -> DataFrame:
        """The raw lines of the CSV target's files: ``file_name``, ``line_no`` and ``line_text``."""
        return self._read("stored_csv_lines")

    @cached_property
    def taxi_zones(self) -> DataFrame:
        """The zone lookup, with one row per ``locationid``."""
        return self._read("taxi_zones")

    @cached_property
    def zone_updates(self) -> DataFrame:
        """Full-row updates to the zone lookup, each with a ``published_at`` timestamp."""
        return self._read("zone_updates")

    def _read(self, table_name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self._data_dir}/{table_name}.parquet")
