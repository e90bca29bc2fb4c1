"""Shared CLI options and the context that resolves them to tables and configuration."""

import json
from argparse import Namespace
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tripledger import trips
from tripledger.errors import LoadError
from tripledger.plans.database_load import MergeRules
from tripledger.plans.merge_mode import MergeMode
from tripledger.scratch import materialize
from tripledger.sources.database import ConnectionConfig
from tripledger.sources.monthly import MonthlyFiles, valid_month
from tripledger.sources.partitioned import PartitionedFolder
from tripledger.sources.target import Target
from tripledger.sources.trip_targets import (
    trip_csv_target,
    trip_lake,
    trip_database_target,
)
from tripledger.sources.zones import UPDATE_SCHEMA, read_zones
from tripledger.storage import Location
from tripledger.streaming.runner import FileStreamConfig

OPTIONS = {
    # Inputs and outputs
    "input": {"help": "the folder of the monthly files"},
    "target": {"help": "the folder of the stored trips"},
    "stored": {
        "help": "any target, which is only read: a CSV folder, a partitioned folder or a JDBC URL"
    },
    "output": {"help": "the folder for the result"},
    "quarantine": {"help": "the folder for what is set aside"},
    "zones": {"help": "the zone lookup, as Parquet or a CSV file"},
    "updates": {"help": "corrections to the zone lookup, as Parquet or a CSV file"},
    "data": {"help": "the folder with one Parquet table per name"},
    # Loads
    "month": {"type": valid_month, "help": "yyyy-MM; by default the current month"},
    "first": {"type": valid_month, "help": "the first month, as yyyy-MM"},
    "last": {"type": valid_month, "help": "the last month, as yyyy-MM"},
    "mode": {
        "type": MergeMode,
        "choices": list(MergeMode),
        "default": MergeMode.UPSERT,
        "help": "how to merge",
    },
    "single-file": {"action": "store_true", "help": "write exactly one CSV file"},
    "by-header": {
        "action": "store_true",
        "help": "read each stored CSV file by its own header, not by position",
    },
    "overrule": {
        "action": "store_true",
        "help": "let these months replace rows that later months have delivered",
    },
    "keep": {
        "type": int,
        "default": 1,
        "help": "how many of the latest writes to keep whole",
    },
    "script": {"help": "a new file for the SQL statements"},
    "max-damaged": {
        "type": int,
        "help": "stop if the target has more damaged lines than this",
    },
    "sample": {
        "type": float,
        "help": "load only this random fraction of the rows, as a trial",
    },
    "load-time": {
        "type": datetime.fromisoformat,
        "help": "the stamp for create_ts; by default now, in UTC",
    },
    "keep-stamps": {"action": "store_true", "help": "stamp only the incoming rows"},
    "fingerprints": {
        "action": "store_true",
        "help": "hash keys as a rekeyed table has them",
    },
    "replace": {
        "action": "store_true",
        "help": "overwrite a table that already has rows",
    },
    # Database
    "url": {"help": "the database's JDBC URL"},
    "table": {"default": ConnectionConfig.table, "help": "the table's name"},
    "properties": {
        "type": Path,
        "help": "a JSON file with the user, password and other JDBC options",
    },
    "parallelism": {
        "type": int,
        "default": ConnectionConfig.parallelism,
        "help": "connections used at once",
    },
    "journal": {
        "help": "a lasting folder for the table's journal; by default within spark.checkpoint.dir"
    },
    # Streaming
    "checkpoint": {"help": "a lasting folder for the stream's progress"},
    "interval": {
        "help": "keep running and look for files this often, such as '5 minutes'"
    },
    "max-files": {
        "type": int,
        "help": "the most Parquet files that one micro-batch takes",
    },
    "keep-replaced": {
        "type": int,
        "help": "delete the job's own replaced files after so many further writes",
    },
    "fares": {"help": "the folder in which all fares are remembered"},
}
TABLE = ("table", "properties", "parallelism", "journal")
LOAD_RULE_OPTIONS = ("mode", "load-time", "keep-stamps", "fingerprints")
STREAMING_OPTIONS = ("interval", "max-files", "keep-replaced")


class Given(Namespace):
    """Parsed CLI arguments, with helpers that build configuration and read the input tables."""

    spark: SparkSession

    def connection(self, url: str | None = None) -> ConnectionConfig:
        """Build the JDBC connection config for ``url``, which defaults to ``--url``."""
        properties = json.loads(self.properties.read_text()) if self.properties else {}
        jdbc_options = {name: str(value) for name, value in properties.items()}
        return ConnectionConfig(
            url or self.url, self.table, jdbc_options, self.parallelism, self.journal
        )

    def rules(self) -> MergeRules:
        """Build the merge and timestamp rules for a database load."""
        return MergeRules(
            self.mode, self.load_time, not self.keep_stamps, self.fingerprints
        )

    def feed(self) -> FileStreamConfig:
        """Build the file stream config for the input folder."""
        return FileStreamConfig(
            self.input,
            self.checkpoint,
            self.interval,
            self.max_files,
            self.keep_replaced,
        )

    def any_target(self) -> Target:
        """Resolve ``--stored`` to a database, CSV or partitioned target."""
        if self._needed("stored").startswith("jdbc:"):
            return trip_database_target(self.spark, self.connection(self.stored))
        is_csv = Location(self.spark, self.stored).holds("*.csv")
        return (
            trip_csv_target(self.spark, self.stored)
            if is_csv
            else trip_lake(self.spark, self.stored)
        )

    def stored_trips(self) -> DataFrame:
        """Read ``any_target``, materializing it as Parquet if needed because the rows are used several times."""
        target = self.any_target()
        df = target.read_existing()
        return df if isinstance(target, PartitionedFolder) else materialize(df)

    def csv_trips(self) -> DataFrame:
        """Read the trips in the CSV folder at ``--target``."""
        return trip_csv_target(self.spark, self._needed("target")).read_existing()

    def batches(self) -> DataFrame:
        """Read the original editions of the monthly files."""
        df = MonthlyFiles(self.spark, self._needed("input")).read_all(
            trips.EDITION_SCHEMA
        )
        if df is None:
            raise LoadError(f"{self.input} has no monthly file")
        return df

    def reissues(self) -> DataFrame:
        """Read the republished editions of the monthly files."""
        df = MonthlyFiles(self.spark, self._needed("input")).read_all(
            trips.EDITION_SCHEMA, editions=True
        )
        if df is None:
            raise LoadError(f"{self.input} has no monthly file")
        return df.filter(f"{trips.RECEIVED_AT} IS NOT NULL")

    def zone_lookup(self) -> DataFrame:
        """Read the zone lookup table."""
        return read_zones(self.spark, self._needed("zones"))

    def zone_updates(self) -> DataFrame:
        """Read the corrections to the zone lookup table."""
        return read_zones(self.spark, self._needed("updates"), UPDATE_SCHEMA)

    def _needed(self, option: str) -> str:
        value = getattr(self, option)
        if value is None:
            raise LoadError(f"--{option} is needed: {OPTIONS[option]['help']}")
        return value
