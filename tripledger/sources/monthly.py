"""Batch and streaming reads of the monthly trip files in the input folder.

A monthly file is named like ``yellow_tripdata_2025-01.parquet``. A republished version appends its UTC arrival
time: ``yellow_tripdata_2025-01_20250318T064012.parquet``. Either may be a folder of Parquet part files.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tripledger import trips
from tripledger.errors import SchemaMismatchError
from tripledger.functions.columns import any_of
from tripledger.functions.times import wall_clock_literal
from tripledger.operators.conform import cast_columns, select_required_columns
from tripledger.storage import Folder, Location

_PREFIX, _SUFFIX = "yellow_tripdata_", ".parquet"
_MONTH_PATTERN = r"\d{4}-(?:0[1-9]|1[0-2])"
_FILE_NAME_PATTERN = rf"{_PREFIX}({_MONTH_PATTERN})(?:_(\d{{8}}T\d{{6}}(?:\.\d{{6}})?))?{re.escape(_SUFFIX)}"
_SOURCE_PATH_PATTERN = f"/({_FILE_NAME_PATTERN}(?:/[^/]+)?)$"

# Column holding the path of a streamed row's Parquet file, relative to the input folder.
SOURCE_FILE = "source_file"

# Sentinel values that a stream reads for columns missing from a file. They never occur in real meter data.
_MISSING_COLUMN_SENTINELS = {
    "bigint": "-9223372036854775783L",
    "double": "-1.2345678987654321E308",
    "string": "'[this file has no such column]'",
    "timestamp_ntz": "TIMESTAMP_NTZ '0001-02-03 04:05:06.070809'",
}


@dataclass(frozen=True)
class Delivery:
    """A monthly input file: either the original or a republished version that arrived at ``received_at``."""

    month: str
    received_at: datetime | None = None

    def __post_init__(self) -> None:
        valid_month(self.month)

    @property
    def file_name(self) -> str:
        """The file name within the input folder."""
        timestamp_suffix = (
            "_" + re.sub("[-:]", "", self.received_at.isoformat())
            if self.received_at
            else ""
        )
        return f"{_PREFIX}{self.month}{timestamp_suffix}{_SUFFIX}"


class MonthlyFiles:
    """A reader for the monthly trip files in a folder."""

    def __init__(self, spark: SparkSession, folder: Folder):
        self.spark = spark
        self.folder = Location(spark, folder)

    def deliveries(self) -> list[Delivery]:
        """List the files that match the naming pattern, sorted by month and arrival time."""
        matches = filter(
            None,
            (re.fullmatch(_FILE_NAME_PATTERN, name) for name in self.folder.names()),
        )
        deliveries = (
            Delivery(match[1], match[2] and datetime.fromisoformat(match[2]))
            for match in matches
        )
        return sorted(
            deliveries,
            key=lambda delivery: (delivery.month, delivery.received_at or datetime.min),
        )

    def read(self, month: str) -> DataFrame | None:
        """Read the trip columns of a month's file without casting, or return None if the file does not exist.

        Raises if the file is unreadable or is missing a trip column.
        """
        delivery = Delivery(month)
        return (
            self._read(delivery)
            if (self.folder / delivery.file_name).exists()
            else None
        )

    def read_all(
        self, schema: StructType, *, editions: bool = False
    ) -> DataFrame | None:
        """Read all months with a ``batch_month`` column added, or return None if there are no files.

        To handle schema drift, each file is read with its own schema and then cast to ``schema``.
        If ``editions`` is set, republished files are included and a ``received_at`` column is added.
        """
        dfs = []
        for delivery in self.deliveries():
            if editions or delivery.received_at is None:
                lineage_columns = {trips.BATCH_MONTH: F.lit(delivery.month)}
                if editions:
                    lineage_columns[trips.RECEIVED_AT] = wall_clock_literal(
                        delivery.received_at
                    )
                dfs.append(
                    cast_columns(self._read(delivery), schema).withColumns(
                        lineage_columns
                    )
                )
        return reduce(DataFrame.unionByName, dfs) if dfs else None

    def stream(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """Stream the monthly files using the declared file schema, adding ``batch_month`` and ``source_file``.

        A row from a file that is missing a trip column fails the micro-batch. Missing columns are detected with
        sentinel defaults, since Spark's usual null would be indistinguishable from a value corrected to null.
        """
        defaults = {
            field.name: _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]
            for field in trips.FILE_SCHEMA
        }
        fields = [
            StructField(
                field.name,
                field.dataType,
                metadata={"EXISTS_DEFAULT": defaults[field.name]},
            )
            for field in trips.FILE_SCHEMA
        ]
        reader = self.spark.readStream.schema(StructType(fields))
        if max_files_per_trigger is not None:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        # By default Spark ignores files over a week older than the newest one, which could skip late-arriving files.
        raw_df = reader.option("maxFileAge", "36500d").parquet(
            f"{self.folder.literal}/{_PREFIX}{'[0-9]' * 4}-{{0[1-9],1[0-2]}}{_SUFFIX}"
        )
        checks = {name: f"{name} <=> {sentinel}" for name, sentinel in defaults.items()}
        missing = F.expr(
            "concat_ws(', ', "
            + ", ".join(f"if({checks[name]}, '{name}', NULL)" for name in checks)
            + ")"
        )
        error_message = F.format_string(
            "%s: missing columns: %s", "_metadata.file_path", missing
        )
        validated_df = raw_df.filter(
            F.when(any_of(checks.values()), F.raise_error(error_message)).otherwise(
                True
            )
        )
        source_file, month = (
            F.regexp_extract("_metadata.file_path", _SOURCE_PATH_PATTERN, group)
            for group in (1, 2)
        )
        # The no-op coalesce strips column metadata, so the sentinel defaults do not leak into output files.
        trip_columns = (F.expr(f"coalesce({name}) AS {name}") for name in trips.COLUMNS)
        return validated_df.select(
            *trip_columns,
            month.alias(trips.BATCH_MONTH),
            source_file.alias(SOURCE_FILE),
        )

    def _read(self, delivery: Delivery) -> DataFrame:
        path = self.folder / delivery.file_name
        try:
            return select_required_columns(
                self.spark.read.parquet(path.literal), trips.COLUMNS
            )
        except SchemaMismatchError as exc:
            raise SchemaMismatchError(f"{path}: {exc}") from None


def list_source_files(df: DataFrame) -> list[str]:
    """List the monthly Parquet files that ``df`` reads, in the same format as the ``source_file`` column."""
    return [
        match[1]
        for path in df.inputFiles()
        if (match := re.search(_SOURCE_PATH_PATTERN, path))
    ]


def month_of_source(source_file: str) -> str:
    """Extract the month from a source file name."""
    return re.match(_FILE_NAME_PATTERN, source_file)[1]


def current_month() -> str:
    """Return the current month in the local time zone as ``yyyy-MM``."""
    return f"{date.today():%Y-%m}"


def month_range(start_month: str, end_month: str) -> Iterator[str]:
    """Yield the months from ``start_month`` to ``end_month``, inclusive."""
    for month_index in range(
        _parse_month_index(start_month), _parse_month_index(end_month) + 1
    ):
        yield f"{month_index // 12:04d}-{month_index % 12 + 1:02d}"


def valid_month(text: str) -> str:
    """Return ``text`` if it is a valid ``yyyy-MM`` month, otherwise raise ``ValueError``."""
    if not re.fullmatch(_MONTH_PATTERN, text):
        raise ValueError(f"a month is written yyyy-MM, not {text!r}")
    return text


def _parse_month_index(text: str) -> int:
    year, month = map(int, valid_month(text).split("-"))
    return year * 12 + month - 1
