"""Schemas and reader for the published zone lookup table and its corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tripledger.operators.conform import cast_columns
from tripledger.storage import Folder, Location

ZONE_ID = "locationid"
ZONE_TEXT_COLUMNS = ("borough", "zone_name", "service_zone")
PUBLISHED_AT = "published_at"

ZONE_SCHEMA = StructType(
    [
        StructField(ZONE_ID, LongType()),
        *(StructField(name, StringType()) for name in ZONE_TEXT_COLUMNS),
    ]
)
UPDATE_SCHEMA = StructType(
    [*ZONE_SCHEMA, StructField(PUBLISHED_AT, TimestampNTZType())]
)


def read_zones(
    spark: SparkSession, path: Folder, schema: StructType = ZONE_SCHEMA
) -> DataFrame:
    """Read zones from Parquet or a CSV file with a header, renaming ``Zone`` to ``zone_name`` if present."""
    source = Location(spark, path).literal
    df = (
        spark.read.csv(source, header=True, escape='"')
        if source.endswith(".csv")
        else spark.read.parquet(source)
    )
    return cast_columns(df.withColumnRenamed("Zone", "zone_name"), schema)
