"""Shared scratch storage that is accessible to all executors and survives executor loss."""

import re
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tripledger.errors import LoadError
from tripledger.storage import Location

_SETTING = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where tasks share one machine and one JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def configured_folder(spark: SparkSession) -> str | None:
    """What the session has in ``spark.checkpoint.dir``, if anything."""
    return spark.conf.get(_SETTING, None)


def get_shared_folder(spark: SparkSession) -> Location:
    """The folder that the cluster names in ``spark.checkpoint.dir``. Only local mode can do without."""
    folder = configured_folder(spark) or spark.sparkContext.getCheckpointDir()
    if not folder and not is_local_mode(spark):
        raise LoadError(f"set {_SETTING} to a folder that all executors can reach")
    return Location(spark, folder or Path(tempfile.gettempdir()).as_uri())


def create_scratch_folder(spark: SparkSession) -> Location:
    """Create an empty subfolder of the shared folder that exists for the lifetime of the application."""
    return get_shared_folder(spark).make_temporary_folder(
        f"tripledger-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame, folder: Location | None = None) -> DataFrame:
    """Write the rows to Parquet in the shared folder and read them back, so they are computed only once.

    This keeps a random sample stable and truncates lineage in loops. Unlike a cache it survives executor loss,
    and unlike ``checkpoint()`` it gives Spark accurate size statistics for join planning.
    The data exists for the lifetime of the application, or of ``folder`` if given, which must be empty.
    """
    location = (folder or create_scratch_folder(rows.sparkSession)) / "rows"
    rows.write.parquet(str(location))
    return rows.sparkSession.read.schema(rows.schema).parquet(location.literal)
