"""Spark session setup for the CLI. Library functions use the caller's session instead."""

import re
from collections.abc import Mapping

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tripledger.errors import LoadError
from tripledger.scratch import is_local_mode

_JVM_ZONE = "java_method('java.time.ZoneId', 'systemDefault')"

# Matches the JVM time zone IDs that are aliases of UTC.
_UTC_PATTERN = r"^(Etc/)?(UTC|UCT|GMT([+-]?0|[+-]00:00)?|Greenwich|Universal|Zulu|Z)$"

_UTC_ERROR_HINT = "JDBC would shift clock times outside UTC, so start all of Spark with -Duser.timezone=UTC"

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # JDBC converts timestamps using the JVM time zone, regardless of the session time zone.
    "spark.executorEnv.TZ": "UTC",
    # Partitioned writes rely on adaptive query execution to split a large month into reasonably sized files.
    "spark.sql.adaptive.enabled": "true",
    # Above 2,000 shuffle partitions Spark would only record average block sizes, which hides skewed blocks.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Trips are several times larger in memory than in Parquet, which broadcast size estimates must account for.
    "spark.sql.sources.fileCompressionFactor": "5",
    # The JVM does not JIT-compile methods above this size, so have Spark split the stage's generated code.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # One monthly load compiles more classes than the default cache size of 100, and the next month can reuse them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session in UTC. Master, sizes and ``spark.checkpoint.dir`` come from the cluster."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(overrides or {})})
        .getOrCreate()
    )
    time_zone_class = spark._jvm.java.util.TimeZone
    time_zone_class.setDefault(time_zone_class.getTimeZone("UTC"))
    return spark


def require_utc(spark: SparkSession) -> None:
    """Raise ``LoadError`` unless the driver JVM and the executor JVMs reached by a short probe job all use UTC."""
    time_zones = {spark._jvm.java.time.ZoneId.systemDefault().getId()}
    if not is_local_mode(spark):
        num_tasks = 2 * spark.sparkContext.defaultParallelism
        time_zones |= {
            zone
            for (zone,) in spark.range(0, num_tasks, 1, num_tasks)
            .selectExpr(_JVM_ZONE)
            .distinct()
            .collect()
        }
    if non_utc_zones := sorted(
        zone for zone in time_zones if not re.match(_UTC_PATTERN, zone)
    ):
        raise LoadError(f"Spark runs in {', '.join(non_utc_zones)}; {_UTC_ERROR_HINT}")


def assert_task_utc() -> Column:
    """Return a column that is true if the task's JVM uses UTC and raises otherwise, to check executors added later."""
    return F.when(F.expr(_JVM_ZONE).rlike(_UTC_PATTERN), True).otherwise(
        F.raise_error(_UTC_ERROR_HINT)
    )
