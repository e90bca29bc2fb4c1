"""Size estimates and session settings that are available without running a Spark job."""

from pyspark.sql import DataFrame


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate Spark uses for join planning, as shown by ``explain("cost")``."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def will_be_broadcast(df: DataFrame) -> bool:
    """Whether the table is within ``spark.sql.autoBroadcastJoinThreshold``; such a join has no shuffle."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )
