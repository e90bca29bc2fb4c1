"""Streaming job that matches reversals to their original fares.

A fare can arrive any time before or after its reversal, so all fares must be retained indefinitely. To avoid
unbounded growth of the state store, they are appended to a Parquet table instead. A fare and its reversal have
the same pickup time, so each micro-batch only reads the partitions for its own pickup months.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tripledger import trips
from tripledger.functions.amounts import finite_or_null
from tripledger.operators.hot_keys import join_lookup
from tripledger.operators.keyed import distinct_keys, group_by
from tripledger.sources.partitioned import PartitionedFolder
from tripledger.sources.trip_targets import month_partitioned_table
from tripledger.storage import Folder
from tripledger.streaming.runner import FileStreamConfig

_MATCH_KEY = (*trips.KEY_COLUMNS, "reversed_fare")
_MATCH_FIELDS = (
    *(trips.FILE_SCHEMA[name] for name in trips.KEY_COLUMNS),
    StructField("reversed_fare", DoubleType()),
)
_FARE_MONTH_FIELD = StructField("fare_month", StringType())
_REVERSAL_MONTH_FIELD = StructField("reversal_month", StringType())


def reversals_table(spark: SparkSession, folder: Folder) -> PartitionedFolder:
    """Return the output table of ``start_reversal_matching``."""
    return month_partitioned_table(
        spark,
        folder,
        StructType([*_MATCH_FIELDS, _REVERSAL_MONTH_FIELD, _FARE_MONTH_FIELD]),
    )


def start_reversal_matching(
    spark: SparkSession,
    stream_config: FileStreamConfig,
    output_folder: Folder,
    fares_folder: Folder,
) -> StreamingQuery:
    """Start a query that records each reversal with its fare's earliest batch month, or null while unmatched.

    Both month columns are aggregated with ``min``, so replaying a micro-batch does not change the output.
    """
    output_table = reversals_table(spark, output_folder).keeping_replaced(
        stream_config.keep_replaced
    )
    fares_table = month_partitioned_table(
        spark,
        fares_folder,
        StructType([*_MATCH_FIELDS, _FARE_MONTH_FIELD]),
        append_only=True,
    )
    fare_amount = finite_or_null(F.col("fare_amount"))
    batch_month = F.col(trips.BATCH_MONTH)
    stream_df = (
        stream_config.trips(spark)
        .filter(fare_amount != 0)
        .select(
            *trips.KEY_COLUMNS,
            F.abs(fare_amount).alias("reversed_fare"),
            F.when(fare_amount < 0, batch_month).alias("reversal_month"),
            F.when(fare_amount > 0, batch_month).alias("fare_month"),
        )
    )

    def match_reversals(batch_df: DataFrame, label: str) -> None:
        output_table.recover()
        months = output_table.count_incoming(batch_df)
        fares_table.publish(batch_df.filter(F.col("fare_month").isNotNull()), label)
        reversals_df = output_table.read_partitions(months).unionByName(
            batch_df.filter(F.col("reversal_month").isNotNull())
        )
        matched_df = join_lookup(
            fares_table.read_partitions(months),
            distinct_keys(reversals_df, _MATCH_KEY),
            _MATCH_KEY,
            "left_semi",
        )
        grouped = group_by(
            reversals_df.unionByName(matched_df, allowMissingColumns=True), _MATCH_KEY
        )
        output_table.publish(
            grouped.agg(
                *(F.min(name).alias(name) for name in ("reversal_month", "fare_month"))
            ),
            label,
        )

    return stream_config.start(stream_df, match_reversals)
