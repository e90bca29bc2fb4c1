"""Configure and start streaming queries that write micro-batches to target tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripledger.sources.monthly import MonthlyFiles
from tripledger.storage import Folder


@dataclass(frozen=True)
class FileStreamConfig:
    """Configuration for a streaming job that reads monthly files from an input folder.

    Each file must appear atomically under its final name and is read only once.

    Attributes:
        input_folder: folder to monitor for new files.
        checkpoint_folder: checkpoint location on durable, shared storage, used to resume after a restart.
        interval: processing-time trigger interval, such as "5 minutes". If unset, the job processes all
            available files and stops.
        max_files_per_batch: maximum number of Parquet files per micro-batch.
        keep_replaced: number of writes for which the journal retains files that the running job wrote and later
            replaced. By default they are retained indefinitely.
    """

    input_folder: Folder
    checkpoint_folder: Folder
    interval: str | None = None
    max_files_per_batch: int | None = None
    keep_replaced: int | None = None

    def trips(self, spark: SparkSession) -> DataFrame:
        """Return a stream of trips with ``batch_month`` and ``source_file``. Fails if a file is missing a column."""
        return MonthlyFiles(spark, self.input_folder).stream(self.max_files_per_batch)

    def start(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, str], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch`` with each micro-batch of ``stream_df`` and its label.

        After a restart, the last micro-batch may be replayed with the same rows and label.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            write_batch(batch_df, f"stream-{query_id}-{batch_id}")

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(process_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", str(self.checkpoint_folder))
            .trigger(**trigger)
            .start()
        )
