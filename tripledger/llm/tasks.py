"""Helpers for running NumPy code on DataFrame text columns in size-bounded batches."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripledger.functions.columns import column
from tripledger.llm.arrays import batch_by_size
from tripledger.operators.sizes import estimate_size_bytes
from tripledger.scratch import create_scratch_folder

# Intermediate arrays use tens of times the memory of the input text, plus a fixed overhead per row.
_SLICE_BYTES, _ROW_BYTES = 1 << 19, 64

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3 << 20

# A materialized ID table is broadcast only if it is within both limits.
_MAX_BROADCAST_ROWS = 500_000
_MAX_BROADCAST_BYTES = 16 << 20

_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def to_valid_text(column_name: str) -> Column:
    """Convert the column to valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(column(column_name).cast("string")), F.lit(""))


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only ``id`` and ``text`` so that other input columns cannot conflict with an operator's own."""
    return docs.select(
        column(id_column).alias("id"), to_valid_text(text_column).alias("text")
    )


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices small enough to process at once, without splitting any text."""
    return batch_by_size(pc.binary_length(texts).to_numpy() + _ROW_BYTES, _SLICE_BYTES)


def batched_udf(
    spark: SparkSession, function: Callable[[pa.Array], pa.Array], result: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``function`` to slices of a non-null string or binary column."""
    prepare_session(spark)

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_batch_slices(batch):
                yield function(batch[row_slice])

    return F.arrow_udf(evaluate, result)


def apply_to_groups(
    groups: GroupedData,
    function: Callable[[pa.Table], pa.Table],
    result: str | StructType,
) -> DataFrame:
    """Apply any callable that takes one Arrow table to each group. The caller must bound the group size."""

    def apply(table: pa.Table) -> pa.Table:
        return function(table)

    prepare_session(groups.session)
    return groups.applyInArrow(apply, result)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it is small, to avoid shuffling the texts joined to it."""
    is_small = (
        estimate_size_bytes(df) <= _MAX_BROADCAST_BYTES
        and df.count() <= _MAX_BROADCAST_ROWS
    )
    return F.broadcast(df) if is_small else df


def prepare_session(spark: SparkSession) -> None:
    """Ship this package to the executors and limit the size of Arrow batches sent to Python workers.

    The JVM and the worker hold several copies of each batch, and Spark's 64 MB default brings no benefit here.
    An explicitly configured batch size is not overridden.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors once per application, so they do not need it installed."""
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.write(source_file, source_file.relative_to(package_dir.parent))
    archive_path = (
        create_scratch_folder(spark) / f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    )
    archive_path.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(str(archive_path))
    _contexts_with_package.add(spark.sparkContext)
