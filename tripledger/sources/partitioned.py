"""Partitioned Parquet tables where a write modifies only the partitions present in its data."""

import math
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple, Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tripledger.errors import TargetError
from tripledger.functions.columns import json_literal
from tripledger.functions.keys import key_digest
from tripledger.operators.conform import cast_columns
from tripledger.operators.hot_keys import ShufflePartitioning
from tripledger.operators.sieve import KeyBloomFilter, find_sparse_periods
from tripledger.operators.sizes import get_shuffle_partitions
from tripledger.operators.versions import get_latest_versions
from tripledger.sources.constants import create_empty_df
from tripledger.sources.folders import FolderTarget
from tripledger.sources.journal import JournalEntry, WriteMetadata
from tripledger.sources.retention import RetentionPolicy
from tripledger.storage import Folder, Location

# Caps the number of output files for a small partition, regardless of how many tasks have rows for it.
_SALT_BUCKETS = 8

# An upsert uses the default number of shuffle partitions, adjusted to keep rows per task within these bounds.
_MIN_ROWS_PER_TASK = 20_000
_MAX_ROWS_PER_TASK = 4_000_000

_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

# Flag column that ranks incoming rows above stored rows when included in an upsert's precedence.
INCOMING = "_incoming"


class UpsertStats(NamedTuple):
    """Incoming and previously stored row counts for each partition rewritten by an upsert."""

    incoming: Counter[str]
    stored: Counter[str]


class UpsertScope(NamedTuple):
    """The keys a batch may affect: all keys in its partitions, or only Bloom filter matches in ``sparse`` ones."""

    touched: UpsertStats
    sparse: Collection[str]
    sieve: KeyBloomFilter | None
    placement: ShufflePartitioning
    """The shuffle partitioning that distributes the in-scope stored and incoming rows into evenly sized files."""
    version: int
    """The table version at which the stored rows were counted."""


class RollbackResult(NamedTuple):
    """The label and source files of a rolled-back upsert, and the rows in its partitions before the rollback."""

    label: str
    sources: Sequence[str]
    rows: DataFrame


class PartitionedFolder(FolderTarget):
    """A table with dynamic partition overwrite: ``publish`` replaces only the partitions present in the data.

    ``partition`` computes a row's partition value as a non-empty string, and ``name`` is the partition column name.
    The expression must depend only on the table's key, so that all versions of a key are in the same partition,
    and its cardinality must be low enough for one folder per value.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: Folder,
        schema: StructType,
        name: str,
        partition: Column,
    ):
        super().__init__(spark, folder)
        self.schema = schema
        self._name = name
        self._partition = partition.alias(name)
        self._retention: RetentionPolicy | None = None

    def keeping_replaced(self, num_writes: int | None) -> Self:
        """Retain files this job subsequently writes and replaces for ``num_writes`` writes, or indefinitely if None."""
        self._retention = None if num_writes is None else RetentionPolicy(num_writes)
        return self

    def partitions(self) -> set[str]:
        """Return the partition values that have a subfolder."""
        return set(self._subfolders(self.folder))

    def read_partitions(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default) without listing files in any others."""
        return self._scan(partitions).drop(self._name)

    def count_incoming(self, df: DataFrame) -> Counter[str]:
        """Count the rows of ``df`` per table partition."""
        return Counter(dict(df.groupBy(self._partition).count().collect()))

    def count_stored(self, partitions: Collection[str] | None = None) -> Counter[str]:
        """Count the stored rows in each given partition (all by default). Only Parquet footers are read."""
        return Counter(
            dict(self._scan(partitions).groupBy(self._name).count().collect())
        )

    def publish(
        self,
        df: DataFrame,
        label: str = "load",
        metadata: WriteMetadata = WriteMetadata(),
    ) -> None:
        """Write ``df``, rebalancing it so that small partitions produce few files and large ones are split."""
        salt = (F.spark_partition_id() % _SALT_BUCKETS).alias("_lane")
        salted_df = cast_columns(df, self.schema).select("*", self._partition, salt)
        self._publish_placed(
            salted_df.hint("rebalance", self._name, "_lane"), label, metadata
        )

    def reach_of(
        self,
        batch: DataFrame,
        key: Sequence[str],
        max_task_rows: int = _MAX_ROWS_PER_TASK,
    ) -> UpsertScope:
        """Plan an upsert whose shuffle size scales with the batch rather than with the affected partitions."""
        self.recover()
        batch = cast_columns(batch, self.schema)
        incoming = self.count_incoming(batch)
        stored = self.count_stored(incoming)
        sizes, bloom_filter = incoming + stored, None
        if sparse_counts := find_sparse_periods(stored=stored, incoming=incoming):
            bloom_filter = KeyBloomFilter(
                batch.filter(self._partition.isin(list(sparse_counts))),
                key,
                sparse_counts.total(),
            )
            for name, row_count in sparse_counts.items():
                sizes[name] = 2 * row_count + int(
                    stored[name] * bloom_filter.stray_share
                )
        partitioning = self._placement(
            key, sizes, get_shuffle_partitions(batch), max_task_rows
        )
        return UpsertScope(
            UpsertStats(incoming, stored),
            sparse_counts,
            bloom_filter,
            partitioning,
            self._version_read,
        )

    def read_reached(self, scope: UpsertScope) -> DataFrame:
        """Read all currently stored rows for the keys in ``scope``."""
        dense_df = self.read_partitions(scope.touched.incoming.keys() - scope.sparse)
        return (
            dense_df.unionByName(scope.sieve.caught(self.read_partitions(scope.sparse)))
            if scope.sparse
            else dense_df
        )

    def publish_reached(
        self, scope: UpsertScope, df: DataFrame, label: str, metadata: WriteMetadata
    ) -> None:
        """Replace the rows in ``scope`` with ``df``. Other rows in those partitions are copied without a shuffle."""
        unchanged_dfs = {
            subfolder: scope.sieve.passed(
                self._scan_folder(self.folder, [name]).drop(self._name)
            )
            for name, subfolder in self._subfolders(self.folder).items()
            if name in scope.sparse
        }
        self._version_read = scope.version
        self._publish_placed(df, label, metadata, unchanged_dfs)

    def upsert(
        self,
        batch: DataFrame,
        key: Sequence[str],
        label: str = "load",
        precedence: Sequence[str] = (INCOMING,),
        sources: Collection[str] = (),
        scope: UpsertScope | None = None,
    ) -> UpsertStats:
        """Upsert the batch, keeping each key's highest-ranked stored or incoming rows by the ``precedence`` columns.

        A single shuffle both co-locates rows by key and determines the output file layout. ``sources`` lists the
        batch's input files and is recorded in the journal. ``scope`` is the batch's precomputed scope, if available.
        """
        scope = scope or self.reach_of(batch, key)
        stored_df = self.read_reached(scope).withColumn(INCOMING, F.lit(False))
        versions_df = stored_df.unionByName(
            cast_columns(batch, self.schema).withColumn(INCOMING, F.lit(True))
        )
        metadata = WriteMetadata(
            sorted(sources),
            {name: scope.touched.stored[name] for name in scope.touched.incoming},
        )
        self.publish_reached(
            scope,
            get_latest_versions(versions_df, key, precedence, scope.placement),
            label,
            metadata,
        )
        return scope.touched

    def changed_since(self, version: int) -> set[str] | None:
        """Return the partitions rewritten after ``version``, or None if the journal cannot determine them."""
        newer_entries = [
            entry
            for entry in self.journal.entries()
            if entry.number > version and entry.is_committed()
        ]
        rewritten = [entry.notes().rows_before for entry in newer_entries]
        return (
            None
            if None in rewritten or version > self.journal.version()
            else set().union(*rewritten)
        )

    def undo(self) -> RollbackResult | None:
        """Roll back the last write if it was an upsert, restoring the replaced rows from the journal.

        The rollback is itself a journaled write: if interrupted, the next call completes it and returns None.
        """
        self.recover()
        self._begin_read()
        entry = self.journal.last_committed()
        metadata = entry.notes() if entry else WriteMetadata()
        if not metadata.rows_before:
            return None
        previous_df = self._scan_folder(entry.replaced)
        if previous_df.count() != sum(metadata.rows_before.values()):
            raise TargetError(
                f"{entry.replaced} no longer holds all the rows that the load replaced"
            )
        new_partitions = [
            name for name, row_count in metadata.rows_before.items() if row_count == 0
        ]
        self.publish(
            previous_df,
            f"undo-{entry.label}",
            WriteMetadata(dropped=new_partitions, undoes=entry.number),
        )
        return RollbackResult(
            entry.label,
            metadata.sources,
            self._scan_folder(self.journal.last_committed().replaced),
        )

    def _publish_placed(
        self,
        df: DataFrame,
        label: str,
        metadata: WriteMetadata,
        unchanged_dfs: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.recover()
        with self._staging(label, metadata) as entry:
            self._stage(df, entry.staged)
            # Write each partition separately to avoid the sort that a partitioned write would require.
            for subfolder, unchanged_df in (unchanged_dfs or {}).items():
                unchanged_df.write.options(**_NO_SUCCESS_MARKER_OPTIONS).parquet(
                    str(entry.staged / subfolder), mode="append"
                )
        subfolders = self._subfolders(entry.staged).values() if self._retention else ()
        staged_files = {name: (entry.staged / name).file_names() for name in subfolders}
        self._apply(entry)
        entry.finish()
        if self._retention:
            self._retention.after_write(staged_files, entry.replaced)

    def _placement(
        self,
        key: Sequence[str],
        sizes: Counter[str],
        default_tasks: int,
        max_task_rows: int,
    ) -> ShufflePartitioning:
        """Give partitions consecutive offset ranges, hash keys into them, and split the offsets evenly across tasks."""
        rows_per_task = min(
            max(math.ceil(sizes.total() / default_tasks), _MIN_ROWS_PER_TASK),
            max_task_rows,
        )
        # Spark map lookups are linear scans, so put the largest partitions first.
        sorted_sizes = dict(sizes.most_common())
        starts = accumulate(sorted_sizes.values(), initial=0)
        ranges = {
            name: {"start": start, "rows": size}
            for (name, size), start in zip(sorted_sizes.items(), starts)
        }
        offset_range = json_literal(
            ranges, "map<string, struct<start: bigint, rows: bigint>>"
        )[self._partition]
        # A partition missing from the counts was never read, so overwriting it would lose its stored rows.
        nondeterminism_error = F.raise_error(
            "the batch does not give the same rows each time it is read"
        )
        offset = F.coalesce(
            offset_range["start"] + F.pmod(key_digest(key), offset_range["rows"]),
            nondeterminism_error,
        )
        return ShufflePartitioning(
            max(math.ceil(sizes.total() / rows_per_task), 1),
            (offset / rows_per_task).cast("int"),
        )

    def _read(self) -> DataFrame:
        return self.read_partitions()

    def _scan(self, partitions: Collection[str] | None) -> DataFrame:
        self._begin_read()
        if self.exists() and not self.folder.holds(f"{self._name}=*"):
            raise TargetError(f"{self} is not partitioned by {self._name}")
        return self._scan_folder(self.folder, partitions)

    def _scan_folder(
        self, folder: Location, partitions: Collection[str] | None = None
    ) -> DataFrame:
        schema = StructType([*self.schema, StructField(self._name, StringType())])
        subfolders = self._subfolders(folder)
        selected_subfolders = [
            name
            for value, name in subfolders.items()
            if partitions is None or value in partitions
        ]
        if not selected_subfolders:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", str(folder))
        return reader.parquet(
            *(f"{folder.literal}/{name}" for name in selected_subfolders)
        )

    def _stage(self, df: DataFrame, folder: Location) -> None:
        cast_columns(df, self.schema).select("*", self._partition).write.partitionBy(
            self._name
        ).parquet(str(folder))

    def _apply(self, entry: JournalEntry) -> None:
        staged, replaced = entry.staged, entry.replaced
        if dropped_partitions := entry.notes().dropped:
            for name in filter(
                None, map(self._subfolders(self.folder).get, dropped_partitions)
            ):
                (self.folder / name).move_to(replaced / name)
        for name in self._subfolders(staged).values():
            self._swap(
                self.folder / name, staged=staged / name, replaced=replaced / name
            )

    def _subfolders(self, folder: Location) -> dict[str, str]:
        prefix = f"{self._name}="
        return {
            unquote(name.removeprefix(prefix)): name
            for name in folder.names()
            if name.startswith(prefix)
        }


class AppendOnlyFolder(PartitionedFolder):
    """A partitioned table whose ``publish`` appends files without modifying existing ones.

    Spark's built-in append mode would also commit orphaned files from a previously crashed attempt.
    """

    def upsert(self, *args: object, **kwargs: object) -> UpsertStats:
        """Raise ``TargetError``, since an upsert would have to replace existing files."""
        raise TargetError(f"{self} can only be appended to")

    def _swap(
        self, destination: Location, *, staged: Location, replaced: Location
    ) -> None:
        for name in staged.names():
            (staged / name).move_to(destination / name)
