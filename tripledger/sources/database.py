"""A database table that executors read and write over JDBC."""

import hashlib
import itertools
import logging
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tripledger.errors import LoadError, SchemaMismatchError, TargetError
from tripledger.functions.columns import any_of, quote_identifier
from tripledger.operators.conform import cast_columns, select_required_columns
from tripledger.scratch import configured_folder, materialize
from tripledger.session import require_utc, assert_task_utc
from tripledger.sources.dialects import Dialect, get_dialect
from tripledger.sources.journal import JournalEntry, WriteMetadata
from tripledger.sources.statements import TABLE_NAME_PATTERN, StatementBuilder
from tripledger.sources.target import Target
from tripledger.storage import Folder, Location

log = logging.getLogger(__name__)

_JDBC_OPTIONS = {
    "preferTimestampNTZ": "true",
    "fetchsize": "10000",
    "batchsize": "10000",
}
_MAX_WRITE_ATTEMPTS = 3


@dataclass(frozen=True)
class ConnectionConfig:
    """JDBC connection settings for a table.

    Attributes:
        url: the JDBC URL.
        table: the table name, optionally schema-qualified.
        properties: user, password and any other Spark JDBC options.
        parallelism: the number of concurrent connections for reads and writes.
        journal_folder: durable storage for the table's journal; defaults to a folder under ``spark.checkpoint.dir``.
            After an interrupted overwrite it holds the only complete copy, so every run must use the same folder.
        dialect: required only for databases without a built-in dialect.
    """

    url: str = field(repr=False)
    table: str = "TAXI_TRIPDATA"
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    parallelism: int = 8
    journal_folder: Folder | None = None
    dialect: Dialect | None = None

    def __post_init__(self) -> None:
        if not TABLE_NAME_PATTERN.fullmatch(self.table):
            raise ValueError(f"not a plain table name: {self.table!r}")
        if self.parallelism < 1:
            raise ValueError("at least one connection is needed")


class DatabaseTable(Target):
    """A database table with a declared schema. ``publish`` overwrites its data and preserves its definition.

    An overwrite truncates and reloads the table across multiple transactions. The new rows are therefore staged as
    Parquet first, and the journal marks the write as unfinished until all of them are inserted.

    Reads are partitioned by row ID range or, if the database has no row IDs, by ranges of the timestamp column
    ``read_by``, which can use an index or partition pruning. JDBC converts timestamps using the JVM time zone, so
    any JVM that is not in UTC is rejected.
    """

    def __init__(
        self,
        spark: SparkSession,
        connection: ConnectionConfig,
        schema: StructType,
        read_by: str,
    ):
        super().__init__(_journal_folder(spark, connection))
        self.connection = connection
        self.schema = schema
        self._read_by = read_by
        self._dialect = connection.dialect or get_dialect(connection.url)
        self._statements = StatementBuilder(self._dialect, connection.table)
        self._options = {**_JDBC_OPTIONS, **connection.properties}
        require_utc(spark)

    def __str__(self) -> str:
        return f"table {self.connection.table}"

    def catalog(self) -> DataFrame:
        """Return the uppercase ``table_name`` of every table in the same database schema, in ascending order."""
        return (
            self._query(self._statements.tables_in_schema())
            .toDF("table_name")
            .orderBy("table_name")
        )

    def exists(self) -> bool:
        """Return whether the table exists in the database catalog."""
        return self._query(self._statements.lookup()).first() is not None

    def create_if_absent(self) -> bool:
        """Create the table with the declared schema if it does not exist. Return whether it was created."""
        if self.exists():
            return False
        self._execute(self._statements.create(self.schema))
        return True

    def row_count(self) -> int:
        """Return the row count, computed in the database."""
        return int(self._query(self._statements.count()).first()[0])

    def append(
        self, *, stored: DataFrame, added: DataFrame, label: str = "load"
    ) -> None:
        """Insert only the ``added`` rows into a table that already contains the ``stored`` rows.

        Both are still staged, so the table can be reloaded if the job is interrupted or the row count is wrong
        before or after the insert.
        """
        added = materialize(cast_columns(added, self.schema))
        is_consistent = self.journal.unfinished() is None
        entry = self._commit(stored.unionByName(added), label, WriteMetadata())
        expected_count = self._read_staged(entry).count()
        if (
            appended := is_consistent
            and self.row_count() == expected_count - added.count()
        ):
            self._insert(added)
        if not appended or self.row_count() != expected_count:
            self._apply(entry)
        entry.finish()

    def read_for_update(self) -> DataFrame | None:
        """Return the result of ``copy_for_update`` cast to the declared schema. All values must fit its types."""
        df = self.copy_for_update()
        return None if df is None else cast_columns(df, self.schema)

    def copy_for_update(self) -> DataFrame | None:
        """Return a Parquet snapshot of the table in its source types, so the database is scanned only once.

        If an overwrite was interrupted, return its staged rows instead. The next overwrite then supersedes it,
        which avoids reloading the table twice.
        """
        self._version_read = self.journal.version()
        unfinished_entry = self.journal.unfinished()
        if unfinished_entry is not None:
            log.warning(
                "%s is half written; continuing from %s", self, unfinished_entry.folder
            )
            return self._read_staged(unfinished_entry)
        if not self.exists():
            return None
        df = self._read_in_parallel()
        if extra_columns := df.drop(*self.schema.names).columns:
            raise SchemaMismatchError(
                f"{self} has further columns, which an overwrite would empty: {extra_columns}"
            )
        return materialize(select_required_columns(df, self.schema.names))

    def _read_staged(self, entry: JournalEntry) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(entry.staged.literal)

    def _read(self) -> DataFrame:
        return cast_columns(self._read_in_parallel(), self.schema)

    def _read_in_parallel(self) -> DataFrame:
        predicates = (
            self._address_ranges()
            if self._dialect.address_query
            else self._time_ranges()
        )
        return self._scan(self.connection.table, predicates).filter(assert_task_utc())

    def _address_ranges(self) -> list[str]:
        bounds_df = self._query(
            self._statements.first_addresses(self.connection.parallelism)
        ).toDF("first_row", "part")
        return self._statements.address_ranges(
            [row.first_row for row in bounds_df.orderBy("part").collect()[1:]]
        )

    def _time_ranges(self) -> list[str]:
        """Build range predicates from quantiles, since outlier dates decades away would skew equal-width ranges."""
        column_lookup = {
            name.lower(): name for name in self._scan(self.connection.table).columns
        }
        if (time_column := column_lookup.get(self._read_by.lower())) is None:
            raise SchemaMismatchError(f"{self} has no column {self._read_by}")
        daily_df = self._query(self._statements.rows_per_day(time_column)).toDF(
            "day", "rows"
        )
        probabilities = [
            i / self.connection.parallelism for i in range(self.connection.parallelism)
        ]
        quantiles = F.percentile(
            F.unix_date("day"), probabilities, F.col("rows").cast("long")
        )
        (bounds,) = daily_df.agg(
            F.transform(
                quantiles, lambda q: F.date_from_unix_date(F.ceil(q).cast("int"))
            )
        ).first()
        return self._statements.time_ranges(
            time_column, sorted({day.isoformat() for day in (bounds or [])[1:]})
        )

    def _stage(self, rows: DataFrame, folder: Location) -> None:
        cast_columns(rows, self.schema).write.parquet(str(folder))

    def _apply(self, entry: JournalEntry) -> None:
        """Reload the table from the staged rows, retrying on a row count mismatch.

        If an executor is lost just after a task commits, the task is retried and inserts duplicate rows.
        """
        staged_df = self._read_staged(entry)
        expected_count = staged_df.count()
        for _ in range(_MAX_WRITE_ATTEMPTS):
            if not self.create_if_absent():
                self._write(staged_df.limit(0), "overwrite", truncate="true")
            self._insert(staged_df)
            actual_count = self.row_count()
            if actual_count == expected_count:
                return
            log.warning(
                "%s has %d rows in place of %d", self, actual_count, expected_count
            )
        raise TargetError(
            f"{self} did not take exactly the {expected_count} rows staged in {entry.staged}"
        )

    def _insert(self, rows: DataFrame) -> None:
        for batch_df in (
            [rows] if self._dialect.binds_null_text else _split_by_null_strings(rows)
        ):
            self._write(batch_df, "append")

    def _execute(self, statement: str) -> None:
        """Run SQL that Spark's JDBC source cannot express. Assumes an earlier query registered the JDBC driver."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.connection.properties))
        jdbc_connection = java.sql.DriverManager.getConnection(
            self.connection.url, properties
        )
        try:
            jdbc_connection.createStatement().executeUpdate(statement)
        finally:
            jdbc_connection.close()

    def _query(self, sql: str) -> DataFrame:
        return self._scan(f"({sql}) answer")

    def _scan(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        return self.spark.read.jdbc(
            self.connection.url, table, predicates=predicates, properties=self._options
        )

    def _write(self, rows: DataFrame, mode: str, **options: str) -> None:
        properties = {
            **self._options,
            "numPartitions": str(self.connection.parallelism),
            **options,
        }
        rows.filter(assert_task_utc()).write.jdbc(
            self.connection.url, self.connection.table, mode, properties
        )


def _split_by_null_strings(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield one DataFrame per combination of null string columns, with those columns dropped."""
    string_cols = [
        col.name for col in rows.schema if isinstance(col.dataType, StringType)
    ]
    for null_mask in itertools.product([False, True], repeat=len(string_cols)):
        mismatch = any_of(
            f"{quote_identifier(name)} IS {'NOT NULL' if is_null else 'NULL'}"
            for name, is_null in zip(string_cols, null_mask)
        )
        yield rows.filter(~mismatch).drop(*itertools.compress(string_cols, null_mask))


def _journal_folder(spark: SparkSession, connection: ConnectionConfig) -> Location:
    if connection.journal_folder is not None:
        return Location(spark, connection.journal_folder)
    # With a per-application folder, the next application could not detect a partially written table.
    if not (checkpoint_dir := configured_folder(spark)):
        raise LoadError(
            "the table needs a lasting journal; name a folder for it, or set spark.checkpoint.dir"
        )
    database_id = f"{connection.properties.get('user', '')}@{connection.url}"
    digest = hashlib.sha256(database_id.encode()).hexdigest()[:16]
    return (
        Location(spark, checkpoint_dir)
        / f"tripledger-journals/{connection.table.upper()}-{digest}"
    )
