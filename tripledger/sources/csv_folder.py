"""A table stored as a folder of CSV files with headers. Subfolders and files with other extensions are ignored."""

import uuid
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from tripledger.errors import SchemaMismatchError, TargetError
from tripledger.functions import csv_syntax
from tripledger.functions.columns import column
from tripledger.operators import csv_lines
from tripledger.operators.conform import cast_columns, select_required_columns
from tripledger.operators.csv_lines import FILE_NAME, LINE_NO, LINE_TEXT, WELL_FORMED
from tripledger.scratch import materialize, create_scratch_folder
from tripledger.sources.constants import create_empty_df
from tripledger.sources.folders import FolderTarget
from tripledger.sources.joined_file import concatenate_files
from tripledger.sources.journal import JournalEntry
from tripledger.sources.retention import RetentionPolicy
from tripledger.storage import Folder, Location

ColumnLayout = tuple[str | None, ...]

# Spark skips files with these name prefixes, even when their paths are passed explicitly.
_HIDDEN_PREFIXES = (".", "_")


class ParseResult(NamedTuple):
    """A folder's parsed rows (None if it has no CSV files) and its malformed line count."""

    rows: DataFrame | None
    damaged_lines: int = 0
    reordered_files: Sequence[str] = ()
    """Files whose header has reordered or extra columns."""


class HeaderLayouts(NamedTuple):
    """A folder's files grouped by header layout. Fields that are not in the schema are None in a layout."""

    layouts: dict[ColumnLayout, list[str]]
    reordered: list[str]
    unusable: list[str]
    """Non-empty files whose first line does not name each column exactly once."""


class CsvFolder(FolderTarget):
    """A target backed by the well-formed lines of all ``*.csv`` files in a folder.

    ``header`` maps column names to the header names to write. ``single_file`` writes exactly one file: in parallel
    on a mounted file system, and from a single task on other stores, which allow only one writer per file.
    ``retention`` keeps snapshots written under that policy from accumulating in the journal.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: Folder,
        schema: StructType,
        *,
        header: Mapping[str, str] | None = None,
        single_file: bool = False,
        retention: RetentionPolicy | None = None,
    ):
        if all(isinstance(field.dataType, StringType) for field in schema):
            raise SchemaMismatchError(
                "a CSV target needs a column other than text, by which rows differ from headers"
            )
        super().__init__(spark, folder)
        self.schema = schema
        self._header = header or {}
        self._single_file = single_file
        self._retention = retention

    def exists(self) -> bool:
        """Return whether the folder contains a CSV file."""
        self._require_folder()
        return bool(self._file_names())

    def read_with_file_names(self) -> DataFrame | None:
        """Like ``read``, but append each row's ``file_name`` as the last column."""
        self._begin_read()
        if not self.exists():
            return None
        return _decode_file_names(
            csv_lines.parse_lines(self._lines(), self.schema, keep=[FILE_NAME])
        )

    def read_inferred(self) -> DataFrame | None:
        """Read the files with Spark's permissive CSV reader, using header names and schema inference.

        Intended for exploring unknown files. It takes an extra pass and shifts timestamps that have an offset.
        """
        self._begin_read()
        if not self.exists():
            return None
        paths = [
            path
            for paths in self._readable_paths(self._file_names()).values()
            for path in paths
        ]
        return self._reader().csv(paths, header=True, inferSchema=True)

    def parse_once(self, scratch_folder: Location | None = None) -> ParseResult:
        """Parse the files and materialize the rows as Parquet for reuse, as parsing is a load's most expensive step.

        Fields are mapped by position, and files whose header has a different layout are listed in the result. Every
        unparseable line counts as malformed, except a header on a file's first line. The Parquet copy exists for the
        lifetime of the application, unless an empty ``scratch_folder`` is given for it.
        """
        self._begin_read()
        if not self.exists():
            return ParseResult(None)
        numbered_df = self._numbered_within_splits()
        is_malformed = ~F.col(WELL_FORMED)
        parsed_df = csv_lines.parse_lines_permissive(
            numbered_df, self.schema, keep=numbered_df.columns
        )
        lines_df = materialize(
            parsed_df.withColumn(LINE_TEXT, F.when(is_malformed, F.col(LINE_TEXT))),
            scratch_folder,
        )
        file_stats_df = lines_df.groupBy(FILE_NAME).agg(
            F.count_if(is_malformed).alias("unsound"), _first_line()
        )
        has_header = (
            csv_syntax.is_header(F.col(LINE_TEXT), self.schema)
            .eqNullSafe(True)
            .cast("long")
        )
        file_stats = _decode_file_names(
            file_stats_df.withColumn("damaged", F.col("unsound") - has_header)
        ).collect()
        reordered_files = self._by_layout(
            {row[FILE_NAME]: row[LINE_TEXT] or "" for row in file_stats}
        ).reordered
        valid_df = select_required_columns(
            lines_df.filter(WELL_FORMED), self.schema.names
        )
        return ParseResult(
            valid_df, sum(row["damaged"] for row in file_stats), reordered_files
        )

    def headers(self) -> HeaderLayouts:
        """Detect each file's column layout from its first line. Only the first split of each file is scanned."""
        self._begin_read()
        first_lines_df = (
            self._numbered_within_splits()
            .filter("split_start = 0")
            .groupBy(FILE_NAME)
            .agg(_first_line())
        )
        return self._by_layout(dict(_decode_file_names(first_lines_df).collect()))

    def read_by_header(self, headers: HeaderLayouts) -> DataFrame:
        """Read the usable files in ``headers``, mapping fields by header name and adding ``file_name``."""
        return _decode_file_names(
            self._parse_by_header(headers).filter(WELL_FORMED).drop(WELL_FORMED)
        )

    def parse_once_by_header(
        self, scratch_folder: Location | None = None
    ) -> ParseResult:
        """Like ``parse_once``, but map fields by each file's header. An unusable header raises ``TargetError``."""
        headers = self.headers()
        if headers.unusable:
            raise TargetError(
                f"{self} has files whose header does not name each column once: {headers.unusable}"
            )
        if not self.exists():
            return ParseResult(None)
        lines_df = materialize(self._parse_by_header(headers), scratch_folder)
        malformed_count = lines_df.filter(~F.col(WELL_FORMED)).count() - sum(
            map(len, headers.layouts.values())
        )
        return ParseResult(
            select_required_columns(lines_df.filter(WELL_FORMED), self.schema.names),
            malformed_count,
            headers.reordered,
        )

    def damaged_lines(self) -> DataFrame:
        """Return the malformed lines after line 1, with their file name, line number and failure reason.

        A file's splits are read in parallel. Well-formed lines are only counted per split, and a malformed line's
        number is its position within its split plus the line count of the file's preceding splits.
        """
        self._begin_read()
        is_well_formed = csv_syntax.is_well_formed(F.col(LINE_TEXT), self.schema)
        malformed_line = F.when(~is_well_formed, F.struct("place", LINE_TEXT)).alias(
            "unsound"
        )
        line_counts_df = materialize(
            self._numbered_within_splits()
            .groupBy(FILE_NAME, "split_start", malformed_line)
            .agg(F.min("place").alias("first_place"), F.count("*").alias("lines"))
        )
        cumulative_lines = F.sum("lines").over(
            Window.partitionBy(FILE_NAME).orderBy("split_start")
        )
        line_offsets_df = (
            line_counts_df.groupBy(FILE_NAME, "split_start")
            .agg(
                F.min("first_place").alias("first_place"), F.sum("lines").alias("lines")
            )
            .select(
                FILE_NAME,
                "split_start",
                (cumulative_lines - F.col("lines") - F.col("first_place")).alias(
                    "shift"
                ),
            )
        )
        malformed_df = (
            line_counts_df.filter(F.col("unsound").isNotNull())
            .select(FILE_NAME, "split_start", "unsound.*")
            .join(line_offsets_df, [FILE_NAME, "split_start"])
            .withColumn(LINE_NO, F.col("place") + F.col("shift") + 1)
        )
        return _decode_file_names(csv_lines.damaged_lines(malformed_df, self.schema))

    def _read(self) -> DataFrame:
        return csv_lines.parse_lines(self._lines(), self.schema)

    def _stage(self, df: DataFrame, folder: Location) -> None:
        output_df = cast_columns(df, self.schema).select(
            *map(self._written, self.schema)
        )
        if self._single_file and folder.mounted_path:
            _write_single_file(output_df, folder)
        else:
            _write(output_df.repartition(1) if self._single_file else output_df, folder)
        if self._retention:
            self._retention.after_staging(folder)

    def _complete(self, entry: JournalEntry) -> None:
        super()._complete(entry)
        if self._retention:
            self._retention.after_snapshot(entry, self.journal)

    def _written(self, field: StructField) -> Column:
        value = column(field.name)
        if isinstance(field.dataType, StringType):
            value = csv_syntax.sanitize_text(value)
        elif isinstance(field.dataType, TimestampNTZType):
            value = csv_syntax.validate_timestamp(value)
        return value.alias(self._header.get(field.name, field.name))

    def _by_layout(self, first_lines: Mapping[str, str]) -> HeaderLayouts:
        canonical_names = {name.lower(): name for name in self.schema.names}
        headers = HeaderLayouts(defaultdict(list), [], [])
        for file_name, line in sorted(first_lines.items()):
            layout = tuple(
                map(canonical_names.get, csv_syntax.parse_header(line) or ())
            )
            if sorted(filter(None, layout)) != sorted(self.schema.names):
                headers.unusable.append(file_name)
                continue
            headers.layouts[layout].append(file_name)
            if layout != tuple(self.schema.names):
                headers.reordered.append(file_name)
        return headers

    def _parse_by_header(self, headers: HeaderLayouts) -> DataFrame:
        """Parse every line, including headers, into a row, using one scan per layout."""
        layout_dfs = []
        for layout, file_names in (
            headers.layouts or {tuple(self.schema.names): []}
        ).items():
            fields = [
                (
                    self.schema[name]
                    if name
                    else StructField(f"_other_{position}", StringType())
                )
                for position, name in enumerate(layout)
            ]
            parsed_df = csv_lines.parse_lines_permissive(
                self._lines(file_names), StructType(fields), keep=[FILE_NAME]
            )
            layout_dfs.append(
                select_required_columns(
                    parsed_df, [*self.schema.names, FILE_NAME, WELL_FORMED]
                )
            )
        return reduce(DataFrame.union, layout_dfs)

    def _file_names(self) -> list[str]:
        return self.folder.file_names("*.csv")

    def _readable_paths(self, file_names: Sequence[str]) -> dict[str, list[str]]:
        """Return paths grouped by the prefix added to their file names. Hidden files are read from prefixed copies."""
        paths_by_prefix = {
            "": [
                (self.folder / name).literal
                for name in file_names
                if not name.startswith(_HIDDEN_PREFIXES)
            ]
        }
        if hidden_files := [
            name for name in file_names if name.startswith(_HIDDEN_PREFIXES)
        ]:
            scratch_folder = create_scratch_folder(self.spark)
            for name in hidden_files:
                (self.folder / name).copy_to(scratch_folder / f"copy{name}")
            paths_by_prefix["copy"] = [scratch_folder.literal]
        return {prefix: paths for prefix, paths in paths_by_prefix.items() if paths}

    def _reader(self) -> DataFrameReader:
        return self.spark.read.options(
            ignoreCorruptFiles=False, ignoreMissingFiles=False
        )

    def _lines(self, file_names: Sequence[str] | None = None) -> DataFrame:
        """Read the lines of the given files, or all by default. Lines end in LF or CRLF; any other CR is preserved."""
        raw_line = F.col("value")
        line = F.when(
            raw_line.endswith("\r"), F.substring(raw_line, 1, F.length(raw_line) - 1)
        ).otherwise(raw_line)
        scan_dfs = [
            self._reader()
            .text(paths, lineSep="\n")
            .select(
                line.alias(LINE_TEXT),
                F.substr(F.col("_metadata.file_name"), F.lit(len(prefix) + 1)).alias(
                    FILE_NAME
                ),
                F.col("_metadata.file_block_start").alias("split_start"),
            )
            for prefix, paths in self._readable_paths(
                self._file_names() if file_names is None else file_names
            ).items()
        ]
        if not scan_dfs:
            return create_empty_df(
                self.spark,
                StructType.fromDDL(
                    f"{LINE_TEXT} string, {FILE_NAME} string, split_start long"
                ),
            )
        return reduce(DataFrame.union, scan_dfs)

    def _numbered_within_splits(self) -> DataFrame:
        """Read lines with a ``place`` index, consecutive within a split because one task reads it sequentially."""
        return self._lines().withColumn("place", F.monotonically_increasing_id())


def _write(df: DataFrame, folder: Location, *, header: bool = True) -> None:
    df.write.options(**csv_syntax.WRITER_OPTIONS).csv(str(folder), header=header)


def _write_single_file(df: DataFrame, folder: Location) -> None:
    """Write the header and each partition as separate part files, then concatenate them into one file."""
    with folder.working_folder() as temp_dir:
        _write(df.limit(0), temp_dir / "header")
        _write(df, temp_dir / "lines", header=False)
        parts = [
            temp_dir / subdir / name
            for subdir in ("header", "lines")
            for name in (temp_dir / subdir).file_names("part-*")
        ]
        concatenate_files(parts, folder / f"part-00000-{uuid.uuid4()}.csv")


def _first_line() -> Column:
    return F.min_by(LINE_TEXT, F.when(F.col("split_start") == 0, F.col("place"))).alias(
        LINE_TEXT
    )


def _decode_file_names(df: DataFrame) -> DataFrame:
    """URL-decode the file names reported by Spark, preserving plus signs, which Spark leaves unencoded."""
    return df.withColumn(
        FILE_NAME, F.url_decode(F.replace(FILE_NAME, F.lit("+"), F.lit("%2B")))
    )
