"""Tests for reading and writing folders of CSV files. The malformed lines are synthetic test data."""

import calendar
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from tests.support import (
    to_multiset,
    read_visible_files,
    create_df,
    session_settings,
    task_figures,
)
from tripledger.errors import SchemaMismatchError, TargetError
from tripledger.operators import csv_lines
from tripledger.sources import joined_file
from tripledger.sources.csv_folder import CsvFolder

ID_NAME_SCHEMA = StructType().add("id", "integer").add("name", "string")
ALL_TYPES_SCHEMA = (
    StructType()
    .add("first", "string")
    .add("small", "integer")
    .add("large", "long")
    .add("real", "double")
    .add("amount", "decimal(10,2)")
    .add("time", "timestamp_ntz")
    .add("last", "string")
)

texts = st.text(st.sampled_from(" ,\"\\\r\n\t#\0'aé🚕\x85\ufeff"), max_size=5)
all_types_rows = st.tuples(
    *(
        st.none() | strategy
        for strategy in (
            texts,
            st.integers(-(2**31), 2**31 - 1),
            st.integers(-(2**63), 2**63 - 1),
            st.floats(),
            st.decimals(Decimal("-99999999.99"), Decimal("99999999.99"), places=2),
            st.datetimes(),
            texts,
        )
    )
)


def as_written(value):
    return (
        value.replace("\r", " ").replace("\n", " ") or None
        if isinstance(value, str)
        else value
    )


def parse(spark, lines, schema):
    lines_df = create_df(spark, [(line,) for line in lines], "line_text string")
    return to_multiset(csv_lines.parse_lines(lines_df, StructType.fromDDL(schema)))


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(all_types_rows, min_size=100, max_size=100))
def test_values_round_trip_through_csv(spark, tmp_path_factory, rows):
    table = CsvFolder(spark, tmp_path_factory.mktemp("csv") / "table", ALL_TYPES_SCHEMA)
    table.publish(create_df(spark, rows, ALL_TYPES_SCHEMA))
    assert to_multiset(table.read()) == to_multiset(
        [tuple(map(as_written, row)) for row in rows]
    )
    assert table.parse_once().damaged_lines == 0


def test_accepts_only_valid_dates(spark):
    years = (1, 4, 100, 400, 1900, 2000, 2023, 2024, 2100, 9996, 9999)
    dates = [
        (year, month, day) for year in years for month in range(14) for day in range(33)
    ]
    valid_dates = [
        (datetime(y, m, d),)
        for y, m, d in dates
        if 1 <= m <= 12 and 1 <= d <= calendar.monthrange(y, m)[1]
    ]
    assert parse(
        spark,
        [f"{y:04}-{m:02}-{d:02}T00:00:00" for y, m, d in dates],
        "time timestamp_ntz",
    ) == to_multiset(valid_dates)


@pytest.mark.parametrize(("kind", "bound"), [("int", 2**31), ("bigint", 2**63)])
def test_accepts_only_integers_in_range(spark, kind, bound):
    offsets = [0, *(sign * 10**power for sign in (1, -1) for power in range(20))]
    numbers = [sign * bound + offset for sign in (1, -1) for offset in offsets]
    lines = [*map(str, numbers), *(f"{number:030}" for number in numbers)]
    assert parse(spark, lines, f"number {kind}") == to_multiset(
        [(n,) for n in numbers if -bound <= n < bound] * 2
    )


def test_parses_quoted_fields_and_drops_malformed_lines(spark):
    valid_cases = {
        '1,"a,b"': "a,b",
        '1,"a\\"b"': 'a"b',
        '1,"a\\\\"': "a\\",
        '1,a"b"': 'a"b"',
        '"1",""': None,
        "1, ": " ",
    }
    malformed_lines = ['1,"a', '1,"a"b', '1,"a""b"', '1,"a\\"', '"1,a', "1,a,b", "1"]
    assert parse(
        spark, [*valid_cases, *malformed_lines], "id int, name string"
    ) == to_multiset([(1, name) for name in valid_cases.values()])


def test_reads_only_top_level_csv_files(spark, tmp_path):
    folder = tmp_path / "a [folder] {x}"
    (folder / "old").mkdir(parents=True)
    (folder / "one + two.csv").write_bytes(b"id,name\r\n1,a\r\n2,b")
    (folder / "headless.csv").write_text("3,c\n")
    (folder / "empty.csv").touch()
    for ignored_file in ("one.csv.bak", "ONE.CSV", "old/one.csv"):
        (folder / ignored_file).write_text("id,name\n9,z\n")
    table = CsvFolder(spark, folder, ID_NAME_SCHEMA)
    expected = [
        (1, "a", "one + two.csv"),
        (2, "b", "one + two.csv"),
        (3, "c", "headless.csv"),
    ]
    assert to_multiset(table.read_with_file_names()) == to_multiset(expected)
    assert table.parse_once().damaged_lines == 0


def test_read_returns_none_without_csv_files(spark, tmp_path):
    assert CsvFolder(spark, tmp_path / "missing", ID_NAME_SCHEMA).read() is None
    (tmp_path / "notes.txt").write_text("1,a\n")
    assert CsvFolder(spark, tmp_path, ID_NAME_SCHEMA).read() is None
    assert CsvFolder(spark, tmp_path, ID_NAME_SCHEMA).read_inferred() is None


def test_treats_hidden_glob_and_partition_style_names_literally(spark, tmp_path):
    expected_files = [
        "a=b.csv",
        "_rows.csv",
        ".rows.csv",
        "_ 100% [x]*.csv",
        "copy_rows.csv",
    ]
    for name in (
        *expected_files,
        "notes_v=2.txt",
        "year=2025/rows.csv",
        "folder.csv/rows.csv",
    ):
        (tmp_path / "year=2024" / name).parent.mkdir(exist_ok=True)
        (tmp_path / "year=2024" / name).write_text("id,name\n1,a\n")
    table = CsvFolder(spark, tmp_path / "year=2024", ID_NAME_SCHEMA)
    assert to_multiset(table.read_with_file_names()) == to_multiset(
        [(1, "a", name) for name in expected_files]
    )


def test_rejects_non_directory_path(spark, tmp_path):
    (tmp_path / "table").write_text("id,name\n1,a\n")
    with pytest.raises(TargetError):
        CsvFolder(spark, tmp_path / "table", ID_NAME_SCHEMA).read()


def test_resolves_columns_from_each_file_header(spark, tmp_path):
    files = {
        "same.csv": "ID,Name\n1,a\n",
        "turned.csv": 'note,"NAME",id\n' + '"x,y",b,2\n' * 50 + "b,2\nx,2,b\n",
        "twice.csv": "id,name,id\n3,c,3\n",
        "headless.csv": "4,d\n",
        "empty.csv": "",
    }
    for name, content in files.items():
        (tmp_path / name).write_text(content)
    table = CsvFolder(spark, tmp_path, ID_NAME_SCHEMA)
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "100",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        headers = table.headers()
        assert (headers.reordered, headers.unusable) == (
            ["turned.csv"],
            ["headless.csv", "twice.csv"],
        )
        assert to_multiset(table.read_by_header(headers)) == {
            (1, "a", "same.csv"): 1,
            (2, "b", "turned.csv"): 50,
        }


def test_preserves_malformed_line_numbers_across_input_splits(spark, tmp_path):
    malformed_lines = {
        2: ("", "blank"),
        150: ("id,name", "header"),
        151: ("1,a,b", "field_count"),
        400: ("x,a", "bad_value"),
    }
    lines = [
        "id,name",
        *(
            (
                malformed_lines[line_no][0]
                if line_no in malformed_lines
                else f"{line_no},abc"
            )
            for line_no in range(2, 401)
        ),
    ]
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    table = CsvFolder(spark, tmp_path, ID_NAME_SCHEMA)
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        expected = [
            (name, line_no, *details)
            for name in ("a.csv", "b.csv")
            for line_no, details in malformed_lines.items()
        ]
        assert to_multiset(table.damaged_lines()) == to_multiset(expected)
        assert table.parse_once().damaged_lines == len(expected)


@pytest.mark.parametrize(
    ("single_file", "rows", "files"), [(True, 20, 1), (True, 0, 1), (False, 20, 4)]
)
def test_writes_header_per_file_and_respects_single_file_option(
    spark, tmp_path, single_file, rows, files
):
    table = CsvFolder(
        spark,
        tmp_path / "table",
        ID_NAME_SCHEMA,
        header={"id": "ID"},
        single_file=single_file,
    )
    table.publish(spark.range(0, rows, 1, 4).selectExpr("id", "'x' AS name"))
    contents = read_visible_files(tmp_path / "table").values()
    assert [content.splitlines()[0] for content in contents] == [b"ID,name"] * files
    assert table.read().count() == rows


def test_infers_column_names_and_types_from_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Id,Amount\n1,2\n")
    (tmp_path / "b.csv").write_text("Id,Amount\n2,2.5\n")
    df = CsvFolder(spark, tmp_path, ID_NAME_SCHEMA).read_inferred()
    assert df.dtypes == [("Id", "int"), ("Amount", "double")]
    assert to_multiset(df) == to_multiset([(1, 2.0), (2, 2.5)])


def test_single_value_widens_inferred_type(spark):
    lines = [
        "1,1,1,2025-01-01T00:00:00Z,1,",
        '"2",3000000000,1e3,,2025-01-01T00:00:00,""',
        "a,b,c",
    ]
    actual = csv_lines.infer_field_types(
        create_df(spark, [(line,) for line in lines], "line_text string"), 6
    )
    expected = [
        ("int", 2),
        ("bigint", 2),
        ("double", 2),
        ("timestamp", 1),
        ("string", 2),
        ("string", 0),
    ]
    assert to_multiset(actual) == to_multiset(
        [(position, *type_info) for position, type_info in enumerate(expected, 1)]
    )


def test_rejects_all_string_schema_because_header_is_ambiguous(spark, tmp_path):
    with pytest.raises(SchemaMismatchError, match="other than text"):
        CsvFolder(spark, tmp_path, ID_NAME_SCHEMA[1:])


def test_rejects_unsupported_data_type(spark):
    with pytest.raises(SchemaMismatchError, match="boolean"):
        parse(spark, [], "paid boolean")


@pytest.mark.parametrize("block_bytes", [4096, 2**20])
def test_writes_single_file_without_shuffling_to_one_partition(
    spark, tmp_path, monkeypatch, block_bytes
):
    monkeypatch.setattr(joined_file, "_BLOCK_BYTES", block_bytes)
    df = (
        spark.range(0, 3000, 1, 6)
        .filter("id >= 500")
        .selectExpr("int(id)", "concat('é,', id) AS name")
    )
    with task_figures(spark) as shuffle_metrics:
        CsvFolder(
            spark, tmp_path / "a [table] 100%", ID_NAME_SCHEMA, single_file=True
        ).publish(df)
    expected_lines = "".join(f'{row_id},"é,{row_id}"\n' for row_id in range(500, 3000))
    assert list(read_visible_files(tmp_path / "a [table] 100%").values()) == [
        f"id,name\n{expected_lines}".encode()
    ]
    assert shuffle_metrics["most_rows_read"] == 0
