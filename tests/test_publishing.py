"""Tests that folder targets lose no data when a write is interrupted at any step."""

from collections import Counter
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import (
    Stopped,
    to_multiset,
    read_visible_files,
    create_df,
    fail_after_calls,
)
from tripledger.errors import TargetError
from tripledger.scratch import materialize
from tripledger.sources.csv_folder import CsvFolder
from tripledger.sources.folders import ParquetFolder
from tripledger.sources.partitioned import AppendOnlyFolder, PartitionedFolder
from tripledger.storage import Location

SCHEMA = StructType().add("name", "string").add("stock", "integer")
OLD_ROWS = [("apple", 1), ("bean", 2), ("corn", 3)]
NEW_ROWS = [("almond", 4), ("beet", 5), ("date", 6)]
EXPECTED_ROWS_BY_KIND = {
    "csv": NEW_ROWS,
    "parquet": NEW_ROWS,
    "partitioned": [*NEW_ROWS, ("corn", 3)],
    "append_only": OLD_ROWS + NEW_ROWS,
}


def open_table(spark, kind, folder):
    if kind == "csv":
        return CsvFolder(spark, folder, SCHEMA)
    if kind == "parquet":
        return ParquetFolder(spark, folder)
    table_cls = PartitionedFolder if kind == "partitioned" else AppendOnlyFolder
    return table_cls(spark, folder, SCHEMA, "initial", F.substring("name", 1, 1))


def create_populated_table(spark, kind, folder):
    table = open_table(spark, kind, folder)
    table.publish(create_df(spark, OLD_ROWS, SCHEMA))
    return table


@pytest.mark.parametrize("kind", ["csv", "parquet", "partitioned"])
def test_table_can_be_overwritten_from_its_own_rows(spark, tmp_path, kind):
    table = create_populated_table(spark, kind, tmp_path / "table")
    files_before = read_visible_files(tmp_path / "table")
    table.publish(
        table.read_for_update().withColumn("stock", -F.col("stock")), label="negate"
    )
    assert to_multiset(table.read()) == to_multiset(
        [(name, -stock) for name, stock in OLD_ROWS]
    )
    assert (
        read_visible_files(tmp_path / "table.journal/00000002-negate/replaced")
        == files_before
    )


@pytest.mark.parametrize("kind", EXPECTED_ROWS_BY_KIND)
def test_task_failure_leaves_table_unchanged(spark, tmp_path, kind):
    table = create_populated_table(spark, kind, tmp_path / "table")
    files_before = read_visible_files(tmp_path / "table")
    failing_df = spark.range(0, 100, 1, 4).selectExpr(
        "'a' AS name", "if(id < 99, 1, raise_error('no disk')) AS stock"
    )
    with pytest.raises(Exception, match="no disk"):
        table.publish(failing_df, label="failing")
    assert read_visible_files(tmp_path / "table") == files_before
    assert table.journal.last_committed().label != "failing"
    assert to_multiset(
        open_table(spark, kind, tmp_path / "table").read_for_update()
    ) == to_multiset(OLD_ROWS)


@pytest.mark.parametrize("kind", EXPECTED_ROWS_BY_KIND)
def test_next_writer_recovers_from_crash_at_any_rename(spark, tmp_path, kind):
    for rename_index in count():
        folder = tmp_path / f"table-{rename_index}"
        table = create_populated_table(spark, kind, folder)
        try:
            with fail_after_calls(Location, "move_to", rename_index):
                table.publish(create_df(spark, NEW_ROWS, SCHEMA))
        except Stopped:
            reopened_table = open_table(spark, kind, folder)
            with pytest.raises(TargetError, match="half written"):
                reopened_table.read()
            assert to_multiset(reopened_table.read_for_update()) == to_multiset(
                EXPECTED_ROWS_BY_KIND[kind]
            )
        else:
            assert to_multiset(table.read()) == to_multiset(EXPECTED_ROWS_BY_KIND[kind])
            break
    assert rename_index >= 2


def test_blind_write_completes_interrupted_write_first(spark, tmp_path):
    table = create_populated_table(spark, "partitioned", tmp_path / "table")
    with pytest.raises(Stopped), fail_after_calls(Location, "move_to", 1):
        table.publish(create_df(spark, NEW_ROWS, SCHEMA))
    table.publish(create_df(spark, [("egg", 7)], SCHEMA))
    assert to_multiset(table.read()) == to_multiset(
        [*EXPECTED_ROWS_BY_KIND["partitioned"], ("egg", 7)]
    )


@pytest.mark.parametrize("kind", EXPECTED_ROWS_BY_KIND)
def test_stale_writer_fails_instead_of_overwriting_concurrent_write(
    spark, tmp_path, kind
):
    stale_writer = create_populated_table(spark, kind, tmp_path / "table")
    stale_df = materialize(stale_writer.read_for_update())
    open_table(spark, kind, tmp_path / "table").publish(
        create_df(spark, NEW_ROWS, SCHEMA)
    )
    with pytest.raises(TargetError, match="another job"):
        stale_writer.publish(stale_df)
    assert to_multiset(stale_writer.read()) == to_multiset(EXPECTED_ROWS_BY_KIND[kind])


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = create_populated_table(spark, "partitioned", tmp_path / "a [table]")
    table.upsert(create_df(spark, [("banana", 7), (":x", 8)], SCHEMA), ["name"])
    unaffected_files = read_visible_files(tmp_path / "a [table]/initial=a")
    batch_df = create_df(spark, [("bean", None), (":y", 9)], SCHEMA)
    assert len(table.read_partitions(table.count_incoming(batch_df)).inputFiles()) == 2
    table.upsert(batch_df, ["name"])
    assert to_multiset(table.read()) == to_multiset(
        [("apple", 1), ("bean", None), ("banana", 7), ("corn", 3), (":x", 8), (":y", 9)]
    )
    assert read_visible_files(tmp_path / "a [table]/initial=a") == unaffected_files
    assert table.count_stored() == {"a": 1, "b": 2, "c": 1, ":": 2}


@pytest.mark.parametrize(
    "name",
    ["concat('a', id)", "if(id % 3 = 0, 'apple', concat('a', id))"],
    ids=["even", "hot"],
)
def test_upsert_splits_large_partition_evenly_and_writes_small_one_to_single_file(
    spark, tmp_path, name
):
    table = create_populated_table(spark, "partitioned", tmp_path / "table")
    name_expr = f"if(id % 4000 = 0, concat('z', id), {name}) AS name"
    partition_counts = table.upsert(
        spark.range(0, 200_000, 1, 8).selectExpr(name_expr, "0 AS stock"), ["name"]
    )
    assert partition_counts == ({"a": 199_950, "z": 50}, {"a": 1})
    rows_per_file = [
        pq.read_metadata(file).num_rows
        for file in (tmp_path / "table/initial=a").glob("*.parquet")
    ]
    assert sum(rows_per_file) == 199_950 + ("apple" not in name)
    assert max(rows_per_file) < 27_000
    assert len(read_visible_files(tmp_path / "table/initial=z")) == 1


def test_nondeterministic_batch_cannot_overwrite_uncounted_partition(
    spark, tmp_path, monkeypatch
):
    table = create_populated_table(spark, "partitioned", tmp_path / "table")
    monkeypatch.setattr(table, "count_incoming", lambda batch: Counter(a=1))
    with pytest.raises(Exception, match="same rows each time"):
        table.upsert(create_df(spark, NEW_ROWS, SCHEMA), ["name"])
    assert to_multiset(table.read()) == to_multiset(OLD_ROWS)


def test_append_only_table_rejects_upsert(spark, tmp_path):
    with pytest.raises(TargetError, match="only be appended"):
        open_table(spark, "append_only", tmp_path / "table").upsert(
            create_df(spark, NEW_ROWS, SCHEMA), ["name"]
        )


def test_unpartitioned_folder_is_not_treated_as_empty_partitioned_table(
    spark, tmp_path
):
    create_populated_table(spark, "parquet", tmp_path / "table")
    with pytest.raises(TargetError, match="not partitioned"):
        open_table(spark, "partitioned", tmp_path / "table").upsert(
            create_df(spark, NEW_ROWS, SCHEMA), ["name"]
        )


def test_publish_rejects_path_traversal_in_label(spark, tmp_path):
    with pytest.raises(ValueError, match="label"):
        ParquetFolder(spark, tmp_path / "table").publish(
            create_df(spark, NEW_ROWS, SCHEMA), label="x/../../elsewhere"
        )
