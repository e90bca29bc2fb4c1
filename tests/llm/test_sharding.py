"""Tests that the slot lookup table is balanced and stable, and that shard assignment needs no Python workers."""

from collections import Counter

import pytest

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
)
from tests.support import (
    to_multiset,
    create_df,
    get_physical_plan,
    read_table,
    session_settings,
)
from tripledger.llm import queries
from tripledger.llm.sharding import assign_shards, build_slot_table, write_shards


@pytest.mark.parametrize(
    ("shards", "slots"), [(1, 2), (7, 7), (10, 1009), (64, 65_537)]
)
def test_slot_counts_per_shard_differ_by_at_most_one(shards, slots):
    slot_counts = Counter(build_slot_table(shards, slots))
    assert sorted(slot_counts) == list(range(shards))
    assert (
        slot_counts.total() == slots
        and max(slot_counts.values()) - min(slot_counts.values()) <= 1
    )


@pytest.mark.parametrize("changed", [range(65), set(range(64)) - {17}])
def test_adding_or_removing_shard_reassigns_few_slots(changed):
    num_reassigned = sum(
        old != new for old, new in zip(build_slot_table(64), build_slot_table(changed))
    )
    assert num_reassigned < 1.5 * 65_537 / 64


@pytest.mark.parametrize(
    ("shards", "slots"), [(4, 1000), (0, 7), (8, 7), (4, 2**31 - 1)]
)
def test_rejects_invalid_shard_or_slot_counts(shards, slots):
    with pytest.raises(ValueError):
        build_slot_table(shards, slots)


def test_assigns_shards_by_broadcast_join_with_slot_table(spark):
    sharded_df = assign_shards(spark.range(20_000), ["id"], 10, slots=1009)
    slot_table = build_slot_table(10, 1009)
    plan = get_physical_plan(sharded_df)
    assert "BroadcastHashJoin" in plan and not any(
        keyword in plan for keyword in ("Python", "Arrow", "RDD", "partitioning")
    )
    assert all(
        slot_table[slot] == shard
        for slot, shard in to_multiset(sharded_df, "slot", "shard")
    )
    assert all(
        1800 < row_count < 2200
        for row_count in to_multiset(sharded_df, "shard").values()
    )


def test_edge_case_rows_round_trip_through_shards(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (None, None),
        (3, "one"),
        (99, "long " * 500_000),
    ]
    written_df = write_shards(
        with_conflicting_columns(create_df(spark, rows, DOCUMENT_SCHEMA)),
        tmp_path / "out[1]",
        ["doc_id"],
        4,
    )
    assert to_multiset(written_df, "doc_id", "text") == Counter(rows)
    assert len(to_multiset(written_df, "doc_id", "shard")) == len(
        to_multiset(written_df, "doc_id")
    )
    assert written_df.columns.count("shard") == 1 and set(
        to_multiset(written_df, "odd.name")
    ) == {("odd.name",)}
    assert (
        write_shards(documents(spark, []), tmp_path / "none", ["doc_id"], 4).count()
        == 0
    )


def test_hot_key_shard_is_written_by_multiple_tasks(spark, tmp_path):
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id", "sha2(string(id), 256) AS text"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"}
    ):
        written_df = write_shards(skewed_df, tmp_path / "out", ["doc_id"], 16)
    assert (
        written_df.filter("doc_id = 0").select("_metadata.file_path").distinct().count()
        >= 4
    )


def test_query_returns_every_document(spark, small_data):
    expected_rows = read_table(small_data, "documents")
    assert to_multiset(
        queries.sharded_documents(spark, small_data).drop("slot", "shard")
    ) == to_multiset(expected_rows)
