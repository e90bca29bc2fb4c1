"""Tests for the merge operators, using a generic schema unrelated to trips."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import to_multiset, create_df, get_physical_plan, session_settings
from tripledger.errors import DuplicateKeyError, SchemaMismatchError
from tripledger.operators import merge

SCHEMA = "shelf int, item string, stock int"
KEY = ["shelf", "item"]
MERGE_OPERATIONS = [
    merge.upsert,
    merge.insert_only,
    merge.merge_pairwise,
    merge.upsert_unambiguous,
]

table_strategy = st.lists(
    st.tuples(
        st.sampled_from([None, 0, 1]),
        st.sampled_from([None, "", "a"]),
        st.sampled_from([None, 1, 2]),
    ),
    max_size=10,
)
hypothesis_settings = settings(
    max_examples=12, deadline=None, derandomize=True, database=None
)


def find_key_matches(row, candidates):
    return [candidate for candidate in candidates if candidate[:2] == row[:2]]


def find_unmatched_rows(rows, candidates):
    return [row for row in rows if not find_key_matches(row, candidates)]


def run_merge(spark, operation, target, batch):
    return to_multiset(
        operation(
            target=create_df(spark, target, SCHEMA),
            batch=create_df(spark, batch, SCHEMA),
            key=KEY,
        )
    )


@hypothesis_settings
@given(table_strategy, table_strategy)
def test_merges_match_reference_implementations(spark, target, batch):
    new_rows = find_unmatched_rows(batch, target)
    unique_key_rows = [row for row in batch if len(find_key_matches(row, batch)) == 1]
    fanout_rows = [
        row for row in target for _ in find_key_matches(row, batch) or [None]
    ]
    assert run_merge(spark, merge.upsert, target, batch) == to_multiset(
        find_unmatched_rows(target, batch) + batch
    )
    assert run_merge(spark, merge.insert_only, target, batch) == to_multiset(
        target + new_rows
    )
    assert run_merge(spark, merge.merge_pairwise, target, batch) == to_multiset(
        fanout_rows + new_rows
    )
    assert run_merge(spark, merge.upsert_unambiguous, target, batch) == to_multiset(
        find_unmatched_rows(target, unique_key_rows) + unique_key_rows
    )


@hypothesis_settings
@given(table_strategy, table_strategy)
def test_union_of_retained_and_matched_rows_equals_target(spark, target, batch):
    combined = run_merge(spark, merge.retained_rows, target, batch) + run_merge(
        spark, merge.matched_rows, target, batch
    )
    assert combined == to_multiset(target)


@hypothesis_settings
@given(table_strategy, table_strategy)
def test_upsert_and_insert_only_are_idempotent(spark, target, batch):
    for operation in (merge.upsert, merge.insert_only):
        first_result = run_merge(spark, operation, target, batch)
        assert (
            run_merge(spark, operation, list(first_result.elements()), batch)
            == first_result
        )


@hypothesis_settings
@given(table_strategy, table_strategy)
def test_align_by_key_matches_full_outer_join(spark, target, batch):
    expected = [
        *(
            (*row[:2], "both", row[2], batch_row[2])
            for row in target
            for batch_row in find_key_matches(row, batch)
        ),
        *(
            (*row[:2], "target", row[2], None)
            for row in find_unmatched_rows(target, batch)
        ),
        *(
            (*row[:2], "batch", None, row[2])
            for row in find_unmatched_rows(batch, target)
        ),
    ]
    batch_df = create_df(spark, batch, SCHEMA).withColumnRenamed("stock", "delivered")
    assert to_multiset(
        merge.align_by_key(
            target=create_df(spark, target, SCHEMA), batch=batch_df, key=KEY
        )
    ) == to_multiset(expected)


@hypothesis_settings
@given(table_strategy, st.lists(table_strategy, max_size=3))
def test_upsert_in_order_matches_sequential_upserts(spark, target, batches):
    expected = target
    for batch in batches:
        expected = find_unmatched_rows(expected, batch) + batch
    versions_df = create_df(
        spark,
        [(*row, day) for day, batch in enumerate(batches) for row in batch],
        f"{SCHEMA}, day int",
    )
    result_df = merge.upsert_in_order(
        target=create_df(spark, target, SCHEMA),
        batch=versions_df,
        key=KEY,
        version=["day"],
    )
    assert to_multiset(result_df) == to_multiset(expected)


@pytest.mark.parametrize("operation", MERGE_OPERATIONS)
def test_unaffected_periods_bypass_merge(spark, operation):
    target_df = spark.range(30).selectExpr(
        "int(id % 3) AS shelf", "string(id % 5) AS item", "int(id) AS stock"
    )
    merge_kwargs = {
        "target": target_df,
        "batch": create_df(spark, [(1, "1", 0), (1, None, 0)], SCHEMA),
        "key": KEY,
    }
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = merge.merge_affected_periods(
            operation, **merge_kwargs, period=F.col("shelf")
        )
        assert "Range" in get_physical_plan(result_df).partition("Exchange")[0]
    assert to_multiset(result_df) == to_multiset(operation(**merge_kwargs))


def test_large_target_is_filtered_by_small_batch_keys_before_shuffle(spark):
    target_df = spark.range(100_000).selectExpr(
        "int(nullif(id, 0)) AS shelf", "string(id) AS item", "0 AS stock"
    )
    batch_df = create_df(spark, [(None, "0", 1), (5, "5", 1), (5, "6", 1)], SCHEMA)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1KB"}):
        result_df = merge.find_new_rows(target=target_df, batch=batch_df, key=KEY)
        assert (
            "BroadcastHashJoin"
            in get_physical_plan(result_df).rpartition("Exchange hashpartitioning")[0]
        )
        assert to_multiset(result_df) == to_multiset([(5, "6", 1)])


def test_reloaded_duplicate_keys_fan_out_in_pairwise_merge_but_not_upsert(spark):
    rows = [(1, "a", 5), (1, "a", -5)]
    assert run_merge(spark, merge.upsert, rows, rows) == to_multiset(rows)
    assert run_merge(spark, merge.merge_pairwise, rows, rows) == to_multiset(rows * 2)


@pytest.mark.parametrize("matches", [499, 500, 4097, 20_000])
def test_pairwise_merge_emits_one_row_per_match_regardless_of_skew(spark, matches):
    target = [(1, "a", 1), (1, "a", 2), (2, "b", 3)]
    result = run_merge(spark, merge.merge_pairwise, target, [(1, "a", 9)] * matches)
    assert result == Counter({target[0]: matches, target[1]: matches, target[2]: 1})


@pytest.mark.parametrize("operation", MERGE_OPERATIONS)
def test_merge_without_target_returns_batch(spark, operation):
    rows = [(1, "a", 1), (None, None, None)]
    assert to_multiset(
        operation(target=None, batch=create_df(spark, rows, SCHEMA), key=KEY)
    ) == to_multiset(rows)


def test_upsert_ignores_column_order_and_case(spark):
    batch_df = create_df(spark, [(9, "a", 1)], "STOCK int, Item string, SHELF int")
    result_df = merge.upsert(
        target=create_df(spark, [(1, "a", 1), (2, "b", 2)], SCHEMA),
        batch=batch_df,
        key=KEY,
    )
    assert to_multiset(result_df) == to_multiset([(1, "a", 9), (2, "b", 2)])


@pytest.mark.parametrize("operation", MERGE_OPERATIONS)
def test_supports_dots_and_spaces_in_column_names(spark, operation):
    df = create_df(spark, [(1, 2)], "`a.b` int, `c d` int")
    assert to_multiset(operation(target=df, batch=df, key=["a.b"])) == to_multiset(
        [(1, 2)]
    )


@pytest.mark.parametrize("operation", MERGE_OPERATIONS)
@pytest.mark.parametrize(
    "schema",
    [
        "shelf int, item string",
        f"{SCHEMA}, note string",
        "shelf int, item string, stock double",
    ],
)
def test_rejects_schema_mismatch(spark, operation, schema):
    with pytest.raises(SchemaMismatchError):
        operation(
            target=create_df(spark, [], SCHEMA),
            batch=create_df(spark, [], schema),
            key=KEY,
        )


def test_rejects_unknown_key_column_or_empty_key(spark):
    df = create_df(spark, [], SCHEMA)
    with pytest.raises(SchemaMismatchError, match="aisle"):
        merge.upsert(target=df, batch=df, key=["aisle"])
    with pytest.raises(ValueError, match="at least one"):
        merge.upsert(target=df, batch=df, key=[])


def test_detects_duplicate_keys_containing_nulls(spark):
    df = create_df(spark, [(None, "a", 1), (None, "a", 1), (1, "a", 1)], SCHEMA)
    assert to_multiset(merge.find_ambiguous_rows(df, KEY)) == to_multiset(
        [(None, "a", 1)] * 2
    )
    with pytest.raises(DuplicateKeyError, match="shelf=None, item=a"):
        merge.require_unique_keys(df, KEY)
    merge.require_unique_keys(df.filter(F.col("shelf") == 1), KEY)
