"""Tests for physical plan properties that determine performance at scale."""

import re
from unittest import mock

import pytest

from tests.support import to_multiset, get_physical_plan, session_settings
from tripledger.operators import hot_keys
from tripledger.operators.components import connected_components
from tripledger.queries import (
    audits,
    batches,
    changes,
    csv_target,
    merges,
    predictions,
    zones,
)
from tripledger.queries.tables import Tables
from tripledger.reports.zones import with_zones

# Maximum number of shuffles per query when no input is small enough to broadcast.
EXPECTED_SHUFFLES = {
    batches.trip_key_hash: 0,
    batches.conform_to_target_types: 0,
    batches.sample_by_key: 0,
    audits.stored_hash_audit: 0,
    zones.enrich_with_zones: 0,
    batches.preview_first_rows: 1,
    changes.upsert_change_feed: 1,
    changes.discarded_corrections: 1,
    changes.net_reversals: 1,
    audits.duplicate_key_audit: 1,
    changes.changed_columns_report: 2,
    batches.batch_column_profile: 2,
    csv_target.reconcile_file_and_database: 2,
    merges.align_target_and_batch: 2,
    merges.merge_pairwise: 2,
    changes.load_change_report: 3,
    merges.scd1_upsert: 3,
    merges.merge_insert_only: 3,
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.mark.parametrize("query", EXPECTED_SHUFFLES, ids=lambda query: query.__name__)
def test_plans_limit_shuffles_and_avoid_python_udfs_and_nested_loop_joins(
    spark, small_data, query
):
    plan = get_physical_plan(query(spark, small_data))
    assert len(re.findall(r"\bExchange ", plan)) <= EXPECTED_SHUFFLES[query]
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    ("query", "probes"),
    [
        (merges.align_target_and_batch, 0),
        (merges.merge_pairwise, 0),
        (audits.trips_lost_to_hash_matches, 1),
    ],
)
def test_hot_key_detection_runs_at_most_once_and_never_on_join_output(
    spark, small_data, query, probes
):
    with mock.patch.object(
        hot_keys, "hot_key_condition", wraps=hot_keys.hot_key_condition
    ) as hot_key_spy:
        query(spark, small_data)
    assert hot_key_spy.call_count == probes
    assert not any(
        "Join" in get_physical_plan(call.args[0]) for call in hot_key_spy.call_args_list
    )


def test_connected_components_detects_hubs_from_node_degrees(spark, monkeypatch):
    monkeypatch.delattr(hot_keys, "hot_key_condition")
    edges_df = spark.range(3000).selectExpr(
        "id AS one", "if(id < 2990, 2000, id + 1) AS other"
    )
    assert to_multiset(connected_components(edges_df, "one", "other"), "root") == {
        (0,): 2989,
        (2990,): 10,
    }


def test_merge_prunes_lookup_side_to_key_columns(spark, small_data):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]",
        get_physical_plan(merges.rows_new(spark, small_data)),
    )
    assert sorted(len(columns.split(",")) for columns in scans) == [5, 21]


def test_preview_applies_group_limit_before_shuffle(spark, small_data):
    _, pre_shuffle_plan = get_physical_plan(
        batches.preview_first_rows(spark, small_data)
    ).split("Exchange")
    assert "WindowGroupLimit" in pre_shuffle_plan


@pytest.mark.parametrize(
    "query",
    [
        csv_target.scan_csv_target,
        batches.conform_to_target_types,
        predictions.trip_anomaly_scores,
    ],
)
def test_wide_projection_codegen_stays_under_jit_method_size_limit(
    spark, small_data, query
):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        generated_code = get_physical_plan(query(spark, small_data), "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8000


def test_large_zone_lookup_is_not_broadcast(spark, small_data):
    tables = Tables(spark, small_data)
    unused_zones_df = spark.range(-300_000, -1000).selectExpr(
        "id AS locationid", "'x'", "'y'", "'z'"
    )
    enriched_df = with_zones(
        tables.trip_batches, tables.taxi_zones.union(unused_zones_df)
    )
    assert "Broadcast" not in get_physical_plan(enriched_df)
    assert to_multiset(enriched_df) == to_multiset(
        zones.enrich_with_zones(spark, small_data)
    )
