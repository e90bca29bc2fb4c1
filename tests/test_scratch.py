"""Tests that scratch storage uses the shared locations configured for the cluster."""

import pytest

from tests.support import to_multiset, session_settings
from tripledger import scratch
from tripledger.errors import LoadError
from tripledger.queries import workspace
from tripledger.storage import Location


def test_materialize_evaluates_once_and_writes_to_shared_folder(spark):
    materialized_df = scratch.materialize(
        spark.range(100).selectExpr("id", "unix_micros(current_timestamp()) AS moment")
    )
    assert to_multiset(materialized_df.filter("id >= 0")) == to_multiset(
        materialized_df
    )
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_cluster_requires_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(scratch, "_SETTING", "spark.setting.that.is.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "local-cluster[2,1,1024]")
    with pytest.raises(LoadError, match="all executors can reach"):
        scratch.get_shared_folder(spark)


def test_existing_folder_is_never_marked_for_deletion(spark, tmp_path):
    (tmp_path / "kept").mkdir()
    with pytest.raises(OSError, match="new folder"):
        Location(spark, tmp_path).make_temporary_folder("kept")


def test_cluster_workspace_requires_database_reachable_by_executors(
    spark, empty, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(LoadError, match="jdbcUrl"):
        workspace.Workspace(spark, empty).empty_database()
    with session_settings(spark, {workspace.DATABASE_URL_SETTING: "jdbc:derby:trials"}):
        first_db, second_db = (
            workspace.Workspace(spark, empty).empty_database() for _ in range(2)
        )
    assert first_db.url == second_db.url == "jdbc:derby:trials"
    assert first_db.table != second_db.table
