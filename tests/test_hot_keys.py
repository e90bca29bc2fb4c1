"""Tests that results stay correct and partitions stay balanced when one key has a third of all rows."""

import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, create_df, get_physical_plan, session_settings
from tripledger.operators import hot_keys, merge
from tripledger.operators.keyed import count_by, join_on_key, window_by
from tripledger.operators.versions import get_latest_versions

KEY = ["shelf", "item"]
NUM_TASKS = 12


@pytest.fixture(autouse=True)
def no_help_from_spark(spark):
    """Disable automatic broadcast joins and AQE so that only the library handles skew."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(NUM_TASKS),
    }
    with session_settings(spark, settings):
        yield


def stock(spark, is_hot="id % 3 = 0", amount="id"):
    """Build a DataFrame with a few rows per regular key and a hot key that contains a null."""
    return spark.range(0, 24_000, 1, 8).selectExpr(
        f"if({is_hot}, NULL, id DIV 4) AS shelf",
        f"if({is_hot}, 'a', 'b') AS item",
        "id % 2 AS day",
        f"{amount} AS amount",
    )


@pytest.fixture(params=["id", "0"], ids=["different rows", "copies"])
def skewed(spark, request):
    return stock(spark, amount=request.param)


def assert_equal_and_balanced(result_df, expected_df):
    with_partition_ids = result_df.withColumn("task", F.spark_partition_id()).toArrow()
    assert to_multiset(with_partition_ids.drop_columns("task")) == to_multiset(
        expected_df
    )
    assert (
        max(to_multiset(with_partition_ids, "task").values())
        < with_partition_ids.num_rows / 5
    )


def test_hot_key_condition_matches_only_hot_key(spark, skewed):
    assert to_multiset(
        skewed.filter(hot_keys.hot_key_condition(skewed, KEY)), *KEY
    ) == {(None, "a"): 8000}
    assert hot_keys.hot_key_condition(stock(spark, is_hot="id < 0"), KEY) is None
    assert hot_keys.hot_key_condition(skewed.limit(0), KEY) is None


def test_key_aggregates_match_window_aggregates(skewed):
    aggregates = {"rows": F.count("*"), "last_day": F.max("day")}
    expected_df = skewed.withColumns(
        {name: agg.over(window_by(skewed, KEY)) for name, agg in aggregates.items()}
    )
    assert_equal_and_balanced(
        hot_keys.with_key_aggregates(skewed, KEY, aggregates), expected_df
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("listed", ["shelf < 3000", "shelf < 3000 OR shelf IS NULL"])
def test_join_lookup_matches_regular_join(spark, how, listed):
    df = stock(spark)
    lookup_df = count_by(df.filter(listed), KEY, "rows")
    assert_equal_and_balanced(
        hot_keys.join_lookup(df, lookup_df, KEY, how),
        join_on_key(df, lookup_df, KEY, how),
    )


def test_join_lookup_with_different_key_types_is_correct_and_balanced(spark):
    df = stock(spark).fillna({"shelf": -1})
    lookup_df = create_df(spark, [(-1, "a")], "shelf int, item string")
    assert_equal_and_balanced(
        hot_keys.join_lookup(df, lookup_df, KEY, "left_semi"), df.filter("item = 'a'")
    )


def test_hot_key_detection_is_deterministic(spark):
    borderline_df = spark.range(0, 24_000, 1, 8).selectExpr("id % 24 AS shelf")
    assert (
        len(
            {
                str(hot_keys.hot_key_condition(borderline_df, ["shelf"]))
                for _ in range(2)
            }
        )
        == 1
    )


def test_repartitions_by_key_only_when_not_skewed(spark, skewed):
    def count_days_per_key(df):
        daily_counts_df = count_by(
            hot_keys.repartition_unless_skewed(df, KEY), [*KEY, "day"], "rows"
        )
        return count_by(daily_counts_df, KEY, "days")

    assert (
        get_physical_plan(count_days_per_key(stock(spark, is_hot="id < 0"))).count(
            "Exchange"
        )
        == 1
    )
    assert_equal_and_balanced(hot_keys.repartition_unless_skewed(skewed, KEY), skewed)


def test_merges_distribute_hot_key_across_partitions(spark, skewed):
    batch_df = (
        stock(spark, is_hot="id < 0")
        .filter("shelf < 100")
        .withColumn("amount", F.col("amount").cast("long"))
    )
    target_df = skewed.withColumn("amount", F.col("amount").cast("long"))
    expected_df = target_df.filter("shelf >= 100 OR shelf IS NULL").unionByName(
        batch_df
    )
    assert_equal_and_balanced(
        merge.upsert(target=target_df, batch=batch_df, key=KEY), expected_df
    )
    assert_equal_and_balanced(
        get_latest_versions(skewed, KEY, ["day"]), skewed.filter("day = 1")
    )


def test_small_lookup_is_broadcast_without_hot_key_detection(spark, monkeypatch):
    monkeypatch.delattr(hot_keys, "hot_key_condition")
    lookup_df = create_df(spark, [(1, "a")], "shelf bigint, item string")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1KB"}):
        assert "BroadcastHashJoin" in get_physical_plan(
            hot_keys.join_lookup(stock(spark), lookup_df, KEY, "left_anti")
        )
