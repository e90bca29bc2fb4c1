"""Tests that Bloom filtering keeps target rows that cannot match a batch out of the shuffle."""

import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, session_settings, task_figures
from tripledger.operators import merge, sieve

KEY = ["shelf", "item"]


@pytest.mark.parametrize(
    ("max_words", "most_caught"),
    [(2**21, 2600), (1, 20_000)],
    ids=["roomy", "overfull"],
)
def test_bloom_filter_has_no_false_negatives_and_never_splits_a_key(
    spark, monkeypatch, max_words, most_caught
):
    monkeypatch.setattr(sieve, "_MAX_WORDS", max_words)
    df = spark.range(20_000).selectExpr(
        "nullif(id % 10000, 0) AS shelf", "string(nullif(id % 4, 0)) AS item", "id"
    )
    batch_df = df.filter("id % 10 = 0")
    bloom_filter = sieve.KeyBloomFilter(batch_df, KEY, 1000)
    candidate_rows = to_multiset(bloom_filter.caught(df))
    unmatched_rows = to_multiset(bloom_filter.passed(df))
    assert candidate_rows + unmatched_rows == to_multiset(df)
    assert (
        to_multiset(batch_df) <= candidate_rows
        and candidate_rows.total() <= most_caught
    )
    assert not {row[:2] for row in candidate_rows} & {row[:2] for row in unmatched_rows}


@pytest.mark.parametrize("operation", [merge.upsert, merge.insert_only])
def test_small_late_batch_does_not_shuffle_entire_period(spark, operation):
    target_df = spark.range(120_000).selectExpr(
        "least(id div 100, 2) AS shelf", "string(id) AS item", "0 AS stock"
    )
    batch_df = (
        target_df.filter("item % 500 = 0")
        .withColumn("stock", F.lit(1))
        .union(spark.sql("SELECT 2L, NULL, 1"))
    )
    kwargs = {"target": target_df, "batch": batch_df, "key": KEY}
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), task_figures(spark) as metrics:
        actual = to_multiset(
            merge.merge_affected_periods(operation, **kwargs, period=F.col("shelf"))
        )
    assert actual == to_multiset(operation(**kwargs))
    assert 0 < metrics["rows_shuffled"] < 10_000
