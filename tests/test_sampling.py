"""Tests that samples have the expected size and that key sampling keeps all rows of a sampled key."""

import math

import pytest

from tests.support import (
    to_multiset,
    create_df,
    key_of,
    read_table,
    run_sql,
    session_settings,
)
from tripledger.operators import sampling
from tripledger.queries import batches, sql


def assert_approx_count(count, expected):
    assert abs(count - expected) <= 5 * math.sqrt(expected) + 3


def test_row_samples_are_drawn_from_every_month_without_replacement(spark, medium_data):
    rows = read_table(medium_data, "trip_batches")
    sampled_rows = batches.sample_rows(spark, medium_data).toArrow().to_pylist()
    for fraction in (0.0001, 0.05):
        sample = [row for row in sampled_rows if row["fraction"] == fraction]
        assert to_multiset(sample, *rows[0]) <= to_multiset(rows)
        for month, count in to_multiset(rows, "batch_month").items():
            assert_approx_count(
                to_multiset(sample, "batch_month")[month], fraction * count
            )


def test_seeded_samples_are_reproducible_and_independent(spark):
    first_run, second_run = (
        to_multiset(
            sampling.sample_rows(spark.range(0, 4000, 1, 4), [0.5, 0.5], seed=7)
        )
        for _ in range(2)
    )
    assert first_run == second_run
    assert_approx_count(list(first_run.values()).count(2), 1000)


def test_sample_by_key_keeps_all_rows_for_ten_percent_of_keys_per_source(
    spark, medium_data
):
    rows = run_sql(medium_data, f"FROM {sql.HISTORY}").to_pylist()
    sample = batches.sample_by_key(spark, medium_data).toArrow().to_pylist()
    sampled_keys = set(map(key_of, sample))
    assert to_multiset(sample) == to_multiset(
        [row for row in rows if key_of(row) in sampled_keys]
    )
    for month in {row["batch_month"] for row in rows}:
        keys = {key_of(row) for row in rows if row["batch_month"] == month}
        assert_approx_count(len(keys & sampled_keys), len(keys) / 10)


def test_sample_by_key_selects_keys_independently_of_other_rows(spark):
    small_sample, large_sample = (
        to_multiset(sampling.sample_by_key(spark.range(0, n, 1, n // 100), ["id"], 0.3))
        for n in (200, 700)
    )
    assert set(small_sample) == {row for row in large_sample if row[0] < 200}
    assert [
        sampling.sample_by_key(spark.range(100), ["id"], fraction).count()
        for fraction in (0, 1)
    ] == [0, 100]
    with pytest.raises(ValueError, match="between 0 and 1"):
        sampling.sample_by_key(spark.range(1), ["id"], 10)


@pytest.mark.parametrize("threshold", ["1000", "1"])
def test_first_rows_per_group_uses_total_ordering(spark, threshold):
    rows = [
        ("a", 1, math.nan),
        ("a", 1, math.inf),
        ("a", 1, math.inf),
        ("a", None, 9.0),
        ("a", 1, None),
        ("b", 5, 0.0),
    ]
    df = create_df(spark, rows, "file string, id int, amount double")
    with session_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}
    ):
        actual = to_multiset(sampling.first_rows_per_group(df, "file", 3, ["id"]))
    assert actual == to_multiset(
        [
            ("a", None, 9.0, 1),
            ("a", 1, None, 2),
            ("a", 1, math.inf, 3),
            ("b", 5, 0.0, 1),
        ]
    )
