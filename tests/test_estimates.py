"""Tests that estimates stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from tests.support import to_multiset, key_of, read_table
from tripledger.operators import estimates
from tripledger.queries import batches


@pytest.fixture(params=["medium_data", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def count_rows_by_month(data_dir):
    rows_by_month = defaultdict(list)
    for row in read_table(data_dir, "trip_batches"):
        rows_by_month[row["batch_month"]].append(row)
    return dict(sorted(rows_by_month.items()))


def test_approx_distinct_keys_within_error_bounds(spark, data_dir):
    estimates_by_month = {
        row.batch_month: row
        for row in batches.approx_distinct_keys(spark, data_dir).collect()
    }
    cumulative_keys = set()
    for month, rows in count_rows_by_month(data_dir).items():
        keys = set(map(key_of, rows))
        estimate = estimates_by_month.pop(month)
        cumulative_keys |= keys
        assert estimate.row_count == len(rows)
        assert estimate.month_keys == pytest.approx(len(keys), rel=0.015)
        assert estimate.cumulative_keys == pytest.approx(
            len(cumulative_keys), rel=0.015
        )
    assert not estimates_by_month


def test_approx_merge_size_within_error_bounds(spark, data_dir):
    estimates_by_month = {
        row.batch_month: row
        for row in batches.approx_merge_size(spark, data_dir).collect()
    }
    stored_keys = set(map(key_of, read_table(data_dir, "stored_trips")))
    for month, rows in count_rows_by_month(data_dir).items():
        keys = set(map(key_of, rows))
        estimate = estimates_by_month.pop(month)
        assert estimate.matched_keys == pytest.approx(
            len(keys & stored_keys), abs=0.015 * len(keys | stored_keys)
        )
        assert estimate.new_keys == pytest.approx(
            len(keys - stored_keys), abs=0.015 * len(keys | stored_keys)
        )
    assert not estimates_by_month


@pytest.mark.parametrize("stored", [0, 2_000_000])
def test_estimate_overlap_with_saturated_sketches_or_empty_target(spark, stored):
    batch_df = spark.range(1_500_000, 3_000_000).selectExpr("id", "'all' AS file")
    (estimate,) = estimates.estimate_overlap(
        target=spark.range(stored), batch=batch_df, key=["id"], group="file"
    ).collect()
    matched_count = max(stored - 1_500_000, 0)
    assert (estimate.matched_keys, estimate.new_keys) == pytest.approx(
        (matched_count, 1_500_000 - matched_count), abs=30_000
    )


def test_approx_quantiles_within_rank_error_bounds(spark, data_dir):
    quantiles = defaultdict(list)
    for month, column, *quantile in sorted(
        to_multiset(batches.approx_batch_quantiles(spark, data_dir))
    ):
        quantiles[month, column].append(quantile)
    for month, rows in count_rows_by_month(data_dir).items():
        for column in ("trip_distance", "fare_amount", "tip_amount", "total_amount"):
            values = sorted(
                row[column]
                for row in rows
                if row[column] is not None and math.isfinite(row[column])
            )
            percentiles, counts, approx_values = zip(*quantiles.pop((month, column)))
            assert (percentiles, set(counts)) == ((1, 25, 50, 75, 99), {len(values)})
            assert list(approx_values) == sorted(approx_values) and set(
                approx_values
            ) <= set(values)
            tolerance = 0.001 * len(values) + 1
            for percentile, estimate in zip(percentiles, approx_values):
                rank = len(values) * percentile / 100
                assert (
                    bisect_left(values, estimate) + 1 - tolerance
                    <= rank
                    <= bisect_right(values, estimate) + tolerance
                )
    assert not quantiles


def test_quantiles_omit_columns_without_finite_values(spark):
    df = spark.range(3).selectExpr("'all' AS file", "double('NaN') AS broken", "id")
    assert to_multiset(
        estimates.estimate_quantiles(df, "file", ["broken", "id"], [50])
    ) == to_multiset([("all", "id", 50, 3, 1.0)])
