"""Tests that every input row is either accepted or quarantined, exactly once."""

import math

import pytest

from tests.awkward_data import SCHEMAS
from tests.support import to_multiset, create_df, trip
from tripledger.errors import DuplicateKeyError
from tripledger.plans.quarantine import (
    ValidationCounts,
    upsert_rejecting_duplicates,
    validate_batches,
)
from tripledger.sources.folders import ParquetFolder


def test_validation_splits_valid_and_invalid_rows_and_counts_per_month(spark, tmp_path):
    valid_rows = [
        {"batch_month": "2025-01", **trip(fare_amount=-5.0, tip_amount=None)}
    ] * 2
    invalid_trips_by_reasons = {
        "null_key,bad_number,long_flag": trip(
            vendorid=None, extra=math.nan, store_and_fwd_flag="N "
        ),
        "bad_number": trip(payment_type=10**10),
    }
    invalid_rows = [
        {"batch_month": "2025-02", **row, "reasons": reasons}
        for reasons, row in invalid_trips_by_reasons.items()
    ]
    batches_df = create_df(spark, valid_rows + invalid_rows, SCHEMAS["trip_batches"])
    counts = validate_batches(
        batches_df, tmp_path / "accepted", tmp_path / "quarantine"
    )
    assert counts == [
        ValidationCounts("2025-01", 2, 0),
        ValidationCounts("2025-02", 0, 2),
    ]
    assert to_multiset(
        ParquetFolder(spark, tmp_path / "accepted").read()
    ) == to_multiset(valid_rows)
    assert to_multiset(
        ParquetFolder(spark, tmp_path / "quarantine").read()
    ) == to_multiset(invalid_rows)


def test_duplicate_keys_are_quarantined_or_fail_strict_upsert(spark, tmp_path):
    duplicate_rows = [("a", 2), ("a", 2), (None, 3), (None, 4)]
    kwargs = {
        "target": create_df(spark, [("a", 1), ("b", 1)], "item string, stock int"),
        "batch": create_df(
            spark, [*duplicate_rows, ("b", 5)], "item string, stock int"
        ),
        "key": ["item"],
        "quarantine_folder": tmp_path / "quarantine",
    }
    with pytest.raises(DuplicateKeyError):
        upsert_rejecting_duplicates(**kwargs, strict=True)
    assert not any(tmp_path.iterdir())
    assert to_multiset(upsert_rejecting_duplicates(**kwargs)) == to_multiset(
        [("a", 1), ("b", 5)]
    )
    assert to_multiset(
        ParquetFolder(spark, tmp_path / "quarantine").read()
    ) == to_multiset(duplicate_rows)
