"""Tests that hash collision detection processes a bounded number of keys per task."""

from pyspark.sql import functions as F

from tests.support import to_multiset, create_df, task_figures, trip
from tripledger import trips
from tripledger.reports import audits


def test_rows_per_task_are_bounded_for_distinct_duplicate_and_null_keys(
    spark, monkeypatch
):
    monkeypatch.setattr(audits, "_KEYS_PER_TASK", 1000)
    colliding_trips = [
        trip(pulocationid=1, dolocationid=23),
        trip(pulocationid=12, dolocationid=3),
    ]
    stored_df = create_df(spark, colliding_trips * 2, trips.FILE_SCHEMA)
    column_overrides = {
        trips.VENDOR_ID: F.expr("if(id % 3 = 0, NULL, 1L)"),
        trips.PICKUP_LOCATION_ID: F.expr("if(id % 3 = 1, 0, id)"),
        trips.BATCH_MONTH: F.lit("2025-01"),
    }
    batches_df = (
        spark.range(18_000)
        .crossJoin(create_df(spark, [trip()], trips.FILE_SCHEMA))
        .withColumns(column_overrides)
    )
    with task_figures(spark) as shuffle_metrics:
        actual = to_multiset(
            audits.hash_collisions(stored_df, batches_df),
            "key_count",
            "text_count",
            "cause",
        )
    assert actual == to_multiset([(6000, 0, "null_key"), (2, 1, "same_text")])
    assert 0 < shuffle_metrics["most_rows_read"] < 1000
