"""Tests for reports on small inputs with hand-computed expected results."""

import math
from datetime import datetime
from decimal import Decimal

import pytest

from tests import awkward_data
from tests.awkward_data import reversal, stored
from tests.support import NOON, to_multiset, trip
from tripledger import trips
from tripledger.queries import audits, batches, changes, zones

JANUARY, FEBRUARY = "2025-01", "2025-02"
ZONES = [{"locationid": 10, "borough": "North"}, {"locationid": 20, "borough": "South"}]

# Any key containing a null hashes to 42.
NO_VENDOR = trip(vendorid=None)
NO_ZONE = trip(pulocationid=None)


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a query on the given tables, taking monthly files as lists of rows."""

    def run_query(query, january=(), february=(), **tables):
        rows_by_month = {JANUARY: january, FEBRUARY: february}
        batch_rows = [
            {"batch_month": month, **row}
            for month, rows in rows_by_month.items()
            for row in rows
        ]
        return query(
            spark,
            awkward_data.write(
                tmp_path, {"trip_batches": batch_rows, "taxi_zones": ZONES, **tables}
            ),
        )

    return run_query


def test_hash_matched_growth_forecast(run):
    # Hash 42 has 3 stored rows that double on each run. The other trip is inserted once and then matches itself.
    rows = [NO_VENDOR, NO_ZONE, trip()]
    result_df = run(
        audits.hash_matched_growth_forecast,
        rows,
        stored_trips=[stored(NO_ZONE, "42")] * 3,
    )
    assert to_multiset(result_df) == to_multiset(
        [(JANUARY, 1, 3 + 1), (JANUARY, 2, 9 + 1), (JANUARY, 3, 21 + 1)]
    )


def test_withdrawn_trips(run):
    # The January reissue keeps trip 0 and drops trips 1 and 2, but the February batch redelivers trip 2.
    reissue_rows = [
        {"batch_month": JANUARY, "received_at": datetime(2025, 3, 1), **trip(0)}
    ]
    result_df = run(
        changes.withdrawn_trips,
        [trip(0), trip(1), trip(2)],
        [trip(2)],
        trip_reissues=reissue_rows,
    )
    expected = [(NOON.replace(hour=13), None, datetime(2025, 3, 1))]
    assert to_multiset(
        result_df, trips.PICKUP, "received_at", "newest_edition"
    ) == to_multiset(expected)


def test_unbalanced_totals(run):
    # The default trip's charges sum to 19, including a tip of 2.
    rows = [
        trip(),
        trip(total_amount=20.25),
        trip(total_amount=18.5),
        trip(tip_amount=None),
        trip(vendorid=1),
    ]
    expected = [
        (JANUARY, 2, 4, 3, Decimal("3.25"), Decimal("0.50")),
        (JANUARY, 1, 1, 0, 0, 0),
    ]
    assert to_multiset(run(batches.unbalanced_totals_audit, rows)) == to_multiset(
        expected
    )


def test_hash_collisions(run):
    colliding_trips = [
        trip(pulocationid=1, dolocationid=23),
        trip(pulocationid=12, dolocationid=3),
    ]
    result_df = run(
        audits.hash_collision_audit,
        [*colliding_trips, NO_ZONE, trip(5), trip(5)],
        stored_trips=[stored(NO_VENDOR)],
    )
    assert to_multiset(result_df, "key_count", "text_count", "cause") == to_multiset(
        [(2, 1, "same_text"), (2, 0, "null_key")]
    )


def test_trips_lost_to_hash_matches(run):
    rows = [NO_ZONE, reversal(NO_ZONE), NO_VENDOR, trip()]
    result_df = run(
        audits.trips_lost_to_hash_matches,
        rows,
        stored_trips=[stored(NO_VENDOR, "42")] * 3,
    )
    expected = [(None, 12.5, 42, 3), (None, -12.5, 42, 3)]
    assert to_multiset(
        result_df, "pulocationid", "fare_amount", "key_hash", "stored_rows"
    ) == to_multiset(expected)


def test_stale_hashes(run):
    result_df = run(
        audits.stored_hash_audit,
        stored_trips=[stored(NO_ZONE, key_hash) for key_hash in ("42", "042", None)],
    )
    assert to_multiset(
        result_df, "key_hash", "expected_hash", "problem"
    ) == to_multiset([("042", "42", "stale"), (None, "42", "missing")])


def test_late_arrivals(run):
    february = [
        trip(1),
        trip(2),
        trip(2),
        trip(pickup=NOON.replace(month=3)),
        trip(pickup=None),
    ]
    result_df = run(
        changes.late_arrival_report,
        [trip(0), trip(1)],
        february,
        stored_trips=[stored(trip(0))],
    )
    assert to_multiset(result_df) == to_multiset(
        [
            (JANUARY, JANUARY, "on_time", 1, 1),
            (FEBRUARY, JANUARY, "late", 2, 1),
            (FEBRUARY, "2025-03", "future", 1, 0),
            (FEBRUARY, "unknown", "unknown", 1, 0),
        ]
    )


def test_column_profile(run):
    result_df = run(
        batches.batch_column_profile,
        [trip(tip_amount=tip) for tip in (None, -1.0, 2.0, 2.0, math.inf)],
    )
    profile = {row.column_name: row[2:] for row in result_df.collect()}
    assert len(profile) == 20
    assert (profile["tip_amount"], profile[trips.STORE_AND_FWD_FLAG]) == (
        (5, 1, 3, -1.0, 2.0),
        (5, 0, 1, None, None),
    )


def test_control_totals(run):
    rows = [
        trip(0),
        reversal(trip(0)),
        trip(3, total_amount=1.005),
        trip(pickup=None, total_amount=math.nan),
    ]
    expected = [(JANUARY, 4, 3, NOON, NOON.replace(hour=15), Decimal("1.01"))]
    assert to_multiset(run(batches.batch_control_totals, rows)) == to_multiset(expected)


def test_unknown_zones(run):
    january = [trip(), trip(pulocationid=7, dolocationid=7)]
    february = [trip(dolocationid=7), NO_ZONE]
    result_df = run(zones.unknown_zone_audit, january, february)
    assert to_multiset(result_df) == to_multiset(
        [(7, 1, 2, JANUARY, FEBRUARY), (None, 1, 0, FEBRUARY, FEBRUARY)]
    )


def test_borough_flows(run):
    # The February batch updates the stored total of trip 0. Trip 1 and its reversal net to zero.
    january = [trip(1), reversal(trip(1)), trip(2, dolocationid=7)]
    february = [trip(0, total_amount=5.0)]
    result_df = run(
        zones.borough_flow_summary, january, february, stored_trips=[stored(trip(0))]
    )
    assert to_multiset(result_df) == to_multiset(
        [(JANUARY, "North", "South", 2, 3, 5), (JANUARY, "North", None, 1, 1, 19)]
    )


def test_borough_restatement(run):
    versions = [(10, "East", 1), (10, "West", 2), (7, "West", 1)]
    updates = [
        {"locationid": zone, "borough": borough, "published_at": datetime(2025, 2, day)}
        for zone, borough, day in versions
    ]
    rows = [trip(0), trip(0), trip(1), trip(pulocationid=7), trip(pulocationid=20)]
    result_df = run(zones.restate_by_updated_zones, rows, zone_updates=updates)
    assert to_multiset(result_df) == to_multiset(
        [("North", "West", 1, 2), (None, "West", 1, 1), ("South", "South", 1, 1)]
    )
