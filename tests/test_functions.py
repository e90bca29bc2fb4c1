"""Tests for key hashing, timestamps, monetary amounts and schema conformance."""

import math
import re
from datetime import UTC, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.types import DecimalType, LongType, StringType, StructType

from tests.awkward_data import NUMBERS, DST_GAP_TIME
from tests.support import NOON, to_multiset, create_df, session_settings, trip
from tripledger import trips
from tripledger.errors import SchemaMismatchError
from tripledger.functions import keys, times
from tripledger.functions.amounts import cents
from tripledger.functions.declared import declared_field
from tripledger.operators.conform import (
    cast_columns,
    conform_to_schema,
    count_nonconforming_rows,
    fit_rows,
    select_required_columns,
)

KEY_COLLISION_TRIPS = [
    trip(pulocationid=1, dolocationid=23),
    trip(pulocationid=12, dolocationid=3),
    trip(pulocationid=None, dolocationid=3),
    trip(pulocationid=3, dolocationid=None),
    trip(pulocationid=3, dolocationid=0),
    trip(pickup=NOON + timedelta(microseconds=1), dropoff=NOON),
    trip(pickup=NOON, dropoff=NOON),
]
DECLARED_SCHEMA = StructType(
    [
        declared_field("whole", LongType(), 10),
        declared_field("amount", DecimalType(10, 2)),
    ]
)


def values(df, expression):
    return df.select(expression).toArrow()[0].to_pylist()


def reference_round(number, scale):
    if number is None or not math.isfinite(number) or abs(number) > 1e11:
        return None
    rounded = Decimal(repr(number)).quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP)
    return rounded if abs(rounded) < 10 ** (10 - scale) else None


def test_key_text_and_hash_match_known_values(spark):
    known_trip = trip(
        vendorid=4,
        pickup=datetime(2025, 3, 9, 8, 15),
        dropoff=datetime(2025, 3, 9, 8, 31, 7, 250_000),
        pulocationid=77,
        dolocationid=5,
    )
    df = create_df(
        spark, [known_trip, {**known_trip, "vendorid": None}], trips.FILE_SCHEMA
    )
    assert values(df, keys.key_text(trips.KEY_COLUMNS)) == [
        "42025-03-09 08:15:002025-03-09 08:31:07.25775",
        None,
    ]
    assert values(df, keys.key_hash(trips.KEY_COLUMNS)) == [1259971659, 42]


def test_fingerprint_and_digest_distinguish_keys_with_hash_collisions(spark):
    df = create_df(spark, KEY_COLLISION_TRIPS, trips.FILE_SCHEMA)
    fingerprints = values(df, keys.key_fingerprint(trips.KEY_COLUMNS))
    assert (
        len(set(values(df, keys.key_hash(trips.KEY_COLUMNS))))
        == len(KEY_COLLISION_TRIPS) - 2
    )
    assert (
        len(set(values(df, keys.key_digest(trips.KEY_COLUMNS))))
        == len(set(fingerprints))
        == len(KEY_COLLISION_TRIPS)
    )
    assert all(
        re.fullmatch("[0-9a-f]{64}", fingerprint) for fingerprint in fingerprints
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_time_functions_are_independent_of_session_time_zone(spark, zone):
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        df = create_df(spark, [(DST_GAP_TIME,), (None,)], "time timestamp_ntz")
        epoch_micros = (DST_GAP_TIME - datetime(1970, 1, 1)) // timedelta(
            microseconds=1
        )
        assert values(df, keys.key_text(["time"])) == [
            "2025-03-09 02:30:00.00025",
            None,
        ]
        assert values(df, times.truncate_to_hour("time")) == [
            datetime(2025, 3, 9, 2),
            None,
        ]
        assert values(df, times.format_month("time")) == ["2025-03", "unknown"]
        assert values(df, times.to_epoch_micros("time")) == [epoch_micros, None]
        assert values(df, times.load_timestamp(DST_GAP_TIME)) == [DST_GAP_TIME] * 2


def test_load_timestamp_is_utc_and_stable_across_actions(spark):
    timestamp_col = times.load_timestamp()
    (first_value,) = set(values(spark.range(3), timestamp_col))
    assert values(spark.range(1), timestamp_col) == [first_value]
    assert abs(first_value.replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(
        minutes=1
    )
    noon_utc_plus_2 = NOON.replace(tzinfo=timezone(timedelta(hours=2)))
    assert values(spark.range(1), times.load_timestamp(noon_utc_plus_2)) == [
        NOON - timedelta(hours=2)
    ]


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.floats() | st.integers(-(10**14), 10**14).map(lambda n: n / 1000),
        min_size=200,
        max_size=200,
    )
)
def test_numeric_conversion_matches_decimal_reference(spark, generated_numbers):
    numbers = [*NUMBERS, *generated_numbers]
    df = create_df(
        spark, [(number, number) for number in numbers], "whole double, amount double"
    )
    expected = [
        (reference_round(number, 0), reference_round(number, 2)) for number in numbers
    ]
    invalid_counts = [
        0 if number is None else pair.count(None)
        for number, pair in zip(numbers, expected)
    ]
    assert to_multiset(conform_to_schema(df, DECLARED_SCHEMA)) == to_multiset(
        [(*pair, count) for pair, count in zip(expected, invalid_counts)]
    )
    assert to_multiset(fit_rows(df, DECLARED_SCHEMA)) == to_multiset(
        [pair for pair, count in zip(expected, invalid_counts) if not count]
    )
    assert count_nonconforming_rows(df, DECLARED_SCHEMA) == (
        len(numbers),
        len(numbers) - invalid_counts.count(0),
    )
    assert values(df, cents("amount")) == [amount or 0 for _, amount in expected]


def test_strings_are_measured_in_code_points_and_not_trimmed(spark):
    df = create_df(spark, [("🚕",), (" ",), ("N ",), ("",), (None,)], "flag string")
    result_df = conform_to_schema(
        df, StructType([declared_field("flag", StringType(), 1)])
    )
    assert to_multiset(result_df) == to_multiset(
        [("🚕", 0), (" ", 0), (None, 1), (None, 0), (None, 0)]
    )


def test_columns_match_by_name_ignoring_case_and_order(spark):
    result_df = select_required_columns(
        create_df(spark, [(1, 2, 3)], "B int, note int, A int"), ["a", "b"]
    )
    assert result_df.columns == ["a", "b"]
    assert to_multiset(result_df) == to_multiset([(3, 1)])


def test_rejects_missing_or_duplicate_columns(spark):
    df = create_df(spark, [(1, 2)], "a int, b int")
    with pytest.raises(SchemaMismatchError, match="missing.*'c'"):
        select_required_columns(df, ["a", "c"])
    with pytest.raises(SchemaMismatchError, match="more than once"):
        select_required_columns(df.toDF("a", "A"), ["a"])


def test_integer_cast_rejects_fractional_values(spark):
    schema = StructType().add("seats", LongType())
    assert to_multiset(
        cast_columns(create_df(spark, [(2.0,), (None,)], "seats double"), schema)
    ) == to_multiset([(2,), (None,)])
    with pytest.raises(
        SparkRuntimeException, match="seats must be a whole number, not 2.5"
    ):
        cast_columns(create_df(spark, [(2.5,)], "seats double"), schema).collect()
