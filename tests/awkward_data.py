"""Small edge-case tables. All rows, including the malformed CSV lines, are synthetic test data."""

import math
import random
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tests.support import NOON, trip, write_parquet
from tripledger import trips

HEADER = ",".join([*trips.SOURCE_HEADER_BY_COLUMN.values(), "key_hash"])
ALL_NULL = dict.fromkeys(trips.COLUMNS)

# In America/New_York, the first of these local times does not exist and the second is ambiguous.
DST_GAP_TIME = datetime(2025, 3, 9, 2, 30, 0, 250)
DST_OVERLAP_TIME = datetime(2024, 11, 3, 1, 30)

NUMBERS = (
    *(
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        -0.0,
        None,
        1.005,
        -1.005,
        2.675,
        0.004,
        5e-5,
        1.5e8,
        1e300,
    ),
    *(99999999.99, 99999999.994, 99999999.995, -99999999.995),
)
INTEGERS = (
    None,
    0,
    -1,
    9_999_999_999,
    10_000_000_000,
    -10_000_000_000,
    2**63 - 1,
    2**63 - 2,
    -(2**63),
)
FLAGS = (
    *(
        None,
        "",
        " ",
        " N",
        "N ",
        "y",
        "Ｎ",
        "🚕",
        "e\u0301",
        "N,N",
        '"',
        '""',
        "\\",
        'a\\"b',
        "a,\\",
        "#",
        "\0",
    ),
    *("\n", "a\r\nb", "\u2028", "x" * 5000),
)

_TEXT, _TIME = StringType(), TimestampNTZType()
_MONTH = StructField("batch_month", _TEXT)
_ZONE = [
    StructField("locationid", LongType()),
    *(StructField(name, _TEXT) for name in ("borough", "zone_name", "service_zone")),
]
_DRIFTED_FIELDS = [
    (
        StructField(name, IntegerType())
        if name == "payment_type"
        else trips.EDITION_SCHEMA[name]
    )
    for name in (*trips.KEY_COLUMNS, *sorted(trips.VALUE_COLUMNS))
]
SCHEMAS = {
    "trip_batches": StructType([_MONTH, *trips.FILE_SCHEMA]),
    "trip_reissues": StructType(
        [_MONTH, StructField("received_at", _TIME), *_DRIFTED_FIELDS]
    ).add("vendor_note", _TEXT),
    "stored_trips": StructType(
        [StructField(field.name, field.dataType) for field in trips.DATABASE_SCHEMA]
    ),
    "stored_csv_lines": StructType()
    .add("file_name", _TEXT)
    .add("line_no", LongType())
    .add("line_text", _TEXT),
    "taxi_zones": StructType(_ZONE),
    "zone_updates": StructType([*_ZONE, StructField("published_at", _TIME)]),
}


def write(data_dir, rows_by_table):
    """Write every table to `data_dir` as Parquet; tables missing from `rows_by_table` are written empty."""
    for name, schema in SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", rows_by_table.get(name, []), schema)
    return str(data_dir)


def stored(row, key_hash="7", create_ts=datetime(2025, 1, 14, 2, 10, 44, 318207)):
    """Convert a trip to a row in the database schema."""
    decimals = {
        field.name: Decimal(f"{row[field.name]:.2f}")
        for field in trips.DECLARED_SCHEMA
        if isinstance(field.dataType, DecimalType) and row[field.name] is not None
    }
    return {**row, **decimals, "key_hash": key_hash, "create_ts": create_ts}


def reversal(row):
    """Return a trip's reversal row, with the fare and total amounts negated."""
    return {
        **row,
        "fare_amount": -row["fare_amount"],
        "total_amount": -row["total_amount"],
    }


def to_csv_line(row=None, key_hash="7", **raw_overrides):
    """Serialize a trip as a CSV line, overriding the given fields with raw text."""
    fields = {
        name: (
            ""
            if value is None
            else value.isoformat() if isinstance(value, datetime) else str(value)
        )
        for name, value in (row or trip()).items()
    }
    return ",".join([*{**fields, **raw_overrides}.values(), key_hash])


def build_tables():
    """Build the edge-case rows, keyed by table name."""
    batches = [
        {"batch_month": month, **row}
        for month, rows in _build_monthly_files().items()
        for row in rows
    ]
    lines = [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, file_lines in _build_csv_files().items()
        for line_no, text in enumerate(file_lines, 1)
    ]
    random.Random(1).shuffle(batches)
    random.Random(2).shuffle(lines)
    zones, updates = _build_zones()
    return {
        "trip_batches": batches,
        "trip_reissues": _build_reissues(),
        "stored_trips": _build_stored_trips(),
        "stored_csv_lines": lines,
        "taxi_zones": [dict(zip(SCHEMAS["taxi_zones"].names, row)) for row in zones],
        "zone_updates": [
            dict(zip(SCHEMAS["zone_updates"].names, row)) for row in updates
        ],
    }


def _generate_overlapping_versions(seed, count=45):
    """Sample rows from low-cardinality keys and values so that versions overlap in every possible way."""
    rng = random.Random(seed)
    return [
        trip(
            300 + rng.randrange(40), fare_amount=rng.choice([5.0, 5.0, 5.0, -5.0, None])
        )
        for _ in range(count)
    ]


def _generate_retry_rows():
    """Generate trips whose key timestamps differ by just inside or outside five seconds, in either direction."""
    offsets = [
        (0, 0),
        (5, 5),
        (10, 0),
        (15, -5),
        (15, -10),
        (20.000001, -10),
        (24, -6),
        (60, 60),
        (60, 65.000001),
    ]
    return [
        trip(
            pickup=start + timedelta(seconds=pickup_offset),
            dropoff=start + timedelta(seconds=600 + dropoff_offset),
            pulocationid=30,
        )
        for start in (
            NOON,
            datetime(1969, 12, 31, 23, 59, 50),
            datetime(2025, 3, 9, 1, 59, 52),
        )
        for pickup_offset, dropoff_offset in offsets
    ]


def _build_stored_trips():
    return [
        *(stored(trip(n)) for n in (0, 1, 2, 2, 2, 3, 9)),
        stored(trip(2), key_hash=None, create_ts=None),
        *[stored(reversal(trip(3)), create_ts=DST_GAP_TIME)] * 2,
        *[
            stored(ALL_NULL, key_hash="42"),
            stored(ALL_NULL, key_hash=None, create_ts=None),
        ],
        stored(trip(4, vendorid=None), key_hash="042"),
        stored(trip(5, pulocationid=1, dolocationid=23), key_hash=""),
        stored(trip(6, passenger_count=10**10), key_hash=" 1,\n2"),
        stored(trip(pickup=DST_OVERLAP_TIME)),
        *(
            stored(trip(200 + n, store_and_fwd_flag=flag))
            for n, flag in enumerate(FLAGS)
        ),
        *map(stored, _generate_overlapping_versions(0) + _generate_retry_rows()[::3]),
    ]


def _build_monthly_files():
    value_edge_cases = [
        *(
            trip(20 + n, fare_amount=value, total_amount=value)
            for n, value in enumerate(NUMBERS)
        ),
        *(trip(50 + n, trip_distance=value) for n, value in enumerate(NUMBERS)),
        *(trip(80 + n, passenger_count=value) for n, value in enumerate(INTEGERS)),
        *(trip(100, vendorid=value) for value in INTEGERS),
        *(trip(101, pulocationid=value, ratecodeid=value) for value in INTEGERS),
        *(trip(110 + n, store_and_fwd_flag=flag) for n, flag in enumerate(FLAGS)),
    ]
    time_edge_cases = [
        trip(pickup=time)
        for time in (
            DST_GAP_TIME,
            DST_OVERLAP_TIME,
            None,
            datetime(1500, 2, 28),
            datetime(9999, 12, 31, 23, 0, 0, 1),
        )
    ]
    return {
        "2025-01": [
            *(
                trip(0),
                trip(1, tip_amount=None),
                trip(2),
                trip(3),
                reversal(trip(3)),
                trip(7),
                trip(7),
            ),
            *(
                trip(9, fare_amount=1e9),
                trip(4, vendorid=None),
                trip(4, dolocationid=None),
                ALL_NULL,
                ALL_NULL,
            ),
            *(
                trip(5, pulocationid=12, dolocationid=3),
                reversal(trip(8)),
                trip(10, extra=-0.0),
                trip(10, extra=0.0),
            ),
            *(value_edge_cases + time_edge_cases + _generate_overlapping_versions(1)),
        ],
        "2025-02": [
            trip(1),
            reversal(trip(7)),
            trip(10, extra=0.0),
            *value_edge_cases,
            *_generate_overlapping_versions(2),
            *_generate_retry_rows(),
        ],
        "2025-04": [
            *(
                trip(8),
                reversal(trip(11)),
                reversal(trip(7)),
                trip(0, store_and_fwd_flag="YES"),
                trip(10, extra=-0.0),
            ),
            *(
                trip(12, fare_amount=math.inf),
                trip(12, fare_amount=-math.inf),
                ALL_NULL,
                *time_edge_cases,
                *_generate_overlapping_versions(3),
            ),
        ],
    }


def _build_reissues():
    counts = (
        0.5,
        1.5,
        -2.5,
        0.49999999999999994,
        9999999999.4,
        9999999999.5,
        math.nan,
        math.inf,
        -0.0,
    )
    january_rows = [
        row
        for row in _build_monthly_files()["2025-01"]
        if abs(row["passenger_count"] or 0) < 2**53
    ]
    reissues = {
        ("2025-01", DST_GAP_TIME): [
            *january_rows[3:],
            *_generate_overlapping_versions(4),
        ],
        ("2025-01", datetime(2025, 7, 1)): [
            trip(0),
            trip(1, tip_amount=9.0),
            *_generate_overlapping_versions(5),
        ],
        ("2025-03", datetime(2025, 7, 1)): [
            trip(n, passenger_count=c, ratecodeid=c) for n, c in enumerate(counts)
        ],
    }
    return [
        {
            **row,
            "ratecodeid": (
                None if row["ratecodeid"] is None else float(row["ratecodeid"])
            ),
            "batch_month": month,
            "received_at": received_at,
            "vendor_note": 'sent "again"\n',
        }
        for (month, received_at), rows in reissues.items()
        for row in rows
    ]


def _build_csv_files():
    integers = (
        '"5"',
        "007",
        "-0",
        "+1",
        " 1",
        "1 ",
        "1.0",
        "1e3",
        "-",
        "٣",
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
    )
    doubles = (
        "1.5E8",
        "1e-3",
        "NaN",
        "nan",
        "Infinity",
        "-Infinity",
        "Inf",
        "1.",
        ".5",
        "1.5d",
        '"1.005"',
        "-0.0",
    )
    timestamps = (
        *(
            "2024-02-29T00:00:00",
            "2025-02-29T00:00:00",
            "1900-02-29T00:00:00",
            "2000-02-29T23:59:59.999999Z",
        ),
        *(
            "2025-04-31T00:00:00",
            "2025-01-01T24:00:00",
            "2025-01-01T00:00:60",
            "2025-01-01 00:00:00",
            "2025-01-01",
        ),
        *(
            "2025-03-09T02:30:00.1-08:00",
            "2025-01-01T00:00:00.1234567",
            '"2025-01-01T00:00:00+05:30"',
            '""',
        ),
    )
    flags = (
        '""',
        '"N,N"',
        '"a\\"b"',
        '"a\\\\"',
        '"a\\b"',
        'a"b',
        '"a"b',
        '"a""b"',
        '"open',
        '"\\"',
        "a\rb",
        " ",
        "🚕",
    )
    return {
        "part-0.csv": [
            HEADER,
            *(
                to_csv_line(row)
                for row in (
                    trip(0),
                    trip(1, extra=9.0),
                    trip(2),
                    trip(3),
                    trip(13),
                    trip(13),
                )
            ),
            *(
                to_csv_line(ALL_NULL, key_hash)
                for key_hash in ("42", "", str(2**31 - 1), str(2**31), str(-(2**31)))
            ),
            *(to_csv_line(row) for row in _generate_overlapping_versions(6)),
        ],
        "_odd name: [1]+50%é.csv": [
            HEADER,
            *(to_csv_line(trip(14), passenger_count=text) for text in integers),
            *(to_csv_line(trip(15), tip_amount=text) for text in doubles),
            *(to_csv_line(trip(16), tpep_pickup_datetime=text) for text in timestamps),
            *(to_csv_line(trip(17), store_and_fwd_flag=text) for text in flags),
            to_csv_line(trip(18), store_and_fwd_flag='"' + '\\",' * 20_000 + '"'),
        ],
        "damaged.csv": [
            *(
                HEADER,
                "",
                "   ",
                "\t",
                HEADER.lower(),
                "VENDORID,",
                to_csv_line()[:60],
                to_csv_line() + ",",
                to_csv_line() * 2,
            ),
            *(to_csv_line() + "\r", "#" * 50_000),
        ],
        "headless.csv": [to_csv_line(trip(19), vendorid="3000000000")],
        "only-header.csv": [HEADER],
        "part-0.csv.bak": [HEADER, to_csv_line(trip(400))],
        "PART-1.CSV": [HEADER, to_csv_line(trip(401)), "broken"],
    }


def _build_zones():
    earlier_ts = datetime(2025, 2, 1)
    later_ts = DST_GAP_TIME
    zones = [
        (1, "North", "Field, East", "N/A"),
        (10, "North", "Field, East", None),
        (12, None, None, None),
        (20, "Süd ", 'The "Quay"', "Core"),
        (30, "North", "Mill", "Core"),
    ]
    updates = [
        (10, "West", "Field", None, earlier_ts),
        *[(10, "North", "Field, East", None, later_ts)] * 2,
        (12, None, None, None, earlier_ts),
        (20, "Süd", 'The "Quay"', "Core", earlier_ts),
        (30, None, "Mill", "Core", later_ts),
        (0, "West", "New", None, earlier_ts),
    ]
    return zones, updates
