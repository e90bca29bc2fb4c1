"""Column names, composite key, and source and target schemas for the trip table."""

from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tripledger.functions.declared import declared_field

VENDOR_ID = "vendorid"
PICKUP = "tpep_pickup_datetime"
DROPOFF_DATETIME = "tpep_dropoff_datetime"
PICKUP_LOCATION_ID = "pulocationid"
DROPOFF_LOCATION_ID = "dolocationid"
STORE_AND_FWD_FLAG = "store_and_fwd_flag"

KEY_HASH = "key_hash"
CREATE_TS = "create_ts"
BATCH_MONTH = "batch_month"
RECEIVED_AT = "received_at"
PICKUP_MONTH = "pickup_month"

# Audit columns stored in the database alongside the trip columns.
AUDIT_COLUMNS = (KEY_HASH, CREATE_TS)

# Trips have no ID. This composite key is not unique (a fare and its reversal share one) and may contain nulls.
KEY_COLUMNS = (
    VENDOR_ID,
    PICKUP,
    DROPOFF_DATETIME,
    PICKUP_LOCATION_ID,
    DROPOFF_LOCATION_ID,
)

_INTEGER = LongType()
_REAL = DoubleType()
_TEXT = StringType()
_TIME = TimestampNTZType()
_DECIMAL = DecimalType(10, 2)

# Trip columns in file order: (source header, monthly file type, database type, database size).
_COLUMN_SPECS = (
    ("VendorID", _INTEGER, _INTEGER, 10),
    ("tpep_pickup_datetime", _TIME, _TIME, None),
    ("tpep_dropoff_datetime", _TIME, _TIME, None),
    ("passenger_count", _INTEGER, _INTEGER, 10),
    ("trip_distance", _REAL, _DECIMAL, None),
    ("RatecodeID", _INTEGER, _DECIMAL, None),
    ("store_and_fwd_flag", _TEXT, _TEXT, 1),
    ("PULocationID", _INTEGER, _INTEGER, 10),
    ("DOLocationID", _INTEGER, _INTEGER, 10),
    ("payment_type", _INTEGER, _INTEGER, 10),
    ("fare_amount", _REAL, _DECIMAL, None),
    ("extra", _REAL, _DECIMAL, None),
    ("mta_tax", _REAL, _DECIMAL, None),
    ("tip_amount", _REAL, _DECIMAL, None),
    ("tolls_amount", _REAL, _DECIMAL, None),
    ("improvement_surcharge", _REAL, _DECIMAL, None),
    ("total_amount", _REAL, _DECIMAL, None),
    ("congestion_surcharge", _REAL, _DECIMAL, None),
    ("Airport_fee", _REAL, _DECIMAL, None),
    ("cbd_congestion_fee", _REAL, _DECIMAL, None),
)

SOURCE_HEADER_BY_COLUMN = {header.lower(): header for header, *_ in _COLUMN_SPECS}
COLUMNS = tuple(SOURCE_HEADER_BY_COLUMN)
VALUE_COLUMNS = tuple(name for name in COLUMNS if name not in KEY_COLUMNS)

# Charges that normally sum to total_amount.
CHARGE_COLUMNS = tuple(
    name for name in COLUMNS[COLUMNS.index("fare_amount") :] if name != "total_amount"
)

FILE_SCHEMA = StructType(
    [StructField(name.lower(), file_type) for name, file_type, *_ in _COLUMN_SPECS]
)
DECLARED_SCHEMA = StructType(
    [declared_field(name.lower(), *db_spec) for name, _, *db_spec in _COLUMN_SPECS]
)

# Common schema for combining file and database rows: every decimal column becomes a double.
COMMON_SCHEMA = StructType(
    [
        StructField(name.lower(), _REAL if db_type == _DECIMAL else db_type)
        for name, _, db_type, _ in _COLUMN_SPECS
    ]
)

# Republished files may also store passenger_count as a double.
EDITION_SCHEMA = StructType(
    [
        StructField(field.name, _REAL) if field.name == "passenger_count" else field
        for field in COMMON_SCHEMA
    ]
)

CSV_SCHEMA = StructType([*FILE_SCHEMA, StructField(KEY_HASH, IntegerType())])
LAKE_SCHEMA = StructType([*COMMON_SCHEMA, StructField(BATCH_MONTH, _TEXT)])
EDITION_SNAPSHOT_SCHEMA = StructType(
    [*EDITION_SCHEMA, StructField(BATCH_MONTH, _TEXT), StructField(RECEIVED_AT, _TIME)]
)
DATABASE_SCHEMA = StructType(
    [
        *DECLARED_SCHEMA,
        declared_field(KEY_HASH, _TEXT, 256),
        StructField(CREATE_TS, _TIME),
    ]
)
