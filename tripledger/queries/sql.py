"""DuckDB SQL fragments used to build the ``*_SQL`` reference queries.

They favor simplicity over scalability and share no logic with the Spark implementation.
"""

from collections.abc import Iterable

from pyspark.sql.types import StructType

from tripledger import trips

KEY = ", ".join(trips.KEY_COLUMNS)
TRIP_COLUMNS = ", ".join(trips.COLUMNS)
PICKUP_MONTH = f"coalesce(strftime({trips.PICKUP}, '%Y-%m'), 'unknown')"

INTEGER_COLUMNS = (
    "vendorid",
    "passenger_count",
    "pulocationid",
    "dolocationid",
    "payment_type",
)
DECIMAL_COLUMNS = ("trip_distance", "ratecodeid", "total_amount", *trips.CHARGE_COLUMNS)


def same(left: str, right: str, columns: Iterable[str] = trips.KEY_COLUMNS) -> str:
    """Build a null-safe equality condition on the given columns of two table aliases."""
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}" for name in columns
    )


def anti_join(left: str, right: str) -> str:
    """Select the rows of ``left`` whose key is not in ``right``."""
    return f"(SELECT r.* FROM {left} r ANTI JOIN {right} o ON {same('r', 'o')})"


def upsert(target: str, batch: str) -> str:
    """Union the batch with the target rows whose key is not in the batch."""
    return f"(FROM {anti_join(target, batch)} UNION ALL BY NAME FROM {batch})"


def latest_per_key(relation: str, order_by: str = "batch_month DESC NULLS LAST") -> str:
    """Select the top-ranked rows per key in the given order, including ties."""
    return f"(FROM {relation} QUALIFY rank() OVER (PARTITION BY {KEY} ORDER BY {order_by}) = 1)"


def cast_columns(schema: StructType) -> str:
    """Build a select list that casts each column to its type in the schema."""
    column_types = {
        field.name: field.dataType.simpleString().removesuffix("_ntz")
        for field in schema
    }
    return ", ".join(
        f"CAST({name} AS {data_type}) AS {name}"
        for name, data_type in column_types.items()
    )


def round_decimal(expr: str, scale: int = 2) -> str:
    """Round a number using its shortest decimal representation. Non-finite values become null."""
    decimal_expr = f"TRY_CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 20))"
    return f"CASE WHEN abs({expr}::DOUBLE) < 0.001 THEN 0 ELSE round({decimal_expr}, {scale}) END"


def cast_to_declared_type(column: str) -> str:
    """Cast a numeric trip column to its database type. Values that do not fit become null."""
    if column in INTEGER_COLUMNS:
        return f"CAST(TRY_CAST({round_decimal(column, 0)} AS DECIMAL(10, 0)) AS BIGINT)"
    return f"TRY_CAST({round_decimal(column)} AS DECIMAL(10, 2))"


def sum_cents(column: str) -> str:
    """Sum an amount column, rounding each value to the nearest cent first."""
    return f"CAST(sum(coalesce({cast_to_declared_type(column)}, 0)) AS DECIMAL(20, 2))"


def conformed(relation: str) -> str:
    """Cast rows to the database types and count each row's failed casts in ``lost_values``."""
    numeric_casts = {
        name: cast_to_declared_type(name)
        for name in (*INTEGER_COLUMNS, *DECIMAL_COLUMNS)
    }
    failed_cast_count = " + ".join(
        f"({name} IS NOT NULL AND {expr} IS NULL)::INT"
        for name, expr in numeric_casts.items()
    )
    replacements = ", ".join(
        f"{expr} AS {name}" for name, expr in numeric_casts.items()
    )
    return f"""(
        SELECT * REPLACE ({replacements}, if(length({trips.STORE_AND_FWD_FLAG}) = 1, {trips.STORE_AND_FWD_FLAG}, NULL) AS {trips.STORE_AND_FWD_FLAG}),
               {failed_cast_count} + coalesce(length({trips.STORE_AND_FWD_FLAG}) > 1, false)::INT AS lost_values
        FROM {relation})"""


def fit(relation: str) -> str:
    """Cast rows to the database types and drop rows with any failed cast."""
    return f"(SELECT * EXCLUDE (lost_values) FROM {conformed(relation)} WHERE lost_values = 0)"


def csv_round_trip(
    relation: str, string_columns: Iterable[str] = (trips.STORE_AND_FWD_FLAG,)
) -> str:
    """Simulate a CSV round trip: line breaks become spaces and empty strings become null."""
    replacements = ", ".join(
        f"nullif(translate({name}, chr(13) || chr(10), '  '), '') AS {name}"
        for name in string_columns
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {relation})"


def select_month_batch(month: str) -> str:
    """Select the trip columns of one monthly file."""
    return f"(SELECT {TRIP_COLUMNS} FROM trip_batches WHERE batch_month = '{month}')"


COMMON_COLUMNS = cast_columns(trips.COMMON_SCHEMA)
HISTORY = f"""(
    SELECT {COMMON_COLUMNS}, NULL::VARCHAR AS batch_month FROM stored_trips
    UNION ALL SELECT {COMMON_COLUMNS}, batch_month FROM trip_batches)"""
LOADED = latest_per_key(HISTORY)
DELIVERIES = f"""(
    SELECT {cast_columns(trips.EDITION_SCHEMA)}, batch_month, NULL::TIMESTAMP AS received_at FROM trip_batches
    UNION ALL SELECT {cast_columns(trips.EDITION_SCHEMA)}, batch_month, received_at FROM trip_reissues)"""
LATEST_DELIVERIES = latest_per_key(
    DELIVERIES, "batch_month DESC, received_at DESC NULLS LAST"
)

KEY_TEXT = " || ".join(f"{name}::VARCHAR" for name in trips.KEY_COLUMNS)
KEY_PARTS = "[" + ", ".join(f"{name}::VARCHAR" for name in trips.KEY_COLUMNS) + "]"


def _multiply_uint32(value: str, factor: int) -> str:
    return f"(({value}) * {factor}::UBIGINT & 4294967295)"


def _rotate_left_uint32(value: str, bits: int) -> str:
    return f"((({value}) << {bits} | (({value}) >> {32 - bits})) & 4294967295)"


def with_key_hash(
    relation: str, data_type: str = "INTEGER", hash_column: str = "key_hash"
) -> str:
    """Add a column with the key's 32-bit Murmur3 hash. The magic numbers are Murmur3 constants."""
    word = " + ".join(
        f"ascii(_text[4 * i + {byte + 1}])::UBIGINT * {256**byte}" for byte in range(4)
    )
    mixed_block = _multiply_uint32(
        _rotate_left_uint32(_multiply_uint32("k", 0xCC9E2D51), 15), 0x1B873593
    )
    hash_update = f"(({_rotate_left_uint32(f'xor(h, {mixed_block})', 13)} * 5 + {0xE6546B64}) & 4294967295)::UBIGINT"
    return f"""(
        SELECT * EXCLUDE (_text, _blocks, _a, _b, _c, _d),
               CAST(if(_text IS NULL, 42, _d::BIGINT - (_d >> 31)::BIGINT * 4294967296) AS {data_type}) AS {hash_column}
        FROM (
            SELECT *,
                   {_multiply_uint32("xor(_a, _a >> 16)", 0x85EBCA6B)} AS _b,
                   {_multiply_uint32("xor(_b, _b >> 13)", 0xC2B2AE35)} AS _c,
                   xor(_c, _c >> 16) AS _d
            FROM (
                SELECT *, xor(list_reduce(_blocks, lambda h, k: {hash_update}, 42::UBIGINT), length(_text)::UBIGINT) AS _a
                FROM (
                    SELECT *,
                           [{word} FOR i IN range(length(_text) // 4)]
                           || [ascii(_text[i + 1])::UBIGINT FOR i IN range(length(_text) // 4 * 4, length(_text))]
                           AS _blocks
                    FROM (SELECT *, {KEY_TEXT} AS _text FROM {relation})))))"""


CSV_FIELD_PATTERN = r'(?:"(?:[^"\\]|\\.)*"|[^",][^,]*|)'

# All CSV lines with their unquoted ``fields``, which is null unless the line has exactly 21 fields.
CSV_LINES = rf"""(
    SELECT *, CASE WHEN regexp_full_match(line_text, '(?s){CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN}){{20}}') THEN [
        nullif(if(starts_with(f, '"'), regexp_replace(f[2:-2], '\\(["\\])', '\1', 'g'), f), '')
        FOR f IN regexp_extract_all(line_text || ',', '(?s)({CSV_FIELD_PATTERN}),', 1)] END AS fields
    FROM stored_csv_lines WHERE ends_with(file_name, '.csv'))"""


def parse_csv_value(text: str, data_type: str) -> str:
    """Parse a CSV field as the given type. Invalid values become null."""
    if data_type == "string":
        return text
    if data_type == "timestamp":
        timestamp_pattern = (
            r"\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
        )
        is_valid = rf"regexp_full_match({text}, '{timestamp_pattern}(Z|[-+]\d\d:\d\d)?') AND {text} NOT LIKE '0000%'"
        return f"if({is_valid}, TRY_CAST(regexp_extract({text}, '{timestamp_pattern}') AS TIMESTAMP), NULL)"
    number_pattern = (
        r"-?\d+(\.\d+)?([eE][-+]?\d+)?|NaN|-?Infinity"
        if data_type == "double"
        else r"-?\d+"
    )
    return f"if(regexp_full_match({text}, '{number_pattern}'), TRY_CAST({text} AS {data_type}), NULL)"


def _parsed_lines_sql() -> str:
    select_exprs = []
    validity_checks = ["fields IS NOT NULL"]
    for position, field in enumerate(trips.CSV_SCHEMA, 1):
        data_type = field.dataType.simpleString().removesuffix("_ntz")
        select_exprs.append(
            f"{parse_csv_value(f'fields[{position}]', data_type)} AS {field.name}"
        )
        validity_checks.append(
            f"(fields[{position}] IS NULL OR {field.name} IS NOT NULL)"
        )
    return f"(SELECT *, {' AND '.join(validity_checks)} AS well_formed FROM (SELECT *, {', '.join(select_exprs)} FROM {CSV_LINES}))"


PARSED_LINES = _parsed_lines_sql()
CSV_TARGET = f"(SELECT {TRIP_COLUMNS}, key_hash FROM {PARSED_LINES} WHERE well_formed)"


def merge_on_hash(target: str, batch: str) -> str:
    """Full outer join on the key hash, keeping the target's values for matched rows."""
    return f"""(
        WITH t AS MATERIALIZED {target}, b AS MATERIALIZED {batch}
        SELECT t.* FROM t LEFT JOIN b ON t.key_hash = b.key_hash
        UNION ALL BY NAME SELECT b.* FROM b ANTI JOIN t ON t.key_hash = b.key_hash)"""
