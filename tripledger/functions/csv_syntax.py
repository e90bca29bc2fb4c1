"""Expressions that validate and parse lines in the file target's CSV dialect.

Spark's CSV reader is lenient: it accepts unclosed quotes and padded or suffixed numbers, and skips blank lines
and the first line regardless of content. A load rewrites the target from what it read, so it must know exactly
which lines are well formed. One regex per schema validates the lines, and plain casts convert the valid ones.

* A field may be enclosed in double quotes, inside which a backslash escapes a quote or a backslash.
* An empty field, quoted or not, is null. Whitespace is not trimmed.
* Timestamps are ISO 8601 with up to six fractional digits. A UTC offset is allowed but ignored.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tripledger.errors import SchemaMismatchError

# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_ANY_FIELD = r'(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|(?!")[^,]*+)'
_DOUBLE = r"-?\d++(?:\.\d++)?(?:[eE][-+]?\d++)?|NaN|-?Infinity"

_NON_LEAP_MONTH_DAY = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_LEAP_YEAR = r"\d\d(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00"
_DATE = rf"(?!0000)(?:\d{{4}}-(?:{_NON_LEAP_MONTH_DAY})|(?:{_LEAP_YEAR})-02-29)"
_TIMESTAMP = (
    _DATE + r"T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?(?:Z|[-+]\d\d:\d\d)?"
)

# Options that make Spark's CSV writer produce this dialect losslessly.
WRITER_OPTIONS = {
    "header": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def is_well_formed(line: Column, schema: StructType) -> Column:
    """Check that the line has exactly the schema's fields, each empty or valid for its type."""
    field_patterns = (
        rf"(?>{_field_pattern(field.dataType)}(?![^,]))" for field in schema
    )
    return _full_match(line, ",".join(field_patterns))


def has_field_count(line: Column, count: int) -> Column:
    """Check that the line has exactly ``count`` fields and every quoted field ends with its closing quote."""
    return _full_match(line, f"{_ANY_FIELD}(?:,{_ANY_FIELD}){{{count - 1}}}")


def is_header(line: Column, schema: StructType) -> Column:
    """Check whether the line starts with the schema's first column name (case-insensitive) and a comma."""
    prefix = schema.names[0].lower() + ","
    return F.lower(F.substring(line, 1, len(prefix))) == prefix


def is_valid_value(text: Column, data_type: DataType) -> Column:
    """Check that a field's text is a valid number or timestamp of the given type."""
    return _full_match(text, _value_pattern(data_type))


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. The line must be correctly quoted."""
    regex_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"(?s)({_ANY_FIELD}),")
    )
    return F.when(line.contains('"'), regex_fields).otherwise(F.split(line, ","))


def unquote_field_sql(field: str) -> str:
    """Build SQL that unquotes and unescapes a field, returning null if it is empty."""
    content = rf"""regexp_replace(substring({field}, 2, length({field}) - 2), r'\\(["\\])', '$1')"""
    return f"""CASE WHEN {field} IN ('', '""') THEN NULL WHEN startswith({field}, '"') THEN {content} ELSE {field} END"""


def parse_field_sql(field: str, data_type: DataType) -> str:
    """Build SQL that parses a field from a well-formed line as ``data_type``."""
    if isinstance(data_type, StringType):
        return unquote_field_sql(field)
    value_sql = f"""replace({field}, '"')"""
    if isinstance(data_type, TimestampNTZType):
        # Strip the UTC offset, which starts at a '+' or at the third '-' (the date contains the first two).
        value_sql = f"substring_index(substring_index({value_sql}, '+', 1), '-', 3)"
    # try_cast also returns null for an empty string, but only by throwing and catching an exception.
    return (
        f"if({field} = '', NULL, try_cast({value_sql} AS {data_type.simpleString()}))"
    )


def sanitize_text(text: Column) -> Column:
    """Prepare text for a CSV field: replace line-break characters with spaces and empty strings with null."""
    return F.nullif(F.translate(text, "\r\n", "  "), F.lit(""))


def validate_timestamp(ts: Column) -> Column:
    """Return the timestamp unchanged, failing the job if its year is outside the dialect's range of 1 to 9999."""
    error_message = F.concat(
        F.lit("a CSV target could not be read back with the time "), ts.cast("string")
    )
    return F.when(~F.year(ts).between(1, 9999), F.raise_error(error_message)).otherwise(
        ts
    )


def parse_header(line: str) -> list[str] | None:
    """Parse a header into ASCII-lowercased column names, or return None if its quoting is malformed."""
    fields = re.findall(f"(?s)({_ANY_FIELD}),", f"{line},")
    if ",".join(fields) != line:
        return None
    return [
        (field[1:-1] if field.startswith('"') else field).encode().lower().decode()
        for field in fields
    ]


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"(?s)\A(?:{pattern})\z")


def _field_pattern(data_type: DataType) -> str:
    if isinstance(data_type, StringType):
        return _ANY_FIELD
    pattern = _value_pattern(data_type)
    return f'(?:(?![^,])|{pattern}|"(?:{pattern})?")'


def _value_pattern(data_type: DataType) -> str:
    match data_type:
        case IntegerType():
            return _integer_pattern(32)
        case LongType():
            return _integer_pattern(64)
        case DoubleType():
            return _DOUBLE
        case DecimalType(precision=precision, scale=scale):
            return (
                rf"-?(?=\d)0*+\d{{0,{precision - scale}}}(?:\.(?=\d)\d{{0,{scale}}})?"
            )
        case TimestampNTZType():
            return _TIMESTAMP
    raise SchemaMismatchError(
        f"a CSV target cannot hold {data_type.simpleString()} columns"
    )


def _integer_pattern(bits: int) -> str:
    bound = 2 ** (bits - 1)
    safe_digits = len(str(bound)) - 1
    in_range = rf"-?0*\d{{1,{safe_digits}}}|0*+(?:{_at_most_pattern(bound - 1)})|-0*+(?:{_at_most_pattern(bound)})"
    return rf"-?\d{{1,{safe_digits}}}+|(?=-?\d{{{safe_digits + 1}}})(?:{in_range})"


def _at_most_pattern(limit: int) -> str:
    """Build a regex for numbers that have as many digits as ``limit`` and do not exceed it."""
    digits = str(limit)
    less_than_patterns = [
        rf"{digits[:position]}[0-{int(digit) - 1}]\d{{{len(digits) - position - 1}}}"
        for position, digit in enumerate(digits)
        if digit != "0"
    ]
    return "|".join([*less_than_patterns, digits])
