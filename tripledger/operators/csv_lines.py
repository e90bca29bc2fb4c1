"""Parsing of CSV lines into typed rows, and diagnostics for malformed lines.

Every function takes a DataFrame with one row per line, whose text is in ``line_text``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StructType,
    TimestampNTZType,
)

from tripledger.functions import csv_syntax
from tripledger.functions.columns import (
    optimization_barrier,
    quote_identifier,
    quote_identifiers,
)

FILE_NAME = "file_name"
LINE_NO = "line_no"
LINE_TEXT = "line_text"
WELL_FORMED = "well_formed"

# Bit flags for the types a value can be parsed as. Every int is a valid bigint, and every bigint a valid double.
_INT, _BIGINT, _DOUBLE, _TIMESTAMP = 1, 2, 4, 8
_TYPE_NAMES = {
    _INT: "int",
    _BIGINT: "bigint",
    _DOUBLE: "double",
    _TIMESTAMP: "timestamp",
}

# Fields up to this length are low-cardinality codes and amounts. Longer ones, such as timestamps, rarely repeat.
_SHORT_FIELD_LENGTH = 6


def parse_lines(
    lines: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each well-formed line into typed columns, followed by the line's ``keep`` columns."""
    return (
        parse_lines_permissive(lines, schema, keep)
        .filter(WELL_FORMED)
        .drop(WELL_FORMED)
    )


def parse_lines_permissive(
    lines: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse like ``parse_lines``, but return null fields for malformed lines and add a ``well_formed`` flag."""
    line = F.col(LINE_TEXT)
    keep_columns = quote_identifiers(keep)
    fields = F.when(
        csv_syntax.is_well_formed(line, schema), csv_syntax.split_fields(line)
    )
    # Splitting and casting in one projection would generate a method too large for the JVM to compile.
    split_df = lines.withColumn("_split", fields).select(
        optimization_barrier(F.col("_split")).alias("_fields"), *keep_columns
    )
    field_exprs = (
        csv_syntax.parse_field_sql(f"get(_fields, {position})", field.dataType)
        + f" AS {quote_identifier(field.name)}"
        for position, field in enumerate(schema)
    )
    return split_df.selectExpr(
        *field_exprs, *keep_columns, f"_fields IS NOT NULL AS {WELL_FORMED}"
    )


def damaged_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return the malformed lines after line 1, each with a ``reason``.

    The reason is the first that applies of 'blank', 'header', 'field_count' (includes unclosed quotes) and 'bad_value'.
    """
    line = F.col(LINE_TEXT)
    reason = (
        F.when(F.trim(line) == "", "blank")
        .when(csv_syntax.is_header(line, schema), "header")
        .when(~csv_syntax.has_field_count(line, len(schema)), "field_count")
        .otherwise("bad_value")
    )
    malformed_df = lines.filter(
        (F.col(LINE_NO) > 1) & ~csv_syntax.is_well_formed(line, schema)
    )
    return malformed_df.select(FILE_NAME, LINE_NO, LINE_TEXT, reason.alias("reason"))


def infer_field_types(lines: DataFrame, field_count: int) -> DataFrame:
    """Infer the narrowest type that fits all values at each ``field_position``, and count non-nulls as ``filled``.

    Every line with ``field_count`` fields is used, so headers must be filtered out beforehand. A position
    without values defaults to 'string'. Short values are deduplicated and type-checked once each; long ones are
    checked map-side to keep the shuffle small.
    """
    line = F.col(LINE_TEXT)
    short_value = F.col("short")
    field_values = (
        lines.filter(csv_syntax.has_field_count(line, field_count))
        .select(F.posexplode(csv_syntax.split_fields(line)).alias("position", "field"))
        .selectExpr("position", f"{csv_syntax.unquote_field_sql('field')} AS text")
    )
    is_short = F.octet_length("text") <= _SHORT_FIELD_LENGTH
    value_counts = field_values.groupBy(
        "position", F.when(is_short, F.col("text")).alias("short")
    ).agg(
        F.bit_and(F.when(~is_short, _compatible_type_mask(F.col("text")))).alias(
            "types"
        ),
        F.count("text").alias("filled"),
    )
    all_positions = lines.sparkSession.range(0, field_count, 1, 1).selectExpr(
        "int(id) AS position", "0 AS filled"
    )
    type_mask = F.when(
        short_value.isNotNull(), _compatible_type_mask(short_value)
    ).otherwise(F.col("types"))
    position_stats = (
        value_counts.unionByName(all_positions, allowMissingColumns=True)
        .groupBy("position")
        .agg(F.bit_and(type_mask).alias("types"), F.sum("filled").alias("filled"))
    )
    candidates = (
        F.when(F.col("types").bitwiseAND(bit) > 0, name)
        for bit, name in _TYPE_NAMES.items()
    )
    return position_stats.select(
        (F.col("position") + 1).alias("field_position"),
        F.coalesce(*candidates, F.lit("string")).alias("inferred_type"),
        "filled",
    )


def _compatible_type_mask(text: Column) -> Column:
    return (
        F.when(csv_syntax.is_valid_value(text, IntegerType()), _INT | _BIGINT | _DOUBLE)
        .when(csv_syntax.is_valid_value(text, TimestampNTZType()), _TIMESTAMP)
        .when(csv_syntax.is_valid_value(text, LongType()), _BIGINT | _DOUBLE)
        .when(csv_syntax.is_valid_value(text, DoubleType()), _DOUBLE)
        .otherwise(0)
    )
