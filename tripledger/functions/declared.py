"""Declared column types: a Spark type plus a maximum integer precision or string length."""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
)

from tripledger.functions.columns import quote_identifier

_SIZE_METADATA_KEY = "size"


def declared_field(
    name: str, data_type: DataType, size: int | None = None
) -> StructField:
    """Create a nullable field with a declared limit of ``size`` digits or characters."""
    return StructField(
        name, data_type, metadata={_SIZE_METADATA_KEY: size} if size else None
    )


def declared_size(field: StructField) -> int | None:
    """Return the field's size limit in digits or characters, or None if it has no limit."""
    return field.metadata.get(_SIZE_METADATA_KEY)


def exceeds_size_sql(field: StructField, source_type: DataType) -> str | None:
    """Build a null-safe SQL predicate that is true where the field's column exceeds its declared size.

    Return None if every value of ``source_type`` fits. Numbers are compared with the smallest value that would
    overflow after rounding, which is much cheaper than casting them and also catches NaN.
    """
    name = quote_identifier(field.name)
    size = declared_size(field)
    target_type = field.dataType
    if isinstance(target_type, DecimalType) and target_type != source_type:
        limit = f"{'9' * (target_type.precision - target_type.scale)}.{'9' * target_type.scale}5"
    elif size is None:
        return None
    elif isinstance(target_type, StringType):
        return f"(length({name}) > {size}) IS TRUE"
    else:
        limit = f"{'9' * size}.5"
    if isinstance(source_type, IntegralType):
        # A fractional limit would make Spark cast every integer to decimal.
        max_value = limit.partition(".")[0] or "0"
        return f"({name} < -{max_value} OR {name} > {max_value}) IS TRUE"
    return f"({name} <= -{limit} OR {name} >= {limit}) IS TRUE"


def cast_to_declared_sql(field: StructField, source_type: DataType) -> str:
    """Build SQL that casts the field's column to its declared type. Values must fit the declared size.

    Empty strings become null. Numbers are rounded half away from zero using their shortest decimal
    representation, so 1.005 becomes 1.01.
    """
    value = quote_identifier(field.name)
    if isinstance(field.dataType, StringType):
        return f"nullif(CAST({value} AS string), '')"
    if isinstance(field.dataType, IntegralType) and isinstance(
        source_type, FractionalType
    ):
        value = f"round({value})"
    return (
        value
        if source_type == field.dataType
        else f"try_cast({value} AS {field.dataType.simpleString()})"
    )
