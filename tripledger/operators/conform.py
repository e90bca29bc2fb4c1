"""Column selection and type casting to conform a DataFrame to a target schema."""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StructField,
    StructType,
)

from tripledger.errors import SchemaMismatchError
from tripledger.functions.columns import any_of, count_true, quote_identifier
from tripledger.functions.declared import (
    declared_size,
    exceeds_size_sql,
    cast_to_declared_sql,
)


def select_required_columns(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Select columns by case-insensitive name, returning them in the given order and casing.

    Other columns are dropped. Raises ``SchemaMismatchError`` if a column is missing or ambiguous.
    """
    if df.columns == list(column_names):
        return df
    name_counts = Counter(name.lower() for name in df.columns)
    missing = [name for name in column_names if name_counts[name.lower()] == 0]
    if missing:
        raise SchemaMismatchError(f"missing columns: {missing}")
    ambiguous = [name for name in column_names if name_counts[name.lower()] > 1]
    if ambiguous:
        raise SchemaMismatchError(f"columns that occur more than once: {ambiguous}")
    source_names = {name.lower(): name for name in df.columns}
    return df.selectExpr(
        *(
            f"{quote_identifier(source_names[name.lower()])} AS {quote_identifier(name)}"
            for name in column_names
        )
    )


def cast_columns(
    df: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the schema's columns cast to its types, followed by the ``keep`` columns unchanged.

    Values are never nulled or truncated: casting a fractional value to an integer column fails the job.
    """
    selected_df = select_required_columns(df, [*schema.names, *keep])
    source_types = _get_column_types(selected_df)
    casts = {
        field.name: _build_cast_expr(field, source_types[field.name])
        for field in schema
        if source_types[field.name] != field.dataType
    }
    return _replace_columns(selected_df, casts) if casts else selected_df


def conform_to_schema(
    df: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``keep`` columns unchanged, followed by the schema's columns cast to their declared types.

    Values that overflow their column become null and are counted in a trailing ``lost_values`` column.
    """
    selected_df = select_required_columns(df, [*keep, *schema.names])
    overflow_conditions = build_overflow_conditions(selected_df, schema)
    casts = _build_conversion_exprs(selected_df, schema)
    # The cast returns null on type overflow but does not enforce the declared size.
    for field in filter(declared_size, schema):
        casts[field.name] = (
            f"if({overflow_conditions[field.name]}, NULL, {casts[field.name]})"
        )
    return _replace_columns(
        selected_df.withColumn("lost_values", count_true(overflow_conditions.values())),
        casts,
    )


def fit_rows(df: DataFrame, schema: StructType, keep: Sequence[str] = ()) -> DataFrame:
    """Drop rows that overflow the schema's declared types and cast the rest. The ``keep`` columns come last."""
    selected_df = select_required_columns(df, [*schema.names, *keep])
    has_overflow = any_of(build_overflow_conditions(selected_df, schema).values())
    return _replace_columns(
        selected_df.filter(~has_overflow), _build_conversion_exprs(selected_df, schema)
    )


def count_nonconforming_rows(df: DataFrame, schema: StructType) -> tuple[int, int]:
    """Return the total row count and the number of rows that ``fit_rows`` would drop."""
    selected_df = select_required_columns(df, schema.names)
    has_overflow = any_of(build_overflow_conditions(selected_df, schema).values())
    return tuple(selected_df.agg(F.count("*"), F.count_if(has_overflow)).first())


def build_overflow_conditions(df: DataFrame, schema: StructType) -> dict[str, str]:
    """Build a SQL overflow predicate for each column whose values could be too large for its declared field."""
    source_types = _get_column_types(df)
    conditions = {
        field.name: exceeds_size_sql(field, source_types[field.name])
        for field in schema
    }
    return {
        name: condition
        for name, condition in conditions.items()
        if condition is not None
    }


def _build_conversion_exprs(df: DataFrame, schema: StructType) -> dict[str, str]:
    source_types = _get_column_types(df)
    return {
        field.name: cast_to_declared_sql(field, source_types[field.name])
        for field in schema
    }


def _get_column_types(df: DataFrame) -> dict[str, DataType]:
    return {field.name: field.dataType for field in df.schema}


def _replace_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    return df.selectExpr(
        *(
            f"{expressions.get(name, quote_identifier(name))} AS {quote_identifier(name)}"
            for name in df.columns
        )
    )


def _build_cast_expr(field: StructField, source_type: DataType) -> str:
    value = quote_identifier(field.name)
    target_type = field.dataType.simpleString()
    if isinstance(source_type, FractionalType) and isinstance(
        field.dataType, IntegralType
    ):
        int_value = f"try_cast({value} AS {target_type})"
        error_message = (
            f"concat({field.name!r}, ' must be a whole number, not ', {value})"
        )
        return f"if({int_value} <=> {value}, {int_value}, raise_error({error_message}))"
    return f"CAST({value} AS {target_type})"
