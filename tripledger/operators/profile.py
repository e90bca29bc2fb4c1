"""Data profiling with exact column statistics per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tripledger.functions.amounts import finite_or_null
from tripledger.functions.columns import any_of, column, quote_identifier


def profile_columns(
    df: DataFrame, group_column: str, columns: Sequence[str]
) -> DataFrame:
    """Compute row, null and distinct counts and the finite numeric range for each group and column.

    All columns are profiled in one scan. Values are unpivoted into one column per data type, since casting to double
    would make distinct large integers collide. Equal values are partially aggregated before the shuffle.
    """
    data_types = [df.schema[name].dataType for name in columns]
    value_columns = {
        data_type: f"_slot_{index}"
        for index, data_type in enumerate(dict.fromkeys(data_types))
    }
    typed_nulls = {
        alias: F.expr(f"CAST(NULL AS {data_type.simpleString()}) AS {alias}")
        for data_type, alias in value_columns.items()
    }
    value_structs = (
        F.struct(
            F.expr(f"{position} AS _position"),
            *{
                **typed_nulls,
                alias: F.expr(f"{quote_identifier(name)} AS {alias}"),
            }.values(),
        )
        for position, (name, alias) in enumerate(
            zip(columns, map(value_columns.get, data_types))
        )
    )
    value_counts_df = (
        df.select(column(group_column), F.inline(F.array(*value_structs)))
        .groupBy(column(group_column), "_position", *typed_nulls)
        .agg(F.count("*").alias("_rows"))
    )
    is_not_null = any_of(f"{alias} IS NOT NULL" for alias in typed_nulls)
    finite_values = [
        finite_or_null(F.col(alias))
        for data_type, alias in value_columns.items()
        if isinstance(data_type, NumericType)
    ]
    numeric_value = F.coalesce(*finite_values, F.lit(None).cast("double"))
    column_name = F.get(F.lit(list(columns)), "_position").alias("column_name")
    return value_counts_df.groupBy(column(group_column), column_name).agg(
        F.sum("_rows").alias("row_count"),
        F.sum(F.when(is_not_null, 0).otherwise(F.col("_rows"))).alias("null_count"),
        F.count_if(is_not_null).alias("distinct_count"),
        F.min(numeric_value).alias("min_value"),
        F.max(numeric_value).alias("max_value"),
    )
