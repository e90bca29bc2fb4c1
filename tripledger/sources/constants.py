"""Constant DataFrames embedded in the query plan, so reading them does not start a Python worker."""

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripledger.functions.columns import quote_identifier


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {quote_identifier(field.name)}"
        for field in schema
    )
    return spark.range(0).limit(0).selectExpr(*null_exprs)


def create_report_df(
    spark: SparkSession, records: Sequence[NamedTuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from a job's report records, with the columns in ``schema_ddl``."""
    schema = StructType.fromDDL(schema_ddl)
    if not records:
        return create_empty_df(spark, schema)
    return spark.createDataFrame(
        pa.Table.from_pylist([record._asdict() for record in records]), schema
    )
