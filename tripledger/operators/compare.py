"""Differences between two tables with the same columns.

The tables are unioned and grouped by all columns. Duplicate rows are therefore aggregated before the shuffle, and
values are compared with grouping semantics: null equals null, NaN equals NaN, and 0.0 equals -0.0.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.functions.columns import quote_identifiers
from tripledger.operators.keyed import group_by


def compare_keys(
    *, before: DataFrame, after: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Compare two tables, returning one row per key found in either.

    ``rows_before`` and ``rows_after`` are the key's row counts. ``same_values`` is true if both tables have the same
    set of distinct rows for the key, and ``same_copies`` if each row also occurs the same number of times.
    """
    return group_by(_count_row_occurrences(before, after), key).agg(
        F.sum("_before").alias("rows_before"),
        F.sum("_after").alias("rows_after"),
        F.bool_and(F.least("_before", "_after") > 0).alias("same_values"),
        F.bool_and(F.col("_before") == F.col("_after")).alias("same_copies"),
    )


def added_rows(*, before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the distinct rows found only in ``after``. ``subtract`` is equivalent but shuffles them twice."""
    return (
        _count_row_occurrences(before, after)
        .filter("_before = 0")
        .select(*quote_identifiers(after.columns))
    )


def _count_row_occurrences(before: DataFrame, after: DataFrame) -> DataFrame:
    combined_df = before.withColumn("_is_after", F.lit(False)).unionByName(
        after.withColumn("_is_after", F.lit(True))
    )
    return group_by(combined_df, before.columns).agg(
        F.count_if(~F.col("_is_after")).alias("_before"),
        F.count_if("_is_after").alias("_after"),
    )
