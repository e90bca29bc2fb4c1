"""Null-safe grouping and joins on a composite key.

Grouping tolerates skewed keys because Spark runs a partial aggregation before the shuffle. A window or join sends
all rows for a key to one task, so use ``hot_keys`` instead for data that has not been aggregated yet.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from tripledger.functions.columns import quote_identifier, quote_identifiers


def group_by(df: DataFrame, columns: Sequence[str]) -> GroupedData:
    """Group by the given columns. Timestamp columns come first in the output, which speeds up sorting."""
    return df.groupBy(*quote_identifiers(_order_timestamps_first(df, columns)))


def window_by(df: DataFrame, columns: Sequence[str]) -> WindowSpec:
    """Return a window spec partitioned by the given columns."""
    return Window.partitionBy(*quote_identifiers(_order_timestamps_first(df, columns)))


def distinct_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Select the key columns and deduplicate them."""
    return df.select(*quote_identifiers(key)).distinct()


def count_by(df: DataFrame, columns: Sequence[str], count_column: str) -> DataFrame:
    """Count the rows for each distinct combination of the given columns."""
    return group_by(df, columns).agg(F.count("*").alias(count_column))


def join_on_key(
    left_df: DataFrame,
    right_df: DataFrame,
    key: Sequence[str],
    how: str,
    non_null_columns: Sequence[str] = (),
) -> DataFrame:
    """Run a null-safe equi-join, keeping the key columns of ``left_df``. A full join coalesces both sides' keys.

    ``non_null_columns`` are extra join columns that are never null. They use ``=`` to preserve partitioning on them.
    """
    if not key:
        raise ValueError("a key needs at least one column")
    operators = dict.fromkeys(
        _order_timestamps_first(left_df, key), "<=>"
    ) | dict.fromkeys(non_null_columns, "=")
    aliases = {
        name: f"_other_key_{position}" for position, name in enumerate(operators)
    }
    condition = F.expr(
        " AND ".join(
            f"{quote_identifier(name)} {operators[name]} {alias}"
            for name, alias in aliases.items()
        )
    )
    joined_df = left_df.join(right_df.withColumnsRenamed(aliases), condition, how)
    if how == "full":
        joined_df = joined_df.withColumns(
            {
                name: F.coalesce(quote_identifier(name), alias)
                for name, alias in aliases.items()
            }
        )
    return joined_df.drop(*aliases.values())


def _order_timestamps_first(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Move timestamp columns to the front to speed up sorting.

    Spark sorts on a prefix of the first column and reads full rows only on ties, which are rare for timestamps.
    """
    timestamp_columns = {
        field.name
        for field in df.schema
        if isinstance(field.dataType, TimestampNTZType | TimestampType)
    }
    return sorted(columns, key=lambda name: name not in timestamp_columns)
