"""Samples and previews for trial runs."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripledger.functions.columns import quote_identifiers
from tripledger.functions.keys import key_digest


def sample_rows(
    df: DataFrame, fractions: Sequence[float], seed: int | None = None
) -> DataFrame:
    """Draw one independent Bernoulli sample per fraction, labelled by a leading ``fraction`` column."""
    samples = (
        df.sample(
            fraction=fraction, seed=None if seed is None else hash((seed, index))
        ).select(F.lit(fraction).alias("fraction"), "*")
        for index, fraction in enumerate(map(float, fractions))
    )
    return reduce(DataFrame.unionByName, samples)


def sample_by_key(
    df: DataFrame, key: Sequence[str], fraction: float, seed: int = 0
) -> DataFrame:
    """Sample a ``fraction`` of the keys by hash and return all of their rows.

    Selection depends only on the key and the seed, so tables with the same key types keep the same keys
    on every run, and no shuffle is needed.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"a fraction lies between 0 and 1, not at {fraction}")
    key_hash = F.shiftrightunsigned(key_digest(key, seed), 2)
    return df.filter(key_hash < int(fraction * 2**62))


def first_rows(df: DataFrame, limit: int, order_by: Sequence[str]) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by``, breaking ties on the other columns for determinism."""
    return df.orderBy(*_total_order(df, order_by)).limit(limit)


def first_rows_per_group(
    df: DataFrame, group_column: str, limit: int, order_by: Sequence[str]
) -> DataFrame:
    """Return the ``first_rows`` of each group, numbered from 1 in ``row_position``.

    Each input partition emits at most ``limit`` rows per group, so no task receives a whole group. Spark applies
    this optimization itself for small limits; larger limits need an explicit per-partition ranking.
    """
    sort_columns = _total_order(df, order_by)

    def take_top_n(candidates_df: DataFrame, *partition_columns: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*quote_identifiers(partition_columns)).orderBy(
                *sort_columns
            )
        )
        return candidates_df.withColumn("row_position", row_number).filter(
            F.col("row_position") <= limit
        )

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        tagged_df = df.withColumn("_slice", F.spark_partition_id())
        return take_top_n(
            take_top_n(tagged_df, group_column, "_slice").drop("_slice"), group_column
        )
    return take_top_n(df, group_column)


def _total_order(df: DataFrame, order_by: Sequence[str]) -> list[Column]:
    return quote_identifiers(
        [*order_by, *(name for name in df.columns if name not in order_by)]
    )
