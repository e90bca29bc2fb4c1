"""Sketch-based estimates. Each takes one scan and shuffles a small summary per group instead of rows.

Groups are batches, such as monthly files, so the unpartitioned windows across groups contain only a few rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.functions.amounts import finite_or_null
from tripledger.functions.columns import column, quote_identifiers
from tripledger.functions.keys import key_digest

# HyperLogLog with 2^17 registers takes 128 KB and has a standard error of 0.3%.
_REGISTER_BITS = 17

# Each input partition yields a sketch. Pre-merge them in this many salt buckets so no single task receives them all.
_MERGE_SALT_BUCKETS = 256

# A quantile's rank error is at most the number of values divided by this accuracy.
_QUANTILE_ACCURACY = 4000


def estimate_distinct_keys(df: DataFrame, key: Sequence[str], group: str) -> DataFrame:
    """Return each group's exact ``row_count`` and estimates of its distinct ``keys`` and running ``cumulative_keys``."""
    cumulative_window = Window.orderBy(column(group)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return _build_hll_sketches(df, key, [group]).select(
        column(group),
        "row_count",
        F.least(F.hll_sketch_estimate("_sketch"), "row_count").alias("keys"),
        F.hll_sketch_estimate(F.hll_union_agg("_sketch").over(cumulative_window)).alias(
            "cumulative_keys"
        ),
    )


def estimate_overlap(
    *, target: DataFrame, batch: DataFrame, key: Sequence[str], group: str
) -> DataFrame:
    """Estimate, per batch group, the ``matched_keys`` already in the target and the ``new_keys`` not yet in it.

    New keys are the union's cardinality minus the target's, so the error is relative to the union's size.
    """
    batch_df = _build_hll_sketches(batch, key, [group]).withColumn(
        "_is_target", F.lit(False)
    )
    target_df = (
        _build_hll_sketches(target, key, [])
        .filter("row_count > 0")
        .withColumn("_is_target", F.lit(True))
    )
    target_sketch = F.max(F.when(F.col("_is_target"), F.col("_sketch"))).over(
        Window.partitionBy()
    )
    sketches = batch_df.unionByName(target_df, allowMissingColumns=True).withColumn(
        "_target", target_sketch
    )
    key_count = F.hll_sketch_estimate("_sketch")
    cardinality_delta = F.hll_sketch_estimate(
        F.hll_union("_sketch", "_target")
    ) - F.hll_sketch_estimate("_target")
    new_key_count = F.least(
        F.greatest(F.coalesce(cardinality_delta, key_count), F.lit(0)), key_count
    )
    return sketches.filter(~F.col("_is_target")).select(
        column(group),
        (key_count - new_key_count).alias("matched_keys"),
        new_key_count.alias("new_keys"),
    )


def estimate_quantiles(
    df: DataFrame, group: str, column_names: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate each percentile per group and column from finite values. Pairs with no finite values yield no rows."""
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(finite_or_null(column(name))).alias("value_count"),
            F.percentile_approx(
                finite_or_null(column(name)), fractions, _QUANTILE_ACCURACY
            ).alias("_estimates"),
        )
        for name in column_names
    )
    percentile = F.get(F.lit(list(percentiles)), "_position").alias("pct")
    return (
        df.groupBy(column(group))
        .agg(F.array(*summaries).alias("_summaries"))
        .select(column(group), F.inline("_summaries"))
        .select("*", F.posexplode("_estimates").alias("_position", "estimate"))
        .select(column(group), "column_name", percentile, "value_count", "estimate")
    )


def _build_hll_sketches(
    df: DataFrame, key: Sequence[str], group_columns: Sequence[str]
) -> DataFrame:
    salted_groups = df.withColumn(
        "_lane", F.spark_partition_id() % _MERGE_SALT_BUCKETS
    ).groupBy(*quote_identifiers(group_columns), "_lane")
    partial_sketches = salted_groups.agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(key_digest(key), _REGISTER_BITS).alias("_sketch"),
    )
    return partial_sketches.groupBy(*quote_identifiers(group_columns)).agg(
        F.sum("row_count").alias("row_count"),
        F.hll_union_agg("_sketch").alias("_sketch"),
    )
