"""Versioning and change detection for keys that appear in multiple batches.

A *version* is all rows for a key in one batch. Version columns identify a row's batch and define the batch
order, with nulls first. A key has at most one version per batch, so windows and sets over versions stay
small regardless of how many rows the key has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.functions.columns import column, quote_identifier, quote_identifiers
from tripledger.operators.hot_keys import (
    ShufflePartitioning,
    repartition_unless_skewed,
    find_duplicate_key_rows,
    with_key_aggregates,
)
from tripledger.operators.keyed import group_by, window_by


def get_latest_versions(
    rows: DataFrame,
    key: Sequence[str],
    version: Sequence[str],
    partitioning: ShufflePartitioning | None = None,
) -> DataFrame:
    """Return all rows of each key's latest version, distributed according to ``partitioning`` if given."""
    rank = F.struct(*quote_identifiers(version))
    annotated_df = with_key_aggregates(
        rows, key, {"_newest": F.max(rank)}, partitioning
    )
    return annotated_df.filter(rank == F.col("_newest")).drop("_newest")


def compute_net_changes(rows: DataFrame, key: Sequence[str], version: str) -> DataFrame:
    """Compute the minimal inserts and deletes that turn the null-version rows into the ``get_latest_versions`` result.

    Returns one row per distinct row whose count changes, with ``change_type`` ('insert' or 'delete') and ``copies``.
    """
    data_columns = [name for name in rows.columns if name != version]
    delta = F.expr(
        f"bigint({quote_identifier(version)} <=> _newest) - bigint({quote_identifier(version)} IS NULL)"
    )
    contributing_df = with_key_aggregates(
        rows, key, {"_newest": F.max(column(version))}
    ).filter(delta != 0)
    changes_df = (
        group_by(contributing_df, data_columns)
        .agg(F.sum(delta).alias("_gain"))
        .filter("_gain != 0")
    )
    change_type = F.when(F.col("_gain") > 0, "insert").otherwise("delete")
    return changes_df.select(
        *quote_identifiers(data_columns),
        change_type.alias("change_type"),
        F.abs("_gain").alias("copies"),
    )


def summarize_latest(
    rows: DataFrame, key: Sequence[str], version: str, /, **aggregates: Column
) -> DataFrame:
    """Return one row per key with the named aggregates of its latest version.

    Equivalent to aggregating ``get_latest_versions``, but shuffles only the aggregates and needs no join.
    """
    per_version_df = group_by(rows, [*key, version]).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    latest = F.max(F.struct(*quote_identifiers([version, *aggregates]))).alias(
        "_newest"
    )
    per_key_df = group_by(per_version_df, key).agg(latest)
    return per_key_df.select(
        *quote_identifiers(key),
        *(F.col("_newest")[name].alias(name) for name in aggregates),
    )


def classify_version_changes(
    rows: DataFrame, key: Sequence[str], version: str
) -> DataFrame:
    """Return one row per key and version, classifying the change from the key's previous version.

    ``change`` is 'inserted' for the first version, 'unchanged' if both have the same set of distinct rows, and
    'updated' otherwise. ``previous`` is a struct wrapping the previous version value, or null if there is none.
    Rows are compared by value, not by hash: two versions are equal if they have the same distinct row count
    and every row of the later version was last seen in the earlier one.
    """
    data_columns = [name for name in rows.columns if name != version]
    seen_versions = F.sort_array(F.collect_set(F.struct(column(version)))).alias(
        "_seen_in"
    )
    occurrences_df = (
        group_by(repartition_unless_skewed(rows, key), data_columns)
        .agg(seen_versions)
        .select(
            *quote_identifiers(key),
            "_seen_in",
            F.posexplode("_seen_in").alias("_position", "_version"),
        )
    )
    per_version_df = group_by(occurrences_df, [*key, "_version"]).agg(
        F.count("*").alias("_rows"),
        F.when(
            F.min("_position") > 0, F.min(F.get("_seen_in", F.col("_position") - 1))
        ).alias("_all_seen_in"),
    )
    version_window = window_by(per_version_df, key).orderBy("_version")
    previous_version = F.lag("_version").over(version_window)
    is_unchanged = (F.col("_all_seen_in") == previous_version) & (
        F.col("_rows") == F.lag("_rows").over(version_window)
    )
    change_type = (
        F.when(previous_version.isNull(), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    return per_version_df.select(
        *quote_identifiers(key),
        "_version.*",
        previous_version.alias("previous"),
        change_type.alias("change"),
    )


def pair_single_row_versions(
    rows: DataFrame, key: Sequence[str], version: str
) -> DataFrame:
    """Return ``before`` and ``after`` value structs for consecutive versions that have one row each.

    Pairs involving a multi-row version are excluded because their rows cannot be matched unambiguously.
    """
    value_struct = F.struct(
        *quote_identifiers(name for name in rows.columns if name not in (*key, version))
    )
    single_row = F.when(F.count("*") == 1, F.first(value_struct))
    per_version_df = group_by(find_duplicate_key_rows(rows, key), [*key, version]).agg(
        single_row.alias("after")
    )
    before = F.lag("after").over(
        window_by(per_version_df, key).orderBy(column(version))
    )
    pairs_df = per_version_df.select(
        *quote_identifiers([*key, version]), before.alias("before"), "after"
    )
    return pairs_df.filter(F.col("before").isNotNull() & F.col("after").isNotNull())
