"""Reports on the changes made by upserting the monthly files in ascending order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripledger import trips
from tripledger.functions.amounts import cents, total
from tripledger.functions.times import UNKNOWN_MONTH, format_month
from tripledger.operators.hot_keys import join_lookup, find_duplicate_key_rows
from tripledger.operators.keyed import count_by, group_by, window_by
from tripledger.operators.versions import (
    get_latest_versions,
    compute_net_changes,
    pair_single_row_versions,
    classify_version_changes,
)
from tripledger.reports.history import edition_history, trip_history
from tripledger.trips import BATCH_MONTH, KEY_COLUMNS, PICKUP_MONTH, RECEIVED_AT


def change_feed(stored: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the minimal set of row deletes and inserts that brings the stored trips up to date."""
    return compute_net_changes(trip_history(stored, batches), KEY_COLUMNS, BATCH_MONTH)


def load_changes(stored: DataFrame, batches: DataFrame) -> DataFrame:
    """Count the inserted, updated, unchanged and retained (not in the batch) keys for each monthly load."""
    changes_df = classify_version_changes(
        trip_history(stored, batches), KEY_COLUMNS, BATCH_MONTH
    )
    load_counts_df = changes_df.groupBy(BATCH_MONTH).agg(
        *map(_count_keys, ("inserted", "updated", "unchanged"))
    )
    # Keys are never deleted, so the key count after a load is the running total of inserts, including stored keys.
    total_key_count = F.sum("inserted_keys").over(Window.orderBy(BATCH_MONTH))
    batch_key_count = (
        F.col("inserted_keys") + F.col("updated_keys") + F.col("unchanged_keys")
    )
    return load_counts_df.withColumn(
        "retained_keys", total_key_count - batch_key_count
    ).filter(F.col(BATCH_MONTH).isNotNull())


def changed_columns(stored: DataFrame, batches: DataFrame) -> DataFrame:
    """Count how often corrections change each non-key column, including changes to and from null."""

    def count_changes(column_name: str) -> Column:
        before = F.col("before")[column_name]
        after = F.col("after")[column_name]
        return F.struct(
            F.lit(column_name).alias("column_name"),
            F.count_if(~before.eqNullSafe(after)).alias("changed"),
            F.count_if(before.isNotNull() & after.isNull()).alias("to_null"),
            F.count_if(before.isNull() & after.isNotNull()).alias("from_null"),
        )

    version_pairs_df = pair_single_row_versions(
        trip_history(stored, batches), KEY_COLUMNS, BATCH_MONTH
    )
    return version_pairs_df.agg(
        F.array(*map(count_changes, trips.VALUE_COLUMNS)).alias("counts")
    ).select(F.inline("counts"))


def discarded_corrections(stored: DataFrame, batches: DataFrame) -> DataFrame:
    """Find keys whose first version, which an insert-only load keeps, differs from their latest version.

    A distinct row belongs to the first version if its minimum version equals the key's minimum, and to the
    latest version if its maximum version equals the key's maximum.
    """
    version = F.struct(BATCH_MONTH)
    version_ranges_df = group_by(
        find_duplicate_key_rows(trip_history(stored, batches), KEY_COLUMNS),
        trips.COLUMNS,
    ).agg(F.min(version).alias("since"), F.max(version).alias("until"))
    totals_df = group_by(version_ranges_df, [*KEY_COLUMNS, "since", "until"]).agg(
        total(cents("total_amount")).alias("amount")
    )
    key_window = window_by(totals_df, KEY_COLUMNS)
    flagged_df = totals_df.withColumns(
        {
            "in_first": F.col("since") == F.min("since").over(key_window),
            "in_last": F.col("until") == F.max("until").over(key_window),
        }
    )
    key_summary_df = flagged_df.groupBy(*KEY_COLUMNS).agg(
        F.min("since")[BATCH_MONTH].alias("kept_month"),
        F.max("until")[BATCH_MONTH].alias("latest_month"),
        total(F.when(F.col("in_first"), F.col("amount"))).alias("kept_total"),
        total(F.when(F.col("in_last"), F.col("amount"))).alias("latest_total"),
        F.bool_or(F.col("in_first") != F.col("in_last")).alias("differs"),
    )
    return key_summary_df.filter("differs").drop("differs")


def edition_changes(batches: DataFrame, reissues: DataFrame) -> DataFrame:
    """Count added, withdrawn, changed and unchanged keys in each republished edition relative to the previous one."""
    # Unlike a join, an IN filter is pushed down to the scan and prunes files that were never republished.
    reissued_months = [
        month for (month,) in reissues.select(BATCH_MONTH).distinct().collect()
    ]
    history_df = edition_history(
        batches.filter(F.col(BATCH_MONTH).isin(reissued_months)), reissues
    )
    transition_counts_df = (
        classify_version_changes(history_df, [*KEY_COLUMNS, BATCH_MONTH], RECEIVED_AT)
        .groupBy(BATCH_MONTH, RECEIVED_AT, "previous")
        .agg(
            F.count("*").alias("keys"), _count_keys("updated"), _count_keys("unchanged")
        )
    )
    edition_counts_df = transition_counts_df.groupBy(BATCH_MONTH, RECEIVED_AT).agg(
        F.sum("keys").alias("keys"),
        F.max(F.struct("previous", "updated_keys", "unchanged_keys")).alias("nearest"),
    )
    # A key that reappears after a gap is absent from the immediately preceding edition, so it counts as added.
    edition_window = Window.partitionBy(BATCH_MONTH).orderBy(RECEIVED_AT)
    is_consecutive = F.col("nearest.previous") == F.lag(F.struct(RECEIVED_AT)).over(
        edition_window
    )
    changed_count = F.when(is_consecutive, F.col("nearest.updated_keys")).otherwise(0)
    unchanged_count = F.when(is_consecutive, F.col("nearest.unchanged_keys")).otherwise(
        0
    )
    return edition_counts_df.select(
        BATCH_MONTH,
        RECEIVED_AT,
        (F.col("keys") - changed_count - unchanged_count).alias("added_keys"),
        (
            F.lag("keys", 1, 0).over(edition_window) - changed_count - unchanged_count
        ).alias("withdrawn_keys"),
        changed_count.alias("changed_keys"),
        unchanged_count.alias("same_keys"),
    ).filter(F.col(RECEIVED_AT).isNotNull())


def withdrawn_trips(batches: DataFrame, reissues: DataFrame) -> DataFrame:
    """Find rows that remain after all loads but are missing from their month's ``newest_edition``.

    An upsert never deletes, so these are the rows to remove if the publisher is the source of truth.
    """
    latest_editions_df = reissues.groupBy(BATCH_MONTH).agg(
        F.max(RECEIVED_AT).alias("newest_edition")
    )
    history_df = join_lookup(
        edition_history(batches, reissues), latest_editions_df, [BATCH_MONTH], "left"
    )
    latest_df = get_latest_versions(history_df, KEY_COLUMNS, [BATCH_MONTH, RECEIVED_AT])
    return latest_df.filter(~F.col(RECEIVED_AT).eqNullSafe(F.col("newest_edition")))


def late_arrivals(stored: DataFrame, batches: DataFrame) -> DataFrame:
    """Count first-seen and resent rows per monthly file and pickup month."""
    versions_df = count_by(
        trip_history(stored, batches), [*KEY_COLUMNS, BATCH_MONTH], "rows"
    )
    is_first_version = (
        F.row_number().over(window_by(versions_df, KEY_COLUMNS).orderBy(BATCH_MONTH))
        == 1
    )
    pickup_month = format_month(trips.PICKUP)
    timing = (
        F.when(F.isnull(trips.PICKUP), UNKNOWN_MONTH)
        .when(pickup_month < F.col(BATCH_MONTH), "late")
        .when(pickup_month == F.col(BATCH_MONTH), "on_time")
        .otherwise("future")
    )
    return (
        versions_df.withColumn(
            "first_rows", F.when(is_first_version, F.col("rows")).otherwise(0)
        )
        .filter(F.col(BATCH_MONTH).isNotNull())
        .groupBy(BATCH_MONTH, pickup_month.alias(PICKUP_MONTH), timing.alias("timing"))
        .agg(
            F.sum("first_rows").alias("first_seen_rows"),
            F.sum(F.col("rows") - F.col("first_rows")).alias("resent_rows"),
        )
    )


def _count_keys(change: str) -> Column:
    return F.count_if(F.col("change") == change).alias(f"{change}_keys")
