"""Audits of trip keys, key hashes, and consistency between targets."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger import trips
from tripledger.functions.columns import any_of
from tripledger.functions.keys import NULL_KEY_HASH, key_digest, key_hash, key_text
from tripledger.functions.times import to_epoch_micros
from tripledger.operators.compare import compare_keys
from tripledger.operators.conform import cast_columns, select_required_columns
from tripledger.operators.hot_keys import (
    hot_key_condition,
    join_lookup_with_hot_keys,
    join_lookup,
    find_duplicate_key_rows,
)
from tripledger.operators.keyed import count_by, distinct_keys, group_by, join_on_key
from tripledger.operators.proximity import group_nearby
from tripledger.reports.history import trip_history
from tripledger.scratch import materialize
from tripledger.trips import BATCH_MONTH, KEY_COLUMNS, KEY_HASH

# Approximate maximum number of keys sorted per task. Determines the partition count for collision detection.
_KEYS_PER_TASK = 500_000


def duplicate_keys(stored: DataFrame, batches: DataFrame) -> DataFrame:
    """Find keys duplicated in the target or within one file, classified as 'repeat', 'reversal' or 'conflict'.

    Reversals are detected by grouping on the absolute fare, which avoids a self-join on the key.
    """
    fare = F.col("fare_amount")
    duplicates_df = find_duplicate_key_rows(
        trip_history(stored, batches), [*KEY_COLUMNS, BATCH_MONTH]
    )
    row_counts_df = count_by(duplicates_df, [*trips.COLUMNS, BATCH_MONTH], "row_count")
    fare_stats_df = group_by(
        row_counts_df.withColumn("magnitude", F.abs(fare)),
        [*KEY_COLUMNS, BATCH_MONTH, "magnitude"],
    ).agg(
        F.sum("row_count").alias("row_count"),
        F.count("*").alias("distinct_rows"),
        (F.min(fare) < F.max(fare)).alias("reversed"),
    )
    kind = (
        F.when(F.sum("distinct_rows") == 1, "repeat")
        .when(F.bool_or("reversed"), "reversal")
        .otherwise("conflict")
    )
    key_stats_df = group_by(fare_stats_df, [*KEY_COLUMNS, BATCH_MONTH]).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("distinct_rows").alias("distinct_rows"),
        kind.alias("kind"),
    )
    source_name = F.coalesce(BATCH_MONTH, F.lit("stored")).alias("source_name")
    return key_stats_df.select(
        source_name, *KEY_COLUMNS, "row_count", "distinct_rows", "kind"
    )


def hash_collisions(stored: DataFrame, batches: DataFrame) -> DataFrame:
    """Find 32-bit hashes shared by multiple keys, with the cause: 'null_key', 'same_text' or 'collision'."""
    hash_window = Window.partitionBy(KEY_HASH, "lane")
    key = F.struct(*KEY_COLUMNS)
    candidate_keys_df = (
        _repartition_by_hash(trip_history(stored, batches).select(*KEY_COLUMNS))
        .withColumn(
            "repeat", F.lag(key).over(hash_window.orderBy(*KEY_COLUMNS)).eqNullSafe(key)
        )
        .filter("NOT repeat")
        .withColumn("shared", F.count("*").over(hash_window) > 1)
        .filter(F.col("shared") | (F.col(KEY_HASH) == NULL_KEY_HASH))
    )
    salted_counts_df = candidate_keys_df.groupBy(KEY_HASH, "lane").agg(
        F.count("*").alias("keys"),
        F.count_distinct(key_text(KEY_COLUMNS)).alias("texts"),
    )
    cause = (
        F.when(F.count("lane") > 0, "null_key")
        .when(F.sum("texts") == 1, "same_text")
        .otherwise("collision")
    )
    return (
        salted_counts_df.groupBy(KEY_HASH)
        .agg(
            F.sum("keys").alias("key_count"),
            F.sum("texts").alias("text_count"),
            cause.alias("cause"),
        )
        .filter(F.col("key_count") > 1)
    )


def trips_lost_to_hash_matches(stored: DataFrame, batches: DataFrame) -> DataFrame:
    """Find new trips that a hash-matched load would discard because their hash already exists in the target."""
    new_keys_df = join_on_key(
        distinct_keys(batches, KEY_COLUMNS),
        distinct_keys(stored, KEY_COLUMNS),
        KEY_COLUMNS,
        "left_anti",
    )
    hashed_df = new_keys_df.withColumn(KEY_HASH, key_hash(KEY_COLUMNS).cast("string"))
    hash_counts_df = count_by(_select_stored_hashes(stored), [KEY_HASH], "stored_rows")
    # The keys are distinct, so the only possible skew is on the hash shared by keys containing a null.
    lost_keys_df = join_lookup_with_hot_keys(
        hashed_df,
        hash_counts_df,
        [KEY_HASH],
        "inner",
        F.col(KEY_HASH) == str(NULL_KEY_HASH),
    )
    return join_lookup(
        batches,
        materialize(lost_keys_df.withColumn(KEY_HASH, F.col(KEY_HASH).cast("int"))),
        KEY_COLUMNS,
        "inner",
    )


def hash_matched_growth(
    stored: DataFrame, batches: DataFrame, runs: int = 3
) -> DataFrame:
    """Compute the target's cumulative ``added_rows`` after each repeated hash-matched load, per monthly file.

    Each load multiplies a hash's target row count by its row count in the file, so the result can be derived
    from counts alone. It is a double because it grows exponentially.
    """
    hashed_df = batches.select(
        BATCH_MONTH, key_hash(KEY_COLUMNS).cast("string").alias(KEY_HASH)
    )
    batch_counts_df = count_by(hashed_df, [KEY_HASH, BATCH_MONTH], "factor")
    counts_df = join_on_key(
        batch_counts_df,
        count_by(_select_stored_hashes(stored), [KEY_HASH], "before"),
        [KEY_HASH],
        "left",
    )
    histogram_df = count_by(
        counts_df.fillna({"before": 0}), [BATCH_MONTH, "factor", "before"], "hashes"
    )
    count_after_run = F.greatest("before", F.lit(1)) * F.pow("factor", "run")
    return (
        histogram_df.withColumn("run", F.explode(F.lit(list(range(1, runs + 1)))))
        .groupBy(BATCH_MONTH, "run")
        .agg(
            F.sum((count_after_run - F.col("before")) * F.col("hashes")).alias(
                "added_rows"
            )
        )
    )


def stale_hashes(stored: DataFrame) -> DataFrame:
    """Find stored rows with a 'missing' or 'stale' hash, which a hash-matched reload would insert again."""
    problem = F.when(F.isnull(KEY_HASH), "missing").otherwise("stale")
    hashes_df = _select_stored_hashes(stored).withColumn(
        "expected_hash", key_hash(KEY_COLUMNS).cast("string")
    )
    return hashes_df.filter(
        ~F.col(KEY_HASH).eqNullSafe(F.col("expected_hash"))
    ).withColumn("problem", problem)


def reconcile(files: DataFrame, database: DataFrame) -> DataFrame:
    """Return the keys whose rows differ between the CSV target and the database, with the mismatch type."""
    comparison_df = compare_keys(
        before=cast_columns(files, trips.COMMON_SCHEMA),
        after=cast_columns(database, trips.COMMON_SCHEMA),
        key=KEY_COLUMNS,
    )
    file_rows = F.col("rows_before")
    database_rows = F.col("rows_after")
    status = (
        F.when(database_rows == 0, "only_file")
        .when(file_rows == 0, "only_database")
        .when(~F.col("same_values"), "values_differ")
        .otherwise("copies_differ")
    )
    return comparison_df.filter(~F.col("same_copies")).select(
        *KEY_COLUMNS,
        status.alias("status"),
        file_rows.alias("file_rows"),
        database_rows.alias("database_rows"),
    )


def retimed_trips(
    stored: DataFrame, batches: DataFrame, tolerance: timedelta = timedelta(seconds=5)
) -> DataFrame:
    """Find near-duplicate keys caused by clock drift, each with its group's first pickup and dropoff times.

    Keys with the same vendor and route are linked if both timestamps are within ``tolerance``. Groups are the
    connected components of these links. Keys containing a null are excluded.
    """
    keys_df = trip_history(stored, batches).select(*KEY_COLUMNS).dropna()
    points_df = keys_df.withColumns(
        {
            "start": to_epoch_micros(trips.PICKUP),
            "end": to_epoch_micros(trips.DROPOFF_DATETIME),
        }
    )
    group_columns = [
        trips.VENDOR_ID,
        trips.PICKUP_LOCATION_ID,
        trips.DROPOFF_LOCATION_ID,
    ]
    return group_nearby(
        points_df, group_columns, "start", "end", tolerance // timedelta(microseconds=1)
    ).select(
        *KEY_COLUMNS,
        F.col("first")[trips.PICKUP].alias("first_pickup"),
        F.col("first")[trips.DROPOFF_DATETIME].alias("first_dropoff"),
        "group_size",
    )


def _repartition_by_hash(keys_df: DataFrame) -> DataFrame:
    """Repartition keys by hash and ``lane`` into partitions of bounded size. Duplicate keys may remain.

    All keys containing a null share one hash, so ``lane`` salts them with their digest. It is null for other keys.
    """
    num_partitions = max(
        keys_df.count() // _KEYS_PER_TASK + 1,
        keys_df.sparkSession.sparkContext.defaultParallelism,
    )
    is_hot_key = hot_key_condition(keys_df, KEY_COLUMNS, share=0.5 / num_partitions)
    if is_hot_key is not None:
        keys_df = keys_df.filter(~is_hot_key).unionByName(
            keys_df.filter(is_hot_key).distinct()
        )
    salt = F.when(
        any_of(f"{name} IS NULL" for name in KEY_COLUMNS), key_digest(KEY_COLUMNS)
    )
    return keys_df.withColumns(
        {KEY_HASH: key_hash(KEY_COLUMNS), "lane": salt}
    ).repartition(num_partitions, KEY_HASH, "lane")


def _select_stored_hashes(stored: DataFrame) -> DataFrame:
    """Select the key and hash, casting the hash to string: it is text in the database but numeric in CSV files."""
    return select_required_columns(stored, [*KEY_COLUMNS, KEY_HASH]).withColumn(
        KEY_HASH, F.col(KEY_HASH).cast("string")
    )
