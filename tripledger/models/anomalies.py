"""Anomaly scoring for incoming trips, based on histograms of the trips already loaded.

For each feature, a value's *rarity* is the inverse of the fraction of loaded trips whose value is at most as frequent.
The score is the base-10 logarithm of the mean rarity. Normal trips score below 1, each additional point means
ten times rarer, and a single impossible value is enough to produce a high score.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tripledger import trips
from tripledger.functions.columns import optimization_barrier, json_literal
from tripledger.models.features import (
    TRIP_WEIGHT,
    log_scale_bin,
    trip_duration_minutes,
    with_trip_weights,
)
from tripledger.operators.hot_keys import join_lookup
from tripledger.operators.keyed import count_by
from tripledger.scratch import materialize

# Models with up to this many cells are inlined in the query plan. Larger ones are joined, with the same result.
_MAX_LISTED_CELLS = 100_000


@dataclass(frozen=True)
class AnomalyModel:
    """Histogram model with a ``rarity`` per observed ``cell`` (a feature-bin pair) and a default for unseen cells."""

    rarities: DataFrame
    unseen_rarity: float

    @classmethod
    def fit(cls, training_df: DataFrame, delivery_date: Column) -> AnomalyModel:
        """Fit the model on all loaded trips. ``delivery_date`` is the date each record was received."""
        weighted_df = with_trip_weights(
            training_df, [_cells(_build_features(delivery_date)).alias("cells")]
        )
        cells = weighted_df.select(
            "weight", F.posexplode_outer("cells").alias("feature", "cell")
        )
        counts = materialize(
            cells.groupBy("feature", "cell").agg(F.sum("weight").alias("weight"))
        )
        # Pre-aggregate bins of equal frequency, leaving few rows per feature regardless of its cardinality.
        frequencies = counts.groupBy("feature", "weight").agg(
            F.sum("weight").alias("together")
        )
        cumulative_weight = F.sum("together").over(
            Window.partitionBy("feature").orderBy("weight")
        )
        total_weight = counts.filter("feature = 0").agg(F.sum("weight")).first()[0] or 0
        frequencies = frequencies.withColumn(
            "rarity", (total_weight + TRIP_WEIGHT) / (cumulative_weight + TRIP_WEIGHT)
        )
        rarities = materialize(
            counts.join(frequencies, ["feature", "weight"]).select("cell", "rarity")
        )
        return cls(rarities, total_weight / TRIP_WEIGHT + 1)

    def score(self, rows: DataFrame, delivery_date: Column) -> DataFrame:
        """Add ``anomaly_score`` and ``main_reason``, the name of the row's rarest feature."""
        features = _build_features(delivery_date)
        # Expressions inside higher-order functions are interpreted rather than compiled.
        binned_df = rows.withColumn("_cells", optimization_barrier(_cells(features)))
        rarity_rows = self.rarities.take(_MAX_LISTED_CELLS + 1)
        enriched_df = (
            _lookup_rarities(binned_df, rarity_rows)
            if len(rarity_rows) <= _MAX_LISTED_CELLS
            else self._join(binned_df, len(features))
        )
        rarities = F.transform(
            "_rarities", lambda rarity: F.coalesce(rarity, F.lit(self.unseen_rarity))
        )
        mean_rarity = F.aggregate(
            "_rarities", F.lit(0.0), lambda acc, rarity: acc + rarity
        ) / len(features)
        rarest_position = F.array_position("_rarities", F.array_max("_rarities")).cast(
            "int"
        )
        reason = F.element_at(F.lit(list(features)), rarest_position)
        score_columns = {
            "anomaly_score": F.round(F.log10(mean_rarity), 3),
            "main_reason": reason,
        }
        return (
            enriched_df.withColumn("_rarities", rarities)
            .withColumns(score_columns)
            .drop("_cells", "_rarities")
        )

    def _join(self, rows: DataFrame, num_features: int) -> DataFrame:
        """Add ``_rarities`` with one join per feature, relying on adaptive query execution to handle skew."""
        rarity_columns = [f"_rarity_{position}" for position in range(num_features)]
        for position, name in enumerate(rarity_columns):
            rows = rows.withColumn("_cell", F.col("_cells")[position])
            rows = rows.join(self.rarities.toDF("_cell", name), "_cell", "left")
        return rows.withColumn("_rarities", F.array(*rarity_columns)).drop(
            "_cell", *rarity_columns
        )


def _lookup_rarities(rows: DataFrame, rarity_rows: list[Row]) -> DataFrame:
    """Add ``_rarities`` by looking up each cell in a hash table inlined in the query plan."""
    buckets: list[dict[str, list]] = [
        {"cells": [], "rarities": []} for _ in range(len(rarity_rows) // 8 + 1)
    ]
    for cell, rarity in rarity_rows:
        buckets[cell % len(buckets)]["cells"].append(cell)
        buckets[cell % len(buckets)]["rarities"].append(rarity)
    hash_table = json_literal(
        buckets, "array<struct<cells: array<long>, rarities: array<double>>>"
    )

    def get_rarity(cell: Column) -> Column:
        bucket = F.get(hash_table, F.pmod(cell, F.lit(len(buckets))).cast("int"))
        return F.get(
            bucket["rarities"], F.array_position(bucket["cells"], cell).cast("int") - 1
        )

    return rows.withColumn("_rarities", F.transform("_cells", get_rarity))


def score_incoming_trips(stored: DataFrame, batches: DataFrame) -> DataFrame:
    """Return each incoming row with its score, main reason and the number of ``stored_rows`` it would overwrite."""
    model = AnomalyModel.fit(stored, _delivery_date(stored))
    incoming_df = join_lookup(
        batches,
        count_by(stored, trips.KEY_COLUMNS, "stored_rows"),
        trips.KEY_COLUMNS,
        "left",
    )
    return model.score(incoming_df.fillna({"stored_rows": 0}), _delivery_date(batches))


def _delivery_date(rows: DataFrame) -> Column:
    """Return the date each row was received, falling back to the pickup date if none is recorded."""
    date_columns = [
        name
        for name in (trips.BATCH_MONTH, trips.CREATE_TS, trips.PICKUP)
        if name in rows.columns
    ]
    return F.coalesce(*(F.col(name).try_cast("date") for name in date_columns))


def _build_features(delivery_date: Column) -> dict[str, Column]:
    def as_double(name: str) -> Column:
        return F.col(name).cast("double")

    fare = as_double("fare_amount")
    distance = as_double("trip_distance")
    minutes = trip_duration_minutes()
    total_charges = sum(
        F.coalesce(as_double(name), F.lit(0.0)) for name in trips.CHARGE_COLUMNS
    )
    whole_years_late = (
        F.datediff(delivery_date, F.col(trips.PICKUP).cast("date")) / 365
    ).cast("int")
    return {
        "distance": log_scale_bin(distance, 3),
        "duration": log_scale_bin(minutes, 3),
        "speed": log_scale_bin(F.try_divide(distance * 60, minutes), 3),
        "fare": log_scale_bin(fare, 3),
        "fare_per_mile": log_scale_bin(F.try_divide(F.abs(fare), distance), 3),
        "tip_share": log_scale_bin(
            F.try_divide(as_double("tip_amount") * 100, fare), 2
        ),
        "tolls": log_scale_bin(as_double("tolls_amount"), 2),
        "total_mismatch": log_scale_bin(
            F.rint(as_double("total_amount") - total_charges), 1
        ),
        "pickup_year": log_scale_bin(whole_years_late, 1),
        "passengers": as_double("passenger_count"),
        "vendor": F.col(trips.VENDOR_ID).cast("long"),
        "rate_code": as_double("ratecodeid"),
        "payment_type": F.col("payment_type").cast("long"),
        "flag": F.col(trips.STORE_AND_FWD_FLAG),
        "pickup_zone": F.col(trips.PICKUP_LOCATION_ID).cast("long"),
        "dropoff_zone": F.col(trips.DROPOFF_LOCATION_ID).cast("long"),
    }


def _cells(features: dict[str, Column]) -> Column:
    """Hash each feature-bin pair to a cell ID. Null values also get a cell."""
    return F.array(
        *(F.xxhash64(F.lit(name), value) for name, value in features.items())
    )
