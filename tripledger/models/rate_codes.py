"""Rate code prediction using naive Bayes over a trip's zones, distance and fare."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger import trips
from tripledger.functions.amounts import finite_or_null
from tripledger.models.features import TRIP_WEIGHT, log_scale_bin, with_trip_weights
from tripledger.operators.hot_keys import join_lookup
from tripledger.operators.pairs import spread_join
from tripledger.operators.sizes import will_be_broadcast
from tripledger.scratch import materialize

_UNKNOWN_CODE = 99


@dataclass(frozen=True)
class RateCodeModel:
    """Naive Bayes classifier over the codes and bins seen in training, with the most frequent code as a fallback.

    Each code's bin frequencies are smoothed with those of all codes, so one unseen bin cannot rule out a code. The more
    often a feature's bins were seen only once with a code, the more strongly that feature is smoothed.
    """

    lifts: DataFrame
    """The contribution of each ``feature`` and ``bin`` to a ``code``'s log likelihood, with the code's log ``prior``."""
    commonest: int | None

    @classmethod
    def fit(cls, training_df: DataFrame) -> RateCodeModel:
        """Fit the model on all rows whose rate code is neither null nor 99 (unknown)."""
        code = F.col("ratecodeid")
        weight = F.col("weight")
        weighted_df = with_trip_weights(
            training_df.filter(code != _UNKNOWN_CODE),
            [code.try_cast("long").alias("code"), _bins()],
        )
        feature_bins = weighted_df.dropna(subset="code").select(
            "code", "weight", F.posexplode("_bins").alias("feature", "bin")
        )
        counts = materialize(
            feature_bins.groupBy("feature", "bin", "code").agg(
                F.sum(weight).alias("weight")
            )
        )

        singleton_weight = F.sum(F.when(weight <= TRIP_WEIGHT, weight).otherwise(0))
        inverse_smoothing = (F.sum(weight) - singleton_weight + TRIP_WEIGHT) / (
            singleton_weight + TRIP_WEIGHT
        )
        feature_scales = counts.groupBy("feature").agg(
            (inverse_smoothing * F.sum(weight)).alias("scale")
        )
        code_totals = (
            counts.filter("feature = 0")
            .groupBy("code")
            .agg(F.sum(weight).alias("of_code"))
        )
        bin_totals = counts.groupBy("feature", "bin").agg(F.sum(weight).alias("of_bin"))
        lift_expr = (
            "CAST(log1p(scale * weight / of_code / of_bin) AS decimal(8, 5)) AS lift"
        )
        stats_df = (
            counts.join(feature_scales, "feature")
            .join(code_totals, "code")
            .join(bin_totals, ["feature", "bin"])
        )
        lifts = materialize(
            stats_df.selectExpr(
                "feature", "bin", "code", "ln(of_code) AS prior", lift_expr
            )
        )
        return cls(lifts, code_totals.agg(_argmax_code(F.col("of_code"))).first()[0])

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_ratecodeid``, which is null only if there was no usable training data.

        The prediction is the most likely code that shares a bin with the trip, or else the most frequent code. Null
        and unseen values are ignored. Trips with identical bins are scored once.
        """
        binned_df = df.withColumn("_bins", _bins())
        feature_bins = (
            binned_df.select("_bins")
            .distinct()
            .select("_bins", F.posexplode("_bins").alias("feature", "bin"))
        )
        if will_be_broadcast(self.lifts):
            matches = feature_bins.join(self.lifts, ["feature", "bin"])
        else:
            matches = spread_join(
                materialize(feature_bins), self.lifts, ["feature", "bin"], "inner"
            )
        scores = matches.groupBy("_bins", "code").agg(
            (F.max("prior") + F.sum("lift")).alias("score")
        )
        best_codes = materialize(
            scores.groupBy("_bins").agg(_argmax_code(F.col("score")).alias("_code"))
        )
        predicted_code = F.coalesce("_code", F.lit(self.commonest).cast("long"))
        joined_df = join_lookup(binned_df, best_codes, ["_bins"], "left")
        return joined_df.withColumn("predicted_ratecodeid", predicted_code).drop(
            "_bins", "_code"
        )


def _argmax_code(score: Column) -> Column:
    """Return the code with the highest score, breaking ties by the smallest code."""
    return F.min(F.struct(-score, "code"))["code"]


def _bins() -> Column:
    """Build the feature bins. Zones identify airports; amount and cents separate flat, metered and negotiated fares."""
    fare = F.abs(finite_or_null(F.col("fare_amount")))
    fare_bins = (
        F.rint(fare % 1 * 100),
        log_scale_bin(fare, 16),
        log_scale_bin(F.try_divide(fare, F.col("trip_distance")), 8),
    )
    return F.array(
        trips.PICKUP_LOCATION_ID,
        trips.DROPOFF_LOCATION_ID,
        *(fare_bin.try_cast("long") for fare_bin in fare_bins),
    ).alias("_bins")
