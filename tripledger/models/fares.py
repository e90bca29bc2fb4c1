"""Fare prediction by linear regression per rate code: a base fare plus per-mile and per-minute rates.

Every observed code, including null, gets its own tariff. Outlier bounds for meter faults are also learned per code,
from the quartiles of each measure, so the model is independent of units and city size.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripledger.functions.amounts import finite_or_null
from tripledger.models.features import trip_duration_minutes, with_trip_weights
from tripledger.operators.hot_keys import join_lookup
from tripledger.scratch import materialize

_REGRESSION_COLUMNS = ("miles", "minutes", "fare")
_MEASURES = (*_REGRESSION_COLUMNS, "speed")

# Quartiles are estimated from a log2 histogram with this many bins per doubling.
_BINS_PER_DOUBLING = 8

# Outlier bounds lie this many interquartile ranges, plus one doubling, beyond the quartiles on the log scale.
_IQR_MULTIPLIER = 2.0

# Each refit uses only the rows within _TRIM_WIDTH standard errors of the previous fit.
_REFITS, _TRIM_WIDTH = 2, 2.0

# Added to the distance and duration variances so the regression is solvable for any number of rows, even one.
_RIDGE_PENALTY = 1e-6


@dataclass(frozen=True)
class FareModel:
    """Linear model with a ``_tariff`` per ``_code``. Unseen codes fall back to the most frequent code's tariff."""

    tariffs: DataFrame
    fallback: dict[str, float] | None

    @classmethod
    def fit(cls, training_df: DataFrame) -> FareModel:
        """Fit the tariffs by trimmed least squares. Each iteration is one aggregation into a few sums per code."""
        measures_df = _with_measures(training_df).withColumn(
            "_fare", _positive_or_null(F.col("fare_amount"))
        )
        weighted_df = with_trip_weights(
            measures_df,
            [F.col("_code"), *(F.col(f"_{name}").alias(name) for name in _MEASURES)],
        )
        weighted_df = materialize(weighted_df.dropna(subset=list(_MEASURES)))
        is_inlier = F.least(
            *(_is_within_bounds(name, F.col(name)) for name in _MEASURES)
        )
        abs_residual = F.abs(
            F.col("fare") - _predict_fare(F.col("miles"), F.col("minutes"))
        )
        tariffs = materialize(_compute_outlier_bounds(weighted_df))
        for training_filter in [is_inlier] + [
            is_inlier & (abs_residual <= _TRIM_WIDTH * _tariff_field("error"))
        ] * _REFITS:
            tariffs = materialize(
                _fit_tariffs(
                    join_lookup(weighted_df, tariffs, ["_code"], "inner"),
                    training_filter,
                )
            )
        most_frequent = tariffs.orderBy(F.desc("_tariff.weight"), "_code").first()
        return cls(tariffs, most_frequent and most_frequent["_tariff"].asDict())

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a finite, non-negative ``expected_fare``, which is 0 if there was no usable training data.

        Distance and duration are used regardless of magnitude if the implied speed is within bounds. Otherwise an
        invalid one is imputed from the other.
        """
        if self.fallback is None:
            return df.withColumn("expected_fare", F.lit(0.0))
        measures = {name: F.col(f"_{name}") for name in _MEASURES}
        median_speed = _tariff_field("usual_speed")
        is_valid_speed = _is_within_bounds("speed", measures["speed"])
        miles, minutes = (
            F.when(
                is_valid_speed | _is_within_bounds(name, measures[name]), measures[name]
            )
            for name in _REGRESSION_COLUMNS[:2]
        )
        raw_fare = _predict_fare(
            F.coalesce(miles, minutes * median_speed, _tariff_field("usual_miles")),
            F.coalesce(
                minutes,
                F.try_divide(miles, median_speed),
                _tariff_field("usual_minutes"),
            ),
        )
        fallback = F.struct(
            *(
                F.lit(value).cast("double").alias(name)
                for name, value in self.fallback.items()
            )
        )
        joined_df = join_lookup(_with_measures(df), self.tariffs, ["_code"], "left")
        predictions = joined_df.withColumn(
            "_tariff", F.coalesce("_tariff", fallback)
        ).withColumn("expected_fare", raw_fare)
        expected_fare = F.round(
            F.greatest(finite_or_null(F.col("expected_fare")), F.lit(0.0)), 4
        )
        return predictions.withColumn("expected_fare", expected_fare).drop(
            "_code", "_miles", "_minutes", "_speed", "_tariff"
        )


def _with_measures(df: DataFrame) -> DataFrame:
    """Add the measures as columns, since inline expressions would be planned and compiled again at every use."""
    raw_df = df.withColumns(
        {
            "_code": F.col("ratecodeid"),
            "_miles": F.col("trip_distance"),
            "_minutes": trip_duration_minutes(),
        }
    )
    cleaned_df = raw_df.withColumns(
        {name: _positive_or_null(F.col(name)) for name in ("_miles", "_minutes")}
    )
    return cleaned_df.withColumn(
        "_speed", _positive_or_null(F.col("_miles") / F.col("_minutes"))
    )


def _positive_or_null(value: Column) -> Column:
    return F.nullif(F.greatest(finite_or_null(value), F.lit(0.0)), F.lit(0.0))


def _tariff_field(name: str) -> Column:
    return F.col(f"_tariff.{name}")


def _is_within_bounds(name: str, value: Column) -> Column:
    return value.between(_tariff_field(f"least_{name}"), _tariff_field(f"most_{name}"))


def _predict_fare(miles: Column, minutes: Column) -> Column:
    return (
        _tariff_field("base")
        + _tariff_field("per_mile") * miles
        + _tariff_field("per_minute") * minutes
    )


def _compute_outlier_bounds(df: DataFrame) -> DataFrame:
    """Compute each measure's outlier bounds and median per code. The range of doubles limits the histogram size."""
    values = df.unpivot(["_code", "weight"], list(_MEASURES), "measure", "value")
    log_bin = (F.rint(F.log2("value") * _BINS_PER_DOUBLING) / _BINS_PER_DOUBLING).alias(
        "level"
    )
    bins = values.groupBy("_code", "measure", log_bin).agg(
        F.sum("weight").alias("weight")
    )
    window = Window.partitionBy("_code", "measure")
    cdf = F.sum("weight").over(window.orderBy("level")) / F.sum("weight").over(window)
    fields = []
    for name in _MEASURES:
        q1, median, q3 = (
            f"min(if(measure = '{name}' AND 4 * share >= {k}, level, NULL))"
            for k in (1, 2, 3)
        )
        margin = f"({_IQR_MULTIPLIER} * ({q3} - {q1}) + 1)"
        log_stats = {
            "least": f"{q1} - {margin}",
            "usual": median,
            "most": f"{q3} + {margin}",
        }
        fields += [
            f"pow(2, {value}) AS {stat}_{name}" for stat, value in log_stats.items()
        ]
    return (
        bins.withColumn("share", cdf)
        .groupBy("_code")
        .agg(F.expr(f"struct({', '.join(fields)}) AS _tariff"))
    )


def _fit_tariffs(df: DataFrame, training_filter: Column) -> DataFrame:
    """Refit each code's tariff. Measures are scaled by their medians to keep the sums from overflowing."""
    scaled_columns = {
        name: F.when(
            training_filter, F.try_divide(name, _tariff_field(f"usual_{name}"))
        )
        for name in _REGRESSION_COLUMNS
    }
    terms = [(name,) for name in _REGRESSION_COLUMNS] + list(
        combinations_with_replacement(_REGRESSION_COLUMNS, 2)
    )
    training_weight = "sum(if(fare > 0, weight, NULL))"
    means = (
        F.expr(
            f"sum(weight * {' * '.join(term)}) / {training_weight} AS {'_'.join(term)}"
        )
        for term in terms
    )
    moments = (
        df.withColumns(scaled_columns)
        .groupBy("_code", "_tariff")
        .agg(F.sum("weight").alias("weight"), *means)
    )
    coefficients = moments.selectExpr(
        "*",
        f"miles_miles - miles * miles + {_RIDGE_PENALTY} AS a",
        "miles_minutes - miles * minutes AS b",
        f"minutes_minutes - minutes * minutes + {_RIDGE_PENALTY} AS c",
        "miles_fare - miles * fare AS u",
        "minutes_fare - minutes * fare AS v",
        "try_divide(c * u - b * v, a * c - b * b) AS by_miles",
        "try_divide(a * v - b * u, a * c - b * b) AS by_minutes",
    )
    tariff_exprs = {
        "base": "coalesce(fare - by_miles * miles - by_minutes * minutes, 1)",
        "per_mile": "coalesce(try_divide(by_miles, _tariff.usual_miles), 0)",
        "per_minute": "coalesce(try_divide(by_minutes, _tariff.usual_minutes), 0)",
        "error": f"sqrt(greatest(fare_fare - fare * fare - by_miles * u - by_minutes * v, {_RIDGE_PENALTY}))",
    }
    tariff = F.col("_tariff").withField("weight", F.col("weight").cast("double"))
    for name, expr in tariff_exprs.items():
        tariff = tariff.withField(name, F.expr(expr) * _tariff_field("usual_fare"))
    return coefficients.select("_code", tariff.alias("_tariff"))
